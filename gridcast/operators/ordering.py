"""Repartitioning, deduplication and row numbering that avoid single-task bottlenecks."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.arrays import array_literal
from gridcast.schemas import LONG
from gridcast.sources.scratch import checkpoint

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33

# Number of narrow rows (a few numeric columns) that a task can group and sort in about 200 MB.
NARROW_TASK_ROWS = 750_000
# Partitions shrink by up to this factor to make use of idle cores.
_MAX_DOWNSAMPLING_FACTOR = 16


def compute_num_partitions(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a partition count that gives each task at most ``rows_per_task`` rows on average."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        _MAX_DOWNSAMPLING_FACTOR * n_rows // rows_per_task,
    )
    return max(parallelism, n_rows // rows_per_task + 1)


def repartition_by_row_count(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = NARROW_TASK_ROWS,
    n_rows: int | None = None,
) -> DataFrame:
    """Hash-partition by key to a bounded average size. Runs a count unless ``n_rows`` is given.

    Spark sizes tasks by compressed bytes, but time series are many times larger in memory. A later
    aggregation, window or join on these keys needs no further shuffle and no map-side buffering.
    """
    n_partitions = compute_num_partitions(
        rows.sparkSession, rows.count() if n_rows is None else n_rows, rows_per_task
    )
    # Spark does not treat a single partition as hash-partitioned, so a join might reshuffle it.
    return rows.repartition(max(n_partitions, 2), *keys)


def dedup_keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row when sorted by ``order`` with nulls first.

    Spark reduces each key to its top-ranked row map-side before the shuffle, so a hot key shuffles
    only one row per task.
    """
    order_by = ", ".join(f"`{name}` DESC" for name in order)
    partition_by = ", ".join(f"`{name}`" for name in keys)
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def sort_with_row_numbers(
    rows: DataFrame, keys: Sequence[str], into: str = "row_no"
) -> DataFrame:
    """Sort rows across range partitions and assign consecutive row numbers starting at 1.

    A row's number is its position in its partition plus the sizes of all preceding partitions. The
    sort is checkpointed so that counting and numbering see the same partition boundaries. Only one
    count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        rows.orderBy(*keys).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = array_literal(accumulate(counts, initial=0), LONG)
    row_index = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select(
        (F.get(offsets, partition_id) + row_index + 1).alias(into), *rows.columns
    )
