"""Helpers for applying vectorised functions to DataFrames in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast.llm.arrays import run_offsets, as_contiguous_array
from gridcast.sources.scratch import is_local_mode

# The output for one batch: maps each column name to an Arrow array, NumPy array or list.
Columns = Mapping[str, Any]
BatchFunction = Callable[[pa.RecordBatch], Columns]

BATCH_BYTES = 2 * 2**20
_MAX_BUFFERED_ROWS = 600_000


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable by local-mode workers even if it is not installed."""
    root = str(Path(__file__).parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local_mode(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    _distribute_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array | pa.ChunkedArray):
            return as_contiguous_array(values).cast(dtype)
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return pa.array(values, dtype)

    return lambda columns: pa.table(
        {f.name: to_array(columns[f.name], f.type) for f in arrow_schema}
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``batch_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        boundaries = run_offsets((np.cumsum(sizes) - sizes) // batch_bytes)
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns. Unsigned hashes become longs."""
    to_table = _make_table_builder(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield from to_table(columns).to_batches()
        # The worker is reused by other tasks, which may need this memory outside Arrow's pool.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, work: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``work`` to the rows in batches of about ``batch_bytes`` of ``text``."""
    return map_partitions(
        rows,
        lambda batches: map(work, rebatch_by_text_size(batches, batch_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each group. The caller must ensure that group sizes are bounded."""
    to_table = _make_table_builder(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(lambda group: to_table(work(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each cogroup. Both sides must be bounded in size; either may be empty."""
    to_table = _make_table_builder(left.sparkSession, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: to_table(work(left_group, right_group)), schema
    )


def aggregate_texts(
    rows: DataFrame,
    work: BatchFunction,
    key_schema: str,
    sum_cols: list[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``work`` to the texts and sum ``sum_cols``, grouped by the columns in ``key_schema``.

    Each task pre-aggregates its output before returning it to Spark, so a frequent key produces
    one row per task rather than one row per occurrence.
    """
    key_cols = StructType.fromDDL(key_schema).names
    schema = ", ".join([key_schema, *(f"{name} long" for name in sum_cols)])
    to_table = _make_table_builder(rows.sparkSession, schema)

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(key_cols, use_threads=False)
        totals = groups.aggregate([(name, "sum") for name in sum_cols])
        return totals.rename_columns({f"{name}_sum": name for name in sum_cols})

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer: list[pa.Table] = []
        for batch in rebatch_by_text_size(batches, batch_bytes):
            buffer.append(sum_by_key([to_table(work(batch))]))
            if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
                buffer = [sum_by_key(buffer)]
                pa.default_memory_pool().release_unused()
                if len(buffer[0]) > _MAX_BUFFERED_ROWS // 2:
                    yield buffer.pop()
        if buffer:
            yield sum_by_key(buffer)

    partial_sums = map_partitions(rows, aggregate_partition, schema)
    return partial_sums.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
