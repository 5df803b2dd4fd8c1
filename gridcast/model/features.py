"""Feature engineering: the 50 numeric model features for each unit and hour."""

from math import floor, sqrt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.units import encode_unit
from gridcast.operators.vintages import WEATHER_KEY
from gridcast.schemas import WEATHER_COLUMNS
from gridcast.session import wide_steps_unfused
from gridcast.sources.scratch import checkpoint, checkpoint_and_measure

FEATURE_NAMES = ("unit_code", *WEATHER_COLUMNS, "month", "hour", "def_power")
LABEL_COLUMN = "fact"
VECTOR_COLUMN = "vector"

# MLlib trees do not support missing values. This sentinel is below every real value, so a single
# split can isolate the missing ones.
MISSING_SENTINEL = -1e30

# MLlib keeps a partition in memory during a fit, at about 300 bytes per row.
MAX_PARTITION_ROWS = 500_000
# Starting a task and merging its histograms costs about as much as processing this many rows.
_ROWS_PER_TASK_OVERHEAD = 1000


def drop_zero_target(training: DataFrame) -> DataFrame:
    """Drop hours with zero output, since nights and outages carry no weather signal."""
    return training.filter(F.col(LABEL_COLUMN) != 0)


def with_unit_code(rows: DataFrame) -> DataFrame:
    """Add the numeric ``unit_code`` and drop units that cannot be encoded."""
    encoded_df = rows.withColumn("unit_code", encode_unit(F.col("gtp")))
    return encoded_df.filter(F.col("unit_code").isNotNull())


def unencodable_units(rows: DataFrame) -> DataFrame:
    """Return the units that ``with_unit_code`` drops, which therefore get no forecast."""
    return rows.select("gtp").distinct().filter(encode_unit(F.col("gtp")).isNull())


def select_features(rows: DataFrame) -> DataFrame:
    """Assemble the ``FEATURE_NAMES`` columns into the ``features`` array, preserving nulls."""
    features = F.array(*FEATURE_NAMES).cast("array<double>")
    return (
        with_unit_code(rows).withColumn("features", features).drop(*FEATURE_NAMES[1:])
    )


def with_vector(rows: DataFrame) -> DataFrame:
    """Add ``features`` as an MLlib vector, replacing nulls with ``MISSING_SENTINEL``."""
    imputed = F.transform(
        "features", lambda value: F.coalesce(value, F.lit(MISSING_SENTINEL))
    )
    return rows.withColumn(VECTOR_COLUMN, array_to_vector(imputed))


def compute_num_partitions(n_rows: int) -> int:
    """Return the partition count for a training set of ``n_rows``, regardless of cluster size.

    The square root term balances work per task against task overhead. The linear term keeps
    partitions below ``MAX_PARTITION_ROWS``. Fifty thousand rows get 8 partitions; a billion, 3,001.
    """
    return (
        floor(sqrt(n_rows / _ROWS_PER_TASK_OVERHEAD) + n_rows / MAX_PARTITION_ROWS) + 1
    )


def prepare_training_vectors(labeled_df: DataFrame) -> DataFrame:
    """Repartition, sort, vectorize and checkpoint the labeled rows for reuse across fits.

    MLlib samples rows by their position in a partition. The partition count depends only on the row
    count, and rows are hash-partitioned and sorted by key. A model therefore depends on the data
    and its seed, not on the number of cores or the input's storage layout.
    """
    projected_df = labeled_df.select(
        *WEATHER_KEY, "unit_code", "features", LABEL_COLUMN
    )
    with wide_steps_unfused(projected_df.sparkSession):
        df, metrics = checkpoint_and_measure(projected_df, n_rows=F.count("*"))
        partitioned_df = df.repartition(
            compute_num_partitions(metrics["n_rows"]), *WEATHER_KEY
        )
        return checkpoint(
            with_vector(partitioned_df.sortWithinPartitions(*WEATHER_KEY)).drop(
                "features"
            )
        )
