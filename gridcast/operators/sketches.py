"""Approximate quantiles and distinct counts using mergeable sketches of bounded size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.arrays import name_at
from gridcast.functions.calendar import month_start
from gridcast.schemas import WEATHER_COLUMNS

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000

# KLL sketches of this size keep the rank error under 0.1% with 99% confidence.
KLL_SIZE = 4096

# Number of salt buckets per month in the first stage of the sketch merge.
MERGE_LANES = 256

# HyperLogLog sketches with 2**14 registers have a standard error under 1%.
HLL_PRECISION = 14


def _percentiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate per named quantile. Spark computes their shared sketch only once."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def reading_quantiles(readings: DataFrame) -> DataFrame:
    """Compute reading quantiles per channel and hour of day. Values far above p99 are spikes."""
    return (
        readings.filter(F.col("val").isNotNull())
        .groupBy("id_pp", F.hour("dt").alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max("val").alias("max_val"),
            *_percentiles("val", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        )
    )


def error_quantiles(errors: DataFrame) -> DataFrame:
    """Compute the median and 90% interval of the signed error per model and hour of day."""
    return errors.groupBy("id_foreca", F.hour("dt").alias("hour")).agg(
        F.count("*").alias("n_rows"),
        *_percentiles("error", {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
    )


def weather_deciles(
    weather: DataFrame, series: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Compute monthly deciles of each series, unpivoting the sketches rather than the input rows.

    Sketches are merged in two stages, since a single stage would send the sketches of all tasks and
    all series to one reducer per month.
    """
    sketches = F.array(
        *(F.expr(f"kll_sketch_agg_double(`{name}`, {KLL_SIZE})") for name in series)
    )
    deciles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([n / 10 for n in range(1, 10)])
    )
    return (
        weather.withColumn("lane", F.spark_partition_id() % MERGE_LANES)
        .groupBy(month_start("datetime_msc").alias("month_start"), "lane")
        .agg(sketches.alias("sketches"))
        .select("month_start", F.posexplode("sketches").alias("position", "sketch"))
        .groupBy("month_start", "position")
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
        .select(
            "*",
            F.posexplode(F.when(F.col("n_values") > 0, deciles)).alias(
                "place", "value"
            ),
        )
        .select(
            name_at("position", series).alias("series"),
            "month_start",
            (F.col("place") + 1).alias("decile"),
            "n_values",
            "value",
        )
    )


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order and duplicates.

    A sketch built by a single task uses an estimator that depends on insertion order. Taking a
    union, even with itself, removes that dependence.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def meter_coverage(readings: DataFrame, lookback_days: int) -> DataFrame:
    """Estimate reporting channels and channel-hours per day, and channels over the lookback window.

    The readings are scanned once. The lookback count comes from a union of the daily sketches.
    """
    channel_hours_sketch = F.hll_sketch_agg(
        F.xxhash64("id_pp", F.hour("dt")), HLL_PRECISION
    )
    daily_stats = (
        readings.filter(F.col("val").isNotNull())
        .groupBy(F.to_date("dt").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("id_pp", HLL_PRECISION).alias("channels"),
            _distinct_estimate(channel_hours_sketch).alias("n_channel_hours"),
        )
        .withColumn("n_channels", _distinct_estimate(F.col("channels")))
    )
    is_same_day = F.col("age") == 0
    daily_metrics = ("n_rows", "n_channels", "n_channel_hours")
    return (
        daily_stats.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("day", "age").alias("read_date"))
        .agg(
            *(
                F.max(F.when(is_same_day, F.col(name))).alias(name)
                for name in daily_metrics
            ),
            _distinct_estimate(F.hll_union_agg("channels")).alias(
                "n_channels_lookback"
            ),
        )
        .filter(F.col("n_rows").isNotNull())
    )
