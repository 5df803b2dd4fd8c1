"""Audits of a run's model inputs: unit coverage, training data attrition and a linear baseline."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import hour_start
from gridcast.functions.metrics import has_multiple_values
from gridcast.schemas import SUNLIGHT


def count_by_key(df: DataFrame, *keys: str, into: str) -> DataFrame:
    """Count the rows per key."""
    return df.groupBy(*keys).agg(F.count("*").alias(into))


def fleet_coverage(
    *,
    sites: DataFrame,
    aliases: DataFrame,
    denied_units: DataFrame,
    capacity: DataFrame,
    channels: DataFrame,
    weather: DataFrame,
    training: DataFrame,
    scoring: DataFrame,
) -> DataFrame:
    """Summarize input coverage for each unit found in any input other than ``denied_units``."""
    true_lit = F.lit(True)
    input_dfs = [
        sites.select("gtp", true_lit.alias("has_site")),
        aliases.select(F.explode("dst").alias("gtp"), true_lit.alias("is_alias")),
        capacity.select("gtp", "def_power"),
        count_by_key(channels, "gtp", into="n_channels"),
        count_by_key(training, "gtp", into="n_train"),
        count_by_key(scoring, "gtp", into="n_score"),
        weather.select("gtp"),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )
    units_df = (
        combined_df.filter(F.col("gtp").isNotNull())
        .groupBy("gtp")
        .agg(*(F.max(name).alias(name) for name in combined_df.columns[1:]))
    )
    flag_cols = ["has_site", "is_alias", "is_denied"]
    count_cols = ["n_channels", "n_train", "n_score"]
    return (
        units_df.join(denied_units.withColumn("is_denied", true_lit), "gtp", "left")
        .fillna(False, flag_cols)
        .fillna(0, count_cols)
        .select("gtp", *flag_cols, "def_power", *count_cols)
    )


def training_attrition(weather_hours: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count each unit's past weather hours by ``fate``: usable, or the reason for exclusion."""
    status = (
        F.when(F.col("dt").isNull(), "no_reading")
        .when(F.col("dt") != F.col("datetime_msc"), "off_hour")
        .when(F.col("fact").isNull(), "null_fact")
        .when(F.col("fact") == 0, "zero_fact")
        .otherwise("usable")
    )
    joined_df = weather_hours.withColumn("hour_start", hour_start("datetime_msc")).join(
        actuals, ["gtp", "hour_start"], "left"
    )
    return count_by_key(
        joined_df.withColumn("fate", status), "gtp", "fate", into="n_hours"
    )


def unit_power_curves(labeled_df: DataFrame, predictor: str = SUNLIGHT) -> DataFrame:
    """Fit a least-squares regression of output on one weather column for each unit."""
    x, y = F.col(predictor), F.col("fact")
    return (
        labeled_df.filter(x.isNotNull())
        .groupBy("gtp")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
            F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
            F.when(
                has_multiple_values(x) & has_multiple_values(y),
                F.least(F.regr_r2(y, x), F.lit(1.0)),
            ).alias("r2"),
        )
    )
