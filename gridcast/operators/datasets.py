"""Build the training and scoring sets from the latest weather, capacity and metered output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import calendar_features, epoch_hour, within
from gridcast.functions.output import scale_value
from gridcast.functions.units import in_unit_families
from gridcast.operators.lookup import Lookup
from gridcast.operators.metering import non_null_actuals
from gridcast.operators.vintages import WEATHER_KEY

KW_PER_MW = 1000
TRAIN = "train"
SCORE = "score"

# Consecutive hours per bitmap: one for each bit of a long.
_SPAN_HOURS = 64


def unit_capacity(registry: DataFrame) -> DataFrame:
    """Return the installed capacity in kW, one row per unit in the forecast families.

    A unit with duplicate entries gets its largest capacity and has ``n_entries`` greater than 1.
    """
    return (
        registry.filter(in_unit_families(F.col("gtp")))
        .groupBy("gtp")
        .agg(
            scale_value(F.max("def_power"), KW_PER_MW).alias("def_power"),
            F.count("*").alias("n_entries"),
        )
    )


def attach_capacity(df: DataFrame, capacity: DataFrame) -> DataFrame:
    """Add ``def_power``, which is null for units missing from the registry."""
    return df.join(capacity.select("gtp", "def_power"), "gtp", "left")


def attach_actuals(weather: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner join weather to non-null actuals on unit and exact timestamp.

    If an hour's first reading is missing, its timestamp is off the hour and its sum is incomplete.
    The exact match excludes such hours.
    """
    return weather.join(non_null_actuals(actuals, "datetime_msc"), list(WEATHER_KEY))


def flag_hours_with_actuals(weather: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add ``may_have_fact`` without shuffling the weather. It is false only for rows with no label.

    Hours with actuals are broadcast as bitmaps. If those are too large to broadcast, every row is
    flagged. This is only a prefilter for the exact join and never replaces it.
    """
    bucket_start = F.window("datetime_msc", f"{_SPAN_HOURS} hours")["start"]
    bit_index = F.pmod(epoch_hour("datetime_msc"), F.lit(_SPAN_HOURS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    buckets = (
        non_null_actuals(actuals, "datetime_msc")
        .withColumn("_span", bucket_start)
        .groupBy("gtp", "_span")
    )
    bitmap_lookup = Lookup(buckets.agg(F.bit_or(bit_mask).alias("_hours")))
    if not bitmap_lookup.is_broadcast:
        return weather.withColumn("may_have_fact", F.lit(True))
    joined_df = weather.withColumn("_span", bucket_start).join(
        bitmap_lookup.rows, ["gtp", "_span"], "left"
    )
    is_set = F.bit_get("_hours", bit_index).eqNullSafe(1)
    return joined_df.select(*weather.columns, is_set.alias("may_have_fact"))


def drop_hours_without_actuals(
    weather: DataFrame, actuals: DataFrame, keep_condition: Column | bool = False
) -> DataFrame:
    """Drop weather rows with no label before the shuffle, unless they match ``keep_condition``."""
    flagged_df = flag_hours_with_actuals(weather, actuals)
    return flagged_df.filter(F.col("may_have_fact") | keep_condition).drop(
        "may_have_fact"
    )


def add_time_and_capacity_features(
    weather: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Add the non-weather features ``month``, ``hour`` and ``def_power``."""
    return attach_capacity(
        weather.withColumns(calendar_features("datetime_msc")), capacity
    )


def training_set(
    vintages: DataFrame,
    actuals: DataFrame,
    capacity: DataFrame,
    until: datetime | None = None,
) -> DataFrame:
    """Return past hours that have both weather and metered output, including zero output.

    Capacity is joined to the narrow actuals to avoid another shuffle of the wide weather rows.
    """
    history_df = vintages.filter(within("datetime_msc", until=until))
    labels_df = attach_capacity(non_null_actuals(actuals, "datetime_msc"), capacity)
    return history_df.join(labels_df, list(WEATHER_KEY)).withColumns(
        calendar_features("datetime_msc")
    )


def scoring_set(
    vintages: DataFrame, capacity: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Return the hours to predict for every unit with weather data, metered or not."""
    return add_time_and_capacity_features(
        vintages.filter(within("datetime_msc", first_hour, last_hour)), capacity
    )


def union_datasets(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union both sets, tagged by a ``dataset`` column. Missing columns are filled with null."""
    return training.withColumn("dataset", F.lit(TRAIN)).unionByName(
        scoring.withColumn("dataset", F.lit(SCORE)), allowMissingColumns=True
    )
