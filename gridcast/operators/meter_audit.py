"""Data quality checks for meter readings and the hourly output derived from them.

Actuals have one row per unit and calendar hour regardless of the number of readings, so a window
partitioned by unit holds at most 8,784 rows per year of history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import (
    calendar_features,
    epoch_hour,
    hour_start,
    hours,
    month_start,
    seconds_between,
)
from gridcast.functions.metrics import has_multiple_values
from gridcast.functions.output import round_actual
from gridcast.operators.datasets import attach_capacity
from gridcast.operators.envelopes import SEASON_KEY
from gridcast.operators.metering import MeterChannels, non_null_actuals
from gridcast.operators.series import Series


def meter_quality(readings: DataFrame, point_params: DataFrame) -> DataFrame:
    """Profile each channel's null, negative, duplicate and conflicting readings and longest gap."""
    val = F.col("val")
    timestamp_stats = (
        Series.split(readings, ["id_pp"], "dt")
        .collapse(
            F.count("*").alias("n_rows"),
            F.count_if(val.isNull()).alias("n_null"),
            F.count_if(val < 0).alias("n_negative"),
            has_multiple_values(val).alias("is_conflict"),
        )
        .with_previous("dt", into="previous_dt")
    )
    channel_stats = timestamp_stats.groupBy("id_pp").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_negative").alias("n_negative"),
        F.sum(F.col("n_rows") - 1).alias("n_repeated"),
        F.count_if("is_conflict").alias("n_conflicts"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.max(seconds_between(F.col("previous_dt"), F.col("dt"))).alias(
            "max_gap_seconds"
        ),
    )
    is_known = F.col("id_param").isNotNull().alias("is_known")
    return channel_stats.join(point_params, "id_pp", "left").select(
        "id_pp", is_known, *channel_stats.columns[1:]
    )


def interpolate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by channel and timestamp, then fill nulls by linear interpolation."""
    interpolated = (
        Series.split(readings.withColumnRenamed("val", "metered"), ["id_pp"], "dt")
        .keep_greatest("metered")
        .interpolate_linear("metered", into="val")
    )
    was_filled = F.col("metered").isNull() & F.col("val").isNotNull()
    return interpolated.select("id_pp", "dt", "val", was_filled.alias("was_filled"))


def partial_hours(readings: DataFrame, meters: MeterChannels) -> DataFrame:
    """Find hours that have a ``fact`` but lack a half-hourly value from an active channel.

    A channel is active from its first half-hour with a value to its last. ``n_expected`` counts the
    unit's active (channel, half-hour) pairs, ``n_missing`` those without a value, and ``n_silent``
    the channels with no value in the entire hour. The active channel count is a running sum of
    start and end flags, which avoids generating a row for every hour a channel missed.
    """
    non_null = readings.filter(F.col("val").isNotNull()).withColumn(
        "hour_start", hour_start("dt")
    )
    if meters.channels.is_broadcast:
        non_null = non_null.join(meters.channels.rows, "id_pp", "left_semi")
    is_first_half = (F.minute("dt") < 30).cast("int")
    channel_hours = non_null.groupBy("id_pp", "hour_start").agg(
        F.sum("val").alias("energy"),
        F.max(is_first_half).alias("early"),
        F.max(1 - is_first_half).alias("late"),
    )
    window = Window.partitionBy("id_pp").orderBy("hour_start")
    adjacent_hours = {"begins": F.lag("hour_start"), "ends": F.lead("hour_start")}
    flagged = channel_hours.withColumns(
        {
            name: hour.over(window).isNull().cast("int")
            for name, hour in adjacent_hours.items()
        }
    )
    begins, ends, first_half, second_half = map(
        F.col, ("begins", "ends", "early", "late")
    )
    by_unit = flagged.join(meters.channels.rows, "id_pp").groupBy("gtp", "hour_start")
    unit_hours = by_unit.agg(
        round_actual(F.sum("energy")).alias("fact"),
        F.count("*").alias("n_reporting"),
        F.sum(first_half + second_half).alias("n_covered"),
        F.sum(begins * (1 - first_half) + ends * (1 - second_half)).alias(
            "n_out_of_service"
        ),
        F.sum(begins).alias("begins"),
        F.sum(ends).alias("ends"),
    )
    n_channels = (
        F.sum(begins - ends).over(Window.partitionBy("gtp").orderBy("hour_start"))
        + ends
    )
    n_expected = 2 * n_channels - F.col("n_out_of_service")
    coverage = unit_hours.select(
        "gtp",
        "hour_start",
        "fact",
        n_expected.alias("n_expected"),
        (n_expected - F.col("n_covered")).alias("n_missing"),
        (n_channels - F.col("n_reporting")).alias("n_silent"),
    )
    return coverage.filter(F.col("n_missing") > 0)


def actuals_gaps(actuals: DataFrame) -> DataFrame:
    """Find ranges of hours with no ``fact`` between two metered hours of a unit."""
    unit_window = Window.partitionBy("gtp").orderBy("hour_start")
    return (
        actuals.filter(F.col("fact").isNotNull())
        .withColumn("previous", F.lag("hour_start").over(unit_window))
        .select(
            "gtp",
            (F.col("previous") + hours(1)).alias("gap_start"),
            (F.col("hour_start") - hours(1)).alias("gap_end"),
            (epoch_hour("hour_start") - epoch_hour("previous") - 1).alias("n_hours"),
        )
        .filter(F.col("n_hours") > 0)
    )


def suspected_outages(actuals: DataFrame, seasonal_envelope: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with no output where the seasonal envelope is positive.

    ``envelope_energy`` is the maximum energy the unit could have produced during the run.
    """
    productive_hours = seasonal_envelope.filter(F.col("fact") > 0).select(
        *SEASON_KEY, F.col("fact").alias("possible")
    )
    idle_hours = actuals.filter(F.col("fact") <= 0).withColumns(
        calendar_features("hour_start")
    )
    # Gaps and islands: epoch hour minus row number is constant across consecutive hours.
    unit_window = Window.partitionBy("gtp").orderBy("hour_start")
    island_id = epoch_hour("hour_start") - F.row_number().over(unit_window)
    return (
        idle_hours.join(productive_hours, list(SEASON_KEY))
        .withColumn("stretch", island_id)
        .groupBy("gtp", "stretch")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.sum("possible").alias("envelope_energy"),
        )
        .drop("stretch")
    )


def monthly_output(actuals: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute metered hours, total energy, peak output and capacity factor per unit and month."""
    monthly_stats = (
        non_null_actuals(actuals)
        .groupBy("gtp", month_start("dt").alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("fact").alias("energy"),
            F.max("fact").alias("peak"),
        )
    )
    rated_power = F.col("def_power")
    capacity_factor = F.when(
        rated_power > 0, F.col("energy") / F.col("n_hours") / rated_power
    )
    return attach_capacity(monthly_stats, capacity).select(
        *monthly_stats.columns,
        capacity_factor.alias("capacity_factor"),
        F.count("*").over(Window.partitionBy("gtp")).alias("n_months"),
    )
