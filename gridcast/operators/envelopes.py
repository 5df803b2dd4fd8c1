"""*Envelopes*: a unit's maximum historical output per hour of the day, used to cap forecasts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.functions.calendar import calendar_features, epoch_day, month_start
from gridcast.functions.output import combine_envelopes, zero_below
from gridcast.operators.metering import non_null_actuals

SEASON_KEY = ("gtp", "month", "hour")


def seasonal_envelope(actuals: DataFrame) -> DataFrame:
    """Return the maximum output per unit, calendar month and hour of the day, across all years.

    A maximum below the noise floor, such as a plant's own consumption at night, is set to 0.
    """
    return (
        non_null_actuals(actuals)
        .withColumns(calendar_features("dt"))
        .groupBy(*SEASON_KEY)
        .agg(zero_below(F.max("fact")).alias("fact"), F.count("*").alias("n_hours"))
    )


def recent_envelope(recent_training: DataFrame) -> DataFrame:
    """Return the maximum output per unit and hour of the day in the recent training data."""
    return recent_training.groupBy("gtp", F.hour("datetime_msc").alias("hour")).agg(
        F.max("fact").alias("fact"), F.count("*").alias("n_hours")
    )


def rolling_ceilings(actuals: DataFrame, run_hour: int, recent_days: int) -> DataFrame:
    """Compute each metered hour's envelopes as of the previous day's run at ``run_hour``.

    Windows are partitioned by unit and hour of the day, so each has one row per day of history.
    """
    hourly_df = non_null_actuals(actuals).withColumns(
        {**calendar_features("dt"), "day": epoch_day("dt")}
    )

    def max_as_of_run(window: WindowSpec, start_offset: int) -> Column:
        """Return the window maximum, including the run day only for hours before ``run_hour``."""
        has_run_day = (F.col("hour") < run_hour) & (
            F.lag("day").over(window) == F.col("day") - 1
        )
        run_day_actual = F.when(has_run_day, F.lag("fact").over(window))
        return F.greatest(
            F.max("fact").over(window.rangeBetween(start_offset, -2)), run_day_actual
        )

    hour_window = Window.partitionBy("gtp", "hour").orderBy("day")
    seasonal_window = Window.partitionBy("gtp", "hour", "month").orderBy("day")
    return (
        hourly_df.withColumn("recent", max_as_of_run(hour_window, -1 - recent_days))
        .withColumn(
            "seasonal", max_as_of_run(seasonal_window, Window.unboundedPreceding)
        )
        .select(
            "gtp",
            "dt",
            "fact",
            "recent",
            zero_below(F.col("seasonal")).alias("seasonal"),
        )
        .withColumn("ceiling", combine_envelopes(F.col("recent"), F.col("seasonal")))
    )


def ceiling_breaches(ceilings: DataFrame) -> DataFrame:
    """Summarize output above the ceiling, which no forecast could reach, per unit and month."""
    is_breach = F.col("fact") > F.col("ceiling")
    excess = F.col("fact") - F.col("ceiling")
    breach_sort_key = F.when(is_breach, F.struct((-excess).alias("rank"), "dt"))
    return ceilings.groupBy("gtp", month_start("dt").alias("month_start")).agg(
        F.count("*").alias("n_hours"),
        F.count_if(F.col("ceiling").isNull()).alias("n_no_ceiling"),
        F.count_if(is_breach).alias("n_breaches"),
        F.sum(F.when(is_breach, excess).otherwise(0.0)).alias("excess"),
        F.min(breach_sort_key)["dt"].alias("worst_dt"),
    )
