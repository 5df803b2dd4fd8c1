"""Data quality audits for the weather table: load counts, missing hours, profiles and revisions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.clock import FETCHED_DAYS, HOURS_PER_LOAD
from gridcast.functions.arrays import name_at
from gridcast.functions.calendar import (
    dates_between,
    day_start,
    epoch_hour,
    hour_start,
    hours,
)
from gridcast.operators.series import Series
from gridcast.schemas import WEATHER_COLUMNS


def _lead_days() -> Column:
    return F.datediff(F.to_date("datetime_msc"), F.to_date("loadtime"))


def weather_load_summary(weather: DataFrame) -> DataFrame:
    """Count rows, units, loads, incomplete loads, duplicate rows and late rows per load date.

    Distinct timestamps are counted with bitmaps (64 hours per word), so only a few rows per load
    are shuffled.
    """
    n_rows = F.col("n_rows")
    hour = epoch_hour("datetime_msc")
    offset_in_hour = F.col("datetime_msc") - hour_start("datetime_msc")
    load_stats = (
        weather.select("gtp", "loadtime", "datetime_msc", hour.alias("hour"))
        .withColumns({"word": F.shiftright("hour", 6), "past_the_hour": offset_in_hour})
        .groupBy("gtp", "loadtime", "word", "past_the_hour")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("bit_count(bit_or(shiftleft(1L, int(hour & 63))))").alias("n_hours"),
            F.count_if(F.col("loadtime") > F.col("datetime_msc")).alias("n_late"),
        )
        .groupBy("gtp", "loadtime")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_hours", "n_late")))
    )
    return load_stats.groupBy(F.to_date("loadtime").alias("load_date")).agg(
        F.sum(n_rows).alias("n_rows"),
        F.count_distinct("gtp").alias("n_units"),
        F.count("*").alias("n_loads"),
        F.count_if(F.col("n_hours") < HOURS_PER_LOAD).alias("n_short_loads"),
        F.sum(n_rows - F.col("n_hours")).alias("n_repeated"),
        F.sum("n_late").alias("n_late"),
    )


def missing_weather_loads(
    weather: DataFrame, sites: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find the units and load dates missing any of the 72 hours starting at the next midnight.

    Loaded hours are aggregated into bitmasks, so each unit and load date is shuffled as one small
    row regardless of how many times it was loaded.
    """
    days_ahead = range(1, FETCHED_DAYS + 1)
    is_expected_hour = (
        F.to_date("loadtime").between(start_date, end_date)
        & _lead_days().between(1, FETCHED_DAYS)
        & (F.col("datetime_msc") == hour_start("datetime_msc"))
    )
    hour_bit = F.expr("shiftleft(1, hour(datetime_msc))")
    day_masks = [F.bit_or(F.when(_lead_days() == day, hour_bit)) for day in days_ahead]
    actual_loads = (
        weather.filter(is_expected_hour)
        .groupBy("gtp", F.to_date("loadtime").alias("load_date"))
        .agg(F.array(*day_masks).alias("masks"))
    )

    def is_missing(lead_hour: Column) -> Column:
        mask = F.coalesce(F.get("masks", (lead_hour / 24).cast("int")), F.lit(0))
        return F.bit_get(mask, lead_hour % 24) == 0

    units = weather.select("gtp").unionByName(sites.select("gtp")).distinct()
    expected_loads = units.withColumn(
        "load_date", F.explode(dates_between(start_date, end_date))
    )
    missing_hours = F.filter(
        F.sequence(F.lit(0), F.lit(HOURS_PER_LOAD - 1)), is_missing
    )
    first_hour = day_start(F.date_add("load_date", 1))
    return (
        expected_loads.join(actual_loads, ["gtp", "load_date"], "left")
        .withColumn("absent", missing_hours)
        .filter(F.size("absent") > 0)
        .select(
            "gtp",
            "load_date",
            F.size("absent").alias("n_missing"),
            (first_hour + hours(F.array_min("absent"))).alias("first_missing"),
            (first_hour + hours(F.array_max("absent"))).alias("last_missing"),
        )
    )


def weather_profile(
    weather: DataFrame, series: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Profile nulls, zeros and range per series and load date. A missing series is all zeros."""
    value = F.col("value")
    return (
        weather.select(
            F.to_date("loadtime").alias("load_date"), F.array(*series).alias("values")
        )
        .select("load_date", F.posexplode("values").alias("series", "value"))
        .groupBy("load_date", "series")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(value)).alias("n_null"),
            F.count_if(value == 0).alias("n_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(F.abs(value)).alias("mean_abs"),
        )
        .withColumn("series", name_at("series", series))
    )


def weather_revisions(
    weather: DataFrame, series: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Summarize changes between consecutive vintages of each hour, by series and lead days."""
    vintages = weather.select(
        "gtp", "datetime_msc", "loadtime", F.array(*series).alias("values")
    )
    vintage_pairs = (
        Series.split(vintages, ["gtp", "datetime_msc"], "loadtime")
        .keep_greatest("values")
        .with_previous("values", into="earlier")
        .filter(F.col("earlier").isNotNull())
    )
    change = F.col("change")
    return (
        vintage_pairs.withColumn("lead_days", _lead_days())
        .select(
            "lead_days",
            "earlier",
            F.posexplode_outer("values").alias("series", "value"),
        )
        .withColumn("change", F.abs(F.col("value") - F.get("earlier", "series")))
        .filter(change.isNotNull())
        .groupBy("series", "lead_days")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(change > 0).alias("n_changed"),
            F.avg(change).alias("mean_abs_change"),
            F.max(change).alias("max_abs_change"),
        )
        .withColumn("series", name_at("series", series))
    )
