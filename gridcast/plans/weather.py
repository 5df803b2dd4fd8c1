"""Plans for selecting weather vintages and auditing loaded weather data."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.clock import RunClock
from gridcast.operators import sketches, vintages, weather_audit
from gridcast.plans.defaults import REPLAYED_RUN, Tables, open_catalog, open_run
from gridcast.schemas import CLOUD_COVER, SUNLIGHT


def latest_vintage(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Return the latest weather vintage per unit and hour loaded within the lookback window."""
    return open_run(spark, tables, clock).vintages


def weather_as_of_forecast(spark: SparkSession, tables: Tables) -> DataFrame:
    """As-of join each stored forecast to the sunlight and cloud cover predicted at issue time."""
    catalog = open_catalog(spark, tables)
    series = [SUNLIGHT, CLOUD_COVER]
    return vintages.weather_as_of(
        catalog.read("forecasts"), catalog.read("weather"), series
    )


def weather_load_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count weather rows, units, loads, incomplete loads, duplicates and late rows per day."""
    return weather_audit.weather_load_summary(
        open_catalog(spark, tables).read("weather")
    )


def missing_weather_loads(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Find missing or incomplete daily loads in the lookback window that need a backfill."""
    catalog = open_catalog(spark, tables)
    return weather_audit.missing_weather_loads(
        catalog.read("weather"),
        catalog.read("sites"),
        clock.lookback_start.date(),
        clock.run_date,
    )


def weather_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the null count, zero count and range of each weather series per load date."""
    return weather_audit.weather_profile(open_catalog(spark, tables).read("weather"))


def weather_revisions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure the change in each weather series between successive vintages, by lead time."""
    return weather_audit.weather_revisions(open_catalog(spark, tables).read("weather"))


def approx_weather_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute approximate monthly deciles of each weather series to monitor feature drift."""
    return sketches.weather_deciles(open_catalog(spark, tables).read("weather"))
