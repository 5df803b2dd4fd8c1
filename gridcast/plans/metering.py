"""Plans for metered output: hourly actuals, output envelopes and meter data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.clock import RunClock
from gridcast.jobs.inputs import RolledUpInputs, load_all_actuals, load_meters
from gridcast.operators import datasets, envelopes, meter_audit, metering, sketches
from gridcast.plans.defaults import REPLAYED_RUN, Tables, open_catalog, open_run
from gridcast.sources import meter_database
from gridcast.sources.jdbc import Database


def generation_channels(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map meter channels to units, with an exclusion reason for each unmapped channel."""
    read = open_catalog(spark, tables).read
    return metering.classify_channels(
        read("points"), read("point_params"), read("denied_units")
    )


def hourly_actuals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return hourly generation per unit in kWh, rounded to the nearest hundred."""
    return load_all_actuals(open_catalog(spark, tables)).select("gtp", "dt", "fact")


def extract_meter_database(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    database: Database | None = None,
) -> DataFrame:
    """Extract the lookback window's energy readings and point names, joined in the database.

    Reads the meter tables from ``database`` if given, otherwise from the catalog's SQL tables.
    """
    catalog = meter_database.with_meter_database(open_catalog(spark, tables), database)
    database, table_names = meter_database.locate_meters(catalog)
    return meter_database.extract_energy_readings(spark, database, clock, table_names)


def unit_capacity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the installed capacity in kW of each forecast unit."""
    return datasets.unit_capacity(open_catalog(spark, tables).read("registry"))


def seasonal_envelope(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Return each unit's maximum output to date by month of year and hour of day."""
    return open_run(spark, tables, clock).seasonal_envelope


def recent_envelope(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Return each unit's maximum output by hour of day over the last weeks of its training set."""
    return open_run(spark, tables, clock).recent_envelope


def rolling_ceilings(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Compute the ceiling for every historical metered hour, as of the previous day's run."""
    actuals = load_all_actuals(open_catalog(spark, tables))
    return envelopes.rolling_ceilings(actuals, clock.as_of.hour, clock.recent_days)


def ceiling_breaches(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Summarize actual output above the forecast ceiling per unit and month."""
    return envelopes.ceiling_breaches(rolling_ceilings(spark, tables, clock))


def interpolate_readings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fill nulls in each channel's readings by linear interpolation."""
    return meter_audit.interpolate_readings(
        open_catalog(spark, tables).read("readings")
    )


def meter_quality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each channel's nulls, duplicates, conflicts and gaps, which distort hourly sums."""
    catalog = open_catalog(spark, tables)
    return meter_audit.meter_quality(
        catalog.read("readings"), catalog.read("point_params")
    )


def partial_meter_hours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find hourly totals that are missing some of the unit's channels or half-hour intervals."""
    catalog = open_catalog(spark, tables)
    meters = load_meters(catalog)
    readings = meter_database.output_readings(catalog, meters).read()
    return meter_audit.partial_hours(readings, meters)


def actuals_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find ranges of consecutive hours missing from each unit's actuals."""
    return meter_audit.actuals_gaps(load_all_actuals(open_catalog(spark, tables)))


def suspected_outages(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Find periods in which a unit generated nothing despite a positive seasonal envelope."""
    inputs = RolledUpInputs.build(open_catalog(spark, tables), clock)
    return meter_audit.suspected_outages(inputs.rolled_up, inputs.seasonal_envelope)


def monthly_output(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate metered hours, energy, peak output and capacity factor per unit and month."""
    actuals = load_all_actuals(open_catalog(spark, tables))
    return meter_audit.monthly_output(actuals, unit_capacity(spark, tables))


def approx_reading_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the median and upper quantiles of readings per channel and hour of day."""
    return sketches.reading_quantiles(open_catalog(spark, tables).read("readings"))


def approx_meter_coverage(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Estimate the distinct count of reporting channels for each day and its lookback window."""
    readings = open_catalog(spark, tables).read("readings")
    return sketches.meter_coverage(readings, clock.lookback_days)
