"""Defaults and helpers for plans called with only a table directory."""

from datetime import datetime

from pyspark.sql import SparkSession

from gridcast.clock import RunClock
from gridcast.jobs.inputs import RunInputs
from gridcast.sources.catalog import Catalog

# The run that plans replay unless they are given another clock.
REPLAYED_RUN = RunClock(datetime(2024, 4, 30, 12))

BACKTEST_DAYS = 3
HOLD_OUT_DAYS = 7

# A directory containing each table as ``<name>.parquet``, or a catalog of tables in any location.
Tables = str | Catalog


def open_catalog(spark: SparkSession, tables: Tables) -> Catalog:
    return tables if isinstance(tables, Catalog) else Catalog(spark, tables)


def open_run(spark: SparkSession, tables: Tables, clock: RunClock) -> RunInputs:
    """Return the run's point-in-time inputs as of the clock's timestamp."""
    return RunInputs(open_catalog(spark, tables), clock)
