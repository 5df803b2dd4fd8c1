"""Extraction from the metering system's SQL database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridcast.clock import RunClock
from gridcast.functions.units import GENERATION_POINT_PATTERN
from gridcast.operators.metering import ENERGY_PARAM, MAX_INLINE_DENIED, MeterChannels
from gridcast.schemas import INPUTS, LONG, NAMED_READINGS, READINGS, columns
from gridcast.sources.catalog import Catalog
from gridcast.sources.jdbc import (
    Database,
    SqlTable,
    TimeSplit,
    scan_query,
    time_literal,
)
from gridcast.sources.tables import Table

METER_TABLES = ("points", "point_params", "readings")

_ENERGY_READINGS = """
    SELECT p.{id_point}, p.{pointname}, r.{id_pp}, r.{dt}, r.{val}
    FROM {tables.readings} r
    JOIN {tables.point_params} c ON c.{id_pp} = r.{id_pp}
    JOIN {tables.points} p ON p.{id_point} = c.{id_point}
    WHERE c.{id_param} = {energy} AND r.{dt} >= {since}
"""

_OUTPUT_CHANNELS = """
    SELECT c.{id_pp}
    FROM {tables.point_params} c JOIN {tables.points} p ON p.{id_point} = c.{id_point}
    WHERE c.{id_param} = {energy}
"""

_CHANNEL_READINGS = """(
    SELECT r.{id_pp}, r.{dt}, r.{val} FROM {tables.readings} r WHERE r.{id_pp} IN ({channels})
) output_readings"""


@dataclass(frozen=True)
class MeterTables:
    """Names of the three meter tables in the database."""

    points: str = "points"
    point_params: str = "point_params"
    readings: str = "readings"


def locate_meters(catalog: Catalog) -> tuple[Database, MeterTables] | None:
    """Return the database and meter table names, or None unless all three share a database."""
    tables = list(map(catalog.table, METER_TABLES))
    if all(
        isinstance(t, SqlTable) and t.database == tables[0].database for t in tables
    ):
        return tables[0].database, MeterTables(*(table.name for table in tables))
    return None


def with_meter_database(catalog: Catalog, database: Database | None) -> Catalog:
    """Return a catalog with its meter tables in ``database``, or in the one already configured."""
    if database:
        tables = (
            SqlTable(catalog.spark, database, name, INPUTS[name])
            for name in METER_TABLES
        )
        return catalog.with_tables(**{table.name: table for table in tables})
    if not locate_meters(catalog):
        raise ValueError(f"name a database, or locate {', '.join(METER_TABLES)} in one")
    return catalog


def _quoted_columns(database: Database) -> dict[str, str]:
    return {name: database.quote(name) for name in (*NAMED_READINGS.names, "id_param")}


def output_readings(catalog: Catalog, meters: MeterChannels) -> Table:
    """Return the readings to aggregate, pushing the output channel filter down when possible.

    A metering database joins the three tables and filters by parameter, point name and denied code.
    Its collation may differ from Spark's, so ``meters`` filters the results again, and a predicate
    is pushed down only after checking against the points that it drops no active channel.
    """
    if not (location := locate_meters(catalog)):
        return catalog.table("readings")
    database, tables = location
    quoted = _quoted_columns(database)
    literal = database.dialect.text.format
    codes = [row.gtp for row in catalog.read("denied_units").take(MAX_INLINE_DENIED)]
    col = f"p.{quoted['pointname']}"
    name_filter = f" AND {col} LIKE {literal(GENERATION_POINT_PATTERN)}"
    code_filter = "".join(
        f" AND {col} NOT LIKE {literal(f'%{c}%')}" for c in codes if c.isalnum()
    )

    def covers_active_channels(sql: str) -> bool:
        matched_df = scan_query(catalog.spark, database, sql, columns(id_pp=LONG))
        return meters.channels.rows.select("id_pp").subtract(matched_df).isEmpty()

    channels_sql = _OUTPUT_CHANNELS.format(tables=tables, energy=ENERGY_PARAM, **quoted)
    candidate_queries = (
        channels_sql + name_filter + code_filter,
        channels_sql + name_filter,
    )
    channels_sql = next(filter(covers_active_channels, candidate_queries), channels_sql)
    subquery = _CHANNEL_READINGS.format(tables=tables, channels=channels_sql, **quoted)
    return SqlTable(catalog.spark, database, subquery, READINGS, split_by="dt")


def extract_energy_readings(
    spark: SparkSession,
    database: Database,
    clock: RunClock,
    tables: MeterTables | None = None,
) -> DataFrame:
    """Extract all energy readings since the start of the lookback window, with their point names.

    Joins and filters are pushed down to the database, so only matching rows cross the network.
    The read is partitioned by time range across multiple connections.
    """
    sql = _ENERGY_READINGS.format(
        tables=tables or MeterTables(),
        energy=ENERGY_PARAM,
        since=time_literal(clock.lookback_start),
        **_quoted_columns(database),
    )
    split = TimeSplit("dt", clock.lookback_start, clock.as_of)
    return scan_query(spark, database, sql, NAMED_READINGS, split)
