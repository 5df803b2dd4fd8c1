"""JDBC access to SQL tables and queries.

Spark converts JDBC timestamps using the JVM time zone, which shifts wall-clock times. To avoid
this, timestamps are read and written as strings and cast at each end.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from gridcast import schemas
from gridcast.sources.tables import Table, conform_to_schema

BATCH_ROWS = 5000

# Database collations may ignore case or trailing spaces, but unit codes must match exactly.
# Predicate pushdown is therefore disabled, and only time bounds are sent to the database.
_READ_OPTIONS = {"fetchsize": str(BATCH_ROWS), "pushDownPredicate": "false"}

_SPLIT_COLUMN = "split_time"


@dataclass(frozen=True)
class Dialect:
    """SQL templates for quoted identifiers, timestamp-to-string casts and string literals."""

    identifier: str = '"{}"'
    time_as_text: str = "CAST({} AS VARCHAR(29))"
    text: str = "'{}'"


_DIALECTS = {
    "mysql": Dialect("`{}`", "CAST({} AS CHAR)"),
    "mariadb": Dialect("`{}`", "CAST({} AS CHAR)"),
    "sqlserver": Dialect("[{}]", "CONVERT(VARCHAR(27), {}, 121)", "N'{}'"),
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Fields that may contain credentials are excluded from ``repr``.

    ``options`` are Spark JDBC data source options, such as ``user`` and ``password``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    def quote(self, column: str) -> str:
        return self.dialect.identifier.format(column)


@dataclass(frozen=True)
class TimeSplit:
    """Partitions a read into equal time ranges, which spreads even a hot key across partitions.

    ``first`` and ``last`` only determine the partition boundaries. The outer ranges are unbounded,
    so no rows are dropped.
    """

    column: str
    first: datetime
    last: datetime

    def predicates(self, database: Database) -> list[str]:
        n_partitions = database.max_connections
        stride = (self.last - self.first) / n_partitions
        timestamps = sorted(
            {
                (self.first + stride * i).replace(microsecond=0)
                for i in range(1, n_partitions)
            }
        )
        bounds = [time_literal(timestamp) for timestamp in timestamps]
        if not bounds:
            return ["1 = 1"]
        column = database.quote(_SPLIT_COLUMN)
        inner_ranges = (
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]


def time_literal(timestamp: datetime) -> str:
    """Format a timestamp as a SQL string literal, matching Spark so string comparisons work."""
    text = timestamp.isoformat(sep=" ")
    return f"'{text.rstrip('0') if timestamp.microsecond else text}'"


def _time_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if column.dataType == schemas.TIME]


def scan_query(
    spark: SparkSession,
    database: Database,
    sql: str,
    schema: StructType,
    split: TimeSplit | None = None,
) -> DataFrame:
    """Run a query in the database and validate the result against the declared schema.

    Numeric columns are cast to the declared numeric type; other mismatches raise an error.
    """
    quote = database.quote
    time_columns = _time_columns(schema)
    select_exprs = [
        (
            f"{database.dialect.time_as_text.format(quote(name))} AS {quote(name)}"
            if name in time_columns
            else quote(name)
        )
        for name in schema.names
    ]
    if split:
        select_exprs.append(f"{quote(split.column)} AS {quote(_SPLIT_COLUMN)}")
    raw_df = spark.read.jdbc(
        database.url,
        f"(SELECT {', '.join(select_exprs)} FROM ({sql}) matching) sent",
        predicates=split.predicates(database) if split else None,
        properties={**_READ_OPTIONS, **database.options},
    ).select(*schema.names)

    def should_cast(actual: StructField, expected: StructField) -> bool:
        dtypes = (actual.dataType, expected.dataType)
        return expected.name in time_columns or all(
            isinstance(dtype, NumericType) for dtype in dtypes
        )

    casts = {
        expected.name: F.col(expected.name).cast(expected.dataType)
        for actual, expected in zip(raw_df.schema, schema, strict=True)
        if should_cast(actual, expected)
    }
    return conform_to_schema(raw_df.withColumns(casts), schema)


class SqlTable(Table):
    """A table in a SQL database. Set ``split_by`` to a timestamp column to partition large reads.

    ``column_types`` overrides the default SQL types if Spark has to create the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        split_by: str | None = None,
        column_types: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, schema)
        self.database = database
        self.name = name
        self._split_by = split_by
        self._column_types = dict.fromkeys(_time_columns(schema), "VARCHAR(26)")
        self._column_types.update(column_types or {})

    def read(self) -> DataFrame:
        return self._scan("1 = 1")

    def read_between(
        self,
        time_column: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        predicates = [
            f"{self.database.quote(time_column)} {operator} {time_literal(bound)}"
            for operator, bound in ((">=", since), ("<=", until))
            if bound is not None
        ]
        return self._scan(" AND ".join(predicates)) if predicates else self.read()

    def read_season(
        self,
        time_column: str,
        since: datetime,
        until: datetime,
        months: Collection[int],
    ) -> DataFrame:
        """Push down each month as a time range predicate for every year since the earliest row."""
        column, (earliest, _) = self.database.quote(time_column), self._span(
            time_column, f"FROM {self.name}"
        )
        predicates = [f"{column} >= {time_literal(since)}"] + [
            f"{column} >= {time_literal(datetime(year, month, 1))} AND "
            f"{column} < {time_literal(datetime(year + month // 12, month % 12 + 1, 1))}"
            for year in range((earliest or since).year, since.year + 1)
            for month in sorted(months)
        ]
        return self._scan(
            f"{column} <= {time_literal(until)} AND ({' OR '.join(predicates)})"
        )

    def append(self, df: DataFrame) -> None:
        """Insert rows in batches, with one transaction per task so a failed task writes no rows.

        Writes are at-least-once: if an executor is lost after committing but before reporting
        success, the task's rows are duplicated. Jobs reading weather and forecasts deduplicate them.
        """
        string_casts = {
            name: F.col(name).cast("string") for name in _time_columns(self.schema)
        }
        max_connections = self.database.max_connections
        options = {"batchsize": str(BATCH_ROWS), "numPartitions": str(max_connections)}
        if self._column_types:
            column_defs = (
                f"{name} {sql_type}" for name, sql_type in self._column_types.items()
            )
            options["createTableColumnTypes"] = ", ".join(column_defs)
        writer = conform_to_schema(df, self.schema).withColumns(string_casts).write
        writer.jdbc(
            self.database.url, self.name, "append", {**options, **self.database.options}
        )

    def _scan(self, condition: str) -> DataFrame:
        from_clause = f"FROM {self.name} WHERE {condition}"
        split = self._split(from_clause) if self._split_by else None
        return scan_query(
            self.spark, self.database, f"SELECT * {from_clause}", self.schema, split
        )

    def _span(
        self, column: str, from_clause: str
    ) -> tuple[datetime | None, datetime | None]:
        quoted_column, min_alias, max_alias = map(
            self.database.quote, (column, "earliest", "latest")
        )
        sql = f"SELECT MIN({quoted_column}) AS {min_alias}, MAX({quoted_column}) AS {max_alias} {from_clause}"
        bounds_schema = schemas.columns(earliest=schemas.TIME, latest=schemas.TIME)
        return tuple(scan_query(self.spark, self.database, sql, bounds_schema).first())

    def _split(self, from_clause: str) -> TimeSplit | None:
        earliest, latest = self._span(self._split_by, from_clause)
        return TimeSplit(self._split_by, earliest, latest) if earliest else None
