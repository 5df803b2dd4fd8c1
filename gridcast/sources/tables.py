"""Append-only tables with declared schemas."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast import schemas
from gridcast.functions.calendar import within
from gridcast.sources.records import is_file, list_names, path_exists

LOAD_DATE = "load_date"
FILES_PER_BATCH = 10_000


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, raising if any is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name.lower(), 'missing')}, not {expected}"
        for field in schema
        if actual_types.get(field.name.lower())
        != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise ValueError(
            f"rows do not match the declared schema: {'; '.join(mismatches)}"
        )
    return df.selectExpr(*(f"`{name}` AS `{name}`" for name in schema.names))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).where(F.lit(False))


def small_frame(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from small local data (e.g. a learning curve) without a Python worker."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


class Table(ABC):
    """Storage-agnostic interface for reading and appending to a table."""

    def __init__(self, spark: SparkSession, schema: StructType):
        self.spark = spark
        self.schema = schema

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows. Columns not used downstream are pruned."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append the declared columns of ``df``, leaving existing rows unchanged."""

    def read_between(
        self,
        time_col: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read rows where ``time_col`` is between ``since`` and ``until``, inclusive."""
        return self.read().where(within(time_col, since, until))

    def read_season(
        self, time_col: str, since: datetime, until: datetime, months: Collection[int]
    ) -> DataFrame:
        """Read rows in the inclusive time range, plus earlier rows in the given calendar months."""
        day = self.day_of(time_col)
        is_recent = (day >= since.date()) & within(time_col, since)
        return self.read_between(time_col, until=until).where(
            is_recent | F.month(day).isin(*months)
        )

    def read_days(self, time_col: str, days: Collection[date]) -> DataFrame:
        """Read rows where ``time_col`` falls on one of ``days``, which need not be contiguous."""
        if not days:
            return empty_frame(self.spark, self.schema)
        since = datetime.combine(min(days), datetime.min.time())
        until = datetime.combine(max(days), datetime.max.time())
        return self.read_between(time_col, since, until).where(
            self.day_of(time_col).isin(*days)
        )

    def day_of(self, time_col: str) -> Column:
        """Return the date expression for ``time_col`` that allows the most data skipping."""
        return F.to_date(time_col)

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table as a stream, starting with its existing rows."""
        raise NotImplementedError(f"a {type(self).__name__} cannot be read as a stream")


class FileTable(Table):
    """A table backed by a Parquet file or a directory of Parquet files."""

    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, schema)
        self.path = path

    def exists(self) -> bool:
        """Return whether the table's path exists. Reading a missing table raises an error."""
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **self.options
        )

    def append(self, df: DataFrame) -> None:
        if is_file(self.spark, self.path):
            raise ValueError(
                f"{self.path} is a single file; only a folder of files takes appends"
            )
        writer = conform_to_schema(df, self.schema).write.options(**self.options)
        writer.save(self.path, self.file_format, "append")

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        path = self.path
        if is_file(self.spark, path):
            # The streaming file source needs a directory or glob, so match a single file by glob.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **self.options
        )
        return reader.load(path, self.file_format, self.schema)


class JsonLinesTable(FileTable):
    """A JSON Lines landing directory. Preserves microseconds and fails on malformed records."""

    file_format = "json"
    options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    }


class DailyTable(FileTable):
    """A Parquet table partitioned by load date, so lookback reads prune older partitions.

    Use this for large tables: Spark cannot skip Parquet row groups when filtering on a
    ``TIMESTAMP_NTZ`` column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, load_time: str
    ):
        partition_schema = schemas.columns(**{LOAD_DATE: schemas.DATE})
        super().__init__(spark, path, StructType([*schema, *partition_schema]))
        self.load_time = load_time

    def read_between(
        self,
        time_col: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read a time range, using explicit partition paths to avoid a full file listing."""
        if time_col != self.load_time or not self.exists():
            return super().read_between(time_col, since, until)
        bounds = (since or datetime.min, until or datetime.max)
        first, last = (f"{LOAD_DATE}={bound.date()}" for bound in bounds)
        partitions = [
            name for name in list_names(self.spark, self.path) if first <= name <= last
        ]
        if not partitions:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in partitions))
        return df.where(within(time_col, since, until))

    def day_of(self, time_col: str) -> Column:
        return (
            F.col(LOAD_DATE) if time_col == self.load_time else super().day_of(time_col)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing so small partitions get one file and large ones span tasks."""
        dated_df = conform_to_schema(
            df.withColumn(LOAD_DATE, F.to_date(self.load_time)), self.schema
        )
        dated_df.hint("rebalance", LOAD_DATE).write.parquet(
            self.path, "append", LOAD_DATE
        )


class ShallowCopy(Table):
    """A writable shallow clone that shares the source table's files without modifying them.

    No data is copied, so it supports dry runs on tables of any size.
    """

    def __init__(self, original: Table, path: str, schema: StructType):
        super().__init__(original.spark, schema)
        self.original = original
        self.added = FileTable(original.spark, path, schema)

    def read(self) -> DataFrame:
        return conform_to_schema(self.original.read(), self.schema).unionByName(
            self.read_added()
        )

    def read_between(
        self,
        time_col: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        base_df = conform_to_schema(
            self.original.read_between(time_col, since, until), self.schema
        )
        return base_df.unionByName(
            self.read_added().where(within(time_col, since, until))
        )

    def read_added(self) -> DataFrame:
        """Read the rows appended since the clone was created."""
        return (
            self.added.read()
            if self.added.exists()
            else empty_frame(self.spark, self.schema)
        )

    def append(self, df: DataFrame) -> None:
        self.added.append(df)
