"""Journal of completed job steps, used to skip them after a restart."""

import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.sources.records import RecordFolder
from gridcast.sources.tables import Table


def find_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], load_time: str
) -> DataFrame:
    """Return the rows not yet in the table, scanning only the load time range of ``df``."""
    start, end = df.agg(F.min(load_time), F.max(load_time)).first()
    if start is None:
        return df
    return df.join(
        table.read_between(load_time, start, end), [*keys, load_time], "left_anti"
    )


class Journal:
    """Tracks the progress of a single run in a dedicated directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._steps = RecordFolder(spark, f"{folder}/steps")

    def is_done(self, step: str) -> bool:
        return step in self._steps

    def note_once(
        self, step: str, compute: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Return a step's persisted values, calling ``compute`` only if none exist yet."""
        if not self.is_done(step):
            self._steps.put(step, compute())
        return self._steps.get(step)

    def compute_once(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's persisted DataFrame, calling ``compute`` only if none exists yet."""
        if not self.is_done(step):
            df = compute()
            output_dir = f"{step}-{uuid.uuid4().hex}"
            df.write.parquet(f"{self._folder}/{output_dir}")
            self._steps.put(
                step, {"folder": output_dir, "schema": df.schema.jsonValue()}
            )
        metadata = self._steps.get(step)
        reader = self._spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(f"{self._folder}/{metadata['folder']}")

    def append_once(
        self,
        step: str,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        load_time: str,
    ) -> None:
        """Append rows idempotently, so retrying the step never writes duplicates.

        An interrupted append may leave a partial write, in which case the retry appends only the
        missing rows. ``keys`` and ``load_time`` together must uniquely identify a row.
        """
        if self.is_done(step):
            return
        start_marker = f"{step}.started"
        if start_marker in self._steps:
            # An empty append creates the table, in case the previous attempt failed before that.
            table.append(df.limit(0))
            df = find_new_rows(table, df, keys, load_time)
        else:
            self._steps.put(start_marker, {})
        table.append(df)
        self._steps.put(step, {})
