"""Materialize intermediate tables in shared scratch storage and clean them up after use."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.records import remove_folder
from gridcast.sources.scratch import scratch_path

_WRITE_CONF = {
    # Delete shuffle files as soon as a query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
}
# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


@contextmanager
def _temporary_write_conf(spark: SparkSession) -> Iterator[None]:
    """Apply the ``_WRITE_CONF`` settings the session has not set, while any thread is writing."""
    with _ref_counts_lock:
        managed_keys = [
            k
            for k in _WRITE_CONF
            if _ref_counts[spark, k] or not spark.conf.get(k, None)
        ]
        for key in managed_keys:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, _WRITE_CONF[key])
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    spark.conf.unset(key)


def _write(df: DataFrame, path: str) -> DataFrame:
    with _temporary_write_conf(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to a table that is not cleaned up, since a returned DataFrame reads it."""
    return _write(df, scratch_path(df.sparkSession, name))


class Workspace:
    """A temporary directory for an operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = scratch_path(spark, name)
        self._n_tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the context exits."""
        self._n_tables += 1
        return _write(df, f"{self._folder}/{self._n_tables}")

    def store_by(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Materialize ``df`` bucketed by ``key``, so grouping or joining on it won't shuffle ``df``.

        Bucketing metadata requires a catalog table. It is dropped immediately; the files remain.
        """
        self._n_tables += 1
        name = f"gridcast_{uuid.uuid4().hex}"
        path = f"{self._folder}/{self._n_tables}"
        writer = df.write.bucketBy(min(max(n_buckets, 1), _MAX_BUCKETS), key)
        with _temporary_write_conf(self._spark):
            writer.saveAsTable(name, "parquet", path=path)
        try:
            return self._spark.table(name)
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        remove_folder(self._spark, self._folder)
