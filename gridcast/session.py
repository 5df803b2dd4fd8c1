"""Spark configuration tuned for these tables. It affects performance only, never results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Weather rows have 49 columns. Whole-stage codegen on them produces one huge method that runs
    # no faster and takes the JVM ten seconds or more to compile, per stage and executor.
    "spark.sql.codegen.maxFields": "40",
    # Hourly series are about 20x smaller in Parquet than in memory. Without these settings, Spark
    # broadcasts millions of rows from a small file and reads that file in a single task.
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.files.openCostInBytes": "512k",
}

# These can be set only before the session starts.
STARTUP_SETTINGS = {
    # Disable two unused features that slow down planning for every query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # A run generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# Above the generated bytecode size for narrow rows, but below that for wide weather rows.
_NARROW_METHOD_BYTES = "2000"

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group. At this many partitions, a task sorts its remaining rows.
_MAX_OPEN_FILES = "8"

_codegen_override_counts: Counter[SparkSession] = Counter()
_codegen_lock = threading.Lock()


@contextmanager
def wide_steps_unfused(spark: SparkSession) -> Iterator[None]:
    """Disable whole-stage codegen for wide rows, even in a session without ``SQL_DEFAULTS``.

    Until JIT compilation finishes, the JVM interprets the generated method at a tenth of the speed.
    Contexts may overlap across threads. A user-configured limit is left unchanged.
    """
    with _codegen_lock:
        if (
            owns_override := spark in _codegen_override_counts
            or spark.conf.get(_METHOD_LIMIT, None) is None
        ):
            spark.conf.set(_METHOD_LIMIT, _NARROW_METHOD_BYTES)
            _codegen_override_counts[spark] += 1
    try:
        yield
    finally:
        if owns_override:
            with _codegen_lock:
                _codegen_override_counts[spark] -= 1
                if not _codegen_override_counts[spark]:
                    del _codegen_override_counts[spark]
                    spark.conf.unset(_METHOD_LIMIT)


@contextmanager
def folders_written_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that tasks writing few partitions skip the sort.

    Otherwise a task buffers all its rows uncompressed to sort them by output partition, even if
    there is only one. A user-configured limit is left unchanged.
    """
    with _codegen_lock:
        if owns_override := spark.conf.get(_OPEN_FILES, None) is None:
            spark.conf.set(_OPEN_FILES, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        if owns_override:
            spark.conf.unset(_OPEN_FILES)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` to a session without overriding explicitly set values."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. Master, memory, etc. come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return apply_defaults(builder.getOrCreate())
