"""Persist and log job metrics and findings for operators."""

import logging
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.records import RecordFolder
from gridcast.sources.scratch import scratch_path

log = logging.getLogger(__name__)


class Report:
    """Collects the metrics and findings of one run in ``folder``.

    Each topic's metrics are logged and written as a JSON file under ``figures``. Findings can grow
    with the size of the fleet, so they are written as a table and only the row count is logged.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self.folder = folder or scratch_path(spark, "report")
        self.figures: dict[str, dict[str, Any]] = {}
        self._records = RecordFolder(spark, f"{self.folder}/figures")

    def add_figures(self, topic: str, **figures: Any) -> None:
        self._store(topic, figures)
        log.info(
            "%s: %s",
            topic,
            ", ".join(f"{name}={value}" for name, value in figures.items()),
        )

    def add_findings(self, topic: str, df: DataFrame) -> None:
        """Persist rows that need review and log a warning if there are any."""
        path = f"{self.folder}/{topic}"
        df.write.parquet(path)
        n_rows = self._spark.read.schema(df.schema).parquet(path).count()
        self._store(topic, {"n_rows": n_rows})
        if n_rows:
            log.warning("%s: %d, listed in %s", topic, n_rows, path)

    def findings(self, topic: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.folder}/{topic}")

    def stored_figures(self) -> dict[str, dict[str, Any]]:
        """Load the persisted metrics by topic, including those written by other processes."""
        records = map(self._records.get, self._records.names())
        return {record["topic"]: record["figures"] for record in records}

    def _store(self, topic: str, figures: dict[str, Any]) -> None:
        self.figures[topic] = figures
        self._records.put(uuid.uuid4().hex, {"topic": topic, "figures": figures})


def create_report(spark: SparkSession, folder: str) -> Report:
    """Create a report in a unique subdirectory of ``folder``, alongside the job's tables."""
    return Report(spark, f"{folder}/report-{uuid.uuid4().hex}")
