"""Base class and shared helpers for streaming jobs.

Readings and weather loads can arrive months late and must still be processed, so no watermark
applies and Spark's state store would grow without bound. The jobs keep state in their output tables
instead: each micro-batch rewrites only the affected partitions. A job's ``layout`` determines the
partition size and must not change for an existing job directory.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridcast.sources.upsert import UpsertTable


def stream_writer(
    source_df: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**trigger)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    After a restart, Spark may replay the last micro-batch with the same batch ID, so
    ``apply_batch`` must be idempotent.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._followers: list[Callable[[], None]] = []

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def after_each_batch(self, callback: Callable[[], None]) -> None:
        """Register a callback to run after each batch is applied, before Spark commits it."""
        self._followers.append(callback)

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint if one exists."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply_batch(batch_df, batch_id)
            for callback in self._followers:
                callback()

        return (
            stream_writer(source_df, self.folder, every)
            .foreachBatch(process_batch)
            .start()
        )


def pending_changes(
    derived_table: UpsertTable, sources: Mapping[str, UpsertTable]
) -> tuple[set[str], dict[str, int]]:
    """Return the source partitions changed since the last refresh and the progress to commit.

    The derived table tracks the last applied version of each source, so it catches up even if the
    job stopped between updating a source and updating the derived table.
    """
    applied_versions = derived_table.version().progress
    changed_partitions, progress = set(), {}
    for name, source in sources.items():
        current = source.version()
        changed_partitions |= current.changed_since(
            source.version(applied_versions.get(name, 0))
        )
        progress[name] = current.number
    return changed_partitions, progress
