"""Streaming jobs that compute hourly actuals and seasonal maxima from meter readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast import schemas
from gridcast.operators.envelopes import seasonal_envelope
from gridcast.operators.metering import (
    MeterChannels,
    merge_hourly_sums,
    round_hourly_sums,
)
from gridcast.sources.upsert import UnitLayout, UpsertTable
from gridcast.streaming.base import StreamJob, pending_changes


class HourlyActualsStream(StreamJob):
    """Maintains each unit's hourly output, including arbitrarily late readings.

    Sums are stored unrounded so that rounding applies only to each hour's total. Addition is not
    idempotent, so the last applied batch ID is committed together with the sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: MeterChannels,
        layout: UnitLayout = UnitLayout(),
    ):
        super().__init__(folder)
        self._meters = meters
        self.sums = layout.table(
            spark, f"{folder}/hourly_sums", schemas.HOURLY_SUMS, "hour_start"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.sums.version().progress.get("batch", -1):
            self.sums.merge(
                self._meters.hourly_sums(batch_df),
                lambda existing_df, new_df: merge_hourly_sums(
                    existing_df.unionByName(new_df)
                ),
                progress={"batch": batch_id},
            )

    def read(self) -> DataFrame:
        return round_hourly_sums(self.sums.read())


class SeasonalEnvelopeStream:
    """Maintains the seasonal maxima as readings arrive.

    A late negative reading can reduce the hourly sum that set a maximum, so maxima cannot be merged
    incrementally. Instead, each (calendar month, unit bucket) partition affected by a batch is
    recomputed from the stored hourly sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: MeterChannels,
        layout: UnitLayout = UnitLayout(),
    ):
        if layout.period == "week":
            raise ValueError("a period must lie within one month")
        self._hours = HourlyActualsStream(spark, folder, meters, layout)
        self._hours.after_each_batch(self._refresh)
        partition_key = F.format_string("%02d_%d", "month", layout.bucket())
        self.table = UpsertTable(
            spark,
            f"{folder}/envelope",
            schemas.SEASONAL_ENVELOPE,
            partition_key,
            shared_prefix=len("mm"),
        )

    def start(self, readings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._hours.start(readings_df, every)

    def read(self) -> DataFrame:
        return self.table.read()

    def _refresh(self) -> None:
        sums_table = self._hours.sums
        changed_partitions, progress = pending_changes(self.table, {"sums": sums_table})
        if target_partitions := set(map(_season_partition, changed_partitions)):
            source_partitions = {
                p
                for p in sums_table.version().folders
                if _season_partition(p) in target_partitions
            }
            envelope_df = seasonal_envelope(
                round_hourly_sums(sums_table.read(source_partitions))
            )
            self.table.replace(target_partitions, envelope_df, progress)


def _season_partition(partition: str) -> str:
    """Map an hourly sums partition to its (calendar month, bucket) partition key."""
    period_start, bucket = partition.split("_")
    return f"{datetime.fromisoformat(period_start):%m}_{bucket}"
