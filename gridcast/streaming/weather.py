"""Streaming jobs that ingest weather API replies and maintain the latest forecast vintages."""

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas
from gridcast.jobs.maintenance import CurrentWeather
from gridcast.operators.aliases import resolve_weather_sources
from gridcast.operators.lookup import Lookup
from gridcast.operators.replies import (
    hourly_lines,
    judge_replies,
    rejected_replies,
    weather_by_reply,
)
from gridcast.operators.vintages import WEATHER_KEY
from gridcast.sources.journal import Journal, find_new_rows
from gridcast.sources.tables import DailyTable, conform_to_schema
from gridcast.sources.upsert import UnitLayout
from gridcast.streaming.base import StreamJob

_SEEN_REPLIES = schemas.columns(reply_id=schemas.LONG, fetched_at=schemas.TIME)


class WeatherIngestStream(StreamJob):
    """Ingests each reply as weather rows for its site's units and their aliases.

    Rejected replies go to ``quarantine``. All reply IDs are stored, partitioned by fetch date, so
    arbitrarily late duplicates can be detected by scanning only that date's partition. Sites and
    aliases are resolved once, when the job is created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sites: DataFrame, aliases: DataFrame
    ):
        super().__init__(folder)
        self._spark = spark
        self._sources = Lookup(resolve_weather_sources(sites, aliases))
        self._seen = DailyTable(spark, f"{folder}/seen", _SEEN_REPLIES, "fetched_at")
        self.weather = DailyTable(
            spark, f"{folder}/weather", schemas.WEATHER_BY_REPLY, "loadtime"
        )
        self.quarantine = DailyTable(
            spark, f"{folder}/quarantine", schemas.QUARANTINE, "fetched_at"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(self._spark, f"{self.folder}/batches/{batch_id}")
        if self._seen.exists():
            batch_df = find_new_rows(self._seen, batch_df, ["reply_id"], "fetched_at")
        validated_df = judge_replies(batch_df).persist()
        weather_df = weather_by_reply(hourly_lines(validated_df), self._sources.rows)
        seen_df = validated_df.select(*_SEEN_REPLIES.names).distinct()
        rejected_df = rejected_replies(validated_df)
        try:
            journal.append_once(
                "quarantine", self.quarantine, rejected_df, ["reply_id"], "fetched_at"
            )
            key_columns = ["reply_id", *WEATHER_KEY]
            journal.append_once(
                "weather", self.weather, weather_df, key_columns, "loadtime"
            )
            # Write the seen IDs last so a replayed batch does not treat its own replies as duplicates.
            journal.append_once("seen", self._seen, seen_df, ["reply_id"], "fetched_at")
        finally:
            validated_df.unpersist()

    def read(self) -> DataFrame:
        return conform_to_schema(self.weather.read(), schemas.WEATHER_BY_REPLY)


class LatestVintageStream(StreamJob):
    """Upserts the latest weather for each unit and hour. Batch merges are idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: UnitLayout = UnitLayout()
    ):
        super().__init__(folder)
        self.table = CurrentWeather(spark, f"{folder}/current_weather", layout)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add_loads(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
