"""Streaming job that builds labelled training rows from weather and meter readings."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridcast import schemas
from gridcast.operators.datasets import training_set
from gridcast.operators.metering import MeterChannels, round_hourly_sums
from gridcast.sources.upsert import UnitLayout
from gridcast.streaming.base import pending_changes
from gridcast.streaming.metering import HourlyActualsStream
from gridcast.streaming.weather import LatestVintageStream


class TrainingRowsStream:
    """Joins each hour's latest weather to its metered output, regardless of arrival order.

    Both inputs receive updates, and a stream-stream join cannot retract emitted rows. Each stream
    is therefore materialized to its own table, and partitions that change in either are rejoined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: MeterChannels,
        capacity: DataFrame,
        layout: UnitLayout = UnitLayout(),
    ):
        self._capacity = capacity
        self._weather = LatestVintageStream(spark, f"{folder}/weather", layout)
        self._actuals = HourlyActualsStream(spark, f"{folder}/actuals", meters, layout)
        self._weather.after_each_batch(self._refresh)
        self._actuals.after_each_batch(self._refresh)
        self._one_writer = threading.Lock()
        path = f"{folder}/training"
        self.table = layout.table(spark, path, schemas.TRAINING_ROWS, "datetime_msc")

    def start(
        self, weather_df: DataFrame, readings_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return [
            self._weather.start(weather_df, every),
            self._actuals.start(readings_df, every),
        ]

    def read(self) -> DataFrame:
        return self.table.read()

    def _refresh(self) -> None:
        weather_table = self._weather.table
        sums_table = self._actuals.sums
        with self._one_writer:
            changed, progress = pending_changes(
                self.table, {"weather": weather_table, "sums": sums_table}
            )
            # Neither input drops partitions, so a partition missing from either has no output rows.
            partitions = (
                changed
                & weather_table.version().folders.keys()
                & sums_table.version().folders.keys()
            )
            if partitions:
                actuals_df = round_hourly_sums(sums_table.read(partitions))
                training_df = training_set(
                    weather_table.read(partitions), actuals_df, self._capacity
                )
                self.table.replace(partitions, training_df, progress)
