"""Streaming jobs that score incoming weather data and track forecast accuracy."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast import schemas
from gridcast.model.ensemble import Ensemble
from gridcast.model.features import select_features
from gridcast.operators.datasets import add_time_and_capacity_features
from gridcast.operators.forecasts import (
    current_forecasts,
    daily_metrics,
    forecast_errors,
    merge_daily_metrics,
)
from gridcast.operators.lookup import Lookup
from gridcast.operators.metering import MeterChannels
from gridcast.sources.tables import FileTable, Table, conform_to_schema
from gridcast.sources.upsert import UnitLayout
from gridcast.streaming.base import StreamJob, pending_changes, stream_writer

_BUCKET_METRICS = StructType(
    [*schemas.DAILY_METRICS, *schemas.columns(bucket=schemas.LONG)]
)


class ForecastMetricsStream(StreamJob):
    """Incrementally updates each model's daily error metrics as forecasts and reruns arrive.

    Errors are stored per current forecast, so a rerun replaces the previous forecast's contribution
    to a day instead of double-counting it. Metrics are stored per unit bucket and merged on read.
    Only readings for the dates in a batch are read, and forecasts with no actuals for their hour
    at processing time are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: MeterChannels,
        readings: Table,
        layout: UnitLayout = UnitLayout(),
    ):
        super().__init__(folder)
        self._meters = meters
        self._readings = readings
        self._bucket = layout.bucket().alias("bucket")
        self._errors = layout.table(
            spark, f"{folder}/errors", schemas.FORECAST_ERRORS, "dt"
        )
        self.table = layout.table(
            spark, f"{folder}/metrics", _BUCKET_METRICS, "target_date", F.col("bucket")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._errors.merge(batch_df, self._add_errors)
        changed_partitions, progress = pending_changes(
            self.table, {"errors": self._errors}
        )
        if changed_partitions:
            metrics_df = daily_metrics(
                self._errors.read(changed_partitions), self._bucket
            )
            self.table.replace(changed_partitions, metrics_df, progress)

    def read(self) -> DataFrame:
        return merge_daily_metrics(self.table.read())

    def _add_errors(self, existing_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
        days = [
            day for (day,) in forecasts_df.select(F.to_date("dt")).distinct().collect()
        ]
        actuals_df = self._meters.hourly_actuals(self._readings.read_days("dt", days))
        return current_forecasts(
            existing_df.unionByName(forecast_errors(forecasts_df, actuals_df))
        )


class ScoringStream:
    """Appends a raw prediction for each incoming weather row.

    ``train_fn`` is called only if no ensemble is saved under ``folder``, so a restart reuses the
    same model. Scoring is stateless, and Spark's file sink writes each batch exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        capacity: DataFrame,
        train_fn: Callable[[], Ensemble],
    ):
        self.folder = folder
        self._capacity = Lookup(capacity)
        self.table = FileTable(spark, f"{folder}/predictions", schemas.PREDICTIONS)
        self.ensemble = Ensemble.load_or_train(spark, f"{folder}/model", train_fn)

    def start(self, weather_df: DataFrame, every: str | None = None) -> StreamingQuery:
        features = select_features(
            add_time_and_capacity_features(weather_df, self._capacity.rows)
        )
        predictions = conform_to_schema(
            self.ensemble.predict(features), self.table.schema
        )
        return stream_writer(predictions, self.folder, every).start(
            self.table.path, "parquet"
        )

    def read(self) -> DataFrame:
        return self.table.read()
