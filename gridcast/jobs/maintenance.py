"""Derived tables that let the daily run avoid rescanning the full history.

Every merge here is idempotent, so it is safe to rerun after a failure.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.clock import RunClock
from gridcast.jobs.inputs import RunInputs
from gridcast.operators.envelopes import SEASON_KEY, seasonal_envelope
from gridcast.operators.lookup import Lookup
from gridcast.operators.ordering import compute_num_partitions, sort_with_row_numbers
from gridcast.operators.vintages import (
    LOAD_KEY,
    VINTAGE_KEY,
    WEATHER_TASK_ROWS,
    latest_vintage,
    flag_superseded,
    deduplicate_vintages,
    repartition_weather,
)
from gridcast.session import folders_written_unsorted
from gridcast.sources.scratch import materialize
from gridcast.sources.tables import FileTable, conform_to_schema
from gridcast.sources.upsert import MONTH_PREFIX, UnitLayout, UpsertTable, by_period

# Spark pads the partition number in a file name to five digits; beyond that, names sort wrongly.
_MAX_ORDERED_FILES = 100_000
# Configs that set the number of partitions for a sort, in order of precedence.
_PARTITION_COUNT_KEYS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)
_MICROSECOND = timedelta(microseconds=1)


class CurrentWeather(UpsertTable):
    """The latest vintage for each unit and hour, partitioned on those keys."""

    def __init__(
        self, spark: SparkSession, path: str, layout: UnitLayout = UnitLayout()
    ):
        partition = layout.partition("datetime_msc")
        super().__init__(spark, path, schemas.WEATHER, partition, MONTH_PREFIX)

    def add_loads(self, weather: DataFrame) -> None:
        """Upsert weather rows in any order: an older vintage never overwrites a newer one.

        A single range shuffle by hour serves both the deduplication and the file layout.
        """

        def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.unionByName(updates)
            n_partitions = compute_num_partitions(
                self.spark, combined.count(), WEATHER_TASK_ROWS
            )
            return latest_vintage(
                combined.repartitionByRange(n_partitions, "datetime_msc", "gtp")
            )

        self.merge(
            conform_to_schema(weather, self.schema), merge_latest, is_laid_out=True
        )


class WeatherStore(UpsertTable):
    """Weather loads partitioned by load week, with compaction to remove redundant rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.WEATHER, by_period("loadtime", "week"))

    def add_loads(self, weather: DataFrame) -> None:
        """Append weather rows. Write tasks receive them grouped by week, so no sort is needed."""
        with folders_written_unsorted(self.spark):
            self.merge(conform_to_schema(weather, self.schema), DataFrame.unionByName)

    def compact(self, keep_from: datetime) -> None:
        """Deduplicate vintages and drop superseded ones loaded before ``keep_from``.

        Only weeks with rows to delete are rewritten, as determined from the key columns alone. The
        final commit is atomic, so an interrupted run leaves the store readable and can be retried.
        """
        # Nearly every key is unique, and a task holds each group in two hash maps and a sort.
        keys = repartition_weather(self.read().select(*VINTAGE_KEY))
        vintages = flag_superseded(keys.groupBy(*VINTAGE_KEY).count(), keep_from)
        redundant = vintages.filter("is_superseded OR count > 1").withColumn(
            "week", self._partition
        )
        redundant_keys = materialize(redundant, "lost-vintages")
        if weeks := {
            week for (week,) in redundant_keys.select("week").distinct().collect()
        }:
            self.revise(
                weeks,
                lambda week, df: _drop_redundant_vintages(
                    df, redundant_keys.filter(redundant_keys.week == week)
                ),
            )
        self.free_own_space()


def _drop_redundant_vintages(
    weather: DataFrame, redundant_keys: DataFrame
) -> DataFrame:
    """Drop duplicate and superseded vintages. Unaffected loads skip the shuffle if possible."""

    def drop_redundant(df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_vintages(repartition_weather(df, VINTAGE_KEY))
        return deduplicated.join(
            redundant_keys.filter("is_superseded"), list(VINTAGE_KEY), "left_anti"
        )

    load_keys = Lookup(redundant_keys.select(*LOAD_KEY).distinct())
    if not load_keys.is_broadcast:
        return drop_redundant(weather)
    unaffected, affected = (
        weather.join(load_keys.rows, list(LOAD_KEY), how) for how in ("anti", "semi")
    )
    return unaffected.unionByName(drop_redundant(affected))


class StoredActuals(UpsertTable):
    """Hourly actuals keyed by unit and ``hour_start``, which late readings cannot change."""

    KEY = ("gtp", "hour_start")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.STORED_ACTUALS, by_period("hour_start", "month")
        )

    def refresh(self, inputs: RunInputs) -> None:
        """Recompute the lookback window to pick up late-arriving readings.

        An empty table gets a full backfill. If the last refresh predates the lookback window, all
        days since then are recomputed. An earlier as-of time is a no-op, even within the same day.
        """
        as_of = inputs.clock.as_of
        progress = {"as_of": (as_of - datetime.min) // _MICROSECOND}
        if (watermark_micros := self.version().progress.get("as_of")) is None:
            self.upsert(inputs.actuals(), self.KEY, progress)
        elif (
            last_refresh := RunClock(datetime.min + watermark_micros * _MICROSECOND)
        ).as_of <= as_of:
            since = min(inputs.clock.lookback_start, last_refresh.midnight())
            self.upsert(inputs.actuals(since), self.KEY, progress)

    def read_for_forecast(self, clock: RunClock) -> DataFrame:
        """Read the partitions for a run's lookback window and its forecast months in past years."""
        first_month = clock.lookback_start.date().replace(day=1)
        stored_months = map(date.fromisoformat, self.version().folders)
        required_months = (
            start
            for start in stored_months
            if start >= first_month or start.month in clock.horizon_months
        )
        return self.read({start.isoformat() for start in required_months})


class SeasonalMaxima(UpsertTable):
    """The seasonal envelope, partitioned by month of the year."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.SEASONAL_MAXIMA, F.col("month"))

    def add_actuals(self, actuals: DataFrame) -> None:
        """Update the maxima that these actuals exceed. Stored maxima never decrease."""

        def merge_maxima(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy(*SEASON_KEY)
                .agg(F.max("fact").alias("fact"))
            )

        self.merge(
            conform_to_schema(seasonal_envelope(actuals), self.schema), merge_maxima
        )


def export_sorted_actuals(actuals: DataFrame, path: str) -> FileTable:
    """Write actuals to a new directory, globally sorted by unit and time in file name order."""
    export = FileTable(actuals.sparkSession, path, schemas.NUMBERED_ACTUALS)
    if export.exists():
        raise FileExistsError(f"{path} exists; files added to it would break the order")
    partition_counts = (
        actuals.sparkSession.conf.get(key, None) for key in _PARTITION_COUNT_KEYS
    )
    if int(next(filter(None, partition_counts), 0)) > _MAX_ORDERED_FILES:
        raise ValueError(
            f"an ordered export needs at most {_MAX_ORDERED_FILES} shuffle partitions"
        )
    export.append(
        sort_with_row_numbers(actuals.select("gtp", "dt", "fact"), ["gtp", "dt"])
    )
    return export
