"""Selection of weather *vintages*: forecasts for the same hour loaded at different times."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import timestamp_ntz_literal, within
from gridcast.operators.ordering import dedup_keep_last, repartition_by_row_count
from gridcast.operators.series import as_of_join
from gridcast.schemas import WEATHER_COLUMNS

WEATHER_KEY = ("gtp", "datetime_msc")
VINTAGE_KEY = (*WEATHER_KEY, "loadtime")
LOAD_KEY = ("gtp", "loadtime")

# Number of weather rows that a task can sort in about 100 MB.
WEATHER_TASK_ROWS = 250_000


def repartition_weather(
    weather: DataFrame, keys: Sequence[str] = WEATHER_KEY, n_rows: int | None = None
) -> DataFrame:
    """Repartition stored weather by row count to bound task size before selecting vintages.

    Otherwise each scan task sorts its entire input, which is about 25 times the file size.
    Pass an upper bound as ``n_rows`` to skip the count.
    """
    return repartition_by_row_count(weather, keys, WEATHER_TASK_ROWS, n_rows)


def latest_vintage(
    weather: DataFrame, series: Sequence[str] = WEATHER_COLUMNS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently loaded row per unit and hour, breaking ties by larger values.

    The ordering is total, so the result depends neither on row order nor on how loads are batched.
    Columns in ``per`` are added to the deduplication key.
    """
    return dedup_keep_last(weather, [*WEATHER_KEY, *per], ["loadtime", *series])


def first_visible_instant_rank(cutoffs: Sequence[datetime]) -> Column:
    """Return the rank of the earliest cutoff by which a row was loaded, or null if none."""
    ranked = enumerate(sorted(cutoffs))
    return F.coalesce(
        *(F.when(within("loadtime", until=cutoff), rank) for rank, cutoff in ranked)
    )


def vintage_history(weather: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return the latest vintages as of each cutoff, using a single sort.

    ``replaced_at`` is the load time of the next vintage in the result. A vintage that is the latest
    at several cutoffs appears only once.
    """
    latest = latest_vintage(
        weather.withColumn("_seen", first_visible_instant_rank(cutoffs)), per=["_seen"]
    )
    window = Window.partitionBy(*WEATHER_KEY).orderBy("_seen")
    visible = latest.filter(F.col("_seen").isNotNull())
    return visible.withColumn("replaced_at", F.lead("loadtime").over(window)).drop(
        "_seen"
    )


def current_vintages(history: DataFrame, since: datetime, as_of: datetime) -> DataFrame:
    """Return the latest vintages loaded from ``since`` to ``as_of``, a cutoff of ``history``."""
    is_current = F.col("replaced_at").isNull() | (
        F.col("replaced_at") > timestamp_ntz_literal(as_of)
    )
    return history.filter(within("loadtime", since, as_of) & is_current).drop(
        "replaced_at"
    )


def deduplicate_vintages(
    weather: DataFrame, series: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Deduplicate by unit, hour and load time, breaking ties the same way as ``latest_vintage``."""
    return dedup_keep_last(weather, VINTAGE_KEY, series)


def flag_superseded(vintages: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``is_superseded``: true if a vintage was loaded before ``cutoff`` and a newer one exists.

    ``vintages`` must be deduplicated, so that each hour's window holds one row per load.
    """
    latest_loadtime = F.max("loadtime").over(Window.partitionBy(*WEATHER_KEY))
    is_superseded = F.col("loadtime") < F.least(
        latest_loadtime, timestamp_ntz_literal(cutoff)
    )
    return vintages.withColumn("is_superseded", is_superseded)


def required_series(requested: Sequence[str]) -> Sequence[str]:
    """Return the series that must be read to resolve the latest vintage of the requested ones.

    Later columns can be pruned: they only break ties between rows with equal requested values.
    """
    return WEATHER_COLUMNS[: max(map(WEATHER_COLUMNS.index, requested)) + 1]


def weather_as_of(
    forecasts: DataFrame, weather: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Join each stored forecast to ``series`` from the latest vintage as of its ``load_time``."""
    forecast_keys = forecasts.select("id_foreca", "gtp", "dt", "load_time")
    vintages = weather.select(
        "gtp",
        F.col("datetime_msc").alias("dt"),
        F.col("loadtime").alias("weather_loadtime"),
        *series,
        F.array(*required_series(series)).alias("deciding"),
    )
    return as_of_join(
        forecast_keys,
        vintages,
        ["gtp", "dt"],
        "load_time",
        "weather_loadtime",
        tie_break=["deciding"],
    )
