"""Plans that run the streaming jobs until all available input has been processed.

Each job stores its checkpoint and results under ``output``. Rerunning with the same ``output``
resumes from the checkpoint and reads only new files. Each micro-batch overwrites the affected
partitions of ``layout``, which by default partitions by day and 16 unit buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.clock import RunClock
from gridcast.functions.calendar import timestamp_ntz_literal
from gridcast.jobs.forecast import train_ensemble
from gridcast.jobs.inputs import RunInputs, load_meters
from gridcast.model.boosting import PRODUCTION_PARAMS, BoostingParams
from gridcast.operators.datasets import unit_capacity
from gridcast.plans.defaults import REPLAYED_RUN, Tables, open_catalog
from gridcast.sources.meter_database import output_readings
from gridcast.sources.scratch import scratch_path
from gridcast.sources.upsert import UnitLayout
from gridcast.streaming.forecasts import ForecastMetricsStream, ScoringStream
from gridcast.streaming.metering import HourlyActualsStream, SeasonalEnvelopeStream
from gridcast.streaming.training import TrainingRowsStream
from gridcast.streaming.weather import LatestVintageStream, WeatherIngestStream


def _await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, stopping all of them if one fails."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stream_ingest_weather(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Validate, decode and store each incoming weather response for its units and their aliases."""
    catalog = open_catalog(spark, tables)
    output = output or scratch_path(spark, "ingest-stream")
    job = WeatherIngestStream(
        spark, output, catalog.read("sites"), catalog.read("aliases")
    )
    _await_queries(job.start(catalog.stream("payloads")))
    return job.read()


def stream_latest_vintage(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    layout: UnitLayout = UnitLayout(),
) -> DataFrame:
    """Upsert the latest weather vintage per unit and hour, handling out-of-order loads."""
    job = LatestVintageStream(
        spark, output or scratch_path(spark, "vintage-stream"), layout
    )
    _await_queries(job.start(open_catalog(spark, tables).stream("weather")))
    return job.read()


def stream_hourly_actuals(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    layout: UnitLayout = UnitLayout(),
) -> DataFrame:
    """Incrementally aggregate readings, including late arrivals, into hourly output per unit."""
    catalog = open_catalog(spark, tables)
    output = output or scratch_path(spark, "actuals-stream")
    job = HourlyActualsStream(spark, output, load_meters(catalog), layout)
    _await_queries(job.start(catalog.stream("readings")))
    return job.read()


def stream_seasonal_envelope(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    layout: UnitLayout = UnitLayout(),
) -> DataFrame:
    """Incrementally update the seasonal output maxima from the readings stream."""
    catalog = open_catalog(spark, tables)
    output = output or scratch_path(spark, "envelope-stream")
    job = SeasonalEnvelopeStream(spark, output, load_meters(catalog), layout)
    _await_queries(job.start(catalog.stream("readings")))
    return job.read()


def stream_training_rows(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    layout: UnitLayout = UnitLayout(),
) -> DataFrame:
    """Incrementally update the labelled training table from the weather and meter streams."""
    catalog = open_catalog(spark, tables)
    output = output or scratch_path(spark, "training-stream")
    capacity_df = unit_capacity(catalog.read("registry"))
    job = TrainingRowsStream(spark, output, load_meters(catalog), capacity_df, layout)
    _await_queries(*job.start(catalog.stream("weather"), catalog.stream("readings")))
    return job.read()


def stream_forecast_metrics(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    layout: UnitLayout = UnitLayout(),
) -> DataFrame:
    """Incrementally update each model's daily error metrics as forecasts and reruns arrive."""
    catalog = open_catalog(spark, tables)
    output = output or scratch_path(spark, "metrics-stream")
    meters = load_meters(catalog)
    job = ForecastMetricsStream(
        spark, output, meters, output_readings(catalog, meters), layout
    )
    _await_queries(job.start(catalog.stream("forecasts")))
    return job.read()


def stream_score_weather(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Use the run's ensemble to predict output for each weather row loaded after the run."""
    catalog = open_catalog(spark, tables)
    output = output or scratch_path(spark, "scoring-stream")
    inputs = RunInputs(catalog, clock)
    job = ScoringStream(
        spark, output, inputs.capacity, lambda: train_ensemble(inputs, params)
    )
    _await_queries(
        job.start(
            catalog.stream("weather").filter(
                F.col("loadtime") > timestamp_ntz_literal(clock.as_of)
            )
        )
    )
    return job.read()
