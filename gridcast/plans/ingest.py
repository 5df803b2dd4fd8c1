"""Weather ingestion plans: requests, responses, aliases and the daily load."""

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas
from gridcast.clock import RunClock
from gridcast.jobs import ingest
from gridcast.operators import aliases, replies, requests
from gridcast.plans.defaults import REPLAYED_RUN, Tables, open_catalog
from gridcast.reporting import Report, create_report
from gridcast.sources import weather_service
from gridcast.sources.scratch import materialize, scratch_path
from gridcast.sources.tables import (
    DailyTable,
    FileTable,
    JsonLinesTable,
    conform_to_schema,
)


def plan_series_requests(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Build the run's weather service request for each site and unit."""
    sites = open_catalog(spark, tables).read("sites")
    return requests.plan_series_requests(sites, [clock.run_date]).drop("run_date")


def fetch_series(
    spark: SparkSession,
    tables: Tables,
    service: weather_service.WeatherService | None = None,
) -> DataFrame:
    """Fetch weather per site and day, returning each outcome and the response body on success.

    Without a live ``service``, the responses recorded in the ``payloads`` table are replayed.
    """
    catalog = open_catalog(spark, tables)
    service = service or weather_service.RecordedService(catalog.read("payloads"))
    planned_requests = requests.plan_series_requests(
        catalog.read("sites"), service.run_dates()
    )
    return weather_service.fetch_series(planned_requests, service)


def validate_payloads(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Validate each response and append the invalid ones to ``<output>/quarantine``."""
    output = output or scratch_path(spark, "validate")
    validated = replies.judge_replies(open_catalog(spark, tables).read("payloads"))
    validation_results = materialize(
        replies.distinct_replies(validated.drop("lines")), "verdicts"
    )
    quarantine = FileTable(spark, f"{output}/quarantine", schemas.QUARANTINE)
    quarantine.append(replies.rejected_replies(validation_results))
    return validation_results.select(
        "reply_id", "site_id", "fetched_at", "verdict", "n_rows"
    )


def decode_payload_files(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    report: Report | None = None,
) -> DataFrame:
    """Land responses as JSON Lines and parse them into typed rows with missing-value counts."""
    output = output or scratch_path(spark, "decode")
    landing = JsonLinesTable(spark, f"{output}/landing", schemas.PAYLOADS)
    landing.append(open_catalog(spark, tables).read("payloads"))
    validated = ingest.validate_and_materialize(
        replies.distinct_replies(landing.read())
    )
    report = report or create_report(spark, output)
    report.add_figures(
        "landed replies", n_rejected=replies.rejected_replies(validated).count()
    )
    return replies.decode_lines(replies.hourly_lines(validated)).select(
        "reply_id",
        "row_no",
        "site_id",
        "fetched_at",
        "datetime_msc",
        replies.count_missing().alias("n_missing"),
        *schemas.WEATHER_COLUMNS,
    )


def ingest_weather(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    report: Report | None = None,
) -> DataFrame:
    """Load each day's responses into ``<output>/weather`` for every unit and its aliases."""
    output = output or scratch_path(spark, "ingest")
    weather = DailyTable(spark, f"{output}/weather", schemas.WEATHER_BY_RUN, "loadtime")
    quarantine = FileTable(spark, f"{output}/quarantine", schemas.QUARANTINE)
    inputs = map(open_catalog(spark, tables).read, ("payloads", "sites", "aliases"))
    report = report or create_report(spark, output)
    ingest.ingest_weather(*inputs, weather.append, quarantine.append, report)
    return conform_to_schema(weather.read(), schemas.WEATHER_BY_RUN)


def ingest_run_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count sites, rejected responses, rows and units per day, without storing the weather."""
    catalog = open_catalog(spark, tables)
    sites = catalog.read("sites")
    validated, hours = ingest.prepare_load(
        catalog.read("payloads"), sites, catalog.read("aliases")
    )
    return replies.run_summary(validated, sites, hours)


def resolve_alias_chains(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve the origin of each unit's weather by applying the aliases in priority order."""
    catalog = open_catalog(spark, tables)
    return aliases.resolve_alias_chains(catalog.read("sites"), catalog.read("aliases"))


def alias_list_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether each alias target receives weather and whether a later entry overrides it."""
    catalog = open_catalog(spark, tables)
    return aliases.audit_aliases(catalog.read("sites"), catalog.read("aliases"))


def backfill_alias_weather(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Backfill new aliases with their origin's weather history so they can be used in training.

    The rows are appended to a copy of the weather table under ``output``, and returned.
    """
    output = output or scratch_path(spark, "backfill")
    catalog = open_catalog(spark, tables).with_copies(output, "weather")
    origins = resolve_alias_chains(spark, catalog)
    backfill = materialize(
        aliases.find_missing_alias_history(catalog.read("weather"), origins), "history"
    )
    catalog.table("weather").append(backfill)
    return backfill
