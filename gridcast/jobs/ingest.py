"""Ingestion of weather service responses into a weather table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridcast.concurrency import run_concurrently
from gridcast.operators.aliases import try_resolve_weather_sources
from gridcast.operators.replies import (
    hourly_lines,
    judge_replies,
    rejected_replies,
    run_summary,
    supplying_sites,
    weather_by_run,
)
from gridcast.reporting import Report
from gridcast.sources.scratch import materialize

Sink = Callable[[DataFrame], None]


def validate_and_materialize(payloads: DataFrame) -> DataFrame:
    """Validate the responses and materialize the result so that each body is parsed only once."""
    return materialize(judge_replies(payloads), "judged-replies")


def prepare_load(
    payloads: DataFrame, sites: DataFrame, aliases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the validation results and the source site for each run date, unit and hour."""
    validated, weather_sources = run_concurrently(
        payloads.sparkSession,
        lambda: validate_and_materialize(payloads),
        lambda: try_resolve_weather_sources(sites, aliases),
    )
    return validated, supplying_sites(
        hourly_lines(validated), sites, aliases, weather_sources
    )


def ingest_weather(
    payloads: DataFrame,
    sites: DataFrame,
    aliases: DataFrame,
    write_weather: Sink,
    write_rejected: Sink,
    report: Report,
) -> DataFrame:
    """Write the weather for each daily run and report metrics per run date.

    Invalid responses are quarantined with their rejection reason and do not fail the job. Returns
    the responses with their validation results.
    """
    validated, source_sites = prepare_load(payloads, sites, aliases)
    run_summaries, *_ = run_concurrently(
        payloads.sparkSession,
        run_summary(validated, sites, source_sites).collect,
        lambda: write_weather(weather_by_run(hourly_lines(validated), source_sites)),
        lambda: write_rejected(rejected_replies(validated)),
    )
    for summary in sorted(run_summaries):
        metrics = summary.asDict()
        report.add_figures(f"weather of {metrics.pop('run_date')}", **metrics)
    return validated
