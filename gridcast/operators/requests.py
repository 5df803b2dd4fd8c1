"""Planning of weather service requests and resolution of their outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.clock import FETCHED_DAYS
from gridcast.functions.arrays import array_literal
from gridcast.functions.payload import HTTP_OK
from gridcast.operators.lookup import Lookup
from gridcast.schemas import DATE, WEATHER_COLUMNS

# Date format and hourly resolution value expected by the weather service.
SERVICE_DATE_FORMAT = "dd.MM.yyyy"
SERVICE_RESOLUTION = "hour"

_SITE_RUN_KEY = ["run_date", "site_id"]


def plan_series_requests(
    sites: DataFrame, run_dates: Sequence[date], series: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Build one request per run date, site and unit, for all series over the next three days."""
    series_template = ",".join(f"{name.upper()}_%1$s" for name in series)
    run_date = F.explode(array_literal(map(date.isoformat, run_dates), DATE))
    site_runs = (
        sites.select("site_id", "gtp").distinct().withColumn("run_date", run_date)
    )
    return site_runs.select(
        *_SITE_RUN_KEY,
        "gtp",
        F.format_string(series_template, "site_id").alias("series"),
        _service_date(1).alias("start_date"),
        _service_date(FETCHED_DAYS).alias("end_date"),
        F.lit(SERVICE_RESOLUTION).alias("resolution"),
    )


def _service_date(days_after_run: int) -> Column:
    return F.date_format(F.date_add("run_date", days_after_run), SERVICE_DATE_FORMAT)


def _last_attempts(responses: DataFrame) -> DataFrame:
    """Return the response that ended the retries and the attempt count, per site and run date."""
    status = F.col("status")
    attempts = (
        responses.select(*_SITE_RUN_KEY, "fetched_at", "reply_id", "status")
        .distinct()
        .withColumn("attempt", F.struct("fetched_at", "reply_id", "status"))
    )
    terminal_attempt = F.when(status.isNull() | (status == HTTP_OK), F.col("attempt"))
    last_attempts = attempts.groupBy(*_SITE_RUN_KEY).agg(
        F.coalesce(F.min(terminal_attempt), F.max("attempt")).alias("last")
    )
    return (
        attempts.join(Lookup(last_attempts).rows, _SITE_RUN_KEY)
        .filter(F.col("attempt") <= F.col("last"))
        .groupBy(*_SITE_RUN_KEY, "last.reply_id", "last.status")
        .agg(F.count("*").cast("int").alias("attempts"))
    )


def resolve_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Determine each request's outcome from the responses for its site and ``run_date``.

    A request is retried until it succeeds (``ok``), the connection fails (``error``) or no
    responses remain (``gave_up``). Bodies are joined last to avoid shuffling those of retries.
    """
    is_success = F.col("status") == HTTP_OK
    bodies = (
        responses.filter(is_success)
        .select("reply_id", "body")
        .dropDuplicates(["reply_id"])
    )
    final_responses = _last_attempts(responses).join(bodies, "reply_id", "left")
    outcome = (
        F.when(is_success, "ok")
        .when(F.col("status").isNull() & F.col("reply_id").isNotNull(), "error")
        .otherwise("gave_up")
    )
    return requests.join(final_responses, _SITE_RUN_KEY, "left").select(
        *_SITE_RUN_KEY,
        "gtp",
        outcome.alias("outcome"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "reply_id",
        "status",
        "body",
    )


def failed_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests with no successful response for their site and ``run_date``."""
    successful = (
        responses.filter(F.col("status") == HTTP_OK).select(*_SITE_RUN_KEY).distinct()
    )
    return requests.select(*_SITE_RUN_KEY, "gtp").join(
        successful, _SITE_RUN_KEY, "left_anti"
    )
