"""Weather service clients that fetch over HTTP or replay recorded responses."""

import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import timestamp_ntz_literal
from gridcast.functions.payload import HTTP_OK
from gridcast.operators.requests import resolve_request_outcomes
from gridcast.sources.scratch import materialize

log = logging.getLogger(__name__)

# Query parameters that control the response format.
REPLY_FORMAT = {
    "fileformat": "json",
    "emptydata": "yes",
    "dateFormat": "svse",
    "numberFormat": "nothousandsdot",
    "headers": "yes",
}

_ATTEMPT_BITS = 8
_EXCHANGE_SCHEMA = "run_date date, site_id bigint, attempt int, status int, body string"

Reply = tuple[int | None, str | None]


class WeatherService(Protocol):
    """Interface for weather data providers."""

    def run_dates(self) -> list[date]:
        """Return the run dates the service can serve requests for."""

    def replies(self, requests_df: DataFrame) -> DataFrame:
        """Return all responses, including failures, with the payload columns and ``run_date``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays stored payloads without delays, using each one's fetch date as its run date."""

    payloads: DataFrame

    def run_dates(self) -> list[date]:
        dates_df = self.payloads.select(F.to_date("fetched_at")).distinct()
        return sorted(day for (day,) in dates_df.collect())

    def replies(self, requests_df: DataFrame) -> DataFrame:
        return self.payloads.withColumn("run_date", F.to_date("fetched_at"))


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request with certificate verification and return the status and body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Fetches weather data on executors, using at most ``connections`` concurrent connections.

    Requests are deduplicated across units at the same site. Responses are stamped with the run's
    timestamp, ``fetched_at``, so they first become visible to the run that requested them.
    """

    url: str
    token: str = field(repr=False)
    fetched_at: datetime
    connections: int = 4
    max_attempts: int = 10
    pause_seconds: float = 5
    retry_pause_seconds: float = 20
    timeout_seconds: float = 60
    get: Callable[[str, float], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not 0 < self.max_attempts <= 1 << _ATTEMPT_BITS:
            raise ValueError(f"max_attempts must be between 1 and {1 << _ATTEMPT_BITS}")
        if urllib.parse.urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError("url must start with http:// or https://")
        if not self.token:
            raise ValueError("the access token is empty")

    def run_dates(self) -> list[date]:
        return [self.fetched_at.date()]

    def replies(self, requests_df: DataFrame) -> DataFrame:
        """Eagerly fetch and materialize responses, so later actions do not resend requests."""
        responses_df = (
            requests_df.drop("gtp")
            .distinct()
            .repartition(self.connections, "site_id")
            .mapInPandas(self._exchange, _EXCHANGE_SCHEMA)
        )
        # The low bits hold the attempt number, so reply_id orders the responses to a request.
        request_id = F.shiftleft(
            F.xxhash64("run_date", "site_id", "fetched_at"), _ATTEMPT_BITS
        )
        stamped_df = responses_df.withColumn(
            "fetched_at", timestamp_ntz_literal(self.fetched_at)
        )
        result_df = stamped_df.withColumn("reply_id", request_id + F.col("attempt"))
        return materialize(result_df.drop("attempt"), "replies")

    def attempts(self, params: dict[str, str]) -> Iterator[Reply]:
        """Send a request until it succeeds or reaches ``max_attempts``, yielding each response.

        A connection error yields ``(None, None)`` and is not retried.
        """
        token_param = urllib.parse.urlencode({"token": self.token})
        url = f"{self.url}?{urllib.parse.urlencode(params | REPLY_FORMAT, safe=',')}&{token_param}"
        for attempt in range(self.max_attempts):
            try:
                status, body = self.get(url, self.timeout_seconds)
            except (OSError, HTTPException) as error:
                # Log only the exception type: the message may contain the URL and its token.
                log.warning("weather request failed with %s", type(error).__name__)
                yield None, None
                return
            self.sleep(self.retry_pause_seconds if attempt else self.pause_seconds)
            body = body.replace(token_param, "token=***")
            if status == HTTP_OK:
                yield status, body
                return
            yield status, body.replace(self.token, "***")

    def _exchange(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples():
                params = {
                    "series": request.series,
                    "start": request.start_date,
                    "end": request.end_date,
                    "interval": request.resolution,
                }
                pdf = pd.DataFrame(
                    self.attempts(params), columns=["status", "body"], dtype=object
                )
                yield pdf.assign(
                    run_date=request.run_date,
                    site_id=request.site_id,
                    attempt=pdf.index,
                )


def fetch_series(requests_df: DataFrame, service: WeatherService) -> DataFrame:
    """Send the requests and return one outcome row per request, including failures."""
    return resolve_request_outcomes(requests_df, service.replies(requests_df))
