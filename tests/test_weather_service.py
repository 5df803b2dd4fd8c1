import io
import urllib.error
import urllib.request
from collections import Counter
from datetime import date
from urllib.parse import parse_qs, urlsplit

from gridcast import schemas
from gridcast.operators.requests import failed_requests, plan_series_requests
from gridcast.sources.weather_service import HttpService, fetch_series, http_get
from tests.support import at, create_df, collect_sorted_tuples

# Dummy URL and token; these tests make no network requests.
URL = "https://weather.example/query"
TOKEN = "made-up/token"
RUN_TIME = at("2024-04-30 12:00")


def make_stub_service(*statuses):
    """Return a service that responds with each status in order, and a list recording its delays."""
    delays, status_iter = [], iter(statuses)

    def fake_get(url, timeout):
        status = next(status_iter)
        if status is None:
            raise ConnectionResetError(f"lost while reading {url}")
        return status, f"you asked for {url}" if status == 200 else f"{TOKEN} refused"

    return (
        HttpService(
            URL, TOKEN, RUN_TIME, max_attempts=3, get=fake_get, sleep=delays.append
        ),
        delays,
    )


def test_request_is_throttled_and_retried_until_success():
    service, delays = make_stub_service(503, 429, 200)
    assert [status for status, _ in service.attempts({})] == [503, 429, 200]
    assert delays == [5, 20, 20]


def test_retries_are_bounded():
    service, _ = make_stub_service(*[503] * 10)
    assert len(list(service.attempts({}))) == 3


def test_token_does_not_leak_into_rows_or_logs(caplog):
    for statuses in ([401, 200], [500, None]):
        service, _ = make_stub_service(*statuses)
        assert "made-up" not in f"{list(service.attempts({}))} {service} {caplog.text}"
    assert "ConnectionResetError" in caplog.text


def test_http_get_returns_error_response_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", None, io.BytesIO("позже".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(URL, 1) == (503, "позже")


def test_live_requests_run_once_on_executors_and_fail_independently(spark, tmp_path):
    call_counts = Counter()
    request_log_path = tmp_path / "sent"

    def fake_get(url, timeout):
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        site_id = int(query["series"].rsplit("_", 1)[1])
        call_counts[site_id] += 1
        with request_log_path.open("a") as log:
            log.write(f"{site_id}\n")
        if site_id == 3:
            raise TimeoutError
        status = (
            503 if site_id == 4 or (site_id, call_counts[site_id]) == (2, 1) else 200
        )
        return status, f"{query['start']} to {query['end']} {query['token'] == TOKEN}"

    sites_df = create_df(
        spark, [(1, "A"), (1, "A2"), (2, "B"), (3, "C"), (4, "D")], schemas.SITES
    )
    requests_df = plan_series_requests(sites_df, [date(2024, 4, 30)])
    service = HttpService(
        URL, TOKEN, RUN_TIME, max_attempts=3, get=fake_get, sleep=lambda seconds: None
    )
    outcomes_df = fetch_series(requests_df, service)

    expected_body = "01.05.2024 to 03.05.2024 True"
    assert collect_sorted_tuples(
        outcomes_df, "gtp", "outcome", "attempts", "status", "body"
    ) == [
        ("A", "ok", 1, 200, expected_body),
        ("A2", "ok", 1, 200, expected_body),
        ("B", "ok", 2, 200, expected_body),
        ("C", "error", 1, None, None),
        ("D", "gave_up", 3, 503, None),
    ]
    assert collect_sorted_tuples(failed_requests(requests_df, outcomes_df), "gtp") == [
        ("C",),
        ("D",),
    ]
    assert Counter(request_log_path.read_text().split()) == {
        "1": 1,
        "2": 2,
        "3": 1,
        "4": 3,
    }
