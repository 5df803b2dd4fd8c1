import json
import random

import pytest

from gridcast import schemas
from gridcast.jobs.ingest import ingest_weather
from gridcast.reporting import Report
from gridcast.sources.tables import FileTable
from tests.support import at, create_df, make_response_body, collect_sorted_tuples

FETCHED_AT = at("2024-04-30 09:00")
TIME = "2024-05-01 05:00"


def make_single_row_body(*cells):
    return json.dumps({"data": [cells]})


# Synthetic response bodies with two series each. Most are intentionally invalid.
BODIES = {
    "ok": [
        '{"data": []}',
        f' {{\n"headers": {{"x": [1]}},\t"data": [ [ "{TIME}" , 1E+2, -0.0 ] ], "seal": 1 }}\r\n',
        make_single_row_body(f"{TIME}:59", None, ""),
        make_single_row_body("2024-03-31 02:30", "-1.5e-3", "0"),
        make_single_row_body("2024-02-29 00:00", 10**30, 5e-324),
        f'{{"data": [["{TIME}", 1e400, -1E-400]]}}',
        f'{{"note": "a \\"1\\\\", "data": [["{TIME}", {"9" * 1201}, 1]]}}',
    ],
    "malformed": [
        None,
        "",
        "null",
        "<html>",
        "{}",
        '{"Data": []}',
        '{"data": null}',
        '{"data": ""}',
        '{"data": {"data": []}}',
        '{"data": [null]}',
        '{"data": [[], 1]}',
        '[{"data": []}]',
        '{"data": []} trailing',
        '{"data": []}{"data": []}',
        '{"data": []}, {"seal": "1"}]',
        '{"data": []}]',
        '{"data": []',
        '{"data": [],}',
        "{'data': []}",
        '{"data": [], "note": tru}',
        '{"data": [], "note": NaN}',
        '{"data": [], 1: 2}',
        f'{{"data": [["{TIME}", NaN, 1]]}}',
        f'{{"data": [["{TIME}", 01, 1]]}}',
    ],
    "wrong_width": [
        '{"data": [[]]}',
        make_single_row_body("total", 1),
        make_single_row_body(TIME, 1, 2, 3),
    ],
    "bad_time": [
        make_single_row_body(time, "junk", 1)
        for time in (
            None,
            20240501,
            "2024-05-01",
            "2024-05-01T05:00",
            "2024-5-1 05:00",
            "2023-02-29 00:00",
            "2024-05-01 24:00",
            f"{TIME}:60",
            f"{TIME}:00.5",
            f"{TIME}\n",
        )
    ],
    "bad_value": [
        make_single_row_body(TIME, value, None)
        for value in [
            True,
            [],
            {},
            " 1",
            "1\n",
            *"NaN null 1,5 , +1 01 1. .5 1d ٣".split(),
        ]
    ],
}


def payloads(spark, bodies, status=200):
    rows = [
        (payload_id, 1, FETCHED_AT, status, body)
        for payload_id, body in enumerate(bodies)
    ]
    return create_df(spark, rows, schemas.PAYLOADS)


def minify_json(body):
    """Remove spaces after commas and colons to match the service's usual compact JSON."""
    return body and body.replace(", ", ",").replace(": ", ":")


def test_ingest_keeps_latest_row_and_quarantines_invalid_responses(spark, tmp_path):
    refetched_at = at("2024-04-30 10:00")
    responses = [
        (
            9,
            1,
            FETCHED_AT,
            200,
            make_response_body((TIME, 1), ("2024-05-01 06:00", None)),
        ),
        (2, 1, refetched_at, 200, make_response_body((TIME, 2))),
        (3, 2, refetched_at, 200, make_response_body((TIME, 3), (TIME, 4))),
        (4, 1, refetched_at, 200, "cut off"),
        (5, 99, refetched_at, 200, make_response_body((TIME, 5))),
    ]
    weather = FileTable(spark, f"{tmp_path}/weather", schemas.WEATHER)
    quarantine = FileTable(spark, f"{tmp_path}/quarantine", schemas.QUARANTINE)
    report = Report(spark)
    ingest_weather(
        create_df(spark, responses * 2, schemas.PAYLOADS),
        create_df(spark, [(1, "A"), (2, "A")], schemas.SITES),
        create_df(spark, [(1, "A", ["B"])], schemas.ALIASES),
        weather.append,
        quarantine.append,
        report,
    )
    hours = [(at(TIME), refetched_at, 4.0), (at("2024-05-01 06:00"), FETCHED_AT, 0.0)]
    assert [row[:4] for row in collect_sorted_tuples(weather.read())] == [
        (u, *h) for u in "AB" for h in hours
    ]
    assert collect_sorted_tuples(quarantine.read()) == [
        (4, 1, refetched_at, 200, "cut off", "malformed")
    ]
    assert report.figures == {
        "weather of 2024-04-30": {
            "n_sites": 2,
            "n_rejected": 1,
            "n_rows": 4,
            "n_units": 2,
        }
    }
