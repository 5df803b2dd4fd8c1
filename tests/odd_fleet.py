"""A small synthetic fleet whose tables cover data quality issues and edge cases.

Generation depends on sunlight and capacity, so a model can learn it. The history spans the
daylight saving transition on 2024-03-31, when the test time zone skips an hour.
"""

import math
import random
from datetime import datetime, timedelta

from gridcast import schemas
from tests.support import N_SERIES, at, make_response_body

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Channel, unit and capacity in kW of the metered plants. GVIE0004 is not in the registry.
METERED_PLANTS = [(1, "GVIE0002", 5000), (2, "GVIE0003", 12000), (3, "GVIE0004", 8000)]
UNMETERED_UNITS = ["GKZ00001", "GROZ0001", "GKZV0001", "GVIE0002 ", "gvie0002"]
LOAD_DAYS = [
    "02-09",
    "02-10",
    "03-29",
    "04-01",
    *(f"04-{day}" for day in range(22, 31)),
    "05-01",
]
METERED_DAYS = [
    at(day) for day in ("2023-04-02", "2023-05-01", "2024-02-09", "2024-02-10")
]
METERED_DAYS += [at("2024-03-30") + n * DAY for n in (*range(4), *range(23, 35))]
SUNLIGHT_INDEX = schemas.WEATHER_COLUMNS.index(schemas.SUNLIGHT)


def simulate_sunlight(hour: datetime) -> float:
    clearness = random.Random(hour.toordinal()).uniform(0.3, 1.0)
    return round(
        1000 * clearness * max(0.0, math.sin(math.pi * (hour.hour - 5) / 14)), 1
    )


def _weather(rng: random.Random) -> list[tuple]:
    def make_row(unit: str, hour: datetime, loaded_at: datetime) -> tuple:
        values = [
            rng.choice([None, 0.0, -1.5, 2.25, 2.25, 7.0]) for _ in range(N_SERIES)
        ]
        # One series is always null, one is constant, and one has a large offset.
        values[3:6] = [None, 0.1, 1e5 + rng.random()]
        values[SUNLIGHT_INDEX] = (
            simulate_sunlight(hour) if rng.random() > 0.02 else None
        )
        return (unit, hour, loaded_at, *values)

    rows = []
    for unit in [unit for _, unit, _ in METERED_PLANTS] + UNMETERED_UNITS:
        for day in LOAD_DAYS if unit not in UNMETERED_UNITS else LOAD_DAYS[-3:-1]:
            midnight = at(f"2024-{day}")
            loaded_at = midnight + rng.choice(
                [0 * HOUR, 12 * HOUR, timedelta(seconds=30000.25)]
            )
            horizon_hours = rng.choice([72, 72, 72, 40])
            rows += [
                make_row(unit, midnight + DAY + lead * HOUR, loaded_at)
                for lead in range(horizon_hours)
            ]
    rows += rng.sample(rows, 100)
    rows += [make_row(*row[:3]) for row in rng.sample(rows, 200)]
    rows += [
        make_row(unit, hour, hour + 30 * HOUR)
        for unit, hour, *_ in rng.sample(rows, 50)
    ]
    past_keys = [row[:3] for row in rows if row[1] < at("2024-04-28")]
    rows += [
        make_row(unit, hour + HOUR / 2, load_time)
        for unit, hour, load_time in rng.sample(past_keys, 200)
    ]
    return rows


def make_valid_readings() -> list[tuple]:
    """Return clean half-hourly energy readings for the metered plants."""
    return [
        (
            channel,
            timestamp,
            round(capacity * simulate_sunlight(timestamp) / 2000 / 25) * 25.0,
        )
        for channel, _, capacity in METERED_PLANTS
        for timestamp in (day + n * HOUR / 2 for day in METERED_DAYS for n in range(48))
    ]


def _readings(rng: random.Random) -> list[tuple]:
    rows = []
    for channel, timestamp, energy in make_valid_readings():
        value = rng.choices([energy, None, 0.0, -75.0], [88, 6, 4, 2])[0]
        if rng.random() > 0.06:
            rows.append((channel, timestamp, value))
    for _ in range(400):
        timestamp = rng.choice(METERED_DAYS) + timedelta(seconds=rng.uniform(0, 86400))
        rows.append(
            (rng.randint(4, 14), timestamp, rng.choice([None, 25.0, 50.0, -150.0]))
        )
    rows += rng.sample(rows, 40)
    rows += [
        (channel, timestamp, 12.5) for channel, timestamp, _ in rng.sample(rows, 40)
    ]
    return [
        *rows,
        (98, at("2024-04-01"), None),
        (99, at("1969-12-31 23:59:59.999999"), 1.0),
    ]


def _make_forecasts(rng: random.Random) -> list[tuple]:
    rows = []
    for model in ("8", "8 ", "14"):
        for unit in ("GVIE0002", "GVIE0004", "GROZ0001", "GVIE0002 "):
            for run in (
                "03-30 10:00",
                "04-27 09:00:00.000001",
                "04-28 09:00",
                "04-29 00:00",
            ):
                issued_at = at(f"2024-{run}")
                first_hour = issued_at.replace(hour=0, microsecond=0) + (
                    DAY if issued_at.hour else 0 * DAY
                )
                for hour in (
                    first_hour + n * HOUR for n in range(25) if rng.random() > 0.05
                ):
                    prediction = 6 * simulate_sunlight(hour)
                    value = rng.choices(
                        [prediction, None, 0.0, -40.0, 9e4], [12, 2, 3, 2, 1]
                    )[0]
                    rows.append((unit, hour, model, issued_at, value))
    rows += rng.sample(rows, 30)
    rows += [(*row[:4], rng.choice([None, 700.0])) for row in rng.sample(rows, 60)]
    return [
        *rows,
        ("GVIE0003", at("2024-04-28 12:00"), "0", at("2024-03-31 02:30"), 0.0),
    ]


def _make_payloads(rng: random.Random) -> list[tuple]:
    def make_body(first_hour: datetime) -> str:
        hours = [first_hour + lead * HOUR for lead in rng.choices(range(6), k=5)]
        values = [None, "", "2.5e1", -3, 0.125]
        records = [
            (f"{hour:%Y-%m-%d %H:%M}", *rng.choices(values, k=3)) for hour in hours
        ]
        return make_response_body(*records)

    # Synthetic response bodies that are deliberately malformed.
    malformed_bodies = [
        None,
        "<html>busy</html>",
        '{"data": [["2024-05-01 00:00", 1',
        '{"data": [["2024-05-01 00:00", 1]]}',
        '{"data": []}',
        make_response_body(("2024-02-30 00:00",)),
        make_response_body(("2024-05-01 00:00", "1,5")),
    ]
    rows = []
    for response_id in range(90):
        day = at(rng.choice(["2024-03-30", "2024-04-29", "2024-04-30"]))
        fetched_at = day + rng.choice(
            [9 * HOUR, 12 * HOUR, timedelta(seconds=43200.000001)]
        )
        status = rng.choices([200, 503, None], [12, 4, 1])[0]
        body = (
            make_body(day + DAY)
            if rng.random() > 0.3
            else malformed_bodies[response_id % len(malformed_bodies)]
        )
        rows.append(
            (response_id, rng.choice([1, 2, 3, 4, 77]), fetched_at, status, body)
        )
    return rows + rng.sample(rows, 10)


def _make_trials(rng: random.Random) -> list[tuple]:
    invalid_scores = [None, math.nan, math.inf, -math.inf]
    scores = {1: [0.5, 0.75, 0.75, -2.0, *invalid_scores], 2: invalid_scores, 3: [0.1]}
    return [
        (
            study * 100 + trial_index,
            study,
            trial_index // 2,
            rng.choice([0.001, 0.01, 0.1, 1.0, 9.0]),
            10 ** rng.uniform(-3, 1),
            rng.choice([0.3, 1.0]),
            0.6,
            rng.choice([0.008, 0.02]),
            rng.choice([5, 17]),
            rng.choice([500, 1500]),
            rng.choice([-49, 0, 1, 50, 51, 300]),
            *rng.choices(scores[study], k=2),
        )
        for study in scores
        for trial_index in range(30)
    ]


def make_edge_case_fleet(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    point_names = [f"Генерация СЭС {{{unit}}}" for _, unit, _ in METERED_PLANTS] + [
        "Генерация фидер {GVIE0002}  ",
        "Генерация {GVIE0002}.",
        "Генерация {GVIE0002}\N{NO-BREAK SPACE}",
        "Генерация {GVIE🌞\uffff",
        "Генерация у GVIE0001 {GVIE0003}",
        "генерация {GVIE0003}",
        None,
        "",
    ]
    return {
        "sites": [
            (1, "GVIE0002"),
            (1, "GVIE0002"),
            (1, "GKZ00001"),
            (2, "GVIE0003"),
            (3, "GVIE0003"),
            (4, "GKZV0001"),
            (5, "GROZ0002"),
        ],
        "aliases": [
            (-3, "GKZ00009", ["GKZ00010"]),
            (1, "GVIE0002", ["GKZ00009", None, "GKZ00009", "GVIE0002"]),
            (4, "GKZ00009", ["GKZV0001", "GKZ00011"]),
            (5, "GKZV0001", ["GKZ00009", "GKZ00001"]),
            (8, "GROZ0002", ["GKZ00011", "GVIE0002 "]),
            (9, "NOWHERE", ["GVIE0003"]),
            (12, "GVIE0003", []),
        ],
        "payloads": _make_payloads(rng),
        "weather": _weather(rng),
        "registry": [
            ("GVIE0002", 5.0),
            ("GVIE0002", 4.0),
            ("GVIE0002", None),
            ("GVIE0003", 12.0),
            ("GVIE0002 ", 0.0),
            ("GKZ00001", None),
            ("GROZ0001", -1.0),
            ("gvie0002", 3.0),
            (None, 2.0),
        ],
        "points": list(enumerate(point_names, start=1)),
        "point_params": [(n, n, 153) for n in range(1, 13)] + [(13, 1, 154)],
        "readings": _readings(rng),
        "denied_units": [("GVIE0001",), ("GKZ00001",), ("100%",)],
        "forecasts": _make_forecasts(rng),
        "trials": _make_trials(rng),
    }
