"""DuckDB reference queries for the metering plans, as of the replayed run."""

from gridcast.plans.weather_sql import (
    LATEST_VINTAGE,
    LOOKBACK_START,
    RECENT_START,
    RUN_INSTANT,
)

GENERATION_CHANNELS = """
WITH judged AS (
    SELECT id_pp, c.id_point, rtrim(pointname, ' ') AS trimmed,
        CASE
            WHEN p.id_point IS NULL THEN 'unknown_point'
            WHEN pointname IS NULL OR pointname NOT LIKE 'Генерация%{GVIE%' THEN 'other_name'
            WHEN EXISTS (SELECT 1 FROM denied_units d WHERE contains(pointname, d.gtp))
                THEN 'denied'
            WHEN id_param <> 153 THEN 'other_param'
            ELSE 'used'
        END AS verdict
    FROM point_params c LEFT JOIN points p ON p.id_point = c.id_point
)
SELECT id_pp, id_point, verdict, if(verdict = 'used', left(right(trimmed, 9), 8), NULL) AS gtp
FROM judged
"""


def actuals(condition: str = "true") -> str:
    """Build SQL that aggregates the readings matching ``condition`` into hourly actuals."""
    return f"""
    SELECT gtp, date_trunc('hour', r.dt) AS hour_start, min(r.dt) AS dt,
        round_even(sum(val), -2) + 0.0 AS fact, count(*) AS n_readings
    FROM (SELECT * FROM readings WHERE {condition}) r JOIN ({GENERATION_CHANNELS}) USING (id_pp)
    WHERE verdict = 'used' GROUP BY 1, 2
    """


def seasonal_maxima_sql(condition: str = "true") -> str:
    """Build SQL for the seasonal envelope of the readings matching ``condition``."""
    return f"""
    SELECT gtp, month(dt)::INT AS month, hour(dt)::INT AS hour,
        if(max(fact) < 50, 0, max(fact)) AS fact, count(*) AS n_hours
    FROM ({actuals(condition)}) WHERE fact IS NOT NULL GROUP BY ALL
    """


HOURLY_ACTUALS = f"SELECT gtp, dt, fact FROM ({actuals()})"
NON_NULL_ACTUALS = f"{HOURLY_ACTUALS} WHERE fact IS NOT NULL"
LOOKBACK_ACTUALS = actuals(f"dt BETWEEN {LOOKBACK_START} AND {RUN_INSTANT}")
SEASONAL_ENVELOPE = seasonal_maxima_sql(f"dt <= {RUN_INSTANT}")

UNIT_CAPACITY = """
SELECT gtp, max(def_power) * 1000 AS def_power, count(*) AS n_entries
FROM registry WHERE regexp_matches(gtp, 'GVIE|GKZ|GROZ') GROUP BY gtp
"""

RECENT_ENVELOPE = f"""
SELECT a.gtp, hour(dt)::INT AS hour, max(fact) AS fact, count(*) AS n_hours
FROM ({LOOKBACK_ACTUALS}) a JOIN ({LATEST_VINTAGE}) w ON w.gtp = a.gtp AND datetime_msc = dt
WHERE fact IS NOT NULL AND dt >= {RECENT_START} GROUP BY ALL
"""

ROLLING_CEILINGS = f"""
WITH facts AS ({NON_NULL_ACTUALS}), maxima AS (
    SELECT f.gtp, f.dt, f.fact,
        max(h.fact) FILTER (h.dt >= f.dt::DATE - 30) AS recent,
        max(h.fact) FILTER (month(h.dt) = month(f.dt)) AS in_month
    FROM facts f LEFT JOIN facts h
        ON h.gtp = f.gtp AND hour(h.dt) = hour(f.dt) AND h.dt < f.dt::DATE - INTERVAL 12 HOUR
    GROUP BY ALL
)
SELECT gtp, dt, fact, recent, if(in_month < 50, 0, in_month) AS seasonal,
    greatest(recent, seasonal) AS ceiling
FROM maxima
"""

CEILING_BREACHES = f"""
SELECT gtp, date_trunc('month', dt)::DATE AS month_start, count(*) AS n_hours,
    count(*) FILTER (ceiling IS NULL) AS n_no_ceiling,
    count(*) FILTER (fact > ceiling) AS n_breaches,
    coalesce(sum(fact - ceiling) FILTER (fact > ceiling), 0) AS excess,
    first(dt ORDER BY fact - ceiling DESC, dt) FILTER (fact > ceiling) AS worst_dt
FROM ({ROLLING_CEILINGS}) GROUP BY ALL
"""


def interpolation_sql(source_sql: str, value_col: str, keys: str) -> str:
    """Build SQL that interpolates ``value_col`` into ``filled`` by row position in ``dt`` order."""
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY dt) AS p FROM ({source_sql})
    ), framed AS (
        SELECT *,
            last({value_col} IGNORE NULLS) OVER up AS v0,
            max(if({value_col} IS NULL, NULL, p)) OVER up AS p0,
            last({value_col} IGNORE NULLS) OVER dn AS v1,
            min(if({value_col} IS NULL, NULL, p)) OVER dn AS p1
        FROM placed
        WINDOW up AS (PARTITION BY {keys} ORDER BY p), dn AS (PARTITION BY {keys} ORDER BY p DESC)
    )
    SELECT *, if(p1 > p0, v0 + (v1 - v0) * (p - p0) / (p1 - p0), v0) AS filled FROM framed
    """


_DEDUPLICATED_READINGS = (
    "SELECT id_pp, dt, max(val) AS metered FROM readings GROUP BY ALL"
)

INTERPOLATED_READINGS = f"""
SELECT id_pp, dt, filled AS val, metered IS NULL AND filled IS NOT NULL AS was_filled
FROM ({interpolation_sql(_DEDUPLICATED_READINGS, "metered", "id_pp")})
"""

METER_QUALITY = """
WITH instants AS (
    SELECT id_pp, dt, count(*) AS n, count(*) FILTER (val IS NULL) AS blank,
        count(*) FILTER (val < 0) AS negative, count(DISTINCT val) AS n_values,
        epoch_us(dt) - lag(epoch_us(dt)) OVER (PARTITION BY id_pp ORDER BY dt) AS silence
    FROM readings GROUP BY id_pp, dt
)
SELECT id_pp, id_pp IN (SELECT id_pp FROM point_params) AS is_known, sum(n)::BIGINT AS n_rows,
    sum(blank)::BIGINT AS n_null, sum(negative)::BIGINT AS n_negative,
    sum(n - 1)::BIGINT AS n_repeated, count(*) FILTER (n_values > 1) AS n_conflicts,
    min(dt) AS first_dt, max(dt) AS last_dt, max(silence) / 1e6 AS max_gap_seconds
FROM instants GROUP BY id_pp
"""

ACTUALS_GAPS = f"""
WITH covered AS (
    SELECT gtp, hour_start, lead(hour_start) OVER (PARTITION BY gtp ORDER BY hour_start) AS later
    FROM ({actuals()}) WHERE fact IS NOT NULL
)
SELECT gtp, hour_start + INTERVAL 1 HOUR AS gap_start, later - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', hour_start, later) - 1 AS n_hours
FROM covered WHERE later > hour_start + INTERVAL 1 HOUR
"""

SUSPECTED_OUTAGES = f"""
WITH suspect AS (
    SELECT a.gtp, hour_start, e.fact,
        hour_start - to_hours(row_number() OVER (PARTITION BY a.gtp ORDER BY dt)) AS stretch
    FROM ({actuals()}) a JOIN ({SEASONAL_ENVELOPE}) e
        ON e.gtp = a.gtp AND e.month = month(dt) AND e.hour = hour(dt)
    WHERE a.fact <= 0 AND e.fact > 0
)
SELECT gtp, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
    sum(fact) AS envelope_energy
FROM suspect GROUP BY gtp, stretch
"""

MONTHLY_OUTPUT = f"""
SELECT gtp, date_trunc('month', dt)::DATE AS month_start, count(*) AS n_hours,
    sum(fact) AS energy, max(fact) AS peak,
    if(def_power > 0, avg(fact) / def_power, NULL) AS capacity_factor,
    count(*) OVER (PARTITION BY gtp) AS n_months
FROM ({NON_NULL_ACTUALS}) LEFT JOIN ({UNIT_CAPACITY}) USING (gtp)
GROUP BY gtp, month_start, def_power
"""

PARTIAL_METER_HOURS = f"""
WITH covered AS (
    SELECT DISTINCT gtp, id_pp, time_bucket(INTERVAL 30 MINUTE, dt) AS half, true AS has_value
    FROM readings JOIN ({GENERATION_CHANNELS}) USING (id_pp)
    WHERE verdict = 'used' AND val IS NOT NULL
), expected AS (
    SELECT gtp, id_pp, unnest(generate_series(min(half), max(half), INTERVAL 30 MINUTE)) AS half
    FROM covered GROUP BY gtp, id_pp
), channel_hours AS (
    SELECT gtp, id_pp, date_trunc('hour', half) AS hour_start,
        count(*) AS n_halves, count(has_value) AS n_covered
    FROM expected LEFT JOIN covered USING (gtp, id_pp, half) GROUP BY ALL
)
SELECT gtp, hour_start, fact, sum(n_halves)::BIGINT AS n_expected,
    sum(n_halves - n_covered)::BIGINT AS n_missing, count(*) FILTER (n_covered = 0) AS n_silent
FROM channel_hours JOIN ({actuals()}) USING (gtp, hour_start)
WHERE fact IS NOT NULL GROUP BY ALL HAVING n_missing > 0
"""
