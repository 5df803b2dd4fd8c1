"""DuckDB SQL equivalents of the weather plans for the replayed run."""

from gridcast.schemas import CLOUD_COVER, SUNLIGHT, WEATHER_COLUMNS

RUN_INSTANT = "TIMESTAMP '2024-04-30 12:00'"
LOOKBACK_START = "TIMESTAMP '2024-02-10'"
RECENT_START = "TIMESTAMP '2024-04-01'"

SERIES = ", ".join(WEATHER_COLUMNS)
_TIE_BREAK_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in WEATHER_COLUMNS)


def latest_weather_sql(condition: str = "true", key: str = "gtp, datetime_msc") -> str:
    """Build a query for the latest row per key among weather rows matching ``condition``."""
    return f"""
    SELECT * FROM weather WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY loadtime DESC, {_TIE_BREAK_ORDER}) = 1
    """


_DEDUPLICATED_VINTAGES = latest_weather_sql(key="gtp, datetime_msc, loadtime")

LATEST_VINTAGE = latest_weather_sql(
    f"loadtime BETWEEN {LOOKBACK_START} AND {RUN_INSTANT}"
)

WEATHER_AS_OF_FORECAST = f"""
SELECT f.*, w.loadtime AS weather_loadtime, {SUNLIGHT}, {CLOUD_COVER}
FROM (SELECT DISTINCT id_foreca, gtp, dt, load_time FROM forecasts) f
ASOF LEFT JOIN ({_DEDUPLICATED_VINTAGES}) w
    ON w.gtp = f.gtp AND w.datetime_msc = f.dt AND f.load_time >= w.loadtime
"""

WEATHER_LOAD_SUMMARY = """
WITH loads AS (
    SELECT gtp, loadtime, count(*) AS n, count(DISTINCT datetime_msc) AS n_hours,
        count(*) FILTER (loadtime > datetime_msc) AS late
    FROM weather GROUP BY ALL
)
SELECT loadtime::DATE AS load_date, sum(n)::BIGINT AS n_rows, count(DISTINCT gtp) AS n_units,
    count(*) AS n_loads, count(*) FILTER (n_hours < 72) AS n_short_loads,
    sum(n - n_hours)::BIGINT AS n_repeated, sum(late)::BIGINT AS n_late
FROM loads GROUP BY ALL
"""

MISSING_WEATHER_LOADS = f"""
WITH days AS (
    SELECT gtp, unnest(generate_series({LOOKBACK_START}, {RUN_INSTANT}, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT gtp FROM sites UNION SELECT gtp FROM weather)
), due AS (
    SELECT gtp, midnight::DATE AS load_date, midnight + to_hours(unnest(range(24, 96))) AS wanted
    FROM days
)
SELECT gtp, load_date, count(*)::INT AS n_missing,
    min(wanted) AS first_missing, max(wanted) AS last_missing
FROM due ANTI JOIN weather w
    ON w.gtp = due.gtp AND w.datetime_msc = wanted AND w.loadtime::DATE = load_date
GROUP BY ALL
"""

WEATHER_PROFILE = f"""
SELECT loadtime::DATE AS load_date, series, count(*) AS n_rows,
    count(*) FILTER (v IS NULL) AS n_null, count(*) FILTER (v = 0) AS n_zero,
    min(v) AS min_value, max(v) AS max_value, avg(abs(v)) AS mean_abs
FROM weather UNPIVOT INCLUDE NULLS (v FOR series IN ({SERIES}))
GROUP BY ALL
"""

_CHANGES = ", ".join(
    f"abs({name} - lag({name}) OVER loads) AS {name}" for name in WEATHER_COLUMNS
)

WEATHER_REVISIONS = f"""
WITH changes AS (
    SELECT (datetime_msc::DATE - loadtime::DATE)::INT AS lead_days, {_CHANGES}
    FROM ({_DEDUPLICATED_VINTAGES})
    WINDOW loads AS (PARTITION BY gtp, datetime_msc ORDER BY loadtime)
)
SELECT series, lead_days, count(*) AS n_pairs, count(*) FILTER (change <> 0) AS n_changed,
    avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM changes UNPIVOT (change FOR series IN ({SERIES}))
GROUP BY ALL
"""
