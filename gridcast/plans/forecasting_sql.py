"""DuckDB reference queries for the replayed run's forecast limits and rows added per table."""

from gridcast.plans.ingest_sql import ingested_weather_sql
from gridcast.plans.metering_sql import (
    RECENT_ENVELOPE,
    SEASONAL_ENVELOPE,
    UNIT_CAPACITY,
)
from gridcast.plans.weather_sql import LATEST_VINTAGE, RUN_INSTANT

_IS_ENCODABLE = "regexp_full_match(gtp, '(GVIE|GKZ|GROZ|[0-9]){1,9}')"

FORECAST_LIMITS = f"""
SELECT w.gtp, dt, greatest(r.fact, s.fact) AS ceiling, def_power
FROM (SELECT gtp, datetime_msc AS dt FROM ({LATEST_VINTAGE}) WHERE {_IS_ENCODABLE}) w
LEFT JOIN ({RECENT_ENVELOPE}) r ON r.gtp = w.gtp AND r.hour = hour(dt)
LEFT JOIN ({SEASONAL_ENVELOPE}) s ON s.gtp = w.gtp AND s.hour = hour(dt) AND s.month = month(dt)
LEFT JOIN ({UNIT_CAPACITY}) c ON c.gtp = w.gtp
WHERE dt BETWEEN TIMESTAMP '2024-05-01' AND TIMESTAMP '2024-05-02'
"""

_TODAYS_WEATHER = ingested_weather_sql(
    "fetched_at::DATE",
    "run_date",
    f"fetched_at BETWEEN TIMESTAMP '2024-04-30' AND {RUN_INSTANT}",
)

ROWS_GAINED_IN_A_RUN = f"""
WITH loaded AS ({_TODAYS_WEATHER}), scored AS (
    SELECT gtp FROM (
        SELECT gtp, datetime_msc FROM loaded UNION SELECT gtp, datetime_msc FROM ({LATEST_VINTAGE})
    )
    WHERE datetime_msc BETWEEN TIMESTAMP '2024-05-01' AND TIMESTAMP '2024-05-02'
        AND {_IS_ENCODABLE}
), stored AS (
    SELECT 'weather' AS target, gtp, false AS added FROM weather
    UNION ALL SELECT 'weather', gtp, true FROM loaded
    UNION ALL SELECT 'forecasts', gtp, false FROM forecasts
    UNION ALL SELECT 'forecasts', gtp, true FROM scored
)
SELECT target, gtp, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added
FROM stored GROUP BY ALL
"""
