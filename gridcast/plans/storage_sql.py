"""DuckDB SQL for the expected results of the storage plans in the replayed run."""

from gridcast.plans.metering_sql import (
    HOURLY_ACTUALS,
    SEASONAL_ENVELOPE,
    actuals,
    seasonal_maxima_sql,
)
from gridcast.plans.weather_sql import (
    LOOKBACK_START,
    RECENT_START,
    RUN_INSTANT,
    SERIES,
    latest_weather_sql,
)
from gridcast.schemas import CLOUD_COVER, SUNLIGHT

ARCHIVED_LOOKBACK = f"""
SELECT loadtime::DATE AS load_date, gtp, datetime_msc, loadtime, {SUNLIGHT}, {CLOUD_COVER}
FROM weather WHERE loadtime >= {LOOKBACK_START}
"""

COMPACTED_WEATHER = f"""
SELECT * FROM ({latest_weather_sql(key="gtp, datetime_msc, loadtime")}) v
WHERE loadtime >= {LOOKBACK_START} OR NOT EXISTS (
    SELECT 1 FROM weather w
    WHERE w.gtp = v.gtp AND w.datetime_msc = v.datetime_msc AND w.loadtime > v.loadtime
)
"""

_INITIAL_WEATHER = latest_weather_sql("loadtime < TIMESTAMP '2024-04-29'")

CURRENT_WEATHER = f"""
SELECT gtp, datetime_msc, loadtime,
    CASE WHEN was IS NULL THEN 'inserted' WHEN was = loadtime THEN 'kept' ELSE 'updated' END
        AS outcome,
    {SERIES}
FROM ({latest_weather_sql()})
LEFT JOIN (SELECT gtp, datetime_msc, loadtime AS was FROM ({_INITIAL_WEATHER}))
    USING (gtp, datetime_msc)
"""

_INITIAL_ACTUALS = actuals(f"dt <= {RUN_INSTANT} - INTERVAL 1 DAY")
_FINAL_ACTUALS = actuals(f"dt <= {RUN_INSTANT}")

REFRESHED_ACTUALS = f"""
SELECT gtp, hour_start, f.dt, f.fact,
    CASE
        WHEN s.dt IS NULL THEN 'inserted'
        WHEN s.fact IS DISTINCT FROM f.fact THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM ({_FINAL_ACTUALS}) f LEFT JOIN ({_INITIAL_ACTUALS}) s USING (gtp, hour_start)
"""

_INITIAL_MAXIMA = seasonal_maxima_sql(f"dt < {RECENT_START}")

MERGED_SEASONAL_ENVELOPE = f"""
SELECT gtp, month, hour, s.fact AS old_fact, f.fact,
    CASE WHEN s.fact IS NULL THEN 'inserted' WHEN f.fact > s.fact THEN 'raised' ELSE 'kept' END
        AS outcome
FROM ({SEASONAL_ENVELOPE}) f LEFT JOIN ({_INITIAL_MAXIMA}) s USING (gtp, month, hour)
"""

SORTED_ACTUALS = (
    f"SELECT row_number() OVER (ORDER BY gtp, dt) AS row_no, * FROM ({HOURLY_ACTUALS})"
)

FORECAST_RECEIPTS = """
SELECT id_foreca, load_time, count(*) AS n_rows, count(DISTINCT gtp) AS n_units,
    count(*) FILTER (value IS NULL) AS n_null, min(dt) AS first_dt, max(dt) AS last_dt,
    sum(abs(value)) AS sum_abs
FROM forecasts GROUP BY ALL
"""
