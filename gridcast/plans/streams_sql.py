"""DuckDB SQL for each streaming job's expected output once all input has been processed."""

from gridcast.plans.accuracy_sql import FORECAST_ERRORS
from gridcast.plans.ingest_sql import ingested_weather_sql
from gridcast.plans.metering_sql import (
    NON_NULL_ACTUALS,
    UNIT_CAPACITY,
    actuals,
    seasonal_maxima_sql,
)
from gridcast.plans.weather_sql import latest_weather_sql

WEATHER_BY_REPLY = ingested_weather_sql("reply_id", "reply_id")
LATEST_WEATHER = latest_weather_sql()
HOURLY_OUTPUT = actuals()
SEASONAL_MAXIMA = seasonal_maxima_sql()

TRAINING_ROWS = f"""
SELECT w.*, month(dt)::INT AS month, hour(dt)::INT AS hour, def_power, fact
FROM ({LATEST_WEATHER}) w
JOIN ({NON_NULL_ACTUALS}) a ON a.gtp = w.gtp AND dt = datetime_msc
LEFT JOIN ({UNIT_CAPACITY}) c ON c.gtp = w.gtp
"""

DAILY_METRICS = f"""
SELECT id_foreca, dt::DATE AS target_date, count(*) AS n_rows, count(DISTINCT gtp) AS n_units,
    sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM ({FORECAST_ERRORS}) GROUP BY ALL
"""
