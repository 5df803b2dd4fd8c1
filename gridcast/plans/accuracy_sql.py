"""DuckDB reference queries for the forecast accuracy plans, as of the replayed run."""

from gridcast.plans.metering_sql import (
    NON_NULL_ACTUALS,
    RECENT_ENVELOPE,
    SEASONAL_ENVELOPE,
    UNIT_CAPACITY,
    interpolation_sql,
)

LATEST_FORECASTS = """
SELECT id_foreca, gtp, dt, max(load_time) AS load_time,
    first(value ORDER BY load_time DESC, value DESC NULLS LAST) AS value,
    count(DISTINCT load_time) AS n_versions
FROM forecasts GROUP BY ALL
"""

BLENDED_FORECASTS = f"""
SELECT gtp, dt, count(*) AS n_models, if(abs(avg(value)) <= 1e-9, 0, avg(value)) AS value,
    min(value) AS min_value, max(value) AS max_value
FROM ({LATEST_FORECASTS}) WHERE value IS NOT NULL GROUP BY ALL
"""

_FORECASTS_WITH_GAPS = f"""
SELECT f.*, greatest(r.fact, s.fact) AS ceiling, def_power,
    CASE WHEN raw > 0 THEN raw WHEN raw IS NULL OR ceiling > 0 THEN NULL ELSE 0 END AS trusted
FROM (SELECT gtp, id_foreca, load_time, dt, max(value) AS raw FROM forecasts GROUP BY ALL) f
LEFT JOIN ({RECENT_ENVELOPE}) r ON r.gtp = f.gtp AND r.hour = hour(dt)
LEFT JOIN ({SEASONAL_ENVELOPE}) s ON s.gtp = f.gtp AND s.hour = hour(dt) AND s.month = month(dt)
LEFT JOIN ({UNIT_CAPACITY}) c ON c.gtp = f.gtp
"""

_CONSTRAINED = f"""
SELECT *, least(coalesce(filled, 0), ceiling, def_power) AS value
FROM ({interpolation_sql(_FORECASTS_WITH_GAPS, "trusted", "gtp, id_foreca, load_time")})
"""

CONSTRAINED_FORECASTS = f"""
SELECT gtp, id_foreca, load_time, dt, ceiling, value FROM ({_CONSTRAINED})
"""

CONSTRAINT_EFFECT = f"""
SELECT id_foreca, hour(dt)::INT AS hour, count(*) AS n_rows,
    count(*) FILTER (raw < 0) AS n_negative,
    count(*) FILTER (trusted IS NULL) AS n_gaps,
    count(*) FILTER (value < raw) AS n_lowered,
    count(*) FILTER (raw IS NOT NULL AND fact IS NOT NULL) AS n_paired,
    sqrt(avg((raw - fact) ** 2)) AS rmse_raw,
    sqrt(avg((value - fact) ** 2) FILTER (raw IS NOT NULL)) AS rmse_final
FROM ({_CONSTRAINED}) LEFT JOIN ({NON_NULL_ACTUALS}) USING (gtp, dt) GROUP BY ALL
"""

FORECAST_ERRORS = f"""
SELECT id_foreca, gtp, dt, load_time, value, fact, value - fact AS error
FROM forecasts JOIN ({NON_NULL_ACTUALS}) USING (gtp, dt)
WHERE value IS NOT NULL AND load_time < date_trunc('day', dt)
QUALIFY row_number() OVER (PARTITION BY id_foreca, gtp, dt ORDER BY load_time DESC, value DESC) = 1
"""

REGRESSION_METRICS = f"""
SELECT id_foreca, coalesce(e.gtp, 'ALL') AS gtp, count(*) AS n_rows,
    sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
    if(count(DISTINCT fact) > 1, 1 - sum(error ** 2) / regr_syy(fact, fact), NULL) AS r2
FROM ({FORECAST_ERRORS}) e GROUP BY id_foreca, ROLLUP (e.gtp)
"""

CALIBRATED_UPLIFT = f"""
WITH errors AS ({FORECAST_ERRORS}), factors AS (
    SELECT id_foreca, gtp, coalesce(sum(value * fact) / nullif(sum(value ** 2), 0), 1) AS uplift
    FROM errors GROUP BY ALL
), measured AS (
    SELECT id_foreca, gtp, count(*) AS n_rows, uplift, sqrt(avg(error ** 2)) AS plain,
        sqrt(avg((uplift * value - fact) ** 2)) AS lifted
    FROM errors JOIN factors USING (id_foreca, gtp) GROUP BY ALL
)
SELECT id_foreca, gtp, n_rows, uplift,
    if(plain < 1e-6, 0, plain) AS rmse_before, if(lifted < 1e-6, 0, lifted) AS rmse_after
FROM measured
"""

FLEET_IMBALANCE = f"""
SELECT id_foreca, dt, count(*) AS n_units, sum(fact) AS fleet_fact,
    sum(greatest(error, 0)) AS over_forecast, sum(greatest(-error, 0)) AS under_forecast,
    first(gtp ORDER BY abs(error) DESC, gtp) AS worst_gtp
FROM ({FORECAST_ERRORS}) GROUP BY ALL
"""
