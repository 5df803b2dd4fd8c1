"""DuckDB reference queries for the dataset plans, as of the replayed run."""

from gridcast.plans.metering_sql import (
    GENERATION_CHANNELS,
    LOOKBACK_ACTUALS,
    UNIT_CAPACITY,
)
from gridcast.plans.weather_sql import LATEST_VINTAGE, RUN_INSTANT, SERIES
from gridcast.schemas import SUNLIGHT, WEATHER_COLUMNS

DATASETS = f"""
SELECT if(fact IS NULL, 'score', 'train') AS dataset, w.gtp, datetime_msc,
    if(fact IS NULL, loadtime, NULL) AS loadtime, {SERIES},
    month(datetime_msc)::INT AS month, hour(datetime_msc)::INT AS hour, def_power, fact
FROM ({LATEST_VINTAGE}) w
LEFT JOIN ({UNIT_CAPACITY}) c ON c.gtp = w.gtp
LEFT JOIN ({LOOKBACK_ACTUALS}) a ON a.gtp = w.gtp AND a.dt = datetime_msc
WHERE fact IS NOT NULL OR datetime_msc BETWEEN TIMESTAMP '2024-05-01' AND TIMESTAMP '2024-05-02'
"""

FEATURE_MATRIX = f"""
WITH coded AS (
    SELECT *, replace(replace(replace(gtp, 'GVIE', '1'), 'GKZ', '2'), 'GROZ', '3') AS digits
    FROM ({DATASETS}) WHERE fact IS DISTINCT FROM 0
)
SELECT dataset, gtp, datetime_msc, try_cast(digits AS INT) AS unit_code,
    [unit_code, {SERIES}, month, hour, def_power]::DOUBLE[] AS features, fact
FROM coded WHERE regexp_full_match(digits, '[0-9]{{1,9}}')
"""

FLEET_COVERAGE = f"""
WITH takers AS (SELECT unnest(dst) AS gtp FROM aliases),
    capacity AS ({UNIT_CAPACITY}),
    channels AS ({GENERATION_CHANNELS}),
    datasets AS ({DATASETS}),
    units AS (
        SELECT gtp FROM sites UNION SELECT gtp FROM takers UNION SELECT gtp FROM capacity
        UNION SELECT gtp FROM channels UNION SELECT gtp FROM ({LATEST_VINTAGE})
    )
SELECT u.gtp,
    EXISTS (SELECT 1 FROM sites WHERE gtp = u.gtp) AS has_site,
    EXISTS (SELECT 1 FROM takers WHERE gtp = u.gtp) AS is_alias,
    EXISTS (SELECT 1 FROM denied_units WHERE gtp = u.gtp) AS is_denied,
    (SELECT def_power FROM capacity WHERE gtp = u.gtp) AS def_power,
    (SELECT count(*) FROM channels WHERE gtp = u.gtp) AS n_channels,
    (SELECT count(*) FROM datasets WHERE gtp = u.gtp AND dataset = 'train') AS n_train,
    (SELECT count(*) FROM datasets WHERE gtp = u.gtp AND dataset = 'score') AS n_score
FROM units u WHERE u.gtp IS NOT NULL
"""

TRAINING_ATTRITION = f"""
SELECT w.gtp,
    CASE
        WHEN a.gtp IS NULL THEN 'no_reading'
        WHEN dt <> datetime_msc THEN 'off_hour'
        WHEN fact IS NULL THEN 'null_fact'
        WHEN fact = 0 THEN 'zero_fact'
        ELSE 'usable'
    END AS fate,
    count(*) AS n_hours
FROM ({LATEST_VINTAGE}) w LEFT JOIN ({LOOKBACK_ACTUALS}) a
    ON a.gtp = w.gtp AND hour_start = date_trunc('hour', datetime_msc)
WHERE datetime_msc <= {RUN_INSTANT} GROUP BY ALL
"""

_VARIABLES = [*WEATHER_COLUMNS, "fact"]

FEATURE_CORRELATION = f"""
WITH observed AS (
    SELECT [{SERIES}, fact] AS v FROM ({DATASETS}) WHERE fact <> 0
    -- A row of nulls counts for no pair, but makes every pair appear.
    UNION ALL SELECT list_resize([]::DOUBLE[], {len(_VARIABLES)})
), firsts AS (
    SELECT v, unnest(range(1, len(v))) AS a FROM observed
), pairs AS (
    SELECT a, v[a] AS x, unnest(range(a + 1, len(v) + 1)) AS b, unnest(v[a + 1:]) AS y FROM firsts
)
SELECT {_VARIABLES}[a] AS series_a, {_VARIABLES}[b] AS series_b, count(x + y) AS n_rows,
    CASE
        WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
            AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
        THEN corr(x, y)
    END AS correlation
FROM pairs GROUP BY a, b
"""

UNIT_POWER_CURVES = f"""
SELECT gtp, count(*) AS n_rows,
    if(count(DISTINCT x) > 1, regr_slope(fact, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(fact, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT fact) > 1, regr_r2(fact, x), NULL) AS r2
FROM (SELECT gtp, {SUNLIGHT} AS x, fact FROM ({DATASETS}))
WHERE fact <> 0 AND x IS NOT NULL GROUP BY gtp
"""
