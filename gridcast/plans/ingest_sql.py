"""DuckDB reference queries for the ingestion plans. Aliases are applied one entry at a time."""

from gridcast.plans.weather_sql import SERIES, latest_weather_sql
from gridcast.schemas import WEATHER_COLUMNS

_SERIES_NAMES = ", ".join(f"'{name.upper()}_' || site_id" for name in WEATHER_COLUMNS)

SERIES_REQUESTS = f"""
SELECT DISTINCT site_id, gtp, concat_ws(',', {_SERIES_NAMES}) AS series,
    '01.05.2024' AS start_date, '03.05.2024' AS end_date, 'hour' AS resolution
FROM sites
"""

FETCH_OUTCOMES = """
WITH replies AS (
    SELECT *, fetched_at::DATE AS run_date,
        row_number() OVER (PARTITION BY site_id, fetched_at::DATE ORDER BY fetched_at, reply_id)
            AS n
    FROM (SELECT DISTINCT * FROM payloads)
), last_replies AS (
    SELECT * FROM replies WINDOW request AS (PARTITION BY site_id, run_date)
    QUALIFY n = coalesce(
        min(if(status IS NULL OR status = 200, n, NULL)) OVER request, max(n) OVER request
    )
), requests AS (
    SELECT unnest((SELECT list(DISTINCT run_date) FROM replies)) AS run_date, site_id, gtp
    FROM (SELECT DISTINCT * FROM sites)
)
SELECT run_date, site_id, gtp,
    CASE WHEN status = 200 THEN 'ok' WHEN n > 0 AND status IS NULL THEN 'error' ELSE 'gave_up' END
        AS outcome,
    coalesce(n, 0)::INT AS attempts, reply_id, status, if(status = 200, body, NULL) AS body
FROM requests LEFT JOIN last_replies USING (run_date, site_id)
"""

_VALIDATED_REPLIES = r"""
WITH parsed AS (
    SELECT *, if(json_type(document, '$.data') = 'ARRAY', document -> '$.data[*]', NULL) AS lines
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM payloads)
), split AS (
    SELECT *, [line ->> '$[*]' FOR line IN lines] AS grid FROM parsed
)
SELECT reply_id, site_id, fetched_at, grid,
    CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN status <> 200 THEN 'http_error'
        WHEN lines IS NULL
            OR true IN [json_type(line) IS DISTINCT FROM 'ARRAY' FOR line IN lines]
            THEN 'malformed'
        WHEN true IN [len(cells) <> 47 FOR cells IN grid] THEN 'wrong_width'
        WHEN true IN [
            try_cast(cells[1] AS TIMESTAMP) IS NULL
            OR NOT regexp_full_match(cells[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){1,2}')
            FOR cells IN grid
        ] THEN 'bad_time'
        WHEN true IN [
            NOT regexp_full_match(coalesce(cell, ''), '(-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?)?')
            FOR cell IN flatten([cells[2:] FOR cells IN grid])
        ] THEN 'bad_value'
        ELSE 'ok'
    END AS verdict
FROM split
"""

PAYLOAD_VERDICTS = f"""
SELECT reply_id, site_id, fetched_at, verdict, if(verdict = 'ok', len(grid), NULL)::INT AS n_rows
FROM ({_VALIDATED_REPLIES})
"""

_CELLS = ", ".join(
    f"nullif(cells[{index}], '')::DOUBLE AS {name}"
    for index, name in enumerate(WEATHER_COLUMNS, 2)
)
_FILLED = ", ".join(f"coalesce({name}, 0) AS {name}" for name in WEATHER_COLUMNS)

DECODED_ROWS = f"""
SELECT reply_id, row_no::INT AS row_no, site_id, fetched_at, cells[1]::TIMESTAMP AS datetime_msc,
    len([1 FOR cell IN cells IF coalesce(cell, '') = ''])::INT AS n_missing, {_CELLS}
FROM (
    SELECT * EXCLUDE (grid), generate_subscripts(grid, 1) AS row_no, unnest(grid) AS cells
    FROM ({_VALIDATED_REPLIES}) WHERE verdict = 'ok'
)
"""


def _apply_aliases_sql(source_sql: str, key_cols: str, value_cols: str) -> str:
    """Build SQL for alias-resolved values per unit and key, with ``hops`` and ``priority``."""
    return f"""
    WITH RECURSIVE entries AS (
        SELECT *, row_number() OVER (ORDER BY priority) AS step FROM aliases
    ), held AS (
        SELECT 0::BIGINT AS step, gtp, {key_cols}, {value_cols}, 0 AS hops, NULL::BIGINT AS priority
        FROM ({source_sql})
        UNION ALL
        SELECT step, taker, {key_cols}, {value_cols},
            if(taker = gtp, hops, hops + 1), if(taker = gtp, priority, entry)
        FROM (
            SELECT e.step, e.priority AS entry, h.* EXCLUDE (step),
                unnest(if(gtp = src, list_append(dst, gtp), [gtp])) AS taker
            FROM held h JOIN entries e ON e.step = h.step + 1
        )
        WHERE taker IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY taker, {key_cols} ORDER BY taker = gtp) = 1
    )
    SELECT * FROM held WHERE step = (SELECT count(*) FROM aliases)
    """


_SITE_UNITS = "SELECT DISTINCT gtp, 0 AS slot, gtp AS origin_gtp FROM sites"

ALIAS_CHAINS = f"""
SELECT gtp, origin_gtp, hops, priority FROM ({_apply_aliases_sql(_SITE_UNITS, "slot", "origin_gtp")})
"""

ALIAS_BACKFILL = f"""
SELECT a.gtp, datetime_msc, origin_gtp, loadtime, {SERIES}
FROM ({ALIAS_CHAINS}) a JOIN ({latest_weather_sql()}) n ON n.gtp = origin_gtp
WHERE a.gtp <> origin_gtp
    AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.gtp = a.gtp AND w.datetime_msc = n.datetime_msc)
"""


def ingested_weather_sql(run_expr: str, run_col: str, condition: str = "true") -> str:
    """Build SQL for weather from responses matching ``condition``, batched by ``run_expr``."""
    site_weather_sql = f"""
    SELECT gtp, {run_expr} AS run, datetime_msc AS slot, reply_id, row_no
    FROM decoded JOIN sites USING (site_id) WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY gtp, run, slot ORDER BY fetched_at DESC, reply_id DESC, row_no DESC
    ) = 1
    """
    return f"""
    WITH decoded AS MATERIALIZED ({DECODED_ROWS})
    SELECT run AS {run_col}, gtp, datetime_msc, fetched_at AS loadtime, {_FILLED}
    FROM ({_apply_aliases_sql(site_weather_sql, "run, slot", "reply_id, row_no")})
    JOIN decoded USING (reply_id, row_no)
    """


INGESTED_WEATHER = ingested_weather_sql("fetched_at::DATE", "run_date")

RUN_SUMMARIES = f"""
WITH stored AS (
    SELECT run_date, count(*) AS n_stored, count(DISTINCT gtp) AS n_served
    FROM ({INGESTED_WEATHER}) GROUP BY run_date
)
SELECT fetched_at::DATE AS run_date,
    count(DISTINCT site_id) FILTER (n_rows > 0 AND site_id IN (SELECT site_id FROM sites))
        AS n_sites,
    count(*) FILTER (verdict <> 'ok') AS n_rejected,
    coalesce(max(n_stored), 0) AS n_rows, coalesce(max(n_served), 0) AS n_units
FROM ({PAYLOAD_VERDICTS}) LEFT JOIN stored ON stored.run_date = fetched_at::DATE GROUP BY 1
"""
