"""DuckDB SQL equivalents of the hyperparameter search log plans."""

from gridcast.schemas import SEARCH_PARAMETERS

_PARAMETERS = ", ".join(SEARCH_PARAMETERS)

BEST_TRIALS = f"""
SELECT study_id, criterion, trial_id, trial, score, {_PARAMETERS}, n_trials,
    count(*) OVER (PARTITION BY study_id, criterion) AS n_scored
FROM (SELECT *, count(*) OVER (PARTITION BY study_id) AS n_trials FROM trials)
    UNPIVOT (score FOR criterion IN (train_r2, valid_r2))
WHERE isfinite(score)
QUALIFY row_number() OVER (
    PARTITION BY study_id, criterion ORDER BY score DESC, trial, trial_id
) = 1
"""


def _decade_bin_sql(penalty_column: str) -> str:
    return f"""
    CASE WHEN {penalty_column} < 0.01 THEN 0 WHEN {penalty_column} < 0.1 THEN 1
        WHEN {penalty_column} < 1 THEN 2 ELSE 3 END
    """


PARAM_IMPORTANCE = f"""
WITH banded AS (
    SELECT * REPLACE (
        {_decade_bin_sql("reg_lambda")} AS reg_lambda, {_decade_bin_sql("reg_alpha")} AS reg_alpha,
        floor((min_child_weight - 1) / 50) AS min_child_weight
    )
    FROM trials WHERE isfinite(train_r2)
), means AS (
    SELECT study_id, param, level, train_r2,
        avg(train_r2) OVER (PARTITION BY study_id, param) AS overall,
        avg(train_r2) OVER (PARTITION BY study_id, param, level) AS in_level
    FROM banded UNPIVOT (level FOR param IN ({_PARAMETERS}))
), shares AS (
    SELECT study_id, param, count(DISTINCT level)::INT AS n_levels,
        CASE WHEN count(DISTINCT train_r2) > 1
            THEN sum((in_level - overall) ** 2) / sum((train_r2 - overall) ** 2)
        END AS share
    FROM means GROUP BY ALL
)
SELECT study_id, param, n_levels, if(share < 1e-12, 0, share) AS importance FROM shares
"""
