"""Random search over the boosting hyperparameters, with one distributed fit per trial."""

import random
import time
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.concurrency import map_concurrently
from gridcast.model.boosting import PATIENCE, PRODUCTION_PARAMS, fit_early_stopping
from gridcast.model.features import LABEL_COLUMN
from gridcast.model.sampling import SEED
from gridcast.sources.tables import small_frame

# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "colsample_bytree": (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0),
    "subsample": (0.4, 0.5, 0.6, 0.7, 0.8, 1.0),
    "learning_rate": (0.008, 0.01, 0.012, 0.014, 0.016, 0.018, 0.02),
    "max_depth": (5, 7, 9, 11, 13, 15, 17),
    "random_state": (500, 1000, 1500, 2000),
    "min_child_weight": range(1, 301),
}

# The two leaf regularization columns are always null because MLlib has no such parameters.
SEARCH_LOG_SCHEMA = schemas.columns(
    trial=schemas.INT,
    **schemas.SEARCH_PARAMETERS,
    n_rounds=schemas.INT,
    train_r2=schemas.DOUBLE,
    valid_r2=schemas.DOUBLE,
    best_train=schemas.BOOL,
    best_valid=schemas.BOOL,
)


@dataclass(frozen=True)
class SearchBudget:
    """Search limits. No new trial starts once the ``trials`` or ``seconds`` limit is reached."""

    trials: int = 1000
    seconds: float = 3600
    rounds: int = PRODUCTION_PARAMS.rounds
    patience: int = PATIENCE
    concurrent_trials: int = 4


def sample_parameters(seed: int, trial: int) -> dict[str, Any]:
    """Sample hyperparameters deterministically from the seed and the trial number."""
    rng = random.Random(f"{seed}/{trial}")
    return {name: rng.choice(values) for name, values in SEARCH_SPACE.items()}


def _mark_best(trials: list[dict[str, Any]], score_key: str, flag_key: str) -> None:
    scored_trials = [trial for trial in trials if trial[score_key] is not None]
    best_trial = max(scored_trials, key=lambda trial: trial[score_key], default=None)
    for trial in trials:
        trial[flag_key] = trial is best_trial


def search_params(
    split_df: DataFrame, budget: SearchBudget, seed: int = SEED
) -> DataFrame:
    """Run a random search on a fixed train/validation split and return the completed trials.

    Each trial is scored by training and validation R-squared at its best round. Select by
    ``best_valid``, since the training score rewards overfitting.
    """
    spark = split_df.sparkSession
    variance = dict(split_df.groupBy("is_train").agg(F.var_pop(LABEL_COLUMN)).collect())
    deadline = time.monotonic() + budget.seconds

    def r_squared(rmse: float, is_train: bool) -> float | None:
        return 1 - rmse**2 / variance[is_train] if variance[is_train] else None

    def run_trial(trial_id: int) -> dict[str, Any] | None:
        if time.monotonic() >= deadline:
            return None
        sampled_params = sample_parameters(seed, trial_id)
        params = replace(PRODUCTION_PARAMS, rounds=budget.rounds, **sampled_params)
        fit = fit_early_stopping(split_df, params, budget.patience)
        return {
            "trial": trial_id,
            **sampled_params,
            "n_rounds": fit.best_round,
            "train_r2": r_squared(fit.train_rmse[fit.best_round - 1], is_train=True),
            "valid_r2": r_squared(fit.valid_rmse[fit.best_round - 1], is_train=False),
        }

    results = map_concurrently(
        spark, run_trial, range(budget.trials), budget.concurrent_trials
    )
    completed_trials = [trial for trial in results if trial]
    _mark_best(completed_trials, "train_r2", "best_train")
    _mark_best(completed_trials, "valid_r2", "best_valid")
    return small_frame(spark, completed_trials, SEARCH_LOG_SCHEMA)
