"""Analysis of hyperparameter search logs: best trials and parameter importance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.metrics import is_finite, snap_to_zero, has_multiple_values
from gridcast.schemas import SEARCH_PARAMETERS

CRITERIA = ("train_r2", "valid_r2")

_PENALTY_DECADES = (0.01, 0.1, 1.0)
_LEAF_SIZE_BAND = 50


def best_trial(trials: DataFrame) -> DataFrame:
    """Return the highest-scoring trial per study and criterion, breaking ties by earliest trial.

    Failed trials (those without a finite score) count towards ``n_trials`` but are never selected.
    """
    score = F.col("score")
    id_cols = ["study_id", "trial", "trial_id", *SEARCH_PARAMETERS]
    sort_key = F.struct(
        (-score).alias("rank"), "trial", "trial_id", "score", *SEARCH_PARAMETERS
    )
    study_stats = (
        trials.unpivot(id_cols, list(CRITERIA), "criterion", "score")
        .groupBy("study_id", "criterion")
        .agg(
            F.min(F.when(is_finite(score), sort_key)).alias("best"),
            F.count("*").alias("n_trials"),
            F.count_if(is_finite(score)).alias("n_scored"),
        )
    )
    best_cols = (
        f"best.{name}" for name in ("trial_id", "trial", "score", *SEARCH_PARAMETERS)
    )
    return study_stats.filter(F.col("n_scored") > 0).select(
        "study_id", "criterion", *best_cols, "n_trials", "n_scored"
    )


def _bin_parameter(parameter: str) -> Column:
    """Assign a parameter to log-scale or fixed-width bins; low-cardinality ones stay unbinned."""
    value = F.col(parameter)
    if parameter in ("reg_lambda", "reg_alpha"):
        value = sum((value >= bound).cast("int") for bound in _PENALTY_DECADES)
    elif parameter == "min_child_weight":
        value = F.ceil(value / _LEAF_SIZE_BAND)
    return value.cast("double").alias(parameter)


def param_importance(trials: DataFrame, criterion: str) -> DataFrame:
    """Compute the fraction of each study's score variance explained by each binned parameter.

    These are main effects, computed independently, so they need not sum to 1. They are null for a
    study whose scores are all equal.
    """
    score = F.col(criterion)
    scored_trials = trials.filter(is_finite(score))
    study_stats = scored_trials.groupBy("study_id").agg(
        F.avg(score).alias("study_mean"),
        F.when(has_multiple_values(score), F.var_pop(score) * F.count("*")).alias(
            "total"
        ),
    )
    level_stats = (
        scored_trials.select(
            "study_id", criterion, *map(_bin_parameter, SEARCH_PARAMETERS)
        )
        .unpivot(["study_id", criterion], list(SEARCH_PARAMETERS), "param", "level")
        .groupBy("study_id", "param", "level")
        .agg(F.count("*").alias("n_trials"), F.avg(score).alias("level_mean"))
    )
    ss_between = F.sum(
        F.col("n_trials") * (F.col("level_mean") - F.col("study_mean")) ** 2
    )
    explained_fraction = F.try_divide(
        F.least(ss_between, F.max("total")), F.max("total")
    )
    return (
        level_stats.join(study_stats, "study_id")
        .groupBy("study_id", "param")
        .agg(
            F.count("*").cast("int").alias("n_levels"),
            snap_to_zero(explained_fraction, 1e-12).alias("importance"),
        )
    )
