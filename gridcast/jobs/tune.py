"""Run a hyperparameter search on a run's training set and report the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.jobs.inputs import RunInputs
from gridcast.model.features import prepare_training_vectors
from gridcast.model.sampling import SEED, split_train_validation
from gridcast.model.tuning import SEARCH_SPACE, SearchBudget, search_params
from gridcast.operators.trials import param_importance
from gridcast.reporting import Report


def tune_model(
    inputs: RunInputs, budget: SearchBudget, report: Report, seed: int = SEED
) -> DataFrame:
    """Tune hyperparameters within the budget; report the best trial and parameter importances."""
    split = split_train_validation(
        prepare_training_vectors(inputs.fitting_features), seed=seed
    )
    trials = search_params(split, budget, seed)

    report.add_figures("search", n_trials=trials.count())
    if (
        best_trial := trials.filter("best_valid")
        .select("trial", "valid_r2", *SEARCH_SPACE)
        .first()
    ):
        report.add_figures("best trial", **best_trial.asDict())
    importance = param_importance(
        trials.withColumn("study_id", F.lit(seed)), "valid_r2"
    )
    importance_by_param = dict(importance.select("param", "importance").collect())
    report.add_figures(
        "parameter importance",
        **{name: importance_by_param.get(name) for name in SEARCH_SPACE},
    )
    return trials
