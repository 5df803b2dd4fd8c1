"""Model training, inspection and tuning plans. Training with production parameters takes hours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.clock import RunClock
from gridcast.concurrency import run_concurrently
from gridcast.functions.output import scale_value
from gridcast.jobs import tune
from gridcast.jobs.forecast import train_ensemble
from gridcast.jobs.inputs import RunInputs
from gridcast.model import boosting
from gridcast.model.boosting import PATIENCE, PRODUCTION_PARAMS, BoostingParams
from gridcast.model.ensemble import Ensemble
from gridcast.model.features import (
    LABEL_COLUMN,
    select_features,
    prepare_training_vectors,
    with_vector,
)
from gridcast.model.promotion import PromotedSettingsStore, promote_best_settings
from gridcast.model.sampling import split_train_validation
from gridcast.model.tuning import SearchBudget
from gridcast.model.validation import cross_validate_by_unit
from gridcast.operators.constraints import UPLIFT
from gridcast.operators.datasets import union_datasets
from gridcast.operators.vintages import WEATHER_KEY
from gridcast.plans.defaults import HOLD_OUT_DAYS, REPLAYED_RUN, Tables, open_run
from gridcast.reporting import Report
from gridcast.sources.scratch import checkpoint, scratch_path


def _load_training_vectors(
    spark: SparkSession, tables: Tables, clock: RunClock
) -> DataFrame:
    return prepare_training_vectors(open_run(spark, tables, clock).fitting_features)


def _train_and_prepare_scoring(
    hours: DataFrame, inputs: RunInputs, params: BoostingParams
) -> tuple[Ensemble, DataFrame]:
    """Train the ensemble and checkpoint the scoring rows concurrently."""
    return run_concurrently(
        hours.sparkSession,
        lambda: train_ensemble(inputs, params),
        lambda: checkpoint(hours),
    )


def fit_boosted_trees(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
) -> DataFrame:
    """Fit one fleet-wide model and return raw predictions for the training rows and tomorrow."""
    inputs = open_run(spark, tables, clock)
    train_df = prepare_training_vectors(inputs.fitting_features)
    model, scoring_df = run_concurrently(
        spark,
        lambda: boosting.fit_boosted_trees(train_df, params),
        lambda: checkpoint(inputs.scoring_features),
    )
    combined_df = union_datasets(train_df, with_vector(scoring_df))
    return boosting.predict(model, combined_df).select(
        "dataset", *WEATHER_KEY, LABEL_COLUMN, "prediction"
    )


def predict_ensemble(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
    uplift: float = UPLIFT,
) -> DataFrame:
    """Return each bagged model's raw day-ahead prediction and their mean scaled by ``uplift``."""
    inputs = open_run(spark, tables, clock)
    ensemble, scoring_df = _train_and_prepare_scoring(
        inputs.scoring_features, inputs, params
    )
    predictions_df = ensemble.predict(scoring_df.select(*WEATHER_KEY, "features")).drop(
        "features"
    )
    return predictions_df.withColumn(
        "prediction", scale_value(F.col("prediction"), uplift)
    )


def score_saved_ensemble(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Score all three fetched days with the ensemble and a copy saved to ``output`` and reloaded."""
    output = output or scratch_path(spark, "ensemble")
    inputs = open_run(spark, tables, clock)
    fetched_df = inputs.scoring_between(*clock.fetched_hours)
    ensemble, scoring_df = _train_and_prepare_scoring(
        select_features(fetched_df), inputs, params
    )
    ensemble.save(spark, output)

    key_columns = [*WEATHER_KEY, "loadtime"]
    baseline_df = ensemble.predict(scoring_df).select(
        *key_columns, "features", F.col("prediction").alias("prediction_fresh")
    )
    rescored_df = Ensemble.load(spark, output).predict(baseline_df)
    return rescored_df.select(*key_columns, "prediction", "prediction_fresh")


def fit_early_stopping(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
    patience: int = PATIENCE,
    output: str | None = None,
) -> DataFrame:
    """Train with early stopping on validation error and return the learning curve.

    The model from the best boosting round is saved to ``output``.
    """
    split = split_train_validation(_load_training_vectors(spark, tables, clock))
    fit_result = boosting.fit_early_stopping(split, params, patience)
    fit_result.model.save(output or scratch_path(spark, "stopped-model"))
    curve_df = fit_result.learning_curve(spark)
    return curve_df.withColumns(
        {"patience": F.lit(patience), "max_rounds": F.lit(params.rounds)}
    )


def feature_importance(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
) -> DataFrame:
    """Rank the 50 features by split count across the model's trees."""
    model = boosting.fit_boosted_trees(
        _load_training_vectors(spark, tables, clock), params
    )
    return boosting.feature_importance(spark, model)


def unseen_unit_validation(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
) -> DataFrame:
    """Return each unit's out-of-fold error, simulating unmetered units absent from training."""
    return cross_validate_by_unit(_load_training_vectors(spark, tables, clock), params)


def tune_model(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    budget: SearchBudget = SearchBudget(),
    report: Report | None = None,
) -> DataFrame:
    """Tune hyperparameters and return the trials, with the best by training and validation score."""
    return tune.tune_model(
        open_run(spark, tables, clock), budget, report or Report(spark)
    )


def promote_tuned_settings(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    params: BoostingParams = PRODUCTION_PARAMS,
    budget: SearchBudget = SearchBudget(),
    hold_out_from: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare newly tuned hyperparameters with ``params`` on a holdout set and promote the best.

    The holdout set is the most recent days, by default the last week. Set ``promoted_settings`` to
    ``output`` in the settings file to train subsequent runs with the promoted hyperparameters.
    """
    features_df = open_run(spark, tables, clock).fitting_features
    store = PromotedSettingsStore(
        spark, output or scratch_path(spark, "promoted-settings")
    )
    hold_out_from = hold_out_from or clock.midnight(-HOLD_OUT_DAYS)
    return promote_best_settings(features_df, hold_out_from, params, budget, store)
