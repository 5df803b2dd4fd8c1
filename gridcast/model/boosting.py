"""A single fleet-wide gradient-boosted tree model of hourly output."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.model.features import FEATURE_NAMES, LABEL_COLUMN, VECTOR_COLUMN
from gridcast.sources.scratch import scratch_path
from gridcast.sources.tables import small_frame

PATIENCE = 200

# Multiplier for the round budget when a fit finishes without triggering early stopping.
_BUDGET_GROWTH = 4

_LEARNING_CURVE_SCHEMA = schemas.columns(
    round_no=schemas.INT,
    train_rmse=schemas.DOUBLE,
    valid_rmse=schemas.DOUBLE,
    is_best=schemas.BOOL,
)
_SPLIT_COUNTS_SCHEMA = schemas.columns(
    feature=schemas.STRING,
    feature_no=schemas.INT,
    n_splits=schemas.LONG,
    split_rank=schemas.INT,
    n_trees=schemas.INT,
)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The defaults are the tuned production values.

    ``colsample_bytree`` is the fraction of features that MLlib samples for each split, and
    ``min_child_weight`` is the minimum rows per leaf. MLlib has no L1 or L2 penalty on leaves.
    """

    colsample_bytree: float = 0.4
    subsample: float = 0.6
    learning_rate: float = 0.018
    rounds: int = 10_000
    max_depth: int = 5
    random_state: int = 1500
    min_child_weight: int = 16
    max_bins: int = 64


PRODUCTION_PARAMS = BoostingParams()


def fit_boosted_trees(
    vectors: DataFrame,
    params: BoostingParams = PRODUCTION_PARAMS,
    weight_col: str | None = None,
) -> GBTRegressionModel:
    """Fit a squared-error GBT on ``prepare_training_vectors`` output, with optional row weights."""
    regressor = GBTRegressor(
        featuresCol=VECTOR_COLUMN,
        labelCol=LABEL_COLUMN,
        lossType="squared",
        maxIter=params.rounds,
        # MLlib fits each tree to twice the residual, so halve the step to match the learning rate.
        stepSize=params.learning_rate / 2,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_child_weight,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(float(params.colsample_bytree)),
        seed=params.random_state,
    )
    if weight_col:
        regressor.setWeightCol(weight_col)
    if vectors.isEmpty():
        raise ValueError(
            "nothing to fit: no hour has both weather and non-zero metered output"
        )
    return regressor.fit(vectors)


def predict(
    model: GBTRegressionModel, vectors: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's raw prediction to rows that have a feature vector."""
    return model.transform(vectors, {model.predictionCol: output_col})


def truncate_model(
    spark: SparkSession, model: GBTRegressionModel, rounds: int
) -> GBTRegressionModel:
    """Return a model with only the first ``rounds`` trees. This requires MLlib's JVM API."""
    java_model = model._java_obj
    trees = java_model.trees()[:rounds]
    weights = java_model.treeWeights()[:rounds]
    java_class = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    truncated = GBTRegressionModel(
        java_class(model.uid, trees, weights, model.numFeatures)
    )
    return model._copyValues(truncated)


def find_stopping_point(
    errors: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best round (1-based) and the early stopping round, or None if not triggered."""
    best_round = 1
    for round_no, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, None


def next_round_budget(budgets: Sequence[int], best_round: int, patience: int) -> int:
    """Return the next round budget, given previous ``budgets`` that did not trigger early stopping.

    If the error has not improved for a quarter of ``patience``, it has probably plateaued, so the
    next fit runs just long enough to confirm it. If that fit does not stop either, the budget is
    multiplied again, which keeps the total cost within a constant factor of the last fit.
    """
    has_plateaued = 4 * (budgets[-1] - best_round) >= patience
    was_multiplied = len(budgets) == 1 or budgets[-1] == budgets[-2] * _BUDGET_GROWTH
    return (
        best_round + patience
        if has_plateaued and was_multiplied
        else budgets[-1] * _BUDGET_GROWTH
    )


def _rmse_by_round(model: GBTRegressionModel, vectors: DataFrame) -> list[float]:
    return [
        math.sqrt(error) for error in model.evaluateEachIteration(vectors, "squared")
    ]


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model at its best round, with per-round training and validation RMSE until stopping."""

    model: GBTRegressionModel
    best_round: int
    train_rmse: list[float]
    valid_rmse: list[float]

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        errors = enumerate(zip(self.train_rmse, self.valid_rmse, strict=True), start=1)
        records = (
            dict(
                round_no=n,
                train_rmse=train,
                valid_rmse=valid,
                is_best=n == self.best_round,
            )
            for n, (train, valid) in errors
        )
        return small_frame(spark, records, _LEARNING_CURVE_SCHEMA)


def fit_early_stopping(
    split_vectors: DataFrame,
    params: BoostingParams = PRODUCTION_PARAMS,
    patience: int = PATIENCE,
) -> EarlyStoppingResult:
    """Train on the ``is_train`` rows until validation error plateaus for ``patience`` rounds.

    MLlib's early stopping has no patience setting, and training cannot be resumed. The model is
    therefore fitted with a small round budget and refitted with larger ones, up to
    ``params.rounds``, until early stopping triggers. The fixed seed makes each fit extend the last.
    """
    if patience < 1:
        raise ValueError("patience must be at least 1")
    train = split_vectors.filter(F.col("is_train"))
    valid = split_vectors.filter(~F.col("is_train"))
    if valid.isEmpty():
        raise ValueError("early stopping needs validation rows")
    budgets = [patience * _BUDGET_GROWTH]
    while True:
        budget = min(budgets[-1], params.rounds)
        model = fit_boosted_trees(train, replace(params, rounds=budget))
        valid_rmse = _rmse_by_round(model, valid)
        best_round, stop_round = find_stopping_point(valid_rmse, patience)
        if stop_round or budget == params.rounds:
            best_model = truncate_model(split_vectors.sparkSession, model, best_round)
            train_rmse = _rmse_by_round(model, train)
            return EarlyStoppingResult(
                best_model, best_round, train_rmse[:stop_round], valid_rmse[:stop_round]
            )
        budgets.append(next_round_budget(budgets, best_round, patience))


def _count_splits(spark: SparkSession, model: GBTRegressionModel) -> Counter[int]:
    """Count splits per feature from the saved model's node table. Leaves have feature index -1."""
    model_path = scratch_path(spark, "trees")
    model.save(model_path)
    by_feature = spark.read.parquet(f"{model_path}/data").groupBy(
        "nodeData.split.featureIndex"
    )
    return Counter(dict(by_feature.count().collect()))


def feature_importance(spark: SparkSession, model: GBTRegressionModel) -> DataFrame:
    """Rank features by the number of tree nodes that split on them."""
    split_counts = _count_splits(spark, model)
    ranking = sorted(
        range(len(FEATURE_NAMES)), key=lambda index: (-split_counts[index], index)
    )
    n_trees = model.getNumTrees
    records = (
        dict(
            feature=FEATURE_NAMES[index],
            feature_no=index + 1,
            n_splits=split_counts[index],
            split_rank=rank,
            n_trees=n_trees,
        )
        for rank, index in enumerate(ranking, start=1)
    )
    return small_frame(spark, records, _SPLIT_COUNTS_SCHEMA)
