"""Cross-validation grouped by unit, to measure how the model generalizes to unseen plants."""

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.concurrency import map_concurrently
from gridcast.functions.metrics import rmse
from gridcast.model.boosting import (
    PRODUCTION_PARAMS,
    BoostingParams,
    fit_boosted_trees,
    predict,
)
from gridcast.model.features import LABEL_COLUMN

N_FOLDS = 3


def cross_validate_by_unit(
    vectors: DataFrame,
    params: BoostingParams = PRODUCTION_PARAMS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return each unit's out-of-fold RMSE for the model and for a training-mean baseline.

    This estimates the error for unmetered units, whose forecasts come from a model trained only on
    other units. Both metrics are null when all units fall into one fold.
    """
    fold = F.col("fold")
    df = vectors.withColumn("fold", F.col("unit_code") % n_folds)
    non_empty_folds = [row.fold for row in df.select(fold).distinct().collect()]
    holdout_folds = non_empty_folds if len(non_empty_folds) > 1 else []

    def fit_excluding_fold(fold_id: int) -> tuple[float, GBTRegressionModel]:
        train_df = df.filter(fold != fold_id)
        return train_df.agg(F.avg(LABEL_COLUMN)).first()[0], fit_boosted_trees(
            train_df, params
        )

    null_double = F.lit(None).cast("double")
    predictions_df = df.filter(F.lit(not holdout_folds)).withColumns(
        {"prediction": null_double, "mean": null_double}
    )
    fits = map_concurrently(vectors.sparkSession, fit_excluding_fold, holdout_folds)
    for fold_id, (mean, model) in zip(holdout_folds, fits, strict=True):
        holdout_df = df.filter(fold == fold_id).withColumn("mean", F.lit(mean))
        predictions_df = predictions_df.unionByName(predict(model, holdout_df))
    return predictions_df.groupBy("gtp", fold).agg(
        F.count("*").alias("n_rows"),
        rmse(F.col("mean") - F.col(LABEL_COLUMN)).alias("baseline_rmse"),
        rmse(F.col("prediction") - F.col(LABEL_COLUMN)).alias("rmse"),
    )
