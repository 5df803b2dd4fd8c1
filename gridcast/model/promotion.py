"""Compare tuned hyperparameters with the current ones and persist the best for later runs."""

from dataclasses import asdict, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.concurrency import map_concurrently
from gridcast.functions.calendar import timestamp_ntz_literal
from gridcast.functions.metrics import rmse
from gridcast.model.boosting import BoostingParams, fit_boosted_trees, predict
from gridcast.model.features import LABEL_COLUMN, prepare_training_vectors, with_vector
from gridcast.model.sampling import split_train_validation
from gridcast.model.tuning import SEARCH_SPACE, SearchBudget, search_params
from gridcast.sources.records import RecordFolder
from gridcast.sources.scratch import checkpoint_and_measure
from gridcast.sources.tables import small_frame

CANDIDATES_SCHEMA = schemas.columns(
    candidate=schemas.STRING,
    **schemas.SEARCH_PARAMETERS,
    n_rounds=schemas.INT,
    n_fit=schemas.LONG,
    n_test=schemas.LONG,
    baseline_rmse=schemas.DOUBLE,
    rmse=schemas.DOUBLE,
    is_chosen=schemas.BOOL,
)


class PromotedSettingsStore:
    """Folder-backed history of promoted boosting settings. The latest version is active."""

    def __init__(self, spark: SparkSession, folder: str):
        self._choices = RecordFolder(spark, folder)

    def newest(self, default: BoostingParams) -> BoostingParams:
        version = self._last_number()
        return BoostingParams(**self._choices.get(str(version))) if version else default

    def promote(self, params: BoostingParams) -> None:
        self._choices.put(str(self._last_number() + 1), asdict(params))

    def _last_number(self) -> int:
        return max(map(int, self._choices.names()), default=0)


def promote_best_settings(
    labeled_df: DataFrame,
    holdout_start: datetime,
    current_params: BoostingParams,
    budget: SearchBudget,
    store: PromotedSettingsStore,
) -> DataFrame:
    """Tune on rows before ``holdout_start`` and promote the settings with the lowest holdout RMSE.

    ``current_params`` is compared with the best trials by training and by validation score, all
    using the current number of rounds, and is preferred on a tie. Holdout rows are never used for
    tuning or training. If either split is empty, nothing is compared or stored.
    """
    spark = labeled_df.sparkSession
    is_holdout = F.col("datetime_msc") >= timestamp_ntz_literal(holdout_start)
    df, split_stats = checkpoint_and_measure(
        labeled_df,
        n_fit=F.count_if(~is_holdout),
        n_test=F.count_if(is_holdout),
        mean=F.avg(F.when(~is_holdout, F.col(LABEL_COLUMN))),
    )
    if not (split_stats["n_fit"] and split_stats["n_test"]):
        return small_frame(spark, [], CANDIDATES_SCHEMA)
    train_df = prepare_training_vectors(df.filter(~is_holdout))
    holdout_df = df.filter(is_holdout)
    trials_df = search_params(split_train_validation(train_df), budget)
    candidates = {"current": current_params} | {
        flag_col: replace(current_params, **best_trial.asDict())
        for flag_col in ("best_train", "best_valid")
        for best_trial in trials_df.filter(flag_col).select(*SEARCH_SPACE).collect()
    }

    def evaluate_params(params: BoostingParams) -> dict[str, Any]:
        predictions_df = predict(
            fit_boosted_trees(train_df, params), with_vector(holdout_df)
        )
        metrics_df = predictions_df.agg(
            rmse(split_stats["mean"] - F.col(LABEL_COLUMN)).alias("baseline_rmse"),
            rmse(F.col("prediction") - F.col(LABEL_COLUMN)).alias("rmse"),
        )
        return (
            asdict(params)
            | split_stats
            | metrics_df.first().asDict()
            | {"n_rounds": params.rounds}
        )

    unique_params = list(dict.fromkeys(candidates.values()))
    results = dict(
        zip(
            unique_params,
            map_concurrently(spark, evaluate_params, unique_params),
            strict=True,
        )
    )
    best_name = min(candidates, key=lambda name: results[candidates[name]]["rmse"])
    store.promote(candidates[best_name])
    records = (
        results[params] | {"candidate": name, "is_chosen": name == best_name}
        for name, params in candidates.items()
    )
    return small_frame(spark, records, CANDIDATES_SCHEMA)
