import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from gridcast import Catalog
from gridcast.functions.metrics import rmse
from gridcast.jobs.inputs import RunInputs
from gridcast.jobs.tune import tune_model
from gridcast.model import boosting, features
from gridcast.model.features import FEATURE_NAMES, prepare_training_vectors
from gridcast.model.promotion import PromotedSettingsStore, promote_best_settings
from gridcast.model.tuning import SEARCH_SPACE, SearchBudget, sample_parameters
from gridcast.model.validation import cross_validate_by_unit
from gridcast.plans import datasets, metering, models, streams
from gridcast.plans.defaults import REPLAYED_RUN
from gridcast.reporting import Report
from gridcast.schemas import SUNLIGHT, WEATHER_COLUMNS
from tests.support import QUICK_FIT_PARAMS, TINY_FIT_PARAMS, at, collect_sorted_tuples


@pytest.fixture(scope="module")
def inputs(spark, odd_tables):
    return RunInputs(Catalog(spark, odd_tables), REPLAYED_RUN)


@pytest.fixture(scope="module")
def vectors(inputs):
    return prepare_training_vectors(inputs.fitting_features)


@pytest.fixture(scope="module")
def many_keys(spark):
    row_id = F.col("id")
    return spark.range(200_000).select(
        (row_id % 50).alias("gtp"), row_id.alias("datetime_msc")
    )


def compute_rmse(df, prediction_col="prediction"):
    return df.agg(rmse(F.col(prediction_col) - F.col("fact"))).first()[0]


def assert_beats_mean_baseline(spark, data_dir, predictions):
    """Assert that RMSE on hours after the run is well below the training-mean baseline."""
    mean = (
        datasets.split_train_validation(spark, data_dir).agg(F.avg("fact")).first()[0]
    )
    actuals = metering.hourly_actuals(spark, data_dir).withColumnRenamed(
        "dt", "datetime_msc"
    )
    holdout = predictions.join(
        actuals.where("fact != 0"), ["gtp", "datetime_msc"]
    ).toPandas()
    assert len(holdout) > 10
    preds = (holdout.prediction, mean)
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((pred - holdout.fact) ** 2)) for pred in preds
    )
    assert model_rmse < 0.7 * baseline_rmse


def test_split_and_resamples_cover_exactly_the_training_rows(
    spark, odd_tables, vectors
):
    expected = collect_sorted_tuples(vectors, "gtp", "datetime_msc", "fact")
    assert (
        collect_sorted_tuples(
            datasets.split_train_validation(spark, odd_tables).drop("is_train")
        )
        == expected
    )
    resampled = collect_sorted_tuples(
        datasets.bootstrap_resamples(spark, odd_tables).drop("draws")
    )
    assert resampled == [
        (unit, hour, member) for unit, hour, _ in expected for member in (1, 2, 3)
    ]


@pytest.mark.parametrize("tables", ["learnable_tables", "sample_tables"])
def test_global_model_scores_all_rows_and_beats_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = models.fit_boosted_trees(spark, data_dir, params=QUICK_FIT_PARAMS)
    columns = ["dataset", "gtp", "datetime_msc", "fact"]
    assert collect_sorted_tuples(scored, *columns) == collect_sorted_tuples(
        datasets.feature_matrix(spark, data_dir), *columns
    )
    assert_beats_mean_baseline(
        spark, data_dir, scored.where("dataset = 'score'").drop("fact")
    )


def test_ensemble_applies_uplift_to_mean_of_distinct_members(spark, odd_tables):
    scored = models.predict_ensemble(
        spark, odd_tables, params=TINY_FIT_PARAMS, uplift=2
    ).toPandas()
    members = scored[["member_1", "member_2", "member_3"]]
    assert np.isfinite(members).all(axis=None)
    assert not members.T.duplicated().any()
    assert scored.prediction.to_numpy() == pytest.approx(2 * members.mean(axis=1))
    assert set(scored.gtp) == {
        "GVIE0002",
        "GVIE0003",
        "GVIE0004",
        "GKZ00001",
        "GROZ0001",
    }


def test_fit_is_independent_of_row_order_and_partitioning(inputs, vectors):
    shuffled = prepare_training_vectors(
        inputs.fitting_features.orderBy(F.rand(1)).repartition(5)
    )
    expected, actual = (
        collect_sorted_tuples(
            boosting.predict(boosting.fit_boosted_trees(df, TINY_FIT_PARAMS), vectors),
            "prediction",
        )
        for df in (vectors, shuffled)
    )
    assert expected == actual


def test_fit_is_independent_of_parallelism(spark, odd_tables, monkeypatch):
    def fit_and_predict(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        session = spark.newSession()
        for conf_key in (
            "spark.sql.shuffle.partitions",
            "spark.sql.leafNodeDefaultParallelism",
        ):
            session.conf.set(conf_key, cores)
        return collect_sorted_tuples(
            models.fit_boosted_trees(session, odd_tables, params=TINY_FIT_PARAMS)
        )

    monkeypatch.setattr(features, "MAX_PARTITION_ROWS", 100)
    assert fit_and_predict(2) == fit_and_predict(13)


def test_partition_count_scales_with_rows_to_bound_partition_size(
    inputs, vectors, monkeypatch
):
    assert [features.compute_num_partitions(n) for n in (0, 50_000, 10**9)] == [
        1,
        8,
        3001,
    ]
    assert all(
        10**n / features.compute_num_partitions(10**n) < 500_000 for n in range(14)
    )
    monkeypatch.setattr(features, "MAX_PARTITION_ROWS", 20)
    repartitioned = prepare_training_vectors(inputs.fitting_features)
    assert (
        repartitioned.rdd.getNumPartitions()
        == features.compute_num_partitions(vectors.count())
        > 8
    )
    assert collect_sorted_tuples(
        repartitioned, "gtp", "datetime_msc"
    ) == collect_sorted_tuples(vectors, "gtp", "datetime_msc")


def test_empty_training_set_raises_descriptive_error(vectors):
    with pytest.raises(ValueError, match="nothing to fit"):
        boosting.fit_boosted_trees(vectors.limit(0), TINY_FIT_PARAMS)


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([5, 4, 3], (3, None)),
        ([5, 3, 3, 4, 1], (2, 4)),
        ([5, 6, 4, 6, 3, 9], (5, None)),
    ],
)
def test_early_stopping_patience_counts_from_earliest_best_round(errors, expected):
    assert boosting.find_stopping_point(errors, patience=2) == expected


@pytest.mark.parametrize(
    ("tried", "best", "expected"),
    [
        ([800], 799, 3200),
        ([800], 700, 900),
        ([800, 900], 810, 3600),
        ([800, 3200], 3100, 3300),
    ],
)
def test_plateau_extends_round_budget_once_to_cover_patience(tried, best, expected):
    assert boosting.next_round_budget(tried, best, patience=200) == expected


def test_best_round_beats_mean_baseline_on_validation_set(spark, learnable_tables):
    curve = models.fit_early_stopping(
        spark, learnable_tables, params=QUICK_FIT_PARAMS, patience=2
    )
    split = datasets.split_train_validation(spark, learnable_tables)
    mean = split.where("is_train").agg(F.avg("fact")).first()[0]
    baseline = compute_rmse(
        split.where("NOT is_train").withColumn("prediction", F.lit(mean))
    )
    assert curve.where("is_best").first().valid_rmse < 0.7 * baseline


def test_streaming_predictions_beat_mean_baseline(spark, learnable_tables):
    scored = streams.stream_score_weather(
        spark, learnable_tables, params=QUICK_FIT_PARAMS
    )
    assert_beats_mean_baseline(spark, learnable_tables, scored)


def test_learning_curve_flags_best_round(spark, odd_tables):
    params = replace(TINY_FIT_PARAMS, rounds=4)
    curve = models.fit_early_stopping(
        spark, odd_tables, params=params, patience=3
    ).toPandas()
    assert curve.round_no.tolist() == [1, 2, 3, 4]
    assert curve.index[curve.is_best].tolist() == [curve.valid_rmse.idxmin()]
    assert set(zip(curve.patience, curve.max_rounds, strict=True)) == {(3, 4)}


def test_sunlight_feature_ranks_first_by_split_count(spark, odd_tables):
    ranked = models.feature_importance(
        spark, odd_tables, params=QUICK_FIT_PARAMS
    ).toPandas()
    ranked = ranked.set_index("feature")
    assert tuple(ranked.sort_values("feature_no").index) == FEATURE_NAMES
    assert ranked.split_rank[SUNLIGHT] == 1
    assert ranked.n_splits[list(WEATHER_COLUMNS[3:5])].tolist() == [0, 0]
    assert (
        0
        < ranked.n_splits.sum()
        <= 31 * QUICK_FIT_PARAMS.rounds
        == 31 * ranked.n_trees.max()
    )


def test_cross_validation_excludes_holdout_unit_from_training(
    spark, odd_tables, inputs
):
    result = models.unseen_unit_validation(spark, odd_tables, params=TINY_FIT_PARAMS)
    scores = {row.gtp: row for row in result.collect()}
    assert {unit: row.fold for unit, row in scores.items()} == {
        "GVIE0002": 0,
        "GVIE0003": 1,
        "GVIE0004": 2,
    }
    df = prepare_training_vectors(inputs.fitting_features)
    holdout = df.where("gtp = 'GVIE0003'")
    train = df.where("gtp != 'GVIE0003'")
    holdout = boosting.predict(
        boosting.fit_boosted_trees(train, TINY_FIT_PARAMS), holdout
    )
    holdout = holdout.withColumn("mean", F.lit(train.agg(F.avg("fact")).first()[0]))
    expected = (holdout.count(), compute_rmse(holdout, "mean"), compute_rmse(holdout))
    assert scores["GVIE0003"][2:] == pytest.approx(expected)


def test_single_fold_returns_null_metrics(vectors):
    (row,) = cross_validate_by_unit(
        vectors.where("gtp = 'GVIE0003'"), TINY_FIT_PARAMS
    ).collect()
    assert row.n_rows > 0
    assert (row.baseline_rmse, row.rmse) == (None, None)


def test_tuning_samples_reproducibly_and_reports_best_trial(spark, inputs):
    report = Report(spark)
    trials = tune_model(
        inputs, SearchBudget(trials=3, rounds=2), report, seed=4
    ).toPandas()
    samples = trials[list(SEARCH_SPACE)].to_dict("records")
    assert samples == [sample_parameters(4, trial) for trial in range(3)]
    assert samples[0] != samples[1] != sample_parameters(5, 1)
    assert trials.trial[trials.best_valid].tolist() == [trials.valid_r2.idxmax()]
    assert trials.trial[trials.best_train].tolist() == [trials.train_r2.idxmax()]
    assert 0 < report.figures["best trial"]["valid_r2"] == trials.valid_r2.max() <= 1
    assert report.figures["search"] == {"n_trials": 3}
    assert report.figures["parameter importance"].keys() == SEARCH_SPACE.keys()


def test_first_trial_is_sampled_from_search_space():
    samples = [sample_parameters(seed, trial=0) for seed in range(5)]
    assert len({tuple(params.values()) for params in samples}) == 5
    assert all(
        params[name] in values
        for params in samples
        for name, values in SEARCH_SPACE.items()
    )


def test_promotes_candidate_with_lowest_holdout_rmse(
    spark, odd_tables, inputs, tmp_path
):
    budget = SearchBudget(trials=2, rounds=2)
    start = at("2024-04-28")
    options = dict(
        params=TINY_FIT_PARAMS, budget=budget, hold_out_from=start, output=str(tmp_path)
    )
    candidates = models.promote_tuned_settings(spark, odd_tables, **options).toPandas()
    assert candidates.candidate.tolist() == ["current", "best_train", "best_valid"]
    assert candidates.index[candidates.is_chosen].tolist() == [candidates.rmse.idxmin()]
    (best_params,) = candidates[candidates.is_chosen][list(SEARCH_SPACE)].to_dict(
        "records"
    )
    assert PromotedSettingsStore(spark, str(tmp_path)).newest(None) == replace(
        TINY_FIT_PARAMS, **best_params
    )

    is_holdout = F.expr(f"datetime_msc >= TIMESTAMP_NTZ '{start}'")
    train = inputs.fitting_features.where(~is_holdout)
    holdout = inputs.fitting_features.where(is_holdout)
    model = boosting.fit_boosted_trees(prepare_training_vectors(train), TINY_FIT_PARAMS)
    scored = boosting.predict(model, features.with_vector(holdout))
    scored = scored.withColumn("mean", F.lit(train.agg(F.avg("fact")).first()[0]))
    expected = [
        train.count(),
        holdout.count(),
        compute_rmse(scored, "mean"),
        compute_rmse(scored),
    ]
    current = candidates.loc[0, ["n_fit", "n_test", "baseline_rmse", "rmse"]]
    assert current.tolist() == pytest.approx(expected)


def test_skips_promotion_when_holdout_is_empty(spark, inputs, tmp_path):
    store = PromotedSettingsStore(spark, str(tmp_path))
    df = inputs.fitting_features
    future_cutoff = at("2030-01-01")
    assert promote_best_settings(
        df, future_cutoff, TINY_FIT_PARAMS, SearchBudget(), store
    ).isEmpty()
    assert store.newest(QUICK_FIT_PARAMS) == QUICK_FIT_PARAMS
