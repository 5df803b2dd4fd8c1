import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import quality_classifier, queries
from gridcast.llm.corpus import read_table
from gridcast.llm.logistic import Logistic, sigmoid
from gridcast.llm.quality_classifier import CoTrainingSettings, classify_quality
from tests.llm.made_up import EDGE_CASE_TEXTS, SCHEMAS, TextGenerator, texts_frame
from tests.support import create_df, collect_sorted_tuples


def create_labels_df(spark, labels):
    return create_df(
        spark, [(n, label, None) for n, label in labels], SCHEMAS["labels"]
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    fitted = Logistic.fit(features, labels.astype(int), penalty=1.0)
    assert [*fitted.weights, fitted.intercept] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_co_training_lets_content_view_detect_unlabelled_junk(spark, monkeypatch):
    # Two types of synthetic junk share one source, and only the first type is labelled.
    generator = TextGenerator()
    variants = [
        ("library", str),
        ("farm", lambda text: text.replace("a", "#")),
        ("farm", str.upper),
    ]
    rows = [
        (doc_id, transform(generator.prose(80)), "north", source, 500)
        for doc_id, (source, transform) in enumerate(variants * 300)
    ]
    docs = create_df(spark, rows, SCHEMAS["documents"])
    labels = create_labels_df(spark, [(n, 1 - n % 3) for n in range(600) if n % 3 < 2])
    fit_calls, fit = [], quality_classifier._View.fit
    monkeypatch.setattr(
        quality_classifier._View,
        "fit",
        lambda *args: fit_calls.append(args) or fit(*args),
    )

    def get_uppercase_content_score(turns):
        scored = classify_quality(
            docs, labels, CoTrainingSettings(turns=turns, max_labelled=300)
        )
        assert scored.where("doc_id % 3 = 0 AND NOT kept").isEmpty()
        return scored.where("doc_id % 3 = 2").agg(F.avg("content_score")).first()[0]

    assert 0.3 < get_uppercase_content_score(turns=0) < 0.7
    assert get_uppercase_content_score(turns=2) < 0.1
    for _, labelled, pseudo_labelled, held_out in fit_calls[-2:]:
        assert len(labelled) + len(held_out) == 300
        assert len(pseudo_labelled) > 100
        assert all(
            n >= 600 or n % 3 == 2 for n in pseudo_labelled["doc_id"].to_pylist()
        )


@pytest.mark.parametrize(
    "marks", [[], [(0, None), (99, 0)], [(n, 1) for n in range(8)]]
)
def test_keeps_all_documents_without_negative_examples(spark, marks):
    scored = classify_quality(
        texts_frame(spark, EDGE_CASE_TEXTS), create_labels_df(spark, marks)
    )
    assert collect_sorted_tuples(scored, "kept") == [(True,)] * len(EDGE_CASE_TEXTS)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_tables):
    scored = queries.quality_scores(spark, sample_tables).where("held_out")
    rows = scored.join(read_table(spark, sample_tables, "labels"), "doc_id").toPandas()
    keep_rates = rows.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.15
    assert ((rows.score - rows.quality) ** 2).mean() < 0.03


def test_each_iteration_scans_corpus_once_and_limits_candidates_per_task(
    spark, monkeypatch
):
    # Synthetic prose and uppercase junk.
    generator = TextGenerator()
    variants = [("farm", str.upper), ("library", str)] * 200
    rows = [
        (n, transform(generator.prose(40)), "north", source, 300)
        for n, (source, transform) in enumerate(variants)
    ]
    docs = create_df(spark, rows, SCHEMAS["documents"]).coalesce(1)
    candidate_counts = []
    map_partitions = quality_classifier.map_partitions

    def count_candidates(df, func, schema):
        result = map_partitions(df, func, schema)
        if "sureness" in result.columns:
            candidate_counts.append(result.count())
        return result

    monkeypatch.setattr(quality_classifier, "map_partitions", count_candidates)
    labels = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    classify_quality(docs, labels, CoTrainingSettings(turns=2, per_turn=10))
    assert candidate_counts == [20, 20]
