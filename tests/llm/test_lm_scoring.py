import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import queries
from gridcast.llm.lm_scoring import NetworkSettings, score_documents
from gridcast.llm.log_bilinear import LogBilinear
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    lowercase_ascii,
    texts_frame,
    words_of,
)
from tests.support import assert_same_table

UNIFORM = np.full(6, 1 / 6)
SMALL_NETWORK_SETTINGS = NetworkSettings(frequent_words=20, endings=8, width=8, steps=2)


def test_probabilities_sum_to_one_for_each_context():
    model = LogBilinear.initial(UNIFORM, context=2, width=4, seed=0)
    model = replace(model, parameters=model.parameters * 20)
    contexts = np.repeat([[0, 0], [3, 1], [1, 3]], 6, axis=0)
    probs = np.exp(model.log_probabilities(contexts, np.tile(np.arange(6), 3))).reshape(
        3, 6
    )
    assert probs.sum(1) == pytest.approx(1, abs=1e-4)
    assert not np.allclose(np.log(probs[1]), np.log(probs[2]))


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = LogBilinear.initial(UNIFORM, context=2, width=3, seed=0)
    model = replace(model, parameters=rng.normal(size=len(model.parameters)))
    contexts, targets, noise_samples = (
        rng.integers(6, size=size) for size in [(8, 2), 8, (2, 5)]
    )
    noise_logits = np.log(5 * UNIFORM)

    def objective(parameters):
        inputs, positions, outputs, biases = replace(
            model, parameters=parameters
        ).parts()
        logits = (
            inputs[contexts].reshape(8, -1) @ positions @ outputs.T
            + biases
            - noise_logits
        )
        target_losses = (np.logaddexp(0, -logits[i, targets[i]]) for i in range(8))
        return -sum(target_losses) - sum(
            np.logaddexp(0, logits[i, noise_samples[i // 4]]).sum() for i in range(8)
        )

    base_params = model.parameters
    deltas = 1e-6 * np.eye(len(model.parameters))
    numerical_grad = [
        (objective(base_params + delta) - objective(base_params - delta)) / 2e-6
        for delta in deltas
    ]
    analytic_grad = model.gradient(contexts, targets, noise_samples, noise_logits)
    assert analytic_grad == pytest.approx(numerical_grad, abs=1e-5)


def test_training_learns_to_predict_next_token():
    rng = np.random.default_rng(0)
    contexts = rng.integers(6, size=(200_000, 2))
    targets = (contexts[:, 1] + 1) % 6
    initial_model = LogBilinear.initial(UNIFORM, context=2, width=8, seed=0)
    model = initial_model.trained(contexts, targets, UNIFORM, 0.15, rng)
    assert np.exp(model.log_probabilities(contexts, targets)).min() > 0.9


def test_counts_are_exact_across_shards_and_scores_are_independent_of_partitioning(
    spark,
):
    generator = TextGenerator()
    texts = EDGE_CASE_TEXTS + [
        generator.prose(n).title() for n in (5, 50, 50, 400, 400, 20_000)
    ]
    tokens_by_doc = [[*words_of(lowercase_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokens_by_doc)
        if doc_id % 3 != 1
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs_df = texts_frame(spark, texts)
    scores, repartitioned_scores = (
        score_documents(
            df, F.col("doc_id") % 3 == 1, SMALL_NETWORK_SETTINGS, shard_bytes=20_000
        ).toArrow()
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sorted(scores["doc_id"].to_pylist()) == list(range(len(texts)))
    for row in scores.to_pylist():
        tokens = tokens_by_doc[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), counts.total())
        assert row["n_known"] == sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row["base_score"] == pytest.approx(base_score)
        assert -math.inf < row["score"] < 0
    assert_same_table(scores, repartitioned_scores)


def test_probabilities_of_all_texts_sum_to_one(spark):
    # With a single suffix class, "new" represents every out-of-vocabulary word.
    eval_texts = [""]
    for _ in range(7):
        eval_texts = [""] + [
            f"{word} {rest}" for word in ("a", "b", "new") for rest in eval_texts
        ]
    train_texts = ["a", "a b", "", "", "", ""] * 5
    settings = NetworkSettings(frequent_words=1, endings=1, steps=1)
    docs_df = texts_frame(spark, train_texts + eval_texts)
    scores_df = score_documents(
        docs_df, F.col("doc_id") >= len(train_texts), settings
    ).filter("held_out")
    assert 0.995 < scores_df.agg(F.sum(F.pow(10, "score"))).first()[0] <= 1 + 1e-6


def test_word_order_affects_model_score_but_not_baseline(spark):
    texts = ["red green blue " * 30] * 600 + [
        "red green blue " * 5,
        "blue green red " * 5,
    ]
    scores = collect_by_doc_id(
        score_documents(
            texts_frame(spark, texts), F.col("doc_id") >= 600, SMALL_NETWORK_SETTINGS
        )
    )
    assert scores[600].base_score == pytest.approx(scores[601].base_score)
    assert scores[600].score > scores[600].base_score > scores[601].score


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, sample_tables):
    held_out_df = queries.language_model_scores(spark, sample_tables).filter("held_out")
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert held_out_df.agg(gain_per_token).first()[0] > 0.15
