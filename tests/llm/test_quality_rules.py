import math
from collections import Counter, defaultdict
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import arrays, coded_texts, kneser_ney, queries
from gridcast.llm.corpus import read_table
from gridcast.llm.kneser_ney import compute_cross_perplexities
from gridcast.llm.quality_rules import apply_quality_rules
from gridcast.llm.workspace import Workspace
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    texts_frame,
    words_of,
)
from tests.support import create_df, collect_sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_kneser_ney(trigrams, vocab_size):
    """Return a recursive, dictionary-based interpolated modified Kneser-Ney estimator."""
    counts = {3: Counter(trigrams)}
    for order in (2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        for k in (1, 2, 3):
            estimate = (
                n[1] * n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            )
            discounts[order, k] = estimate if 0 < estimate < k else k / 2
        for gram, count in ngram_counts.items():
            counts_by_context[gram[:-1]].append(count)

    def probability(gram):
        if not gram:
            return 1 / vocab_size
        context_counts = counts_by_context[gram[:-1]]
        count = counts[len(gram)][gram]
        if not context_counts:
            return probability(gram[1:])
        backoff_mass = sum(discounts[len(gram), min(c, 3)] for c in context_counts)
        discounted_count = count - discounts.get((len(gram), min(count, 3)), 0)
        return (discounted_count + backoff_mass * probability(gram[1:])) / sum(
            context_counts
        )

    return probability


def test_perplexities_match_reference_regardless_of_sharding(spark):
    generator = TextGenerator()
    train_texts = [generator.prose(60) for _ in range(60)]
    east_rows = [(generator.prose(60, "east"), "east", n % 2) for n in range(30)]
    eval_texts = [
        *train_texts[:3],
        train_texts[0],
        generator.prose(200).title(),
        "12 Ab ## " * 4,
        "",
    ]
    north_rows = [
        (text, "north", fold)
        for fold, texts in enumerate([eval_texts, train_texts])
        for text in texts
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(north_rows + east_rows)]
    docs = create_df(spark, rows, f"{LABELLED_SCHEMA}, half int")
    counts = Counter(
        word for text in train_texts + eval_texts for word in words_of(text)
    )

    def get_word_shape(word):
        if counts[word] >= max(20, counts.total() / 1000):
            return word
        char_classes = [
            (c.islower(), c.isupper(), c.isdigit(), c in ".,;:?!") for c in word
        ]
        return char_classes[0], char_classes[-1], min((len(word) - 1) // 3, 3)

    def iter_reference_scores(to_symbol):
        def extract_trigrams(texts):
            padded = (
                ["<s>", "<s>", *map(to_symbol, words_of(text)), "</s>"]
                for text in texts
            )
            return [
                gram
                for tokens in padded
                for gram in zip(tokens, tokens[1:], tokens[2:])
            ]

        vocab = {gram[-1] for gram in extract_trigrams(train_texts + eval_texts)}
        for train_fold, eval_fold in [
            (train_texts, eval_texts),
            (eval_texts, train_texts),
        ]:
            probability = reference_kneser_ney(extract_trigrams(train_fold), len(vocab))
            for *context, _ in extract_trigrams(eval_texts)[::40]:
                assert sum(probability((*context, s)) for s in vocab) == pytest.approx(
                    1
                )
            doc_log_probs = (
                [math.log10(probability(gram)) for gram in extract_trigrams([text])]
                for text in eval_fold
            )
            yield from (-sum(log_probs) / len(log_probs) for log_probs in doc_log_probs)

    expected = [
        list(iter_reference_scores(to_symbol)) for to_symbol in (str, get_word_shape)
    ]
    for shard_bytes in (None, 3000):
        with Workspace(spark, "test") as workspace:
            scored = compute_cross_perplexities(
                docs,
                workspace,
                pa.Table.to_pydict,
                "doc_id long",
                shard_bytes=shard_bytes,
            )
            ids, *actual = zip(
                *collect_sorted_tuples(
                    scored, "doc_id", "log_perplexity", "shape_log_perplexity"
                )
            )
        assert ids == tuple(range(len(rows)))
        for actual_scores, expected_scores in zip(actual, expected):
            assert actual_scores[: len(north_rows)] == pytest.approx(
                expected_scores, abs=1e-6
            )


def test_texts_are_read_twice_and_scores_are_independent_of_bucket_count(
    spark, monkeypatch
):
    generator = TextGenerator()
    rows = [(n, generator.prose(60), "north", n % 2) for n in range(40)]
    docs = create_df(spark, rows, f"{LABELLED_SCHEMA}, half int")
    read_count = spark.sparkContext.accumulator(0)
    instrumented_docs = docs.withColumn(
        "text", F.udf(lambda text: read_count.add(1) or text)("text")
    )

    def compute_scores(df):
        with Workspace(spark, "test") as workspace:
            return collect_sorted_tuples(
                compute_cross_perplexities(
                    df, workspace, pa.Table.to_pydict, "doc_id long"
                )
            )

    single_bucket_scores = compute_scores(docs)
    monkeypatch.setattr(kneser_ney, "_BUCKET_ENTRIES", 100)
    assert compute_scores(instrumented_docs) == single_bucket_scores
    assert read_count.value == 2 * len(rows)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_language_groups_are_counted_separately_without_changing_scores(
    spark, monkeypatch
):
    generator = TextGenerator()
    langs = ["north", "east", "north", None]
    rows = [(n, generator.prose(60), langs[n % 4], n // 4 % 2) for n in range(100)]
    docs = create_df(spark, rows, f"{LABELLED_SCHEMA}, half int").coalesce(1)
    build_level = kneser_ney._Level.of
    n_languages = []

    def count_languages(replies, n_models):
        level = build_level(replies, n_models)
        n_languages.append(len(set(np.flatnonzero(level.census.any(1)) // 2)))
        return level

    def compute_scores():
        with Workspace(spark, "test") as workspace:
            return collect_sorted_tuples(
                compute_cross_perplexities(
                    docs, workspace, pa.Table.to_pydict, "doc_id long"
                )
            )

    single_group_scores = compute_scores()
    monkeypatch.setattr(coded_texts, "_MIN_GROUP_BYTES", 1)
    monkeypatch.setattr(kneser_ney._Level, "of", count_languages)
    assert compute_scores() == single_group_scores
    # Three word n-gram orders per language, then three shape n-gram orders across all languages.
    assert n_languages == [1] * 9 + [3] * 3


@pytest.mark.parametrize("largest", [0, 255, 256, 2**16, 2**24, 2**32])
def test_downcast_counts_round_trip(largest):
    counts = arrays.downcast_unsigned(np.array([0.0, largest]))
    assert arrays.decompress_downcast(arrays.compress(counts)).tolist() == [0, largest]


def test_distinct_by_codes_matches_distinct():
    codes = np.array([4, 0, 2, 4, 5, 0])
    keys = np.array([9, 1, 2**63, 1, 7, 9], np.uint64)[codes]
    unique_indices, inverse = arrays.distinct_by_codes(codes, 6, keys.take)
    assert keys[unique_indices].tolist() == [7, 9, 2**63]
    assert inverse.tolist() == arrays.distinct(keys)[1].tolist()


@pytest.mark.parametrize("keys", [[], [5, 2**64 - 1, 3, 5, 0, 2**64 - 2, 3, 2**40]])
def test_distinct_and_compression_preserve_low_bits_of_keys(keys):
    keys = np.array(keys, np.uint64)
    unique_indices, inverse = arrays.distinct(keys)
    assert keys[unique_indices].tolist() == sorted(set(keys.tolist()))
    assert keys[unique_indices][inverse].tolist() == keys.tolist()
    assert (
        arrays.decompress(arrays.compress(keys)).view(np.uint64).tolist()
        == keys.tolist()
    )


def test_rejects_prose_with_garbled_rare_words(spark):
    # Synthetic prose and a garbled copy. Every content word has a frequency below 1/1000.
    rng = TextGenerator().chance

    def generate_word():
        return "".join(rng.choices(ascii_lowercase, k=7))

    phrases = [f"the {generate_word()} of {generate_word()}" for _ in range(1000)]
    texts = [" ".join(rng.sample(phrases, 40)) for _ in range(300)]
    texts.append(
        " ".join(
            word if len(word) < 7 else generate_word() for word in texts[0].split()
        )
    )
    results = collect_by_doc_id(apply_quality_rules(texts_frame(spark, texts)))
    assert [n for n, row in sorted(results.items()) if row.kept] == list(range(300))
    assert results[300].perplexity > max(
        results[300].upper_band, 10 * results[0].perplexity
    )


def test_quality_metrics_match_reference_counts(spark):
    rng, fragments = TextGenerator().chance, [
        "a ",
        "b ",
        "a b a b ",
        "é#",
        "<\n",
        "\n",
        " \n",
        "x\r\n",
    ]
    unique_words = [f"w{n}" for n in range(100)]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=n)) for n in range(80)]
    texts += [" ".join(unique_words[:n]) for n in (19, 20)]
    texts += [" ".join(unique_words[:n] + unique_words[:15]) for n in (84, 85)]
    results = collect_by_doc_id(apply_quality_rules(texts_frame(spark, texts)))
    for doc_id, text in enumerate(texts):
        words, lines = words_of(text), [
            line for line in (text or "").split("\n") if words_of(line)
        ]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated_indices = {
            i + k
            for i, window in enumerate(windows)
            if windows.count(window) > 1
            for k in range(8)
        }
        failed = len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words)
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        counts = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        assert results[doc_id][1:7] == (*counts, len(repeated_indices), failed)
        assert results[doc_id].kept in ([False] if failed else [False, True])


def test_rejects_documents_outside_per_language_perplexity_bands(spark):
    generator = TextGenerator()
    rows = [
        (generator.prose(150, lang), lang)
        for lang in ("north", "east")
        for _ in range(150)
    ]
    rows += [(generator.prose(150, "south"), lang) for lang in (None, "rare")]
    # Synthetic lists and garbled text.
    list_texts = [
        " | ".join(f"Entry{n}" for n in range(100, end)) for end in range(150, 160)
    ]
    garbled_words = (
        "".join(generator.chance.choices("aA1.#", k=1 + n % 11)) for n in range(80)
    )
    rows += [(text, "north") for text in (" ".join(garbled_words), *list_texts)]
    docs = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], LABELLED_SCHEMA
    )
    results = collect_by_doc_id(apply_quality_rules(docs))
    assert [n for n, row in sorted(results.items()) if row.kept] == list(range(302))
    assert (
        results[303].perplexity
        < results[0].lower_band
        < results[0].upper_band
        < results[302].perplexity
    )
    assert results[0].upper_band != results[150].upper_band != results[300].upper_band
    assert results[300].upper_band == results[301].upper_band


def test_filters_junk_and_keeps_clean_sample_documents(spark, sample_tables):
    verdicts = queries.quality_verdicts(spark, sample_tables).where("NOT base_failed")
    rows = verdicts.join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    ).toPandas()
    keep_rates = rows.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99
    assert keep_rates[0] < 0.3
