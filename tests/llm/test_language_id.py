from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from gridcast.llm import language_id, queries
from gridcast.llm.arrays import GOLDEN_RATIO_64
from gridcast.llm.corpus import in_fold, read_table
from gridcast.llm.language_id import LanguageProfiles
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    collect_by_doc_id,
    texts_frame,
)
from tests.support import create_df, collect_sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def top_ngrams(texts, top_k):
    """Return the most frequent n-grams of up to four characters, breaking ties by hash."""

    def hash_ngram(ngram):
        hash_value = 1
        for char in ngram:
            hash_value = (hash_value + ord(char)) * int(GOLDEN_RATIO_64) % 2**64
        return hash_value >> 20

    words = [
        f"\0{word}\0"
        for text in texts
        for word in regex.findall(r"\p{L}+", text.lower())
    ]
    ngrams = (
        w[i : i + n] for w in words for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    counts = Counter(ngrams)
    del counts["\0"]
    return sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))[:top_k]


def test_scores_match_reference_out_of_place_distance(spark):
    generator = TextGenerator()
    train_texts = {
        lang: [generator.prose(80, lang) for _ in range(5)] for lang in SYLLABLES
    }
    rows = [(0, text, lang) for lang, texts in train_texts.items() for text in texts]
    profiles = LanguageProfiles.learn(
        create_df(spark, [*rows, (1, "zzz", None)], LABELLED_SCHEMA), size=120
    )
    cases = [
        (lang, generator.prose(n, lang).title())
        for lang in SYLLABLES
        for n in (3, 30, 3000)
    ]
    predictions = collect_by_doc_id(
        profiles.identify(texts_frame(spark, [text for _, text in cases]), 50)
    )
    for doc_id, (lang, text) in enumerate(cases):
        doc_ngrams, lang_ngrams = top_ngrams([text], 50), top_ngrams(
            train_texts[lang], 120
        )
        distances = [
            abs(lang_ngrams.index(g) - rank) if g in lang_ngrams else 120
            for rank, g in enumerate(doc_ngrams)
        ]
        assert predictions[doc_id][1:] == (
            lang,
            pytest.approx(1 - sum(distances) / (120 * len(doc_ngrams))),
        )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    profiles = LanguageProfiles.learn(
        create_df(spark, [(0, "one", "b"), (1, "one", "a")], LABELLED_SCHEMA)
    )
    predictions = collect_sorted_tuples(
        profiles.identify(texts_frame(spark, EDGE_CASE_TEXTS[:5] + ["漢"]))
    )
    assert [row[1:] for row in predictions] == [("und", 0)] * 3 + [
        ("a", 1),
        ("und", 0),
        ("a", 0),
    ]


def test_long_text_prediction_is_not_biased_towards_prefix(spark):
    generator = TextGenerator()
    rows = [(0, generator.prose(500, lang), lang) for lang in SYLLABLES]
    docs_df = texts_frame(
        spark, [f"{generator.prose(20_000)} {generator.prose(100_000, 'east')}"]
    )
    assert (
        LanguageProfiles.learn(create_df(spark, rows, LABELLED_SCHEMA))
        .identify(docs_df)
        .first()[1]
        == "east"
    )


def test_returns_undetermined_without_language_labels(spark):
    profiles = LanguageProfiles.learn(
        create_df(spark, [(0, "text", None)], LABELLED_SCHEMA)
    )
    assert collect_sorted_tuples(profiles.identify(texts_frame(spark, ["text"]))) == [
        (0, "und", 0)
    ]


def test_rejects_too_many_distinct_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageProfiles.learn(
            create_df(spark, [(i, "text", str(i)) for i in range(3)], LABELLED_SCHEMA)
        )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs_df = read_table(spark, sample_tables, "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(in_fold(4, 2), "wrong").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = queries.document_languages(spark, str(tmp_path))
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    n_correct, n_total = held_out_df.agg(
        F.expr("count_if(lang = lang_pred)"), F.count("*")
    ).first()
    assert n_correct > 0.98 * n_total > 200
