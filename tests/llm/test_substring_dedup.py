from itertools import count

import pytest
from pyspark.sql import functions as F

from gridcast.llm.substring_dedup import (
    iter_candidate_levels,
    doubling_lengths,
    remove_repeated_passages,
)
from gridcast.llm.workspace import Workspace
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    texts_frame,
    words_of,
)
from tests.support import create_df, collect_sorted_tuples


def removed_by_brute_force(texts, window):
    """Return the indices of the words that deduplication should remove from each text."""
    first_seen, removed_indices = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        starts = range(len(words) - window + 1)
        windows = ((i, tuple(words[i : i + window])) for i in starts)
        duplicate_starts = (
            i for i, ngram in windows if first_seen.setdefault(ngram, doc_id) < doc_id
        )
        removed_indices.append(
            {i + offset for i in duplicate_starts for offset in range(window)}
        )
    return removed_indices


def test_window_lengths_roughly_double():
    assert doubling_lengths(50, 12) == [13, 25, 50]
    assert doubling_lengths(8, 1) == [1, 2, 4, 8]
    assert doubling_lengths(5, 12) == [5]


@pytest.mark.parametrize(
    ("window", "shortest", "alphabet"), [(1, 1, 300), (11, 2, 2), (50, 12, 9)]
)
def test_deduplication_matches_brute_force_across_shards(
    spark, window, shortest, alphabet
):
    rng = TextGenerator(window).chance
    source_words = [f"w{rng.randrange(alphabet)}" for _ in range(900)]

    def generate_text():
        starts = (rng.randrange(800) for _ in range(rng.randrange(4)))
        words = [
            word
            for i in starts
            for word in source_words[i : i + rng.randrange(2 * window + 3)]
        ]
        return "".join(word + rng.choice([" ", " ", "\n", "\t  "]) for word in words)

    texts = [generate_text() for _ in range(120)] + [
        *EDGE_CASE_TEXTS,
        "la " * 200,
        " ".join(source_words * 20),
    ] * 2
    cleaned = collect_by_doc_id(
        remove_repeated_passages(
            texts_frame(spark, texts), window, shortest, shard_bytes=8000
        )
    )
    assert len(cleaned) == len(texts)
    for doc_id, removed_indices in enumerate(removed_by_brute_force(texts, window)):
        row, words = cleaned[doc_id], words_of(texts[doc_id])
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [i for span in row.removed for i in range(*span)] == sorted(
            removed_indices
        )
        assert removed_indices or row.text == (texts[doc_id] or "")


def test_removes_50_word_duplicates_but_keeps_shorter_and_same_id_repeats(spark):
    passage = [f"w{n}" for n in range(50)]
    full_text = " ".join(passage)
    short_text = " ".join(passage[1:])
    rows = [
        (-7, f"{full_text} {full_text}"),
        (-7, full_text),
        (3, f"Start.\n{full_text}\n\nEnd.\n"),
        (4, short_text),
    ]
    rows += [
        (5, full_text.upper()),
        (6, full_text),
        (6, full_text),
        (6, "other text"),
        (None, full_text),
    ]
    cleaned = remove_repeated_passages(
        create_df(spark, rows, "doc_id long, text string")
    )
    expected = [
        *rows[:2],
        (3, "Start.\nEnd.\n"),
        *rows[3:5],
        (6, ""),
        (6, ""),
        (6, "other text"),
    ]
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == sorted(expected)


def test_doubling_prunes_candidates_and_stops_when_none_remain(spark):
    shared = " ".join(f"s{n}" for n in range(11))
    texts = [
        f"a b {shared} c d",
        f"e {shared} f a b g",
        " ".join(f"u{n}" for n in range(500)),
    ]
    passages = texts_frame(spark, texts).selectExpr(
        "*", "0L AS row_hash", "0L AS first"
    )
    with Workspace(spark, "test") as workspace:
        levels = iter_candidate_levels(
            passages, (2**n for n in count(1)), workspace, shard_bytes=200
        )
        assert [(length, candidates.n_shards) for length, candidates in levels] == [
            (2, 13),
            (4, 1),
            (8, 1),
        ]


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark):
    passage = F.lit(" ".join(f"w{n}" for n in range(60)))
    text = F.concat_ws(" ", F.concat(F.lit("own"), "id"), passage).alias("text")
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text)
    cleaned = remove_repeated_passages(docs, shard_bytes=100_000)
    removal_stats = cleaned.groupBy("n_removed").agg(F.min("doc_id"), F.count("*"))
    assert collect_sorted_tuples(removal_stats) == [(0, 0, 1), (60, 1, 5999)]
