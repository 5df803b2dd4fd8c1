import random
from functools import cache
from itertools import groupby

import pytest
import sentencepiece

from gridcast.llm import queries
from gridcast.llm.corpus import read_table
from gridcast.llm.segmentation import decode, encode_n_best
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, texts_frame
from tests.support import create_df, collect_sorted_tuples

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def model_file(tokenizer_folder):
    return f"{tokenizer_folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def brute_force_best_scores(model, text, n):
    """Return the top n segmentation scores by recursively trying every prefix as a piece."""

    @cache
    def score_suffix(suffix):
        ids = {
            k: model.piece_to_id(suffix[:k].replace(" ", SPACE_MARKER))
            for k in range(1, len(suffix) + 1)
        }
        prefix_scores = {
            k: model.get_score(piece_id) for k, piece_id in ids.items() if piece_id
        } or {1: 0.0}
        totals = (
            score + tail_score
            for k, score in prefix_scores.items()
            for tail_score in score_suffix(suffix[k:])
        )
        return sorted(totals, reverse=True)[:n] if suffix else [0.0]

    return score_suffix(f" {text}" if text else "")


@pytest.mark.parametrize("n", [1, 2, 9])
def test_n_best_matches_exhaustive_search(spark, model, model_file, n):
    rng = random.Random(n)
    fragments = ["the", "in", "ter", "nation", "a", "aa", " ", " ", ",", "é", "\n"]
    texts = [
        "",
        "a",
        "🦜",
        *("".join(rng.choices(fragments, k=k % 14)) for k in range(150)),
    ]
    rows = collect_sorted_tuples(
        encode_n_best(texts_frame(spark, texts), model_file, n)
    )
    rows_by_doc = [list(doc_rows) for _, doc_rows in groupby(rows, lambda row: row[0])]
    for text, doc_rows in zip(texts, rows_by_doc, strict=True):
        _, ranks, scores, id_lists, _ = zip(*doc_rows)
        assert list(scores) == brute_force_best_scores(model, text, n)
        assert list(scores) == [sum(map(model.get_score, ids)) for ids in id_lists]
        assert list(ranks) == list(range(1, len(set(map(tuple, id_lists))) + 1))
        assert {model.decode(ids) for ids in id_lists} == {text}


def test_edge_case_and_long_texts_round_trip(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, TextGenerator().prose(60_000, "south")]
    encoded = encode_n_best(texts_frame(spark, texts), model_file).cache()
    assert encoded.filter("NOT round_trip").isEmpty()
    decoded = set(collect_sorted_tuples(decode(encoded, model_file), "doc_id", "text"))
    assert decoded == {(doc_id, text or "") for doc_id, text in enumerate(texts)}
    encoded.unpersist()


def test_decode_matches_sentencepiece_and_skips_control_and_invalid_ids(
    spark, model, model_file
):
    ids = model.encode("Grüße, 🦜!")
    id_lists = [ids, [1, *ids, None, -5, 10**6, 2], None, [model.piece_to_id("<0xFF>")]]
    rows = [(doc_id, 1, token_ids) for doc_id, token_ids in enumerate(id_lists)]
    encoded = create_df(spark, rows, "doc_id long, rank int, ids array<int>")
    texts = [text for *_, text in collect_sorted_tuples(decode(encoded, model_file))]
    assert texts == ["Grüße, 🦜!", "Grüße, 🦜!", "", "\N{REPLACEMENT CHARACTER}"]


def test_every_sample_document_round_trips_through_sentencepiece(
    spark, sample_tables, model
):
    texts = dict(
        collect_sorted_tuples(
            read_table(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    rows = queries.best_segmentations(spark, sample_tables).toArrow().to_pylist()
    assert {row["doc_id"] for row in rows} == texts.keys()
    assert all(row["round_trip"] for row in rows)
    assert all(model.decode(row["ids"]) == texts[row["doc_id"]] for row in rows)
