import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gridcast.llm import packing, queries
from gridcast.llm.packing import (
    GeneticSearchSettings,
    assemble_sequences,
    best_fit,
    crossover,
    pack_pieces,
)
from gridcast.llm.tokens import tokenize_and_split
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, texts_frame
from tests.support import create_df, collect_sorted_tuples

PIECES_SCHEMA = "doc_id long, piece int, start long, length long"


def reference_token_ids(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    rows = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    sequences = [
        [row[1:] for row in group] for _, group in groupby(rows, lambda row: row[0])
    ]
    for offsets, lengths in (zip(*sequence) for sequence in sequences):
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets
        assert total_length <= capacity
    return len(sequences)


def make_triplet_lengths(n_bins):
    """Generate length triplets that exactly fill bins of size 100, an optimum greedy packing misses."""
    rng = random.Random(0)
    pairs = [(rng.randint(38, 49), rng.randint(25, 30)) for _ in range(n_bins)]
    return np.array(
        sorted((n for a, b in pairs for n in (a, b, 100 - a - b)), reverse=True)
    )


def best_fit_decreasing(lengths, capacity):
    return best_fit(
        np.full(len(lengths), -1), np.arange(len(lengths)), lengths, capacity
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, tokenizer_folder, name):
    rng = random.Random(1)
    fragments = [*"ab'sé1.,    \n\t\x1c\x85\xa0　", "<|endoftext|>", "'ll"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=30)) for _ in range(1000)
    ]
    pieces_df = tokenize_and_split(
        texts_frame(spark, texts), f"{tokenizer_folder}/{name}", 16, 0
    )
    expected = reference_token_ids(f"{tokenizer_folder}/{name}", texts)
    pieces_by_doc = [
        list(group)
        for _, group in groupby(collect_sorted_tuples(pieces_df), lambda row: row[0])
    ]
    for token_ids, doc_pieces in zip(expected, pieces_by_doc, strict=True):
        _, piece_indices, starts, lengths, token_bytes = zip(*doc_pieces)
        assert np.frombuffer(b"".join(token_bytes), "<u4").tolist() == token_ids
        assert list(piece_indices) == list(range(-(-len(token_ids) // 16)))
        assert list(starts) == list(accumulate(lengths[:-1], initial=0))
        assert set(lengths[1:]) <= {16}


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins = best_fit(
        np.array([0, 1, 2, -1, -1]), np.array([3, 4]), np.array([5, 7, 9, 3, 6]), 10
    )
    assert bins.tolist() == [0, 1, 2, 1, 3]


def test_crossover_assigns_each_piece_once_and_inherits_whole_donor_bins():
    lengths = make_triplet_lengths(30)
    rng = np.random.default_rng(0)
    receiver = best_fit_decreasing(lengths, 100)
    for _ in range(30):
        donor = best_fit(np.full(90, -1), rng.permutation(90), lengths, 100)
        child = crossover(receiver, donor, lengths, 100, GeneticSearchSettings(), rng)
        bin_loads = np.bincount(child, lengths)
        assert 0 < bin_loads.min() <= bin_loads.max() <= 100
        child_bins_by_donor_bin = (
            child[donor == bin_id] for bin_id in range(donor.max() + 1)
        )
        assert any(
            len(bins) > 1 and len(set(bins)) == 1 for bins in child_bins_by_donor_bin
        )
        receiver = child


def test_best_packing_migrates_to_next_island():
    lengths = make_triplet_lengths(20).astype(np.int32)
    island_state = {
        "cell": [0],
        "island": [2],
        "lengths": [lengths.tobytes()],
        "packings": [b""],
    }
    evolved = packing._evolve_island(
        pa.table(island_state), 100, GeneticSearchSettings(islands=3), epoch=0
    )
    population, migrant = (
        np.frombuffer(p, np.int32).reshape(-1, 60) for p in evolved["packings"]
    )
    assert evolved["island"] == [2, 0]
    assert migrant.tolist() == population[:1].tolist()
    assert migrant.max() == population.max(1).min()


def test_genetic_search_outperforms_best_fit_decreasing_regardless_of_partitioning(
    spark,
):
    lengths = make_triplet_lengths(60)
    pieces_df = create_df(
        spark,
        [(i, 0, 0, int(length)) for i, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packed_df = pack_pieces(
        pieces_df, 100, search=GeneticSearchSettings(generations=400)
    ).cache()
    assert (
        60
        <= count_sequences(packed_df, 100)
        < best_fit_decreasing(lengths, 100).max() + 1
    )
    repacked_df = pack_pieces(
        pieces_df.repartition(5), 100, search=GeneticSearchSettings(generations=400)
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)
    packed_df.unpersist()


def test_assembles_sequences_across_cells_with_duplicate_rows(spark, tokenizer_folder):
    generator = TextGenerator()
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    docs_df = texts_frame(spark, [generator.prose(n % 40) for n in range(100)])
    pieces_df = tokenize_and_split(docs_df.union(docs_df), tokenizer_path, 64, 0)
    packed_df = pack_pieces(
        pieces_df, 64, carry=("ids",), search=GeneticSearchSettings(cell_size=100)
    ).cache()
    assert collect_sorted_tuples(
        packed_df, *pieces_df.columns
    ) == collect_sorted_tuples(pieces_df)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 64)
    assert all(
        sequences[r.sequence_id][4 * r.offset :].startswith(r.ids)
        for r in packed_df.collect()
    )
    packed_df.unpersist()


def test_token_ids_join_back_to_pieces_with_duplicate_doc_ids(spark, tokenizer_folder):
    generator = TextGenerator()
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    docs_df = texts_frame(spark, [generator.prose(n) for n in range(30)])
    pieces_df = tokenize_and_split(
        docs_df.union(docs_df).union(texts_frame(spark, EDGE_CASE_TEXTS)),
        tokenizer_path,
        64,
        0,
    )
    sequences = packing.pack_token_ids(
        pieces_df, 64, GeneticSearchSettings(cell_size=100)
    ).collect()
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert sorted(actual) == collect_sorted_tuples(pieces_df, "doc_id", "ids")


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(
            create_df(spark, [(1, 0, 0, 11), (2, 0, 0, None)], PIECES_SCHEMA), 10
        )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(
    spark, sample_tables, tokenizer_folder
):
    documents = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    token_ids_by_doc = dict(
        zip(documents["doc_id"], reference_token_ids(tokenizer_path, documents["text"]))
    )
    packed_df = queries.packed_sequences(spark, sample_tables).cache()
    rows = packed_df.collect()
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(row.length for row in rows) == n_tokens
    for row in rows:
        expected_ids = np.array(
            token_ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(expected_ids)
    assert count_sequences(packed_df, 2048) <= -(-n_tokens // 2048) + 1
    packed_df.unpersist()
