import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import arrays, tasks
from gridcast.llm.corpus import binary_labels, documents
from gridcast.llm.words import Words, window_hashes
from gridcast.llm.workspace import Workspace
from gridcast.sources.records import path_exists
from tests.llm.made_up import texts_frame, words_of
from tests.support import create_df, collect_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "🌞",
    "\x00",
    "\x1c",
    "abcdefgh",
    "q" * 31,
    " ",
    "\n",
    "\x0b",
    "\r",
]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, length):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    windows = [
        tuple(tokens[i : i + length])
        for tokens in expected
        for i in range(len(tokens) - length + 1)
    ]
    hashes = window_hashes(words.hashes, length)[words.windows(length)[0]].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_packed_rows_round_trip(rows):
    flat = np.array(sum(rows, []), np.uint32)
    offsets = arrays.sizes_to_offsets(list(map(len, rows)))
    unpacked, unpacked_offsets = arrays.unpack(arrays.pack(flat, offsets), np.uint32)
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        flat.tolist(),
        offsets.tolist(),
    )
    assert arrays.row_sums(flat, offsets).tolist() == list(map(sum, rows))


def test_rebatching_preserves_rows_and_bounds_text_size():
    texts = ["a" * 30, "", "b" * 500, "c" * 30, "d" * 60, "e" * 60]
    batches = list(tasks.rebatch_by_text_size([pa.record_batch({"text": texts})], 100))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(sum(map(len, batch["text"].to_pylist()[:-1])) < 100 for batch in batches)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_tuples(documents(malformed_df)) == [
        (1, "a\N{REPLACEMENT CHARACTER}b")
    ]


def test_binary_labels_drops_conflicting_null_and_invalid_labels(spark):
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (4, None), (5, 7)]
    assert collect_sorted_tuples(
        binary_labels(create_df(spark, label_rows, "doc_id long, m int"), "m")
    ) == [(1, 1), (4, 0)]


def test_workspace_deletes_files_and_restores_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark, "test") as workspace:
        files = workspace.store(texts_frame(spark, ["a"])).inputFiles()
        assert all(path_exists(spark, file) for file in files)
    assert not any(path_exists(spark, file) for file in files)
    assert spark.conf.getAll == original_conf
