"""Substring deduplication across documents, using iterative window doubling.

A word window can be a duplicate only if all of its sub-windows are. Short windows are therefore
compared across the corpus first, and only passages made of duplicate windows advance to the next
level, which doubles the window length. Pruning at each level keeps the final level affordable, as
it is the only one that needs long fingerprints and document ids. Earlier levels shuffle four bytes
per window, since a hash collision there only keeps a false positive for a later level to reject.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import documents
from gridcast.llm.shards import Shards
from gridcast.llm.tasks import Columns, map_texts
from gridcast.llm.words import Words, window_hashes
from gridcast.llm.workspace import Workspace, materialize_result

# A contiguous passage of a document; ``first`` is its word offset within the document.
_PASSAGES_SCHEMA = "doc_id long, row_hash long, first long, text string"
_SPANS_SCHEMA = "doc_id long, row_hash long, first long, end long"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<first: long, end: long>>"
)
# Including the bits used for bucketing, a final-level fingerprint has more than 96 bits.
_OCCURRENCE_DTYPE = np.dtype([("low", "<u4"), ("second", "<u8"), ("doc_id", "<i8")])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    min_window: int = 12,
    carry: tuple[str, ...] = (),
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns each document's ``doc_id``, remaining ``text``, original ``n_words``, ``n_removed``, the
    ``removed`` spans as word offsets, and the metadata columns listed in ``carry``. Doubling starts
    from at least ``min_window`` words. It stops when no candidates remain, or at ``window``, since
    longer windows would not cover any additional words.

    Windows are matched against the original input, ignoring whitespace between words. A word is
    removed with its trailing whitespace; other formatting is preserved. Empty and short texts are
    unchanged, and null texts become empty. Duplicates within a document, or between rows sharing a
    ``doc_id``, are kept. Rows with a null ``doc_id`` are dropped.
    """
    if window < 1 or min_window < 1:
        raise ValueError("a window has at least one word")
    hashed_docs = documents(docs, *carry).withColumn("row_hash", F.xxhash64("text"))
    passages = hashed_docs.select(
        "doc_id", "row_hash", F.lit(0).cast("long").alias("first"), "text"
    )
    with Workspace(docs.sparkSession, "doubling") as workspace:
        lengths = doubling_lengths(window, min_window)
        spans = docs.sparkSession.createDataFrame([], _SPANS_SCHEMA)
        for length, candidates in iter_candidate_levels(
            passages, lengths, workspace, shard_bytes
        ):
            if length == window:
                spans = materialize_result(
                    _find_duplicate_spans(candidates, window), "repeated-spans"
                )

    grouped_spans = spans.groupBy("doc_id", "row_hash")
    spans_by_row = grouped_spans.agg(
        F.collect_set(F.struct("first", "end")).alias("spans")
    )
    carry_schema = "".join(
        f", {name} {dtype}" for name, dtype in hashed_docs.dtypes if name in carry
    )
    return map_texts(
        hashed_docs.join(spans_by_row, ["doc_id", "row_hash"], "left"),
        lambda batch: {name: batch[name] for name in carry} | _remove_spans(batch),
        _CLEANED_SCHEMA + carry_schema,
    )


def doubling_lengths(window: int, min_window: int) -> list[int]:
    """Return lengths ending at ``window``, each twice the previous or one less, e.g. 13, 25, 50."""
    lengths = [window]
    while lengths[0] > 1 and (half := (lengths[0] + 1) // 2) >= min_window:
        lengths.insert(0, half)
    return lengths


def iter_candidate_levels(
    passages: DataFrame,
    lengths: Iterable[int],
    workspace: Workspace,
    shard_bytes: int | None,
) -> Iterator[tuple[int, Shards]]:
    """Yield each window length with its candidate passages, stopping when none remain."""
    lengths = iter(lengths)
    length = next(lengths)
    while (candidates := Shards(passages, ["doc_id", "first"], shard_bytes)).n_shards:
        yield length, candidates
        if (next_length := next(lengths, None)) is None:
            return
        passages = workspace.store(_extend_repeats(candidates, length, next_length))
        length = next_length


def _find_consecutive_runs(
    starts: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first start and last start of each run of consecutive windows."""
    offsets = arrays.run_offsets(starts - np.arange(len(starts)), text_indices)
    return text_indices[offsets[:-1]], starts[offsets[:-1]], starts[offsets[1:] - 1]


def _locate_words(
    shard: pa.Table, words: Words, text_indices: np.ndarray, word_indices: np.ndarray
) -> dict:
    """Map word indices within a shard to document keys and word offsets within each document."""
    rows = shard.select(["doc_id", "row_hash", "first"]).take(text_indices)
    first = rows["first"].to_numpy() + word_indices - words.offsets[text_indices]
    return {"doc_id": rows["doc_id"], "row_hash": rows["row_hash"], "first": first}


def _extend_repeats(candidates: Shards, length: int, next_length: int) -> DataFrame:
    """Return passages of at least ``next_length`` words whose ``length``-word windows all repeat."""

    def emit_fingerprints(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words(shard["text"])
        hashes = np.sort(window_hashes(words.hashes, length)[words.windows(length)[0]])
        hashes = hashes[arrays.run_offsets(hashes)[:-1]]
        return hashes, hashes.astype(np.uint32)

    def is_in_multiple_shards(fingerprints: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        return (counts > 1)[inverse]

    def extract_passages(shard: pa.Table, in_other_shards: np.ndarray) -> Columns:
        words = Words(shard["text"])
        starts, sizes = words.windows(length)
        hashes = window_hashes(words.hashes, length)[starts]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_duplicate = (in_other_shards | (counts > 1))[inverse]
        text_indices, firsts, lasts = _find_consecutive_runs(
            starts[is_duplicate], arrays.parent_indices(sizes)[is_duplicate]
        )
        is_long_enough = lasts - firsts + length >= next_length
        text_indices = text_indices[is_long_enough]
        firsts = firsts[is_long_enough]
        lasts = lasts[is_long_enough]
        n_bytes = words.ends[lasts + length - 1] - words.starts[firsts]
        data = words.data[arrays.concat_ranges(words.starts[firsts], n_bytes)]
        text = arrays.pack(data, arrays.sizes_to_offsets(n_bytes))
        return _locate_words(shard, words, text_indices, firsts) | {"text": text}

    return candidates.exchange(
        emit_fingerprints,
        is_in_multiple_shards,
        extract_passages,
        np.uint32,
        bool,
        _PASSAGES_SCHEMA,
    )


def _find_first_occurrences(
    hashes: np.ndarray, secondary_hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by both hashes; return a member and min doc id per group, and each window's group."""
    order = np.lexsort((secondary_hashes, hashes))
    offsets = arrays.run_offsets(hashes[order], secondary_hashes[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = arrays.parent_indices(np.diff(offsets))
    return (
        order[offsets[:-1]],
        np.minimum.reduceat(doc_ids[order], offsets[:-1]),
        groups,
    )


class _FullLengthWindows:
    """A shard's full-length windows and the first occurrence of each distinct window in it."""

    def __init__(self, shard: pa.Table, window: int):
        self.words = Words(shard["text"])
        self.starts, sizes = self.words.windows(window)
        self.texts = arrays.parent_indices(sizes)
        self.doc_ids = shard["doc_id"].to_numpy()[self.texts]
        hashes = window_hashes(self.words.hashes, window)[self.starts]
        secondary_hashes = window_hashes(arrays.mix64(~self.words.hashes), window)[
            self.starts
        ]
        representatives, min_doc_ids, self.groups = _find_first_occurrences(
            hashes, secondary_hashes, self.doc_ids
        )
        self.hashes = hashes[representatives]
        fields = [
            self.hashes.astype(np.uint32),
            secondary_hashes[representatives],
            min_doc_ids,
        ]
        self.sightings = np.rec.fromarrays(fields, dtype=_OCCURRENCE_DTYPE)


def _find_duplicate_spans(candidates: Shards, window: int) -> DataFrame:
    """Return the word spans covered by windows that also occur in a document with a smaller id."""

    def emit_occurrences(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        windows = _FullLengthWindows(shard, window)
        return windows.hashes, windows.sightings

    def has_earlier_occurrence(occurrences: np.ndarray) -> np.ndarray:
        _, min_doc_ids, groups = _find_first_occurrences(
            occurrences["second"], occurrences["low"], occurrences["doc_id"]
        )
        return min_doc_ids[groups] < occurrences["doc_id"]

    def extract_spans(shard: pa.Table, occurs_earlier: np.ndarray) -> Columns:
        windows = _FullLengthWindows(shard, window)
        is_duplicate = occurs_earlier[windows.groups] | (
            windows.sightings["doc_id"][windows.groups] < windows.doc_ids
        )
        text_indices, firsts, lasts = _find_consecutive_runs(
            windows.starts[is_duplicate], windows.texts[is_duplicate]
        )
        spans = _locate_words(shard, windows.words, text_indices, firsts)
        return spans | {"end": spans["first"] + lasts - firsts + window}

    return candidates.exchange(
        emit_occurrences,
        has_earlier_occurrence,
        extract_spans,
        _OCCURRENCE_DTYPE,
        bool,
        _SPANS_SCHEMA,
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    n_spans = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    base_offsets = np.repeat(words.offsets[:-1], n_spans)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(coverage_deltas, base_offsets + spans.field("first").to_numpy(), 1)
    np.add.at(coverage_deltas, base_offsets + spans.field("end").to_numpy(), -1)
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    text_indices, firsts, lasts = _find_consecutive_runs(
        np.flatnonzero(is_removed), arrays.parent_indices(words.counts)[is_removed]
    )
    next_word_starts = np.append(words.starts, len(words.data))[lasts + 1]
    n_bytes = (
        np.minimum(next_word_starts, words.bounds[text_indices + 1])
        - words.starts[firsts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(words.starts[firsts], n_bytes)] = False
    keep_mask[words.bounds[1:] - 1] = False
    merged_spans = [
        firsts - words.offsets[text_indices],
        lasts + 1 - words.offsets[text_indices],
    ]
    output_sizes = arrays.row_sums(keep_mask, words.bounds)
    return {
        "doc_id": batch["doc_id"],
        "text": arrays.pack(
            words.data[keep_mask], arrays.sizes_to_offsets(output_sizes)
        ),
        "n_words": words.counts,
        "n_removed": arrays.row_sums(is_removed, words.offsets),
        "removed": arrays.to_list_array(
            pa.StructArray.from_arrays(merged_spans, ["first", "end"]),
            np.searchsorted(text_indices, np.arange(len(batch) + 1)),
        ),
    }
