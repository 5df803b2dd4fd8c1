"""Vectorised word splitting, hashing and code point extraction for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridcast.llm.arrays import (
    GOLDEN_RATIO_64,
    ArrowColumn,
    distinct,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    unpack,
)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32


class Words:
    """A batch of texts split into words on ASCII whitespace (bytes 9 to 13 and 32).

    ``data`` holds the texts in UTF-8, each followed by a newline, and ``bounds`` their offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``; ``counts`` and ``offsets`` map words to texts.
    """

    def __init__(self, texts: ArrowColumn, lower: bool = False):
        texts = texts.cast(pa.string())
        lines = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        self.data, self.bounds = unpack(lines)
        self.in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``length``-word sliding window and the count per text."""
        sizes = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], sizes), sizes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte span. Short spans are read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    first_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(first_blocks + sizes.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        remaining = sizes[pending] - offset
        next_blocks = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by repeatedly combining two shorter windows."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_length += step
    return hashes


def occurrences_in_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each hash within its own text."""
    keys = hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
    inverse = distinct(keys)[1]
    return np.bincount(inverse)[inverse]


def code_points(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, each padded with a space on both sides."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    joined = unpack(padded)[0].tobytes().decode()
    sizes = pc.utf8_length(padded).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(sizes)
