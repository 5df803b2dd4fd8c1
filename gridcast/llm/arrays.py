"""NumPy and Arrow array helpers for use inside tasks.

Variable-length rows are stored as one flat array and its ``offsets``: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Header of a compressed array: value count and bytes per value.
_HEADER = struct.Struct("<qB")


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash uint64 keys bijectively, so that every output bit depends on all input bits."""
    keys = keys ^ (keys >> 30)
    keys *= _FIRST_MULTIPLIER
    keys ^= keys >> 27
    keys *= _SECOND_MULTIPLIER
    keys ^= keys >> 31
    return keys


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element of the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row with a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all the equal-length ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def argsort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort uint64 hashes, and a first-occurrence mask in sorted order.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the low bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    is_first = np.ones(len(keys), bool)
    np.greater(order[1:] ^ order[:-1], index_mask, out=is_first[1:])
    order &= index_mask
    order = order.view(np.int64)
    # Adjacent hashes with equal high bits may still differ in the bits overwritten by the index.
    low_bits = keys.astype(np.uint32).take(order)
    if ((low_bits[1:] != low_bits[:-1]) & ~is_first[1:]).any():
        ordered_keys = keys.take(order)
        permutation = np.argsort(ordered_keys, kind="stable")
        order = order[permutation]
        ordered_keys = ordered_keys[permutation]
        is_first[1:] = ordered_keys[1:] != ordered_keys[:-1]
    return order, is_first


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, in hash order, and the inverse indices."""
    order, is_first = argsort_hashes(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), inverse.astype(np.int64)


def distinct_by_codes(
    codes: np.ndarray, n_codes: int, get_hashes: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``distinct`` from one hash per small code. Equal codes must have equal hashes."""
    lookup = np.full(n_codes, -1, np.int32)
    lookup[codes] = np.arange(len(codes), dtype=np.int32)
    used_codes = np.flatnonzero(lookup >= 0)
    indices = lookup[used_codes]
    unique_indices, lookup[used_codes] = distinct(get_hashes(indices))
    return indices[unique_indices], lookup.take(codes).astype(np.int64)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default
) -> np.ndarray:
    """Look up each key by binary search, falling back to ``default`` (scalar or per key)."""
    if not len(sorted_keys):
        return np.broadcast_to(default, keys.shape).astype(values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], default)


def as_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value to avoid per-element overhead in Spark."""
    byte_offsets = np.asarray(offsets, np.int64) * flat.itemsize
    data = np.ascontiguousarray(flat).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack(
    column: ArrowColumn, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat array and offsets of a binary or string column that has no nulls."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = as_contiguous_array(column.cast(pa.large_binary()))
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    flat = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return flat, (byte_offsets - byte_offsets[0]) // flat.itemsize


def to_list_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, split into byte planes since most are small."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    itemsize = 1 << (width - 1).bit_length()
    value_bytes = np.ascontiguousarray(values, f"<u{itemsize}").view(np.uint8)
    value_bytes = value_bytes.reshape(-1, itemsize)
    planes = np.empty((width, len(value_bytes)), np.uint8)
    for byte_index, plane in enumerate(planes):
        plane[:] = value_bytes[:, byte_index]
    return _HEADER.pack(len(value_bytes), width) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of ``compress`` into a flat int64 array."""
    return decompress_downcast(data).astype(np.int64)


def decompress_downcast(data: bytes) -> np.ndarray:
    """Decode the output of ``compress`` into the smallest unsigned dtype that holds all values."""
    size, width = _HEADER.unpack_from(data)
    planes = pa.decompress(data[_HEADER.size :], size * width, "zstd", asbytes=True)
    itemsize = 1 << (width - 1).bit_length()
    value_bytes = np.zeros((size, itemsize), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, size)
    ):
        value_bytes[:, byte_index] = plane
    return value_bytes.view(f"<u{itemsize}").ravel()
