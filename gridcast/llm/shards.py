"""Sharded joins of corpus-wide aggregates to each word, shingle or window of each document.

With one row per item, this would be a ``groupBy`` on the key and a join back, at about 50 bytes per
row. This module runs the same two shuffles on packed arrays. Documents are hash-partitioned into
*shards* and keys into *buckets*, and both counts scale with the corpus. Each shard emits each
distinct key once, so even a hot key adds only one entry per shard to its bucket.
"""

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import pack, run_offsets, unpack
from gridcast.llm.tasks import Columns, map_cogroups, map_groups

_MIN_SHARD_BYTES = 2 * 2**20
_BYTES_PER_SHARD_PAIR = 10
_ROW_BYTES = 32
_SHARDS_PER_BUCKET = 2
_BLOCKS_SCHEMA = "bucket long, shard long, entries binary"


def default_shard_bytes(n_bytes: int) -> int:
    """Return the shard size: 2 MB up to 400 GB of text, then square-root growth (32 MB at 100 TB).

    This keeps the words per shard above the shard count. Each block then holds several entries,
    and a key present in every shard still accounts for less than a third of its bucket.
    """
    return max(_MIN_SHARD_BYTES, isqrt(n_bytes * _BYTES_PER_SHARD_PAIR))


def count_shards(rows: DataFrame, shard_bytes: int | None) -> int:
    """Return the number of shards needed for the ``text`` column, or 0 for empty input."""
    n_bytes = (
        rows.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 0
    )
    return -(-n_bytes // (shard_bytes or default_shard_bytes(n_bytes)))


def shard_number(n_shards: int, *key_columns: str) -> Column:
    return F.pmod(F.xxhash64(*key_columns), F.lit(max(n_shards, 1)))


class Shards:
    """Rows with a ``text`` column, hash-partitioned by ``key_columns`` into evenly sized shards."""

    def __init__(
        self, rows: DataFrame, key_columns: list[str], shard_bytes: int | None = None
    ):
        self.n_shards = count_shards(rows, shard_bytes)
        sharded = rows.withColumn("shard", shard_number(self.n_shards, *key_columns))
        self._rows = sharded.repartition("shard")

    def exchange(
        self,
        map_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        reduce_fn: Callable[[np.ndarray], np.ndarray],
        finalize_fn: Callable[[pa.Table, np.ndarray], Columns],
        entry_type: np.dtype | type,
        result_type: np.dtype | type,
        schema: str,
    ) -> DataFrame:
        """Aggregate entries by key across all shards and join the results back to each shard.

        ``map_fn`` returns a shard's unsigned 64-bit hashes in ascending order and one entry per
        hash, independent of row order. The upper 32 bits of a hash determine its bucket.
        ``reduce_fn`` takes all entries in a bucket and returns one value per entry. ``finalize_fn``
        takes the shard and its values in entry order, and returns the output rows.
        """
        n_buckets = self.n_shards // _SHARDS_PER_BUCKET + 1

        def map_shard(shard: pa.Table) -> Columns:
            hashes, entries = map_fn(shard)
            buckets = ((hashes >> 32) * np.uint64(n_buckets)) >> 32
            offsets = run_offsets(buckets)
            return {
                "bucket": buckets[offsets[:-1]],
                "shard": np.full(len(offsets) - 1, shard["shard"][0].as_py()),
                "entries": pack(entries.astype(entry_type, copy=False), offsets),
            }

        def reduce_bucket(blocks: pa.Table) -> Columns:
            entries, offsets = unpack(blocks["entries"], entry_type)
            results = pack(reduce_fn(entries).astype(result_type, copy=False), offsets)
            return {
                "bucket": blocks["bucket"],
                "shard": blocks["shard"],
                "entries": results,
            }

        def finalize_shard(shard: pa.Table, blocks: pa.Table) -> Columns:
            return finalize_fn(
                shard, unpack(blocks.sort_by("bucket")["entries"], result_type)[0]
            )

        entry_blocks = map_groups(self._rows, ["shard"], map_shard, _BLOCKS_SCHEMA)
        result_blocks = map_groups(
            entry_blocks, ["bucket"], reduce_bucket, _BLOCKS_SCHEMA
        )
        return map_cogroups(
            self._rows, result_blocks, ["shard"], finalize_shard, schema
        )


def total_by_key(entries: np.ndarray) -> np.ndarray:
    """Return the total ``count`` across shards for each entry's ``key``. Use as a ``reduce_fn``."""
    _, inverse = np.unique(entries["key"], return_inverse=True)
    return np.bincount(inverse, entries["count"]).astype(np.int64)[inverse]
