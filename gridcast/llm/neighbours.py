"""Inner-product nearest neighbour search using multi-index hashing (Norouzi et al., 2012).

Each vector is encoded as a binary code by taking its signs after learned rotations. Codes are split
into substrings, with one table per substring. If two codes differ in at most ``r`` bits, one of
their ``m`` substrings differs in at most ``r / m``, so probing every table to that distance finds
all codes within the radius. Candidates are then reranked using the original float vectors.

The index is hash-partitioned by id into fixed-size shards, so dense clusters do not cause skew.
Every query block is searched against every shard, and Spark merges the per-shard top-k results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import draw_sample, select_and_cast
from gridcast.llm.shards import shard_number
from gridcast.llm.tasks import Columns, map_cogroups

_ROTATION_STEPS = 30
_PAIR_BATCH_SIZE = 2**18


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    is_float32 = ("embedding", "array<float>") in vectors.dtypes
    typed_df = select_and_cast(
        vectors,
        vec_id="long",
        embedding="array<float>" if is_float32 else "array<double>",
    )
    # These built-ins support codegen, unlike higher-order functions. Spark orders NaN above all
    # numbers, and array_contains returns null, not false, if there is no match but a null element.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    is_finite = (max_value < math.inf) & ~F.array_contains("embedding", -math.inf)
    return typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite & ((max_value > 0) | (min_value < 0))
    )


def _to_matrix(column: arrays.ArrowColumn, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix. They are shuffled in their input precision."""
    return np.asarray(arrays.as_contiguous_array(column).flatten(), np.float64).reshape(
        -1, dim
    )


def learn_rotations(sample: np.ndarray, n_bits: int, seed: int) -> np.ndarray:
    """Learn ``n_bits`` projection directions by iterative quantisation (Gong and Lazebnik, 2011).

    Alternates between updating the binary codes and the rotation of the principal axes to minimise
    quantisation error. Uses multiple rotations if ``n_bits`` exceeds the number of dimensions.
    """
    rng = np.random.default_rng(seed)
    axes = np.linalg.eigh(sample.T @ sample)[1][:, -n_bits:]
    projected, dim = sample @ axes, axes.shape[1]
    directions = []
    for _ in range(-(-n_bits // dim)):
        rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        for _ in range(_ROTATION_STEPS if sample.any() else 0):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        directions.append(axes @ rotation)
    return np.hstack(directions)[:, :n_bits]


class _SubstringIndex:
    """An index on one substring that returns a bitset of codes within a Hamming radius of a key.

    Hamming balls are precomputed for every value and radius of each half of the substring. A probe
    takes the union over the few ways to split its radius between the halves, instead of
    enumerating up to ``2**n_bits`` keys.
    """

    def __init__(self, substrings: np.ndarray, n_bits: int):
        self._n_low = 2 ** (n_bits // 2)
        high, low = np.divmod(substrings, self._n_low)
        self._high = _build_hamming_balls(high, n_bits - n_bits // 2)
        self._low = _build_hamming_balls(low, n_bits // 2)

    def probe(self, keys: np.ndarray, radius: int) -> np.ndarray:
        high, low = np.divmod(keys, self._n_low)
        low_radii = np.arange(min(radius + 1, len(self._low)))[:, None]
        high_radii = np.minimum(radius - low_radii, len(self._high) - 1)
        return np.bitwise_or.reduce(
            self._high[high_radii, high] & self._low[low_radii, low]
        )


def _build_hamming_balls(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitset for each (radius, key) of the values within that Hamming radius of the key."""
    distances = np.full((2**n_bits, len(values) // 64 * 64 + 64), n_bits + 1, np.uint8)
    keys = np.arange(2**n_bits).astype(np.uint8)[:, None]
    distances[:, : len(values)] = np.bitwise_count(keys ^ values.astype(np.uint8))
    bitsets = [
        np.packbits(distances <= radius, 1, "little") for radius in range(n_bits + 1)
    ]
    return np.stack(bitsets).view(np.uint64)


class SubstringTables:
    """One lookup table per column of ``codes``, whose entries are substrings of ``n_bits`` bits."""

    def __init__(self, codes: np.ndarray, n_bits: int):
        self._codes = _pack_codes(codes)
        self._bits = n_bits
        self._tables = [_SubstringIndex(column, n_bits) for column in codes.T]

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query indices, code indices), listing each code within a query's radius once.

        Each pass increases the probe radius of the ``m`` tables by one bit. Probing table ``t`` at
        ``f`` flipped bits completes radius ``f * m + t``. The caller may shrink ``radii`` in place
        between passes.
        """
        query_words = _pack_codes(queries)
        query_indices = np.arange(len(queries))
        seen = np.zeros((len(queries), self._codes.shape[1] // 64 + 1), np.uint64)
        for probe_radius in range(self._bits + 1):
            retrieved = seen.copy()
            remaining_radii = radii - probe_radius * len(self._tables)
            if (remaining_radii < 0).all():
                return
            for table_index, table in enumerate(self._tables):
                active = np.flatnonzero(remaining_radii >= table_index)
                retrieved[active] |= table.probe(
                    queries[active, table_index], probe_radius
                )
            (sizes, candidates), seen = _decode_bitsets(retrieved ^ seen), retrieved
            distances = np.zeros(len(candidates), np.int16)
            for query_word, code_word in zip(query_words, self._codes):
                distances += np.bitwise_count(
                    query_word.repeat(sizes) ^ code_word.take(candidates)
                )
            matches = np.flatnonzero(distances <= radii.astype(np.int16).repeat(sizes))
            yield query_indices.repeat(sizes).take(matches), candidates.take(matches)


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    """Pack every four substrings into a 64-bit word, returning shape (n_words, n_codes)."""
    padded = np.pad(codes.astype(np.uint16), [(0, 0), (0, -codes.shape[1] % 4)])
    return np.ascontiguousarray(padded.view(np.uint64).T)


def _decode_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cardinality of each bitset and the concatenated indices of their set bits."""
    rows, words = np.nonzero(bitsets)
    bits = np.unpackbits(bitsets[rows, words].view(np.uint8), bitorder="little")
    positions = np.flatnonzero(bits.view(bool))
    bit_offsets = 64 * (words - np.arange(len(words)))
    return np.bitwise_count(bitsets).sum(1, np.int64), positions + bit_offsets.take(
        positions >> 6
    )


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes split into substrings."""

    centre: np.ndarray
    directions: np.ndarray
    substring_bits: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        n_substrings = self.directions.shape[1] // self.substring_bits
        signs = (vectors @ self.directions > 0).reshape(
            -1, n_substrings, self.substring_bits
        )
        return signs @ (1 << np.arange(self.substring_bits))

    def radii(self, cosines: np.ndarray, margin: float) -> np.ndarray:
        """Return the expected Hamming distance per cosine, plus ``margin`` standard deviations."""
        n_bits = self.directions.shape[1]
        flip_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return np.ceil(
            n_bits * flip_prob + margin * np.sqrt(n_bits * flip_prob * (1 - flip_prob))
        )


@dataclass(frozen=True)
class MultiIndex:
    """A sharded index of a table's valid vectors, with the encoder fitted to them."""

    coder: BinaryEncoder
    rows: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_substrings: int = 10,
        substring_bits: int = 12,
        shard_size: int = 8192,
        sample_size: int = 10_000,
        seed: int = 0,
    ) -> "MultiIndex":
        """Index all valid vectors, fitting the rotations on a sample of ``sample_size`` rows.

        Drops rows with a null id, a null or zero vector, a null or non-finite component, or a
        dimension other than the most common one.
        """
        if not 1 <= substring_bits <= 16:
            raise ValueError("a substring has 1 to 16 bits")
        valid_df = filter_valid_vectors(vectors)
        dim_counts_df = valid_df.groupBy(F.size("embedding").alias("width")).count()
        dim, n_rows = dim_counts_df.orderBy(F.desc("count"), "width").first() or (1, 0)
        valid_df = valid_df.filter(F.size("embedding") == dim)
        sample_df = draw_sample(valid_df, "vec_id", sample_size, n_rows, seed)
        sample = _to_matrix(sample_df.toArrow()["embedding"], dim)
        centre = sample.sum(0) / max(len(sample), 1)
        directions = learn_rotations(
            sample - centre, n_substrings * substring_bits, seed
        )
        n_shards = n_rows // shard_size + 1
        sharded_df = valid_df.withColumn("shard", shard_number(n_shards, "vec_id"))
        return cls(
            BinaryEncoder(centre, directions, substring_bits), sharded_df, n_shards
        )

    def search(
        self, queries: DataFrame, k: int, margin: float = 1.5, block_size: int = 16_384
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top ``k`` matches.

        A query's search radius shrinks as neighbours are found, but stays ``margin`` standard
        deviations above the expected distance of a vector that beats the k-th best. This keeps
        recall stable across index sizes and densities while the search cost adapts.

        Ties are broken by the smaller id. A query never matches its own id, and gets all candidates
        if there are fewer than ``k``. Invalid queries produce no rows. Duplicate id pairs are
        deduplicated, keeping the highest score.
        """
        encoder = self.coder
        queries = filter_valid_vectors(queries).filter(
            F.size("embedding") == len(encoder.centre)
        )
        n_blocks = queries.count() // block_size + 1

        def explode_range(n: int) -> Column:
            return F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
            )

        replicated_queries_df = queries.select(
            F.col("vec_id").alias("query_id"),
            F.col("embedding").alias("query"),
            shard_number(n_blocks, "vec_id").alias("block"),
            explode_range(self.n_shards).alias("shard"),
        )
        candidates_df = map_cogroups(
            self.rows.withColumn("block", explode_range(n_blocks)),
            replicated_queries_df,
            ["shard", "block"],
            lambda shard, block: _search_shard(shard, block, encoder, k, margin),
            "query_id long, vec_id long, score double",
        )
        pairs_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked_df = pairs_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(F.col("rank") <= k)


def _search_shard(
    shard: pa.Table, block: pa.Table, encoder: BinaryEncoder, k: int, margin: float
) -> Columns:
    """Return a shard's top ``k`` candidates for each query in a block.

    The search radius is derived from the shard's k-th best score, which is a lower bound on the
    global k-th best regardless of partitioning. Indexed vectors are centred before encoding, which
    preserves their ranking for any query.
    """
    dim = len(encoder.centre)
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], dim)
    query_ids = block["query_id"].to_numpy()
    queries = _to_matrix(block["query"], dim)
    unique_ids, slots = np.unique(ids, return_inverse=True)
    tables = SubstringTables(
        encoder.encode(vectors - encoder.centre), encoder.substring_bits
    )
    max_norm = np.linalg.norm(vectors - encoder.centre, axis=1).max(initial=0) or 1.0

    results = [(query_ids[:0], ids[:0], np.empty(0))]
    batch_size = _PAIR_BATCH_SIZE // (len(ids) + 1) + 1
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        shifts = batch @ encoder.centre
        scales = np.linalg.norm(batch, axis=1) * max_norm
        top_k = _TopK(len(batch), k)
        radii = np.full(len(batch), encoder.directions.shape[1])
        for query_indices, candidates in tables.within(encoder.encode(batch), radii):
            not_self_match = ids[candidates] != batch_ids[query_indices]
            query_indices = query_indices[not_self_match]
            candidates = candidates[not_self_match]
            filled = top_k.offer(
                query_indices,
                slots[candidates],
                _inner_products(batch, query_indices, vectors, candidates),
            )
            cosines = (top_k.scores[filled, k - 1] - shifts[filled]) / scales[filled]
            radii[filled] = np.fmin(radii[filled], encoder.radii(cosines, margin))
        occupied = np.nonzero(top_k.slots >= 0)
        results.append(
            (
                batch_ids[occupied[0]],
                unique_ids[top_k.slots[occupied]],
                top_k.scores[occupied],
            )
        )
    return dict(
        zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*results)))
    )


def _inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Score (query, vector) pairs that are sorted by query. Equal vectors get identical scores."""
    scores = np.empty(len(vector_indices))
    for start, end in pairwise(arrays.run_offsets(query_indices).tolist()):
        operands = (
            vectors.take(vector_indices[start:end], 0),
            queries[query_indices[start]],
        )
        np.einsum("ij,j->i", *operands, out=scores[start:end])
    return scores


class _TopK:
    """The top ``k`` distinct ``slots`` per query and their ``scores``; -1 marks an empty entry."""

    def __init__(self, n_queries: int, k: int):
        self.slots = np.full((n_queries, k), -1)
        self.scores = np.full((n_queries, k), -np.inf)

    def offer(
        self, queries: np.ndarray, slots: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge in candidates and return the updated queries that now have ``k`` results."""
        kth_scores = self.scores[queries, -1]
        kth_slots = self.slots[queries, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (slots < kth_slots)
        )
        updated = np.unique(queries[is_better])
        rows, ranks = np.nonzero(self.slots[updated] >= 0)
        queries = np.append(updated[rows], queries[is_better])
        slots = np.append(self.slots[updated[rows], ranks], slots[is_better])
        scores = np.append(self.scores[updated[rows], ranks], scores[is_better])

        order = np.lexsort((slots, -scores, queries))
        order = order[
            np.sort(np.unique((queries << 32 | slots)[order], return_index=True)[1])
        ]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        in_top_k = ranks < self.slots.shape[1]
        positions = queries[order[in_top_k]], ranks[in_top_k]
        self.slots[positions], self.scores[positions] = (
            slots[order[in_top_k]],
            scores[order[in_top_k]],
        )
        return updated[self.slots[updated, -1] >= 0]
