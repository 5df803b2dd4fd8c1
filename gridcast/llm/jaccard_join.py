"""Cluster near-duplicate documents with an exact similarity join on their word n-gram sets.

Uses prefix filtering as in PPJoin+ (Xiao et al., 2008). Shingles are ordered globally, rarest
first. Two sets that meet the threshold must share a shingle in their prefixes, so only the prefixes
are joined. Length, positional and suffix filters then prune pairs that cannot meet it, and each
remaining candidate pair is verified once.

Duplicate clusters are never expanded into all their pairs. Identical sets are deduplicated up
front. Near duplicates are joined in rounds, starting with one probe per shingle and using more each
round, and only across components. A shingle is skipped once its documents are connected. Only
``similar_pairs``, which lists every match between distinct sets, also compares within components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import add, ne, sub

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.components import connected_components
from gridcast.llm.corpus import MAX_BROADCAST_ID_BYTES, documents
from gridcast.llm.shards import Shards, total_by_key
from gridcast.llm.tasks import Columns, map_partitions
from gridcast.llm.words import Words, window_hashes
from gridcast.llm.workspace import Workspace, materialize_result
from gridcast.operators.lookup import Lookup

_FREQUENCY_DTYPE = np.dtype([("key", "<u4"), ("count", "u1")])
_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shared binary"
_PARITY_WORDS = 8
_POSTINGS_SCHEMA = ", ".join(
    ["token long, previous long, set_id long, size long, n_own long, position long"]
    + [f"parity_{word} long" for word in range(_PARITY_WORDS)]
)
_PROBE_GROWTH_FACTOR = 64
_SET_BATCH_SIZE = 256


def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile: int = 256,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Cluster documents by linking those with a Jaccard similarity of at least ``threshold``.

    Returns each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component, including its own) and ``set_id`` (the smallest id with an identical set).

    A set holds the distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. A
    shorter text forms a single shingle. A null or wordless text has no shingles and matches
    nothing. Rows sharing a ``doc_id`` are each matched on their own text, and may merge the groups
    they represent. Rows with a null id are dropped. A frequent prefix shingle is joined in blocks
    of about ``tile`` documents per side.
    """
    min_sim = _validate_threshold(threshold, shingle_words)
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        shards = Shards(documents(docs), ["doc_id"], shard_bytes)
        doc_sets = workspace.store(_build_ordered_sets(shards, shingle_words, min_sim))
        matchable = doc_sets.filter(F.col("digest").isNotNull())
        set_ids = workspace.store(
            matchable.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        )
        sets = workspace.store(_deduplicate_sets(matchable, set_ids))
        roots = _cluster_sets(sets, min_sim, tile, workspace).withColumnRenamed(
            "node", "set_id"
        )

        groups = set_ids.join(roots, "set_id", "left")
        grouped = matchable.join(groups, "digest").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "set_id").alias("component_id"),
            "set_id",
        )
        singletons = doc_sets.filter(F.col("digest").isNull())
        result = grouped.union(
            singletons.select("doc_id", "n_shingles", "doc_id", "doc_id")
        )
        return materialize_result(result, "similar-groups")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile: int = 256,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return the unique pairs of distinct sets with a Jaccard similarity of at least ``threshold``.

    ``left_id`` and the greater ``right_id`` are ``set_id`` values from ``similar_groups`` with the
    same arguments. A document matches the other documents of its own set and all documents of a
    paired set, so its degree can be derived from the document counts per set. Different sets whose
    representative rows share a ``doc_id`` get the same id and are not paired with each other.

    Exact duplicates add no cost, but a cluster of near duplicates yields one row per matching pair.
    """
    min_sim = _validate_threshold(threshold, shingle_words)
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        shards = Shards(documents(docs), ["doc_id"], shard_bytes)
        doc_sets = _build_ordered_sets(shards, shingle_words, min_sim)
        matchable = workspace.store(doc_sets.filter(F.col("digest").isNotNull()))
        set_ids = workspace.store(
            matchable.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        )
        sets = workspace.store(_deduplicate_sets(matchable, set_ids))
        postings = workspace.store(_build_prefix_index(sets, min_sim))
        tokens = postings.groupBy("token").agg(F.count("*").alias("n_postings"))
        shared = postings.join(
            workspace.store(tokens.filter(F.col("n_postings") > 1)), "token"
        )
        probes = shared.withColumns(
            {"n_probes": F.col("n_postings"), "is_probe": F.lit(True)}
        )
        pairs = workspace.store(
            _generate_candidate_pairs(workspace.store(probes), min_sim, tile)
        )
        edges = _verify_pairs(_with_sets(pairs, sets, tile), min_sim).filter("linked")
        return materialize_result(
            edges.select(pairs.columns).distinct(), "similar-pairs"
        )


def _validate_threshold(threshold: float, shingle_words: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and a shingle has a word or more"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _deduplicate_sets(matchable: DataFrame, set_ids: DataFrame) -> DataFrame:
    """Deduplicate the sets, filtering before the shuffle if the ids are small enough to broadcast."""
    sets = matchable.withColumnRenamed("doc_id", "set_id")
    if (ids := Lookup(set_ids.select("set_id"), MAX_BROADCAST_ID_BYTES)).is_broadcast:
        sets = sets.join(ids.rows, "set_id", "semi")
    return sets.join(set_ids, ["set_id", "digest"], "semi").drop("digest")


def _extract_shingles(
    shard: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted unique shingle hashes and unique (document, shingle) index pairs."""
    words = Words(shard["text"], lower=True)
    starts, sizes = words.windows(length)
    hashes = [window_hashes(words.hashes, length)[starts]]
    doc_idx = [arrays.parent_indices(sizes)]
    for n_words in range(1, length):
        short = np.flatnonzero(words.counts == n_words)
        sequences = words.hashes[
            arrays.concat_ranges(words.offsets[short], words.counts[short])
        ]
        hashes.append(
            arrays.mix64(
                window_hashes(sequences, n_words)[::n_words] + np.uint64(n_words)
            )
        )
        doc_idx.append(short)
    distinct, shingle_idx = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.sort(np.concatenate(doc_idx) << 32 | shingle_idx)
    pairs = pairs[arrays.run_offsets(pairs)[:-1]]
    return distinct, pairs >> 32, pairs & 0xFFFFFFFF


def _prefix_sizes(sizes: np.ndarray, min_sim: Fraction) -> np.ndarray:
    """Return each set's prefix length: the number of its shingles a match may lack, plus one."""
    return sizes + (-sizes * min_sim.numerator) // min_sim.denominator + 1


def _build_ordered_sets(shards: Shards, length: int, min_sim: Fraction) -> DataFrame:
    """Compute each document's set size and, if it can match, its digest and shared shingles.

    Shingles are encoded as *tokens*: the log document frequency in the high bits, followed by 56
    hash bits, so that rare shingles sort first. Shingles unique to one document come first and
    cannot match, so they are only counted. If they fill the prefix, the document has no match.
    """

    def count_shingles(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, shingle_idx = _extract_shingles(shard, length)
        counts = np.minimum(np.bincount(shingle_idx), 255).astype(np.uint8)
        return hashes, np.rec.fromarrays(
            [hashes.astype(np.uint32), counts], dtype=_FREQUENCY_DTYPE
        )

    def compute_log_freqs(entries: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(8 * np.log2(total_by_key(entries))), 255)

    def encode_sets(shard: pa.Table, log_freqs: np.ndarray) -> Columns:
        hashes, doc_idx, shingle_idx = _extract_shingles(shard, length)
        tokens = (log_freqs.astype(np.uint64) << 56 | hashes >> 8)[shingle_idx]
        offsets = np.searchsorted(doc_idx, np.arange(len(shard) + 1))
        sizes = np.diff(offsets)
        n_unshared = arrays.row_sums(log_freqs[shingle_idx] == 0, offsets)
        digests = [None] * len(shard)
        shared = [None] * len(shard)
        for row in np.flatnonzero(
            (sizes > 0) & (n_unshared < _prefix_sizes(sizes, min_sim))
        ):
            ordered = np.sort(tokens[offsets[row] : offsets[row + 1]])
            digests[row] = xxhash.xxh3_128_digest(ordered.tobytes())
            shared[row] = ordered[n_unshared[row] :].tobytes()
        return {
            "doc_id": shard["doc_id"],
            "n_shingles": sizes,
            "digest": digests,
            "shared": shared,
        }

    return shards.exchange(
        count_shingles,
        compute_log_freqs,
        encode_sets,
        _FREQUENCY_DTYPE,
        np.uint8,
        _SETS_SCHEMA,
    )


def _build_postings(sets: pa.RecordBatch, min_sim: Fraction) -> Columns:
    """Build one posting per shared prefix token, with the set metadata that the filters need.

    The parity words form a bitmap over 512 token buckets. A bit is 1 if the set has an odd number
    of shared tokens in that bucket.
    """
    tokens, offsets = arrays.unpack(sets["shared"], np.uint64)
    sizes = sets["n_shingles"].to_numpy()
    n_shared = np.diff(offsets)
    n_indexed = _prefix_sizes(sizes, min_sim) - (sizes - n_shared)
    indices = arrays.concat_ranges(offsets[:-1], n_indexed)
    rows = arrays.parent_indices(n_indexed)
    n_buckets = 64 * _PARITY_WORDS
    buckets = arrays.parent_indices(n_shared) * n_buckets + (tokens % n_buckets).astype(
        np.int64
    )
    is_odd = np.bincount(buckets, minlength=len(sets) * n_buckets) % 2 == 1
    parities = np.packbits(is_odd).view(np.int64).reshape(len(sets), _PARITY_WORDS)
    return {
        "token": tokens[indices],
        "previous": pa.array(
            tokens[indices - 1].view(np.int64), mask=indices == offsets[rows]
        ),
        "set_id": sets["set_id"].take(rows),
        "size": sizes[rows],
        "n_own": (sizes - n_shared)[rows],
        "position": indices - offsets[rows] + (sizes - n_shared)[rows],
    } | {f"parity_{word}": parities[rows, word] for word in range(_PARITY_WORDS)}


def _build_prefix_index(sets: DataFrame, min_sim: Fraction) -> DataFrame:
    """Build the postings for all sets, initializing each set's ``root`` to its own id."""

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _SET_BATCH_SIZE):
                yield _build_postings(batch.slice(start, _SET_BATCH_SIZE), min_sim)

    return map_partitions(sets, generate_postings, _POSTINGS_SCHEMA).withColumn(
        "root", F.col("set_id")
    )


def _cluster_sets(
    sets: DataFrame, min_sim: Fraction, tile: int, workspace: Workspace
) -> DataFrame:
    """Return the connected components of the distinct sets as (``node``, ``root``) rows."""
    postings = workspace.store(_build_prefix_index(sets, min_sim))
    roots = postings.select(F.col("set_id").alias("node"), "root").limit(0)
    verified = roots.toDF("left_id", "right_id")
    n_probes = 1
    while not (
        active := _select_next_probes(postings, n_probes, min_sim, workspace)
    ).isEmpty():
        pairs = _generate_candidate_pairs(active, min_sim, tile).join(
            verified, verified.columns, "anti"
        )
        results = workspace.store(
            _verify_pairs(_with_sets(workspace.store(pairs), sets, tile), min_sim)
        )
        verified = verified.union(results.select(verified.columns))
        edges = results.filter("linked").select(verified.columns)
        roots = connected_components(roots.union(edges), workspace)

        pending = (
            active.filter(~F.col("is_probe")).select(postings.columns).drop("root")
        )
        relabelled = pending.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        postings = workspace.store(
            relabelled.withColumn("root", F.coalesce("root", "set_id"))
        )
        n_probes *= _PROBE_GROWTH_FACTOR
    return roots


def _meets_threshold(overlap: Column, total_size: Column, min_sim: Fraction) -> Column:
    return (
        overlap * (min_sim.numerator + min_sim.denominator)
        >= total_size * min_sim.numerator
    )


def _select_next_probes(
    postings: DataFrame, n_probes: int, min_sim: Fraction, workspace: Workspace
) -> DataFrame:
    """Return postings of tokens that span components, flagging about ``n_probes`` probes per token.

    A probe is compared with all postings of its token and then dropped. The first probe is the set
    in which the token appears earliest, as it is closest to what all the sets share. Later probes
    are sampled from outside the token's largest component, whose members never need to probe.
    Postings that would fail the positional filter even against the token's smallest set are pruned.
    """
    component_stats = postings.groupBy("token", "root").agg(
        F.count("*").alias("n"),
        F.min("position").alias("earliest"),
        F.min("size").alias("smallest"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.sum("n").alias("n_postings"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.min(F.struct(-F.col("n"), "earliest", "root"))["root"].alias("main_root"),
        F.min("smallest").alias("smallest"),
    )
    in_largest = F.col("root") == F.col("main_root")
    is_sampled = F.pmod(F.xxhash64("set_id", F.lit(n_probes)), "n_outside") < n_probes
    spanning = postings.join(
        workspace.store(token_stats.filter(F.col("n_outside") > 0)), "token"
    )
    size = F.col("size")
    can_match = _meets_threshold(
        size - F.col("position"), size + F.col("smallest"), min_sim
    )
    active = spanning.filter(can_match).select(
        *postings.columns,
        "n_postings",
        F.least("n_outside", F.lit(n_probes)).alias("n_probes"),
        (in_largest if n_probes == 1 else ~in_largest & is_sampled).alias("is_probe"),
    )
    return workspace.store(active)


def _generate_candidate_pairs(
    postings: DataFrame, min_sim: Fraction, tile: int
) -> DataFrame:
    """Pair probes with sets from other components, keeping pairs that pass the join filters.

    The filters assume the join token is the first one the two sets share. If it is not, they may
    reject a true match here, but that pair is also joined on its first shared token and kept there.
    """

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.ceil(F.col(count_col) / tile))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile) - 1))

    def col_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"probe.{name}"), F.col(f"other.{name}")

    probes = postings.filter("is_probe").withColumn(
        "probe_block", assign_block("n_probes")
    )
    probes = probes.withColumn("other_block", explode_blocks("n_postings"))
    others = postings.withColumn("other_block", assign_block("n_postings"))
    others = others.withColumn("probe_block", explode_blocks("n_probes"))
    joined = probes.alias("probe").join(
        others.alias("other"), ["token", "probe_block", "other_block"]
    )

    sizes = col_pair("size")
    positions = col_pair("position")
    ids = col_pair("set_id")
    total = add(*sizes)
    parities = (col_pair(f"parity_{word}") for word in range(_PARITY_WORDS))
    hamming_dist = reduce(add, (F.bit_count(a.bitwiseXOR(b)) for a, b in parities))
    is_eligible = ne(*col_pair("root")) & (~F.col("other.is_probe") | (ids[0] < ids[1]))
    may_be_first = F.coalesce(ne(*col_pair("previous")), F.lit(True))
    length_ok = (
        F.least(*sizes) * min_sim.denominator >= F.greatest(*sizes) * min_sim.numerator
    )
    position_ok = _meets_threshold(F.least(*map(sub, sizes, positions)), total, min_sim)
    parity_ok = _meets_threshold(
        (total - add(*col_pair("n_own")) - hamming_dist) / 2, total, min_sim
    )
    candidates = joined.filter(
        is_eligible & may_be_first & length_ok & position_ok & parity_ok
    )
    return (
        candidates.select(F.least(*ids), F.greatest(*ids))
        .toDF("left_id", "right_id")
        .distinct()
    )


def suffix_distance(
    left: np.ndarray, right: np.ndarray, allowed: int, depth: int = 3
) -> int:
    """Return a lower bound on the size of the symmetric difference of two ascending suffixes.

    Both are partitioned around the middle token of ``right``. Tokens can only match within a
    partition, so the size differences add up. Recursion stops once the bound exceeds ``allowed``.
    """
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split = int(left.searchsorted(right[middle]))
    found = int(split < len(left) and left[split] == right[middle])
    below = (left[:split], right[:middle])
    above = (left[split + found :], right[middle + 1 :])
    diff_above = abs(len(above[0]) - len(above[1]))
    if (bound := abs(split - middle) + 1 - found + diff_above) > allowed:
        return bound
    bound = (
        1 - found + suffix_distance(*below, allowed - diff_above - 1 + found, depth - 1)
    )
    return bound + suffix_distance(*above, allowed - bound, depth - 1)


def _with_sets(pairs: DataFrame, sets: DataFrame, tile: int) -> DataFrame:
    """Join each pair to its two sets, salting for skew with one set replica per ``tile`` pairs."""
    salted, sides = pairs, []
    for side in ("left", "right"):
        key, salt_col = f"{side}_id", f"{side}_copy"
        salt_counts = pairs.groupBy(key).agg(
            F.ceil(F.count("*") / tile).alias("n_copies")
        )
        lookup = Lookup(salt_counts, MAX_BROADCAST_ID_BYTES).rows
        salt = F.pmod(F.xxhash64(*pairs.columns), "n_copies")
        salted = salted.join(lookup, key).withColumn(salt_col, salt).drop("n_copies")
        renamed = sets.select("set_id", "n_shingles", "shared").toDF(
            key, f"{side}_size", side
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)).alias(
            salt_col
        )
        sides.append(
            (
                renamed.join(lookup, key).select(*renamed.columns, all_salts),
                [key, salt_col],
            )
        )
    return salted.join(*sides[0]).join(*sides[1])


def _verify_pairs(pairs: DataFrame, min_sim: Fraction) -> DataFrame:
    """Flag matching pairs as ``linked``, applying the suffix filter before the exact overlap."""

    def is_match(left: np.ndarray, right: np.ndarray, total: int) -> bool:
        min_overlap = -(
            -total * min_sim.numerator // (min_sim.numerator + min_sim.denominator)
        )
        max_distance = len(left) + len(right) - 2 * min_overlap
        if suffix_distance(left, right, max_distance) > max_distance:
            return False
        return len(np.intersect1d(left, right, assume_unique=True)) >= min_overlap

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        sides = (arrays.unpack(batch[side], np.uint64) for side in ("left", "right"))
        left_sets, right_sets = (
            np.split(tokens, offsets[1:-1]) for tokens, offsets in sides
        )
        totals = batch["left_size"].to_numpy() + batch["right_size"].to_numpy()
        linked = list(map(is_match, left_sets, right_sets, totals.tolist()))
        return {
            "left_id": batch["left_id"],
            "right_id": batch["right_id"],
            "linked": linked,
        }

    schema = "left_id long, right_id long, linked boolean"
    return map_partitions(pairs, lambda batches: map(verify_batch, batches), schema)
