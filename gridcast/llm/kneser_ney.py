"""Per-language n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The word model uses the full vocabulary and counts every n-gram in the corpus, without pruning. A
second model replaces all but the frequent words with their word shape. It measures whether a text
is structured like prose in its language, regardless of its topic or how often it is duplicated.

Each row has a ``half``, 0 or 1, and each half of a language gets its own model. Scoring a text with
the other half's model prevents leakage from its own n-gram counts.

An n-gram's key is a 64-bit hash of its language and words, with one bit flipped in half 1. The
models are about as large as the corpus, so they are never collected. For each length, longest
first, shards send their distinct keys to buckets and get the corpus-wide sums back. One of the
shards containing an n-gram becomes its *owner* and counts it towards its suffix and its context in
the next pass. A key therefore costs at most one entry per shard, however frequent it is. Shards are
encoded once and stay in place: only keys and sums are shuffled. Languages share no n-grams, so each
language group is counted and scored, and its sums deleted, before the next one starts.

A key's first sum is its n-gram count. Below the highest order, four more describe it as a context:
the numbers of continuations with a count of 1, 2 and 3 or more, and their total excess over 3.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays, coded_texts
from gridcast.llm.coded_texts import (
    Measure,
    Shard,
    map_shards,
    delta_encode_keys,
    delta_decode_keys,
)
from gridcast.llm.tasks import Columns, BatchFunction, map_cogroups, map_groups
from gridcast.llm.workspace import Workspace

_BEGIN, _END, _FIRST_SHAPE = 1, 2, 3
# The highest key bit that does not affect bucketing, so both halves land in the same bucket.
_HALF_BIT = 31

_BUCKET_ENTRIES = 1_000_000
# Keys use more disk than the texts, so large bucket ranges are processed in sequential parts.
_MAX_PARTS, _MIN_PART_BUCKETS = 4, 8
# Up to this many possible n-grams per token, a dense lookup table is faster than sorting.
_CODES_PER_TOKEN = 8
_BLOCK_HEADER_SCHEMA = "bucket long, shard long, size long"
_REQUEST_SCHEMA = f"{_BLOCK_HEADER_SCHEMA}, keys binary, models binary, sums binary"
_COUNT_STATS_TYPE = "array<struct<model: long, figure: long, value: long>>"
_RESPONSE_SCHEMA = (
    f"{_BLOCK_HEADER_SCHEMA}, owned binary, sums binary, census {_COUNT_STATS_TYPE}"
)
# Indices into the count statistics. Indices 1 to 4 hold the number of n-grams with that count.
_MORE_OFTEN = 5
_TOTAL = 6
_DISTINCT = 7
_N_FIGURES = 8


def compute_cross_perplexities(
    rows: DataFrame,
    workspace: Workspace,
    describe: BatchFunction,
    described: str,
    order: int = 3,
    min_share: float = 1e-3,
    min_documents: int = 20,
    shard_bytes: int | None = None,
    measure: Measure | None = None,
) -> DataFrame:
    """Train on ``text`` per ``lang`` and ``half``, and score each text with the other half's model.

    Returns each row's ``language`` id, its word-level ``log_perplexity`` (base 10, including the
    end token) and its ``shape_log_perplexity``. ``describe`` adds the columns declared in the
    ``described`` schema in the same pass, and ``measure`` computes those that derive from the
    words. The result is only valid for the lifetime of the workspace.

    The shape model treats a word as frequent if it makes up at least ``min_share`` of its language
    and occurs at least ``min_documents`` times. Languages with fewer documents than that, those
    outside the ``MAX_LANGUAGES`` largest, and a null ``lang`` share the models of language id 0.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    languages = coded_texts.find_common_languages(rows, min_documents)
    shards = coded_texts.store_shards(
        rows, workspace, languages, describe, described, shard_bytes, measure
    )
    frequent = coded_texts.frequent_words(shards, min_share, min_documents)
    n_models = 2 * len(languages) + 2
    # A shard has each word in up to two halves, plus begin and end tokens for each model.
    size_aggs = F.sum("n_tokens"), F.sum(2 * (F.col("n_words") + n_models))
    groups = sorted(shards.groupBy("group").agg(*size_aggs).collect()) or [(0, 0, 0)]
    _, n_tokens, n_unigrams = map(sum, zip(*groups))
    part_entries = max(n_tokens // _MAX_PARTS + 1, _MIN_PART_BUCKETS * _BUCKET_ENTRIES)

    score = partial(_compute_log_perplexities, workspace, order, n_models)
    group_scores = (
        score(shards.filter(F.col("group") == group), None, *group_sizes, part_entries)
        for group, *group_sizes in groups
    )
    word_scores = reduce(DataFrame.union, group_scores)
    shape_scores = score(shards, frequent, n_tokens, n_unigrams, n_tokens + 1)
    shape_scores = shape_scores.selectExpr(
        "shard", "log_perplexity AS shape_log_perplexity"
    )
    score_cols = ["language", "log_perplexity", "shape_log_perplexity"]
    scored = (
        shards.select("shard", "described")
        .join(word_scores, "shard")
        .join(shape_scores, "shard")
    )
    text_scores = scored.select(F.inline(F.arrays_zip("described", *score_cols)))
    return text_scores.select("described.*", *score_cols)


def _compute_log_perplexities(
    workspace: Workspace,
    order: int,
    n_models: int,
    shards: DataFrame,
    frequent: np.ndarray | None,
    n_tokens: int,
    n_unigrams: int,
    part_entries: int,
) -> DataFrame:
    """Score each shard's texts with the word model, or the shape model if ``frequent`` is given.

    The shards have at most ``n_unigrams`` unigram keys and send ``part_entries`` entries at a time.
    """
    shards = shards.select(
        "shard", "keys", "languages", "shapes", "numbers", "sizes", "models"
    )
    levels: dict[int, _Level] = {}
    level_sums = []
    responses = None
    n_entries = n_tokens

    def score_shard(shard: pa.Table, blocks: pa.Table) -> Columns:
        tokens = _Tokens(shard.to_pylist()[0], frequent)
        log_ppl = _score(tokens, levels, blocks)
        return {
            "shard": shard["shard"],
            "language": [tokens.languages],
            "log_perplexity": [log_ppl],
        }

    def count_parts(entries: int) -> int:
        return max(math.ceil(entries / part_entries), 1)

    with Workspace(shards.sparkSession, "n-grams") as scratch:
        for length in range(order, 0, -1):
            n_entries = min(n_entries, n_unigrams) if length == 1 else n_entries
            n_parts = count_parts(n_entries)
            n_buckets = max(n_entries // _BUCKET_ENTRIES + 1, n_parts)
            parts = []
            for bounds in pairwise(
                part * n_buckets // n_parts for part in range(n_parts + 1)
            ):
                requests = _CountingPass(
                    frequent, length, n_buckets, *bounds
                ).questions(shards, responses)
                parts.append(
                    scratch.store(
                        map_groups(
                            requests,
                            ["bucket"],
                            _aggregate_bucket_counts,
                            _RESPONSE_SCHEMA,
                        )
                    )
                )
            responses = reduce(DataFrame.union, parts)
            levels[length] = _Level.of(responses, n_models)
            # No shard has more distinct n-grams of the next length than it has of this one.
            n_entries = responses.agg(F.sum("size")).first()[0] or 0
            level_sums.append(
                responses.drop("owned", "census").withColumn("length", F.lit(length))
            )

        sums, scores, n_parts = (
            reduce(DataFrame.union, level_sums),
            [],
            count_parts(n_tokens),
        )
        schema = "shard long, language array<long>, log_perplexity array<double>"
        for part in range(n_parts):
            in_part = F.pmod(F.xxhash64("shard"), F.lit(n_parts)) == part
            inputs = shards.filter(in_part), sums.filter(in_part)
            scores.append(
                workspace.store(map_cogroups(*inputs, ["shard"], score_shard, schema))
            )
    return reduce(DataFrame.union, scores)


class _Tokens:
    """A shard's token sequences, each padded with a begin and an end token.

    All tokens except begin tokens are ``predicted``. If ``frequent`` is given, words not in it are
    replaced with their shape.
    """

    def __init__(self, shard: Shard, frequent: np.ndarray | None):
        symbols = delta_decode_keys(shard["keys"])
        if frequent is not None:
            shapes = arrays.decompress(shard["shapes"]).view(np.uint64) + _FIRST_SHAPE
            symbols = np.where(
                coded_texts.isin_sorted(symbols, frequent), symbols, shapes
            )
        self._has_few_symbols = frequent is not None
        models = arrays.decompress(shard["models"])
        sizes = arrays.decompress(shard["sizes"]) + 2
        self.languages = models >> 1
        self.offsets = arrays.sizes_to_offsets(sizes)
        self.models = np.repeat(models.astype(np.uint16), sizes)
        self.starts, ends = self.offsets[:-1], self.offsets[1:] - 1
        self.predicted = np.ones(len(self.models), bool)
        self.predicted[self.starts] = False

        # Append each language's begin and end tokens to the vocabulary.
        n_words = len(symbols)
        markers = np.arange(2 * self.languages.max() + 2)
        symbols = np.concatenate(
            [symbols, np.array([_BEGIN, _END], np.uint64)[markers & 1]]
        )
        lang_ids = np.concatenate([arrays.decompress(shard["languages"]), markers >> 1])
        hashes = arrays.mix64(
            arrays.mix64(lang_ids.view(np.uint64) + arrays.GOLDEN_RATIO_64) + symbols
        )
        is_word = self.predicted.copy()
        is_word[ends] = False
        token_ids = np.empty(len(is_word), np.int64)
        token_ids[is_word] = arrays.decompress_downcast(shard["numbers"])
        token_ids[self.starts] = n_words + 2 * self.languages
        token_ids[ends] = token_ids[self.starts] + 1
        if self._has_few_symbols:
            indices, inverse = arrays.distinct(hashes)
            hashes = hashes[indices]
            token_ids = inverse.take(token_ids)
        self._hashes, self._symbols = hashes, token_ids
        self._length = 0
        self._grams = None
        self._unigrams = None
        self._distinct: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def keys(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Return the keys of the n-grams that end at the given token indices."""
        if length == self._length:
            ngrams = self._grams.take(indices)
        else:
            window = [indices]
            while len(window) < length:
                window.append(window[-1] - self.predicted[window[-1]])
            hashes = (
                self._hashes.take(self._symbols.take(idx)) for idx in reversed(window)
            )
            ngrams = reduce(lambda acc, x: acc * arrays.GOLDEN_RATIO_64 + x, hashes)
        return _flip_half(ngrams, self.models.take(indices))

    def grams(self, length: int) -> np.ndarray:
        """Return the polynomial hash of the n-gram ending at each token, i.e. its key in half 0."""
        if not 0 < self._length <= length:
            self._unigrams = self._hashes.take(self._symbols)
            self._length, self._grams = 1, self._unigrams
        while self._length < length:
            self._grams = self._extend(
                self._grams, arrays.GOLDEN_RATIO_64, self._unigrams
            )
            self._length += 1
        return self._grams

    def distinct(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one token index per distinct n-gram, in key order, and the inverse indices."""
        if length in self._distinct:
            return self._distinct[length]
        if encoded := self._codes(length):
            result = arrays.distinct_by_codes(*encoded, partial(self.keys, length))
        else:
            result = arrays.distinct(_flip_half(self.grams(length), self.models))
        if self._has_few_symbols:
            self._distinct = {length: result}
        return result

    def places(self, length: int) -> np.ndarray:
        """Return the same token indices as ``distinct``, skipping the inverse where possible."""
        if self._has_few_symbols:
            return self.distinct(length)[0]
        order, is_first = arrays.argsort_hashes(
            _flip_half(self.grams(length), self.models)
        )
        return order.compress(is_first)

    def _codes(self, length: int) -> tuple[np.ndarray, int] | None:
        """Return compact integer n-gram codes and their upper bound, or None if unavailable."""
        n_symbols = len(self._hashes)
        n_tokens = len(self._symbols)
        if length == 1:
            return 2 * self._symbols + (self.models & 1), 2 * n_symbols
        if not self._has_few_symbols:
            return None
        if 2 * n_symbols**length <= n_tokens:
            context_codes, bound = self._codes(length - 1)
        else:
            contexts, context_codes = self.distinct(length - 1)
            bound = len(contexts)
        if bound * n_symbols > _CODES_PER_TOKEN * n_tokens:
            return None
        return self._extend(context_codes, n_symbols, self._symbols), bound * n_symbols

    def _extend(
        self, prefixes: np.ndarray, factor: int, symbols: np.ndarray
    ) -> np.ndarray:
        """Combine each symbol with the preceding prefix. A begin token is its own predecessor."""
        extended = np.empty_like(prefixes)
        np.multiply(prefixes[:-1], factor, out=extended[1:])
        extended[self.starts] = prefixes[self.starts] * factor
        extended += symbols
        return extended


def _flip_half(keys: np.ndarray, models: np.ndarray) -> np.ndarray:
    return keys ^ (models & 1).astype(np.uint32) << _HALF_BIT


@dataclass(frozen=True)
class _Level:
    """Per-model count statistics and discounts (for counts up to 3) for one n-gram length."""

    census: np.ndarray
    discounts: np.ndarray

    @classmethod
    def of(cls, responses: DataFrame, n_models: int) -> "_Level":
        """Estimate discounts from counts of counts, using half the count if data is too sparse."""
        n = np.zeros((n_models, _N_FIGURES))
        stats = (
            responses.select(F.inline("census")).groupBy("model", "figure").sum("value")
        )
        for model, stat, value in stats.collect():
            n[model, stat] = value
        counts = np.arange(4)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = n[:, [1]] / (n[:, [1]] + 2 * n[:, [2]])
            estimate = counts - (counts + 1) * scale * n[:, counts + 1] / n[:, counts]
        return cls(
            n, np.where((estimate > 0) & (estimate < counts), estimate, counts / 2)
        )


def _compress_blocks(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split ``values`` at ``offsets`` along the last axis and compress each block."""
    return [
        arrays.compress(values[..., start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _decompress_blocks(blocks: pa.Table, column: str) -> np.ndarray:
    """Decompress the blocks into a downcast unsigned array with one row per entry field."""
    sized = zip(blocks[column].to_pylist(), blocks["size"].to_pylist())
    return np.hstack(
        [arrays.decompress_downcast(block).reshape(-1, size) for block, size in sized]
    )


@dataclass(frozen=True)
class _CountingPass:
    """A pass that counts the n-grams of one length in the bucket range ``[start, end)``."""

    frequent: np.ndarray | None
    length: int
    n_buckets: int
    start: int
    end: int

    def questions(self, shards: DataFrame, higher_order: DataFrame | None) -> DataFrame:
        """Build each shard's partial sums from raw counts or its owned ``higher_order`` n-grams."""
        if higher_order is None:
            return map_shards(shards, self._ask, _REQUEST_SCHEMA)

        def build_requests(shard: pa.Table, blocks: pa.Table) -> Columns:
            return self._ask(
                shard.to_pylist()[0],
                _decompress_blocks(blocks.sort_by("bucket"), "owned")[0],
            )

        return map_cogroups(
            shards,
            higher_order.drop("sums", "census"),
            ["shard"],
            build_requests,
            _REQUEST_SCHEMA,
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        buckets = keys >> 32
        buckets *= np.uint64(self.n_buckets)
        buckets >>= 32
        return buckets

    def _ask(self, shard: Shard, owned: np.ndarray | None = None) -> Columns:
        tokens = _Tokens(shard, self.frequent)
        if self.end - self.start == self.n_buckets:
            selected, (indices, inverse) = slice(None), tokens.distinct(self.length)
            keys = tokens.keys(self.length, indices)
        else:
            buckets = self._buckets(tokens.grams(self.length))
            selected = np.flatnonzero((buckets >= self.start) & (buckets < self.end))
            keys = tokens.keys(self.length, selected)
            indices, inverse = arrays.distinct(keys)
            keys = keys.take(indices)
        n_keys = len(keys)
        if owned is None:
            sums = np.bincount(inverse, minlength=n_keys)
            sums[inverse[~tokens.predicted[selected]]] = 0
        else:
            counts_by_end = np.zeros(len(tokens.models) + 1, owned.dtype)
            counts_by_end[tokens.places(self.length + 1)] = owned
            next_counts = counts_by_end[1:][selected]
            nonzero = np.flatnonzero(next_counts > 0)
            next_counts = next_counts.take(nonzero)
            contexts = inverse.take(nonzero)
            capped = np.minimum(next_counts, 3)
            sums = np.empty((5, n_keys), np.int64)
            sums[0] = np.bincount(
                inverse.compress(counts_by_end[:-1][selected] > 0), minlength=n_keys
            )
            for count in (1, 2, 3):
                sums[count] = np.bincount(
                    contexts.compress(capped == count), minlength=n_keys
                )
            over_cap = np.flatnonzero(next_counts > 3)
            sums[4] = np.bincount(contexts[over_cap], next_counts[over_cap] - 3, n_keys)
        buckets = self._buckets(keys)
        offsets = arrays.run_offsets(buckets)
        return {
            "bucket": buckets[offsets[:-1]],
            "shard": np.full(len(offsets) - 1, shard["shard"]),
            "size": np.diff(offsets),
            "keys": [
                delta_encode_keys(keys[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "models": _compress_blocks(tokens.models[selected].take(indices), offsets),
            "sums": _compress_blocks(sums, offsets),
        }


def _aggregate_bucket_counts(blocks: pa.Table) -> Columns:
    """Return the other half's sums for each bucket entry and, for owners, their own half's count.

    The first block also carries the bucket's count statistics.
    """
    blocks = blocks.sort_by("shard")
    (models,), sums = _decompress_blocks(blocks, "models"), _decompress_blocks(
        blocks, "sums"
    )
    keys = np.concatenate(
        [delta_decode_keys(block) for block in blocks["keys"].to_pylist()]
    )
    # Keys in a bucket have similar high bits, so multiply to spread them over the full range.
    order, is_first = arrays.argsort_hashes(
        _flip_half(keys, models) * arrays.GOLDEN_RATIO_64
    )
    # This order keeps reads and writes of an n-gram's two slots together, for memory locality.
    models = models.take(order)
    slots = 2 * (np.cumsum(is_first) - 1) + (models & 1)
    n_slots = 2 * np.count_nonzero(is_first)
    owners = np.full(n_slots, -1)
    np.maximum.at(owners, slots, np.arange(len(slots)))
    occupied = np.flatnonzero(owners >= 0)
    other_half_slots = slots ^ 1
    owners, responses = owners.take(occupied), []
    for index, values in enumerate(sums):
        totals = arrays.downcast_unsigned(
            np.bincount(slots, values.take(order), n_slots)
        )
        if index == 0:
            counts = totals.take(occupied)
            owned = np.zeros(len(slots), totals.dtype)
            owned[order.take(owners)] = counts
        responses.append(np.empty(len(slots), totals.dtype))
        responses[-1][order] = totals.take(other_half_slots)
    stats = _compute_count_stats(
        models.take(owners).astype(np.int64), counts, models.compress(is_first)
    )
    offsets = arrays.sizes_to_offsets(blocks["size"].to_numpy())
    return {name: blocks[name] for name in ("bucket", "shard", "size")} | {
        "owned": _compress_blocks(owned, offsets),
        "sums": _compress_blocks(np.stack(responses), offsets),
        "census": [stats] + [None] * (len(blocks) - 1),
    }


def _compute_count_stats(
    models: np.ndarray, counts: np.ndarray, distinct: np.ndarray
) -> list[tuple[int, ...]]:
    """Return the nonzero statistics. An n-gram in both halves is ``distinct`` in only one."""
    n_models = models.max() + 1
    slots = models * _N_FIGURES + np.minimum(counts, _MORE_OFTEN).astype(np.uint8)
    stats = np.bincount(slots, minlength=n_models * _N_FIGURES).reshape(-1, _N_FIGURES)
    stats[:, _DISTINCT] = np.bincount(distinct, minlength=n_models)
    stats[:, _TOTAL] = np.bincount(models, counts)
    return [(*index, int(stats[tuple(index)])) for index in np.argwhere(stats).tolist()]


def _score(tokens: _Tokens, levels: dict[int, _Level], blocks: pa.Table) -> np.ndarray:
    """Return each text's log perplexity.

    Interpolates from a uniform distribution over the language's words and end token up to the
    highest order.
    """
    stats = levels[1].census
    # The begin token is among the distinct keys, but is never predicted.
    n_symbols = stats[:, _DISTINCT].reshape(-1, 2).sum(1) - 1
    discounts = levels[1].discounts[:, np.minimum(np.arange(_MORE_OFTEN + 1), 3)]
    backoff = (stats[:, : _MORE_OFTEN + 1] * discounts).sum(1)
    total, backoff = _back_off_unseen_contexts(stats[:, _TOTAL], backoff)
    for length, level in sorted(levels.items()):
        indices, inverse = tokens.distinct(length)
        responses = blocks.filter(blocks["length"].to_numpy() == length).sort_by(
            "bucket"
        )
        n, *context_sums = _decompress_blocks(responses, "sums")
        scorers = (tokens.models.take(indices) ^ 1).astype(np.int64)
        discounted = n - level.discounts.take(
            4 * scorers + np.minimum(n, 3).astype(np.uint8)
        )
        if length == 1:
            uniform = 1 / n_symbols[scorers >> 1]
            probs = ((discounted + backoff[scorers] * uniform) / total[scorers]).take(
                inverse
            )
        else:
            probs[1:] *= backoff
            probs += discounted.take(inverse)
            probs[1:] /= total
        if next_level := levels.get(length + 1):
            *continuations, excess = context_sums
            next_discounts = next_level.discounts.T
            total = sum(
                (n_k * float(k) for k, n_k in enumerate(continuations, 1)), excess
            )
            backoff = sum(
                n_k * next_discounts[k].take(scorers)
                for k, n_k in enumerate(continuations, 1)
            )
            total, backoff = (
                x.take(inverse[:-1]) for x in _back_off_unseen_contexts(total, backoff)
            )
    probs[tokens.starts] = 1
    return -arrays.row_sums(np.log10(probs), tokens.offsets) / (
        np.diff(tokens.offsets) - 1
    )


def _back_off_unseen_contexts(
    total: np.ndarray, backoff: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Give unseen contexts a backoff weight of 1, so all probability comes from the lower order."""
    is_unseen = total == 0
    return total + is_unseen, backoff + is_unseen
