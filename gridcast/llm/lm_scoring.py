"""Document scoring with a log-bilinear language model trained on the corpus.

The output layer is class-factored. The network predicts a *symbol*: end of sequence (EOS), a
frequent word, or a suffix class covering the remaining words. Within a class, a word's probability
is proportional to its smoothed count, with one extra pseudo-count reserved for unseen words. This
gives a normalised distribution over the whole corpus vocabulary with a fixed-size network. The word
counts grow with the corpus, so they stay in Spark.

Training runs for one epoch. Documents are split across a few steps; in each step, every shard
trains a replica of the network in parallel, and Spark averages the parameters.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import documents
from gridcast.llm.log_bilinear import LogBilinear
from gridcast.llm.shards import Shards, shard_number, total_by_key
from gridcast.llm.tasks import Columns, map_groups, aggregate_texts
from gridcast.llm.words import Words, span_hashes
from gridcast.llm.workspace import Workspace

_PSEUDO_COUNT = 0.5
# Hash and symbol id of the EOS token. Also pads contexts at the start of a text.
_EOS = 0
_SUFFIX_BYTES = 2
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
# Parameters are averaged in fixed point at this resolution, so the sum is order-independent.
_RESOLUTION = 2.0**-20


@dataclass(frozen=True)
class NetworkSettings:
    frequent_words: int = 511
    endings: int = 256
    context: int = 2
    width: int = 16
    steps: int = 4
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted hashes of the frequent words and the smoothed token count of each symbol."""

    frequent: np.ndarray
    n_endings: int
    masses: np.ndarray
    n_tokens: int
    n_distinct: int

    def of(
        self, unique_hashes: np.ndarray, inverse: np.ndarray, suffix_ids: np.ndarray
    ) -> np.ndarray:
        word_ids = 1 + self.n_endings + np.arange(len(self.frequent))
        return np.maximum(
            arrays.lookup_sorted(self.frequent, word_ids, unique_hashes, 0)[inverse],
            suffix_ids,
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: NetworkSettings = NetworkSettings(),
    shard_bytes: int | None = None,
) -> DataFrame:
    """Train on the documents that are not held out, then score every document.

    ``held_out`` is a predicate on ``doc_id``; null is treated as false. Tokens are ASCII-lowercased
    words followed by one EOS token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` (corpus-wide total), and two log10 probabilities of
    the text: ``base_score`` from a unigram model with add-0.5 smoothing, and ``score`` from the
    network.

    A null or empty text has only the EOS token. Duplicate rows are counted and scored separately,
    and rows without a ``doc_id`` are dropped. With no training data, the symbol distribution is
    roughly uniform. The result depends on the rows and the seed, not on partitioning.
    """
    flagged_df = documents(docs).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    train_df = flagged_df.filter(~F.col("held_out")).drop("held_out")
    shards = Shards(flagged_df, ["doc_id"], shard_bytes)
    vocab = _build_vocabulary(train_df, settings)
    network = _train(train_df, vocab, settings, shards.n_shards)
    unigram_total = vocab.n_tokens + _PSEUDO_COUNT * (vocab.n_distinct + 1)

    def build_count_requests(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, sizes = _tokenize(shard["text"], settings.endings)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.bincount(inverse, np.repeat(~shard["held_out"].to_numpy(), sizes))
        return unique_hashes, np.rec.fromarrays(
            [unique_hashes, counts], dtype=_COUNT_DTYPE
        )

    def score_shard(shard: pa.Table, counts: np.ndarray) -> Columns:
        hashes, suffix_ids, sizes = _tokenize(shard["text"], settings.endings)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        targets = vocab.of(unique_hashes, inverse, suffix_ids)
        offsets = arrays.sizes_to_offsets(sizes)
        log_counts = np.log10(counts + _PSEUDO_COUNT)[inverse]
        symbol_log_probs = network.log_probabilities(
            _build_contexts(targets, sizes, network.context), targets
        )
        token_scores = (
            symbol_log_probs / np.log(10) + log_counts - np.log10(vocab.masses)[targets]
        )
        return {
            "doc_id": shard["doc_id"],
            "held_out": shard["held_out"],
            "n_tokens": sizes,
            "n_known": arrays.row_sums((counts > 0)[inverse], offsets),
            "train_tokens": np.full(len(shard), vocab.n_tokens),
            "base_score": arrays.row_sums(
                log_counts - np.log10(unigram_total), offsets
            ),
            "score": arrays.row_sums(token_scores, offsets),
        }

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return shards.exchange(
        build_count_requests, total_by_key, score_shard, _COUNT_DTYPE, np.int64, schema
    )


def _tokenize(
    texts: arrays.ArrowColumn, n_suffix_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and suffix class id, and the token count of each text."""
    words = Words(texts, lower=True)
    suffix_starts = np.maximum(words.ends - _SUFFIX_BYTES, words.starts)
    suffix_hashes = span_hashes(words.data, suffix_starts, words.ends)
    suffix_ids = 1 + (suffix_hashes % np.uint64(n_suffix_classes)).astype(np.int64)
    ends = words.offsets[1:]
    return (
        np.insert(words.hashes, ends, _EOS),
        np.insert(suffix_ids, ends, _EOS),
        words.counts + 1,
    )


def _build_contexts(
    symbols: np.ndarray, sizes: np.ndarray, context_size: int
) -> np.ndarray:
    positions = arrays.concat_ranges(np.zeros_like(sizes), sizes)
    lagged = [
        np.where(positions >= n, np.roll(symbols, n), _EOS)
        for n in range(1, context_size + 1)
    ]
    return np.stack(lagged, axis=1)


def _build_vocabulary(train_df: DataFrame, settings: NetworkSettings) -> _Vocabulary:
    def emit_token_counts(batch: pa.RecordBatch) -> Columns:
        hashes, suffix_ids, _ = _tokenize(batch["text"], settings.endings)
        return {"word": hashes, "ending": suffix_ids, "n": np.ones_like(suffix_ids)}

    with Workspace(train_df.sparkSession, "word-counts") as workspace:
        counts_df = workspace.store(
            aggregate_texts(train_df, emit_token_counts, "word long, ending int", ["n"])
        )
        words_df = counts_df.filter(F.col("ending") != _EOS).orderBy(
            F.desc("n"), "word"
        )
        top_words = sorted(
            words_df.take(settings.frequent_words), key=lambda row: row.word % 2**64
        )
        class_stats = (
            counts_df.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
        )

    smoothed_counts = np.full(1 + settings.endings + len(top_words), _PSEUDO_COUNT)
    for suffix_id, n, n_distinct in class_stats:
        smoothed_counts[suffix_id] += n + (
            0 if suffix_id == _EOS else _PSEUDO_COUNT * n_distinct
        )
    for symbol, row in enumerate(top_words, 1 + settings.endings):
        smoothed_counts[symbol] += row.n
        smoothed_counts[row.ending] -= smoothed_counts[symbol]
    hashes = np.array([row.word for row in top_words], np.int64).view(np.uint64)
    n_tokens, n_distinct = (
        sum(row[column] for row in class_stats) for column in (1, 2)
    )
    return _Vocabulary(hashes, settings.endings, smoothed_counts, n_tokens, n_distinct)


def _train(
    train_df: DataFrame, vocab: _Vocabulary, settings: NetworkSettings, n_shards: int
) -> LogBilinear:
    noise_probs = vocab.masses / vocab.masses.sum()

    def train_replica(
        initial_network: LogBilinear, learning_rate: float, shard: pa.Table
    ) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        hashes, suffix_ids, sizes = _tokenize(shard["text"], settings.endings)
        targets = vocab.of(*np.unique(hashes, return_inverse=True), suffix_ids)
        rng = np.random.default_rng([settings.seed, shard["shard"][0].as_py()])
        contexts = _build_contexts(targets, sizes, settings.context)
        parameters = initial_network.trained(
            contexts, targets, noise_probs, learning_rate, rng
        ).parameters
        quantised = np.rint(parameters / _RESOLUTION).astype(np.int64)
        return {"place": np.arange(len(quantised)), "multiple": quantised}

    network = LogBilinear.initial(
        noise_probs, settings.context, settings.width, settings.seed
    )
    shards_per_step = -(-n_shards // settings.steps)
    sharded_df = train_df.withColumn(
        "shard", shard_number(shards_per_step * settings.steps, "doc_id")
    )
    mean = (F.sum("multiple") / F.count("*") * _RESOLUTION).cast("float").alias("mean")
    for step in range(settings.steps):
        train_fn = partial(
            train_replica, network, settings.learning_rate * (1 - step / settings.steps)
        )
        step_df = sharded_df.filter(F.col("shard") % settings.steps == step)
        replicas_df = map_groups(
            step_df, ["shard"], train_fn, "place int, multiple long"
        )
        if len(means := replicas_df.groupBy("place").agg(mean).toArrow()):
            network = replace(
                network, parameters=means.sort_by("place")["mean"].to_numpy()
            )
    return network
