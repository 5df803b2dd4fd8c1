"""Rule-based quality filtering by document length, repetition and per-language perplexity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import documents
from gridcast.llm.kneser_ney import compute_cross_perplexities
from gridcast.llm.tasks import Columns
from gridcast.llm.words import Words, occurrences_in_text, span_hashes, window_hashes
from gridcast.llm.workspace import Workspace, materialize_result

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>")).tobytes()
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
# Column name prefixes for the word model and the word-shape model.
_MODEL_PREFIXES = ["", "shape_"]


def apply_quality_rules(
    docs: DataFrame,
    order: int = 3,
    iqr_multiplier: float = 4.0,
    min_factor: float = 2.5,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for every document.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 8-grams that repeat within the text). ``base_failed`` is true if a
    document has fewer than 20 words or more than 30% of its words are repeated.

    The remaining documents are checked with two Kneser-Ney models for their ``lang``. ``perplexity``
    covers all words, and values above ``upper_band`` are rejected as garbled. ``shape_perplexity``
    covers frequent words and the shapes of all others. It must be between ``shape_lower_band`` and
    ``shape_upper_band``, which excludes lists and boilerplate. A ``perplexity`` below ``lower_band``
    indicates text that is largely duplicated in the corpus. This alone does not cause rejection,
    since that would drop every near-duplicate of a good document, whereas deduplication keeps one.

    The bounds are ``iqr_multiplier`` interquartile ranges from the language's median in log space,
    and at least a factor of ``min_factor`` away, so nothing is dropped from a clean corpus. Counts
    and bounds use the full corpus, with each document scored by the one of two folds that contains
    no exact duplicate of it. Rare languages and null ``lang`` values share models and bounds.

    Null and empty texts have no words and are rejected. Duplicate rows are counted and evaluated
    separately. Rows with a null ``doc_id`` are dropped.
    """
    rows = documents(docs, "lang")
    fold = F.pmod(F.xxhash64("text"), F.lit(2))
    metrics_schema = ", ".join(f"{name} long" for name in ["doc_id", *_METRIC_COLUMNS])
    with Workspace(docs.sparkSession, "kneser-ney") as workspace:
        with_fold = rows.withColumn("half", fold)
        scored = compute_cross_perplexities(
            with_fold,
            workspace,
            _select_doc_ids,
            metrics_schema,
            order,
            measure=_compute_text_metrics,
        )
        scored = materialize_result(scored, "perplexities")

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    scored = scored.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )
    bounds = _compute_perplexity_bounds(
        scored.filter(~F.col("base_failed")), iqr_multiplier, min_factor
    )
    passes_word_check = F.col("log_perplexity") <= F.col("upper")
    passes_shape_check = F.col("shape_log_perplexity").between(
        F.col("shape_lower"), F.col("shape_upper")
    )
    aliases = {
        "log_perplexity": "perplexity",
        "lower": "lower_band",
        "upper": "upper_band",
    }
    return scored.join(F.broadcast(bounds), "language", "left").select(
        "doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & passes_word_check & passes_shape_check).alias("kept"),
        *(
            F.pow(10, prefix + name).alias(prefix + aliases[name])
            for prefix in _MODEL_PREFIXES
            for name in aliases
        ),
    )


def _compute_perplexity_bounds(
    scored: DataFrame, iqr_multiplier: float, min_factor: float
) -> DataFrame:
    """Compute log-perplexity bounds per language. Rounding limits memory use for exact quartiles."""
    bounds = []
    for prefix in _MODEL_PREFIXES:
        quartiles = F.percentile(
            F.round(f"{prefix}log_perplexity", 3), [0.25, 0.5, 0.75]
        )
        q1, median, q3 = (quartiles[i] for i in range(3))
        width = F.greatest(iqr_multiplier * (q3 - q1), F.lit(math.log10(min_factor)))
        bounds += [
            (median - width).alias(f"{prefix}lower"),
            (median + width).alias(f"{prefix}upper"),
        ]
    return scored.groupBy("language").agg(*bounds)


def _select_doc_ids(batch: pa.RecordBatch) -> Columns:
    return {"doc_id": batch["doc_id"]}


def _compute_text_metrics(words: Words) -> Columns:
    # Word separators are single bytes, so UTF-8 continuation bytes always fall inside a word.
    continuation_bytes = _count_bytes(words, words.data & 0xC0 == 0x80)
    is_symbol = np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
    return {
        "n_words": words.counts,
        "word_chars": arrays.row_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": _count_bytes(words, is_symbol),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    keys = (
        span_hashes(words.data, starts, ends)
        + doc_indices.astype(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    first_occurrences = np.unique(keys, return_index=True)[1]
    return np.bincount(
        np.delete(doc_indices, first_occurrences), minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, sizes = words.windows(REPEAT_WINDOW)
    hashes = window_hashes(words.hashes, REPEAT_WINDOW)[starts]
    repeat_starts = starts[
        occurrences_in_text(hashes, arrays.parent_indices(sizes)) > 1
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return arrays.row_sums(is_repeated, words.offsets)
