"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A term is a word, a phrase, or a wildcard stem such as ``idiot*``. Terms match from the start of a
word. Match weights are summed and divided by the text length, so that a single slur does not flag
a long document. A fitted logistic curve converts this density into a probability.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import MAX_BROADCAST_ID_BYTES, binary_labels, documents
from gridcast.llm.folding import fold, fold_texts
from gridcast.llm.logistic import Logistic
from gridcast.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    aggregate_texts,
    rebatch_by_text_size,
)
from gridcast.llm.workspace import Workspace
from gridcast.operators.lookup import Lookup

# Allowlist of harmless English phrases containing a word that is abusive in other contexts.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Added to the word count to reduce noise in the density of very short texts.
_SMOOTHING_WORDS = 50
_STEM_LENGTHS = (4, 5, 6)
_ALL_TERMS = "*"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and the calibration parameters for scoring.

    The score is ``sigmoid(slope * sqrt(density) + intercept)``. With the default parameters, it
    crosses 0.5 at a total weight of one per hundred words.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 50.0
    intercept: float = -5.0

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: tuple[str, ...] = EXCEPTIONS,
        max_terms: int = 20_000,
        min_ratio: float = 5.0,
        min_llr: float = 8.0,
    ) -> "Lexicon":
        """Fit terms, weights and calibration on all documents with ``toxic`` 0 or 1 in ``labels``.

        A word or stem qualifies if it is at least ``min_ratio`` times as frequent in toxic texts as
        in clean ones, with a log-likelihood ratio (LLR) of at least ``min_llr``. The top
        ``max_terms`` by LLR are kept, weighted by the base-100 log of the frequency ratio.
        Duplicate texts count once. Null, conflicting and orphaned labels are ignored. If either
        class is missing, the lexicon is empty and flags nothing as toxic.
        """
        valid_labels = Lookup(
            binary_labels(labels, "toxic"), MAX_BROADCAST_ID_BYTES
        ).rows
        texts = (
            documents(docs)
            .join(valid_labels, "doc_id")
            .select("text", "label")
            .distinct()
        )
        with Workspace(docs.sparkSession, "lexicon") as workspace:
            texts = workspace.store(texts)
            counts = workspace.store(
                aggregate_texts(
                    texts, _count_terms_by_label, "term string", ["toxic", "clean"]
                )
            )
            lexicon = cls(
                _select_terms(counts, max_terms, min_ratio, min_llr), exceptions
            )
            if not lexicon.weights:
                return lexicon
            density_bin = F.round(F.sqrt("density"), 3).alias("level")
            histogram = (
                lexicon._match(texts, "label")
                .groupBy(density_bin, "label")
                .count()
                .collect()
            )
        bin_values, bin_labels, bin_counts = np.array(sorted(histogram)).T
        calibrator = Logistic.fit(bin_values[:, None], bin_labels, 1e-3, bin_counts)
        return replace(
            lexicon, slope=float(calibrator.weights[0]), intercept=calibrator.intercept
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_matches``, ``density`` and ``score`` per document.

        If several terms start at the same word, only the longest counts. Terms that start inside
        an exception are ignored. Null and empty texts get density 0 and the lowest score.
        Duplicate rows are scored independently, and rows with a null ``doc_id`` are dropped.
        """
        logit = self.slope * F.sqrt("density") + self.intercept
        return self._match(documents(docs), "doc_id").withColumn(
            "score", 1 / (1 + F.exp(-logit))
        )

    def _patterns(self) -> dict[str, tuple[int, float]]:
        """Map each normalized pattern to its length and weight. Weight -1 marks an exception."""
        patterns: dict[str, float] = {}
        for term, weight in sorted(self.weights.items(), key=lambda entry: entry[1]):
            if weight > 0 and (normalized := fold(term)):
                patterns[
                    f" {normalized}" if term.endswith("*") else f" {normalized} "
                ] = weight
        patterns |= {
            f" {normalized} ": -1
            for normalized in map(fold, self.exceptions)
            if normalized
        }
        return {pattern: (len(pattern), weight) for pattern, weight in patterns.items()}

    def _match(self, df: DataFrame, key: str) -> DataFrame:
        patterns = self._patterns()

        def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            automaton = ahocorasick.Automaton()
            for pattern, payload in patterns.items():
                automaton.add_word(pattern, payload)
            automaton.make_automaton()
            for batch in rebatch_by_text_size(batches, BATCH_BYTES):
                joined, offsets, n_words = fold_texts(batch["text"])
                starts, weights = _counted_matches(
                    automaton.iter(joined) if patterns else iter(())
                )
                match_offsets = np.searchsorted(starts, offsets)
                yield {
                    key: batch[key],
                    "n_words": n_words,
                    "n_matches": np.diff(match_offsets),
                    "density": arrays.row_sums(weights, match_offsets)
                    / (n_words + _SMOOTHING_WORDS),
                }

        schema = f"{key} long, n_words long, n_matches long, density double"
        return map_partitions(df, match_partition, schema)


def _counted_matches(
    matches: Iterator[tuple[int, tuple]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and weight of the longest match per word, in order, skipping exceptions."""
    weight_by_start: dict[int, float] = {}
    excluded_positions: set[int] = set()
    for last, (length, weight) in matches:
        if weight < 0:
            excluded_positions.update(range(last + 1 - length, last))
        else:
            weight_by_start[last + 1 - length] = weight
    starts = sorted(weight_by_start.keys() - excluded_positions)
    return np.array(starts, np.int64), np.array(
        [weight_by_start[start] for start in starts], np.float64
    )


def _count_terms_by_label(batch: pa.RecordBatch) -> Columns:
    """Compute each word's toxic and clean document frequency, plus per-stem and overall totals."""
    joined, offsets, _ = fold_texts(batch["text"])
    texts = pa.array(
        [joined[start:end] for start, end in zip(offsets[:-1], offsets[1:])]
    )
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    doc_word_pairs = np.sort(
        pc.list_parent_indices(word_lists).to_numpy() << 32 | words.indices.to_numpy()
    )
    doc_word_pairs = doc_word_pairs[arrays.run_offsets(doc_word_pairs)[:-1]]
    n_total = np.bincount(doc_word_pairs & 0xFFFFFFFF)
    n_toxic = np.bincount(
        doc_word_pairs & 0xFFFFFFFF, batch["label"].to_numpy()[doc_word_pairs >> 32]
    ).astype(np.int64)

    lengths = pc.utf8_length(words.dictionary).to_numpy()
    word_indices = [np.flatnonzero(lengths)]
    terms = [words.dictionary.take(word_indices[0])]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        stems = pc.utf8_slice_codeunits(
            words.dictionary.take(word_indices[-1]), 0, length
        )
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
    flat_indices = np.concatenate(word_indices)
    return {"term": pa.concat_arrays([*terms, pa.array([_ALL_TERMS])])} | {
        name: np.append(counts[flat_indices], counts[word_indices[0]].sum())
        for name, counts in (("toxic", n_toxic), ("clean", n_total - n_toxic))
    }


def _select_terms(
    counts: DataFrame, max_terms: int, min_ratio: float, min_llr: float
) -> dict[str, float]:
    total = counts.filter(F.col("term") == _ALL_TERMS).first()
    if not total or not total.toxic or not total.clean:
        return {}
    toxic_prior = total.toxic / (total.toxic + total.clean)
    toxic, clean = F.col("toxic"), F.col("clean")
    # Add one pseudocount, split by the class prior, to shrink the ratios of rare terms towards 1.
    ratio = ((toxic + toxic_prior) / toxic_prior) / (
        (clean + 1 - toxic_prior) / (1 - toxic_prior)
    )
    llr = sum(
        F.when(n > 0, n * F.log(n / ((toxic + clean) * prior))).otherwise(0)
        for n, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    terms = counts.filter((ratio >= min_ratio) & (llr >= min_llr))
    top_terms = terms.orderBy(llr.desc(), "term").limit(max_terms)
    return dict(top_terms.select("term", F.log(100.0, ratio)).collect())
