"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text. Each document is assigned the
language whose profile has the smallest out-of-place distance to the document's own profile.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import documents
from gridcast.llm.tasks import Columns, map_texts, aggregate_texts
from gridcast.llm.words import code_points
from gridcast.llm.workspace import Workspace
from gridcast.operators.lookup import Lookup

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Caps both bytes and texts per batch, so a text index fits in the bits above an n-gram hash.
_BATCH_BYTES = 2**18
_HASH_BITS = 44
_HASH_MASK = np.uint64(2**_HASH_BITS - 1)


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point tables: lowercase form (0 unless a letter or mark) and an is-letter flag."""
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code in range(sys.maxunicode + 1):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            lowercase[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter


def _count_ngrams(
    codes: np.ndarray, group_ids: np.ndarray, max_n: int
) -> tuple[np.ndarray, ...]:
    """Count character n-grams per group, padding each word with a space on both sides.

    ``group_ids`` has one entry per character. Returns group ids, hashes and counts, sorted by
    group and hash.
    """
    letters = _build_alphabet_tables()[0][codes].astype(np.uint64)
    in_word = letters != 0
    group_prefixes = group_ids.astype(np.uint64) << _HASH_BITS
    hashes = np.ones(len(letters) + 1, np.uint64)
    valid = in_word
    keys = []
    for length in range(1, max_n + 1):
        hashes = (hashes[:-1] + letters[length - 1 :]) * arrays.GOLDEN_RATIO_64
        if length == 2:
            valid = in_word[:-1] | in_word[1:]
        elif length > 2:
            valid = valid[:-1] & in_word[length - 2 : -1]
        keys.append(
            (group_prefixes[: len(hashes)] | hashes >> (64 - _HASH_BITS))[valid]
        )
    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    offsets = arrays.run_offsets(sorted_keys)
    unique_keys = sorted_keys[offsets[:-1]]
    return (
        (unique_keys >> _HASH_BITS).astype(np.int64),
        unique_keys & _HASH_MASK,
        np.diff(offsets),
    )


def _select_candidate_ngrams(counts_df: DataFrame, size: int) -> DataFrame:
    """Prefilter to a small superset of each language's ``size`` most frequent n-grams.

    The cutoff comes from a histogram of log counts, so no single task has to rank all n-grams of
    a language.
    """
    level = F.floor(8 * F.log2("n"))
    histogram_df = counts_df.groupBy("lang", level.alias("level")).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("level"))
    )
    levels_df = histogram_df.withColumn("n_above", cumulative_count - F.col("count"))
    top_levels_df = Lookup(levels_df.filter(F.col("n_above") < size)).rows
    return counts_df.withColumn("level", level).join(
        top_levels_df, ["lang", "level"], "semi"
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted hashes and matching ranks of the ``size`` most frequent n-grams per language."""

    profiles: dict[str, tuple[np.ndarray, np.ndarray]]
    size: int
    longest: int

    @classmethod
    def learn(
        cls, docs: DataFrame, size: int = 1000, max_n: int = 4
    ) -> "LanguageProfiles":
        """Build profiles from n-grams of up to ``max_n`` characters in texts with a ``lang``.

        Ties in count are broken by hash. Raises ``ValueError`` if ``lang`` has more than
        ``MAX_LANGUAGES`` distinct values, which bounds the data sent to the executors.
        """

        def count_batch_ngrams(batch: pa.RecordBatch) -> Columns:
            codes, offsets = code_points(batch["text"])
            languages = batch["lang"].dictionary_encode()
            group_ids = np.repeat(languages.indices.to_numpy(), np.diff(offsets))
            lang_indices, hashes, counts = _count_ngrams(codes, group_ids, max_n)
            return {
                "lang": languages.dictionary.take(lang_indices),
                "hash": hashes,
                "n": counts,
            }

        labelled_df = (
            documents(docs, "lang").filter(F.col("lang").isNotNull()).drop("doc_id")
        )
        counts_df = aggregate_texts(
            labelled_df,
            count_batch_ngrams,
            "lang string, hash long",
            ["n"],
            _BATCH_BYTES,
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("n"), "hash")
        )
        entries = F.sort_array(F.collect_list(F.struct("hash", "rank")))
        with Workspace(docs.sparkSession, "profiles") as workspace:
            ranked_df = _select_candidate_ngrams(
                workspace.store(counts_df), size
            ).withColumn("rank", rank)
            top_by_lang = ranked_df.filter(F.col("rank") <= size).groupBy("lang")
            profiles_df = top_by_lang.agg(entries["hash"], entries["rank"]).orderBy(
                "lang"
            )
            profile_rows = profiles_df.take(MAX_LANGUAGES + 1)
        if len(profile_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        profiles = {
            lang: (np.array(hashes, np.uint64), np.array(ranks) - 1)
            for lang, hashes, ranks in profile_rows
        }
        return cls(profiles, size, max_n)

    def identify(self, docs: DataFrame, doc_profile_size: int = 300) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` per document, using only its full text.

        The text's ``doc_profile_size`` most frequent n-grams are compared with each profile. An
        n-gram missing from a profile gets the maximum penalty, equal to the profile size. The score
        is ``1 - distance / max_distance``, and ties are broken alphabetically by language.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if there are
        no profiles. Duplicate rows are classified separately. Rows without a ``doc_id`` are dropped.
        """
        return map_texts(
            documents(docs),
            lambda batch: self._identify_batch(batch, min(doc_profile_size, self.size)),
            "doc_id long, lang_pred string, score double",
            _BATCH_BYTES,
        )

    def _identify_batch(self, batch: pa.RecordBatch, doc_profile_size: int) -> Columns:
        codes, offsets = code_points(batch["text"])
        doc_indices, hashes, counts = _count_ngrams(
            codes, arrays.parent_indices(np.diff(offsets)), self.longest
        )
        frequency_order = np.argsort((doc_indices << 32) - counts, kind="stable")
        doc_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        sizes = np.minimum(np.diff(doc_offsets), doc_profile_size)
        top_ngrams = pa.array(
            hashes[frequency_order[arrays.concat_ranges(doc_offsets[:-1], sizes)]]
        ).dictionary_encode()
        doc_ranks = arrays.concat_ranges(np.zeros_like(sizes), sizes)

        scores = np.zeros((len(self.profiles) + 1, len(batch)))
        for lang_index, profile in enumerate(self.profiles.values()):
            lang_ranks = arrays.lookup_sorted(
                *profile, top_ngrams.dictionary.to_numpy(), -self.size
            )
            rank_diffs = np.minimum(
                np.abs(lang_ranks[top_ngrams.indices.to_numpy()] - doc_ranks), self.size
            )
            distances = arrays.row_sums(rank_diffs, arrays.sizes_to_offsets(sizes))
            scores[lang_index] = 1 - distances / np.maximum(sizes * self.size, 1)
        has_letter = arrays.row_sums(_build_alphabet_tables()[1][codes], offsets) > 0
        predictions = np.where(has_letter, scores.argmax(0), len(self.profiles))
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([*self.profiles, UNDETERMINED]).take(predictions),
            "score": scores[predictions, np.arange(len(batch))],
        }
