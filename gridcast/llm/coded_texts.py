"""Texts as numbers, for work that reads a corpus many times but splits it into words only once.

A *shard* is one row that holds a few megabytes of texts: its distinct words, the most frequent
first, and each text as places in that list. Shards are made where the texts are read, so no text is
shuffled. A word's key is a 64-bit hash of its bytes and its language.

The languages of a large corpus are dealt into a few *groups*, and a shard holds texts of one group.
Work that keeps languages apart can so finish one group before it starts the next.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast.llm import arrays
from gridcast.llm.shards import default_shard_bytes
from gridcast.llm.tasks import (
    Columns,
    BatchFunction,
    map_partitions,
    rebatch_by_text_size,
)
from gridcast.llm.words import Words
from gridcast.llm.workspace import Workspace

MAX_LANGUAGES = 255

Shard = Mapping[str, Any]
Measure = Callable[[Words], Columns]

# Compressed arrays. For each distinct word: its key, language, count and shape. For each word of
# the texts: its number. For each text: its size in words, and twice its language plus its half.
_ENCODED_COLUMNS = (
    "keys",
    "languages",
    "counts",
    "shapes",
    "numbers",
    "sizes",
    "models",
)
# Larger shards repeat fewer words, but a task needs about thirty times a shard's text in memory.
_LARGE_SHARD_BYTES = 8 * 2**20
_SLICES_PER_SHARD = 16
_ROW_BYTES = 32
# A task fills one shard per group at a time, and each group costs jobs of its own.
_MAX_GROUPS, _MIN_GROUP_BYTES = 4, 128 * 2**20

# A word's shape is the kind of its first and of its last byte, and its length in steps of three.
_BYTE_CLASSES = np.full(256, 4, np.uint8)
_BYTE_CLASSES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 0
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = 1
_BYTE_CLASSES[ord("0") : ord("9") + 1] = 2
_BYTE_CLASSES[list(b".,;:?!")] = 3
_N_KINDS, _N_LENGTHS = 5, 4


def delta_encode_keys(keys: np.ndarray) -> bytes:
    """Unsigned keys as the steps between them, which are short where the keys ascend."""
    steps = keys.copy()
    steps[1:] -= keys[:-1]
    return arrays.compress(steps)


def delta_decode_keys(data: bytes) -> np.ndarray:
    return np.cumsum(arrays.decompress(data).view(np.uint64))


def find_common_languages(rows: DataFrame, min_documents: int) -> list[str]:
    """Up to ``MAX_LANGUAGES`` with so many documents. They are numbered from 1; the rest are 0."""
    sizes = rows.where(F.col("lang").isNotNull()).groupBy("lang").count()
    largest = sizes.where(F.col("count") >= min_documents).orderBy(
        F.desc("count"), "lang"
    )
    return [row.lang for row in largest.limit(MAX_LANGUAGES).collect()]


def store_shards(
    rows: DataFrame,
    workspace: Workspace,
    languages: list[str],
    describe: BatchFunction,
    described: str,
    shard_bytes: int | None = None,
    measure: Measure | None = None,
) -> DataFrame:
    """Code ``text``, ``lang`` and ``half``, in a table that is bucketed by ``shard``.

    A shard also has its ``group``, ``n_tokens`` (its words and two per text), ``n_words`` (the
    distinct ones), the ``totals`` of its words by language, and for each text what ``describe``
    and ``measure`` give, as the array ``described``.
    """
    sizes = _language_bytes(rows, languages)
    groups = _group_languages(sizes)
    n_bytes = int(sizes.sum())
    per_core = n_bytes // rows.sparkSession.sparkContext.defaultParallelism
    limit = shard_bytes or max(
        default_shard_bytes(n_bytes), min(_LARGE_SHARD_BYTES, per_core // 2)
    )
    fields = to_arrow_schema(StructType.fromDDL(described))

    def read(texts: pa.Table) -> tuple[pa.Table, tuple[np.ndarray, ...]]:
        words = Words(texts["text"])
        columns = {**describe(texts), **(measure(words) if measure else {})}
        description = pa.table({name: columns[name] for name in fields.names}).cast(
            fields
        )
        return description, _split(texts, words, languages)

    def grouped_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            own = groups[_encode_languages(batch["lang"], languages)]
            for group in np.unique(own).tolist():
                slices = rebatch_by_text_size(
                    [batch.filter(own == group)], limit // _SLICES_PER_SHARD + 1
                )
                yield from ((group, texts) for texts in slices)

    def make_shard(group: int, slices: list[pa.Table]) -> Columns:
        descriptions, split = zip(*map(read, slices))
        slices.clear()
        texts = arrays.as_contiguous_array(
            pa.concat_tables(descriptions).to_struct_array()
        )
        shard = {name: [value] for name, value in _encode_shard(split).items()}
        listed = pa.ListArray.from_arrays([0, len(texts)], texts)
        return shard | {"group": [group], "described": listed}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return starmap(
            make_shard, _batch_slices_by_group(grouped_slices(batches), limit)
        )

    coded = ", ".join(f"{name} binary" for name in _ENCODED_COLUMNS)
    figures = "group int, n_tokens long, n_words long, totals array<long>"
    schema = f"{coded}, {figures}, described array<struct<{described}>>"
    shards = map_partitions(rows, encode, schema)
    numbered = shards.withColumn("shard", F.monotonically_increasing_id())
    return workspace.store_by(numbered, "shard", n_bytes // limit + 1)


def map_shards(
    shards: DataFrame, work: Callable[[Shard], Columns], schema: str
) -> DataFrame:
    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (work(shard) for batch in batches for shard in batch.to_pylist())

    return map_partitions(shards, one_by_one, schema)


def frequent_words(shards: DataFrame, min_share: float, min_count: int) -> np.ndarray:
    """The sorted keys of the words with that share of their language and that many occurrences.

    The shards in which such a word has under half the share hold under half of its occurrences. So
    a first count of the others finds all candidates, and a second counts just those in full.
    """
    by_language = shards.select(F.posexplode("totals").alias("language", "n")).groupBy(
        "language"
    )
    totals = F.broadcast(by_language.agg(F.sum("n").alias("total")))

    def reaching(least: Column, is_counted: Callable[..., np.ndarray]) -> np.ndarray:
        def count(shard: Shard) -> Columns:
            keys = delta_decode_keys(shard["keys"])
            languages, counts = map(
                arrays.decompress, (shard["languages"], shard["counts"])
            )
            own = is_counted(keys, counts / np.array(shard["totals"])[languages])
            return {"language": languages[own], "word": keys[own], "n": counts[own]}

        listed = shards.select("keys", "languages", "counts", "totals")
        counts = map_shards(listed, count, "language long, word long, n long")
        summed = counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        found = (
            summed.join(totals, "language").where(F.col("n") >= least).select("word")
        )
        return np.sort(found.toArrow()["word"].to_numpy().view(np.uint64))

    needed = F.col("total") * min_share
    candidates = reaching(needed / 3, lambda _, shares: shares >= min_share / 2)
    return reaching(
        F.greatest(needed, F.lit(min_count)),
        lambda keys, _: isin_sorted(keys, candidates),
    )


def isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return arrays.lookup_sorted(
        sorted_keys, np.ones(len(sorted_keys), bool), keys, False
    )


def _language_bytes(rows: DataFrame, languages: list[str]) -> np.ndarray:
    """The size of the texts, by language number."""
    lang = F.col("lang")
    sizes = np.zeros(len(languages) + 1, np.int64)
    size = F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    for name, n_bytes in (
        rows.groupBy(F.when(lang.isin(languages), lang)).agg(size).collect()
    ):
        sizes[[None, *languages].index(name)] = n_bytes
    return sizes


def _group_languages(sizes: np.ndarray) -> np.ndarray:
    """The group of each language. From the largest down, each joins the smallest group so far."""
    filled = np.zeros(min(_MAX_GROUPS, sizes.sum() // _MIN_GROUP_BYTES + 1), np.int64)
    groups = np.empty(len(sizes), np.int64)
    for language in np.argsort(-sizes, kind="stable"):
        groups[language] = filled.argmin()
        filled[groups[language]] += sizes[language]
    return groups


def _encode_languages(names: arrays.ArrowColumn, languages: list[str]) -> np.ndarray:
    places = pc.index_in(names.cast(pa.string()), pa.array(languages, pa.string()))
    return places.fill_null(-1).to_numpy().astype(np.int64) + 1


def _batch_slices_by_group(
    slices: Iterator[tuple[int, pa.RecordBatch]], n_bytes: int
) -> Iterator[tuple[int, list[pa.Table]]]:
    """The slices of each group, about ``n_bytes`` at a time."""
    pending, sizes = defaultdict(list), Counter()
    for group, texts in slices:
        pending[group].append(pa.table(texts))
        sizes[group] += texts["text"].nbytes + _ROW_BYTES * len(texts)
        if sizes[group] >= n_bytes:
            del sizes[group]
            yield group, pending.pop(group)
    yield from pending.items()


def _split(
    texts: pa.Table, words: Words, languages: list[str]
) -> tuple[np.ndarray, ...]:
    """The key and shape of every word, and the size and model of every text."""
    numbers = _encode_languages(texts["lang"], languages)
    keys = words.hashes ^ np.repeat(numbers.astype(np.uint64), words.counts)
    kinds = (
        _BYTE_CLASSES[words.data[words.starts]] * _N_KINDS
        + _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    lengths = np.minimum((words.ends - words.starts - 1) // 3, _N_LENGTHS - 1).astype(
        np.uint8
    )
    return (
        keys,
        kinds * _N_LENGTHS + lengths,
        words.counts,
        2 * numbers + texts["half"].to_numpy(),
    )


def _encode_shard(split: Iterable[tuple[np.ndarray, ...]]) -> Shard:
    keys, shapes, sizes, models = map(np.concatenate, zip(*split))
    places, numbers = arrays.distinct(keys)
    counts = np.bincount(numbers)
    ranking = np.argsort(-counts, kind="stable")
    places = places[ranking]
    counts = counts[ranking]
    ranks = np.empty_like(ranking)
    ranks[ranking] = np.arange(len(ranking))
    spoken = np.repeat(models >> 1, sizes)[places]
    rest = map(
        arrays.compress, (spoken, counts, shapes[places], ranks[numbers], sizes, models)
    )
    return dict(
        zip(_ENCODED_COLUMNS, [delta_encode_keys(keys[places]), *rest], strict=True)
    ) | {
        "n_tokens": len(keys) + 2 * len(sizes),
        "n_words": len(places),
        "totals": np.bincount(models >> 1, sizes).astype(np.int64).tolist(),
    }
