"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridcast.llm import arrays
from gridcast.llm.corpus import documents
from gridcast.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    rebatch_by_text_size,
)

_WORD_CACHE_SIZE = 800_000

# The pre-tokenization regex and byte-to-character mapping of a byte-level tokenizer. Printable
# Latin-1 characters map to themselves; all other bytes map to code points starting at 256.
_WORD_PATTERN = (
    " ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[{others}]+"
    "|[{white}]+(?![^{white}])|[{white}]+"
)
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the given folder of vocabularies, or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is splitting on the byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


class _WordTokenCache(dict):
    """A cache of token ids per word for a byte-level tokenizer.

    Most words in a corpus are repeats, and a lookup is much cheaper than encoding. New characters
    are classified lazily as letters, digits, whitespace or other by probing the pre-tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._classes = {"letters": "a", "digits": "1", "white": "\t", "others": "."}
        self._learn({" "})

    def __missing__(self, word: str) -> bytes:
        byte_level_word = codecs.charmap_decode(
            word.encode(), "strict", _BYTE_CHARACTERS
        )[0]
        ids = self[word] = array(
            "I", [token.id for token in self._tokenize(byte_level_word)]
        ).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        if not self._known.fullmatch(text):
            self._learn(set(text).difference(*self._classes.values()))
        return b"".join(map(self.__getitem__, self._words.findall(text)))

    def _learn(self, characters: set[str]) -> None:
        for char in characters:
            n_words = {
                name: len(self._split(members[0] + char))
                for name, members in self._classes.items()
            }
            self._classes[min(n_words, key=n_words.get)] += char
        escaped = {name: re.escape(members) for name, members in self._classes.items()}
        self._words = re.compile(_WORD_PATTERN.format(**escaped))
        self._known = re.compile(f"[{''.join(escaped.values())}]*")


def _make_encoder(tokenizer_json: str, use_word_cache: bool) -> Callable[[str], bytes]:
    """Build a function that encodes a text as packed uint32 token ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    word_cache = _WordTokenCache(tokenizer) if use_word_cache else None

    def encode(text: str) -> bytes:
        if use_word_cache and not any(token in text for token in added_tokens):
            return word_cache.encode(text)
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    return encode


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be partial.
    A null or empty text yields just the EOS token. Duplicate rows are chunked independently, and
    rows with a null ``doc_id`` are dropped. The tokenizer file, in ``tokenizers`` format, is read
    on the driver and broadcast to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    use_word_cache = _is_plain_byte_level(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = array("I", [eos_id]).tobytes()

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = _make_encoder(tokenizer_broadcast.value, use_word_cache)
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            encoded = [encode(text) + eos_bytes for text in batch["text"].to_pylist()]
            ids, offsets = arrays.unpack(
                pa.array(encoded, pa.large_binary()), np.uint32
            )
            sizes = np.diff(offsets)
            n_chunks = -(-sizes // capacity)
            text_indices = arrays.parent_indices(n_chunks)
            chunk_indices = arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
            ends = (
                sizes[text_indices]
                - (n_chunks[text_indices] - 1 - chunk_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield {
                "doc_id": batch["doc_id"].take(text_indices),
                "piece": chunk_indices,
                "start": starts,
                "length": ends - starts,
                "ids": arrays.pack(
                    ids.astype("<u4"), arrays.sizes_to_offsets(ends - starts)
                ),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(documents(docs), tokenize_partition, schema)
