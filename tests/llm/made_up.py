"""Small synthetic test corpora: artificial languages, low-quality text and edge-case rows."""

import random
import re
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}
SYLLABLES = {
    "north": "sk var ul holm berg ing dra fj".split(),
    "south": "la mi co que ra ño ta ción".split(),
    "east": "ка но ви ст ор ли жу де".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 !?",
    "nul\x00byte \x1cseparator\x1f no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}line",
    "Ünï İstanbul 漢字かな 🌞🌞 e\N{COMBINING ACUTE ACCENT} \N{LOWER ONE EIGHTH BLOCK}mark",
    "  leading,   inner \n\n and trailing  ",
    "x" * 5000,
    "it's <|endoftext|> <s> $$ @",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


class TextGenerator:
    """Generates synthetic text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int = 0):
        self.chance = random.Random(seed)
        vocab_rng = random.Random(0)
        self._words = {
            lang: [
                "".join(vocab_rng.choices(syllables, k=min(1 + i // 8, 4)))
                for i in range(1500)
            ]
            for lang, syllables in SYLLABLES.items()
        }
        self._weights = list(accumulate(1 / rank for rank in range(3, 1503)))

    def words(self, n_words: int, lang: str = "north") -> list[str]:
        return self.chance.choices(
            self._words[lang], cum_weights=self._weights, k=n_words
        )

    def prose(self, n_words: int, lang: str = "north") -> str:
        separators = self.chance.choices(
            [" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words
        )
        return "".join(
            word + sep for word, sep in zip(self.words(n_words, lang), separators)
        ).rstrip()

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        edited_words = list(words)
        for index in self.chance.sample(range(len(edited_words)), n_edits):
            edited_words[index] = f"edit{self.chance.randrange(10**9)}"
        return edited_words


def texts_frame(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a single language and source."""
    return create_df(spark, document_rows(texts), SCHEMAS["documents"])


def document_rows(texts) -> list[tuple]:
    return [
        (doc_id, text, "north", "site", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def write_corpus(folder: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(
            rows_by_table.get(name, []), StructType.fromDDL(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
