"""Write a training set: cleaned documents, packed token ids, and the corpus size after each stage.

A stage can take hours on a large corpus, so each one is checkpointed in a journal once its output
is written. An interrupted run resumes from the first incomplete stage.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.corpus import select_and_cast, read_table
from gridcast.llm.packing import pack_token_ids
from gridcast.llm.queries import SEQUENCE_LENGTH, tokenize_documents
from gridcast.llm.workspace import Workspace
from gridcast.sources.journal import Journal

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class TrainingSet:
    """The two output tables, plus ``n_documents`` and ``n_bytes`` for the input and each stage."""

    documents: DataFrame
    sequences: DataFrame
    sizes: dict[str, dict[str, int]]


def write_training_set(
    spark: SparkSession,
    input_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str,
) -> TrainingSet:
    """Run the cleaning stages on the ``documents`` table in ``input_dir`` and pack the result.

    Each table is persisted in its own subdirectory of ``output_dir``. Raises ``ValueError`` if
    ``output_dir`` holds a run with a different input or stages. Empty input yields empty tables.
    """
    journal = Journal(spark, output_dir)
    run_config = {"folder": input_dir, "stages": [name for name, _ in stages]}
    if (saved_config := journal.note_once("recipe", lambda: run_config)) != run_config:
        raise ValueError(f"{output_dir} holds another run: {saved_config}")

    docs = read_table(spark, input_dir, "documents")
    sizes = {
        "input": journal.note_once("input.size", partial(_compute_corpus_size, docs))
    }
    for name, stage in stages:
        docs = journal.compute_once(name, partial(stage, spark, docs, input_dir))
        sizes[name] = journal.note_once(
            f"{name}.size", partial(_compute_corpus_size, docs)
        )

    with Workspace(spark, "token-ids") as workspace:

        def build_sequences() -> DataFrame:
            return pack_token_ids(
                workspace.store(tokenize_documents(docs)), SEQUENCE_LENGTH
            )

        return TrainingSet(
            docs, journal.compute_once("sequences", build_sequences), sizes
        )


def _compute_corpus_size(docs: DataFrame) -> dict[str, int]:
    texts = select_and_cast(docs, text="string")
    n_documents, n_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return {"n_documents": n_documents, "n_bytes": n_bytes or 0}
