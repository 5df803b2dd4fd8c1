"""Pipeline that turns raw documents into packed training sequences.

The cheap filters run first to reduce the input to the two deduplication stages. Each stage reads
the output of the previous one, and its result is materialized before the next stage starts.

``run`` returns the packing manifest. ``export_training_set`` also writes the texts and token ids.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.corpus import (
    DOCUMENT_COLUMNS,
    MAX_BROADCAST_ID_BYTES,
    select_and_cast,
    read_table,
)
from gridcast.llm.jaccard_join import similar_groups
from gridcast.llm.quality_classifier import classify_quality
from gridcast.llm.quality_rules import apply_quality_rules
from gridcast.llm.queries import packing_manifest
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.training_set import TrainingSet, write_training_set
from gridcast.llm.workspace import Workspace, materialize_result
from gridcast.operators.lookup import Lookup


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is non-null and does not appear in ``rejected``."""
    rejected_ids = Lookup(rejected.select("doc_id"), MAX_BROADCAST_ID_BYTES).rows
    return (
        select_and_cast(docs, **DOCUMENT_COLUMNS)
        .dropna(subset="doc_id")
        .join(rejected_ids, "doc_id", "anti")
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside per-language perplexity bands.

    Null and empty texts are dropped. Null metadata and duplicate rows do not cause rejection.
    """
    return _exclude_rejected(docs, apply_quality_rules(docs).filter(~F.col("kept")))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rated low quality by a classifier co-trained on them and their ``labels``.

    If no document is labelled, all are kept. A null text is scored as an empty string.
    """
    scored = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, scored.filter(~F.col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each connected component of near-duplicate documents.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Rows that
    share a ``doc_id`` are deduplicated to the first, ordered by text and metadata. Texts without
    words match no other document and are kept.
    """
    components = similar_groups(docs, shingle_words=5, threshold=0.8)
    doc_stats = components.groupBy("doc_id").agg(
        F.max("component_id").alias("leader"), F.count("*").alias("n")
    )
    canonical_docs = _exclude_rejected(
        docs, doc_stats.filter(F.col("leader") != F.col("doc_id"))
    )
    if doc_stats.filter(F.col("n") > 1).isEmpty():
        return canonical_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*DOCUMENT_COLUMNS)
    )
    return (
        canonical_docs.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and update ``n_chars``.

    A document is dropped if all of its words are removed. Documents that had no words are kept,
    with null text replaced by an empty string.
    """
    cleaned = remove_repeated_passages(
        docs, window=50, carry=("lang", "source", "n_chars")
    )
    is_modified = F.col("n_removed") > 0
    remaining_docs = cleaned.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return remaining_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null or empty text yields one EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packing manifest of the remaining rows."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize_result(pack(spark, docs, sf_dir), "packing-manifest")


def export_training_set(spark: SparkSession, sf_dir: str, output: str) -> TrainingSet:
    """Write the cleaned documents and their packed token ids. Rerun to resume a partial export."""
    return write_training_set(spark, sf_dir, STAGES[:-1], output)
