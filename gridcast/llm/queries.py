"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains ``documents``, ``labels`` and ``embeddings``. Queries that train a model reserve
and flag a deterministic holdout set, so every run can be evaluated on unseen text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.corpus import in_fold, select_and_cast, read_table
from gridcast.llm.jaccard_join import similar_groups
from gridcast.llm.language_id import LanguageProfiles
from gridcast.llm.lm_scoring import score_documents
from gridcast.llm.neighbours import MultiIndex, filter_valid_vectors
from gridcast.llm.packing import pack_pieces
from gridcast.llm.quality_classifier import classify_quality
from gridcast.llm.quality_rules import apply_quality_rules
from gridcast.llm.segmentation import encode_n_best
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.tokens import tokenize_and_split, tokenizer_path
from gridcast.llm.toxicity import Lexicon

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    queries = filter_valid_vectors(vectors).filter(F.col("vec_id") % 20 == 0)
    return MultiIndex.build(vectors).search(queries, k=20)


def tokenize_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize each document, append the end token, and split into pieces of up to 2,048 tokens."""
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizers)
    return tokenize_and_split(docs, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT)


def packing_manifest(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each document piece's checksum and position in the 2,048-token sequences."""
    pieces = tokenize_documents(docs, tokenizers).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH, carry=("ids_crc32",))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_table(spark, folder, "documents"), tokenizers)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = select_and_cast(
        read_table(spark, folder, "documents"),
        doc_id="long",
        text="string",
        lang="string",
    )
    held_out = in_fold(4, 2)
    predictions = LanguageProfiles.learn(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability using a model trained on 80% of the documents."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=in_fold(5, 1)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, co-training on 80% of labels."""
    labels = select_and_cast(
        read_table(spark, folder, "labels"), doc_id="long", quality="int"
    )
    held_out = in_fold(5, 0)
    scored = classify_quality(
        read_table(spark, folder, "documents"), labels.filter(~held_out)
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "kept",
        "content_score",
        "page_score",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability using a lexicon trained on 80% of labels."""
    docs = read_table(spark, folder, "documents")
    labels = select_and_cast(
        read_table(spark, folder, "labels"), doc_id="long", toxic="int"
    )
    held_out = in_fold(5, 0)
    scored = Lexicon.learn(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def best_segmentations(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the top three SentencePiece encodings of each document, with a round-trip check."""
    model_file = tokenizer_path("piece_bpe_32k.model", tokenizers)
    return encode_n_best(read_table(spark, folder, "documents"), model_file, n=3)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, perplexity and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return similar_groups(docs, shingle_words=3, threshold=0.9).drop("set_id")
