"""Helpers for reading corpus tables and selecting the columns that operators need."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}

# A broadcast table of ids uses several times as much memory as the raw ids.
MAX_BROADCAST_ID_BYTES = 16 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_and_cast(rows: DataFrame, **types: str) -> DataFrame:
    """Select and cast the first column with each given name, dropping the rest to avoid clashes."""
    names = rows.columns
    if missing := [name for name in types if name not in names]:
        raise ValueError(f"the table has no column {', '.join(missing)}")
    renamed = rows.toDF(*(f"column_{index}" for index in range(len(names))))
    columns = {name: F.col(f"column_{names.index(name)}") for name in types}
    return renamed.select(
        [columns[name].cast(dtype).alias(name) for name, dtype in types.items()]
    )


def documents(docs: DataFrame, *metadata: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and the given metadata columns."""
    column_types = {
        name: DOCUMENT_COLUMNS[name] for name in ("doc_id", "text", *metadata)
    }
    rows = select_and_cast(docs, **column_types).filter(F.col("doc_id").isNotNull())
    return rows.withColumn("text", F.make_valid_utf8(F.coalesce("text", F.lit(""))))


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1, dropping any with both."""
    valid = select_and_cast(labels, doc_id="long", **{column: "int"}).filter(
        F.col(column).isin(0, 1)
    )
    min_max = valid.groupBy("doc_id").agg(
        F.min(column).alias("label"), F.max(column).alias("top")
    )
    return min_max.filter(F.col("label") == F.col("top")).drop("top")


def draw_sample(
    rows: DataFrame, key: str, size: int, n_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` of the ``n_rows`` rows, taking the lowest ``key`` hashes in order.

    Rows whose hash is too high to have a realistic chance are filtered out first. Otherwise every
    task would send ``size`` rows to the task that applies the final limit.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    cutoff = (size**0.5 + 4) ** 2 / max(n_rows, 1)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= cutoff)
        .orderBy(key_hash, *rows.columns)
        .limit(size)
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test membership in ``fold`` of a deterministic split on the ``doc_id`` string's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
