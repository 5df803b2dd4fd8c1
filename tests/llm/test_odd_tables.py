"""Test every query and pipeline stage against empty tables and edge-case rows and columns."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.concurrency import map_concurrently
from gridcast.llm import queries
from gridcast.llm.corpus import DOCUMENT_COLUMNS, read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    document_rows,
    write_corpus,
)
from tests.support import assert_same_table

SINGLE_ROW_PER_DOC_QUERIES = [
    queries.similar_documents,
    queries.deduplicated_passages,
    queries.document_languages,
    queries.language_model_scores,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.quality_verdicts,
]
MULTI_ROW_PER_DOC_QUERIES = {
    queries.packed_sequences: ("piece", 0),
    queries.best_segmentations: ("rank", 1),
}
QUERIES = [
    *SINGLE_ROW_PER_DOC_QUERIES,
    *MULTI_ROW_PER_DOC_QUERIES,
    queries.nearest_neighbours,
]
CONFLICTING_COLUMN_NAMES = (
    "score label shard kept held_out n n_words rank content spans first length".split()
)


def name_of(function):
    return function.__name__


@pytest.fixture(scope="module")
def odd_rows():
    generator = TextGenerator()
    rows = document_rows(
        [*EDGE_CASE_TEXTS, *(generator.prose(n) for n in (30, 60, 60, 30_000))]
    )
    rows_with_nulls = [
        (None, "no id", "north", "site", 5),
        (-1, rows[-3][1], None, None, None),
    ]
    return [*rows, rows[-2], rows[0], *rows_with_nulls]


@pytest.fixture(scope="module")
def odd_folder(spark, odd_rows, tmp_path_factory):
    labels = [
        (0, 0, 0),
        (11, 1, 1),
        (11, 1, 1),
        (12, None, None),
        (None, 1, 1),
        (99, 1, 0),
    ]
    vectors = [
        (0, [1, 2]),
        (0, [1, 2]),
        (20, None),
        (None, [1, 1]),
        (3, [2, None]),
        (4, [0, 1]),
    ]
    folder = tmp_path_factory.mktemp("odd-corpus")
    write_corpus(folder, documents=odd_rows, labels=labels, embeddings=vectors)
    for path in folder.iterdir():
        table = pq.read_table(path)
        extra_columns = {
            name: ["clash"] * len(table) for name in CONFLICTING_COLUMN_NAMES
        }
        pq.write_table(
            pa.table(dict(zip(table.column_names, table.columns)) | extra_columns), path
        )
    return str(folder)


def run_all_queries(spark, folder):
    tables = map_concurrently(
        spark, lambda query: query(spark, folder).toArrow(), QUERIES
    )
    return dict(zip(QUERIES, tables, strict=True))


@pytest.fixture(scope="module")
def odd_results(spark, odd_folder, tokenizer_folder):
    return run_all_queries(spark, odd_folder)


@pytest.mark.parametrize(
    "query", [*SINGLE_ROW_PER_DOC_QUERIES, *MULTI_ROW_PER_DOC_QUERIES], ids=name_of
)
def test_returns_result_for_every_row_with_non_null_id(odd_results, odd_rows, query):
    result = odd_results[query].to_pandas()
    if query in MULTI_ROW_PER_DOC_QUERIES:
        column, first_value = MULTI_ROW_PER_DOC_QUERIES[query]
        result = result[result[column] == first_value]
    assert Counter(result.doc_id) == Counter(
        row[0] for row in odd_rows if row[0] is not None
    )
    assert result.notna().all(axis=None)


def test_empty_tables_return_empty_results_with_same_schema(
    spark, odd_results, tmp_path
):
    for query, result in run_all_queries(spark, write_corpus(tmp_path)).items():
        expected_schema = odd_results[query].schema
        assert (result.schema.names, result.schema.types) == (
            expected_schema.names,
            expected_schema.types,
        )
        assert len(result) == 0


def test_task_retries_do_not_change_results(
    spark, odd_folder, odd_results, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    def read_with_transient_failure(*args):
        df = read_table(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    monkeypatch.setattr(queries, "read_table", read_with_transient_failure)
    for query, result in run_all_queries(spark, odd_folder).items():
        assert_same_table(result, odd_results[query])


@pytest.mark.parametrize("n_rows", [0, 100])
def test_every_stage_handles_edge_case_input(
    spark, odd_folder, tokenizer_folder, n_rows
):
    docs_df = read_table(spark, odd_folder, "documents").limit(n_rows)
    docs_df = docs_df.select(
        "*", F.lit(7).alias("text"), F.lit("clash").alias("DOC_ID")
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    results = map_concurrently(
        spark, lambda stage: stage(spark, docs_df, odd_folder).toArrow(), stages
    )
    assert [result.column_names for result in results[:-1]] == [
        list(DOCUMENT_COLUMNS)
    ] * 4
    rule_filter_ids, _, doc_dedup_ids, passage_dedup_ids, packed_ids = (
        sorted(r["doc_id"].to_pylist()) for r in results
    )
    if n_rows:
        assert rule_filter_ids == [-1, 10, 11, 12, 12, 13]
        assert doc_dedup_ids == [doc_id for doc_id in range(-1, 14) if doc_id != 11]
        assert passage_dedup_ids == sorted([*doc_dedup_ids, 0, 12])
        assert set(packed_ids) == set(range(-1, 14))
    else:
        assert not any(map(len, results))
