import duckdb
import pytest

from gridcast.llm import queries, queries_sql
from tests.support import assert_same_table

EXPECTED_SQL = {
    queries.deduplicated_passages: queries_sql.PASSAGES_REMOVED,
    queries.similar_documents: queries_sql.SIMILARITY_COMPONENTS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, sample_tables, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
        )
        expected = conn.sql(EXPECTED_SQL[query]).to_arrow_table()
    assert_same_table(query(spark, sample_tables).toArrow(), expected)
