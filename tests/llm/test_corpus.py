import pytest
from pyspark.sql import functions as F

from gridcast.llm.corpus import draw_sample


@pytest.mark.parametrize(("size", "n_rows"), [(5, 0), (5, 3), (1, 5000), (200, 5000)])
def test_sample_matches_first_rows_sorted_by_hash(spark, size, n_rows):
    df = spark.range(n_rows)
    sorted_rows = df.orderBy(F.xxhash64("id", F.lit(7))).collect()
    assert (
        draw_sample(df.repartition(5), "id", size, n_rows, 7).collect()
        == sorted_rows[:size]
    )
