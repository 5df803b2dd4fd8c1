import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.operators.correlation import pairwise_correlation


def test_pairwise_correlation_matches_pandas_across_partitions_and_batches(spark):
    row_id = F.col("id")
    df = spark.range(0, 70_000, 1, 3).select(
        (row_id + F.randn(1) * 9000).alias("drifting"),
        (1e9 + F.rand(2) + row_id / 70_000).alias("offset"),
        F.when(row_id > 35_000, F.sin(row_id / 9000)).alias("late"),
        F.when(row_id > 35_000, 0.1).otherwise(F.rand(3)).alias("flat_when_late"),
        F.when(row_id == 5, 1.0).alias("single"),
        F.lit(None).cast("double").alias("absent"),
    )
    pdf = df.toPandas()
    corr_matrix = (pdf - pdf.min()).corr()
    pairs = pairwise_correlation(df, df.columns).collect()

    assert len(pairs) == 15
    for a, b, n_rows, correlation in pairs:
        assert n_rows == len(pdf[[a, b]].dropna())
        expected = None if pd.isna(corr_matrix[a][b]) else corr_matrix[a][b]
        assert correlation == pytest.approx(expected, abs=1e-6), (a, b)
