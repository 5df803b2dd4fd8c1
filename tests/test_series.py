import random
from itertools import groupby

import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.operators.ordering import dedup_keep_last, sort_with_row_numbers
from gridcast.operators.series import Series, as_of_join
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "key string, t int, v double"
VALUES = st.one_of(st.none(), st.none(), st.integers(-5, 5).map(float))
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b", None]), st.integers(0, 25), VALUES)
)
BLOCK_ROWS = st.sampled_from([1, 3, 1000])


def group_by_series(rows):
    """Yield (key, {time: value}) per series, keeping the maximum value for duplicate times."""
    for key in {row[0] for row in rows}:
        series_rows = sorted(
            (row[1:] for row in rows if row[0] == key), key=lambda row: row[0]
        )
        yield key, {
            t: max((v for _, v in group if v is not None), default=None)
            for t, group in groupby(series_rows, key=lambda row: row[0])
        }


def split(spark, rows, block_rows):
    return Series.split(
        create_df(spark, rows, SCHEMA), ["key"], "t", min_block_rows=block_rows
    )


def collect_as_map(df, value_col):
    return {
        (key, t): value
        for key, t, value in collect_sorted_tuples(df, "key", "t", value_col)
    }


@settings(max_examples=10)
@given(ROWS, BLOCK_ROWS)
@example([("a", t * t, {3: 1.0, 20: 35.0}.get(t)) for t in range(25)], 2)
def test_interpolation_matches_pandas_for_any_block_size(spark, rows, block_rows):
    expected = {
        (key, t): None if pd.isna(v) else v
        for key, values in group_by_series(rows)
        for t, v in pd.Series(values, dtype=float).interpolate().items()
    }
    filled = (
        split(spark, rows, block_rows)
        .keep_greatest("v")
        .interpolate_linear("v", "filled")
    )
    assert filled.columns == ["key", "t", "v", "filled"]
    assert collect_as_map(filled, "filled") == pytest.approx(expected)


@settings(max_examples=10)
@given(ROWS, BLOCK_ROWS)
@example([("a", t, {3: 1.0, 20: 35.0}.get(t)) for t in range(25)], 2)
def test_previous_value_propagates_across_blocks(spark, rows, block_rows):
    expected = {}
    for key, values in group_by_series(rows):
        last_non_null = None
        for t, v in values.items():
            expected[key, t] = last_non_null
            last_non_null = last_non_null if v is None else v
    aggregated = split(spark, rows, block_rows).collapse(F.max("v").alias("v"))
    result = aggregated.with_previous("v", into="previous")
    assert collect_as_map(result, "previous") == expected


def test_skewed_series_splits_evenly_with_clustered_timestamps(spark):
    row_id = F.col("id")
    key = F.when(row_id < 100_000, -1).otherwise(row_id % 997)
    df = spark.range(300_000).select(key.alias("key"), row_id.alias("t"))
    blocks = Series.split(df, ["key"], "t", min_block_rows=2000).rows.groupBy(
        "key", "_block"
    )
    sizes = blocks.count()
    assert sizes.agg(F.max("count")).first()[0] < 3 * 2000
    assert sizes.where("key >= 0").count() == 997


def test_interpolation_is_correct_across_thousands_of_blocks(spark):
    row_id = F.col("id")
    value = F.when(row_id % 5000 == 0, row_id * 2.0)
    df = spark.range(40_001).select(
        F.lit(1).alias("key"), row_id.alias("t"), value.alias("v")
    )
    filled = Series.split(df, ["key"], "t", min_block_rows=1).interpolate_linear(
        "v", "filled"
    )
    assert (
        filled.where(F.abs(F.col("filled") - 2 * F.col("t")) < 1e-6).count() == 40_001
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("block_rows", [4, 1000])
def test_as_of_join_matches_nested_loop_join(spark, inclusive, block_rows):
    rng = random.Random(1)
    left = [(rng.choice("abc"), rng.randrange(30), rng.choice("xy")) for _ in range(90)]
    right = [
        (rng.choice("ab"), rng.randrange(5, 30), rng.choice([None, 1.0, 2.0]))
        for _ in range(40)
    ]

    def find_latest_match(key, as_of):
        candidates = [(t, v) for k, t, v in right if k == key and t < as_of + inclusive]
        return max(
            candidates, key=lambda row: (row[0], row[1] or 0), default=(None, None)
        )

    dfs = create_df(spark, left, "key string, asked int, who string"), create_df(
        spark, right, SCHEMA
    )
    joined = collect_sorted_tuples(
        as_of_join(*dfs, ["key"], "asked", "t", inclusive, block_rows)
    )
    assert joined == [(*row, *find_latest_match(*row[:2])) for row in sorted(set(left))]


@settings(max_examples=5)
@given(ROWS, st.integers(1, 5))
def test_dedup_keep_last_is_idempotent_and_independent_of_partitioning(
    spark, rows, partitions
):
    deduped = dedup_keep_last(
        create_df(spark, rows, SCHEMA).repartition(partitions), ["key"], ["t", "v"]
    )
    expected = {
        (key, *list(values.items())[-1]) for key, values in group_by_series(rows)
    }
    assert set(collect_sorted_tuples(deduped)) == expected
    assert collect_sorted_tuples(
        dedup_keep_last(deduped.union(deduped), ["key"], ["t", "v"])
    ) == collect_sorted_tuples(deduped)


def test_sorted_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = sort_with_row_numbers(session.range(5000, 0, -1), ["id"])
    assert numbered.rdd.getNumPartitions() > 1
    assert numbered.where("row_no = id").count() == 5000
