"""Compare sketch estimates with exact results computed in pandas."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.functions.calendar import hours, timestamp_ntz_literal
from gridcast.operators import sketches
from gridcast.plans import accuracy, metering, weather
from gridcast.schemas import WEATHER_COLUMNS
from tests.support import at, collect_sorted_tuples


def assert_near_rank(values, estimate, quantile, tolerance):
    """Assert that the estimate occurs in the values and is within the rank error tolerance."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    max_rank_error = tolerance * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - max_rank_error <= quantile * len(values) <= max_rank + max_rank_error
    )


def check_reading_quantiles(estimates, readings_pdf):
    valid_pdf = readings_pdf.dropna()
    groups = valid_pdf.groupby(["id_pp", valid_pdf.dt.dt.hour]).val
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group((row.id_pp, row.hour)).to_numpy()
        assert (row.n_rows, row.max_val) == (len(values), values.max())
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_near_rank(values, estimate, quantile, 0.001)


def check_deciles(estimates, pdf, value_cols):
    pdf = pdf.assign(month=pdf.datetime_msc.dt.to_period("M").dt.start_time.dt.date)
    groups = (
        pdf.melt("month", list(value_cols))
        .dropna()
        .groupby(["variable", "month"])
        .value
    )
    assert len(estimates) == 9 * groups.ngroups
    for row in estimates:
        values = groups.get_group((row.series, row.month_start)).to_numpy()
        assert row.n_values == len(values)
        assert_near_rank(values, row.value, row.decile / 10, 0.005)


def check_coverage(estimates, readings_pdf, lookback_days):
    pdf = readings_pdf.dropna().assign(
        day=lambda r: r.dt.dt.date, hour=lambda r: r.dt.dt.hour
    )
    assert sorted(row.read_date for row in estimates) == sorted(pdf.day.unique())
    for row in estimates:
        daily = pdf[pdf.day == row.read_date]
        window = pdf[
            pdf.day.between(row.read_date - timedelta(lookback_days), row.read_date)
        ]
        exact = (
            daily.id_pp.nunique(),
            daily.groupby(["id_pp", "hour"]).ngroups,
            window.id_pp.nunique(),
        )
        assert row.n_rows == len(daily)
        assert row[2:] == pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def many_readings(spark):
    """Generate enough rows per group to force sketch compaction."""
    return spark.range(400_000).select(
        (F.col("id") % 100_003).alias("id_pp"),
        (timestamp_ntz_literal(at("2024-03-30")) + hours(F.col("id") % 8 * 12)).alias(
            "dt"
        ),
        F.exp(F.randn(3) * 3).alias("val"),
    )


def test_reading_quantiles(spark, odd_tables, many_readings):
    estimates = metering.approx_reading_quantiles(spark, odd_tables).collect()
    check_reading_quantiles(
        estimates, pd.read_parquet(f"{odd_tables}/readings.parquet")
    )
    skewed_df = many_readings.withColumn("id_pp", F.lit(1))
    check_reading_quantiles(
        sketches.reading_quantiles(skewed_df).collect(), skewed_df.toPandas()
    )


def test_weather_deciles(spark, odd_tables, many_readings):
    estimates = weather.approx_weather_quantiles(spark, odd_tables).collect()
    check_deciles(
        estimates, pd.read_parquet(f"{odd_tables}/weather.parquet"), WEATHER_COLUMNS
    )
    df = many_readings.withColumnRenamed("dt", "datetime_msc")
    check_deciles(
        sketches.weather_deciles(df, ["val"]).collect(), df.toPandas(), ["val"]
    )


def test_error_quantiles(spark, odd_tables):
    errors_pdf = accuracy.forecast_errors(spark, odd_tables).toPandas()
    groups = errors_pdf.groupby(["id_foreca", errors_pdf.dt.dt.hour]).error
    estimates = accuracy.approx_error_quantiles(spark, odd_tables).collect()
    assert len(estimates) == groups.ngroups > 0
    for row in estimates:
        values = np.array(groups.get_group((row.id_foreca, row.hour)))
        assert row.n_rows == len(values)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_rank(values, estimate, quantile, 0.005)


def test_meter_coverage(spark, odd_tables, many_readings):
    estimates = metering.approx_meter_coverage(spark, odd_tables).collect()
    check_coverage(estimates, pd.read_parquet(f"{odd_tables}/readings.parquet"), 80)
    check_coverage(
        sketches.meter_coverage(many_readings, 1).collect(), many_readings.toPandas(), 1
    )


def test_coverage_is_invariant_to_duplicates_order_and_partitioning(many_readings):
    base_df = many_readings.limit(20_000).coalesce(1)
    duplicated_df = base_df.union(base_df).orderBy(F.rand(1)).repartition(3)
    expected_df, actual_df = (
        sketches.meter_coverage(df, 1).drop("n_rows") for df in (base_df, duplicated_df)
    )
    assert collect_sorted_tuples(expected_df) == collect_sorted_tuples(actual_df)
