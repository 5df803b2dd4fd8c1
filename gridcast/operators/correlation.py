"""Pairwise-complete correlation: each column pair uses the rows where both are non-null.

MLlib's correlation matrix cannot skip nulls, and a thousand ``corr`` aggregates make a slow plan.
Instead, each task reduces its partition to one set of moments per pair with a few matrix products,
and Spark merges these partial moments by pair (Chan, Golub and LeVeque, "Updating Formulae and a
Pairwise Algorithm for Computing Sample Variances").
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.arrays import name_at

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "m_aa",
    "m_bb",
    "m_ab",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)
_MOMENTS_SCHEMA = ", ".join(
    ["a int", "b int", *(f"{name} double" for name in _MOMENTS)]
)

Batches = Iterator[pa.RecordBatch]


def _make_moments_mapper(n_cols: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def compute_partition_moments(batches: Batches) -> Batches:
        # Entry [i, j] of each matrix describes column i over the rows where j is also non-null.
        n, sums, squares, products = np.zeros((4, n_cols, n_cols))
        mins = np.full((n_cols, n_cols), np.inf)
        maxs = np.full((n_cols, n_cols), -np.inf)
        # Centre each column on one of its values to avoid losing precision to a large offset.
        centre = np.full(n_cols, np.nan)
        for batch in filter(len, batches):
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch]
            )
            is_valid = ~np.isnan(values)
            first_valid = values[is_valid.argmax(axis=0), np.arange(n_cols)]
            centre = np.where(np.isnan(centre), first_valid, centre)
            weight = is_valid.astype(float)
            centred = np.where(is_valid, values - centre, 0.0)
            n += weight.T @ weight
            sums += centred.T @ weight
            squares += (centred * centred).T @ weight
            products += centred.T @ centred

            is_complete = is_valid.all(axis=1)
            complete_rows = values[is_complete]
            incomplete_rows = values[~is_complete]
            for extrema, ufunc, identity in (
                (mins, np.fmin, np.inf),
                (maxs, np.fmax, -np.inf),
            ):
                complete_extrema = ufunc.reduce(complete_rows, initial=identity)
                for j, row_mask in enumerate(is_valid[~is_complete].T):
                    incomplete_extrema = ufunc.reduce(
                        incomplete_rows[row_mask], initial=identity
                    )
                    extrema[:, j] = ufunc.reduce(
                        [extrema[:, j], complete_extrema, incomplete_extrema]
                    )

        a, b = np.nonzero(np.triu(n, k=1))
        shift = sums / np.maximum(n, 1)
        means = centre[:, None] + shift
        m2 = squares - sums * shift
        moments = [n, means, means.T, m2, m2.T, products - sums * shift.T]
        columns = [matrix[a, b] for matrix in (*moments, mins, mins.T, maxs, maxs.T)]
        yield pa.record_batch(
            [np.int32(a), np.int32(b), *columns], ["a", "b", *_MOMENTS]
        )

    return compute_partition_moments


def _deviation_from_global_mean(side: str) -> Column:
    """Return the partition mean minus the global mean for one side of a pair."""
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean = F.col(f"mean_{side}")
    return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)


def _co_moment(x: str, y: str) -> Column:
    """Return the co-moment of two sides of a pair, summing within- and between-partition terms."""
    return F.sum(
        F.col(f"m_{x}{y}") + F.col("n") * F.col(f"off_{x}") * F.col(f"off_{y}")
    )


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r per column pair; null if either is constant over their shared rows."""
    numeric_df = df.selectExpr(
        *(f"CAST(`{name}` AS DOUBLE) AS `{name}`" for name in columns)
    )
    moments_df = numeric_df.mapInArrow(
        _make_moments_mapper(len(columns)), _MOMENTS_SCHEMA
    )

    # Enumerate all pairs so that those with no shared rows still appear in the result.
    last_index = len(columns) - 1
    left_indices_df = df.sparkSession.range(0, last_index, 1, 1).select(
        F.col("id").cast("int").alias("a")
    )
    pairs_df = left_indices_df.withColumn(
        "b", F.explode(F.sequence(F.col("a") + 1, F.lit(last_index)))
    )

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    denominator = F.sqrt(_co_moment("a", "a") * _co_moment("b", "b"))
    coefficient = F.try_divide(_co_moment("a", "b"), denominator)
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return (
        moments_df.unionByName(pairs_df, allowMissingColumns=True)
        .withColumns(
            {f"off_{side}": _deviation_from_global_mean(side) for side in "ab"}
        )
        .groupBy("a", "b")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
            F.when(both_vary, clamped).alias("correlation"),
        )
        .select(
            name_at("a", columns).alias("series_a"),
            name_at("b", columns).alias("series_b"),
            "n_rows",
            "correlation",
        )
    )
