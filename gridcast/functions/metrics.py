"""Regression metrics. All aggregates support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Set values with a magnitude below ``tolerance`` to zero to remove floating-point error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Return the MAE, capped at the RMSE, which rounding can exceed when all errors are equal."""
    return F.least(F.avg(F.abs(error)), rmse(error))


def r_squared(error: Column, label: Column) -> Column:
    """Return the coefficient of determination, or null if the label is constant."""
    return F.when(
        has_multiple_values(label),
        1 - F.try_divide(F.avg(error * error), F.var_pop(label)),
    )
