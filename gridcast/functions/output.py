"""Rounding and clipping of metered and predicted hourly output, in kWh."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_STEP = 100
NOISE_FLOOR = 50


def round_actual(energy: Column, step: int = ROUNDING_STEP) -> Column:
    """Round half to even to a multiple of ``step``. Adding zero normalizes -0.0 to 0.0."""
    return F.rint(energy / step) * step + 0.0


def scale_value(value: Column, factor: float) -> Column:
    return value * float(factor)


def zero_below(value: Column, threshold: float = NOISE_FLOOR) -> Column:
    """Replace values below ``threshold`` with zero, preserving nulls."""
    return F.when(value < threshold, 0.0).otherwise(value)


def clip_negative(value: Column) -> Column:
    return zero_below(value, 0)


def combine_envelopes(recent: Column, seasonal: Column) -> Column:
    """Return the output ceiling: the larger of the recent and seasonal maxima, ignoring nulls."""
    return F.greatest(recent, seasonal)


def mask_suspect_zeros(value: Column, ceiling: Column) -> Column:
    """Replace zero predictions with null for hours in which the unit has historical output."""
    return F.when((value == 0) & (ceiling > 0), None).otherwise(value)


def cap_forecast(value: Column, ceiling: Column, capacity: Column) -> Column:
    """Cap a prediction at the output ceiling and the installed capacity, ignoring nulls."""
    return F.least(value, ceiling, capacity)
