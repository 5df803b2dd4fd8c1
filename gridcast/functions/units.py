"""Expressions to extract unit codes from meter names, filter them, and encode them as integers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The unit families to forecast, each mapped to the digit that encodes it as a model feature.
FAMILY_DIGITS = {"GVIE": "1", "GKZ": "2", "GROZ": "3"}

# LIKE pattern for the names of points that meter a unit's output: "Generation ... {GVIE...".
GENERATION_POINT_PATTERN = "Генерация%{GVIE%"

UNIT_CODE_LENGTH = 8


def is_generation_point(name: Column) -> Column:
    """Check whether a metering point measures output. A null name yields false, not null."""
    return name.isNotNull() & name.like(GENERATION_POINT_PATTERN)


def extract_unit_code(name: Column) -> Column:
    """Extract the unit code from the end of a point name: ``... {GVIE0011}`` yields ``GVIE0011``.

    The code is extracted by position after trimming trailing spaces, and is not validated.
    """
    return F.substring(F.rtrim(name), -(UNIT_CODE_LENGTH + 1), UNIT_CODE_LENGTH)


def in_unit_families(code: Column, families: Iterable[str] = FAMILY_DIGITS) -> Column:
    """Check whether a unit code contains any of the family names (case-sensitive)."""
    return reduce(or_, (code.contains(family) for family in families), F.lit(False))


def encode_unit(code: Column, digits: Mapping[str, str] = FAMILY_DIGITS) -> Column:
    """Encode a unit code as an integer (``GVIE0011`` as 10011), or null if non-digits remain."""
    for family, digit in digits.items():
        code = F.replace(code, F.lit(family), F.lit(digit))
    return F.when(code.rlike(r"\A[0-9]{1,9}\z"), code.try_cast("int"))
