"""Array literal expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType


def array_literal(values: Iterable[int | str], element_type: DataType) -> Column:
    """Build a typed array literal, avoiding the per-element expressions that ``lit`` creates."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>").cast(
        ArrayType(element_type)
    )


def name_at(index_col: str, names: Iterable[str]) -> Column:
    """Look up a name by zero-based index. Grouping by index is cheaper than grouping by name."""
    return F.get(array_literal(names, StringType()), index_col)
