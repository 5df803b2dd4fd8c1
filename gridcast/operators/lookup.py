"""Lookup tables that are broadcast only if their measured size is within a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.sources.scratch import checkpoint_and_measure

MAX_BROADCAST_BYTES = 64 * 2**20


class Lookup:
    """A dimension table of channels, sites or units, materialized once for reuse across joins.

    Spark cannot estimate the size of a join or an aggregate, and by the time it has runtime
    statistics it has already shuffled the large side. These tables grow with the fleet, so they
    cannot be broadcast unconditionally either. They are therefore checkpointed and measured first:
    ``rows`` carries a broadcast hint if its JSON size is at most ``max_bytes``. Otherwise it falls
    back to a shuffle join, where adaptive query execution can split the other side's skewed keys.
    """

    def __init__(self, rows: DataFrame, max_bytes: int | None = None):
        threshold = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
        row_bytes = F.octet_length(F.to_json(F.struct(*rows.columns)))
        checkpointed_df, metrics = checkpoint_and_measure(
            rows, n_bytes=F.sum(row_bytes)
        )
        self.is_broadcast = (metrics["n_bytes"] or 0) <= threshold
        self.rows = (
            F.broadcast(checkpointed_df) if self.is_broadcast else checkpointed_df
        )
