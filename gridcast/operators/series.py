"""Skew-tolerant, order-dependent operations on keyed series.

A window partitioned by key processes a whole series in one task. ``Series.split`` samples the rows
to find oversized series and splits them into blocks of roughly equal size. Windows then run per
block, and values needed from neighbouring blocks are broadcast as one summary row per block.
Sampling only determines the block boundaries: results are exact wherever they fall.

Normally all steps share one shuffle and one sort. However, a boundary cannot split a *hot key*: a
single sort value shared by many rows of a series (see ``Series.piles``). If the sample reveals
one, its duplicates are reduced before the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import accumulate, chain, pairwise
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridcast.functions.arrays import array_literal
from gridcast.operators.ordering import dedup_keep_last, repartition_by_row_count
from gridcast.schemas import INT, LONG, STRING

MIN_BLOCK_ROWS = 25_000

# Block size scales with the table to cap the number of boundaries at about this value. That bounds
# the boundaries and block summaries sent to every executor, regardless of data volume.
MAX_CUTS = 50_000

_SAMPLES_PER_BLOCK = 16
_MAX_LISTED_KEYS = 100
_BLOCK = "_block"
_IS_SPLIT = "_is_split"


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    """Return the nearest preceding non-null value."""
    return F.expr(f"lag(`{column}`) IGNORE NULLS").over(window)


def _next_non_null(column: str, window: WindowSpec) -> Column:
    """Return the next non-null value. Runs in linear time, unlike an unbounded following frame."""
    return F.expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def _shift_position(point_col: str, offset: Column) -> Column:
    """Shift the ``position`` field of an interpolation point by ``offset`` rows."""
    return F.col(point_col).withField("position", F.col(point_col)["position"] + offset)


def _find_oversized_series(
    df: DataFrame, keys: Sequence[str], order: str, block_rows: int
) -> pa.Table:
    """Return the keys of series larger than one block, with their block ``_starts`` as strings.

    The sample has a fixed number of rows per block, so ``MAX_CUTS`` bounds both it and the result.
    """
    step = min(_SAMPLES_PER_BLOCK, block_rows)
    sample = df.select(*keys, order).sample(fraction=step / block_rows, seed=0)
    block_starts = F.filter("_sample", lambda _, index: index % step == 0)
    return (
        sample.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(order)).alias("_sample"))
        .filter(F.size("_sample") > step)
        .select(*keys, block_starts.cast("array<string>").alias("_starts"))
        .toArrow()
    )


def _assign_blocks(
    df: DataFrame, order: str, keys: pa.Table, boundaries: list[list[str]]
) -> DataFrame:
    """Assign block IDs to rows of the given series by binary search over their block boundaries.

    The boundaries of all series are flattened into one array literal to avoid storing them per row.
    """
    flat_boundaries = array_literal(
        chain.from_iterable(boundaries), df.schema[order].dataType
    )
    offsets = pa.array(accumulate(map(len, boundaries), initial=0), pa.int32())
    ranges = keys.append_column("_from", offsets[:-1]).append_column("_to", offsets[1:])
    strides = [
        1 << bit for bit in reversed(range(max(map(len, boundaries)).bit_length()))
    ]

    def advance_search(block: Column, stride: Column) -> Column:
        probe = F.least(block + stride, F.col("_to"))
        return F.when(
            F.element_at(flat_boundaries, probe) <= F.col(order), probe
        ).otherwise(block)

    is_split = F.col("_from").isNotNull()
    block = F.aggregate(array_literal(strides, INT), "_from", advance_search)
    return (
        df.join(
            F.broadcast(df.sparkSession.createDataFrame(ranges)),
            keys.column_names,
            "left",
        )
        .withColumns(
            {_IS_SPLIT: is_split, _BLOCK: F.when(is_split, block).otherwise(0)}
        )
        .drop("_from", "_to")
    )


def _build_key_filter(df: DataFrame, keys: pa.Table) -> Column:
    """Build a pushdown predicate that keeps the given series; always true if there are too many."""
    filter_cols = (
        name for name in keys.column_names if df.schema[name].dataType in (LONG, STRING)
    )
    filters = (F.col(name).isin(keys[name].to_pylist()) for name in filter_cols)
    return reduce(and_, filters if len(keys) <= _MAX_LISTED_KEYS else (), F.lit(True))


@dataclass(frozen=True)
class Series:
    """A DataFrame with one series per ``keys``, sorted by ``order`` and then by ``ties``.

    ``order`` must not be null. Use the constructor directly only if every series is known to be
    short; otherwise use ``split``.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: str
    ties: Sequence[str] = ()
    has_blocks: bool = False
    piles: Sequence[str] = ()
    may_be_split: Column | None = field(default=None, compare=False)
    n_rows: int | None = None

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        ties: Sequence[str] = (),
        min_block_rows: int = MIN_BLOCK_ROWS,
    ) -> "Series":
        """Split oversized series into blocks. Triggers a scan of the key and order columns."""
        n_rows = df.count()
        block_rows = max(min_block_rows, n_rows // MAX_CUTS + 1)
        if n_rows <= block_rows or not (
            oversized := _find_oversized_series(df, keys, order, block_rows)
        ):
            return cls(df, keys, order, ties, n_rows=n_rows)
        block_starts = oversized["_starts"].to_pylist()
        hot_keys = sorted(
            {a for starts in block_starts for a, b in pairwise(starts) if a == b}
        )
        blocks = _assign_blocks(
            df, order, oversized.select(keys), [starts[1:] for starts in block_starts]
        )
        key_filter = _build_key_filter(df, oversized.select(keys))
        return cls(blocks, keys, order, ties, True, hot_keys, key_filter, n_rows)

    @property
    def has_piles(self) -> bool:
        return bool(self.piles)

    def collapse(self, *aggregates: Column) -> "Series":
        """Aggregate each series to one row per sort key.

        Only hot keys are aggregated map-side. Other sort keys have about one row each, so partial
        aggregation would hold all of a scan task's rows in memory for no benefit.
        """

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(*self._block_keys, *self._place).agg(*aggregates)

        if not self.has_piles:
            return replace(self, rows=aggregate(self._by_block(self.rows)))
        hot_rows, other_rows = self._set_piles_apart()
        aggregated = aggregate(hot_rows).unionByName(
            aggregate(self._by_block(other_rows))
        )
        return replace(self, rows=self._by_block(aggregated))

    def keep_greatest(self, *rank_cols: str) -> "Series":
        """Deduplicate each series by sort key, keeping the highest ``rank_cols`` (nulls lowest)."""
        df = self.rows
        if self.has_piles:
            hot_rows, other_rows = self._set_piles_apart()
            dedup_keys = [*self._block_keys, *self._place]
            df = dedup_keep_last(hot_rows, dedup_keys, rank_cols).unionByName(
                other_rows
            )
        window = Window.partitionBy(*self._block_keys).orderBy(*self._place, *rank_cols)
        same_as_next = (
            F.lead(name).over(window).eqNullSafe(F.col(name)) for name in self._place
        )
        flagged = self._by_block(df).withColumn(
            "_is_beaten", reduce(and_, same_as_next)
        )
        return replace(
            self, rows=flagged.filter(~F.col("_is_beaten")).drop("_is_beaten")
        )

    def transform(self, add_columns: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation, which must preserve all input columns."""
        return replace(self, rows=add_columns(self.rows))

    def carry_forward(self, value_col: str, into: str) -> "Series":
        """Add the nearest preceding non-null ``value_col`` in the series, or null if none."""
        df = self.rows.withColumn(
            into, _previous_non_null(value_col, self._within_block)
        )
        if not self.has_blocks:
            return replace(self, rows=df)
        sort_key = F.struct(*self._place) if self.ties else F.col(self.order)
        last_non_null = F.max_by(
            value_col, F.when(F.col(value_col).isNotNull(), sort_key)
        )
        summaries = self._summarize(self.rows, last_non_null.alias("_last"))
        fill_values = summaries.select(
            *self._block_keys,
            _previous_non_null("_last", self._across_blocks).alias("_carried"),
        )
        return replace(
            self, rows=self._fill_from_neighbours(df, fill_values, {into: "_carried"})
        )

    def with_previous(self, value_col: str, into: str) -> DataFrame:
        """Apply ``carry_forward`` and return a DataFrame without the internal block columns."""
        return self.carry_forward(value_col, into).rows.drop(_IS_SPLIT, _BLOCK)

    def interpolate_linear(self, value_col: str, into: str) -> DataFrame:
        """Add a copy of ``value_col`` with nulls linearly interpolated by row position, not time.

        Trailing nulls are forward-filled. Leading nulls stay null.
        """
        position = F.col("_position")
        point = F.struct(position.alias("position"), F.col(value_col).alias("value"))
        indexed = self.rows.withColumn(
            "_position", F.row_number().over(self._within_block).cast("long")
        ).withColumn("_point", F.when(F.col(value_col).isNotNull(), point))
        df = indexed.withColumns(
            {
                "_before": _previous_non_null("_point", self._within_block),
                "_after": _next_non_null("_point", self._within_block),
            }
        )
        if self.has_blocks:
            fallback_cols = {"_before": "_before_block", "_after": "_after_block"}
            df = self._fill_from_neighbours(
                df, self._points_around_blocks(indexed), fallback_cols
            )

        before, after = F.col("_before"), F.col("_after")
        scaled_delta = (after["value"] - before["value"]) * (
            position - before["position"]
        )
        interpolated = before["value"] + scaled_delta / (
            after["position"] - before["position"]
        )
        filled = df.withColumn(
            into, F.coalesce(value_col, interpolated, before["value"])
        )
        return filled.drop(
            _IS_SPLIT, _BLOCK, "_position", "_point", "_before", "_after"
        )

    @property
    def _place(self) -> list[str]:
        return [self.order, *self.ties]

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, _IS_SPLIT, _BLOCK] if self.has_blocks else list(self.keys)

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_keys).orderBy(*self._place)

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK)

    def _by_block(self, df: DataFrame) -> DataFrame:
        if self.n_rows is None:
            return df.repartition(*self._block_keys)
        return repartition_by_row_count(df, self._block_keys, n_rows=self.n_rows)

    def _set_piles_apart(self) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those that may have a hot key and the rest."""
        hot_keys = array_literal(self.piles, self.rows.schema[self.order].dataType)
        is_hot = F.col(_IS_SPLIT) & F.array_contains(hot_keys, F.col(self.order))
        return self.rows.filter(is_hot), self.rows.filter(~is_hot.eqNullSafe(True))

    def _summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate split series to one row per block, dropping the rest right after the scan."""
        if self.may_be_split is not None:
            df = df.filter(self.may_be_split)
        return df.filter(F.col(_IS_SPLIT)).groupBy(*self._block_keys).agg(*aggregates)

    def _points_around_blocks(self, indexed: DataFrame) -> DataFrame:
        """Find the nearest non-null point on each side of a block, in block-relative positions."""
        summaries = self._summarize(
            indexed,
            F.count("*").alias("_size"),
            F.min("_point").alias("_first"),
            F.max("_point").alias("_last"),
        ).withColumn(
            "_offset", F.sum("_size").over(self._across_blocks) - F.col("_size")
        )
        offset = F.col("_offset")
        return (
            summaries.withColumns(
                {name: _shift_position(name, offset) for name in ("_first", "_last")}
            )
            .withColumns(
                {
                    "_before": _previous_non_null("_last", self._across_blocks),
                    "_after": _next_non_null("_first", self._across_blocks),
                }
            )
            .select(
                *self._block_keys,
                _shift_position("_before", -offset).alias("_before_block"),
                _shift_position("_after", -offset).alias("_after_block"),
            )
        )

    def _fill_from_neighbours(
        self, df: DataFrame, summaries: DataFrame, fallback_cols: dict[str, str]
    ) -> DataFrame:
        """Fill nulls left by the per-block windows from the broadcast block summaries."""
        joined = df.join(F.broadcast(summaries), self._block_keys, "left")
        filled = joined.withColumns(
            {
                name: F.coalesce(name, fallback)
                for name, fallback in fallback_cols.items()
            }
        )
        return filled.drop(*fallback_cols.values())


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    inclusive: bool = True,
    min_block_rows: int = MIN_BLOCK_ROWS,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each distinct left row to the latest right row with the same key as of its timestamp.

    Among right rows with equal timestamps the greatest is chosen, comparing the ``tie_break``
    columns (which are not returned) and then the others. Unmatched left rows get nulls. Both sides
    are unioned into one timeline per key, which avoids join fan-out and costs a single sort.
    """
    left_columns = [name for name in left.columns if name not in (*keys, left_on)]
    right_columns = [
        name for name in right.columns if name not in (*keys, right_on, *tie_break)
    ]
    left_side = 1 if inclusive else -1
    left_rows = left.select(
        *keys,
        F.col(left_on).alias("_at"),
        F.lit(left_side).alias("_side"),
        *left_columns,
    )
    right_rows = right.select(
        *keys,
        F.col(right_on).alias("_at"),
        F.lit(0).alias("_side"),
        *tie_break,
        F.struct(right_on, *right_columns).alias("_offer"),
    )
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    matched = (
        Series.split(timeline, keys, "_at", ["_side", *left_columns], min_block_rows)
        .keep_greatest(*tie_break, "_offer")
        .with_previous("_offer", into="_match")
        .filter(F.col("_side") == left_side)
    )
    return matched.withColumnRenamed("_at", left_on).select(*left.columns, "_match.*")
