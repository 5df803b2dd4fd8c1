"""Aggregation of meter readings into hourly output per unit (*actuals*)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.arrays import array_literal
from gridcast.functions.calendar import hour_start, within
from gridcast.functions.output import round_actual
from gridcast.functions.units import extract_unit_code, is_generation_point
from gridcast.operators.lookup import Lookup
from gridcast.schemas import STRING

# The metering system's parameter ID for delivered energy.
ENERGY_PARAM = 153

MAX_INLINE_DENIED = 200

USED = "used"


def flag_denied_points(
    points: DataFrame, denied_units: DataFrame, max_inline: int = MAX_INLINE_DENIED
) -> DataFrame:
    """Add ``is_denied``, which is true if a point's name contains a denied unit code.

    A short deny list is inlined as an array literal. A longer one is joined against every substring
    of the name whose length matches that of a denied code.
    """
    name = F.col("pointname")
    codes = [row.gtp for row in denied_units.limit(max_inline + 1).collect()]
    if len(codes) <= max_inline:
        is_denied = F.exists(
            array_literal(codes, STRING), lambda code: name.contains(code)
        )
        return points.withColumn("is_denied", is_denied.eqNullSafe(True))

    code_lengths = denied_units.agg(F.collect_set(F.length("gtp"))).first()[0]
    substrings = (
        points.withColumn("length", F.explode(F.lit(code_lengths)))
        .filter(F.length(name) >= F.col("length"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length(name) - F.col("length") + 1)),
        )
        .select(
            "id_point", F.substring(name, F.col("start"), F.col("length")).alias("gtp")
        )
    )
    denied_ids = (
        substrings.join(denied_units, "gtp", "left_semi").select("id_point").distinct()
    )
    flagged = points.join(
        denied_ids.withColumn("is_denied", F.lit(True)), "id_point", "left"
    )
    return flagged.fillna({"is_denied": False})


def _parse_point_names(points: DataFrame, denied_units: DataFrame) -> DataFrame:
    """Extract flags and the unit code from point names, to keep the long strings out of joins."""
    name = F.col("pointname")
    return flag_denied_points(points, denied_units).select(
        "id_point",
        "is_denied",
        is_generation_point(name).alias("is_generation"),
        extract_unit_code(name).alias("gtp"),
    )


def classify_channels(
    points: DataFrame, point_params: DataFrame, denied_units: DataFrame
) -> DataFrame:
    """Label each channel as ``used``, along with its unit, or with the reason it is excluded."""
    verdict = (
        F.when(F.col("is_generation").isNull(), "unknown_point")
        .when(~F.col("is_generation"), "other_name")
        .when(F.col("is_denied"), "denied")
        .when(F.col("id_param") != ENERGY_PARAM, "other_param")
        .otherwise(USED)
    )
    return point_params.join(
        _parse_point_names(points, denied_units), "id_point", "left"
    ).select(
        "id_pp",
        "id_point",
        verdict.alias("verdict"),
        F.when(verdict == USED, F.col("gtp")).alias("gtp"),
    )


def merge_hourly_sums(partial_sums: DataFrame, key: str = "gtp") -> DataFrame:
    """Merge partial sums by key and hour, keeping the earliest reading timestamp."""
    return partial_sums.groupBy(key, "hour_start").agg(
        F.min("dt").alias("dt"),
        F.sum("energy").alias("energy"),
        F.sum("n_readings").alias("n_readings"),
    )


def round_hourly_sums(sums: DataFrame) -> DataFrame:
    """Convert final hourly sums to actuals, where ``fact`` is the energy rounded to hundreds."""
    fact = round_actual(F.col("energy")).alias("fact")
    return sums.select("gtp", "hour_start", "dt", fact, "n_readings")


class MeterChannels:
    """Maps generation meter channels to their units and aggregates their readings."""

    def __init__(
        self,
        points: DataFrame,
        point_params: DataFrame,
        denied_units: DataFrame,
        max_broadcast_bytes: int | None = None,
    ):
        energy_channels = point_params.filter(F.col("id_param") == ENERGY_PARAM)
        output_points = _parse_point_names(points, denied_units).filter(
            F.col("is_generation") & ~F.col("is_denied")
        )
        channels = energy_channels.join(output_points, "id_point").select(
            "id_pp", "gtp"
        )
        self.channels = Lookup(channels, max_broadcast_bytes)

    def hourly_sums(self, readings: DataFrame) -> DataFrame:
        """Sum unrounded ``energy`` per unit and calendar hour across all of the unit's channels.

        ``dt`` is the hour's earliest reading timestamp, so it is not on the hour when the first
        reading is missing. Readings are not deduplicated.

        A small enough channel lookup is broadcast, so only one shuffle is needed. Otherwise the
        readings are pre-aggregated by channel and hour, so that even a skewed channel contributes
        only one row per hour to the join.
        """
        partial_sums = readings.select(
            "id_pp",
            hour_start("dt").alias("hour_start"),
            "dt",
            F.col("val").alias("energy"),
            F.lit(1).alias("n_readings"),
        )
        if not self.channels.is_broadcast:
            partial_sums = merge_hourly_sums(partial_sums, "id_pp")
        return merge_hourly_sums(partial_sums.join(self.channels.rows, "id_pp"))

    def hourly_actuals(self, readings: DataFrame) -> DataFrame:
        """Return rounded output per unit and hour; ``fact`` is null if all readings are null."""
        return round_hourly_sums(self.hourly_sums(readings))

    def sum_by_channel(
        self, readings: DataFrame, cutoffs: Sequence[datetime]
    ) -> DataFrame:
        """Pre-aggregate readings by channel and hour, keeping the earliest timestamp.

        No group spans one of the ``cutoffs``, so filtering the sums at a cutoff gives the same
        actuals as filtering the raw readings.
        """
        if self.channels.is_broadcast:
            readings = readings.join(self.channels.rows, "id_pp", "left_semi")
        bucket = sum(
            (within("dt", until=cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
        )
        grouped = readings.groupBy(
            "id_pp", hour_start("dt"), bucket.alias("cuts_ahead")
        )
        sums = grouped.agg(F.min("dt").alias("dt"), F.sum("val").alias("val"))
        return sums.select("id_pp", "dt", "val")


def non_null_actuals(actuals: DataFrame, time_col: str = "dt") -> DataFrame:
    """Return non-null actuals with ``dt`` aliased to ``time_col`` for use as a join key."""
    return actuals.filter(F.col("fact").isNotNull()).select(
        "gtp", F.col("dt").alias(time_col), "fact"
    )


def join_actuals(df: DataFrame, actuals: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``fact`` that matches each row's unit and exact ``dt``, or null if there is none.

    An ``inner`` join drops unmatched rows. Actuals are already partitioned by unit and hour, so
    joining on only those keys and comparing exact timestamps afterwards avoids another shuffle.
    """
    join_keys = ["gtp", "hour_start"]
    facts = actuals.filter(F.col("fact").isNotNull()).select(
        *join_keys, F.col("dt").alias("at"), "fact"
    )
    joined = df.withColumn("hour_start", hour_start("dt")).join(facts, join_keys, how)
    is_exact_match = F.col("dt").between(F.col("at"), F.col("at"))
    if how == "inner":
        joined = joined.filter(is_exact_match)
    return joined.select(
        *df.columns, F.when(is_exact_match, F.col("fact")).alias("fact")
    )
