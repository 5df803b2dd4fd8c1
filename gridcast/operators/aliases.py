"""Resolve aliases: units that use another unit's weather.

Alias entries apply sequentially. In ascending ``priority``, each entry copies the current weather
of its ``src`` to every unit in ``dst``. An alias can therefore be the source of a later entry, a
copy overwrites a unit's own weather, and a source without data has no effect.

The entries are not replayed one by one. A unit's data matters only when an entry reads it and at
the end, so all copies to a unit between two reads are grouped into one *state*. A state takes its
data from the sources of those copies, falling back to the unit's previous state. These links
between states are resolved by pointer jumping, so a chain of n entries takes about log2(n) joins.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.lookup import Lookup
from gridcast.operators.ordering import dedup_keep_last
from gridcast.operators.series import Series
from gridcast.operators.vintages import WEATHER_KEY, latest_vintage
from gridcast.schemas import WEATHER_COLUMNS
from gridcast.sources.scratch import checkpoint, checkpoint_and_measure

_JUMPS_PER_SORT = 4
MAX_SOURCE_GROWTH = 2


def explode_alias_pairs(aliases: DataFrame) -> DataFrame:
    """Return one row per entry and destination ``gtp``, excluding nulls and self-references."""
    destinations = F.explode(F.array_distinct("dst")).alias("gtp")
    return aliases.select("priority", "src", destinations).filter(
        F.col("gtp") != F.col("src")
    )


def _state_key(unit: Column, since: Column) -> Column:
    """Build the key of a unit's state after entry ``since`` (null if initial) has read it."""
    return F.struct(unit.alias("unit"), since.cast("long").alias("since"))


def _build_timelines(aliases: DataFrame) -> DataFrame:
    """Build each unit's timeline of ``read`` events and incoming copies, in priority order.

    ``before`` is the unit's state before the event; ``after`` is the state that a copy writes to.
    """
    copies_df = explode_alias_pairs(aliases).select("gtp", "priority")
    reads_df = aliases.selectExpr("src AS gtp", "priority", "priority AS read")
    events = Series.split(
        copies_df.unionByName(reads_df, allowMissingColumns=True), ["gtp"], "priority"
    )
    copied_since = F.when(F.col("read").isNull(), F.col("last_read"))
    return (
        events.carry_forward("read", into="last_read")
        .transform(lambda df: df.withColumn("copied_since", copied_since))
        .with_previous("copied_since", into="last_copied_since")
        .withColumn("before", _state_key(F.col("gtp"), F.col("last_copied_since")))
        .withColumn("after", _state_key(F.col("gtp"), F.col("last_read")))
    )


def _build_state_links(aliases: DataFrame) -> DataFrame:
    """Link each state to the ``target`` states it depends on: its sources and its previous state.

    Among a state's links, the highest ``rank`` takes precedence and null ranks lowest. ``hops``
    counts the copies along a link, and ``priority`` identifies the last of them.
    """
    events_df = _build_timelines(aliases)
    copies_df = events_df.filter(F.col("read").isNull())
    sources_df = events_df.filter(F.col("read").isNotNull()).selectExpr(
        "priority", "before AS target"
    )
    source_links_df = copies_df.join(sources_df, "priority").selectExpr(
        "after AS state", "target", "priority AS rank", "1 AS hops", "priority"
    )
    fallback_links_df = copies_df.filter(F.col("after") != F.col("before")).selectExpr(
        "after AS state", "before AS target", "0 AS hops"
    )
    return source_links_df.unionByName(fallback_links_df, allowMissingColumns=True)


def _jump(links: DataFrame, slots: Sequence[str]) -> DataFrame:
    """Run one pointer jump: replace each link with its target's links, doubling the path length.

    A link's ``rank`` is the array of ranks along its path, so it doubles in length too.
    """
    segment = F.struct("state", "rank", "hops", "priority").alias("leg")
    first_segments_df = links.select(segment, F.col("target").alias("state"))
    extended_df = first_segments_df.join(links, "state").withColumns(
        {
            "state": F.col("leg.state"),
            "rank": F.concat("leg.rank", "rank"),
            "hops": F.col("leg.hops") + F.col("hops"),
            "priority": F.coalesce("leg.priority", "priority"),
        }
    )
    resolved_df = links.filter(F.col("target").isNull())
    reachable_df = resolved_df.unionByName(extended_df.drop("leg"))
    return dedup_keep_last(reachable_df, ["state", "target", *slots], ["rank"])


def _compact_ranks(links: DataFrame) -> DataFrame:
    """Compact each ``rank`` array to a single number to keep rows small on long chains.

    A global sort provides the ordering and spreads a skewed state's links across tasks.
    """
    indexed_df = links.orderBy("state", "rank").withColumn(
        "place", F.monotonically_increasing_id()
    )
    min_index = F.min("place").over(Window.partitionBy("state", "rank"))
    return indexed_df.withColumn("rank", F.array(min_index)).drop("place")


def _iter_pointer_jumps(
    initial_df: DataFrame, aliases: DataFrame, slots: Sequence[str]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield checkpointed links and their count, initially and after each jump, until resolved."""
    initial_states_df = initial_df.withColumns(
        {"state": _state_key(F.col("gtp"), F.lit(None)), "hops": F.lit(0)}
    )
    direct_df = _build_state_links(aliases).unionByName(
        initial_states_df.drop("gtp"), allowMissingColumns=True
    )
    links = direct_df.withColumn("rank", F.array("rank"))
    for iteration in count(1):
        links, counts = checkpoint_and_measure(
            links, n_all=F.count("*"), n_open=F.count("target")
        )
        yield links, counts["n_all"]
        if not counts["n_open"]:
            return
        links = _jump(links, slots)
        if iteration % _JUMPS_PER_SORT == 0:
            links = _compact_ranks(links)


def _resolve_state_rows(
    initial_df: DataFrame, aliases: DataFrame, slots: Sequence[str]
) -> DataFrame:
    """Return the row of ``initial_df`` that each unit ``state`` resolves to in each slot."""
    *_, (links, _) = _iter_pointer_jumps(initial_df, aliases, slots)
    return links


def _get_final_state_rows(links: DataFrame, slots: Sequence[str]) -> DataFrame:
    states_df = links.withColumns(
        {"gtp": F.col("state.unit"), "since": F.col("state.since")}
    )
    return dedup_keep_last(states_df, ["gtp", *slots], ["since"])


def fan_out_aliases(
    initial_df: DataFrame, aliases: DataFrame, slots: Sequence[str] = ()
) -> DataFrame:
    """Apply the alias list and return the resulting rows for every unit.

    ``initial_df`` has one row per ``gtp`` and combination of the ``slots`` columns. Each slot is
    copied independently, so a destination keeps the slots that its source lacks. All other columns
    pass through every join, so limit them to an id and join wide columns afterwards.

    The result adds ``hops`` (the number of copies that brought a row to its unit), the ``priority``
    of the last copy, and a ``rank``. Of two rows for the same unit, the higher-ranked one would
    overwrite the other if they shared a slot.
    """
    final_df = _get_final_state_rows(
        _resolve_state_rows(initial_df, aliases, slots), slots
    )
    return final_df.select(*initial_df.columns, "hops", "priority", "rank")


def _self_origins(sites: DataFrame) -> DataFrame:
    return sites.select("gtp", F.col("gtp").alias("origin_gtp")).distinct()


def resolve_alias_chains(sites: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each unit's weather origin and hop count, assuming every site returns data."""
    return fan_out_aliases(_self_origins(sites), aliases).drop("rank")


def _trace_copy_outcomes(sites: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each non-empty copy's origin and whether later entries propagate or overwrite it."""
    origins_df = _resolve_state_rows(_self_origins(sites), aliases, ()).select(
        "state", "origin_gtp"
    )
    reads_df = _build_timelines(aliases).filter(F.col("read").isNotNull())
    entry_origins_df = reads_df.selectExpr("priority", "before AS state").join(
        origins_df, "state"
    )
    copies_df = checkpoint(
        explode_alias_pairs(aliases).join(entry_origins_df, "priority")
    )

    outgoing_df = copies_df.selectExpr(
        "src AS gtp", "priority", "priority AS gives"
    ).distinct()
    incoming_df = copies_df.selectExpr(
        "gtp", "priority", "priority AS takes", "origin_gtp"
    )
    events_df = incoming_df.unionByName(outgoing_df, allowMissingColumns=True)
    reversed_events = Series.split(
        events_df.withColumn("back", F.bitwise_not("priority")), ["gtp"], "back"
    )
    lookahead_df = reversed_events.carry_forward("gives", "given_by").with_previous(
        "takes", "overwritten_by"
    )
    next_read = F.col("given_by")
    is_propagated = F.coalesce(
        next_read < F.col("overwritten_by"), next_read.isNotNull()
    )
    return lookahead_df.filter(F.col("takes").isNotNull()).select(
        "priority",
        "gtp",
        "origin_gtp",
        is_propagated.alias("passed_on"),
        "overwritten_by",
    )


def audit_aliases(sites: DataFrame, aliases: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to every destination of every alias entry.

    ``dst_no`` is the destination's 1-based position in its list, or 0 for an empty list. A
    destination can be missing (``no_taker``), ``repeated`` in its list, equal to its source
    (``self``), or get ``no_weather`` because the source has none yet. Otherwise the copy is either
    ``overwritten`` later or ``effective``, and the row reports its ``origin_gtp``, whether it was
    propagated (``passed_on``) and which entry, if any, overwrote it.
    """
    unit = F.col("gtp")
    destinations_df = aliases.select(
        "priority", "src", F.posexplode_outer("dst").alias("place", "gtp")
    )
    first_positions_df = destinations_df.groupBy("priority", "gtp").agg(
        F.min("place").alias("place")
    )
    outcomes_df = first_positions_df.join(
        _trace_copy_outcomes(sites, aliases), ["priority", "gtp"], "left"
    )
    verdict = (
        F.when(unit.isNull(), "no_taker")
        .when(F.col("first_taker").isNull(), "repeated")
        .when(unit == F.col("src"), "self")
        .when(F.col("origin_gtp").isNull(), "no_weather")
        .when(F.col("overwritten_by").isNotNull(), "overwritten")
        .otherwise("effective")
    )
    position_outcomes_df = outcomes_df.withColumnRenamed("gtp", "first_taker")
    audit_df = destinations_df.join(position_outcomes_df, ["priority", "place"], "left")
    return audit_df.select(
        "priority",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("dst_no"),
        "src",
        "gtp",
        verdict.alias("verdict"),
        "origin_gtp",
        "passed_on",
        "overwritten_by",
    )


def resolve_weather_sources(sites: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the sites that can supply each unit's weather, directly or through aliases.

    The result grows quadratically along a chain of units that all have sites. Use this only when
    each response is stored separately; daily loads use ``try_resolve_weather_sources``.
    """
    unit_sites_df = sites.select("gtp", "site_id").distinct()
    return fan_out_aliases(unit_sites_df, aliases, ["site_id"]).select(
        "site_id", "gtp", "rank"
    )


def try_resolve_weather_sources(
    sites: DataFrame, aliases: DataFrame
) -> DataFrame | None:
    """Resolve sources like ``resolve_weather_sources``, or return None if there are too many.

    Stops as soon as the link count exceeds ``MAX_SOURCE_GROWTH`` times its initial value. When
    several of a unit's sources cover the same hour, the highest ``rank`` takes precedence.
    """
    steps = _iter_pointer_jumps(
        sites.select("gtp", "site_id").distinct(), aliases, ["site_id"]
    )
    links, n_initial_links = next(steps)
    for links, n_links in steps:
        if n_links > MAX_SOURCE_GROWTH * n_initial_links:
            return None
    return Lookup(
        _get_final_state_rows(links, ["site_id"]).select("site_id", "gtp", "rank")
    ).rows


def find_missing_alias_history(weather: DataFrame, origins: DataFrame) -> DataFrame:
    """Return backfill rows from the origin's latest vintage for each hour its alias is missing."""
    alias_lookup = Lookup(
        origins.filter(F.col("gtp") != F.col("origin_gtp")).select("gtp", "origin_gtp")
    )
    if alias_lookup.is_broadcast:
        # Filter out unrelated units early, unless that would shuffle every vintage by unit.
        relevant_units_df = alias_lookup.rows.select(
            F.explode(F.array("gtp", "origin_gtp")).alias("gtp")
        )
        weather = weather.join(relevant_units_df, "gtp", "left_semi")
    history_df = latest_vintage(weather).withColumnRenamed("gtp", "origin_gtp")
    copies_df = history_df.join(alias_lookup.rows, "origin_gtp")
    existing_keys_df = weather.select(*WEATHER_KEY).distinct()
    return copies_df.join(existing_keys_df, list(WEATHER_KEY), "left_anti").select(
        *WEATHER_KEY, "origin_gtp", "loadtime", *WEATHER_COLUMNS
    )
