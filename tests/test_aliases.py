import math
import random
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast import schemas
from gridcast.operators import aliases as operators
from gridcast.operators.aliases import (
    audit_aliases,
    fan_out_aliases,
    find_missing_alias_history,
    resolve_alias_chains,
    resolve_weather_sources,
)
from gridcast.plans import ingest, ingest_sql
from tests.support import (
    assert_same_table,
    at,
    create_df,
    get_physical_plan,
    make_response_body,
    run_sql,
    collect_sorted_tuples,
    make_weather_row,
    write_tables,
)

UNITS = st.sampled_from("ABCDEFG")
ALIAS_ENTRIES = st.lists(
    st.tuples(
        st.integers(-5, 40), UNITS, st.lists(st.one_of(UNITS, st.none()), max_size=3)
    ),
    unique_by=lambda entry: entry[0],
    min_size=12,
    max_size=30,
)


def replay_aliases(base_rows, entries):
    """Apply alias entries sequentially in priority order, as a reference implementation."""
    state = {(unit, slot): (value, []) for unit, slot, value in base_rows}
    for priority, source, targets in sorted(entries):
        source_slots = {
            slot: item for (unit, slot), item in state.items() if unit == source
        }
        for target in set(targets) - {source, None}:
            for slot, (value, path) in source_slots.items():
                state[target, slot] = (value, [priority, *path])
    return sorted((*key, *item) for key, item in state.items())


def run_fan_out(spark, base_rows, entries):
    df = create_df(spark, base_rows, "gtp string, slot int, value string")
    return collect_sorted_tuples(
        fan_out_aliases(df, create_df(spark, entries, schemas.ALIASES), ["slot"])
    )


def rank_sort_key(rank):
    """Return a sort key that matches Spark's ordering of rank arrays (nulls first)."""
    return tuple(-math.inf if step is None else step for step in rank)


def assert_equals_replay(spark, base_rows, entries):
    actual = run_fan_out(spark, base_rows, entries)
    expected = replay_aliases(base_rows, entries)
    assert [row[:5] for row in actual] == [
        (unit, slot, value, len(path), path[0] if path else None)
        for unit, slot, value, path in expected
    ]
    # Within a unit, ordering by rank must match ordering by the full alias path.
    pairs = zip(actual, expected, strict=True)
    ranks = {
        (row[0], rank_sort_key(row[-1]), tuple(ref_row[-1])) for row, ref_row in pairs
    }
    for lower, higher in pairwise(sorted(ranks)):
        assert lower[0] != higher[0] or (lower[1] < higher[1] and lower[2] < higher[2])


@settings(max_examples=6)
@given(ALIAS_ENTRIES)
def test_pointer_jumping_matches_sequential_replay(spark, entries):
    # Each slot is populated for a different subset of units, so one run covers all 128 subsets.
    rows = [
        (u, slot, u)
        for slot in range(128)
        for n, u in enumerate("ABCDEFG")
        if slot >> n & 1
    ]
    assert_equals_replay(spark, rows, entries)


def test_fan_out_matches_replay_on_random_alias_graphs(spark):
    rng, rows, entries = random.Random(5), [], []
    for fleet in range(300):
        units = [f"{fleet}{letter}" for letter in "ABCDEFGH"[: rng.randint(2, 8)]]
        rows += [
            (unit, slot, unit)
            for unit in units
            for slot in range(4)
            if rng.random() < 0.3
        ]
        for _ in range(rng.randrange(25)):
            targets = rng.choices([*units, None], k=rng.randrange(4))
            entries.append((len(entries) - 100, rng.choice(units), targets))
    assert_equals_replay(spark, rows, entries)


def test_later_alias_overwrites_earlier_alias_and_original_row(spark):
    rows = [("A", 0, "1"), ("B", 0, "2"), ("B", 1, "own"), ("C", 0, "3")]
    entries = [(1, "A", ["B", "X"]), (2, "C", ["X"]), (3, "Z", ["Y"])]
    actual = [row[:3] for row in run_fan_out(spark, rows, entries)]
    assert actual == [
        ("A", 0, "1"),
        ("B", 0, "1"),
        ("B", 1, "own"),
        ("C", 0, "3"),
        ("X", 0, "3"),
    ]


def test_join_count_is_logarithmic_in_chain_length(spark, monkeypatch):
    calls, original_jump = [], operators._jump
    monkeypatch.setattr(
        operators, "_jump", lambda *args: calls.append(1) or original_jump(*args)
    )
    chain = create_df(
        spark, [(n, f"U{n - 1}", [f"U{n}"]) for n in range(1, 501)], schemas.ALIASES
    )
    sites = create_df(spark, [(n, f"U{n}") for n in range(0, 501, 2)], schemas.SITES)
    resolved = collect_sorted_tuples(resolve_alias_chains(sites, chain))
    assert resolved == sorted((f"U{n}", "U0", n, n or None) for n in range(501))
    assert len(calls) <= 9


def test_long_chain_resolves_to_one_source_per_target(spark):
    chain = create_df(
        spark, [(n, f"U{n - 1}", [f"U{n}"]) for n in range(1, 20_001)], schemas.ALIASES
    )
    sources = resolve_weather_sources(
        create_df(spark, [(7, "U0")], schemas.SITES), chain
    )
    assert collect_sorted_tuples(sources, "gtp", "site_id") == sorted(
        (f"U{n}", 7) for n in range(20_001)
    )


def test_link_count_stays_linear_with_skewed_aliases(spark, monkeypatch):
    sizes, jump = [], operators._jump
    monkeypatch.setattr(
        operators,
        "_jump",
        lambda links, slots: sizes.append(links.count()) or jump(links, slots),
    )
    n = 40_000
    fan_in = [(2 * i, f"U{i}", ["taker"]) for i in range(n)]
    fan_out = [(2 * i + 1, "U0", [f"V{i}"]) for i in range(n)]
    entries = create_df(
        spark, [*fan_in, *fan_out, (2 * n, "taker", ["last"])], schemas.ALIASES
    )
    sites = create_df(spark, [(i, f"U{i}") for i in range(n)], schemas.SITES)

    sources = resolve_weather_sources(sites, entries)
    assert sources.count() == 4 * n
    ranked = collect_sorted_tuples(sources.filter("gtp = 'last'"), "rank", "site_id")
    assert [site for _, site in ranked] == list(range(n))
    assert len(sizes) == 2
    assert max(sizes) <= 4 * n


def test_ingest_scales_linearly_for_chained_units_with_sites(
    spark, tmp_path, monkeypatch
):
    n = 2000
    rng = random.Random(2)
    hours = [f"2024-05-01 0{hour}:00" for hour in range(4)]
    # Some responses are partial and some fail, so hours resolve to different units in the chain.
    unit_hours = {
        u: [h for h in hours if rng.random() < 0.7] for u in range(n) if u % 5
    }
    bodies = {
        unit: make_response_body(*((hour, unit) for hour in times))
        for unit, times in unit_hours.items()
    }
    chain = [(unit, f"U{unit - 1}", [f"U{unit}"]) for unit in range(1, n)]
    data_dir = write_tables(
        tmp_path,
        sites=[(unit, f"U{unit}") for unit in range(n)],
        aliases=chain,
        payloads=[
            (u, u, at("2024-04-30"), 200 if u % 5 else 503, bodies.get(u))
            for u in range(n)
        ],
    )
    sizes, dedup = [], operators.dedup_keep_last
    monkeypatch.setattr(
        operators,
        "dedup_keep_last",
        lambda *args: sizes.append(args[0].count()) or dedup(*args),
    )
    weather = ingest.ingest_weather(spark, data_dir)
    stored = collect_sorted_tuples(
        weather, "gtp", "datetime_msc", schemas.WEATHER_COLUMNS[0]
    )
    base_rows = [
        (f"U{unit}", at(hour), unit) for unit in unit_hours for hour in unit_hours[unit]
    ]
    assert stored == [row[:3] for row in replay_aliases(base_rows, chain)]
    assert max(sizes) < 2.5 * len(stored)


def test_per_hour_alias_resolution_matches_reference_sql(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(operators, "MAX_SOURCE_GROWTH", 0)
    actual = ingest.ingest_weather(spark, odd_tables).toArrow()
    assert_same_table(actual, run_sql(odd_tables, ingest_sql.INGESTED_WEATHER))


def test_rank_compaction_avoids_hash_partitioning_by_state(spark):
    paths = [("hot", [2, 1]), ("hot", [1]), ("hot", [1])]
    links = create_df(spark, paths, "state string, rank array<long>")
    compacted = operators._compact_ranks(links)
    assert "hashpartitioning" not in get_physical_plan(compacted)
    first, second, third = collect_sorted_tuples(compacted, "rank")
    assert first == second < third


def audit_by_replay(units_with_sites, entries):
    origins = {unit: unit for unit in units_with_sites}
    rows = []
    active_rows = {}
    for priority, source, targets in sorted(entries):
        for position, target in enumerate(targets, 1) if targets else [(0, None)]:
            skip_reasons = {
                "no_taker": target is None,
                "repeated": target in targets[: position - 1],
                "self": target == source,
                "no_weather": source not in origins,
            }
            status = next(
                (name for name, applies in skip_reasons.items() if applies), "effective"
            )
            rows.append([priority, position, source, target, status, None, None, None])
            if status == "effective":
                if source in active_rows:
                    active_rows[source][6] = True
                if target in active_rows:
                    active_rows[target][4], active_rows[target][7] = (
                        "overwritten",
                        priority,
                    )
                origins[target], active_rows[target] = origins[source], rows[-1]
                rows[-1][5:7] = origins[source], False
    return list(map(tuple, rows))


def test_audit_matches_hand_computed_rows_and_sequential_replay(spark):
    entries = [
        (1, "B", ["C"]),
        (2, "A", ["B", "B", "A", None]),
        (3, "B", ["C"]),
        (4, "A", ["B"]),
    ]
    expected = [
        (1, 1, "B", "C", "no_weather", None, None, None),
        (2, 1, "A", "B", "overwritten", "A", True, 4),
        (2, 2, "A", "B", "repeated", None, None, None),
        (2, 3, "A", "A", "self", None, None, None),
        (2, 4, "A", None, "no_taker", None, None, None),
        (3, 1, "B", "C", "effective", "A", False, None),
        (4, 1, "A", "B", "effective", "A", False, None),
    ]
    rng, units_with_sites = random.Random(8), ["A"]
    for fleet in range(200):
        units = [f"{fleet}{letter}" for letter in "ABCDE"]
        units_with_sites += rng.choices(units, k=rng.randrange(3))
        for _ in range(rng.randrange(15)):
            targets = rng.choices([*units, None], k=rng.randrange(4))
            entries.append((len(entries) + 1, rng.choice(units), targets))
    sites = create_df(spark, enumerate(units_with_sites), schemas.SITES)
    audit = collect_sorted_tuples(
        audit_aliases(sites, create_df(spark, entries, schemas.ALIASES))
    )
    assert audit[:7] == expected
    assert audit == audit_by_replay(units_with_sites, entries)


def test_backfill_adds_only_missing_alias_hours(spark):
    stored = [
        make_weather_row("A", "2024-04-02 10:00", "2024-03-31", 1.0),
        make_weather_row("A", "2024-04-02 10:00", "2024-04-01", None),
        make_weather_row("A", "2024-04-02 11:00", "2024-04-01", 3.0),
        make_weather_row("B", "2024-04-02 11:00", "2024-03-30", 4.0),
    ]
    weather = create_df(spark, stored, schemas.WEATHER)
    origins = create_df(
        spark, [("A", "A"), ("B", "A")], "gtp string, origin_gtp string"
    )
    backfill = find_missing_alias_history(weather, origins)
    assert [row[:5] for row in collect_sorted_tuples(backfill)] == [
        ("B", at("2024-04-02 10:00"), "A", at("2024-04-01"), None)
    ]
    assert find_missing_alias_history(
        weather.unionByName(backfill.drop("origin_gtp")), origins
    ).isEmpty()
