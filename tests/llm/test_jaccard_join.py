import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridcast.llm import jaccard_join
from gridcast.llm.components import connected_components
from gridcast.llm.jaccard_join import similar_groups, similar_pairs, suffix_distance
from gridcast.llm.workspace import Workspace
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    lowercase_ascii,
    texts_frame,
    words_of,
)
from tests.support import create_df, collect_sorted_tuples

TOKENS = st.sets(st.integers(0, 40))


def connected_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def groups_by_brute_force(texts, shingle_size, threshold_pct):
    def make_shingles(words):
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[i : i + shingle_size]) for i in starts} if words else set()

    shingle_sets = [make_shingles(words_of(lowercase_ascii(text))) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = connected_component_roots(len(texts), edges)
    return [
        (i, len(s), roots[i], shingle_sets.index(s) if s else i)
        for i, s in enumerate(shingle_sets)
    ]


@given(TOKENS, TOKENS, st.integers(0, 30))
def test_suffix_filter_never_overestimates_distance(left, right, max_distance):
    suffixes = (np.array(sorted(tokens)) for tokens in (left, right))
    assert suffix_distance(*suffixes, max_distance) <= len(left ^ right)


def test_suffix_filter_prunes_dissimilar_sets_of_equal_size():
    assert suffix_distance(np.arange(100), np.arange(30, 130), allowed=20) > 20


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, node) for node in range(100, 300))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_tuples(
            connected_components(create_df(spark, edges, "a long, b long"), workspace)
        )
    assert actual == [
        (node, root)
        for node, root in enumerate(connected_component_roots(500, edges))
        if root < node
    ]


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_match_brute_force(spark, length, percent):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one one", "one  One", "Ü", "ü"]
    generator = TextGenerator(percent)
    rng = generator.chance
    for n_words in (12, 40, 90, 90, 300):
        variants = [generator.words(n_words)]
        for _ in range(40):
            parent = rng.choice(variants)
            variants.append(
                generator.edited(parent, rng.randrange(3))[rng.randrange(2) :]
            )
        texts += map(" ".join, variants[1:])
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwx", k=9)) for _ in range(150)
    ]
    rng.shuffle(texts)
    groups_df = similar_groups(
        texts_frame(spark, texts), length, percent / 100, 8, shard_bytes=20_000
    )
    assert collect_sorted_tuples(groups_df) == groups_by_brute_force(
        texts, length, percent
    )


def test_similar_pairs_returns_exactly_the_direct_matches_between_distinct_sets(spark):
    generator = TextGenerator()
    variants = [generator.words(90)]
    for _ in range(60):
        variants.append(
            generator.edited(
                generator.chance.choice(variants), generator.chance.randrange(3)
            )
        )
    shingle_sets = [set(zip(words, words[1:], words[2:])) for words in variants]
    distinct_sets = [
        (i, s) for i, s in enumerate(shingle_sets) if shingle_sets.index(s) == i
    ]
    all_pairs = list(combinations(distinct_sets, 2))
    expected_pairs = [
        (i, j) for (i, a), (j, b) in all_pairs if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert len(distinct_sets) < len(expected_pairs) < len(all_pairs)
    docs_df = texts_frame(
        spark, [*map(" ".join, variants), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    assert (
        collect_sorted_tuples(
            similar_pairs(docs_df, 3, 0.8, tile=8, shard_bytes=20_000)
        )
        == expected_pairs
    )
    assert similar_pairs(docs_df.limit(0)).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = [("a", 12), ("a", 11), ("b", 11), ("b", 10)]
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in doc_specs
    ]
    groups_df = similar_groups(texts_frame(spark, texts), 3, 0.9)
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_large_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    generator = TextGenerator()
    base_words = generator.words(200)
    texts = [" ".join(generator.edited(base_words, i % 2)) for i in range(1, 4001)]
    pairs = []
    original_with_sets = jaccard_join._with_sets
    monkeypatch.setattr(
        jaccard_join,
        "_with_sets",
        lambda *args: pairs.extend(collect_sorted_tuples(args[0]))
        or original_with_sets(*args),
    )
    groups_df = similar_groups(texts_frame(spark, texts), 3, 0.9)
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 4000)
    ]
    assert len(set(pairs)) == len(pairs) < 3 * 2000


def test_keeps_duplicate_ids_and_drops_null_ids(spark):
    rows = [(-2, "a b c"), (1, "a b c"), (1, "a b c"), (1, "x y z"), (None, "a b c")]
    groups_df = similar_groups(create_df(spark, rows, "doc_id long, text string"))
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (-2, -2),
        (1, -2),
        (1, -2),
        (1, 1),
    ]
