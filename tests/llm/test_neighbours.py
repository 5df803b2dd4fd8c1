import numpy as np
import pyarrow.parquet as pq
import pytest

from gridcast.llm import queries
from gridcast.llm.neighbours import MultiIndex, SubstringTables, learn_rotations
from tests.llm.made_up import SCHEMAS
from tests.support import create_df, collect_sorted_tuples


def vectors_frame(spark, vectors):
    return create_df(spark, enumerate(vectors.tolist()), SCHEMAS["embeddings"])


def recall(neighbours_df, vectors, query_stride, k):
    """Validate every score and rank, then return recall@k against the exact nearest neighbours."""
    dot_products = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    np.fill_diagonal(dot_products, -np.inf)
    rows = collect_sorted_tuples(neighbours_df)
    query_ids = range(0, len(vectors), query_stride)
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [dot_products[q, v] for q, _, v, _ in rows]
    )
    ground_truth = {(q, v) for q in query_ids for v in np.argsort(-dot_products[q])[:k]}
    return len(ground_truth & {(q, v) for q, _, v, _ in rows}) / len(ground_truth)


@pytest.mark.parametrize(
    ("n_substrings", "bits"), [(1, 8), (3, 5), (6, 4), (9, 1), (2, 16)]
)
def test_probing_returns_exactly_the_codes_within_hamming_radius(n_substrings, bits):
    rng = np.random.default_rng(1)
    codes, query_codes = (
        rng.integers(2**bits, size=(n, n_substrings)) for n in (400, 40)
    )
    radii = np.arange(40) % (n_substrings * bits + 1)
    batches = SubstringTables(codes, bits).within(query_codes, radii)
    matches = [pair for batch in batches for pair in zip(*batch)]
    distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(2)
    assert sorted(matches) == list(zip(*np.nonzero(distances <= radii[:, None])))


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(2)
    true_rotation, random_rotation = (
        np.linalg.qr(rng.normal(size=(8, 8)))[0] for _ in range(2)
    )
    sample = rng.choice([-1.0, 1.0], (500, 8)) @ true_rotation
    learned_rotation = learn_rotations(sample, 8, seed=0)
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(8))
    assert (
        np.abs(sample @ learned_rotation).mean()
        > np.abs(sample @ random_rotation).mean() + 0.03
    )


@pytest.mark.parametrize("shape", ["clustered", "uneven lengths", "off centre", "wide"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 200 if shape == "wide" else 24))
    if shape == "clustered":
        vectors = 0.3 * vectors + rng.normal(size=(12, 24))[rng.integers(12, size=1500)]
    elif shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (1500, 1))
    elif shape == "off centre":
        vectors += 3
    vectors = vectors.astype(np.float32)
    vectors_df = vectors_frame(spark, vectors)
    index = MultiIndex.build(vectors_df, shard_size=600, sample_size=500)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 25 = 0"), 10, block_size=40
    )
    assert recall(neighbours_df, vectors, 25, 10) >= 0.9


def test_duplicate_of_query_does_not_mask_neighbours_in_same_shard(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sharded_df = MultiIndex.build(vectors_frame(spark, vectors), shard_size=500).rows
    same_shard_ids = [
        row[0]
        for row in collect_sorted_tuples(
            sharded_df.filter("shard = 0 AND vec_id >= 30"), "vec_id"
        )
    ]
    duplicate_ids = same_shard_ids[:30]
    neighbour_ids = same_shard_ids[30:60]
    vectors[duplicate_ids] = vectors[:30]
    vectors[neighbour_ids] = (vectors[neighbour_ids] + vectors[:30]) / np.sqrt(2)
    vectors_df = vectors_frame(spark, vectors)
    neighbours_df = MultiIndex.build(vectors_df, shard_size=500).search(
        vectors_df.filter("vec_id < 30"), 2
    )
    expected = sorted([*enumerate(duplicate_ids), *enumerate(neighbour_ids)])
    assert collect_sorted_tuples(neighbours_df, "query_id", "vec_id") == expected


def test_recall_on_sample_embeddings(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/embeddings.parquet").sort_by("vec_id")
    neighbours_df = queries.nearest_neighbours(spark, sample_tables)
    assert (
        recall(neighbours_df, np.array(table["embedding"].to_pylist()), 20, 20) >= 0.95
    )


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (5, [2, 1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    vectors_df = create_df(
        spark, [*rows, *enumerate(invalid_vectors, 20)], SCHEMAS["embeddings"]
    )
    neighbours_df = MultiIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 20"), 20
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_preserves_double_precision_and_skips_vectors_with_null_or_negative_infinity(
    spark,
):
    rows = [
        (0, [1, 0]),
        (1, [1 + 1e-12, 0]),
        (2, [-np.inf, 1]),
        (3, [None, None]),
        (4, [0, -1]),
    ]
    vectors_df = create_df(spark, rows, "vec_id long, embedding array<double>")
    neighbours_df = MultiIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0"), 20
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 1, 1 + 1e-12),
        (0, 2, 4, 0.0),
    ]


def test_returns_smallest_ids_among_many_identical_vectors(spark):
    vectors_df = vectors_frame(spark, np.tile([0.1, 0.7, -0.3], (900, 1)))
    neighbours_df = MultiIndex.build(vectors_df, shard_size=200).search(
        vectors_df.filter("vec_id = 1"), 3
    )
    assert collect_sorted_tuples(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]
