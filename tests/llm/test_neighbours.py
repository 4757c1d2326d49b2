import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm.multi_index import Coder, Shard
from tallymill.llm.neighbours import build_index, search
from tests.llm.support import compute_recall, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def nearest(spark, rows, query_filter, k, **options):
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "score"
    )
    return sorted(
        search(
            build_index(vectors), vectors.where(query_filter), k, **options
        ).collect()
    )


@pytest.mark.parametrize("radius", [0, 3, 11, 12, 17, 48])
def test_probing_retrieves_every_code_within_hamming_radius(radius):
    vectors = np.random.default_rng(1).normal(size=(2000, 6))
    coder = Coder.learn(vectors, n_tables=6, width=8, seed=0)
    codes = coder.encode(vectors)
    shard = Shard(coder, np.arange(len(vectors)), vectors, codes)
    for code in codes[:20]:
        candidates = np.concatenate(
            [shard.probe(code, n_flips, radius) for n_flips in range(9)]
        )
        within_radius = np.flatnonzero(
            np.bitwise_count(codes ^ code).sum(axis=1) <= radius
        )
        assert set(within_radius) <= set(candidates)
        assert radius > 3 or len(set(candidates)) < len(vectors) / 5


def test_learned_rotation_quantizes_better_than_random_rotation():
    sample = np.random.default_rng(2).laplace(size=(1000, 16))
    trained, untrained = (
        Coder.learn(rows, 2, 8, seed=0) for rows in (sample, sample[:0])
    )
    assert trained.planes.T @ trained.planes == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(sample @ trained.planes).sum()
        > 1.01 * np.abs(sample @ untrained.planes).sum()
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "one tight mass"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 48))
    if shape == "clustered":
        vectors += 2 * rng.normal(size=(30, 48))[rng.integers(30, size=3000)] + 1
    elif shape == "one tight mass":
        vectors[:1000] = vectors[0] + 0.05 * vectors[:1000]
    rows = list(enumerate(vectors.tolist()))
    results = nearest(spark, rows, col("vec_id") % 20 == 0, 5, block_rows=1000)
    assert [row.rank for row in results] == [1, 2, 3, 4, 5] * 150
    assert compute_recall(results, vectors, 20, 5) >= 0.95


def test_breaks_ties_by_smallest_id_across_shards_and_blocks(spark):
    duplicates = [(i, [0.1, 0.7, 0.3]) for i in range(60)]
    results = nearest(spark, duplicates, lit(True), 2, block_rows=16)
    expected = [
        vec_id for i in range(60) for vec_id in [j for j in range(3) if j != i][:2]
    ]
    assert [row.vec_id for row in results] == expected


def test_min_score_returns_only_near_duplicates(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 48))
    vectors[300:320] = vectors[:20] + 0.05 * vectors[300:320]
    results = nearest(
        spark, enumerate(vectors.tolist()), col("vec_id") < 40, 5, min_score=0.9
    )
    assert [row[:3] for row in results] == [(i, 1, 300 + i) for i in range(20)]


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1e300, 0.0]),
        (1, [-1e-300]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    results = nearest(spark, [*rows, *enumerate(invalid, 3)], col("vec_id") % 3 == 0, 5)
    assert results == [(0, 1, 2, 0.6), (0, 2, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_returns_no_neighbours_for_empty_or_single_vector_index(spark, rows):
    assert nearest(spark, rows, lit(True), 5) == []
