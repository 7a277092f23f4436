"""Tests for the dimension scan and nearest-neighbor search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import tables
from tests.support.compare import assert_rows_equal, rows
from wedgework.llm import queries
from wedgework.llm.dimension_scan import DimensionScan, distance_fraction_quantile
from wedgework.llm.neighbors import build_index, measure_recall, nearest_neighbors

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbors(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    ("seen", "dimensions"), [(1, 2), (16, 64), (48, 64), (16, 300)]
)
def test_false_rejection_rate_matches_significance_level(seen, dimensions):
    squares = np.random.default_rng(1).standard_normal((40_000, dimensions)) ** 2
    fractions = squares[:, :seen].sum(axis=1) / squares.sum(axis=1)
    assert (
        fractions > distance_fraction_quantile(seen, dimensions, 0.01)
    ).mean() == pytest.approx(0.01, abs=0.002)


def test_prunes_distant_candidates_before_reading_last_block():
    vectors = np.random.default_rng(2).standard_normal((2000, 64))
    vectors[:20] *= 0.2
    scan = DimensionScan.of(np.zeros(64), 16, 1e-4, seed=3)
    blocks = scan.column_blocks(vectors)
    # Without early pruning, zeroing the later blocks would let many distant candidates pass.
    zeroed_blocks = [blocks[0], *map(np.zeros_like, blocks[1:])]
    radius = np.linalg.norm(vectors[:20], axis=1).max(keepdims=True) * 1.5
    _, candidates = scan.survivors(
        scan.column_blocks(np.zeros((1, 64))), zeroed_blocks, radius
    )
    assert set(range(20)) <= set(candidates)
    assert len(candidates) < 50 < (np.linalg.norm(blocks[0], axis=1) <= radius).sum()


def test_recall_with_many_duplicates_and_small_blocks(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((12, 40))[
        rng.integers(12, size=1500)
    ] + 0.5 * rng.standard_normal((1500, 40))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_index(vectors_df, sample_rows=600)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    assert index.sizes.sum() == 1500
    assert index.probes < len(index.sizes) / 2

    neighbors_df = nearest_neighbors(index, queries_df, block_values=40 * 64)
    actual = rows(neighbors_df)
    expected = exact_neighbors(vectors, range(0, 1500, 5), 10)
    assert len(actual) == len(expected)
    assert all(
        score == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14)
        for query_id, _, vec_id, score in actual
    )
    assert sorted(row for row in actual if row[0] % 3 == 0) == [
        row for row in expected if row[0] % 3 == 0
    ]
    assert measure_recall(index, queries_df, neighbors_df) == pytest.approx(
        recall(actual, expected)
    )
    assert recall(actual, expected) >= 0.9


def test_query_meets_recall_target_on_unclustered_vectors(spark, medium_dir):
    vectors = dict(tables.read(medium_dir, "embeddings", "vec_id", "embedding"))
    expected = exact_neighbors(
        vectors,
        [vec_id for vec_id in vectors if vec_id % queries.QUERY_ID_STRIDE == 0],
        10,
    )
    assert recall(rows(queries.embedding_neighbors(spark, medium_dir)), expected) >= 0.9


@pytest.mark.parametrize(
    "usable",
    [{-5: [1.0, 0.0], 0: [0.0, 1.0], 1: [0.0, -1.0], 2: [1e30, 2.0]}, {7: [1.0]}, {}],
)
def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, usable
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    records = [
        *usable.items(),
        *usable.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
    ]
    records += [(0, [9.0, 9.0]), (30, [1.0, 2.0, 3.0])] * (0 in usable)
    conflicting_columns = dict.fromkeys(
        ("list", "score", "rank", "query_id", "radius", "route"), lit("x")
    )
    vectors_df = spark.createDataFrame(records, SCHEMA).withColumns(conflicting_columns)
    neighbors_df = nearest_neighbors(build_index(vectors_df), vectors_df)
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_rows_equal(neighbors_df, exact_neighbors(usable, usable, 10))


def test_empty_query_set_returns_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1.0]), (2, [2.0])], SCHEMA)
    assert_rows_equal(
        nearest_neighbors(build_index(vectors_df), vectors_df.limit(0)), []
    )
