"""Test the iterative queries against brute-force reference implementations."""

import logging
import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest

from tests.support import brute
from tests.support.compare import assert_rows_equal, rows
from wedgework import Graph, settings
from wedgework.operators.cliques import find_maximal_cliques
from wedgework.operators.components import connected_components
from wedgework.queries import patterns


@pytest.fixture(params=["odd", "empty"])
def case(request, strained):
    """Return the Spark session and data directory for each test dataset."""
    return strained, request.getfixturevalue(f"{request.param}_dir")


def create_graph(spark, pairs) -> Graph:
    return Graph.from_pairs(spark.createDataFrame(list(pairs), "src long, dst long"))


@pytest.fixture
def passes(caplog):
    """Return a function that lists the metrics logged for each iteration of an operator."""
    caplog.set_level(logging.INFO, "wedgework.operators")
    return lambda: [
        record.args
        for record in caplog.records
        if record.name.startswith("wedgework.operators")
    ]


def create_sharded_session(spark, rows_per_shard: int):
    session = spark.newSession()
    session.conf.set(settings.CHUNK_ROWS, rows_per_shard)
    return session


def strip(spark, length: int, *offsets: int) -> Graph:
    """Build a graph that links vertex ``i`` to ``i + offset`` for each offset, with hashed vertex IDs."""
    offsets_df = spark.range(length).selectExpr(
        "id", f"explode(array{offsets + offsets}) AS gap"
    )
    return Graph.from_pairs(
        offsets_df.selectExpr("xxhash64(id) AS src", "xxhash64(id + gap) AS dst")
    )


def test_maximal_cliques(spark, odd_dir):
    expected = brute.maximal_cliques(brute.read_friend_graph(odd_dir))
    actual = patterns.maximal_cliques(spark, odd_dir)
    assert_rows_equal(
        actual, [(",".join(map(str, clique)), len(clique)) for clique in expected]
    )


def test_connected_components_of_long_paths(spark):
    paths = [range(0, 1500), range(2000, 2040)]
    edges = spark.createDataFrame(
        [pair for path in paths for pair in pairwise(path)], "u long, v long"
    )
    labels = dict(rows(connected_components(edges)))
    assert len(labels) == sum(map(len, paths))
    for path in paths:
        (label,) = {labels[vertex] for vertex in path}
        assert label in path


def test_connected_components_of_path_spanning_many_chunks(strained):
    shuffled_edges = random.Random(6).sample(list(pairwise(range(3000))), 2999)
    labels = dict(
        rows(
            connected_components(
                strained.createDataFrame([*shuffled_edges, (-1, -2)], "u long, v long")
            )
        )
    )
    assert sorted(Counter(labels.values()).values()) == [2, 3000]
    assert labels[-1] == labels[-2] < 0


def test_maximal_cliques_of_large_nearly_complete_graph(spark):
    missing_edges = [(0, 1), (500, 999), (7, 640)]
    pairs = (
        spark.range(1000 * 1000)
        .selectExpr("id div 1000 AS src", "id % 1000 AS dst")
        .filter("src < dst")
    )
    pairs = pairs.filter(
        f"1000 * src + dst NOT IN {tuple(1000 * u + v for u, v in missing_edges)}"
    )
    expected = [
        (sorted(set(range(1000)) - set(excluded)),)
        for excluded in product(*missing_edges)
    ]
    assert_rows_equal(find_maximal_cliques(Graph.from_pairs(pairs)), expected)


def test_maximal_cliques_of_many_dense_graphs(spark):
    rng = random.Random(5)
    graphs = [
        [
            pair
            for pair in combinations(range(13), 2)
            if rng.random() < density_step / 20
        ]
        for density_step in range(6, 21)
    ]
    graphs.append([(a, b) for a, b in combinations(range(12), 2) if a // 3 != b // 3])
    pairs = [
        (graph_id, *pair) for graph_id, graph in enumerate(graphs) for pair in graph
    ]
    scoped_graph = Graph.from_pairs(
        spark.createDataFrame(pairs, "number long, src long, dst long"),
        scope=["number"],
    )
    expected = [
        (graph_id, list(clique))
        for graph_id, graph in enumerate(graphs)
        for clique in brute.maximal_cliques(brute.build_adjacency(graph))
    ]
    assert_rows_equal(find_maximal_cliques(scoped_graph), expected)
