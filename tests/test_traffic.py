"""Check that jobs stay correct within shuffle, write and memory limits. All graphs and accounts are synthetic."""

import logging
import random
import tracemalloc
from itertools import combinations, product
from math import comb

import numpy as np
import pytest

from tests.support import brute
from tests.support.compare import assert_rows_equal
from tests.support.traffic import traffic
from wedgework import Graph, settings
from wedgework.functions.arrays import peel_level
from wedgework.learning.homes import infer_home_areas
from wedgework.learning.ties import score_unfollow_risk
from wedgework.operators import changes
from wedgework.operators.directed import directed_graph
from wedgework.operators.egos import social_circles
from wedgework.operators.motifs import count_butterflies
from wedgework.operators.triangles import sort_corner_ids
from wedgework.plans import sizes
from wedgework.sources.tables import ENDPOINT_LAYOUTS, AppendTable
from wedgework.streaming.follows import FollowTagger

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
TWO_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.leafNodeDefaultParallelism": 2,
}


def create_session(spark, conf: dict):
    session = spark.newSession()
    for name, value in (TWO_PARTITION_CONF | conf).items():
        session.conf.set(name, value)
    return session


def create_df(spark, records, *columns: str):
    return spark.createDataFrame(np.array(list(records), np.int64), list(columns))


def create_graph(spark, pairs) -> Graph:
    return Graph.from_pairs(create_df(spark, pairs, "src", "dst"))


def generate_clique_edges(count: int, size: int) -> list[tuple[int, int]]:
    return [
        pair
        for start in range(0, count * size, size)
        for pair in combinations(range(start, start + size), 2)
    ]


def generate_random_edges(num_vertices: int, num_edges: int) -> list[tuple[int, int]]:
    """Generate random edges between vertices with negative ids."""
    return random.Random(4).sample(
        list(combinations(range(-num_vertices, 0), 2)), num_edges
    )


def test_follow_tagger_deduplicates_events_across_table_parts(spark, tmp_path):
    session = create_session(spark, {settings.PART_ROWS: 4})
    tagger = FollowTagger(
        session,
        str(tmp_path),
        create_df(session, [(1, 2), (2, 3)], "user_id", "follower_id"),
    )
    for version, event_ids in enumerate([range(10), range(5, 15)], 1):
        tagger.apply(
            create_df(
                session,
                [(i, 1, 3) for i in event_ids],
                "event_id",
                "user_id",
                "follower_id",
            ),
            version,
        )
    assert_rows_equal(tagger.read(), [(i, 1, 3, 1, False) for i in range(15)])


def test_batch_neighborhood_includes_only_triangles_on_changed_edges(spark):
    session = create_session(
        spark,
        NO_BROADCAST_CONF
        | {settings.HOT_KEY_ROWS: 10, "spark.sql.shuffle.partitions": 8},
    )
    edges = set(generate_clique_edges(3, 20))
    toggled = {(0, 1), (1, 2), (5, 25), (6, 25), (41, 99), (42, 99), (97, 98)}
    neighborhood = changes.extract_neighborhood(
        create_df(session, edges, "u", "v"), create_df(session, toggled, "u", "v")
    )
    affected = (
        tri
        for tri in brute.triangles(brute.build_adjacency(edges | toggled))
        if toggled & {*combinations(tri, 2)}
    )
    assert_rows_equal(
        neighborhood.edges.select("u", "v"),
        toggled.union(*(combinations(tri, 2) for tri in affected)),
    )
    before, after = (
        brute.triangles(brute.build_adjacency(pairs))
        for pairs in (edges, edges ^ toggled)
    )
    expected = [(*tri, 1 if tri in after else -1) for tri in before ^ after]
    assert_rows_equal(
        sort_corner_ids(changes.toggled_triangles(neighborhood)), expected
    )


def test_peel_level_peak_memory_is_below_input_size():
    num_rows, rng = 200_000, np.random.default_rng(0)
    member = rng.integers(num_rows // 8, size=num_rows)
    neighbors = np.where(
        rng.random((2, num_rows)) < 0.5,
        member,
        rng.integers(num_rows // 4, size=(2, num_rows)),
    )
    ones = np.ones(num_rows, np.int64)
    columns = [
        4 * ones,
        0 * ones,
        member,
        rng.choice([2, 3, 4, 4, 4, 4], num_rows),
        ones,
        *neighbors,
    ]
    tracemalloc.start()
    peel_level(*columns)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < sum(column.nbytes for column in columns)


def test_count_butterflies_does_not_shuffle_individual_paths(spark, tmp_path):
    graph = directed_graph(
        create_df(
            create_session(spark, NO_BROADCAST_CONF),
            product(range(30), range(30, 50)),
            "src",
            "dst",
        )
    )
    expected = [
        (x, 29 * comb(20, 2), 0) if x < 30 else (x, 0, 19 * comb(30, 2))
        for x in range(50)
    ]
    with traffic(spark, tmp_path) as metrics:
        assert_rows_equal(count_butterflies(graph), expected)
    assert metrics["shuffled"] < 4500


def test_batch_spanning_all_table_parts_reads_each_edge_once(spark, tmp_path):
    session = create_session(spark, {settings.PART_ROWS: 100})
    table = AppendTable(session, str(tmp_path), "u long, v long", ENDPOINT_LAYOUTS)
    edges = generate_clique_edges(20, 4)
    table.append(0, create_df(session, edges, "u", "v"))
    assert_rows_equal(table.around(create_df(session, edges[::2], "u", "v")), edges)


def test_home_area_inference_reuses_one_edge_lookup_for_both_votes(spark, tmp_path):
    session = create_session(spark, NO_BROADCAST_CONF)
    graph = create_graph(session, generate_clique_edges(10, 20))
    accounts = session.range(200).selectExpr(
        "id AS account_id", "string(id div 20) AS home_area"
    )
    with traffic(spark, tmp_path) as metrics:
        actual = infer_home_areas(graph, accounts, str(tmp_path / "homes")).select(
            "account_id", "predicted_area"
        )
        assert_rows_equal(
            actual, [(account, str(account // 20)) for account in range(200)]
        )
    assert metrics["shuffled"] < 22_000


def test_social_circles_avoids_writing_endpoint_table_for_non_hub_vertices(
    spark, tmp_path
):
    pairs = [
        *generate_clique_edges(300, 4),
        *generate_random_edges(30, 120),
        *((-1, vertex) for vertex in range(101)),
    ]
    graph = create_graph(create_session(spark, {settings.HOT_KEY_ROWS: 50}), pairs)
    adj = brute.build_adjacency(pairs)
    circle_sizes = {
        ego: list(map(len, brute.components(brute.induced_subgraph(adj, adj[ego]))))
        for ego in adj
    }
    expected = [
        (ego, sum(sizes), len(sizes), sizes.count(1), max(sizes))
        for ego, sizes in circle_sizes.items()
    ]
    with traffic(spark, tmp_path) as metrics:
        assert_rows_equal(social_circles(graph), expected)
    assert metrics["written"] < 5500


def test_unfollows_are_matched_to_follows_without_extra_shuffle(spark, tmp_path):
    session = create_session(spark, NO_BROADCAST_CONF)
    pairs = generate_clique_edges(200, 3)
    graph = directed_graph(
        create_df(session, pairs + [pair[::-1] for pair in pairs], "src", "dst")
    )
    events = create_df(
        session, [(0, 1), (0, 1), (0, 7), (4, 4)], "user_id", "follower_id"
    )
    with traffic(spark, tmp_path) as metrics:
        actual = score_unfollow_risk(
            graph, events.selectExpr("*", "'unfollow' AS kind"), str(tmp_path / "risks")
        )
        assert_rows_equal(
            actual.filter("unfollowed").select("user_id", "follower_id"), [(0, 1)]
        )
    assert metrics["shuffled"] < 6500
