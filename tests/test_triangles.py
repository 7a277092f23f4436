"""Tests for edge, wedge and triangle counts on known and random graphs."""

from itertools import combinations
from math import comb

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import MAX_ID, MIN_ID
from wedgework import Graph, canonical_edges, count_triangles, triangle_count, triangles
from wedgework.operators import wedges
from wedgework.operators.clustering import hub_removal
from wedgework.operators.triangles import explode_rotations, sort_corner_ids

# (input lines, edges, wedges, closed wedges, triangles). All counts except triangles include self-loops.
KNOWN_GRAPHS = {
    "empty": ("", 0, 0, 0, 0),
    "single_edge": ("1 2", 1, 0, 0, 0),
    "duplicates": ("1 2; 2 1; 1 2; 2 3; 3 2; 3 1", 3, 1, 1, 1),
    "square": ("1 2; 2 3; 3 4; 4 1", 4, 1, 0, 0),
    "diamond_with_tail": ("1 3; 3 1; 1 4; 1 5; 2 3; 4 2; 3 4", 6, 4, 2, 2),
    "star_with_small_hub": ("0 1; 0 2; 0 3; 0 4", 4, 6, 0, 0),
    "star_with_large_hub": ("9 1; 9 2; 9 3; 9 4", 4, 0, 0, 0),
    "numeric_order": ("2 10; 10 9; 9 2; 2 100", 4, 3, 1, 1),
    "loop_only": ("1 1", 1, 0, 0, 0),
    "loop_on_smaller_end": ("1 1; 1 2", 2, 1, 1, 0),
    "loop_on_larger_end": ("1 2; 2 2", 2, 0, 0, 0),
    "triangle_with_loop": ("1 1; 1 2; 2 3; 1 3", 4, 3, 3, 1),
    "minus_one_as_apex": ("-1 2; -1 3; 2 3", 3, 1, 1, 1),
    "minus_one_is_no_edge_mark": ("-1 2; -1 3; 1 2; 1 3", 4, 2, 0, 0),
}


def create_string_pairs_df(spark, lines: str):
    """Create a DataFrame of pairs with string ids, which must still be compared numerically."""
    return spark.createDataFrame(
        [line.split() for line in lines.split(";") if line], "src string, dst string"
    )


@pytest.mark.parametrize("name", KNOWN_GRAPHS)
def test_known_graphs(spark, name):
    lines, edge_count, wedge_count, closed_count, expected_triangles = KNOWN_GRAPHS[
        name
    ]
    pairs = create_string_pairs_df(spark, lines)
    stats = rows(
        wedges.pair_stats(
            wedges.edge_wedge_records(canonical_edges(pairs, self_loops="keep"))
        )
    )
    assert sum(is_edge for *_, is_edge in stats) == edge_count
    assert sum(count for *_, count, _ in stats) == wedge_count
    assert sum(count for *_, count, is_edge in stats if is_edge) == closed_count
    assert rows(triangle_count(pairs, self_loops="keep")) == [(closed_count,)]
    assert rows(triangle_count(pairs)) == [(expected_triangles,)]


def test_each_step_from_pairs_to_total(spark):
    edges = canonical_edges(
        create_string_pairs_df(spark, KNOWN_GRAPHS["diamond_with_tail"][0])
    )
    assert_rows_equal(edges, [(1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (3, 4)])
    assert_rows_equal(
        wedges.forward_adjacency(edges), [(1, 3, "3,4,5"), (2, 2, "3,4"), (3, 1, "4")]
    )
    assert_rows_equal(
        wedges.wedges(edges), [(1, 3, 4), (1, 3, 5), (1, 4, 5), (2, 3, 4)]
    )
    closures = wedges.count_closed_wedges(wedges.edge_wedge_records(edges))
    assert_rows_equal(
        closures, [(1, 3, 0), (1, 4, 0), (1, 5, 0), (2, 3, 0), (2, 4, 0), (3, 4, 2)]
    )
    assert_rows_equal(wedges.edge_closures(Graph.over(edges)), rows(closures))
    assert_rows_equal(
        wedges.sum_by_key(wedges.to_result_records(closures, "closed")), [("result", 2)]
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_sum_by_key_raises_only_when_final_sum_overflows(request, session):
    values = [
        ("fits", MAX_ID),
        ("fits", MAX_ID),
        ("fits", MIN_ID),
        ("too_large", MAX_ID),
        ("too_large", 1),
    ]
    records = (
        request.getfixturevalue(session)
        .createDataFrame(values, "key string, value long")
        .coalesce(1)
    )
    assert_rows_equal(
        wedges.sum_by_key(records.filter("key = 'fits'")), [("fits", MAX_ID - 1)]
    )
    with pytest.raises(Exception, match="64 bits"):
        wedges.sum_by_key(records).collect()


def test_hub_adjacency_list_is_sorted_across_pages(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = session.range(1, 2000).selectExpr("0L AS u", "id AS v")
    assert wedges.adjacency_pages(edges).count() > 1
    assert_rows_equal(
        wedges.forward_adjacency(edges), [(0, 1999, ",".join(map(str, range(1, 2000))))]
    )


def test_null_ids_do_not_create_self_loops(spark):
    pairs = spark.createDataFrame([(None, 3), (3, None), (4, 4)], "src long, dst long")
    assert_rows_equal(canonical_edges(pairs, self_loops="keep"), [(4, 4)])


def test_rejects_unknown_self_loop_mode(spark):
    with pytest.raises(ValueError, match="self_loops"):
        triangle_count(create_string_pairs_df(spark, "1 2"), self_loops="ignore")


def test_single_graph_operators_reject_scoped_graphs(spark):
    pairs = spark.createDataFrame([(1, 1, 2)], "part long, src long, dst long")
    with pytest.raises(ValueError, match="single graph"):
        hub_removal(Graph.from_pairs(pairs, scope=["part"]))


def test_complete_graphs(spark):
    pairs = [
        (size, *pair) for size in range(3, 40) for pair in combinations(range(size), 2)
    ]
    graph = Graph.from_pairs(
        spark.createDataFrame(pairs, "size long, src long, dst long"), scope=["size"]
    )
    assert_rows_equal(
        count_triangles(graph), [(size, comb(size, 3)) for size in range(3, 40)]
    )


def test_rotations_keep_edge_and_vertex_attributes_aligned(strained, odd_dir):
    adjacency = brute.read_follow_graph(odd_dir)
    edges = [(u, v, f"{u}|{v}") for u, v in brute.supports(adjacency)]
    graph = Graph.over(strained.createDataFrame(edges, "u long, v long, tag string"))
    rotations = explode_rotations(triangles(graph, "tag", "degree")).collect()
    assert len({(row.a, frozenset((row.b, row.c))) for row in rotations}) == 3 * len(
        brute.triangles(adjacency)
    )
    for row in rotations:
        assert all(
            row[f"{corner}_value"] == len(adjacency[row[corner]]) for corner in "abc"
        )
        assert all(
            row[x + y] == "{}|{}".format(*sorted((row[x], row[y])))
            for x, y in combinations("abc", 2)
        )


_IDS = st.sampled_from([MIN_ID, -2, -1, 0, 1, 2, 2**32, MAX_ID])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    graphs=st.lists(
        st.lists(st.tuples(_IDS, _IDS), min_size=8, max_size=30),
        min_size=10,
        max_size=10,
    )
)
def test_random_graphs_against_brute_force(strained, graphs):
    pairs = [
        (graph_id, *pair) for graph_id, graph in enumerate(graphs) for pair in graph
    ]
    scoped = Graph.from_pairs(
        strained.createDataFrame(pairs, "number long, src long, dst long"),
        scope=["number"],
    )
    triangle_sets = [brute.triangles(brute.build_adjacency(graph)) for graph in graphs]
    expected = [
        (graph_id, *tri)
        for graph_id, triangle_set in enumerate(triangle_sets)
        for tri in triangle_set
    ]
    assert_rows_equal(sort_corner_ids(triangles(scoped)), expected)
