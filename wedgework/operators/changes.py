"""Incrementally compute how a batch of changes affects a graph's triangles, without a full recount."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, coalesce, col, explode, least, lit

from wedgework import settings
from wedgework.functions.arithmetic import indicator, total
from wedgework.operators.graph import Graph, both_directions, ordered_ends
from wedgework.operators.triangles import explode_rotations, triangles
from wedgework.plans.checkpoints import Checkpoint, materialize_counted
from wedgework.plans.sizes import table_bytes
from wedgework.plans.skew import count_keys, skew_aware_join, salted_join
from wedgework.plans.totals import add_sums, explode_variants, union_all

STORED = 0b01
MARKED = 0b10
# Above this many stored arcs per marked pair, hubs dominate and pruning their arcs is worth the extra scans.
MAX_ARCS_PER_MARKED_PAIR = 64
# Above this many stored arcs per marked pair, searching from the pairs is cheaper than listing all nearby triangles.
SEARCH_ARC_THRESHOLD = 8


def extract_neighborhood(edges: DataFrame, marked: DataFrame) -> Graph:
    """Return the subgraph of ``marked`` pairs and adjacent stored ``edges``, with ``flags`` for each edge's source.

    Both inputs are ``(u, v)`` with ``u < v`` and may contain duplicates. The subgraph includes every triangle that
    contains a marked pair. Stored edges are scanned once, and are not shuffled if the lookup vertices can be broadcast.
    """
    marked, pair_count = materialize_counted(
        marked.select("u", "v", lit(MARKED).alias("flags")).distinct()
    )
    arcs = both_directions(edges.select("u", "v"))
    incident_arcs, arc_count = materialize_counted(
        _filter_arcs_by_endpoint(
            arcs, _distinct_endpoints(marked), at_most=2 * pair_count
        )
    )
    hot_key_threshold = settings.hot_key_rows(edges.sparkSession)
    is_sparse = arc_count > max(SEARCH_ARC_THRESHOLD * pair_count, hot_key_threshold)
    stored = (
        _find_affected_edges(incident_arcs, marked, pair_count, arc_count)
        if is_sparse
        else None
    )
    if stored is None:
        if arc_count > max(MAX_ARCS_PER_MARKED_PAIR * pair_count, hot_key_threshold):
            incident_arcs = _prune_hub_arcs(incident_arcs, marked, pair_count)
        stored = incident_arcs.select(
            *ordered_ends("vertex", "neighbor"), lit(STORED).alias("flags")
        )
    return Graph.from_pairs(
        union_all(marked, stored), "u", "v", values=[bit_or("flags").alias("flags")]
    )


def _find_affected_edges(
    incident_arcs: DataFrame, marked: DataFrame, pair_count: int, max_wedges: int
) -> DataFrame | None:
    """Return the marked pairs and all edges that share a triangle with one.

    Each neighbor of a pair's lower-degree endpoint is looked up at the other endpoint. Returns ``None`` if this
    would require checking more than ``max_wedges`` wedges.
    """
    arcs = union_all(
        incident_arcs.withColumn("flags", lit(STORED)), both_directions(marked)
    )
    degrees, profile = count_keys(arcs, ["vertex"], "degree")
    oriented_pairs = profile.lookup_each(
        marked, degrees, ["vertex"], ["u", "v"]
    ).selectExpr(
        "IF(u_degree <= v_degree, u, v) AS vertex",
        "IF(u_degree <= v_degree, v, u) AS far",
        "least(u_degree, v_degree) AS wedges",
    )
    checkpoint = Checkpoint(oriented_pairs, wedges=total("wedges"))
    if checkpoint.metrics["wedges"] > max_wedges:
        return None
    endpoints = checkpoint.rows.drop("wedges")
    wedges = profile.lookup(
        arcs,
        endpoints,
        ["vertex"],
        spread=["neighbor"],
        size=table_bytes(endpoints, pair_count),
    )
    closing_arcs = arcs.selectExpr("vertex AS far", "neighbor", "flags AS far_flags")
    join_keys = ["far", "neighbor"]
    shards = (
        least(*(profile.shards([key]) for key in join_keys)) if profile.hot else None
    )
    size = table_bytes(closing_arcs, profile.rows)
    joined = salted_join(
        wedges,
        closing_arcs,
        join_keys,
        size=size,
        shards=shards,
        spread=["vertex"],
        how="left",
    )
    edge_variants = (
        {"u": end, "v": "neighbor", "flags": flags}
        for end, flags in (("vertex", "flags"), ("far", "far_flags"))
    )
    return joined.filter("far_flags IS NOT NULL OR neighbor = far").select(
        explode_variants(*edge_variants)
    )


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("u", "v"))).distinct()


def _filter_arcs_by_endpoint(
    arcs: DataFrame, vertices: DataFrame, at_most: int, end: str = "vertex"
) -> DataFrame:
    size = table_bytes(vertices, at_most)
    return skew_aware_join(
        arcs,
        vertices.toDF(end),
        [end],
        size=size,
        spread=["vertex", "neighbor"],
        how="left_semi",
    )


def _prune_hub_arcs(
    incident_arcs: DataFrame, marked: DataFrame, pair_count: int
) -> DataFrame:
    """Keep only arcs to vertices that could complete a triangle with a marked pair.

    Candidates are the marked vertices and the neighbors of each pair's lower-degree endpoint. Without pruning, a
    single new follower of a hub would pull all of the hub's edges into the batch.
    """
    degrees, profile = count_keys(incident_arcs, ["vertex"], "degree")
    pairs = marked
    size = table_bytes(degrees, profile.keys)
    for end in "uv":
        endpoint_degrees = degrees.toDF(end, f"{end}_degree")
        pairs = skew_aware_join(
            pairs, endpoint_degrees, [end], size=size, spread=["u", "v"], how="left"
        )
    low_degree_endpoints = (
        pairs.fillna(0).selectExpr("IF(u_degree <= v_degree, u, v)").distinct()
    )
    low_degree_arcs = _filter_arcs_by_endpoint(
        incident_arcs, low_degree_endpoints, at_most=pair_count
    ).toDF("u", "v")
    candidates, candidate_count = materialize_counted(
        _distinct_endpoints(union_all(low_degree_arcs, marked))
    )
    return _filter_arcs_by_endpoint(
        incident_arcs, candidates, at_most=candidate_count, end="neighbor"
    )


def is_stored(flags: str) -> Column:
    """Return whether an edge from ``extract_neighborhood`` exists in the stored graph."""
    return col(flags) != MARKED


def _on_all_sides(predicate: Callable[[str], Column]) -> Column:
    return predicate("ab") & predicate("ac") & predicate("bc")


def added_triangles(neighborhood: Graph) -> DataFrame:
    """Return the triangles created by adding the marked pairs to the stored graph."""
    return (
        triangles(neighborhood, "flags")
        .filter(~_on_all_sides(is_stored))
        .select("a", "b", "c")
    )


def toggled_triangles(neighborhood: Graph) -> DataFrame:
    """Return the triangles added (``change`` = 1) or removed (``change`` = -1) by toggling each marked pair."""
    change = indicator(
        _on_all_sides(lambda edge: col(edge) != STORED | MARKED)
    ) - indicator(_on_all_sides(is_stored))
    return (
        triangles(neighborhood, "flags")
        .select("a", "b", "c", change.alias("change"))
        .filter("change != 0")
    )


def common_neighbors(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the ``common_neighbors`` of each distinct pair ``(u, v)`` and flag whether it is ``already_linked``."""
    neighborhood = extract_neighborhood(edges, pairs)
    shared_neighbors = (
        explode_rotations(triangles(neighborhood, "flags"))
        .filter(is_stored("ab") & is_stored("ac") & (col("bc") != STORED))
        .select(*ordered_ends("b", "c"), lit(1).alias("common_neighbors"))
    )
    query_pairs = neighborhood.edges.filter(col("flags") != STORED).select(
        "u", "v", is_stored("flags").alias("already_linked")
    )
    return add_sums(query_pairs, ["u", "v"], shared_neighbors)


def vertex_removal_impact(graph: Graph, removed: DataFrame) -> DataFrame:
    """Count the edges and triangles lost and retained by each remaining neighbor of the ``removed`` vertices."""
    graph.require_single()
    removal_flags = (
        removed.toDF("vertex").distinct().withColumn("is_removed", lit(True))
    )
    flagged = graph.with_vertex_values(removal_flags)
    lost_edges = graph.neighbor_values(
        flagged.vertices.filter("is_removed").select("vertex")
    )
    is_lost = indicator(coalesce("a_value", "b_value", "c_value"))
    vertex_triangles = triangles(flagged, vertex_value="is_removed").select(
        explode(array("a", "b", "c")).alias("vertex"),
        is_lost.alias("triangles_lost"),
        (1 - is_lost).alias("triangles_left"),
    )
    return (
        add_sums(
            flagged.vertices,
            ["vertex"],
            lost_edges.selectExpr("vertex", "1 AS edges_lost"),
            vertex_triangles,
        )
        .filter("is_removed IS NULL AND edges_lost > 0")
        .selectExpr(
            "vertex",
            "edges_lost",
            "triangles_lost",
            "degree - edges_lost AS edges_left",
            "triangles_left",
        )
    )
