"""Exact triangle counting and listing by intersecting degree-ordered adjacency lists.

Vertices are ordered by degree, then id, and each keeps only its forward neighbours (those later in the
order). With ``m`` edges, each list has at most ``sqrt(2m)`` entries, regardless of degree skew. A triangle
``a, b, c`` in that order is found once, as a common forward neighbour ``c`` of ``a`` and ``b``, so wedges
are never materialized as rows (Schank and Wagner 2005; Suri and Vassilvitskii 2011).
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wedgework.functions.arithmetic import total
from wedgework.operators.graph import (
    Graph,
    SelfLoops,
    canonical_edges,
    keeps_loops,
    ordered_ends,
)
from wedgework.plans.checkpoints import materialize
from wedgework.plans.sizes import SizedTable, with_join_hint, materialize_sized
from wedgework.plans.skew import KeyProfile, count_keys, repartition_for_fanout
from wedgework.plans.totals import add_sums, explode_variants, sum_columns

CORNERS = ("a", "b", "c")
SIDES = ("ab", "ac", "bc")
# Vertex and edge column mapping for one cyclic rotation of a triangle.
_ROTATION = {"a": "b", "b": "c", "c": "a", "ab": "bc", "bc": "ac", "ac": "ab"}


def materialize_forward_neighbors(
    graph: Graph, edge_value: str | None = None, vertex_value: str | None = None
) -> SizedTable:
    """Materialize each ``vertex``'s forward neighbours, in degree order, as the array ``later``.

    Vertices with no forward neighbours have no row. Degree-1 vertices cannot be in a cycle and are excluded.
    ``edge_value`` adds the parallel array ``edge_values``. ``vertex_value`` adds the parallel array
    ``vertex_values`` and the vertex's ``own_value``.
    """
    return materialize_sized(neighbor_lists(graph, edge_value, vertex_value))


def neighbor_lists(
    graph: Graph,
    edge_value: str | None = None,
    vertex_value: str | None = None,
    *,
    least_degree: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """Lazily build forward adjacency lists among vertices with ``degree >= least_degree``, hash-partitioned by vertex."""
    value_cols = [col(vertex_value).alias("value")] if vertex_value else []
    vertices = graph.vertices.filter(col("degree") >= least_degree).select(
        *graph.key("vertex", "degree"), *value_cols
    )
    edges = graph.lookup_ends(graph.edges, vertices)
    u_precedes_v = col("u_degree") <= col("v_degree")

    def select_by_order(if_u_first: str, if_v_first: str) -> Column:
        return when(u_precedes_v, col(if_u_first)).otherwise(col(if_v_first))

    vertex_cols = {"vertex": select_by_order("u", "v")}
    neighbor_cols = {"later": select_by_order("v", "u")}
    if edge_value:
        neighbor_cols["edge_values"] = col(edge_value)
    if vertex_value:
        vertex_cols["own_value"] = select_by_order("u_value", "v_value")
        neighbor_cols["vertex_values"] = select_by_order("v_value", "u_value")
    entry = struct(
        greatest("u_degree", "v_degree"),
        *(value.alias(name) for name, value in neighbor_cols.items()),
    )
    entries = edges.select(
        *graph.scope,
        *(value.alias(name) for name, value in vertex_cols.items()),
        entry.alias("entry"),
    )
    key_cols = graph.key("vertex")
    return (
        (
            entries.repartition(partitions, *key_cols)
            if partitions
            else repartition_for_fanout(entries, key_cols, graph.edge_count)
        )
        .groupBy(*graph.key(*vertex_cols))
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(
            *graph.key(*vertex_cols),
            *(col(f"entries.{name}").alias(name) for name in neighbor_cols),
        )
    )


def edges_with_lists(
    graph: Graph,
    adjacency: SizedTable,
    by_id: bool = False,
    skipping: SizedTable | None = None,
) -> DataFrame:
    """Join each degree-ordered edge ``a, b`` that can start a triangle to the ``adjacency`` row of ``b``.

    ``candidates`` contains the neighbours of ``a`` after ``b``. With ``by_id``, the arrays of ``b`` are
    sorted by neighbour id. Edges whose ``a`` is in ``skipping`` are excluded.
    """
    source_lists = adjacency.rows
    if skipping:
        source_lists = source_lists.join(
            with_join_hint(*skipping).toDF(*graph.key("vertex")),
            graph.key("vertex"),
            "left_anti",
        )
    candidate_edges = edges_with_candidates(graph, source_lists)
    target_lists = adjacency.rows
    if by_id:
        array_cols = [
            name
            for name in ("later", "edge_values", "vertex_values")
            if name in target_lists.columns
        ]
        entries = target_lists.withColumn(
            "entries", sort_array(arrays_zip(*array_cols))
        )
        target_lists = entries.withColumns(
            {name: col("entries")[name] for name in array_cols}
        ).drop("entries")
    return graph.lookup(
        candidate_edges, target_lists, "b", spread=["a"], size=adjacency.size
    )


def edges_with_candidates(graph: Graph, adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into edges ``a, b`` with ``candidates``, ready for the join in ``edges_with_lists``."""
    position = col("position")

    def slice_after_b(array_col: str) -> Column:
        return F.slice(array_col, position + 2, size(array_col))

    columns = {"a": col("vertex"), "b": col("b"), "candidates": slice_after_b("later")}
    if "edge_values" in adjacency.columns:
        columns |= {
            "ab": get("edge_values", position),
            "candidate_values": slice_after_b("edge_values"),
        }
    if "own_value" in adjacency.columns:
        columns["a_value"] = col("own_value")
    return (
        adjacency.select("*", posexplode("later").alias("position", "b"))
        .filter(position + 1 < size("later"))
        .select(*graph.scope, *(value.alias(name) for name, value in columns.items()))
    )


def closing_vertices() -> Column:
    """Return the ``candidates`` that are also forward neighbours of ``b``."""
    return array_intersect("later", "candidates")


def triangles(
    graph: Graph, edge_value: str | None = None, vertex_value: str | None = None
) -> DataFrame:
    """List each triangle once, as ``(a, b, c)`` in degree order.

    ``edge_value`` names an edge column to return as ``ab``, ``ac`` and ``bc``.
    ``vertex_value`` names a vertex column to return as ``a_value``, ``b_value`` and
    ``c_value``. Both are embedded in the adjacency lists to avoid further joins.
    """
    adjacency = materialize_forward_neighbors(graph, edge_value, vertex_value)
    columns = graph.key("a", "b", "c")
    if not (edge_value or vertex_value):
        return (
            edges_with_lists(graph, adjacency)
            .withColumn("c", explode(closing_vertices()))
            .select(columns)
        )
    if edge_value:
        columns += [
            "ab",
            expr("get(candidate_values, in_a) AS ac"),
            expr("get(edge_values, in_b) AS bc"),
        ]
    if vertex_value:
        columns += [
            "a_value",
            expr("own_value AS b_value"),
            expr("get(vertex_values, in_b) AS c_value"),
        ]
    max_list_length = min(graph.profile.largest, isqrt(2 * graph.edge_count))
    return _locate_candidates(
        edges_with_lists(graph, adjacency, by_id=True), max_list_length
    ).select(columns)


def _locate_candidates(candidate_edges: DataFrame, max_list_length: int) -> DataFrame:
    """Binary-search ``later`` and return one row per closing vertex ``c``, with its indices ``in_a`` and ``in_b``."""
    df = candidate_edges.selectExpr(
        "*", "posexplode(candidates) AS (in_a, c)", "0 AS in_b"
    )
    for bit in reversed(range(max_list_length.bit_length())):
        df = df.withColumn(
            "in_b",
            expr(f"IF(get(later, in_b | {1 << bit}) <= c, in_b | {1 << bit}, in_b)"),
        )
    # Filter with a generator, because Spark would inline every search step into a filter predicate.
    return df.withColumn(
        "in_b", expr("explode(IF(get(later, in_b) = c, array(in_b), NULL))")
    )


def explode_rotations(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into its three rotations, so each vertex is ``a`` once and each edge is ``b, c`` once."""
    rotation = _ROTATION | {
        f"{corner}_value": f"{_ROTATION[corner]}_value" for corner in CORNERS
    }
    identity = {name: name for name in triangles_df.columns if name in rotation}
    rotated_once = {name: rotation[name] for name in identity}
    rotated_twice = {name: rotation[rotation[name]] for name in identity}
    return triangles_df.select(
        *(name for name in triangles_df.columns if name not in rotation),
        explode_variants(identity, rotated_once, rotated_twice),
    )


def sort_corner_ids(triangles_df: DataFrame) -> DataFrame:
    """Sort the vertex ids so that ``a < b < c``. Other columns are not reordered to match."""
    a, b, c = col("a"), col("b"), col("c")
    return triangles_df.withColumns(
        {"a": least(a, b, c), "b": median_of_three(a, b, c), "c": greatest(a, b, c)}
    )


def median_of_three(
    first: Column | str, second: Column | str, third: Column | str
) -> Column:
    """Return the median of three values."""
    return greatest(least(first, second), least(greatest(first, second), third))


def count_triangles(graph: Graph, adjacency: SizedTable | None = None) -> DataFrame:
    """Count ``triangles``, returning one row, or one per scope with an edge that can start a triangle.

    Pass ``adjacency`` to reuse forward adjacency lists built with any consistent vertex ordering.
    """
    candidate_edges = edges_with_lists(
        graph, adjacency or materialize_forward_neighbors(graph)
    )
    return candidate_edges.groupBy(*graph.scope).agg(
        total(size(closing_vertices())).alias("triangles")
    )


def count_stored_triangles(
    edges: DataFrame, self_loops: SelfLoops = "drop"
) -> DataFrame:
    """Compute ``triangle_count`` from materialized canonical edges, which may include self-loops."""
    include_loops = keeps_loops(self_loops)
    graph = Graph.over(edges.filter("u < v"))
    if not include_loops:
        return count_triangles(graph)
    loop_vertices, size_bytes = materialize_sized(edges.filter("u = v").select("u"))
    loop_wedges = graph.lookup(
        graph.edges, loop_vertices, "u", spread=["v"], how="left_semi", size=size_bytes
    )
    return sum_columns(
        [], count_triangles(graph), loop_wedges.selectExpr("1 AS triangles")
    )


def triangle_count(
    pairs: DataFrame, src: str = "src", dst: str = "dst", self_loops: SelfLoops = "drop"
) -> DataFrame:
    """Return the exact number of ``triangles`` in raw id pairs as a single row, with 0 for empty input.

    With ``self_loops="keep"``, count closed wedges instead: a self-loop makes a vertex its own
    neighbour, which closes one wedge with each of its higher-id neighbours.
    """
    return count_stored_triangles(
        materialize(canonical_edges(pairs, src, dst, self_loops=self_loops)), self_loops
    )


def explode_corner_counts(
    triangles_df: DataFrame, *passthrough_cols: str, name: str = "triangles"
) -> DataFrame:
    """Explode each triangle into one ``(vertex, 1)`` row per vertex, for aggregation."""
    return triangles_df.select(
        *passthrough_cols, explode(array(*CORNERS)).alias("vertex"), lit(1).alias(name)
    )


def explode_side_counts(triangles_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each triangle into one ``(u, v, support)`` row per edge, with a support of 1, for aggregation."""
    return explode_rotations(triangles_df).select(
        *passthrough_cols, *ordered_ends("b", "c"), lit(1).alias("support")
    )


def count_corners(triangles_df: DataFrame) -> tuple[DataFrame, KeyProfile]:
    """Return materialized ``triangles`` counts per ``vertex`` and the skew profile for joining triangles on a vertex.

    The graph's degree profile is unsuitable for that join: a vertex can be in most triangles without being a hub.
    """
    return count_keys(explode_corner_counts(triangles_df), ["vertex"], "triangles")


def vertex_triangles(graph: Graph, adjacency: SizedTable | None = None) -> DataFrame:
    """Return the vertex table with the number of ``triangles`` containing each vertex.

    Each endpoint of an edge gets one pre-aggregated count for all triangles starting at that edge.
    Pass ``adjacency`` to reuse forward adjacency lists built with any consistent vertex ordering.
    """
    partial_counts = (
        edges_with_lists(graph, adjacency or materialize_forward_neighbors(graph))
        .withColumn("thirds", closing_vertices())
        .withColumn("found", size("thirds"))
        .selectExpr(
            *graph.key("found"), "posexplode(array(a, b) || thirds) AS (seat, vertex)"
        )
        .selectExpr(*graph.key("vertex"), "IF(seat < 2, found, 1) AS triangles")
    )
    return add_sums(
        graph.vertices, graph.key("vertex"), partial_counts.filter("triangles > 0")
    )


def edge_triangles(graph: Graph, *metric_dfs: DataFrame) -> DataFrame:
    """Return the edge table with each edge's ``support``: the number of triangles containing it.

    Non-key columns of ``metric_dfs`` are summed by ``(u, v)`` in the same shuffle; non-edge pairs are dropped.
    """
    key_cols = graph.key("u", "v")
    partial_counts = explode_side_counts(triangles(graph), *graph.scope)
    if not metric_dfs:
        return add_sums(graph.edges, key_cols, partial_counts)
    edges = graph.edges.withColumn("_is_edge", lit(True))
    return (
        add_sums(edges, key_cols, partial_counts, *metric_dfs)
        .filter("_is_edge")
        .drop("_is_edge")
    )
