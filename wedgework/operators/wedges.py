"""Adjacency lists, wedges and closure counts in id order.

A wedge is two canonical edges ``(apex, u)`` and ``(apex, v)`` with ``u < v``. It is closed if
``(u, v)`` is an edge, so each triangle is one closed wedge, attributed to its two largest ids. A hub with
a small id has quadratically many wedges, so check ``wedge_costs`` before enumerating them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from wedgework.functions.arithmetic import to_long_checked, pair_count, decimal_sum
from wedgework.functions.text import join_with_commas
from wedgework.operators.graph import Graph, SelfLoops, canonical_edges
from wedgework.operators.triangles import (
    count_stored_triangles,
    sort_corner_ids,
    triangles,
)
from wedgework.plans.checkpoints import materialize_counted
from wedgework.plans.sizes import fits_in_broadcast, table_bytes
from wedgework.plans.tiles import combinations
from wedgework.plans.totals import add_sums, explode_variants, union_all

# Text format constants: the key of every count record, and the sentinel apex that marks an edge record.
RESULT_KEY = "result"
EDGE_MARKER = -1


def adjacency_pages(edges: DataFrame) -> DataFrame:
    """Return each ``u``'s higher-id ``neighbors`` as sorted arrays covering disjoint id ranges.

    The edges are range-partitioned, so a hub's list is sorted by many tasks and spans many rows.
    """
    partitioned_edges = (
        edges.select("u", "v")
        .repartitionByRange("u", "v")
        .withColumn("page", spark_partition_id())
    )
    return partitioned_edges.groupBy("u", "page").agg(
        sort_array(collect_list("v")).alias("neighbors")
    )


def forward_adjacency(edges: DataFrame) -> DataFrame:
    """Return one row per ``u`` with its ``forward_degree`` and higher-id ``neighbors`` as a comma-separated string.

    Edges ``(u, v)`` are deduplicated. Use ``adjacency_pages`` if a list may be too long for a single value.
    """
    adjacency = edges.groupBy("u").agg(sort_array(collect_set("v")).alias("ids"))
    degree = size("ids").cast("long").alias("forward_degree")
    return adjacency.select(
        "u", degree, join_with_commas(col("ids")).alias("neighbors")
    )


def wedges(edges: DataFrame) -> DataFrame:
    """List all wedges ``(apex, u, v)`` of materialized canonical edges. A self-loop yields wedges with ``apex = u``."""
    apex_edges = edges.select(col("u").alias("apex"), col("v").alias("end"))
    return combinations(apex_edges, ["apex"], "end", ["u", "v"])


def edge_wedge_records(edges: DataFrame) -> DataFrame:
    """Union wedges and edges as ``(apex, u, v)``. Edges have a null apex, which cannot collide with a vertex id."""
    return union_all(wedges(edges), edges.select("u", "v"))


def pair_stats(records: DataFrame, pair_cols: Sequence[str] = ("u", "v")) -> DataFrame:
    """Aggregate ``edge_wedge_records`` into a ``wedge_count`` and an ``is_edge`` flag per vertex pair."""
    return records.groupBy(*pair_cols).agg(
        count("apex").alias("wedge_count"), bool_or(isnull("apex")).alias("is_edge")
    )


def count_closed_wedges(
    records: DataFrame, pair_cols: Sequence[str] = ("u", "v")
) -> DataFrame:
    """Count the wedges ``closed`` by each edge in ``edge_wedge_records``."""
    return (
        pair_stats(records, pair_cols)
        .filter("is_edge")
        .select(*pair_cols, col("wedge_count").alias("closed"))
    )


def count_stored_closed_wedges(records: DataFrame) -> DataFrame:
    """Run ``count_closed_wedges`` on materialized records.

    If the edges are small enough to broadcast, open wedges are filtered out before the shuffle.
    """
    edges = records.filter("apex IS NULL").select("u", "v")
    if fits_in_broadcast(edges, table_bytes(edges, edges.count())):
        records = records.join(broadcast(edges), ["u", "v"], "left_semi")
    return count_closed_wedges(records)


def edge_closures(graph: Graph) -> DataFrame:
    """Compute the ``count_closed_wedges`` result for a graph with no self-loops, without enumerating wedges."""
    partial_counts = sort_corner_ids(triangles(graph)).selectExpr(
        *graph.scope, "b AS u", "c AS v", "1 AS closed"
    )
    return add_sums(graph.edges, graph.key("u", "v"), partial_counts)


def to_result_records(counts: DataFrame, count_col: str) -> DataFrame:
    """Convert a count column to ``(key, value)`` records with the constant key ``result``."""
    return counts.select(lit(RESULT_KEY).alias("key"), col(count_col).alias("value"))


def sum_by_key(records: DataFrame) -> DataFrame:
    """Sum ``value`` by ``key`` as ``total``. Map-side partial aggregation means a hot key adds no extra cost."""
    return records.groupBy("key").agg(
        to_long_checked(decimal_sum("value")).alias("total")
    )


def labelled_total(
    pairs: DataFrame, src: str = "src", dst: str = "dst", self_loops: SelfLoops = "drop"
) -> DataFrame:
    """Return the total closed wedge count as a ``("result", total)`` row, without enumerating wedges.

    The result is empty if there are no pairs; a single self-loop counts as a pair in either mode.
    """
    edges, edge_count = materialize_counted(
        canonical_edges(pairs, src, dst, self_loops="keep")
    )
    totals = to_result_records(
        count_stored_triangles(edges, self_loops), "triangles"
    ).toDF("key", "total")
    return totals.filter(lit(edge_count > 0))


def wedge_costs(graph: Graph) -> DataFrame:
    """Compute the graph's wedge counts under id ordering and degree ordering, using only degrees."""
    degree_order_apex = expr("IF(u_degree <= v_degree, u, v)")
    apexes = explode_variants(
        {"vertex_order": lit("id"), "vertex": "u"},
        {"vertex_order": lit("degree"), "vertex": degree_order_apex},
    )
    max_forward_entry = F.min(struct(-col("forward"), "vertex"))
    return (
        graph.with_end_degrees(graph.edges)
        .select(*graph.scope, apexes)
        .groupBy(*graph.key("vertex_order", "vertex"))
        .agg(count("*").alias("forward"))
        .groupBy(*graph.key("vertex_order"))
        .agg(
            F.sum("forward").alias("edges"),
            F.sum(pair_count("forward")).alias("wedges"),
            F.max("forward").alias("max_forward"),
            max_forward_entry["vertex"].alias("heaviest_vertex"),
        )
    )
