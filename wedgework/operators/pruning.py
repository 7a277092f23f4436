"""Iteratively prune edges with low triangle support, shuffling and writing only the removals in each iteration.

An edge is owned by its earlier endpoint in degree order, so ``a`` and ``b`` own the edges of a triangle ``a, b, c``.
Triangles are written once to the buckets of both owners, and an edge's support counts are stored in its owner's bucket.
Each iteration joins the weak edges (those below the minimum support) to their triangles, records the newly broken
triangles, and appends negative deltas to the support counts. Each edge and triangle is removed at most once, so the
total shuffle volume across all iterations is proportional to the number of triangles.

A hub can be ``b`` in very many triangles, so these are salted across several shards, identified by the ``home``
column. For any other vertex, ``home`` is the vertex id.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    when,
)

from wedgework.operators.graph import Graph, ordered_ends
from wedgework.operators.triangles import (
    closing_vertices,
    edges_with_candidates,
    neighbor_lists,
)
from wedgework.plans.buckets import BucketedTable, buckets_for, home_of, to_all_homes
from wedgework.plans.totals import union_all

# Target edges per bucket. A task hashes or sorts their adjacency lists and support counts in memory.
BUCKET_EDGES = 1_000_000

log = logging.getLogger(__name__)


def prune_edges(
    graph: Graph, min_support: int, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Return the edges left after at most ``max_iterations``, with their ``support``, and whether pruning converged."""
    spark = graph.edges.sparkSession
    num_buckets = buckets_for(spark, graph.edge_count, BUCKET_EDGES)

    def make_table(bucket_col: str) -> BucketedTable:
        return BucketedTable(spark, graph.key(bucket_col), num_buckets)

    with make_table("home") as by_a, make_table("home") as by_b, make_table(
        "home"
    ) as broken, make_table("vertex") as supports:
        with make_table("home") as adjacency:
            adjacency.append(
                _replicate_to_shards(
                    graph,
                    neighbor_lists(
                        graph, least_degree=min_support + 1, partitions=num_buckets
                    ),
                )
            )
            by_b.append(_find_triangles(graph, adjacency))
        by_a.append(by_a.send(by_b.rows.drop("home", "step"), col("a")))
        supports.append(_count_partial_support(graph, by_a.rows, by_b.rows))
        for _ in range(max_iterations):
            weak_lists = by_b.align(
                _weak_neighbor_lists(graph, supports.touched(), min_support), "home"
            )
            a_matches, b_matches = _triangles_on_weak_edges(
                graph, weak_lists, by_a.rows, "a"
            ), _triangles_on_weak_edges(graph, weak_lists, by_b.rows, "b")
            broken.append(union_all(a_matches, broken.send(b_matches, col("a"))))
            if not broken.added:
                return _edges(graph, supports.rows), True
            log.info("A wave hits %d triangles", broken.added)
            newly_broken = _newly_broken_triangles(graph, broken)
            decrements = _count_partial_support(
                graph, newly_broken, by_b.send(newly_broken, _shard_of_b(graph))
            )
            supports.append(decrements.withColumn("support", -col("support")))
        return _edges(graph, supports.rows), False


def _shard_of_b(graph: Graph) -> Column:
    return home_of("b", graph.profile.shards(graph.key("b")), ["a"])


def _replicate_to_shards(graph: Graph, adjacency: DataFrame) -> DataFrame:
    return to_all_homes(adjacency, "vertex", graph.profile.shards(graph.key("vertex")))


def _join_neighbor_lists(
    graph: Graph, df: DataFrame, adjacency: DataFrame, vertex_col: str
) -> DataFrame:
    """Join each row to the adjacency list of its ``vertex_col``, which is co-located by ``home``."""
    # Vertices can share a shard. Compare with XOR: an equality would become a join key and reshuffle the buckets.
    return df.join(adjacency.hint("shuffle_hash"), graph.key("home")).filter(
        f"{vertex_col} ^ vertex = 0"
    )


def _find_triangles(graph: Graph, adjacency: BucketedTable) -> DataFrame:
    """Return each edge ``a, b`` that starts a triangle, with its closing vertices (``thirds``), in a shard of ``b``."""
    edges = adjacency.send(
        edges_with_candidates(graph, adjacency.rows.filter("home = vertex")),
        _shard_of_b(graph),
    )
    joined = _join_neighbor_lists(graph, edges, adjacency.rows, "b").withColumn(
        "thirds", closing_vertices()
    )
    # Drop empty arrays with a generator, because a filter would make Spark recompute the intersection.
    return joined.selectExpr(
        *graph.key("home", "a", "b"),
        "explode(IF(size(thirds) > 0, array(thirds), NULL)) thirds",
    )


def _count_partial_support(graph: Graph, by_a: DataFrame, by_b: DataFrame) -> DataFrame:
    """Count partial ``support`` per edge ``vertex, neighbor`` from the same triangles sharded by ``a`` and by ``b``."""
    a_edges = by_a.selectExpr(
        "*", "a AS vertex", "posexplode(array(b) || thirds) AS (seat, neighbor)"
    )
    a_edges = a_edges.withColumn("support", expr("IF(seat = 0, size(thirds), 1)"))
    b_edges = by_b.selectExpr(
        "*", "b AS vertex", "explode(thirds) AS neighbor", "1 AS support"
    )
    key = graph.key("home", "vertex", "neighbor")
    support = F.sum("support").alias("support")
    return union_all(
        *(edges.groupBy(*key).agg(support).drop("home") for edges in (a_edges, b_edges))
    )


def _aggregate_support(graph: Graph, supports: DataFrame) -> DataFrame:
    """Sum ``support`` per edge and keep positive totals. Edges that were already pruned sum to zero."""
    return (
        supports.groupBy(*graph.key("vertex", "neighbor"))
        .agg(F.sum("support").alias("support"))
        .filter("support > 0")
    )


def _weak_neighbor_lists(
    graph: Graph, supports: DataFrame, min_support: int
) -> DataFrame:
    """Collect each vertex's neighbors on edges below ``min_support`` as ``weak``, replicated to all its shards."""
    weak_edges = _aggregate_support(graph, supports).filter(
        col("support") < min_support
    )
    return _replicate_to_shards(
        graph,
        weak_edges.groupBy(*graph.key("vertex")).agg(
            collect_list("neighbor").alias("weak")
        ),
    )


def _triangles_on_weak_edges(
    graph: Graph, weak_lists: DataFrame, triangles: DataFrame, vertex_col: str
) -> DataFrame:
    """Return the triangles with a weak edge owned by ``vertex_col``, including those already broken."""
    broken_thirds = array_intersect("thirds", "weak")
    if vertex_col == "a":
        broken_thirds = when(expr("array_contains(weak, b)"), col("thirds")).otherwise(
            broken_thirds
        )
    return _join_neighbor_lists(graph, triangles, weak_lists, vertex_col).select(
        *graph.key("home", "a", "b"), explode(broken_thirds).alias("c")
    )


def _newly_broken_triangles(graph: Graph, broken: BucketedTable) -> DataFrame:
    """Return the distinct triangles first broken in the latest iteration."""
    first_seen = (
        broken.touched()
        .groupBy(*graph.key("home", "a", "b", "c"))
        .agg(F.min("step").alias("step"))
    )
    return first_seen.filter(col("step") == broken.step).selectExpr(
        *graph.key("home", "a", "b"), "array(c) AS thirds"
    )


def _edges(graph: Graph, supports: DataFrame) -> DataFrame:
    return _aggregate_support(graph, supports).select(
        *graph.scope, *ordered_ends("vertex", "neighbor"), "support"
    )
