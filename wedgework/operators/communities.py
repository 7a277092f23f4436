"""Triangle-based community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, when

from wedgework.operators.components import connected_components
from wedgework.operators.graph import Graph, both_directions
from wedgework.operators.triangles import edge_triangles, triangles
from wedgework.plans.checkpoints import materialize
from wedgework.plans.skew import with_key_totals
from wedgework.plans.totals import union_all


def clique_percolation_communities(graph: Graph) -> DataFrame:
    """Find overlapping communities of triangles connected by shared edges (Palla et al. 2005).

    Returns one row per community and ``vertex``, with the vertex's number of ``triangles`` in it. A community
    is identified by its smallest edge, ``(community_u, community_v)``.
    """
    graph.require_single()
    indexed_graph = graph.with_edge_ids()
    triangle_edges = materialize(
        triangles(indexed_graph, "edge_id").select("ab", "ac", "bc")
    )
    edge_components = connected_components(
        triangle_edges.selectExpr("explode(array(ab, ac)) AS u", "bc AS v")
    )
    supports = (
        triangle_edges.selectExpr("explode(array(ab, ac, bc)) AS edge_id")
        .groupBy("edge_id")
        .count()
    )
    edges = materialize(
        indexed_graph.edges.join(supports, "edge_id").join(
            edge_components.toDF("edge_id", "component"), "edge_id"
        )
    )
    min_edge = F.min(struct("u", "v"))
    community_id_cols = min_edge["u"].alias("community_u"), min_edge["v"].alias(
        "community_v"
    )
    # Halve the sum, because each triangle at a vertex counts towards the support of two of its edges.
    return (
        both_directions(
            with_key_totals(
                edges, ["component"], "edges", *community_id_cols, spread=["edge_id"]
            )
        )
        .groupBy("community_u", "community_v", "vertex")
        .agg(expr("sum(count) div 2").alias("triangles"))
    )


def shared_neighbor_clusters(
    graph: Graph, min_similarity: float = 0.5, min_core_edges: int = 3
) -> DataFrame:
    """Assign each vertex a ``vertex_role`` (core, border, hub or outlier) and ``cluster_id`` (SCAN, Xu et al. 2007).

    An edge is strong if the cosine similarity of its endpoints' closed neighbourhoods is at least ``min_similarity``.
    A core has at least ``min_core_edges`` strong edges. Cores connected by strong edges form a cluster, labelled with
    their smallest id. A border has a strong edge to a core. Of the rest, a hub has neighbours in several clusters.
    """
    graph.require_single()
    is_strong = F.pow(col("support") + 2, 2) >= min_similarity**2 * (
        col("u_degree") + 1
    ) * (col("v_degree") + 1)
    strong_graph = Graph.over(
        materialize(
            graph.with_end_degrees(edge_triangles(graph))
            .filter(is_strong)
            .select("u", "v")
        )
    )
    cores = strong_graph.vertices.filter(col("degree") >= min_core_edges).select(
        "vertex"
    )
    components = connected_components(
        materialize(strong_graph.lookup_ends(strong_graph.edges, cores))
    )
    core_components = materialize(
        cores.join(components, "vertex", "left").selectExpr(
            "vertex", "coalesce(component, vertex) AS component"
        )
    )
    core_labels = with_key_totals(
        core_components,
        ["component"],
        "cores",
        F.min("vertex").alias("cluster_id"),
        spread=["vertex"],
    )
    core_labels = core_labels.select("vertex", "cluster_id")
    # Cores joined by a strong edge share a cluster, so the same min aggregate labels both cores and borders.
    members = materialize(
        union_all(
            core_labels.withColumn("is_core", lit(True)),
            strong_graph.neighbor_values(core_labels),
        )
        .groupBy("vertex")
        .agg(
            F.min("cluster_id").alias("cluster_id"), bool_or("is_core").alias("is_core")
        )
    )
    neighbor_clusters = graph.neighbor_values(
        members.selectExpr("vertex", "cluster_id AS nearby")
    )
    role = (
        when(bool_or("is_core"), "core")
        .when(count("cluster_id") > 0, "border")
        .when(F.min("nearby") < F.max("nearby"), "hub")
        .otherwise("outlier")
    )
    return (
        union_all(graph.vertices.select("vertex"), members, neighbor_clusters)
        .groupBy("vertex")
        .agg(role.alias("vertex_role"), F.min("cluster_id").alias("cluster_id"))
    )
