"""Clustering metrics per vertex, per edge, per degree and for the whole graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sqrt,
)

from wedgework.functions.arithmetic import (
    pair_count,
    integer_divide,
    ratio_or_null,
    ratio_or_zero,
    total,
)
from wedgework.operators.graph import Graph, ordered_ends
from wedgework.operators.triangles import (
    explode_corner_counts,
    explode_rotations,
    edge_triangles,
    triangles,
    vertex_triangles,
)
from wedgework.plans.ranking import top_n_per_key, rank_top_n
from wedgework.plans.totals import add_sums, explode_variants, sum_columns


def clustering_coefficient() -> Column:
    """Compute the fraction of adjacent neighbour pairs from ``triangles`` and ``degree``; 0 if there are no pairs."""
    return ratio_or_zero("triangles", pair_count("degree"))


def local_clustering(graph: Graph) -> DataFrame:
    """Return each vertex's ``degree``, ``triangles`` and ``clustering`` coefficient."""
    return vertex_triangles(graph).withColumn("clustering", clustering_coefficient())


def local_closure(graph: Graph) -> DataFrame:
    """Compute the fraction of two-edge ``paths`` from each vertex that are closed (Yin, Benson and Leskovec 2019).

    Unlike the clustering coefficient, it does not decrease merely because a vertex has a high degree.
    """
    path_counts = graph.neighbor_values(
        graph.vertices.selectExpr(*graph.key("vertex"), "degree - 1 AS paths")
    )
    triangle_counts = explode_corner_counts(triangles(graph), *graph.scope)
    totals = add_sums(
        graph.vertices,
        graph.key("vertex"),
        path_counts.drop("neighbor"),
        triangle_counts,
    )
    return totals.withColumn("closure", ratio_or_zero(2 * col("triangles"), "paths"))


def closure_by_strength(graph: Graph, is_strong_col: str = "is_strong") -> DataFrame:
    """Count two-edge paths by their number of ``strong_ties``, with the fraction closed by a third edge.

    Paths with two strong ties should rarely be open (Granovetter 1973). Open paths are counted without enumeration.
    """
    strong_count = count_if(is_strong_col)
    weak_count = count_if(~col(is_strong_col))
    paths = (
        graph.arcs(is_strong_col)
        .groupBy(*graph.key("vertex"))
        .agg(
            array(
                pair_count(weak_count),
                weak_count * strong_count,
                pair_count(strong_count),
            ).alias("paths")
        )
        .select(*graph.scope, posexplode("paths").alias("strong_ties", "paths"))
    )
    rotations = explode_rotations(triangles(graph, is_strong_col))
    closed_paths = rotations.selectExpr(
        *graph.scope, "int(ab) + int(ac) AS strong_ties", "1 AS closed_paths"
    )
    totals = sum_columns(graph.key("strong_ties"), paths, closed_paths).filter(
        "paths > 0"
    )
    return totals.withColumn("closed_share", ratio_or_null("closed_paths", "paths"))


def weighted_local_clustering(graph: Graph, weight_col: str = "weight") -> DataFrame:
    """Compute local clustering, weighting each triangle by its two edges at the vertex (Barrat et al. 2004)."""
    strengths = graph.arcs(weight_col).select(
        *graph.key("vertex"), col(weight_col).alias("strength")
    )
    closed_weights = explode_rotations(triangles(graph, weight_col)).selectExpr(
        *graph.scope, "a AS vertex", "ab + ac AS closed_weight"
    )
    return add_sums(
        graph.vertices, graph.key("vertex"), strengths, closed_weights
    ).withColumn(
        "clustering",
        ratio_or_zero("closed_weight", expr("double(strength) * (degree - 1)")),
    )


def edge_overlap(graph: Graph, *metric_dfs: DataFrame) -> DataFrame:
    """Return each edge's ``support``, endpoint degrees and Jaccard ``overlap`` of its endpoints' other neighbours.

    Any ``metric_dfs`` are summed as in ``edge_triangles``.
    """
    return graph.with_end_degrees(edge_triangles(graph, *metric_dfs)).withColumn(
        "overlap", ratio_or_zero("support", expr("u_degree + v_degree - 2 - support"))
    )


def backbone(graph: Graph) -> DataFrame:
    """Keep each vertex's top ``ceil(sqrt(degree))`` edges by overlap.

    This local sparsification preserves communities (Satuluri et al. 2011). ``picked_by`` is the number of
    endpoints that selected the edge, 1 or 2.
    """
    arc_columns = explode_variants(
        {"vertex": "u", "neighbor": "v", "degree": "u_degree"},
        {"vertex": "v", "neighbor": "u", "degree": "v_degree"},
    )
    top_arcs = top_n_per_key(
        edge_overlap(graph).select(*graph.scope, arc_columns, "support", "overlap"),
        graph.key("vertex"),
        [desc("overlap"), "neighbor"],
        ceil(sqrt("degree")),
        profile=graph.profile,
        spread=["neighbor"],
    )
    return top_arcs.groupBy(
        *graph.scope, *ordered_ends("vertex", "neighbor"), "support", "overlap"
    ).agg(count("*").cast("int").alias("picked_by"))


def degree_profile(graph: Graph) -> DataFrame:
    """Aggregate vertex counts, triangle counts and mean clustering by degree."""
    return (
        vertex_triangles(graph)
        .groupBy(*graph.key("degree"))
        .agg(
            count("*").alias("vertices"),
            count_if(col("triangles") == 0).alias("triangle_free"),
            F.sum("triangles").alias("triangle_sum"),
        )
        .withColumn(
            "mean_clustering",
            ratio_or_zero("triangle_sum", col("vertices") * pair_count("degree")),
        )
    )


def cohesion_summary(graph: Graph) -> DataFrame:
    """Return graph size, transitivity, mean clustering and the expected triangles in an equally dense random graph."""
    return (
        local_clustering(graph)
        .groupBy(*graph.scope)
        .agg(
            count("*").alias("vertices"),
            integer_divide(total("degree"), 2).alias("edges"),
            integer_divide(total("triangles"), 3).alias("triangles"),
            total(pair_count("degree")).alias("neighbor_pairs"),
            ratio_or_null(F.sum("triangles"), F.sum(pair_count("degree"))).alias(
                "transitivity"
            ),
            avg("clustering").alias("mean_clustering"),
            (F.pow(avg("degree"), 3) / 6).alias("chance_triangles"),
        )
    )


def hub_removal(
    graph: Graph, steps: Sequence[int] = (0, 1, 10, 100, 1000)
) -> DataFrame:
    """Return the edge count, triangle count and transitivity after dropping the top ``removed`` vertices by degree.

    Triangles are enumerated once for all steps: each is counted until its highest-ranked vertex is removed.
    """
    graph.require_single()
    hubs = rank_top_n(graph.vertices, [], [desc("degree"), "vertex"], max(steps))
    ranked_graph = graph.with_vertex_values(hubs.select("vertex", "place"))
    exploded_steps = explode(lit(list(steps))).alias("removed")

    def count_remaining(
        df: DataFrame, key_cols: list[str], rank_cols: list[str], output_col: str
    ) -> DataFrame:
        counts_by_rank = df.groupBy(
            *key_cols, least(*rank_cols, lit(max(steps) + 1)).alias("place")
        ).count()
        remaining = counts_by_rank.select("*", exploded_steps).filter("place > removed")
        return remaining.groupBy("removed", *key_cols).agg(
            F.sum("count").alias(output_col)
        )

    edges = ranked_graph.lookup_ends(
        graph.edges, ranked_graph.vertices.select("vertex", "place")
    )
    endpoints = edges.withColumn("vertex", explode(array("u", "v")))
    degrees = count_remaining(endpoints, ["vertex"], ["u_place", "v_place"], "degree")
    totals = sum_columns(
        ["removed"],
        graph.edges.sparkSession.range(1, numPartitions=1).select(exploded_steps),
        degrees.select(
            "removed", "degree", pair_count("degree").alias("neighbor_pairs")
        ),
        count_remaining(
            triangles(ranked_graph, vertex_value="place"),
            [],
            ["a_value", "b_value", "c_value"],
            "triangles",
        ),
    )
    return totals.select(
        "removed",
        integer_divide("degree", 2).alias("edges"),
        "triangles",
        ratio_or_null(3 * col("triangles"), "neighbor_pairs").alias("transitivity"),
    )
