"""Triangle analysis for weighted, signed and multilayer graphs."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, desc, expr, lit, percentile_approx

from wedgework import settings
from wedgework.functions.arithmetic import indicator, ratio_or_zero
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import SIDES, sort_corner_ids, triangles
from wedgework.plans.checkpoints import materialize, materialize_counted
from wedgework.plans.ranking import rank_top_n
from wedgework.plans.totals import explode_variants, sum_columns

# Fractions of the heaviest edges to search, in order, before falling back to the full graph.
HEAVY_EDGE_FRACTIONS = (1 / 512, 1 / 64, 1 / 8)


def strongest_triangles(
    graph: Graph, top_n: int = 100, weight_col: str = "weight"
) -> DataFrame:
    """Return the ``top_n`` triangles by minimum edge weight, breaking ties by larger total weight, then smaller ids.

    Stops early if the heavy edges alone yield ``top_n`` triangles, as no other can outrank them (Kumar et al. 2020).
    """
    graph.require_single()
    min_edges = settings.hot_key_rows(graph.edges.sparkSession)
    quantiles = [
        1 - fraction
        for fraction in HEAVY_EDGE_FRACTIONS
        if fraction * graph.edge_count >= min_edges
    ]
    thresholds = (
        graph.edges.agg(percentile_approx(weight_col, quantiles)).first()[0]
        if quantiles
        else []
    )
    for threshold in dict.fromkeys(thresholds):
        heavy_subgraph = Graph.over(
            materialize(graph.edges.filter(col(weight_col) >= threshold))
        )
        ranked, count = materialize_counted(
            _top_triangles(heavy_subgraph, top_n, weight_col)
        )
        if count == top_n:
            return ranked
    return _top_triangles(graph, top_n, weight_col)


def _top_triangles(graph: Graph, top_n: int, weight_col: str) -> DataFrame:
    weighted_triangles = sort_corner_ids(triangles(graph, weight_col)).selectExpr(
        "a", "b", "c", "least(ab, ac, bc) AS min_weight", "ab + ac + bc AS total_weight"
    )
    order_by = [desc("min_weight"), desc("total_weight"), "a", "b", "c"]
    return rank_top_n(weighted_triangles, [], order_by, top_n).select(
        "place", *weighted_triangles.columns
    )


def layered_triangles(first_layer: DataFrame, second_layer: DataFrame) -> DataFrame:
    """Count triangles in the union of two edge lists, grouped by how many edges are in each layer alone or in both."""
    masks = {"first_only": 0b01, "second_only": 0b10, "in_both": 0b11}
    pairs = first_layer.withColumn("layer", lit(masks["first_only"])).union(
        second_layer.withColumn("layer", lit(masks["second_only"]))
    )
    graph = Graph.from_pairs(
        pairs, *first_layer.columns, values=[bit_or("layer").alias("layers")]
    )
    side_counts = (
        sum(indicator(col(side) == mask) for side in SIDES).alias(name)
        for name, mask in masks.items()
    )
    return (
        triangles(graph, "layers")
        .groupBy(*side_counts)
        .agg(F.count("*").alias("triangles"))
    )


def signed_census(graph: Graph, negative_col: str = "is_negative") -> DataFrame:
    """Count the ``triangles`` with 0 to 3 ``negative_sides``, and the number ``expected`` under random signs.

    A triangle ``is_balanced`` if an even number of its sides are negative (Cartwright and Harary 1956).
    """
    negative_sides = sum(indicator(col(side)) for side in SIDES)
    indicators = (
        indicator(negative_sides == count).alias(f"with_{count}") for count in range(4)
    )
    totals = sum_columns(
        graph.scope,
        graph.edges.select(
            *graph.scope,
            lit(1).alias("edges"),
            indicator(col(negative_col)).alias("negative_edges"),
        ),
        triangles(graph, negative_col).select(*graph.scope, *indicators),
    )
    p_negative = ratio_or_zero("negative_edges", "edges")
    triangle_count = expr("with_0 + with_1 + with_2 + with_3")
    variants = (
        {
            "negative_sides": count,
            "is_balanced": count % 2 == 0,
            "triangles": f"with_{count}",
            "expected": triangle_count
            * comb(3, count)
            * p_negative**count
            * (1 - p_negative) ** (3 - count),
        }
        for count in range(4)
    )
    return totals.select(*graph.scope, explode_variants(*variants))
