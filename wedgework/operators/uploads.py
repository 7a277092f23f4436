"""Validation and counts for independent edge lists, given as rows ``(upload_id, line_no, line_text)``.

All uploads are processed in one job. Data is keyed by upload and vertex, so a very large upload is
distributed across tasks like any other graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from wedgework.functions.arithmetic import indicator, pair_count, integer_divide, total
from wedgework.operators.graph import Graph, canonical_edges, ordered_ends
from wedgework.operators.triangles import explode_rotations, count_triangles, triangles
from wedgework.operators.wedges import EDGE_MARKER
from wedgework.plans.checkpoints import materialize
from wedgework.plans.sizes import materialize_sized
from wedgework.plans.skew import skew_aware_join
from wedgework.plans.totals import union_all, sum_columns
from wedgework.sources.text import BLANK, ONE_TOKEN, classify_edge_lines, is_malformed


def _classify_lines(lines: DataFrame) -> DataFrame:
    return materialize(classify_edge_lines(lines).drop("line_text"))


def _drop_malformed_uploads(classified_lines: DataFrame) -> DataFrame:
    malformed_uploads, size_bytes = materialize_sized(
        classified_lines.filter(is_malformed()).select("upload_id").distinct()
    )
    return skew_aware_join(
        classified_lines,
        malformed_uploads,
        ["upload_id"],
        size=size_bytes,
        spread=["line_no"],
        how="left_anti",
    )


def line_report(lines: DataFrame) -> DataFrame:
    """Count each upload's lines by category: blank, one-token, malformed, self-loop, distinct edge and duplicate."""

    def count_lines_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    is_edge = col("u") < col("v")
    return (
        classify_edge_lines(lines)
        .groupBy("upload_id", "status", *ordered_ends("src", "dst"))
        .count()
        .groupBy("upload_id")
        .agg(
            F.sum("count").alias("total_lines"),
            count_lines_where(col("status") == BLANK).alias("blank_lines"),
            count_lines_where(col("status") == ONE_TOKEN).alias("one_token_lines"),
            count_lines_where(is_malformed()).alias("malformed_lines"),
            count_lines_where(col("u") == col("v")).alias("self_loop_lines"),
            count_if(is_edge).alias("edges"),
            (count_lines_where(is_edge) - count_if(is_edge)).alias("repeat_lines"),
        )
    )


def strict_totals(lines: DataFrame) -> DataFrame:
    """Return edge and triangle counts per upload, or ``exit_code`` 1 and ``first_bad_line`` if it is malformed."""
    classified_lines = _classify_lines(lines)
    graph = Graph.from_pairs(
        _drop_malformed_uploads(classified_lines), scope=["upload_id"]
    )
    bad_lines = classified_lines.select(
        "upload_id", when(is_malformed(), col("line_no")).alias("bad_line")
    )
    is_valid = count("bad_line") == 0
    return (
        union_all(
            bad_lines,
            graph.vertices.select("upload_id", "degree"),
            count_triangles(graph),
        )
        .groupBy("upload_id")
        .agg(
            indicator(~is_valid).alias("exit_code"),
            F.min("bad_line").alias("first_bad_line"),
            when(is_valid, integer_divide(total("degree"), 2)).alias("edges"),
            when(is_valid, total("triangles")).alias("triangles"),
        )
    )


def reconcile_totals(lines: DataFrame) -> DataFrame:
    """Compute ``text_stage_totals`` for each well-formed upload with at least one pair."""
    return text_stage_totals(
        _drop_malformed_uploads(_classify_lines(lines)), ["upload_id"]
    )


def text_stage_totals(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each non-empty graph's exact triangle count alongside the totals the text stages would report.

    ``loops_kept_total`` also counts wedges closed by self-loops. ``legacy_total`` additionally reproduces
    the text format's sentinel collision: wedges with apex -1 are misread as edge markers between all
    ``shadowed`` vertices (neighbours of -1 with id >= -1). Those markers are counted without being enumerated.
    """
    edges = materialize(canonical_edges(pairs, self_loops="keep", scope=scope))
    vertex_flags = (
        edges.filter(col("u").isin(EDGE_MARKER, col("v")))
        .groupBy(*scope, col("v").alias("vertex"))
        .agg(
            bool_or(col("u") == EDGE_MARKER).alias("shadowed"),
            bool_or(expr("u = v")).alias("looped"),
        )
    )
    graph = Graph.over(edges.filter("u < v"), scope).with_vertex_values(vertex_flags)

    # Exclude closed wedges with two shadowed endpoints from legacy_total here; apex_counts includes them.
    triangle_counts = (
        explode_rotations(triangles(graph, vertex_value="shadowed"))
        .filter("a < b AND a < c")
        .select(
            *scope,
            lit(1).alias("triangles"),
            lit(1).alias("loops_kept_total"),
            when(
                col("a") != EDGE_MARKER, 1 - indicator(expr("b_value AND c_value"))
            ).alias("legacy_total"),
        )
    )
    loop_wedge_count = count_if("u_looped")
    apex_counts = (
        graph.lookup_ends(graph.edges, graph.vertices.drop("degree"))
        .groupBy(*scope, "u")
        .agg(
            loop_wedge_count.alias("loops_kept_total"),
            when(
                col("u") != EDGE_MARKER,
                loop_wedge_count + pair_count(count_if("v_shadowed")),
            ).alias("legacy_total"),
        )
        .drop("u")
    )
    edge_counts = edges.selectExpr(*scope, "1 AS pairs")
    return (
        sum_columns(scope, triangle_counts, apex_counts, edge_counts)
        .filter("pairs > 0")
        .drop("pairs")
    )
