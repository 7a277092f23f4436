"""Reconcile the rows of a raw follower table with the deduplicated edges of its graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wedgework.operators.directed import MUTUAL, directions
from wedgework.operators.graph import canonical_edges
from wedgework.plans.checkpoints import materialize
from wedgework.plans.totals import sum_columns


def edges_with_provenance(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return canonical edges, including self-loops, with a ``source_rows`` count and an ``is_mutual`` flag."""
    aggs = [
        count("*").alias("source_rows"),
        (directions(src, dst) == MUTUAL).alias("is_mutual"),
    ]
    return canonical_edges(pairs, src, dst, self_loops="keep", values=aggs)


def table_profile(
    pairs: DataFrame, src: str, dst: str, known_ids: DataFrame
) -> DataFrame:
    """Return a one-row summary that reconciles all rows of ``pairs`` and counts vertices missing from ``known_ids``."""
    edges = materialize(edges_with_provenance(pairs, src, dst))
    non_loop_edges = edges.filter("u < v")
    vertices = non_loop_edges.selectExpr("explode(array(u, v)) AS vertex").distinct()
    known = known_ids.toDF("vertex").distinct().withColumn("is_known", lit(True))
    return sum_columns(
        [],
        pairs.selectExpr("1 AS total_rows"),
        edges.selectExpr(
            "IF(u = v, source_rows, 0) AS self_loop_rows",
            "IF(u < v, source_rows, 0) AS follow_rows",
        ),
        non_loop_edges.selectExpr("1 AS edges", "int(is_mutual) AS mutual_pairs"),
        vertices.join(known, "vertex", "left").selectExpr(
            "1 AS vertices", "int(is_known IS NULL) AS unknown_vertices"
        ),
    ).selectExpr(
        "total_rows",
        "total_rows - self_loop_rows - follow_rows AS null_id_rows",
        "self_loop_rows",
        "follow_rows - edges - mutual_pairs AS repeat_rows",
        "edges + mutual_pairs AS follows",
        "edges",
        "mutual_pairs",
        "vertices",
        "unknown_vertices",
    )
