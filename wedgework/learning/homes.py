"""Infer each account's home area from its neighbors by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, lit

from wedgework.learning.models import is_held_out
from wedgework.operators.graph import Graph, both_directions
from wedgework.operators.triangles import edge_triangles
from wedgework.plans.checkpoints import materialize
from wedgework.plans.sizes import materialize_sized
from wedgework.plans.totals import union_all
from wedgework.sources.tables import write_report


def infer_home_areas(graph: Graph, accounts: DataFrame, path: str) -> DataFrame:
    """Return each account's ``known_area`` and ``predicted_area``, using two rounds of weighted neighbor voting.

    A neighbor's weight increases with shared triangles and decreases with its degree. In the second round, neighbors
    without a training label also vote, using their first-round prediction weighted by its confidence. Accounts with
    no votes fall back to the most common area. Held-out error counts for this model and an unweighted majority-vote
    baseline are saved under ``path`` as ``quality``.
    """
    graph.require_single()
    labels = accounts.select(
        "account_id",
        expr("nullif(home_area, '') AS known_area"),
        is_held_out("account_id"),
    )
    training = labels.filter("known_area IS NOT NULL AND NOT held_out")
    training = training.selectExpr("account_id AS vertex", "known_area AS area")
    vertex_attrs, size = materialize_sized(
        graph.vertices.select("vertex", "degree").join(training, "vertex", "left")
    )

    def join_neighbor_attrs(df: DataFrame) -> DataFrame:
        return graph.lookup(df, vertex_attrs, "neighbor", spread=["vertex"], size=size)

    directed_edges = both_directions(edge_triangles(graph).select("u", "v", "support"))
    edges = materialize(
        join_neighbor_attrs(directed_edges).sortWithinPartitions("area", "neighbor")
    )
    unlabeled_edges = edges.filter("area IS NULL").drop("area")
    # Only unlabeled vertices need the first round. Get their edges by reversing those with an unlabeled neighbor.
    reversed_edges = unlabeled_edges.selectExpr(
        "neighbor AS vertex", "vertex AS neighbor", "support"
    )
    round1, round1_size = materialize_sized(
        _vote_on_area(join_neighbor_attrs(reversed_edges))
    )
    inferred = graph.lookup(
        unlabeled_edges,
        round1.drop("majority"),
        "neighbor",
        spread=["vertex"],
        size=round1_size,
    )
    most_common = (
        training.groupBy("area").count().orderBy(desc("count"), "area").first()
    )
    predictions = materialize(
        labels.join(
            _vote_on_area(edges, inferred).selectExpr("vertex AS account_id", "area"),
            "account_id",
            "left",
        )
        .withColumn(
            "predicted_area", coalesce("area", lit(most_common and most_common.area))
        )
        .drop("area")
    )
    baseline = round1.selectExpr("vertex AS account_id", "majority AS area")
    held_out = predictions.filter("held_out AND known_area IS NOT NULL").join(
        baseline, "account_id", "left"
    )
    metrics = held_out.selectExpr(
        "count(*) AS held_out_accounts",
        "count_if(predicted_area != known_area) AS errors",
        "count_if(NOT area <=> known_area) AS majority_errors",
    )
    write_report(metrics, f"{path}/quality")
    return predictions


def _vote_on_area(labeled_edges: DataFrame, *inferred_edges: DataFrame) -> DataFrame:
    """Return each vertex's top-weighted ``area``, its vote share (``firmness``) and the unweighted ``majority``."""
    edges = union_all(labeled_edges.withColumn("firmness", lit(1.0)), *inferred_edges)
    # Sum as decimals so that tie-breaking does not depend on floating-point summation order.
    votes = F.sum(
        expr("firmness * ln(2 + support) / sqrt(degree)").cast("decimal(28,12)")
    ).alias("votes")
    return (
        edges.filter("area IS NOT NULL")
        .groupBy("vertex", "area")
        .agg(votes, count("*").alias("heads"))
        .groupBy("vertex")
        .agg(
            expr("min(struct(-votes, area)).area AS area"),
            expr("double(try_divide(max(votes), sum(votes))) AS firmness"),
            expr("min(struct(-heads, area)).area AS majority"),
        )
    )
