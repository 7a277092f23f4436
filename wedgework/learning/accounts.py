"""Vertex-level models: spam classification and structural role clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, when

from wedgework.learning.models import (
    assign_clusters,
    classify,
    is_held_out,
    ranking_quality,
)
from wedgework.operators.clustering import clustering_coefficient, local_clustering
from wedgework.operators.directed import tie_counts
from wedgework.operators.graph import Graph, both_directions
from wedgework.operators.triangles import edge_triangles
from wedgework.plans.checkpoints import Checkpoint, materialize
from wedgework.sources.tables import write_report

SPAM_FEATURES = (
    "log1p(degree)",
    "log1p(triangles)",
    "sqrt(clustering)",
    "log1p(outgoing)",
    "log1p(incoming)",
    "log1p(mutual)",
    "log1p(bridges)",
    "(degree - bridges) / greatest(degree, 1)",
    "int(degree < 2)",
)
ROLE_FEATURES = {
    "log_degree": "log1p(degree)",
    "log_triangles": "log1p(triangles)",
    "clustering": "clustering",
}


def score_spam(graph: Graph, accounts: DataFrame, path: str) -> DataFrame:
    """Train a classifier on ``spam_label`` over a ``directed_graph`` and return each account's spam probability.

    Spammers follow strangers, so they have few triangles relative to their degree (Becchetti et al. 2008). The
    ``model`` and its held-out ``quality`` report are saved under ``path``.
    """
    graph.require_single()
    graph_features = (
        both_directions(edge_triangles(graph))
        .groupBy(col("vertex").alias("account_id"))
        .agg(
            count("*").alias("degree"),
            expr("sum(support) div 2 AS triangles"),
            expr("count_if(support = 0) AS bridges"),
            *tie_counts(),
        )
        .withColumn("clustering", clustering_coefficient())
    )
    labels = accounts.select("account_id", "spam_label", is_held_out("account_id"))
    dataset = materialize(labels.join(graph_features, "account_id", "left").fillna(0))
    scored = classify(dataset, SPAM_FEATURES, "spam_label", f"{path}/model")
    rankings = {"model": col("score"), "fewest_triangles": -col("triangles")}
    write_report(ranking_quality(scored, "spam_label", rankings), f"{path}/quality")
    return scored.select("account_id", "degree", "triangles", "held_out", "score")


def cluster_structural_roles(graph: Graph, path: str, num_roles: int = 6) -> DataFrame:
    """Assign each vertex a ``role_id`` by k-means on standardized degree, triangle and clustering features.

    Cluster sizes and centroids, in unstandardized feature units, are saved under ``path`` as ``centres``.
    """
    graph.require_single()
    features = {name: expr(expression) for name, expression in ROLE_FEATURES.items()}
    vertices = Checkpoint(
        local_clustering(graph).withColumns(features),
        **{f"mean_{name}": avg(name) for name in features},
        **{
            f"spread_{name}": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in features
        },
    )
    stats = vertices.metrics
    scaled = [
        (col(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)
        for name in features
    ]
    clustered = assign_clusters(vertices.rows, scaled, num_roles, "role_id")
    centroids = clustered.groupBy("role_id").agg(
        count("*").alias("vertices"), *(avg(x).alias(x) for x in features)
    )
    write_report(centroids, f"{path}/centres")
    return clustered.select("vertex", "degree", "triangles", "role_id")
