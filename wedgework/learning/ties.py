"""Edge-level models: link prediction, unfollow risk and tie strength.

Each function saves its ``model`` and held-out ``quality`` report under ``path``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from wedgework.learning.models import classify, is_held_out, ranking_quality, regress
from wedgework.operators.clustering import edge_overlap
from wedgework.operators.directed import MUTUAL, directions, points_to
from wedgework.operators.events import PAIR_KEY, UNFOLLOW
from wedgework.operators.graph import Graph, canonical_edges
from wedgework.operators.suggestions import shared_neighbors, split_by_time
from wedgework.plans.checkpoints import materialize
from wedgework.plans.totals import explode_variants
from wedgework.sources.tables import write_report

_ENDPOINT_DEGREE_FEATURES = (
    "ln(least(u_degree, v_degree))",
    "ln(greatest(u_degree, v_degree))",
)
_EMBEDDEDNESS_FEATURES = ("log1p(support)", "int(support = 0)", "overlap")
LINK_FEATURES = (
    "ln(common_friends)",
    "int(common_friends = 1)",
    "ln(rarity_score)",
    "common_friends / (u_degree + v_degree - common_friends)",
    *_ENDPOINT_DEGREE_FEATURES,
)
UNFOLLOW_FEATURES = (
    *_EMBEDDEDNESS_FEATURES,
    "int(is_mutual)",
    "ln(user_degree)",
    "ln(follower_degree)",
)
STRENGTH_FEATURES = (*_EMBEDDEDNESS_FEATURES, *_ENDPOINT_DEGREE_FEATURES)


def predict_links(edges: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Predict the probability that an edge is ``formed`` for each unlinked pair with a common neighbor.

    ``edges`` are distinct ``(u, v, since)`` rows with ``u < v``. Candidate pairs and features use only the
    graph before the cutoff.
    """
    graph, future_edges = split_by_time(edges, cutoff)
    pairs = graph.with_end_degrees(
        shared_neighbors(graph, future_edges).filter(
            "common_friends > 0 AND linked = 0"
        )
    )
    dataset = materialize(
        pairs.withColumn("formed", col("formed") > 0).select("*", is_held_out("u"))
    )
    scored = classify(dataset, LINK_FEATURES, "formed", f"{path}/model")
    rankings = {"model": col("score"), "common_friends": col("common_friends")}
    write_report(ranking_quality(scored, "formed", rankings), f"{path}/quality")
    return scored.select("u", "v", "common_friends", "formed", "held_out", "score")


def score_unfollow_risk(graph: Graph, events: DataFrame, path: str) -> DataFrame:
    """Predict the unfollow probability of each follower-to-user edge in a ``directed_graph``."""
    graph.require_single()
    orientations = explode_variants(
        {
            "follower_id": "u",
            "follower_degree": "u_degree",
            "user_id": "v",
            "user_degree": "v_degree",
        },
        {
            "follower_id": "v",
            "follower_degree": "v_degree",
            "user_id": "u",
            "user_degree": "u_degree",
        },
    )
    unfollows = events.filter(col("kind") == UNFOLLOW)
    dropped = canonical_edges(
        unfollows,
        *PAIR_KEY,
        values=[directions("follower_id", "user_id").alias("dropped")],
    )
    dataset = materialize(
        edge_overlap(graph, dropped)
        .select(orientations, "support", "overlap", "directions", "dropped")
        .filter(points_to("follower_id", "user_id", "directions"))
        .select(
            "*",
            (col("directions") == MUTUAL).alias("is_mutual"),
            is_held_out("follower_id"),
        )
        .withColumn("unfollowed", points_to("follower_id", "user_id", "dropped"))
        .drop("directions", "dropped")
    )
    scored = classify(dataset, UNFOLLOW_FEATURES, "unfollowed", f"{path}/model")
    rankings = {"model": col("score"), "lowest_support": -col("support")}
    write_report(ranking_quality(scored, "unfollowed", rankings), f"{path}/quality")
    return scored.select(
        *PAIR_KEY, "support", "is_mutual", "unfollowed", "held_out", "score"
    )


def predict_tie_strength(
    graph: Graph, path: str, messages_col: str = "messages"
) -> DataFrame:
    """Predict ``ln(1 + messages)`` from triangle features for every edge, including unlabeled ones."""
    graph.require_single()
    dataset = materialize(
        edge_overlap(graph).select(
            "*", log1p(messages_col).alias("observed"), is_held_out("u")
        )
    )
    scored = regress(dataset, STRENGTH_FEATURES, "observed", f"{path}/model")
    test_label = "IF(held_out, observed, NULL)"
    metrics = scored.selectExpr(
        f"count({test_label}) AS held_out_edges",
        f"avg(pow({test_label} - predicted, 2)) AS model_error",
        f"var_pop({test_label}) + pow(avg({test_label}) - avg(IF(held_out, NULL, observed)), 2) AS training_mean_error",
    )
    write_report(metrics, f"{path}/quality")
    return scored.select("u", "v", "support", "observed", "held_out", "predicted")
