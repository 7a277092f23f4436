"""Test models against their baselines on held-out rows, and on data with no signal."""

import json
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, expr

from tests.support import tables
from tests.support.compare import assert_rows_equal, rows
from wedgework import Graph
from wedgework.learning import ties
from wedgework.learning.accounts import score_spam, cluster_structural_roles
from wedgework.queries.inputs import (
    FRIENDSHIP_CUTOFF,
    directed_follow_graph,
    follow_graph,
    friend_graph,
    friendships,
)
from wedgework.sources.dataset import read_table


def auc(scores, labels) -> float:
    positives = labels.astype(bool)
    rank_sum = scores.rank()[positives].sum()
    return (rank_sum - math.comb(positives.sum() + 1, 2)) / (
        positives.sum() * (~positives).sum()
    )


def report(report_dir) -> list[dict]:
    return [
        json.loads(line)
        for file in report_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]


def create_graph(spark, pairs) -> Graph:
    return Graph.from_pairs(spark.createDataFrame(list(pairs), "src long, dst long"))


def test_spam_model_is_saved_and_evaluated_without_label_leakage(
    spark, medium_dir, tmp_path
):
    graph = directed_follow_graph(spark, medium_dir)
    accounts = read_table(spark, medium_dir, "accounts")
    scores = score_spam(graph, accounts, str(tmp_path / "first"))
    holdout = (
        scores.join(accounts, "account_id")
        .where("held_out AND spam_label IS NOT NULL")
        .toPandas()
    )
    auc_by_ranking = {
        row["ranking"]: row["auc"] for row in report(tmp_path / "first" / "quality")
    }
    assert auc_by_ranking["model"] == pytest.approx(
        auc(holdout.score, holdout.spam_label), abs=1e-3
    )
    assert auc_by_ranking["fewest_triangles"] == pytest.approx(
        auc(-holdout.triangles, holdout.spam_label)
    )
    assert auc_by_ranking["model"] > auc_by_ranking["fewest_triangles"] + 0.1
    assert (
        LogisticRegressionModel.load(
            str(tmp_path / "first" / "model")
        ).coefficients.norm(2)
        > 0
    )

    relabeled_accounts = accounts.withColumn(
        "spam_label", expr("IF(account_id % 5 = 0, NOT spam_label, spam_label)")
    )
    assert_rows_equal(
        score_spam(graph, relabeled_accounts, str(tmp_path / "second")), rows(scores)
    )


def test_link_model_does_not_train_on_held_out_friendships(spark, small_dir, tmp_path):
    edges = friendships(spark, small_dir)
    variants = (
        edges,
        edges.where((col("since") < FRIENDSHIP_CUTOFF) | (col("u") % 5 != 0)),
    )
    original, modified = (
        ties.predict_links(df, FRIENDSHIP_CUTOFF, f"{tmp_path}/{n}")
        for n, df in enumerate(variants)
    )
    assert (
        modified.where("held_out AND formed").count()
        == 0
        < original.where("held_out AND formed").count()
    )
    assert_rows_equal(modified.drop("formed"), rows(original.drop("formed")))


def test_unfollow_model_does_not_train_on_held_out_unfollows(
    spark, small_dir, tmp_path
):
    graph = directed_follow_graph(spark, small_dir)
    events = read_table(spark, small_dir, "follow_events")
    variants = (events, events.where("follower_id % 5 != 0"))
    original, modified = (
        ties.score_unfollow_risk(graph, df, f"{tmp_path}/{n}")
        for n, df in enumerate(variants)
    )
    assert (
        modified.where("held_out AND unfollowed").count()
        == 0
        < original.where("held_out AND unfollowed").count()
    )
    assert_rows_equal(modified.drop("unfollowed"), rows(original.drop("unfollowed")))


def test_tie_strength_model_does_not_train_on_held_out_messages(
    spark, small_dir, tmp_path
):
    count_exprs = (
        "abs(messages)",
        "IF(least(user_id, friend_id) % 5 = 0, 999, abs(messages))",
    )
    graphs = (
        friend_graph(spark, small_dir, expr(f"max({count_expr}) AS messages"))
        for count_expr in count_exprs
    )
    original, modified = (
        ties.predict_tie_strength(graph, f"{tmp_path}/{n}")
        for n, graph in enumerate(graphs)
    )
    assert_rows_equal(
        modified.where("held_out").select("observed").distinct(), [(math.log(1000),)]
    )
    assert_rows_equal(modified.drop("observed"), rows(original.drop("observed")))


def test_structurally_identical_vertices_share_one_role(spark, tmp_path):
    actual = cluster_structural_roles(
        create_graph(spark, combinations(range(4), 2)), str(tmp_path)
    )
    assert_rows_equal(actual, [(vertex, 3, 3, 0) for vertex in range(4)])
    [centroid] = report(tmp_path / "centres")
    assert (centroid["vertices"], centroid["clustering"]) == (4, 1.0)


@pytest.fixture(params=["odd", "empty"])
def case(request, strained):
    """Return the Spark session and data directory for each test dataset."""
    return strained, request.getfixturevalue(f"{request.param}_dir")


PLANTED_COMMUNITIES = [range(0, 7), range(7, 15), range(15, 24)]
PLANTED_PAIRS = [
    *(pair for community in PLANTED_COMMUNITIES for pair in combinations(community, 2)),
    (0, 7),
    (0, 8),
    (9, 20),
    (9, 21),
]
