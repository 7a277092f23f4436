"""Link prediction and similarity queries over pairs of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import similarity, suggestions
from wedgework.queries.inputs import (
    FOLLOW_TABLES,
    FRIEND_TABLES,
    FRIENDSHIP_CUTOFF,
    friend_graph,
    friendships,
)
from wedgework.sources.dataset import read_table


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten friends of friends that would close the most triangles.

    Candidates are ranked by ``common_friends``, then by smaller id. ``jaccard`` and ``rarity_score`` (the Adamic-Adar
    index, which favours low-degree common friends) are included for downstream re-ranking.
    """
    return suggestions.suggest_links(friend_graph(spark, data_dir))


FRIEND_SUGGESTIONS_SQL = f"""WITH {FRIEND_TABLES},
candidates AS (
    SELECT p.y AS vertex, q.y AS candidate, count(*) AS common_friends, sum(1 / ln(degree)) AS rarity_score
    FROM arcs p JOIN arcs q USING (x) JOIN degrees USING (x)
    WHERE p.y <> q.y AND NOT EXISTS (FROM arcs r WHERE r.x = p.y AND r.y = q.y) GROUP BY ALL)
SELECT vertex, (row_number() OVER (PARTITION BY vertex ORDER BY common_friends DESC, candidate))::INT AS place,
       candidate, common_friends, common_friends / (p.degree + q.degree - common_friends) AS jaccard, rarity_score
FROM candidates JOIN degrees p ON p.x = vertex JOIN degrees q ON q.x = candidate QUALIFY place <= 10"""


def triadic_closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of new friendships by number of common friends.

    Unlinked pairs in the graph as of ``FRIENDSHIP_CUTOFF`` are grouped by their number of common friends. A pair
    counts as closed if it became a friendship afterwards. Friendships with no timestamp are excluded.
    """
    return suggestions.closure_rates(friendships(spark, data_dir), FRIENDSHIP_CUTOFF)


TRIADIC_CLOSURE_RATE_SQL = f"""WITH {FRIEND_TABLES},
dated AS (SELECT u, v, since < TIMESTAMPTZ '{FRIENDSHIP_CUTOFF}' AS is_old FROM edges WHERE since IS NOT NULL),
old_arcs AS (SELECT unnest([u, v]) AS x, unnest([v, u]) AS y FROM dated WHERE is_old),
pairs AS (
    SELECT p.y AS u, q.y AS v, count(*) AS common_friends
    FROM old_arcs p JOIN old_arcs q USING (x) WHERE p.y < q.y GROUP BY ALL)
SELECT common_friends, count(*) AS open_pairs, count(is_old) AS closed_pairs, count(is_old) / count(*) AS closure_rate
FROM pairs LEFT JOIN dated USING (u, v) WHERE is_old IS NOT true GROUP BY common_friends"""


def lookalike_follower_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with ten or more follows each and Jaccard similarity >= 0.7, a sign of follower farms.

    ``jaccard`` divides ``shared`` follows by the union of both accounts' follows. The search is exact, missing no pair.
    """
    follows = read_table(spark, data_dir, "follow_edges").filter(
        "user_id != follower_id"
    )
    return similarity.similar_sets(
        follows, "follower_id", "user_id", min_jaccard=0.7, min_size=10
    )


LOOKALIKE_FOLLOWER_PAIRS_SQL = f"""WITH {FOLLOW_TABLES},
lists AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS size FROM follows QUALIFY size >= 10)
SELECT p.src AS u, q.src AS v, count(*) AS shared, count(*) / (p.size + q.size - count(*)) AS jaccard
FROM lists p JOIN lists q USING (dst) WHERE p.src < q.src
GROUP BY p.src, q.src, p.size, q.size HAVING 10 * count(*) >= 7 * (p.size + q.size - count(*))"""
