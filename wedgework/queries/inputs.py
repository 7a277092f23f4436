"""Graphs built from the input tables, as Spark plans and as SQL common table expressions (CTEs)."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.operators.directed import directed_graph
from wedgework.operators.graph import Graph, canonical_edges
from wedgework.sources.dataset import read_table

# Friendships formed at or after this time are the outcomes to predict from the earlier graph.
FRIENDSHIP_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def follow_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the undirected follower graph, linking two accounts if either follows the other."""
    return Graph.from_pairs(
        read_table(spark, data_dir, "follow_edges"), "user_id", "follower_id"
    )


def directed_follow_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the follower graph with edges directed from follower to user."""
    return directed_graph(
        read_table(spark, data_dir, "follow_edges"), "follower_id", "user_id"
    )


def friend_graph(spark: SparkSession, data_dir: str, *edge_aggs: Column) -> Graph:
    """Build the friendship graph, with optional aggregates over each edge's input rows."""
    return Graph.from_pairs(
        read_table(spark, data_dir, "friend_edges"),
        "user_id",
        "friend_id",
        values=edge_aggs,
    )


def friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friendships as edges ``(u, v, since)``, where ``since`` is the earliest known timestamp."""
    since = F.min("befriended_at").alias("since")
    return canonical_edges(
        read_table(spark, data_dir, "friend_edges"),
        "user_id",
        "friend_id",
        values=[since],
    )


# CTEs derived from an ``edges(u, v)`` CTE with u < v.
GRAPH_TABLES = """
arcs AS (SELECT u AS x, v AS y FROM edges UNION ALL SELECT v, u FROM edges),
degrees AS (SELECT x, count(*) AS degree FROM arcs GROUP BY x),
trios AS (
    SELECT p.u AS a, p.v AS b, q.v AS c FROM edges p JOIN edges q ON q.u = p.v
    WHERE EXISTS (FROM edges r WHERE r.u = p.u AND r.v = q.v)),
corners AS (SELECT a AS x, b AS u, c AS v FROM trios UNION ALL SELECT b, a, c FROM trios
            UNION ALL SELECT c, a, b FROM trios),
vertex_counts AS (
    SELECT x, degree, count(u) AS triangles,
           if(degree > 1, count(u) / (degree * (degree - 1) / 2), 0) AS clustering
    FROM degrees LEFT JOIN corners USING (x) GROUP BY x, degree),
edge_counts AS (
    SELECT u, v, support, if(support > 0, support / (p.degree + q.degree - 2 - support), 0) AS overlap
    FROM (SELECT u, v, count(x) AS support FROM edges LEFT JOIN corners USING (u, v) GROUP BY u, v)
    JOIN degrees p ON p.x = u JOIN degrees q ON q.x = v)"""

FOLLOW_TABLES = f"""
follows AS (
    SELECT follower_id AS src, user_id AS dst, min(followed_at) AS since
    FROM follow_edges WHERE user_id <> follower_id GROUP BY ALL),
edges AS (SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(since) AS since FROM follows GROUP BY ALL),
{GRAPH_TABLES}"""

FRIEND_TABLES = f"""
edges AS (
    SELECT least(user_id, friend_id) AS u, greatest(user_id, friend_id) AS v,
           min(befriended_at) AS since, 1 + greatest(max(messages), 0) AS weight
    FROM friend_edges WHERE user_id <> friend_id GROUP BY ALL),
{GRAPH_TABLES}"""

TRIANGLE_EDGES_JOIN = """trios
JOIN edges ab ON ab.u = a AND ab.v = b JOIN edges ac ON ac.u = a AND ac.v = c JOIN edges bc ON bc.u = b AND bc.v = c"""

# CTEs for the initial follow snapshot, the valid events, and the follows and edges after applying all events.
EVENT_TABLES = """
first_follows AS (SELECT DISTINCT user_id, follower_id, true AS held FROM follow_edges WHERE user_id <> follower_id),
used AS (
    SELECT *, make_timestamp(epoch_us(event_time))::DATE AS event_date,
           row_number() OVER (ORDER BY event_time, event_id, kind) AS turn
    FROM follow_events WHERE user_id <> follower_id AND event_time IS NOT NULL AND kind IN ('follow', 'unfollow')),
last_follows AS (
    SELECT user_id, follower_id, event_id AS last_event_id, held IS NOT NULL AS in_snapshot
    FROM first_follows
    FULL JOIN (FROM used QUALIFY turn = max(turn) OVER (PARTITION BY user_id, follower_id)) USING (user_id, follower_id)
    WHERE kind IS DISTINCT FROM 'unfollow'),
last_links AS (
    SELECT DISTINCT least(user_id, follower_id) AS u, greatest(user_id, follower_id) AS v FROM last_follows)"""


def parsed_lines_sql(table: str) -> str:
    """Return a ``parsed`` CTE that splits each line into ``tokens`` and extracts ``src`` and ``dst`` if valid."""
    return rf"""
parsed AS (
    SELECT *, regexp_extract_all(regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[^ \t-\r]+')
                  AS tokens,
           regexp_full_match(tokens[1], '[+-]?[0-9]+') AS src_is_integer,
           regexp_full_match(tokens[2], '[+-]?[0-9]+') AS dst_is_integer,
           if(src_is_integer, try_cast(tokens[1] AS BIGINT), NULL) AS src,
           if(dst_is_integer, try_cast(tokens[2] AS BIGINT), NULL) AS dst,
           src IS NOT NULL AND dst IS NOT NULL AS is_pair,
           coalesce(len(tokens) > 1, false) AND NOT is_pair AS is_malformed
    FROM {table})"""
