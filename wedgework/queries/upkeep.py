"""Maintenance queries for the follow graph: merges, incremental counts, daily history and purges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs.upkeep import (
    SNAPSHOT,
    FollowTable,
    VertexTriangleTable,
    open_edge_table,
    purge_vertices,
)
from wedgework.operators.events import daily_triangle_changes
from wedgework.operators.graph import canonical_edges
from wedgework.plans.checkpoints import new_output_path
from wedgework.queries.inputs import EVENT_TABLES, FOLLOW_TABLES
from wedgework.sources.dataset import read_table

MERGE_BATCHES = 3


def follow_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the follow snapshot, merge the change feed in batches, and return the active follows.

    The latest event for each pair takes precedence regardless of arrival order, so batching does not affect the
    result. Each row includes its ``last_event_id``, if any, and an ``in_snapshot`` flag.
    """
    follow_table = FollowTable(spark, new_output_path(spark, "follows"))
    follow_table.load_snapshot(read_table(spark, data_dir, "follow_edges"))
    follow_table.merge_by_arrival(
        read_table(spark, data_dir, "follow_events"), MERGE_BATCHES
    )
    return follow_table.read()


FOLLOW_TABLE_MERGE_SQL = f"WITH {EVENT_TABLES} SELECT * FROM last_follows"


def vertex_triangle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-account triangle counts, upsert them from the change feed, and return the gains and losses.

    Only the neighborhoods of changed edges are searched. Triangles that are formed and then broken within the feed
    are not counted, and unaffected accounts are omitted.
    """
    triangle_table = VertexTriangleTable(
        spark, new_output_path(spark, "vertex_triangles")
    )
    triangle_table.load_snapshot(read_table(spark, data_dir, "follow_edges"))
    return triangle_table.apply(
        read_table(spark, data_dir, "follow_events"), SNAPSHOT + 1
    )


VERTEX_TRIANGLE_UPSERT_SQL = f"""WITH {FOLLOW_TABLES}, {EVENT_TABLES},
last_trios AS (
    SELECT p.u AS a, p.v AS b, q.v AS c, true AS is_there FROM last_links p JOIN last_links q ON q.u = p.v
    WHERE EXISTS (FROM last_links r WHERE r.u = p.u AND r.v = q.v)),
fates AS (
    SELECT unnest([a, b, c]) AS vertex, was_there, is_there
    FROM (SELECT *, true AS was_there FROM trios) FULL JOIN last_trios USING (a, b, c))
SELECT vertex, count(was_there) AS triangles_before, count(*) - count(was_there) AS gained,
       count(*) - count(is_there) AS lost, count(is_there) AS triangles_after
FROM fates GROUP BY vertex HAVING gained + lost > 0"""


def daily_triangle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact end-of-day edge and triangle counts from the follow snapshot and change feed.

    Returns one row per UTC date with an event, using event time rather than arrival time. ``formed`` and ``broken``
    are relative to the previous row, or to the snapshot for the first row.
    """
    return daily_triangle_changes(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "follow_events"),
    )


DAILY_TRIANGLE_BALANCE_SQL = f"""WITH {EVENT_TABLES},
dates AS (SELECT event_date, row_number() OVER (ORDER BY event_date) AS n FROM used GROUP BY event_date),
states AS (
    SELECT n, user_id, follower_id, 'follow' AS kind, 0 AS turn
    FROM first_follows, (SELECT n FROM dates UNION ALL SELECT 0)
    UNION ALL
    SELECT n, user_id, follower_id, kind, turn FROM dates JOIN used ON used.event_date <= dates.event_date),
links AS (
    SELECT DISTINCT n, least(user_id, follower_id) AS u, greatest(user_id, follower_id) AS v
    FROM states GROUP BY n, user_id, follower_id HAVING arg_max(kind, turn) = 'follow'),
trios AS (
    SELECT p.n, p.u AS a, p.v AS b, q.v AS c FROM links p JOIN links q ON q.n = p.n AND q.u = p.v
    WHERE EXISTS (FROM links r WHERE r.n = p.n AND r.u = p.u AND r.v = q.v)),
carried AS (SELECT n + 1 AS n, a, b, c FROM trios)
SELECT event_date,
       (SELECT count(*) FROM links WHERE n = dates.n) AS edges,
       (SELECT count(*) FROM trios WHERE n = dates.n) AS triangles,
       (SELECT count(*) FROM (FROM trios EXCEPT FROM carried) WHERE n = dates.n) AS formed,
       (SELECT count(*) FROM (FROM carried EXCEPT FROM trios) WHERE n = dates.n) AS broken
FROM dates"""


def closed_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the follow edges, delete the edges of closed accounts, and report the impact on their neighbors.

    Returns one row per remaining account that had a closed neighbor, with its lost and remaining edge and triangle
    counts. IDs missing from ``accounts`` are treated as open.
    """
    edge_table = open_edge_table(spark, new_output_path(spark, "edges"))
    edge_table.replace(
        SNAPSHOT,
        canonical_edges(
            read_table(spark, data_dir, "follow_edges"), "user_id", "follower_id"
        ),
    )
    closed_accounts_df = read_table(spark, data_dir, "accounts").filter(
        "closed_at IS NOT NULL"
    )
    return purge_vertices(edge_table, closed_accounts_df.select("account_id"))


CLOSED_ACCOUNT_PURGE_SQL = f"""WITH {FOLLOW_TABLES},
closed AS (SELECT account_id FROM accounts WHERE closed_at IS NOT NULL),
losers AS (SELECT x, count(*) AS edges_lost FROM arcs WHERE x NOT IN (FROM closed) AND y IN (FROM closed) GROUP BY x),
broken AS (SELECT x, count(*) AS lost FROM corners WHERE u IN (FROM closed) OR v IN (FROM closed) GROUP BY x)
SELECT x AS vertex, edges_lost, coalesce(lost, 0) AS triangles_lost,
       degree - edges_lost AS edges_left, triangles - triangles_lost AS triangles_left
FROM losers JOIN vertex_counts USING (x) LEFT JOIN broken USING (x)"""
