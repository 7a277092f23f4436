"""Apply a feed of follow and unfollow events to a ``(user_id, follower_id)`` snapshot.

Events may be late, duplicated or conflicting. The latest event determines a directed pair's state, ordered
by ``event_time``, then ``event_id``, with unfollows winning ties. Two accounts are linked while either
follows the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    sort_array,
    struct,
    when,
)

from wedgework.functions.arithmetic import indicator
from wedgework.functions.utc import day_number
from wedgework.operators.graph import Graph, canonical_edges, ordered_ends
from wedgework.operators.triangles import triangles
from wedgework.plans.checkpoints import materialize
from wedgework.plans.totals import union_all, sum_columns

PAIR_KEY = ("user_id", "follower_id")
FOLLOW = "follow"
UNFOLLOW = "unfollow"
MUTE = "mute"
# Sentinel day for the snapshot, earlier than any date that a timestamp can represent.
_SNAPSHOT_DAY = -(1 << 30)


def is_valid_pair() -> Column:
    """Return whether a row has two different non-null ids."""
    return col("user_id") != col("follower_id")


def to_follow_states(events: DataFrame) -> DataFrame:
    """Return each valid event's pair key and a ``verdict`` struct whose maximum is the pair's latest state."""
    follow_state = struct(
        "event_time", "event_id", (col("kind") == UNFOLLOW).alias("ended")
    )
    valid_events = events.filter(
        is_valid_pair() & isnotnull("event_time") & col("kind").isin(FOLLOW, UNFOLLOW)
    )
    return valid_events.select(*PAIR_KEY, follow_state.alias("verdict"))


def signed_graph(snapshot: DataFrame, events: DataFrame) -> Graph:
    """Build the snapshot's graph. An edge ``is_negative`` if either account has since muted or unfollowed the other."""
    negative_events = events.filter(col("kind").isin(MUTE, UNFOLLOW)).selectExpr(
        *PAIR_KEY, "true AS is_rebuff"
    )
    combined = union_all(
        snapshot.selectExpr(*PAIR_KEY, "false AS is_rebuff"), negative_events
    )
    flags = [
        expr("bool_or(is_rebuff) AS is_negative"),
        expr("bool_or(NOT is_rebuff) AS is_linked"),
    ]
    return Graph.over(
        materialize(
            canonical_edges(combined, *PAIR_KEY, values=flags)
            .filter("is_linked")
            .drop("is_linked")
        )
    )


def link_history(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """For each pair ``(u, v)`` ever linked at the end of a day, return the days its state changes as ``switches``."""
    initial_states = snapshot.filter(is_valid_pair()).select(
        *PAIR_KEY,
        lit(_SNAPSHOT_DAY).alias("day"),
        struct(lit(False).alias("ended")).alias("verdict"),
    )
    states = union_all(
        to_follow_states(events).withColumn("day", day_number("verdict.event_time")),
        initial_states,
    )
    is_upward = col("follower_id") < col("user_id")
    pair_window = Window.partitionBy("u", "v").orderBy("day")

    def get_latest_state(direction_filter: Column) -> Column:
        return ~F.max(when(direction_filter, col("verdict")))["ended"]

    def forward_fill_state(direction_col: str) -> Column:
        return coalesce(
            last(direction_col, ignorenulls=True).over(pair_window), lit(False)
        )

    return (
        states.groupBy(*ordered_ends(*PAIR_KEY), "day")
        .agg(
            get_latest_state(is_upward).alias("up"),
            get_latest_state(~is_upward).alias("down"),
        )
        .withColumn("linked", forward_fill_state("up") | forward_fill_state("down"))
        .withColumn("was_linked", lag("linked", default=False).over(pair_window))
        .filter("linked != was_linked")
        .groupBy("u", "v")
        .agg(sort_array(collect_list("day")).alias("switches"))
    )


def daily_triangle_changes(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """For each UTC date with an event, count end-of-day edges and triangles, and the triangles formed and broken.

    Triangles are enumerated once for all days, since a triangle can change only when one of its edges changes state.
    """
    graph = Graph.over(materialize(link_history(snapshot, events)))

    def exists_at_end_of(day_expr: str) -> Column:
        edge_conditions = (
            f"size(filter({side}, switch -> switch <= {day_expr})) % 2 = 1"
            for side in ("ab", "ac", "bc")
        )
        return indicator(expr(" AND ".join(edge_conditions)))

    triangle_changes = (
        triangles(graph, "switches")
        .groupBy("ab", "ac", "bc")
        .count()
        .withColumn("day", expr("explode(array_distinct(ab || ac || bc))"))
        .withColumn(
            "change",
            col("count") * (exists_at_end_of("day") - exists_at_end_of("day - 1")),
        )
        .selectExpr(
            "day", "greatest(change, 0) AS formed", "greatest(-change, 0) AS broken"
        )
    )
    edge_changes = graph.edges.selectExpr("posexplode(switches) AS (turn, day)")
    daily_totals = sum_columns(
        ["day"],
        triangle_changes,
        edge_changes.selectExpr("day", "IF(turn % 2 = 0, 1, -1) AS edge_change"),
        to_follow_states(events).select(
            day_number("verdict.event_time").alias("day"), lit(1).alias("events")
        ),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("day")
    return (
        daily_totals.withColumn("edges", F.sum("edge_change").over(cumulative_window))
        .withColumn("triangles", F.sum(expr("formed - broken")).over(cumulative_window))
        .filter("events > 0")
        .select(
            date_from_unix_date("day").alias("event_date"),
            "edges",
            "triangles",
            "formed",
            "broken",
        )
    )
