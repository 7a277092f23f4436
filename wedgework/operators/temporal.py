"""Temporal triangle metrics. A triangle's formation time is the latest ``since`` of its three edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from wedgework.functions.arithmetic import integer_divide, ratio_or_null
from wedgework.functions.utc import (
    MICROS_PER_SECOND,
    micros_between,
    month_start,
    seconds_between,
)
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import explode_rotations, median_of_three, triangles
from wedgework.plans.totals import explode_variants, sum_columns

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def timed_graph(pairs: DataFrame, src: str, dst: str, time_col: str) -> Graph:
    """Build a graph with each edge's earliest timestamp as ``since``, dropping rows with a null timestamp."""
    return Graph.from_pairs(
        pairs.filter(isnotnull(time_col)),
        src,
        dst,
        values=[F.min(time_col).alias("since")],
    )


def _year_month() -> Column:
    return date_format("month", "yyyy-MM").alias("year_month")


def _formation_month() -> Column:
    return month_start(greatest("ab", "ac", "bc")).alias("month")


def monthly_growth(graph: Graph) -> DataFrame:
    """Return new and cumulative edge and triangle counts for each UTC month with a new edge."""
    monthly_counts = sum_columns(
        graph.key("month"),
        graph.edges.select(
            *graph.scope, month_start("since").alias("month"), lit(1).alias("new_edges")
        ),
        triangles(graph, "since").select(
            *graph.scope, _formation_month(), lit(1).alias("new_triangles")
        ),
    )
    # There is one row per month, so window partitions stay small.
    cumulative_window = Window.partitionBy(*graph.scope).orderBy("month")
    return monthly_counts.select(
        *graph.scope,
        _year_month(),
        "new_edges",
        "new_triangles",
        F.sum("new_edges").over(cumulative_window).alias("total_edges"),
        F.sum("new_triangles").over(cumulative_window).alias("total_triangles"),
    )


def closure_delays(graph: Graph) -> DataFrame:
    """Return the approximate monthly p50 and p90 delay, in seconds, between a triangle's second and third edges."""
    delay = seconds_between(
        median_of_three("ab", "ac", "bc"), greatest("ab", "ac", "bc")
    )
    quantiles = percentile_approx(delay, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        triangles(graph, "since")
        .groupBy(*graph.scope, _formation_month())
        .agg(
            count("*").alias("triangles"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
        .select(*graph.scope, _year_month(), "triangles", "p50_seconds", "p90_seconds")
    )


def _directed_timed_graph(links: DataFrame, src: str, dst: str, time_col: str) -> Graph:
    """Build a graph from links with a non-null timestamp, with each direction's earliest time in ``first_seen``."""
    is_ascending = col(src).cast("long") < col(dst).cast("long")
    first_seen = struct(
        F.min(when(is_ascending, col(time_col))).alias("up"),
        F.min(when(~is_ascending, col(time_col))).alias("down"),
    )
    return Graph.from_pairs(
        links.filter(isnotnull(time_col)),
        src,
        dst,
        values=[first_seen.alias("first_seen")],
    )


def _first_link_time(source: str, target: str) -> Column:
    """Return the time of the first link from one triangle vertex to another, or null if there is none."""
    edge_col = "".join(sorted(source + target))
    return expr(f"IF({source} < {target}, {edge_col}.up, {edge_col}.down)")


def referred_links(links: DataFrame, src: str, dst: str, time_col: str) -> DataFrame:
    """Count each ``target``'s incoming ``links`` and how many were ``referred`` (Romero and Kleinberg 2010).

    A link is referred if a two-hop path from its source to its target existed strictly before it appeared.
    """
    graph = _directed_timed_graph(links, src, dst, time_col)

    def build_referral_via_a(source: str, target: str) -> dict[str, Column | str]:
        link_time = _first_link_time(source, target)
        is_referred = (_first_link_time(source, "a") < link_time) & (
            _first_link_time("a", target) < link_time
        )
        return {"source": source, "target": target, "holds": is_referred}

    candidates = explode_rotations(triangles(graph, "first_seen")).select(
        explode_variants(build_referral_via_a("b", "c"), build_referral_via_a("c", "b"))
    )
    both_directions = explode_variants(
        {"target": "v", "time": "first_seen.up"},
        {"target": "u", "time": "first_seen.down"},
    )
    return sum_columns(
        ["target"],
        graph.edges.select(both_directions)
        .filter("time IS NOT NULL")
        .selectExpr("target", "1 AS links"),
        candidates.filter("holds").distinct().selectExpr("target", "1 AS referred"),
    ).withColumn("referred_share", ratio_or_null("referred", "links"))


def find_cycles_in_window(
    links: DataFrame, src: str, dst: str, time_col: str, within_seconds: int = 3600
) -> DataFrame:
    """Find cycles ``a -> b -> c -> a`` whose first-seen times span at most ``within_seconds``; ``a`` is the smallest id."""
    graph = _directed_timed_graph(links, src, dst, time_col)

    def build_cycle_columns(second: str, third: str) -> dict[str, Column | str]:
        link_times = {
            "t1": _first_link_time("a", second),
            "t2": _first_link_time(second, third),
            "t3": _first_link_time(third, "a"),
        }
        return {"b": second, "c": third, **link_times}

    span_micros = micros_between(least("t1", "t2", "t3"), greatest("t1", "t2", "t3"))
    return (
        explode_rotations(triangles(graph, "first_seen"))
        .filter("a < b AND a < c")
        .select(
            "a",
            explode_variants(
                build_cycle_columns("b", "c"), build_cycle_columns("c", "b")
            ),
        )
        .dropna()
        .filter(span_micros <= within_seconds * MICROS_PER_SECOND)
        .select(
            "a",
            "b",
            "c",
            integer_divide(span_micros, MICROS_PER_SECOND).alias("span_seconds"),
        )
    )
