"""Triangle statistics grouped by vertex home area. Areas are compared by exact string match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from wedgework.functions.arithmetic import (
    indicator,
    pair_count,
    integer_divide,
    ratio_or_null,
)
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import triangles, vertex_triangles
from wedgework.plans.ranking import rank_top_n
from wedgework.plans.totals import sum_columns


def _with_areas(graph: Graph, accounts: DataFrame) -> Graph:
    graph.require_single()
    return graph.with_vertex_values(
        accounts.selectExpr("account_id AS vertex", "home_area")
    )


def top_accounts_by_area(
    graph: Graph, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` open accounts per area by triangle count. Null areas form their own group."""
    graph.require_single()
    counts = (
        vertex_triangles(graph)
        .filter("triangles > 0")
        .withColumnRenamed("vertex", "account_id")
    )
    open_accounts = accounts.filter(isnull("closed_at")).join(counts, "account_id")
    top_accounts = rank_top_n(
        open_accounts, ["home_area"], [desc("triangles"), "account_id"], top_n
    )
    return top_accounts.select(
        "account_id", "home_area", "place", "triangles", "degree"
    )


def area_summary(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Compute community metrics per area: vertices, internal edges and triangles, cut triangles and transitivity."""
    area_graph = _with_areas(graph, accounts)
    inner_degrees = (
        area_graph.lookup_ends(
            graph.edges, area_graph.vertices.select("vertex", "home_area")
        )
        .filter("u_home_area = v_home_area")
        .select(
            col("u_home_area").alias("home_area"),
            explode(array("u", "v")).alias("vertex"),
        )
        .groupBy("home_area", "vertex")
        .agg(count("*").alias("degree"))
    )
    is_inner = indicator(expr("a_value = b_value AND b_value = c_value"))
    area_triangles = triangles(area_graph, vertex_value="home_area").select(
        explode(array_distinct(array("a_value", "b_value", "c_value"))).alias(
            "home_area"
        ),
        is_inner.alias("inner_triangles"),
        (1 - is_inner).alias("cut_triangles"),
    )
    totals = sum_columns(
        ["home_area"],
        area_graph.vertices.selectExpr("home_area", "1 AS vertices"),
        inner_degrees.select(
            "home_area", "degree", pair_count("degree").alias("neighbor_pairs")
        ),
        area_triangles,
    )
    return totals.filter(isnotnull("home_area")).select(
        "home_area",
        "vertices",
        integer_divide("degree", 2).alias("inner_edges"),
        "inner_triangles",
        "cut_triangles",
        ratio_or_null(3 * col("inner_triangles"), "neighbor_pairs").alias(
            "transitivity"
        ),
    )


def area_mix(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Count triangles by the sorted areas of their vertices. Unknown areas are reported as empty strings."""
    areas = sort_array(
        array(*(coalesce(f"{vertex}_value", lit("")) for vertex in "abc"))
    )
    return (
        triangles(_with_areas(graph, accounts), vertex_value="home_area")
        .select(areas.alias("areas"))
        .groupBy(
            *(
                element_at("areas", position).alias(f"area_{position}")
                for position in (1, 2, 3)
            )
        )
        .agg(count("*").alias("triangles"))
    )
