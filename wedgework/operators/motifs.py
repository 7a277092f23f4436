"""Four-vertex motif counts: four-cliques, butterflies, and a census of all six connected motifs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    size,
)

from wedgework.functions.arithmetic import (
    WIDE_INTEGER,
    pair_count,
    integer_divide,
    ratio_or_zero,
    total,
)
from wedgework.operators.directed import DOWNWARD, UPWARD
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    closing_vertices,
    edges_with_lists,
    materialize_forward_neighbors,
    explode_side_counts,
)
from wedgework.plans.sizes import SizedTable
from wedgework.plans.skew import skew_aware_join, salted_join, repartition_for_fanout
from wedgework.plans.totals import add_sums, explode_variants, sum_columns

# Number of copies of each motif contained in each denser motif on the same four vertices, densest first.
SUBGRAPH_MULTIPLICITIES = {
    "clique": {},
    "diamond": {"clique": 6},
    "cycle": {"clique": 3, "diamond": 1},
    "tailed_triangle": {"clique": 12, "diamond": 4},
    "star": {"clique": 4, "diamond": 2, "tailed_triangle": 1},
    "path": {"clique": 12, "diamond": 6, "cycle": 4, "tailed_triangle": 2},
}


def _find_four_cliques(graph: Graph, adjacency: SizedTable) -> DataFrame:
    """Return each triangle ``a, b, c`` in degree order, with the forward neighbors common to all three vertices."""
    edges = edges_with_lists(graph, adjacency).select(
        *graph.key("a", "b"), closing_vertices().alias("candidates")
    )
    # An inner explode would make Spark recompute the intersection in an inferred filter.
    triangles = edges.withColumn("c", explode_outer("candidates")).filter(
        isnotnull("c")
    )
    c_neighbors = adjacency.rows.withColumnRenamed("vertex", "c")
    joined = skew_aware_join(
        triangles,
        c_neighbors,
        graph.key("c"),
        size=adjacency.size,
        spread=["a", "b"],
        how="left",
    )
    return joined.select(
        *graph.key("a", "b", "c"),
        coalesce(closing_vertices(), array()).alias("fourths"),
    )


def four_cliques(graph: Graph) -> DataFrame:
    """Return the four-clique count and higher-order clustering of each vertex in a triangle (Yin et al. 2018)."""
    contributions = (
        _find_four_cliques(graph, materialize_forward_neighbors(graph))
        .selectExpr(
            *graph.scope,
            "size(fourths) AS cliques",
            "posexplode(array(a, b, c) || fourths) AS (seat, vertex)",
        )
        .selectExpr(
            *graph.key("vertex"),
            "IF(seat < 3, 1, 0) AS triangles",
            "IF(seat < 3, cliques, 1) AS four_cliques",
        )
    )
    closure = ratio_or_zero(
        3 * col("four_cliques"), expr("double(triangles) * (degree - 2)")
    )
    vertex_counts = add_sums(graph.vertices, graph.key("vertex"), contributions)
    return vertex_counts.filter("triangles > 0").withColumn("clique_closure", closure)


def _degree_ordered_wedges(graph: Graph, ranked_adjacency: SizedTable) -> DataFrame:
    """Return the wedges ``vertex, neighbor, last`` in which ``last`` ranks highest in degree order.

    Two such wedges with the same endpoints form a four-cycle, and every four-cycle is exactly one such pair.
    The cost per edge is the smaller of its endpoint degrees (Chiba and Nishizeki 1985).
    """
    degrees = graph.vertices.select(*graph.key("vertex", "degree"))
    arcs = graph.lookup(graph.arcs(), degrees, "vertex", spread=["neighbor"])
    return (
        graph.lookup(
            arcs,
            ranked_adjacency.rows,
            "neighbor",
            spread=["vertex"],
            size=ranked_adjacency.size,
        )
        .selectExpr("*", "posexplode(later) AS (position, last)")
        .filter(
            "IF(degree = vertex_values[position], vertex < last, degree < vertex_values[position])"
        )
    )


def _count_four_cycles(graph: Graph, ranked_adjacency: SizedTable) -> DataFrame:
    """Return partial counts that sum to the number of four-cycles."""
    by_endpoints = _degree_ordered_wedges(graph, ranked_adjacency).groupBy(
        *graph.key("vertex", "last")
    )
    return by_endpoints.agg(pair_count(F.count("*")).alias("cycle")).select(
        *graph.key("cycle")
    )


def count_butterflies(graph: Graph) -> DataFrame:
    """Count the butterflies containing each vertex of a ``directed_graph``, ``as_source`` and ``as_target``.

    A butterfly is two sources that both point to the same two targets, the bipartite analogue of a triangle.
    Butterflies are counted from wedges with shared endpoints, without enumerating them (Wang et al. 2019).
    """
    adjacency = materialize_forward_neighbors(graph, edge_value="directions")
    wedges = _same_direction_wedges(graph, adjacency)
    key = graph.key("vertex", "inward")
    if graph.profile.hot:
        key.append("shard")
        wedges = (
            wedges.withColumn("shards", graph.profile.shards(graph.key("vertex")))
            .withColumn("shard", expr("explode(sequence(0, shards - 1))"))
            .withColumn(
                "lasts",
                expr(
                    "IF(shards = 1, lasts, filter(lasts, x -> pmod(hash(x), shards) = shard))"
                ),
            )
        )
    # Shuffle wedges as arrays, and explode them only in partitions small enough to sort in memory.
    fanout = adjacency.rows.select(*graph.key("vertex"), size("later").alias("lasts"))
    (max_wedges,) = (
        fanout.join(graph.vertices, graph.key("vertex"))
        .agg(total(expr("(degree - 1) * lasts")))
        .first()
    )
    butterfly_wedges = (
        repartition_for_fanout(
            wedges.filter("size(lasts) > 0").select(*key, "neighbor", "lasts"),
            key,
            max_wedges,
        )
        .select(*key, "neighbor", explode("lasts").alias("last"))
        .withColumn("others", F.count("*").over(Window.partitionBy(*key, "last")) - 1)
        .filter("others > 0")
    )
    # Both wedges of a butterfly count its endpoints, so double the center counts too and halve the totals.
    roles = explode_variants(
        *(
            {"vertex": endpoint, "is_source": "inward", "twice": "others"}
            for endpoint in ("vertex", "last")
        ),
        {"vertex": "neighbor", "is_source": ~col("inward"), "twice": 2 * col("others")},
    )
    contributions = butterfly_wedges.select(*graph.scope, roles).selectExpr(
        *graph.key("vertex"),
        "IF(is_source, twice, 0) AS as_source",
        "IF(is_source, 0, twice) AS as_target",
    )
    doubled_counts = add_sums(
        graph.vertices.select(*graph.key("vertex")), graph.key("vertex"), contributions
    )
    return doubled_counts.withColumns(
        {role: integer_divide(role, 2) for role in ("as_source", "as_target")}
    )


def _same_direction_wedges(graph: Graph, adjacency: SizedTable) -> DataFrame:
    """Return degree-ordered wedges ``(vertex, neighbor, lasts)`` whose edges both point ``inward`` or both outward.

    If ``vertex`` precedes ``neighbor`` in degree order, any forward neighbor of ``neighbor`` can end the wedge.
    Otherwise ``vertex`` is itself one of those forward neighbors, and only the ones after it qualify.
    """

    def filter_by_direction(smaller_mask: int, larger_mask: int) -> Column:
        return expr(
            f"filter(later, (x, i) -> (edge_values[i] & IF(x < vertex, {smaller_mask}, {larger_mask})) != 0)"
        )

    directions = explode_variants(
        {"inward": lit(True), "later": filter_by_direction(UPWARD, DOWNWARD)},
        {"inward": lit(False), "later": filter_by_direction(DOWNWARD, UPWARD)},
    )
    directed_adjacency = adjacency.rows.select(*graph.key("vertex"), directions).filter(
        "size(later) > 0"
    )
    arcs = directed_adjacency.selectExpr("*", "posexplode(later) AS (position, other)")
    backward_wedges = arcs.selectExpr(
        *graph.key("other AS vertex", "vertex AS neighbor", "inward"),
        "slice(later, position + 2, size(later)) AS lasts",
    )
    forward_wedges = salted_join(
        arcs.selectExpr(
            *graph.key("vertex"), "other AS neighbor", "NOT inward AS inward"
        ),
        directed_adjacency.withColumnsRenamed({"vertex": "neighbor", "later": "lasts"}),
        graph.key("neighbor", "inward"),
        size=adjacency.size,
        shards=graph.profile.shards(graph.key("neighbor")),
        spread=["vertex"],
    )
    return backward_wedges.unionByName(forward_wedges)


def motif_census(graph: Graph) -> DataFrame:
    """Count the ``occurrences`` of each connected four-vertex motif as an induced subgraph.

    Only cliques are enumerated. Other counts derive from degrees, edge supports and four-cycles (Ahmed et al. 2015).
    Counts use ``WIDE_INTEGER`` because the star count of a hub with four million neighbors overflows a 64-bit long.
    """
    ranked_adjacency = materialize_forward_neighbors(graph, vertex_value="degree")
    adjacency = SizedTable(
        ranked_adjacency.rows.select(*graph.key("vertex", "later")),
        ranked_adjacency.size,
    )
    triangles = edges_with_lists(graph, adjacency).select(
        *graph.key("a", "b"), explode(closing_vertices()).alias("c")
    )
    edges = graph.with_end_degrees(
        add_sums(
            graph.edges,
            graph.key("u", "v"),
            explode_side_counts(triangles, *graph.scope),
        )
    )

    def select_counts(df: DataFrame, **counts: Column) -> DataFrame:
        return df.select(
            *graph.scope,
            *(count.cast(WIDE_INTEGER).alias(motif) for motif, count in counts.items()),
        )

    def multiply_as_decimal(left: Column, right: Column) -> Column:
        return left.cast("decimal(19,0)") * right.cast("decimal(12,0)")

    u_degree = col("u_degree")
    v_degree = col("v_degree")
    support = col("support")
    totals = sum_columns(
        graph.scope,
        select_counts(_find_four_cliques(graph, adjacency), clique=size("fourths")),
        select_counts(_count_four_cycles(graph, ranked_adjacency), cycle=col("cycle")),
        select_counts(
            graph.vertices,
            star=multiply_as_decimal(pair_count("degree"), col("degree") - 2),
        ),
        select_counts(
            edges,
            diamond=pair_count("support"),
            tailed_triangle=multiply_as_decimal(support, u_degree + v_degree - 4),
            path=multiply_as_decimal(u_degree - 1, v_degree - 1) - support,
        ),
    )
    # The sums above count each star once per leaf, and each tailed triangle once per side adjacent to its tail.
    overcount_factors = {"star": 3, "tailed_triangle": 2}
    for motif, denser in SUBGRAPH_MULTIPLICITIES.items():
        non_induced = (col(motif) / overcount_factors.get(motif, 1)).cast(WIDE_INTEGER)
        totals = totals.withColumn(
            motif,
            non_induced - sum(count * col(other) for other, count in denser.items()),
        )
    variants = (
        {"motif": lit(motif), "occurrences": motif} for motif in SUBGRAPH_MULTIPLICITIES
    )
    return totals.select(*graph.scope, explode_variants(*variants))
