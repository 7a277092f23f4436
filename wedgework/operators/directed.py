"""Triangles of a directed graph.

A directed graph is stored as an undirected one with a two-bit ``directions`` mask on each edge. Each triangle
is enumerated once, and all its directed patterns are derived from the bitmasks of its three edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count_if, expr, least, lit, when

from wedgework.functions.arithmetic import indicator, pair_count, ratio_or_zero
from wedgework.operators.graph import Graph, ordered_ends
from wedgework.operators.triangles import CORNERS, SIDES, explode_rotations, triangles
from wedgework.plans.totals import add_sums, explode_variants, sum_columns

UPWARD = 1
DOWNWARD = 2
MUTUAL = UPWARD | DOWNWARD

# The closed triad types of Holland and Leinhardt, mapped to the open types centred on their three vertices.
CLOSED_TRIADS = {
    "030T": ("021C", "021D", "021U"),
    "030C": ("021C", "021C", "021C"),
    "120D": ("021D", "111D", "111D"),
    "120U": ("021U", "111U", "111U"),
    "120C": ("021C", "111D", "111U"),
    "210": ("111D", "111U", "201"),
    "300": ("201", "201", "201"),
}
# The open triad types, mapped to the two tie types of their centre vertex.
OPEN_TRIADS = {
    "021D": ("outgoing", "outgoing"),
    "021U": ("incoming", "incoming"),
    "021C": ("incoming", "outgoing"),
    "111D": ("incoming", "mutual"),
    "111U": ("mutual", "outgoing"),
    "201": ("mutual", "mutual"),
}


def directions(src: str, dst: str) -> Column:
    """Aggregate an edge's rows into a bitmask: ``UPWARD`` for smaller id to larger, ``DOWNWARD`` for the reverse."""
    is_upward = col(src).cast("long") < col(dst).cast("long")
    return bit_or(when(is_upward, UPWARD).otherwise(DOWNWARD))


def directed_graph(pairs: DataFrame, src: str = "src", dst: str = "dst") -> Graph:
    """Build a graph from the distinct ``src -> dst`` pairs, with a ``directions`` bitmask on each edge."""
    return Graph.from_pairs(
        pairs, src, dst, values=[directions(src, dst).alias("directions")]
    )


def points_to(source: str, target: str, directions_col: str) -> Column:
    """Return whether the link ``source -> target`` exists, given their edge's direction bitmask."""
    return expr(
        f"{directions_col} & IF({source} < {target}, {UPWARD}, {DOWNWARD}) != 0"
    )


def _side_name(corner: str, other: str) -> str:
    return "".join(sorted(corner + other))


def _has_all_links(*links: str) -> Column:
    """Return whether a triangle has all the given links, each written as two vertices: ``ba`` is ``b -> a``."""
    condition = lit(True)
    for source, target in links:
        condition &= points_to(source, target, _side_name(source, target))
    return condition


def tie_counts() -> list[Column]:
    """Aggregate a vertex's arcs into counts of ``outgoing``-only, ``incoming``-only and ``mutual`` ties."""
    has_outgoing = points_to("vertex", "neighbor", "directions")
    has_incoming = points_to("neighbor", "vertex", "directions")
    conditions = {
        "outgoing": ~has_incoming,
        "incoming": ~has_outgoing,
        "mutual": has_outgoing & has_incoming,
    }
    return [
        count_if(condition).alias(tie_type)
        for tie_type, condition in conditions.items()
    ]


def _count_ties_by_vertex(graph: Graph) -> DataFrame:
    return graph.arcs("directions").groupBy(*graph.key("vertex")).agg(*tie_counts())


def _closed_triad_type() -> Column:
    """Derive a triangle's triad type from its number of mutual edges and whether it has a source or sink vertex."""
    mutual_count = sum(indicator(col(side) == MUTUAL) for side in SIDES)
    links = [
        (src, dst, indicator(_has_all_links(src + dst)))
        for src, dst in permutations(CORNERS, 2)
    ]
    has_source = (
        least(
            *(
                sum(link for _, dst, link in links if dst == corner)
                for corner in CORNERS
            )
        )
        == 0
    )
    has_sink = (
        least(
            *(
                sum(link for src, _, link in links if src == corner)
                for corner in CORNERS
            )
        )
        == 0
    )
    return (
        when(mutual_count == 3, "300")
        .when(mutual_count == 2, "210")
        .when(
            mutual_count == 1,
            when(has_source, "120D").when(has_sink, "120U").otherwise("120C"),
        )
        .otherwise(when(has_source, "030T").otherwise("030C"))
    )


def triad_census(graph: Graph) -> DataFrame:
    """Count the ``triads`` of each of the 13 connected types.

    Open triads are counted without enumeration, as all pairs of ties at a vertex minus those closed by a triangle.
    """

    def count_tie_pairs(first: str, second: str) -> Column:
        return pair_count(first) if first == second else col(first) * col(second)

    pair_counts = (
        count_tie_pairs(*tie_types).alias(name)
        for name, tie_types in OPEN_TRIADS.items()
    )
    closed_counts = (
        when(col("type") == name, col("count")).alias(name) for name in CLOSED_TRIADS
    )
    by_type = (
        triangles(graph, "directions")
        .groupBy(*graph.scope, _closed_triad_type().alias("type"))
        .count()
    )
    totals = sum_columns(
        graph.scope,
        _count_ties_by_vertex(graph).select(*graph.scope, *pair_counts),
        by_type.select(*graph.scope, *closed_counts),
    )
    counts = {name: col(name) for name in (*OPEN_TRIADS, *CLOSED_TRIADS)}
    for closed_type, open_types in CLOSED_TRIADS.items():
        for open_type in open_types:
            counts[open_type] -= col(closed_type)
    rows = (
        {"triad_type": lit(name), "triads": count} for name, count in counts.items()
    )
    return totals.select(*graph.scope, explode_variants(*rows))


def triangle_roles(graph: Graph) -> DataFrame:
    """Return each vertex's directed triangle counts by role and its directed clustering coefficient (Fagiolo 2007)."""
    roles = {
        "in_cycle": ("ab", "bc", "ca"),
        "as_source": ("ab", "ac", "bc"),
        "as_middle": ("ba", "ac", "bc"),
        "as_sink": ("ba", "ca", "bc"),
    }
    swap_bc = str.maketrans("bc", "cb")
    role_counts = (
        (
            indicator(_has_all_links(*links))
            + indicator(_has_all_links(*(link.translate(swap_bc) for link in links)))
        ).alias(role)
        for role, links in roles.items()
    )
    by_corner = explode_rotations(triangles(graph, "directions")).select(
        *graph.scope, col("a").alias("vertex"), *role_counts
    )
    total_degree = expr("outgoing + incoming + 2 * mutual")
    clustering = ratio_or_zero(
        expr(" + ".join(roles)), total_degree * (total_degree - 1) - 2 * col("mutual")
    )
    totals = add_sums(_count_ties_by_vertex(graph), graph.key("vertex"), by_corner)
    return totals.select(*graph.key("vertex"), *roles, clustering.alias("clustering"))


def mutual_ties(graph: Graph) -> DataFrame:
    """For each mutual pair, count the common neighbours that are mutual with, point to, or are pointed to by both."""
    common_neighbors = (
        explode_rotations(triangles(graph, "directions"))
        .filter(col("bc") == MUTUAL)
        .select(
            *graph.scope,
            *ordered_ends("b", "c"),
            indicator(_has_all_links("ab", "ba", "ac", "ca")).alias("mutual_thirds"),
            indicator(_has_all_links("ab", "ac")).alias("common_followers"),
            indicator(_has_all_links("ba", "ca")).alias("common_followed"),
        )
    )
    mutual_edges = graph.edges.filter(col("directions") == MUTUAL).select(
        *graph.key("u", "v")
    )
    return add_sums(mutual_edges, graph.key("u", "v"), common_neighbors)
