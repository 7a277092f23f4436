"""Estimate the number of vertex pairs within each hop distance using multi-source breadth-first search (BFS).

Each search is one bit in every vertex's row, so one join and one bitwise OR advance all searches by a hop (Then et al.
2014). The source vertices are a stratified sample. Vertices are ordered by component size and then by their number
of two-edge walks, so that each stratum holds vertices of similar reach, and the first strata are the smallest.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, desc, expr, xxhash64

from wedgework.functions.arithmetic import total, decimal_sum
from wedgework.operators.components import connected_components
from wedgework.operators.graph import Graph
from wedgework.plans.checkpoints import CheckpointSeries, materialize
from wedgework.plans.ranking import add_global_row_number
from wedgework.plans.skew import with_key_totals
from wedgework.plans.totals import add_sums, union_all

SEARCHES_PER_STRATUM = 64


def pairs_within_hops(
    graph: Graph, num_strata: int = 32, min_coverage: float = 0.999
) -> DataFrame:
    """For each ``hops`` from 1, return the ``pairs_within`` that distance and the exact number of ``connected_pairs``.

    Stops once the fraction ``min_coverage`` of connected pairs is reached. The first row is always exact. The rest are
    exact if there are no more vertices than searches, and otherwise typically accurate to within two percent.
    """
    graph.require_single()
    component_sizes = with_key_totals(
        materialize(connected_components(graph.edges)),
        ["component"],
        "size",
        spread=["vertex"],
    )
    walks = graph.neighbor_values(
        graph.vertices.selectExpr("vertex", "degree AS walks")
    ).drop("neighbor")
    vertices = materialize(
        add_sums(component_sizes.drop("component"), ["vertex"], walks)
    )
    connected_pairs = (
        int(vertices.agg(decimal_sum(col("size") - 1)).first()[0] or 0) // 2
    )
    ranked, vertex_count = add_global_row_number(
        vertices, [desc("size"), desc("walks"), xxhash64("vertex"), "vertex"], "rank"
    )

    boundaries = (
        min(
            vertex_count,
            max(SEARCHES_PER_STRATUM * n, vertex_count * n**2 // num_strata**2),
        )
        for n in range(num_strata + 1)
    )
    strata = {
        f"bits_{n}": range(start, stop)
        for n, (start, stop) in enumerate(pairwise(boundaries))
        if start < stop
    }
    # Weight each set bit by the number of vertices that its sampled source represents.
    weighted_counts = (
        f"bit_count({name}) * {max(len(ranks) / SEARCHES_PER_STRATUM, 1)}D"
        for name, ranks in strata.items()
    )
    estimated_reach = expr(" + ".join(weighted_counts) or "0D")
    checkpoints = CheckpointSeries()
    initial_state = ranked.select(
        "vertex",
        "size",
        *(_source_bitmask(ranks).alias(name) for name, ranks in strata.items()),
    )
    state = checkpoints.advance(
        initial_state.filter(estimated_reach > 0),
        pairs=total(estimated_reach * (col("size") - 1)),
    )

    bitmask_aggs = [bit_or(name).alias(name) for name in strata]
    reachable_pairs = state.metrics["pairs"]
    rows, coverage = [], 0.0
    while connected_pairs and coverage < min_coverage:
        visited = state.rows.select("vertex", *strata)
        expanded = (
            union_all(visited, graph.neighbor_values(visited))
            .groupBy("vertex")
            .agg(*bitmask_aggs)
        )
        state = checkpoints.advance(expanded, pairs=total(estimated_reach))
        coverage = min((state.metrics["pairs"] - vertex_count) / reachable_pairs, 1.0)
        rows.append(
            (
                len(rows) + 1,
                max(round(coverage * connected_pairs) if rows else 0, graph.edge_count),
                connected_pairs,
            )
        )
    return graph.edges.sparkSession.createDataFrame(
        rows, "hops int, pairs_within long, connected_pairs long"
    )


def _source_bitmask(ranks: range) -> Column:
    """Assign a unique bit to the middle vertex of each equal-sized bucket of a stratum, and 0 to all other vertices."""
    num_sources = min(len(ranks), SEARCHES_PER_STRATUM)
    source_ranks = ", ".join(
        f"{ranks[(2 * n + 1) * len(ranks) // (2 * num_sources)]}L"
        for n in range(num_sources)
    )
    return expr(
        f"IF(rank IN ({source_ranks}), shiftleft(1L, int(array_position(array({source_ranks}), rank)) - 1), 0L)"
    )
