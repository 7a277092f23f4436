"""Maximal clique enumeration using Bron-Kerbosch with pivoting, one search level per iteration.

Each vertex ``a`` is the root of a search over the subgraph induced by its forward neighbours, which is small even for
a hub (Eppstein, Löffler and Strash 2010). The subgraphs are stored as adjacency lists, one row per root and neighbour.
Each branch is a row holding disjoint subsets of these neighbours, so its size is bounded by the neighbour list:

- ``chosen``: the vertices in the current clique, excluding ``a``;
- ``open``: the candidate vertices that can still extend the clique;
- ``passed``: the excluded vertices, which could extend it but were explored by an earlier branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, explode, expr, size, sort_array

from wedgework.functions.arithmetic import total
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    closing_vertices,
    edges_with_lists,
    materialize_forward_neighbors,
)
from wedgework.plans.checkpoints import Checkpoint
from wedgework.plans.sizes import SizedTable, with_join_hint, materialize_sized
from wedgework.plans.skew import repartition_for_fanout
from wedgework.plans.totals import explode_variants, union_all


def find_maximal_cliques(graph: Graph) -> DataFrame:
    """Return the sorted ``members`` of every maximal clique with three or more vertices.

    Searches ignore neighbours earlier in degree order, because a hub has too many. A clique that such a neighbour
    extends is a suffix of a clique from another search, and is removed by a final anti join.
    """
    forward_neighbors = materialize_forward_neighbors(graph)
    adjacency = _links_by_start(graph, forward_neighbors)
    empty_array = array().cast("array<long>")
    branches = adjacency.rows.groupBy(*graph.key("a")).agg(
        _collect_ids_where("true").alias("open")
    )
    branches = branches.withColumns({"chosen": empty_array, "passed": empty_array})
    finished = []
    estimated_work = adjacency.size
    while True:
        reduced = _reduce_branches(
            graph,
            repartition_for_fanout(branches, graph.key("a", "chosen"), estimated_work),
            adjacency,
        )
        checkpoint = Checkpoint(reduced, work_left=total(F.pow(size("open"), 2)))
        finished.append(checkpoint.rows.filter("size(open) = 0"))
        if not (estimated_work := int(checkpoint.metrics["work_left"])):
            break
        branches = _expand_branches(
            graph, checkpoint.rows.filter("size(open) > 0"), adjacency
        )
    ordered_members = "array(a) || array_intersect(later, chosen) AS members"
    cliques = graph.lookup(
        union_all(*finished),
        forward_neighbors.rows,
        "a",
        spread=["chosen"],
        size=forward_neighbors.size,
    )
    cliques = cliques.selectExpr(*graph.scope, ordered_members)
    suffixes = (
        cliques.filter("size(members) > 3")
        .withColumn("length", expr("explode(sequence(3, size(members) - 1))"))
        .selectExpr(*graph.scope, "slice(members, -length, length) AS members")
    )
    maximal = cliques.join(suffixes.distinct(), graph.key("members"), "left_anti")
    return maximal.withColumn("members", sort_array("members"))


def _collect_ids_where(condition: str) -> Column:
    return expr(f"sort_array(collect_list(IF({condition}, id, NULL)))")


def _links_by_start(graph: Graph, forward_neighbors: SizedTable) -> SizedTable:
    """For each root ``a`` and forward neighbour ``id``, collect its ``links`` to other forward neighbours of ``a``.

    A root is skipped if it is first in a neighbour list that also contains all its own forward neighbours.
    """
    first_neighbors = forward_neighbors.rows.selectExpr(
        *graph.key("vertex"), "later[0] AS a", "later AS around"
    )
    joined = graph.lookup(
        first_neighbors,
        forward_neighbors.rows,
        "a",
        spread=["vertex"],
        size=forward_neighbors.size,
    )
    skipped_roots = materialize_sized(
        joined.filter("size(array_except(later, around)) = 0")
        .select(graph.key("a"))
        .distinct()
    )
    root_triangles = edges_with_lists(
        graph, forward_neighbors, skipping=skipped_roots
    ).withColumn("c", explode(closing_vertices()))
    links = root_triangles.select(
        *graph.key("a"),
        explode_variants({"id": "b", "linked": "c"}, {"id": "c", "linked": "b"}),
    )
    by_neighbor = repartition_for_fanout(
        links, graph.key("a", "id"), 2 * graph.edge_count
    ).groupBy(*graph.key("a", "id"))
    return materialize_sized(by_neighbor.agg(collect_list("linked").alias("links")))


def _reduce_branches(
    graph: Graph, branches: DataFrame, adjacency: SizedTable
) -> DataFrame:
    """Add candidates adjacent to all other candidates to the clique, as every maximal clique of the branch has them.

    A branch is pruned if an excluded vertex is adjacent to all candidates, since it cannot yield a new maximal clique.
    Otherwise its ``choices`` are the candidates not adjacent to the pivot, the candidate adjacent to the most others.
    """
    # The last chosen vertex is included only so that posexplode keeps branches with no open or passed vertices.
    return (
        branches.selectExpr(
            "*", "posexplode(open || passed || slice(chosen, -1, 1)) AS (seat, id)"
        )
        .join(with_join_hint(*adjacency), graph.key("a", "id"))
        .selectExpr(
            *graph.key("a", "chosen", "id"),
            "seat < size(open) AS is_open",
            "seat >= size(open) AND size(array_except(chosen, links)) = 0 AS is_passed",
            "array_except(open, links) AS strangers",
        )
        .groupBy(*graph.key("a", "chosen"))
        .agg(
            _collect_ids_where("is_open AND size(strangers) = 1").alias("taken"),
            _collect_ids_where("is_open AND size(strangers) > 1").alias("open"),
            _collect_ids_where("is_passed").alias("passed"),
            expr(
                "min(IF(is_open AND size(strangers) > 1, (size(strangers), strangers), NULL)) AS pivot"
            ),
            expr("bool_or(is_passed AND size(strangers) = 0) AS is_spent"),
        )
        .filter("NOT is_spent")
        .selectExpr(
            *graph.key("a", "open", "passed"),
            "chosen || taken AS chosen",
            "pivot.strangers AS choices",
        )
    )


def _expand_branches(
    graph: Graph, branches: DataFrame, adjacency: SizedTable
) -> DataFrame:
    """Create one child branch per choice, moving the preceding choices to the excluded set."""
    previous_choices = "slice(choices, 1, turn)"
    return (
        branches.selectExpr("*", "posexplode(choices) AS (turn, id)")
        .join(with_join_hint(*adjacency), graph.key("a", "id"))
        .selectExpr(
            *graph.key("a"),
            "array_append(chosen, id) AS chosen",
            f"array_intersect(array_except(open, {previous_choices}), links) AS open",
            f"array_intersect(passed || {previous_choices}, links) AS passed",
        )
    )
