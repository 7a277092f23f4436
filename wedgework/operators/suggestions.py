"""Link prediction and triadic closure for unlinked pairs that share a neighbor (friends of friends).

Pairs that share only very large hubs are too numerous to enumerate. Suggestions and closure rates account for
them exactly using equivalence classes of vertices with the same hubs; see ``wedgework.plans.giants``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, when

from wedgework import settings
from wedgework.functions.arithmetic import pair_count, ratio_or_null
from wedgework.operators.graph import Graph, both_directions, ordered_ends
from wedgework.plans.checkpoints import materialize
from wedgework.plans.giants import Giants
from wedgework.plans.ranking import join_top_n, rank_top_n
from wedgework.plans.sizes import with_join_hint, materialize_sized, table_bytes
from wedgework.plans.skew import skew_aware_join
from wedgework.plans.tiles import combinations
from wedgework.plans.totals import add_sums, explode_variants, union_all, sum_columns


def split_by_time(edges: DataFrame, cutoff: datetime) -> tuple[Graph, DataFrame]:
    """Split edges by ``since`` into the graph before the cutoff and the later edges ``(u, v, formed)``."""
    dated = materialize(edges.filter(isnotnull("since")))
    before_cutoff = col("since") < lit(cutoff)
    return Graph.over(dated.filter(before_cutoff).select("u", "v")), dated.filter(
        ~before_cutoff
    ).selectExpr("u", "v", "1 AS formed")


def shared_neighbors(
    graph: Graph, *extra_pairs: DataFrame, max_degree: int | None = None
) -> DataFrame:
    """Return pairs ``(u, v)`` with ``common_friends``, ``rarity_score`` (Adamic and Adar 2003) and ``linked`` (0 or 1).

    The result covers every edge, every pair with a common neighbor of degree at most ``max_degree``, and
    every pair in ``extra_pairs``, whose additional columns are summed.
    """
    graph.require_single()
    centers = graph.vertices.filter(
        col("degree") <= (max_degree or graph.profile.largest)
    ).select("vertex", "degree")
    arcs = graph.lookup(graph.arcs(), centers, "vertex", spread=["neighbor"])
    wedges = combinations(
        arcs, ["vertex", "degree"], "neighbor", ["u", "v"], profile=graph.profile
    )
    return sum_columns(
        ["u", "v"],
        wedges.selectExpr(
            "u", "v", "1 AS common_friends", "1 / ln(degree) AS rarity_score"
        ),
        graph.edges.selectExpr("u", "v", "1 AS linked"),
        *extra_pairs,
    )


def suggest_links(graph: Graph, places: int = 10) -> DataFrame:
    """Return up to ``places`` unlinked ``candidate`` vertices per ``vertex``, ranked by common neighbor count."""
    hubs = _find_large_hubs(graph)
    pairs = (
        _score_top_candidates(graph, hubs, places) if hubs else shared_neighbors(graph)
    )
    candidates = both_directions(pairs.filter("linked = 0")).withColumnRenamed(
        "neighbor", "candidate"
    )
    ranked = materialize(
        rank_top_n(
            candidates, ["vertex"], [desc("common_friends"), "candidate"], places
        )
    )
    degrees = graph.vertices.select("vertex", "degree")
    size = table_bytes(degrees, graph.vertex_count)
    # A hub's neighbors all get the same candidates, so a candidate can be a hot key without being a hub.
    ranked = skew_aware_join(
        ranked,
        degrees.toDF("candidate", "other"),
        ["candidate"],
        size=size,
        spread=["vertex"],
    )
    jaccard = "common_friends / (degree + other - common_friends) AS jaccard"
    columns = [
        "vertex",
        "place",
        "candidate",
        "common_friends",
        jaccard,
        "rarity_score",
    ]
    return ranked.join(with_join_hint(degrees, size), "vertex").selectExpr(*columns)


def closure_rates(edges: DataFrame, cutoff: datetime) -> DataFrame:
    """Count unlinked pairs and how many later became edges, grouped by common neighbor count before the cutoff.

    ``edges`` must be distinct ``(u, v, since)`` rows with ``u < v``. See Kossinets and Watts (2006).
    """
    graph, new_edges = split_by_time(edges, cutoff)
    hubs = _find_large_hubs(graph)
    if hubs is None:
        pairs = shared_neighbors(graph, new_edges)
        counts = pairs.selectExpr(
            "common_friends", "1 - linked AS open_pairs", "formed AS closed_pairs"
        )
    else:
        pairs = _shared_neighbors_with_hub_counts(graph, hubs, new_edges)
        # Count all pairs by shared hubs alone, then reassign enumerated pairs to their full common neighbor count.
        corrections = explode_variants(
            {"common_friends": "shared", "open_pairs": -1, "closed_pairs": 0},
            {
                "common_friends": expr("common_friends + shared"),
                "open_pairs": 1 - col("linked"),
                "closed_pairs": "formed",
            },
        )
        num_pairs = when(expr("u = v"), pair_count("u_size")).otherwise(
            expr("u_size * v_size")
        )
        hub_pair_counts = hubs.links.rows.select("shared", num_pairs).toDF(
            "common_friends", "open_pairs"
        )
        counts = union_all(hub_pair_counts, pairs.select(corrections))
    return (
        sum_columns(["common_friends"], counts)
        .filter("common_friends > 0 AND open_pairs > 0")
        .withColumn("closure_rate", ratio_or_null("closed_pairs", "open_pairs"))
    )


def _max_tile_degree(graph: Graph) -> int:
    """Return the largest degree whose neighbor pairs fit in one tile."""
    return settings.tile_side_length(graph.edges.sparkSession)


def _find_large_hubs(graph: Graph) -> Giants | None:
    if graph.profile.largest <= _max_tile_degree(graph):
        return None
    hubs = graph.vertices.filter(col("degree") > _max_tile_degree(graph)).select(
        "vertex", "degree"
    )
    hub_arcs = graph.lookup(graph.arcs(), hubs, "vertex", spread=["neighbor"])
    return Giants.of(
        materialize(
            hub_arcs.selectExpr(
                "vertex AS group", "degree AS group_size", "neighbor AS member"
            )
        )
    )


def _shared_neighbors_with_hub_counts(
    graph: Graph, hubs: Giants, extra_pairs: DataFrame
) -> DataFrame:
    """Compute ``shared_neighbors`` over non-hub neighbors, then add the ``shared`` hub count and ``rarity`` score."""
    return hubs.with_shared(
        materialize(
            shared_neighbors(graph, extra_pairs, max_degree=_max_tile_degree(graph))
        )
    )


def _score_top_candidates(graph: Graph, hubs: Giants, places: int) -> DataFrame:
    """Return exact ``shared_neighbors`` scores for the pairs that could rank in a vertex's top ``places``."""
    return _shared_neighbors_with_hub_counts(
        graph, hubs, _top_candidates_via_hubs(graph, hubs, places)
    ).selectExpr(
        "u",
        "v",
        "linked",
        "common_friends + shared AS common_friends",
        "rarity_score + rarity AS rarity_score",
    )


def _top_candidates_via_hubs(graph: Graph, hubs: Giants, places: int) -> DataFrame:
    """Return pairs ``(u, v)`` that include each vertex's top candidates among those reachable through hubs.

    All vertices in a class share one candidate ranking. Each takes the top ``places`` entries, plus one extra
    for itself and one for each existing neighbor that could appear in the ranking.
    """
    members = hubs.members.rows.toDF("vertex", "class_id")
    existing_arcs = both_directions(
        hubs.with_shared(graph.edges.select("u", "v")).filter("shared > 0")
    )
    limit_terms = (
        members.selectExpr("vertex", f"{places + 1} AS wanted"),
        existing_arcs.selectExpr("vertex", "1 AS wanted"),
    )
    vertex_limits = materialize(
        add_sums(members.toDF("vertex", "own_class"), ["vertex"], *limit_terms)
    )
    class_limits, size = materialize_sized(
        vertex_limits.groupBy("own_class").agg(F.max("wanted").alias("wanted"))
    )

    symmetrize_expr = "inline(array_distinct(array((u AS own_class, v AS class_id), (v AS own_class, u AS class_id))))"
    class_links = hubs.links.rows.selectExpr(symmetrize_expr, "shared")
    links_with_limits = skew_aware_join(
        class_links, class_limits, ["own_class"], size=size, spread=["class_id"]
    )
    top_members = join_top_n(
        links_with_limits,
        hubs.members.rows,
        "class_id",
        ["member"],
        spread=["own_class"],
    )
    class_candidates = materialize(top_members.drop("class_id"))
    pairs = join_top_n(
        vertex_limits,
        class_candidates,
        "own_class",
        [desc("shared"), "member"],
        spread=["vertex"],
    )
    return pairs.filter("vertex != member").select(*ordered_ends("vertex", "member"))
