"""Metrics of a vertex's ego network: the vertex, its neighbours and the edges among them.

All are derived from degrees and triangles, so no large neighbourhood is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    regr_slope,
    when,
)

from wedgework import settings
from wedgework.functions.arithmetic import deterministic_randint, ratio_or_null
from wedgework.functions.arrays import count_circles
from wedgework.operators.components import connected_components
from wedgework.operators.graph import Graph, both_directions, ordered_ends
from wedgework.operators.triangles import (
    explode_corner_counts,
    explode_rotations,
    count_corners,
    triangles,
    vertex_triangles,
)
from wedgework.plans.checkpoints import Checkpoint, materialize, materialize_counted
from wedgework.plans.chunks import map_groups
from wedgework.plans.sizes import table_bytes, partition_count_for_size
from wedgework.plans.skew import count_keys, salted_join
from wedgework.plans.totals import add_sums, union_all

# Vertex groups are smaller than a chunk by this factor, which leaves headroom for skewed group sizes.
_GROUPS_PER_CHUNK = 16
_GROUP_SEED = 19


def ego_conductance(graph: Graph) -> DataFrame:
    """Compute each ego network's conductance, and set ``is_seed`` if no neighbour's is lower.

    Such local minima are good seeds for community detection (Gleich and Seshadhri 2012).
    """
    graph.require_single()
    degrees = graph.vertices.select("vertex", "degree")
    neighbor_degrees = graph.neighbor_values(degrees).selectExpr(
        "vertex", "degree AS neighbor_degrees"
    )
    volume = expr("degree + neighbor_degrees")
    inner_edges = expr("degree + triangles")
    boundary_edges = volume - 2 * inner_edges
    scores = materialize(
        add_sums(
            degrees,
            ["vertex"],
            neighbor_degrees,
            explode_corner_counts(triangles(graph)),
        ).select(
            "vertex",
            inner_edges.alias("inner_edges"),
            boundary_edges.alias("boundary_edges"),
            ratio_or_null(
                boundary_edges, least(volume, 2 * graph.edge_count - volume)
            ).alias("conductance"),
        )
    )
    neighbor_scores = graph.neighbor_values(scores.select("vertex", "conductance"))
    min_neighbor_scores = neighbor_scores.groupBy("vertex").agg(
        F.min("conductance").alias("best_rival")
    )
    is_seed = expr("coalesce(conductance = least(conductance, best_rival), false)")
    return (
        scores.join(min_neighbor_scores, "vertex")
        .withColumn("is_seed", is_seed)
        .drop("best_rival")
    )


def structural_holes(graph: Graph) -> DataFrame:
    """Compute each vertex's ``effective_size`` and ``network_constraint`` (Burt 1992). Brokers have low constraint."""
    indirect_paths = explode_rotations(triangles(graph, vertex_value="degree")).select(
        *graph.scope,
        *ordered_ends("b", "c"),
        lit(1).alias("support"),
        (1 / col("a_value")).alias("indirect"),
    )
    degree = count("*")
    return (
        both_directions(add_sums(graph.edges, graph.key("u", "v"), indirect_paths))
        .groupBy(*graph.key("vertex"))
        .agg(
            degree.alias("degree"),
            (degree - F.sum("support") / degree).alias("effective_size"),
            (F.sum(F.pow(1 + col("indirect"), 2)) / F.pow(degree, 2)).alias(
                "network_constraint"
            ),
        )
    )


def ego_anomalies(graph: Graph) -> DataFrame:
    """Score how far each ego network's edge count deviates from a globally fitted power law (Akoglu et al. 2010).

    Stars fall far below the fit and cliques far above it. Vertices of degree 1 are excluded.
    """
    graph.require_single()
    x, y = ln("degree"), ln("ego_edges")
    egos = Checkpoint(
        vertex_triangles(graph)
        .filter("degree >= 2")
        .selectExpr("vertex", "degree", "degree + triangles AS ego_edges"),
        slope=when(F.min("degree") < F.max("degree"), regr_slope(y, x)),
        mean_x=avg(x),
        mean_y=avg(y),
    )
    slope, mean_x, mean_y = (
        egos.metrics[name] or 0.0 for name in ("slope", "mean_x", "mean_y")
    )
    score = expr(
        "greatest(ego_edges, expected_edges) / least(ego_edges, expected_edges)"
        " * log1p(abs(ego_edges - expected_edges))"
    )
    return egos.rows.withColumn(
        "expected_edges", exp(mean_y + slope * (x - mean_x))
    ).withColumn("score", score)


def social_circles(graph: Graph) -> DataFrame:
    """Summarise the connected components among each vertex's neighbours: count, singleton count and largest size.

    A triangle links two neighbours of each of its vertices. Ordinary vertices are batched: one task receives all their
    links and emits only their summaries. The links of a vertex with very many triangles stay distributed across tasks.
    """
    triangles_df = materialize(triangles(graph))
    key_cols = graph.key("vertex")
    spark = triangles_df.sparkSession
    max_local_links = min(
        settings.hot_key_rows(spark), settings.chunk_rows(spark) // _GROUPS_PER_CHUNK
    )
    links = explode_rotations(triangles_df).selectExpr(
        *graph.scope, "a AS vertex", "b", "c"
    )
    counts, profile = count_keys(links, key_cols, "links")
    if graph.scope:
        summaries = _count_circles_distributed(graph, links, graph.arcs())
    elif profile.largest <= max_local_links:
        summaries = _count_circles_local(links, profile.rows)
    else:
        hubs = counts.filter(col("links") > max_local_links).select("vertex")
        hubs_size = table_bytes(hubs, profile.rows // (max_local_links + 1))
        non_hub_links, hub_links = (
            profile.lookup(
                links, hubs, key_cols, spread=["b", "c"], how=how, size=hubs_size
            )
            for how in ("left_anti", "left_semi")
        )
        hub_arcs = graph.lookup(
            graph.arcs(),
            hubs,
            "vertex",
            spread=["neighbor"],
            how="left_semi",
            size=hubs_size,
        )
        summaries = union_all(
            _count_circles_local(non_hub_links, profile.rows),
            _count_circles_distributed(graph, hub_links, hub_arcs),
        )
    return add_sums(
        graph.vertices.select(*key_cols, "degree"), key_cols, summaries
    ).selectExpr(
        *key_cols,
        "degree",
        "circles + degree - members AS circles",
        "degree - members AS lone_neighbors",
        "greatest(largest, 1) AS largest_circle",
    )


def _count_circles_local(links: DataFrame, link_count: int) -> DataFrame:
    """Return each ``vertex``'s number of non-singleton ``circles``, their total ``members`` and the ``largest`` size.

    ``link_count`` determines the number of groups and partitions.
    """
    num_groups = 1 + _GROUPS_PER_CHUNK * link_count // settings.chunk_rows(
        links.sparkSession
    )
    grouped = links.select(
        deterministic_randint(num_groups, _GROUP_SEED, "vertex").alias("group"),
        "vertex",
        "b",
        "c",
    )
    partitioned = grouped.repartition(
        min(
            num_groups,
            partition_count_for_size(grouped, table_bytes(grouped, link_count)),
        ),
        "group",
    )
    return map_groups(
        partitioned,
        ["group"],
        count_circles,
        ["vertex", "circles", "members", "largest"],
    )


def _count_circles_distributed(
    graph: Graph, links: DataFrame, arcs: DataFrame
) -> DataFrame:
    """Summarise circles for ego networks of any size, in one connected components run with ``arcs`` as the nodes."""
    key_cols = graph.key("vertex")
    nodes, node_count = materialize_counted(
        arcs.withColumn("node", monotonically_increasing_id())
    )
    for endpoint, other_endpoint, node_col in ("bcu", "cbv"):
        node_lookup = nodes.withColumnsRenamed({"neighbor": endpoint, "node": node_col})
        # An arc can be a hot join key only if both its endpoints are hubs.
        shard_counts = (
            graph.profile.shards(graph.key(column)) for column in ("vertex", endpoint)
        )
        shards = least(*shard_counts) if graph.profile.hot else None
        links = salted_join(
            links,
            node_lookup,
            [*key_cols, endpoint],
            size=table_bytes(nodes, node_count),
            shards=shards,
            spread=[other_endpoint],
        )
    return (
        nodes.join(
            connected_components(links.select("u", "v")).toDF("node", "component"),
            "node",
        )
        .groupBy(*key_cols, "component")
        .count()
        .groupBy(key_cols)
        .agg(
            count("*").alias("circles"),
            F.sum("count").alias("members"),
            F.max("count").alias("largest"),
        )
    )
