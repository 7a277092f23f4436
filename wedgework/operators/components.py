"""Connected components by randomised contraction.

Each task contracts its own edges into local components. A vertex that appears in several local components
connects them, and the next iteration processes only those connections. Local components are labelled with their
first vertex in a random order, so adjacent ones often get the same label and merge immediately: even a long path
shrinks by a constant factor per iteration (after Bögeholz, Brand and Todor 2020).

Hubs need no salting, because each chunk of edges emits a single row per vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, count_if, sort_array

from wedgework.functions.arithmetic import integer_divide
from wedgework.functions.arrays import group_linked
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import vertex_triangles
from wedgework.plans.checkpoints import Checkpoint
from wedgework.plans.chunks import map_chunks
from wedgework.plans.sizes import SizedTable, table_bytes
from wedgework.plans.skew import skew_aware_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for every endpoint of the edges ``(u, v)``.

    The input is read once and may contain duplicates. A component is labelled with the id of one of its vertices,
    which may not be the smallest and may vary between runs. Fewer iterations are needed if a component's edges
    share a partition and their leading columns.
    """
    label_tables = []
    while True:
        local_components = map_chunks(
            edges, ["u", "v"], group_linked, ["vertex", "group"], seed=len(label_tables)
        )
        checkpoint = Checkpoint(
            local_components.groupBy("vertex").agg(
                sort_array(collect_set("group")).alias("groups")
            ),
            vertices=count("*"),
            torn=count_if(F.size("groups") > 1),
        )
        groups = checkpoint.rows.selectExpr("vertex", "groups[0] AS group")
        label_tables.append(
            SizedTable(groups, table_bytes(groups, checkpoint.metrics["vertices"]))
        )
        if not checkpoint.metrics["torn"]:
            return _backpropagate_labels(label_tables)
        overlapping_groups = (
            checkpoint.rows.filter("size(groups) > 1").select("groups").distinct()
        )
        edges = overlapping_groups.selectExpr(
            "groups[0] AS u", "explode(slice(groups, 2, size(groups))) AS v"
        )


def _backpropagate_labels(label_tables: list[SizedTable]) -> DataFrame:
    """Propagate the final labels back through the iterations, from the smallest table to the largest."""
    labels, size = label_tables[-1]
    for groups, groups_size in reversed(label_tables[:-1]):
        group_labels = labels.toDF("group", "component")
        joined = skew_aware_join(
            groups, group_labels, ["group"], size=size, spread=["vertex"], how="left"
        )
        labels = joined.select("vertex", coalesce("component", "group"))
        size = groups_size
    return labels.toDF("vertex", "component")


def component_summary(graph: Graph) -> DataFrame:
    """Count the vertices, edges and triangles of each component, identified by its smallest vertex id."""
    graph.require_single()
    return (
        vertex_triangles(graph)
        .join(connected_components(graph.edges), "vertex")
        .groupBy("component")
        .agg(
            F.min("vertex").alias("component_id"),
            count("*").alias("vertices"),
            integer_divide(F.sum("degree"), 2).alias("edges"),
            integer_divide(F.sum("triangles"), 3).alias("triangles"),
        )
        .drop("component")
    )
