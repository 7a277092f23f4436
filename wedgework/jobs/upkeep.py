"""Persisted graph tables, maintained incrementally from batches of change events.

Version 0 of a table is the snapshot, and each batch of events produces the next version. A batch reads only
the table state prior to its own version, so it can be safely retried after a failure at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, unix_micros

from wedgework.operators.changes import (
    MARKED,
    STORED,
    vertex_removal_impact,
    extract_neighborhood,
    toggled_triangles,
)
from wedgework.operators.events import PAIR_KEY, is_valid_pair, to_follow_states
from wedgework.operators.graph import (
    Graph,
    both_directions,
    canonical_edges,
    ordered_ends,
)
from wedgework.operators.triangles import (
    explode_rotations,
    edge_triangles,
    vertex_triangles,
)
from wedgework.plans.batches import batch_number
from wedgework.plans.checkpoints import (
    materialize,
    materialize_counted,
    temporary_checkpoints,
)
from wedgework.plans.totals import union_all, sum_columns
from wedgework.sources.tables import ENDPOINT_LAYOUTS, KeyedTable, Layouts

SNAPSHOT = 0


class FollowTable:
    """Latest follow state per pair. Unfollows are kept as tombstones so late-arriving older events cannot undo them."""

    def __init__(self, spark: SparkSession, path: str, layouts: Layouts = ()):
        state_type = "struct<event_time: timestamp, event_id: long, ended: boolean>"
        schema = (
            f"user_id long, follower_id long, verdict {state_type}, in_snapshot boolean"
        )
        self.table = KeyedTable(spark, path, schema, PAIR_KEY, layouts)

    def load_snapshot(self, follows: DataFrame) -> None:
        """Initialize the table from raw ``(user_id, follower_id)`` rows. No-op if already initialized."""
        initial_state = "struct(timestamp(NULL) AS event_time, bigint(NULL) AS event_id, false AS ended) AS verdict"
        pairs = follows.filter(is_valid_pair()).select(*PAIR_KEY).distinct()
        self.table.replace(
            SNAPSHOT, pairs.selectExpr(*PAIR_KEY, initial_state, "true AS in_snapshot")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the active follows with their ``last_event_id`` and ``in_snapshot`` flag."""
        active_follows = self.table.read(before).filter("NOT verdict.ended")
        return active_follows.selectExpr(
            *PAIR_KEY, "verdict.event_id AS last_event_id", "in_snapshot"
        )

    def merge(self, events: DataFrame, version: int) -> DataFrame:
        """Upsert a batch of events and return the undirected edges ``(u, v)`` it adds or removes."""
        incoming = to_follow_states(events)
        affected_keys = both_directions(canonical_edges(incoming, *PAIR_KEY)).toDF(
            *PAIR_KEY
        )
        existing = self.table.read(version, among=affected_keys).withColumn(
            "earlier", col("verdict")
        )
        merged = materialize(
            union_all(existing, incoming.withColumn("in_snapshot", lit(False)))
            .groupBy(*PAIR_KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("verdict", "earlier", "in_snapshot")
                )
            )
        )
        self.table.upsert(version, merged.filter("verdict IS DISTINCT FROM earlier"))
        toggled = expr(
            "bool_and(verdict.ended) != bool_and(coalesce(earlier.ended, true))"
        )
        return (
            merged.groupBy(*ordered_ends(*PAIR_KEY))
            .agg(toggled.alias("switched"))
            .filter("switched")
            .select("u", "v")
        )

    def merge_by_arrival(self, events: DataFrame, num_batches: int) -> None:
        """Merge a backlog of events in roughly equal-sized batches, ordered by ``arrived_at``."""
        batch_col = batch_number(events, unix_micros("arrived_at"), num_batches)
        for batch_id in range(num_batches):
            with temporary_checkpoints(events.sparkSession):
                self.merge(
                    events.filter(batch_col == batch_id), self.table.next_version()
                )


class VertexTriangleTable:
    """Nonzero triangle counts per vertex, stored alongside the source follow table."""

    def __init__(self, spark: SparkSession, path: str):
        self.follows = FollowTable(
            spark, f"{path}/follows", [[endpoint] for endpoint in PAIR_KEY]
        )
        self.counts = KeyedTable(
            spark, f"{path}/counts", "vertex long, triangles long", ["vertex"]
        )

    def load_snapshot(self, follows: DataFrame) -> None:
        """Initialize both tables from raw follows, skipping any that is already initialized."""
        self.follows.load_snapshot(follows)
        if not self.counts.has(SNAPSHOT):
            with temporary_checkpoints(follows.sparkSession):
                self.counts.replace(
                    SNAPSHOT,
                    vertex_triangles(Graph.from_pairs(follows, *PAIR_KEY)).filter(
                        "triangles > 0"
                    ),
                )

    def apply(self, events: DataFrame, version: int) -> DataFrame:
        """Apply a batch and return the previous, gained, lost and new triangle counts per affected vertex."""
        toggled_edges = self.follows.merge(events, version)
        incident_follows = self.follows.table.around(toggled_edges, version).filter(
            "NOT verdict.ended"
        )
        neighborhood = extract_neighborhood(
            incident_follows.select(*ordered_ends(*PAIR_KEY)), toggled_edges
        )
        deltas = materialize(
            toggled_triangles(neighborhood)
            .select(explode(array("a", "b", "c")).alias("vertex"), "change")
            .groupBy("vertex")
            .agg(
                expr("count_if(change > 0) AS gained"),
                expr("count_if(change < 0) AS lost"),
            )
        )
        old_counts = self.counts.read(version, among=deltas).withColumnRenamed(
            "triangles", "triangles_before"
        )
        new_count = expr("triangles_before + gained - lost")
        report = materialize(
            sum_columns(["vertex"], old_counts, deltas).withColumn(
                "triangles_after", new_count
            )
        )
        self.counts.upsert(
            version,
            report.withColumn("triangles", new_count),
            delete_where=new_count == 0,
        )
        return report


class EdgeSupportTable:
    """Support (triangle count) per edge, stored alongside the source follow table."""

    def __init__(self, spark: SparkSession, path: str):
        self.follows = FollowTable(spark, f"{path}/follows")
        self.supports = KeyedTable(
            spark,
            f"{path}/supports",
            "u long, v long, support long",
            ["u", "v"],
            ENDPOINT_LAYOUTS,
        )

    def load_snapshot(self, follows: DataFrame) -> None:
        """Initialize both tables from raw follows, skipping any that is already initialized."""
        self.follows.load_snapshot(follows)
        if not self.supports.has(SNAPSHOT):
            with temporary_checkpoints(follows.sparkSession):
                self.supports.replace(
                    SNAPSHOT, edge_triangles(Graph.from_pairs(follows, *PAIR_KEY))
                )

    def apply(self, events: DataFrame, version: int) -> None:
        """Insert new edges, delete removed edges, and update edges whose triangles changed."""
        toggled_edges = self.follows.merge(events, version)
        subgraph = extract_neighborhood(
            self.supports.around(toggled_edges, version), toggled_edges
        )
        sides = explode_rotations(toggled_triangles(subgraph)).select(
            *ordered_ends("b", "c"), col("change").alias("support")
        )
        deltas = materialize(
            sum_columns(
                ["u", "v"], sides, subgraph.edges.filter(col("flags") != STORED)
            )
        )
        updated = sum_columns(
            ["u", "v"], deltas, self.supports.read(version, among=deltas)
        )
        self.supports.upsert(
            version, updated, delete_where=col("flags") == STORED | MARKED
        )


def open_edge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of canonical edges ``(u, v)`` at ``path``."""
    return KeyedTable(spark, path, "u long, v long", ["u", "v"])


def purge_vertices(table: KeyedTable, vertex_ids: DataFrame) -> DataFrame:
    """Delete all edges incident to ``vertex_ids`` and return the impact on their neighbors.

    ``table`` comes from ``open_edge_table``. It is fully rewritten so that the purged vertices do not appear
    in its current files. The write is skipped if none of them has an edge.
    """
    graph = Graph.over(table.read())
    vertices = graph.vertices.select("vertex")
    matched, num_matched = materialize_counted(
        vertices.join(vertex_ids.toDF("vertex"), "vertex", "left_semi")
    )
    if num_matched:
        table.replace(
            table.next_version(),
            graph.lookup_ends(graph.edges, matched, how="left_anti"),
        )
    return vertex_removal_impact(graph, matched)
