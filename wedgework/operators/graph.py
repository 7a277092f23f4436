"""Undirected simple graphs as an edge table and a vertex table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
)

from wedgework.plans.checkpoints import materialize
from wedgework.plans.sizes import materialize_sized, table_bytes
from wedgework.plans.skew import KeyProfile, count_keys, salted_join
from wedgework.plans.totals import explode_variants

SelfLoops = Literal["drop", "keep"]
SELF_LOOP_MODES = get_args(SelfLoops)


def keeps_loops(self_loops: SelfLoops) -> bool:
    """Whether the mode keeps self-loops. An unknown mode is an error."""
    if self_loops not in SELF_LOOP_MODES:
        raise ValueError(
            f"self_loops must be one of {SELF_LOOP_MODES}, not {self_loops!r}"
        )
    return self_loops == "keep"


def ordered_ends(one: Column | str, other: Column | str) -> tuple[Column, Column]:
    """Two non-null ids as the columns ``u`` (the smaller) and ``v`` (the larger)."""
    return least(one, other).alias("u"), greatest(one, other).alias("v")


def canonical_edges(
    pairs: DataFrame,
    src: str = "src",
    dst: str = "dst",
    *,
    self_loops: SelfLoops = "drop",
    scope: Sequence[str] = (),
    values: Sequence[Column] = (),
) -> DataFrame:
    """The distinct unordered id pairs as ``(u, v)`` with ``u <= v``, compared as 64-bit integers.

    Rows with a null id are dropped. ``scope`` columns tell separate graphs in one table apart.
    ``values`` are named aggregates over the rows of each edge.
    """
    one = col(src).cast("long")
    other = col(dst).cast("long")
    usable = pairs.filter(
        one.isNotNull() & other.isNotNull() if keeps_loops(self_loops) else one != other
    )
    key = (*scope, *ordered_ends(one, other))
    return (
        usable.groupBy(*key).agg(*values) if values else usable.select(*key).distinct()
    )


def both_directions(edges: DataFrame) -> DataFrame:
    """Each edge as seen from either end: ``(vertex, neighbor)`` and the edge's other columns."""
    views = explode_variants(
        {"vertex": "u", "neighbor": "v"}, {"vertex": "v", "neighbor": "u"}
    )
    return edges.select(
        views, *(name for name in edges.columns if name not in ("u", "v"))
    )


@dataclass(frozen=True)
class Graph:
    """One graph, or one per value of the ``scope`` columns, stored and ready for many operators.

    ``edges`` has one row ``(u, v, ...)`` per edge with ``u < v``, and ``vertices`` one row
    ``(vertex, degree, ...)`` per id with an edge. ``profile`` knows the hubs, so every join made
    through this class is salted where it has to be. ``value_bytes`` is the size of any text or arrays
    among the vertices' values.
    """

    edges: DataFrame
    vertices: DataFrame
    profile: KeyProfile
    scope: tuple[str, ...] = ()
    value_bytes: int = 0

    @classmethod
    def from_pairs(
        cls,
        pairs: DataFrame,
        src: str = "src",
        dst: str = "dst",
        *,
        scope: Sequence[str] = (),
        values: Sequence[Column] = (),
    ) -> Graph:
        """Build a graph from raw pairs, ignoring direction, repeats, null ids and self-loops."""
        return cls.over(
            materialize(canonical_edges(pairs, src, dst, scope=scope, values=values)),
            scope,
        )

    @classmethod
    def over(cls, edges: DataFrame, scope: Sequence[str] = ()) -> Graph:
        """Wrap distinct edges with ``u < v`` that are cheap to read again, such as a stored table."""
        ends = edges.select(*scope, explode(array("u", "v")).alias("vertex"))
        vertices, profile = count_keys(ends, [*scope, "vertex"], "degree")
        return cls(edges, vertices, profile, tuple(scope))

    @property
    def vertex_count(self) -> int:
        """The number of vertices in all scopes."""
        return self.profile.keys

    @property
    def edge_count(self) -> int:
        """The number of edges in all scopes."""
        return self.profile.rows // 2

    def key(self, *names: str) -> list[str]:
        """The scope columns followed by ``names``."""
        return [*self.scope, *names]

    def require_single(self) -> None:
        """Refuse a scoped graph, in operators that would mix its parts up."""
        if self.scope:
            raise ValueError(
                f"This operator takes a single graph, not one per {self.scope}"
            )

    def arcs(self, *edge_columns: str) -> DataFrame:
        """One row ``(vertex, neighbor)`` for each end of each edge."""
        return both_directions(self.edges.select(*self.key("u", "v"), *edge_columns))

    def with_vertex_values(self, values: DataFrame) -> Graph:
        """Add the columns of a table with at most one row per ``vertex``; null where it has none."""
        vertices, size = materialize_sized(
            self.vertices.join(values, self.key("vertex"), "left")
        )
        return replace(
            self,
            vertices=vertices,
            value_bytes=size - table_bytes(vertices, self.vertex_count),
        )

    def with_edge_ids(self) -> Graph:
        """Give each edge a unique non-negative ``edge_id``. Ids are stored, but differ between runs."""
        return replace(
            self,
            edges=materialize(
                self.edges.withColumn("edge_id", monotonically_increasing_id())
            ),
        )

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        at: str,
        *,
        spread: Sequence[str],
        how: str = "inner",
        size: int | None = None,
    ) -> DataFrame:
        """Join rows, by their column ``at``, to a table with at most one row per ``vertex``."""
        renamed = table.withColumnRenamed("vertex", at)
        size = self._bytes_of(table) if size is None else size
        return self.profile.lookup(
            rows, renamed, self.key(at), spread=spread, how=how, size=size
        )

    def lookup_ends(
        self, pairs: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Look up both ends of pairs ``(u, v)``; a column ``x`` of the table arrives as ``u_x`` and ``v_x``."""
        size = self._bytes_of(table)
        return self.profile.lookup_each(
            pairs, table, self.key("vertex"), ["u", "v"], how=how, size=size
        )

    def _bytes_of(self, table: DataFrame) -> int:
        return table_bytes(table, self.vertex_count) + self.value_bytes

    def with_end_degrees(self, pairs: DataFrame) -> DataFrame:
        """Add ``u_degree`` and ``v_degree`` to pairs of vertices."""
        return self.lookup_ends(
            pairs, self.vertices.select(*self.key("vertex", "degree"))
        )

    def neighbor_values(self, table: DataFrame, size: int | None = None) -> DataFrame:
        """All arcs, each with the row that a per-``vertex`` table has for its ``neighbor``."""
        return self.lookup(self.arcs(), table, "neighbor", spread=["vertex"], size=size)

    def store_arcs(self, arcs: DataFrame) -> DataFrame:
        """Store rows ``(vertex, neighbor, ...)`` that an iteration will sum by ``vertex`` again and again.

        Each vertex's rows lie together, hubs apart, so a scan can finish most sums before any shuffle.
        """
        stored = materialize(
            self.profile.cluster(arcs, self.key("vertex"), spread=["neighbor"])
        )
        # Joins would infer this filter for only some steps. Stated once, it lets all steps reuse one shuffle.
        return stored.filter("vertex IS NOT NULL")

    def mark_edges(
        self, pairs: DataFrame, name: str, *, spread: Sequence[str]
    ) -> DataFrame:
        """Add the flag ``name`` to rows ``(u, v, ...)``: whether the pair is an edge.

        A pair can be the end of very many wedges only if both its vertices are hubs, so those are salted.
        """
        marks = self.edges.select(*self.key("u", "v"), lit(True).alias(name))
        shards = (
            least(*(self.profile.shards(self.key(end)) for end in "uv"))
            if self.profile.hot
            else None
        )
        size = table_bytes(marks, self.edge_count)
        joined = salted_join(
            pairs,
            marks,
            self.key("u", "v"),
            size=size,
            shards=shards,
            spread=spread,
            how="left",
        )
        return joined.withColumn(name, isnotnull(name))
