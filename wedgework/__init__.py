"""Triangle analytics for large graphs, on Spark DataFrames."""

from wedgework.operators.graph import Graph, canonical_edges
from wedgework.operators.triangles import (
    count_triangles,
    edge_triangles,
    triangle_count,
    triangles,
    vertex_triangles,
)
from wedgework.operators.wedges import (
    edge_closures,
    edge_wedge_records,
    forward_adjacency,
    labelled_total,
    pair_stats,
    sum_by_key,
    wedges,
)
from wedgework.plans.checkpoints import temporary_checkpoints
from wedgework.session import build_session
from wedgework.sources.text import read_edge_list, read_key_values, write_key_values

__all__ = [
    "Graph",
    "build_session",
    "canonical_edges",
    "count_triangles",
    "edge_closures",
    "edge_triangles",
    "edge_wedge_records",
    "forward_adjacency",
    "labelled_total",
    "pair_stats",
    "read_edge_list",
    "read_key_values",
    "sum_by_key",
    "temporary_checkpoints",
    "triangle_count",
    "triangles",
    "vertex_triangles",
    "wedges",
    "write_key_values",
]
