"""Test the NumPy kernels against brute force, and the chunking of their input within Spark tasks."""

from collections import Counter

import numpy as np
from hypothesis import given, strategies
from pyspark.sql import functions as F

from tests.support import brute, tables
from tests.support.compare import rows
from wedgework import settings
from wedgework.functions.arrays import group_linked, peel_level
from wedgework.plans.chunks import map_chunks

IDS = strategies.sampled_from(tables.IDS[:12])


@given(
    strategies.lists(strategies.tuples(IDS, IDS), min_size=1, max_size=15),
    strategies.integers(0, 50),
)
def test_group_linked_labels_each_component_with_a_member_id(pairs, seed):
    vertices, labels = group_linked(*np.array(pairs, dtype=np.int64).T, seed=seed)
    assert sorted(vertices) == sorted({vertex for pair in pairs for vertex in pair})
    actual = {label: set(vertices[labels == label]) for label in labels}
    assert all(label in members for label, members in actual.items())
    expected = brute.components(brute.build_adjacency(pairs))
    assert sorted(
        sorted(members) for members in actual.values() if len(members) > 1
    ) == sorted(map(sorted, expected))


@given(
    strategies.lists(
        strategies.tuples(
            strategies.sets(IDS, min_size=3, max_size=3), strategies.integers(1, 9)
        ),
        min_size=1,
        max_size=25,
    ),
    strategies.integers(1, 4),
)
def test_peel_level_reaches_fixed_point(cells, current_level):
    def compute_h_index(member, peeled):
        levels = [
            min(level, current_level - bool(triple - {member} & peeled))
            for triple, level in cells
            if member in triple
        ]
        return max(
            h
            for h in range(current_level + 1)
            if sum(level >= h for level in levels) >= h
        )

    members, peeled = set().union(*(triple for triple, _ in cells)), set()
    for _ in members:
        peeled = {
            member
            for member in members
            if compute_h_index(member, peeled) < current_level
        }
    cell_counts = Counter(
        (member, min(level, current_level), *triple - {member})
        for triple, level in cells
        for member in triple
    )
    input_rows = [
        (current_level, 0, member, level, count, *peers)
        for (member, level, *peers), count in cell_counts.items()
    ]
    actual = peel_level(*np.array(input_rows, dtype=np.int64).T)
    assert sorted(zip(*actual)) == sorted(
        (member, compute_h_index(member, peeled), member) for member in peeled
    )


def test_chunks_are_bounded_and_do_not_depend_on_row_order(spark):
    session = spark.newSession()
    session.conf.set(settings.CHUNK_ROWS, "25000")
    path_edges = session.range(60_000, numPartitions=1).selectExpr(
        "id AS u", "id + 1 AS v"
    )
    ordered_counts, shuffled_counts = (
        rows(
            map_chunks(edges, ["u", "v"], group_linked, ["vertex", "group"], seed=0)
            .groupBy("group")
            .count()
        )
        for edges in (path_edges, path_edges.sortWithinPartitions(F.hash("u")))
    )
    assert ordered_counts == shuffled_counts
    edges_per_chunk = [vertex_count - 1 for _, vertex_count in ordered_counts]
    assert sum(edges_per_chunk) == 60_000
    assert 10_000 < max(edges_per_chunk) <= 25_000
