"""Test queries with complex counting formulas against plain Python implementations of their definitions."""

import random
from collections import Counter
from itertools import combinations, permutations
from math import comb

from tests.support import brute, tables
from tests.support.compare import assert_rows_equal
from wedgework.queries import cohesion, patterns, upkeep, uploads

# The directed follow edges among three accounts that define each triad type.
TRIADS = {
    "021D": "ba bc",
    "021U": "ab cb",
    "021C": "ab bc",
    "111D": "ab ba cb",
    "111U": "ab ba bc",
    "201": "ab ba bc cb",
    "030T": "ab cb ac",
    "030C": "ab bc ca",
    "120D": "ba bc ac ca",
    "120U": "ab cb ac ca",
    "120C": "ab bc ac ca",
    "210": "ab bc cb ac ca",
    "300": "ab ba bc cb ac ca",
}
# The sorted degree sequence of each connected four-vertex graph.
MOTIFS = {
    (1, 1, 2, 2): "path",
    (1, 1, 1, 3): "star",
    (2, 2, 2, 2): "cycle",
    (1, 2, 2, 3): "tailed_triangle",
    (2, 2, 3, 3): "diamond",
    (3, 3, 3, 3): "clique",
}


def read_follow_pairs(data_dir: str) -> set:
    pairs = tables.read(data_dir, "follow_edges", "follower_id", "user_id")
    return {pair for pair in pairs if brute.build_adjacency([pair])}


def test_directed_triad_census(spark, odd_dir):
    follows = read_follow_pairs(odd_dir)
    counts = Counter()
    triad_by_arcs = {frozenset(arcs.split()): name for name, arcs in TRIADS.items()}
    for triple in combinations(brute.read_follow_graph(odd_dir), 3):
        arcs = follows.intersection(permutations(triple, 2))
        labelings = (dict(zip(triple, letters)) for letters in permutations("abc"))
        counts.update(
            {
                triad_by_arcs.get(frozenset(labels[x] + labels[y] for x, y in arcs))
                for labels in labelings
            }
        )
    assert_rows_equal(
        patterns.directed_triad_census(spark, odd_dir),
        [(name, counts[name]) for name in TRIADS],
    )


def test_directed_triangle_roles(spark, odd_dir):
    follows, expected = read_follow_pairs(odd_dir), []
    for x, neighbors in brute.read_follow_graph(odd_dir).items():
        closing_arcs = follows.intersection(permutations(neighbors, 2))
        role_arcs = [
            ({(x, y), (z, x)}, {(x, y), (x, z)}, {(y, x), (x, z)}, {(y, x), (z, x)})
            for y, z in closing_arcs
        ]
        counts = [
            sum(required[role] <= follows for required in role_arcs)
            for role in range(4)
        ]
        total_degree = sum(x in pair for pair in follows)
        max_triangles = total_degree * (total_degree - 1) - 2 * (
            total_degree - len(neighbors)
        )
        expected.append(
            (x, *counts, sum(counts) / max_triangles if max_triangles else 0.0)
        )
    assert_rows_equal(patterns.directed_triangle_roles(spark, odd_dir), expected)


def test_four_vertex_motif_census(spark, odd_dir):
    graph = brute.read_friend_graph(odd_dir)
    counts = Counter(
        tuple(sorted(map(len, brute.induced_subgraph(graph, vertices).values())))
        for vertices in combinations(graph, 4)
    )
    expected = [(name, counts[degrees]) for degrees, name in MOTIFS.items()]
    assert_rows_equal(patterns.four_vertex_motif_census(spark, odd_dir), expected)


def test_follow_butterfly_counts(spark, odd_dir):
    graph = brute.read_follow_graph(odd_dir)
    follows = read_follow_pairs(odd_dir)
    as_follower, as_followed = Counter(), Counter()
    for x, y in combinations(graph, 2):
        for followed in combinations(
            [z for z in graph if {(x, z), (y, z)} <= follows], 2
        ):
            as_follower.update((x, y))
            as_followed.update(followed)
    assert_rows_equal(
        patterns.follow_butterfly_counts(spark, odd_dir),
        [(x, as_follower[x], as_followed[x]) for x in graph],
    )


def test_hub_removal_curve(spark, odd_dir):
    graph = brute.read_follow_graph(odd_dir)
    expected = []
    for removed_count in (0, 1, 10, 100, 1000):
        subgraph = brute.induced_subgraph(
            graph, sorted(graph, key=lambda x: (-len(graph[x]), x))[removed_count:]
        )
        triangles = len(brute.triangles(subgraph))
        wedges = sum(comb(len(neighbors), 2) for neighbors in subgraph.values())
        expected.append(
            (
                removed_count,
                len(brute.supports(subgraph)),
                triangles,
                3 * triangles / wedges if wedges else None,
            )
        )
    assert_rows_equal(cohesion.hub_removal_curve(spark, odd_dir), expected)


def test_structural_hole_brokers(spark, odd_dir):
    graph = brute.read_follow_graph(odd_dir)
    expected = []
    for x, neighbors in graph.items():
        degree = len(neighbors)
        effective_size = sum(1 - len(neighbors & graph[y]) / degree for y in neighbors)
        proportions = (
            (1 + sum(1 / len(graph[z]) for z in neighbors & graph[y])) / degree
            for y in neighbors
        )
        expected.append(
            (
                x,
                degree,
                effective_size,
                sum(proportion**2 for proportion in proportions),
            )
        )
    assert_rows_equal(cohesion.structural_hole_brokers(spark, odd_dir), expected)


def test_daily_triangle_balance(spark, odd_dir):
    events = tables.read(
        odd_dir,
        "follow_events",
        "event_time",
        "event_id",
        "kind",
        "follower_id",
        "user_id",
    )
    valid_events = sorted(
        row
        for row in events
        if row[0]
        and row[2] in ("follow", "unfollow")
        and brute.build_adjacency([row[3:]])
    )
    follows, expected = read_follow_pairs(odd_dir), []
    for day in sorted({event_time.date() for event_time, *_ in valid_events}):
        before = brute.triangles(brute.build_adjacency(follows))
        for _, _, kind, *pair in (row for row in valid_events if row[0].date() == day):
            (follows.add if kind == "follow" else follows.discard)(tuple(pair))
        edges = brute.supports(brute.build_adjacency(follows))
        after = brute.triangles(brute.build_adjacency(follows))
        expected.append(
            (day, len(edges), len(after), len(after - before), len(before - after))
        )
    assert_rows_equal(upkeep.daily_triangle_balance(spark, odd_dir), expected)


def test_legacy_total_audit(spark, tmp_path):
    rng, lines, expected = random.Random(11), [], []
    for upload_id in range(40):
        edges = {
            tuple(sorted(rng.choices(range(-3, 4), k=2))) for _ in range(upload_id + 1)
        }
        lines += [
            (upload_id, line_no, f"{v} {u}") for line_no, (u, v) in enumerate(edges, 1)
        ]
        wedges = [
            (apex, (u, v))
            for apex, u in edges
            for other_apex, v in edges
            if apex == other_apex and u < v
        ]
        edge_markers = edges | {endpoints for apex, endpoints in wedges if apex == -1}
        legacy_count = sum(
            apex != -1 and endpoints in edge_markers for apex, endpoints in wedges
        )
        triangle_count = len(brute.triangles(brute.build_adjacency(edges)))
        expected.append(
            (
                upload_id,
                triangle_count,
                sum(endpoints in edges for _, endpoints in wedges),
                legacy_count,
            )
        )
    assert_rows_equal(
        uploads.legacy_total_audit(
            spark, tables.write(tmp_path, {"upload_lines": lines})
        ),
        expected,
    )
