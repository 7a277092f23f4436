"""Tests for skew handling, broadcast size limits and shared checkpoint directories."""

import itertools
import random
import re
from datetime import UTC, datetime
from math import comb
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from tests.support import brute
from tests.support.compare import assert_rows_equal, rows
from wedgework import Graph, count_triangles, settings, temporary_checkpoints
from wedgework.operators.changes import extract_neighborhood, toggled_triangles
from wedgework.operators.layers import strongest_triangles
from wedgework.operators.similarity import similar_sets
from wedgework.operators.suggestions import closure_rates, suggest_links
from wedgework.operators.triangles import sort_corner_ids
from wedgework.plans.checkpoints import (
    materialize,
    iterate_with_checkpoints,
    get_checkpoint_dir,
)
from wedgework.plans.ranking import (
    join_top_n,
    top_n_per_key,
    random_row_number_per_key,
    add_global_row_number,
    rank_top_n,
)
from wedgework.plans.sizes import with_join_hint
from wedgework.plans.skew import count_keys

NUM_ROWS = 30_000


@pytest.fixture
def unmerged(spark):
    """Return a session that does not coalesce shuffle partitions, so their sizes can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.HOT_KEY_ROWS, "100")
    session.conf.set(settings.TILE_ROWS, "2500")
    return session


def create_skewed_df(session):
    """Create a DataFrame in which key 0 accounts for a third of the rows."""
    return session.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id AS member"
    )


def max_partition_fraction(df) -> float:
    sizes = [
        count
        for _, count in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_salted_join_reduces_partition_skew(unmerged):
    df = create_skewed_df(unmerged)
    counts, profile = count_keys(df, ["key"], "size")
    unsalted = df.join(counts, "key")
    salted = profile.lookup(df, counts, ["key"], spread=["member"])
    assert max_partition_fraction(unsalted) > 0.33
    assert max_partition_fraction(salted) < 0.2
    assert_rows_equal(salted, rows(unsalted))


def test_row_numbers_and_top_n_are_correct_across_shards(unmerged):
    df = create_skewed_df(unmerged)
    _, profile = count_keys(df, ["key"], "size")
    numbered = random_row_number_per_key(
        df, ["key"], "member", "number", profile=profile, seed=1
    )
    assert sorted(rows(numbered.filter("key = 0").select("number"))) == [
        (number,) for number in range(profile.largest)
    ]
    limit = expr("IF(key = 0, 70, 0)")
    top_rows = top_n_per_key(
        df, ["key"], ["member"], limit, profile=profile, spread=["member"]
    )
    assert_rows_equal(top_rows, [(0, member) for member in range(0, 210, 3)])


def test_global_row_number_and_top_n_join(unmerged):
    numbered, count = add_global_row_number(
        create_skewed_df(unmerged), ["key", desc("member")], "number"
    )
    sorted_rows = sorted(
        rows(create_skewed_df(unmerged)), key=lambda row: (row[0], -row[1])
    )
    assert_rows_equal(
        numbered,
        [(*row, number) for number, row in zip(range(count), sorted_rows, strict=True)],
    )
    requests = unmerged.createDataFrame(
        [("few", 0, 2), ("all", 7, 999), ("none", -1, 5)], ["name", "key", "wanted"]
    )
    actual = join_top_n(
        requests, create_skewed_df(unmerged), "key", ["member"], spread=["name"]
    ).select("name", "member")
    assert_rows_equal(
        actual,
        [
            ("few", 0),
            ("few", 3),
            *(("all", member) for key, member in sorted_rows if key == 7),
        ],
    )


def test_top_n_limit_is_applied_before_shuffle(spark, capsys):
    plan = get_query_plan(
        rank_top_n(create_skewed_df(spark), ["key"], ["member"], 10), capsys
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("size", "join"),
    [
        (1 << 10, "BroadcastHashJoin"),
        (100 << 20, "ShuffledHashJoin"),
        (1 << 40, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_size(spark, capsys, size, join):
    assert join in get_query_plan(
        spark.range(9).join(with_join_hint(spark.range(9), size), "id"), capsys
    )


def test_triangle_count_avoids_python_udfs_and_respects_broadcast_limit(
    unmerged, capsys
):
    plan = get_query_plan(
        count_triangles(Graph.from_pairs(create_skewed_df(unmerged), "key", "member")),
        capsys,
    )
    assert "_shard" in plan
    assert not re.search("Python|Cartesian|Broadcast", plan)


def test_triangle_count_scales_to_hub_with_billions_of_wedges(spark):
    rim_size = 200_000
    wheel = spark.range(rim_size).selectExpr(
        "id AS src", f"explode(array(-1, (id + 1) % {rim_size})) AS dst"
    )
    assert_rows_equal(count_triangles(Graph.from_pairs(wheel)), [(rim_size,)])


def test_change_neighborhood_excludes_unaffected_hub_edges(unmerged):
    fan = {
        edge
        for vertex in range(1, 5000)
        for edge in ((0, vertex), (vertex, vertex + 1))
    }
    toggled = {(0, 7), (0, 5000), (0, 9999), (20, 22), (40, 8888), (41, 8888), (60, 61)}
    neighborhood = extract_neighborhood(
        *(
            unmerged.createDataFrame(list(edges) * 2, "u long, v long")
            for edges in (fan, toggled)
        )
    )
    assert neighborhood.edge_count < 30
    before, after = (
        brute.triangles(brute.build_adjacency(edges)) for edges in (fan, fan ^ toggled)
    )
    expected = [
        (*triangle, 1 if triangle in after else -1) for triangle in before ^ after
    ]
    assert_rows_equal(sort_corner_ids(toggled_triangles(neighborhood)), expected)


@pytest.mark.parametrize("places", [3, 500])
def test_searching_heaviest_edges_first_preserves_ranking(unmerged, places):
    rng = random.Random(9)
    weights = {edge: rng.randrange(20) for edge in itertools.combinations(range(45), 2)}
    edges = unmerged.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], ["u", "v", "weight"]
    )
    triangles = itertools.combinations(range(45), 3)
    side_weights = {
        tri: [weights[edge] for edge in itertools.combinations(tri, 2)]
        for tri in triangles
    }
    top_triangles = sorted(
        side_weights,
        key=lambda tri: (-min(side_weights[tri]), -sum(side_weights[tri]), tri),
    )[:places]
    expected = [
        (rank, *tri, min(side_weights[tri]), sum(side_weights[tri]))
        for rank, tri in enumerate(top_triangles, 1)
    ]
    assert_rows_equal(
        strongest_triangles(Graph.over(materialize(edges)), places), expected
    )


def test_long_strings_count_towards_broadcast_limit(spark, capsys):
    graph = Graph.from_pairs(spark.range(200).selectExpr("id AS src", "id + 1 AS dst"))
    for length, join in ((10, "BroadcastHashJoin"), (100_000, "ShuffledHashJoin")):
        enriched = graph.with_vertex_values(
            spark.range(200).selectExpr(
                "id AS vertex", f"repeat('x', {length}) AS name"
            )
        )
        assert join in get_query_plan(
            enriched.lookup_ends(enriched.edges, enriched.vertices), capsys
        )


def test_suggestions_scale_to_hub_with_billions_of_pairs(spark):
    star = spark.range(1, 100_000).selectExpr("0 AS src", "id AS dst")
    actual = suggest_links(Graph.from_pairs(star), places=2).filter(
        "vertex IN (0, 1, 777)"
    )
    assert_rows_equal(
        actual.select("vertex", "place", "candidate"),
        [(1, 1, 2), (1, 2, 3), (777, 1, 1), (777, 2, 2)],
    )


GIANTS, GIANT_SIZE, SHIFT = 20, 50_000, 500


def create_large_overlapping_groups(spark):
    """Create edges linking each group ``-1 - n`` to ``GIANT_SIZE`` consecutive members starting at ``n * SHIFT``."""
    group_index = f"id div {GIANT_SIZE}"
    offset = f"id % {GIANT_SIZE}"
    return spark.range(GIANTS * GIANT_SIZE).selectExpr(
        f"-1 - {group_index} AS u", f"{group_index} * {SHIFT} + {offset} AS v"
    )


def test_closure_rates_and_suggestions_with_overlapping_hubs(spark):
    def count_pairs_sharing(min_hubs: int) -> int:
        num_windows = GIANTS - min_hubs + 1
        overlap = GIANT_SIZE - (min_hubs - 1) * SHIFT
        return num_windows * comb(overlap, 2) - max(num_windows - 1, 0) * comb(
            overlap - SHIFT, 2
        )

    timestamped_edges = create_large_overlapping_groups(spark).withColumn(
        "since", timestamp_seconds(lit(0))
    )
    expected = [
        (n, count_pairs_sharing(n) - count_pairs_sharing(n + 1), 0, 0.0)
        for n in range(1, GIANTS + 1)
    ]
    expected += [
        (GIANT_SIZE - gap * SHIFT, GIANTS - gap, 0, 0.0) for gap in range(1, GIANTS)
    ]
    assert_rows_equal(
        closure_rates(timestamped_edges, datetime(2024, 1, 1, tzinfo=UTC)), expected
    )

    common_member = (GIANTS - 1) * SHIFT
    actual = suggest_links(
        Graph.over(create_large_overlapping_groups(spark)), places=1
    ).filter(col("vertex").isin(-1, 0, common_member))
    expected = [
        (-1, -2, GIANT_SIZE - SHIFT),
        (0, 1, 1),
        (common_member, common_member + 1, GIANTS),
    ]
    assert_rows_equal(actual.select("vertex", "candidate", "common_friends"), expected)


def test_disjoint_sets_with_colliding_fingerprints_are_not_similar(spark):
    # More than 64 hashes of 64 bits always contain a subset that XORs to zero, so its two halves have the same XOR.
    basis, zero_xor_members = {}, []
    for member, bits in rows(spark.range(100).selectExpr("id", "xxhash64(1, id)")):
        bits, members = bits % 2**64, {member}
        while bits.bit_length() in basis:
            basis_bits, basis_members = basis[bits.bit_length()]
            bits = bits ^ basis_bits
            members = members ^ basis_members
        if bits:
            basis[bits.bit_length()] = bits, members
        elif len(members) % 2 == 0:
            zero_xor_members = sorted(members)
    sets = {
        1: zero_xor_members[::2],
        2: zero_xor_members[1::2],
        3: zero_xor_members[::2],
        4: zero_xor_members[1::2],
    }
    df = spark.createDataFrame(
        [(owner, x) for owner, xs in sets.items() for x in xs], "owner long, x long"
    )
    assert_rows_equal(
        similar_sets(df, "owner", "x", min_size=1),
        [(1, 3, len(sets[1]), 1.0), (2, 4, len(sets[1]), 1.0)],
    )


def test_similar_sets_with_different_chunk_counts(spark):
    sets = spark.range(9000).selectExpr("explode(array(1, 2, 3)) AS owner", "id")
    sets = sets.filter("id < element_at(array(9000, 8000, 5500), owner)")
    assert_rows_equal(similar_sets(sets, "owner", "id"), [(1, 2, 8000, 8 / 9)])


def test_similar_sets_prunes_pairs_that_share_only_hubs(spark):
    # Each set has ten shared hubs and three unique members, so every pair has a Jaccard similarity of 10 / 16.
    sets = spark.range(60_000).selectExpr(
        "id AS owner", "explode(sequence(-10, 2)) AS slot"
    )
    sets = sets.selectExpr("owner", "IF(slot < 0, slot, 3 * owner + slot) AS member")
    actual = similar_sets(
        sets.union(spark.createDataFrame([(1, 0), (1, 1)], sets.schema)),
        "owner",
        "member",
    )
    assert_rows_equal(actual, [(0, 1, 12, 0.75)])


@pytest.mark.parametrize("min_jaccard", [0.25, 0.75, 1.0])
def test_similar_sets_matches_brute_force(spark, min_jaccard):
    rng = random.Random(8)
    base_sets = [set(rng.sample(range(150), size)) for size in (2, 5, 9, 12, 20, 120)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(150), rng.randrange(5)))
        for _ in range(150)
    ]
    pairs = (
        (u, v, sets[u], sets[v]) for u, v in itertools.combinations(range(len(sets)), 2)
    )
    scored = [
        (u, v, len(left & right), len(left & right) / len(left | right))
        for u, v, left, right in pairs
    ]
    df = spark.createDataFrame(
        [(owner, x) for owner, xs in enumerate(sets) for x in xs], "owner long, x long"
    )
    actual = similar_sets(df, "owner", "x", min_jaccard, min_size=1)
    assert_rows_equal(actual, [row for row in scored if row[-1] >= min_jaccard])


def test_checkpoints_use_configured_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(settings.CHECKPOINT_DIR, str(tmp_path))
    (tmp_path / "theirs").touch()
    with temporary_checkpoints(session):
        initial = materialize(session.range(1))
        assert_rows_equal(
            iterate_with_checkpoints(
                lambda state: state.selectExpr("id + 1 AS id"),
                initial,
                times=5,
                cut_every=2,
            ),
            [(5,)],
        )
        assert len(list(tmp_path.glob("*/table-*"))) == 2
    assert list(tmp_path.iterdir()) == [tmp_path / "theirs"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=settings.CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
