"""Tests for versioned tables and the batch jobs that update them."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import brute
from tests.support.compare import assert_rows_equal, rows
from wedgework import settings
from wedgework.jobs.quarantine import UploadStore
from wedgework.jobs.upkeep import (
    FollowTable,
    VertexTriangleTable,
    open_edge_table,
    purge_vertices,
)
from wedgework.sources.dataset import SCHEMAS, read_table
from wedgework.sources.tables import (
    ENDPOINT_LAYOUTS,
    AppendTable,
    KeyedTable,
    write_table,
)

SCHEMA = "id long, value long"


def create_df(spark, *records):
    return spark.createDataFrame(list(records), SCHEMA)


def test_write_table_rejects_existing_path(spark, tmp_path):
    assert_rows_equal(
        write_table(create_df(spark, (1, 2)), str(tmp_path / "table")), [(1, 2)]
    )
    with pytest.raises(FileExistsError):
        write_table(create_df(spark, (3, 4)), str(tmp_path / "table"))


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "not a glob [1] {x}*"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for version, value in ((1, 10), (2, 20), (2, 99), (1, 99)):
        table.append(version, create_df(spark, (version, value)))
    assert_rows_equal(table.read(), [(1, 10), (2, 20)])
    assert_rows_equal(table.read(before=2), [(1, 10)])


def test_inserts_updates_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after=2)
    table.replace(0, create_df(spark, (1, 1), (2, 2), (3, 3)))
    states = [{1: 1, 2: 2, 3: 3}]
    for version, batch in enumerate(
        [{1: 10, 4: 4}, {2: -1, 1: None}, {4: -1, 5: 5}, {2: 22}, {9: -1}], 1
    ):
        table.upsert(
            version, create_df(spark, *batch.items()), delete_where=col("value") == -1
        )
        states.append(
            {key: value for key, value in (states[-1] | batch).items() if value != -1}
        )
    for version, state in enumerate(states):
        assert_rows_equal(table.read(before=version + 1), state.items())
    assert_rows_equal(
        table.read(among=create_df(spark, (2, 0), (2, 0), (4, 0))), [(2, 22)]
    )
    assert [int(Path(folder).name[:10]) for folder in table.superseded_folders()] == [
        0,
        1,
        2,
    ]


def test_compaction_limits_directories_read_without_rewriting_large_version(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id long", compact_after=3)
    table.append(0, spark.range(1000))
    for version in range(1, 10):
        table.append(version, spark.range(-version, 1 - version))
        versions = {
            int(Path(file).parents[1].name[:10]) for file in table.read().inputFiles()
        }
        assert 0 in versions
        assert len(versions) <= 4
    assert_rows_equal(table.read(), [(row_id,) for row_id in range(-9, 1000)])
    assert_rows_equal(
        table.read(before=5).filter("id < 0"), [(row_id,) for row_id in range(-4, 0)]
    )


def test_tombstones_survive_partial_compaction_and_apply_to_both_layouts(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(settings.PART_ROWS, 50)
    table = KeyedTable(
        session,
        str(tmp_path),
        "u long, v long, value long",
        ["u", "v"],
        ENDPOINT_LAYOUTS,
        compact_after=2,
    )
    table.replace(
        0, session.range(200).selectExpr("id AS u", "id + 1 AS v", "0 AS value")
    )
    for version, (source_ids, value) in enumerate(
        [(range(0, 40, 2), -1), ([1, 3], 5), ([3], 6)], 1
    ):
        batch = session.createDataFrame(
            [(u, u + 1, value) for u in source_ids], table.schema
        )
        table.upsert(version, batch, delete_where=col("value") < 0)
    expected = {
        (u, u + 1, {1: 5, 3: 6}.get(u, 0)) for u in range(200) if u % 2 or u >= 40
    }
    assert_rows_equal(table.read(), expected)
    neighborhood = set(
        rows(table.around(session.createDataFrame([(2, 4)], "u int, v int")))
    )
    assert {(1, 2, 5), (3, 4, 6)} <= neighborhood <= expected
    assert len(neighborhood) < 80


def test_interrupted_write_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(0, create_df(spark, (1, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            1,
            create_df(spark, (1, 2)).withColumn(
                "value", raise_error("made-up failure")
            ),
        )
    create_df(spark, (1, 3)).write.parquet(str(tmp_path / "0000000001-0-1-1-killed"))
    assert_rows_equal(table.read(), [(1, 1)])
    table.upsert(1, create_df(spark, (1, 4)))
    assert_rows_equal(table.read(), [(1, 4)])


def test_late_follow_does_not_override_newer_unfollow(spark, tmp_path):
    def create_event(event_id, event_type, day):
        timestamp = datetime(2025, 1, day, tzinfo=UTC)
        return spark.createDataFrame(
            [(event_id, 1, 2, event_type, timestamp, timestamp)],
            SCHEMAS["follow_events"],
        )

    follows = FollowTable(spark, str(tmp_path))
    follows.load_snapshot(
        spark.createDataFrame([(1, 2), (2, 1)], "user_id long, follower_id long")
    )
    for version, batch in enumerate(
        [
            create_event(7, "unfollow", 5),
            create_event(8, "follow", 3),
            create_event(7, "unfollow", 5),
        ],
        1,
    ):
        assert_rows_equal(follows.merge(batch, version), [])
        assert_rows_equal(follows.read(), [(2, 1, None, True)])
    follows.merge(create_event(6, "follow", 9), 4)
    assert_rows_equal(follows.read(), [(2, 1, None, True), (1, 2, 6, True)])


def test_triangle_count_upsert_is_idempotent_and_matches_full_recompute(
    spark, odd_dir, tmp_path
):
    table = VertexTriangleTable(spark, str(tmp_path))
    table.load_snapshot(read_table(spark, odd_dir, "follow_edges"))
    events = read_table(spark, odd_dir, "follow_events")
    report = rows(table.apply(events, 1))
    expected_counts = brute.vertex_triangles(
        brute.build_adjacency(row[:2] for row in rows(table.follows.read()))
    )
    assert_rows_equal(table.counts.read(), expected_counts.items())
    assert_rows_equal(table.apply(events, 1), report)
    assert_rows_equal(table.apply(events, 2), [])
    assert_rows_equal(table.counts.read(), expected_counts.items())


def test_repeated_purge_is_noop(spark, tmp_path):
    table = open_edge_table(spark, str(tmp_path))
    closed_accounts = spark.createDataFrame([(1,), (1,), (99,)], "id long")
    table.replace(
        0, spark.createDataFrame([(1, 2), (1, 3), (2, 3), (0, 1)], "u long, v long")
    )
    assert_rows_equal(
        purge_vertices(table, closed_accounts),
        [(0, 1, 0, 0, 0), (2, 1, 1, 1, 0), (3, 1, 1, 1, 0)],
    )
    assert_rows_equal(purge_vertices(table, closed_accounts), [])
    assert_rows_equal(table.read(), [(2, 3)])
    assert table.next_version() == 2


def test_reload_appends_only_new_lines(spark, tmp_path):
    # The malformed line is synthetic.
    lines = [(1, 1, "1 2"), (1, 2, " user follower"), (1, 3, "1 2"), (2, 1, "5 5")]
    store = UploadStore(spark, str(tmp_path))
    for batch in (lines[:3], lines):
        store.load(spark.createDataFrame(batch, SCHEMAS["upload_lines"]))
    assert_rows_equal(store.edges.read(), [(1, 1, 1, 2), (1, 3, 1, 2), (2, 1, 5, 5)])
    assert_rows_equal(
        store.quarantine.read(), [(1, 2, "not_integer", " user follower")]
    )
