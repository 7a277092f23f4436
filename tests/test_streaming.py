"""Tests for streaming jobs, including recovery from a mid-batch crash. Malformed lines are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute, tables
from tests.support.compare import assert_rows_equal, rows, text_lines
from wedgework import settings
from wedgework.sources.dataset import SCHEMAS, read_table
from wedgework.streaming.base import watch_events, watch_lines
from wedgework.streaming.follows import EdgeSupportUpdater, FollowTagger
from wedgework.streaming.line_files import EdgeIngest, KeyTotals, TriangleTotal
from wedgework.streaming.windows import BurstAlerts, WindowTriangles

_RNG = random.Random(2)
PAIRS = sorted(
    (pair for pair in tables.generate_dirty_pairs(_RNG) if None not in pair),
    key=lambda _: _RNG.random(),
)
PAIR_BATCHES = [PAIRS[:150], PAIRS[150:]]
LINE_BATCHES = [
    [*tables.generate_dirty_lines(_RNG, pairs), "user follower"]
    for pairs in PAIR_BATCHES
]
EVENTS = sorted(
    tables.generate_dirty_tables()["follow_events"], key=lambda event: event[-1]
)
FOLLOWS = [
    event
    for event in EVENTS
    if event[3] == "follow" and brute.build_adjacency([event[1:3]])
]
ON_TIME_FOLLOWS = [
    event
    for event in FOLLOWS
    if event[4] and timedelta(0) <= event[5] - event[4] <= timedelta(hours=48)
]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a runner that feeds a job two batches, crashes it after a table write in the second, and restarts it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def stage_batch(batch_id, records):
        if isinstance(records[0], str):
            (input_dir / f"wave-{batch_id}.txt").write_text("\n".join(records))
            return watch_lines(spark, str(input_dir))
        spark.createDataFrame(records, SCHEMAS["follow_events"]).write.parquet(
            str(input_dir / f"wave-{batch_id}")
        )
        return watch_events(spark, str(input_dir))

    def run_with_restart(
        job_type, *job_args, batches=(EVENTS[:280], EVENTS[280:]), fail_after
    ):
        job = job_type(spark, str(tmp_path / "job"), *job_args)
        job.catch_up(stage_batch(1, batches[0]))
        table, method_name = fail_after(job)
        original_write = getattr(table, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("made-up crash")

        monkeypatch.setattr(table, method_name, write_then_fail)
        source = stage_batch(2, batches[1])
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up(source)
        restarted_job = job_type(spark, job.path, *job_args)
        restarted_job.catch_up(source)
        return restarted_job

    return run_with_restart


def test_edge_ingest(feed):
    job = feed(
        EdgeIngest, batches=LINE_BATCHES, fail_after=lambda job: (job.edges, "upsert")
    )
    assert_rows_equal(
        job.read(),
        [
            (*edge, count)
            for edge, count in Counter(tuple(sorted(pair)) for pair in PAIRS).items()
        ],
    )
    assert_rows_equal(job.quarantine.read(), [("not_integer", "user follower")] * 2)


def test_triangle_total_is_published_after_each_batch(feed):
    job = feed(
        TriangleTotal,
        batches=LINE_BATCHES,
        fail_after=lambda job: (job.edges, "append"),
    )
    first = brute.build_adjacency(PAIR_BATCHES[0])
    final = brute.build_adjacency(PAIRS)
    assert_rows_equal(
        job.read().select("edges", "triangles"),
        [(len(brute.supports(final)), len(brute.triangles(final)))],
    )
    for version, graph in enumerate((first, final), 1):
        assert text_lines(job.published_path(version)) == [
            f"result\t{len(brute.triangles(graph))}"
        ]


def test_key_totals(feed):
    batches = [
        ["result 1", "result 1", "Result +9", "result many"],
        ["result -5", "007 010", "lonely"],
    ]
    job = feed(
        KeyTotals, batches=batches, fail_after=lambda job: (job.totals, "upsert")
    )
    assert_rows_equal(job.read(), [("result", -3, 3), ("Result", 9, 1), ("007", 10, 1)])


def test_running_stream_processes_one_file_per_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = EdgeIngest(spark, str(tmp_path / "job"))
    query = job.start(
        watch_lines(spark, str(input_dir), files_per_batch=1), every="100 milliseconds"
    )
    try:
        for index, text in enumerate(["1 2", "#nothing", "2 1"]):
            (tmp_path / "arriving").write_text(text)
            (tmp_path / "arriving").rename(input_dir / f"{index}.txt")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [(1, 2, 2)])
    assert job.edges.next_version() == 4


def test_edge_support_matches_full_recompute(spark, odd_dir, feed):
    snapshot = read_table(spark, odd_dir, "follow_edges")
    job = feed(
        EdgeSupportUpdater,
        snapshot,
        fail_after=lambda job: (job.tables.follows.table, "upsert"),
    )
    is_active = dict.fromkeys(
        tables.read(odd_dir, "follow_edges", "user_id", "follower_id"), True
    )
    valid_events = [
        event for event in EVENTS if event[4] and event[3] in ("follow", "unfollow")
    ]
    for event in sorted(valid_events, key=lambda event: (event[4], event[0], event[3])):
        is_active[event[1:3]] = event[3] == "follow"
    supports = brute.supports(
        brute.build_adjacency(pair for pair in is_active if is_active[pair])
    )
    assert_rows_equal(
        job.read(), [(*edge, support) for edge, support in supports.items()]
    )


def test_each_follow_is_tagged_once(spark, odd_dir, feed):
    job = feed(
        FollowTagger,
        read_table(spark, odd_dir, "follow_edges"),
        fail_after=lambda job: (job.tagged, "append"),
    )
    graph = defaultdict(set, brute.read_follow_graph(odd_dir))
    assert_rows_equal(
        job.read(),
        {
            (event_id, x, y, len(graph[x] & graph[y]), y in graph[x])
            for event_id, x, y, *_ in FOLLOWS
        },
    )


def corrupt_unrelated_partitions(spark, table_path, vertices: list[int]) -> None:
    """Corrupt every partition that neither the vertices nor their pairs hash to, so reading one fails."""
    pairs = spark.createDataFrame(permutations(vertices, 2), "u long, v long")
    hashes = [
        value
        for row in pairs.selectExpr("xxhash64(u)", "xxhash64(u, v)").collect()
        for value in row
    ]
    partitions = list(table_path.glob("*/_part=*"))
    unrelated = [
        path
        for path in partitions
        if path.name not in {f"_part={value % len(partitions)}" for value in hashes}
    ]
    assert len(unrelated) > 0.7 * len(partitions)
    for file in (file for path in unrelated for file in path.glob("*.parquet")):
        file.write_text("made-up damage")


def test_small_batch_prunes_unrelated_state_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.PART_ROWS, 100)
    path_edges = session.range(3000).selectExpr(
        "id AS user_id", "id + 1 AS follower_id"
    )
    total_job = TriangleTotal(session, f"{tmp_path}/total")
    ingest_job = EdgeIngest(session, f"{tmp_path}/ingest")
    updater = EdgeSupportUpdater(session, f"{tmp_path}/upkeep", path_edges)
    tagger = FollowTagger(session, f"{tmp_path}/tagger", path_edges)

    def add_edges(pairs, version: int) -> None:
        total_job.apply(pairs.toDF("u", "v"), version)
        ingest_job.apply(
            ingest_job.prepare(pairs.selectExpr("concat_ws(' ', *) AS line_text")),
            version,
        )

    add_edges(path_edges, 1)
    for table in (
        "total/edges",
        "ingest/edges",
        "upkeep/follows",
        "upkeep/supports",
        "tagger/edges",
    ):
        corrupt_unrelated_partitions(session, tmp_path / table, [10, 11, 12])
    now = datetime(2025, 1, 1, tzinfo=UTC)
    event = session.createDataFrame(
        [(1, 10, 12, "follow", now, now)], SCHEMAS["follow_events"]
    )
    add_edges(event.select("user_id", "follower_id"), 2)
    updater.apply(event, 1)
    tagger.apply(tagger.prepare(event), 1)

    edge_keys = session.createDataFrame([(10, 11), (10, 12)], "u long, v long")
    assert text_lines(total_job.published_path(2)) == ["result\t1"]
    assert_rows_equal(
        ingest_job.edges.read(among=edge_keys), [(10, 11, 1), (10, 12, 1)]
    )
    assert_rows_equal(
        updater.tables.supports.read(among=edge_keys), [(10, 11, 1), (10, 12, 1)]
    )
    assert_rows_equal(tagger.read(), [(1, 10, 12, 1, False)])


@pytest.mark.parametrize(
    ("job_type", "other_type", "changed"),
    [
        (TriangleTotal, TriangleTotal, {"keep_one_in": 4}),
        (WindowTriangles, WindowTriangles, {"slide": timedelta(hours=1)}),
        (BurstAlerts, BurstAlerts, {"min_triangles": 2}),
        (EdgeIngest, TriangleTotal, {}),
    ],
)
def test_restart_with_different_config_is_rejected(
    spark, tmp_path, job_type, other_type, changed
):
    job_type(spark, str(tmp_path))
    with pytest.raises(ValueError, match="belongs to"):
        other_type(spark, str(tmp_path), **changed)
    job_type(spark, str(tmp_path))


def build_window_graphs(slide_hours: int, windows_per_follow: int) -> dict:
    pairs_by_window = defaultdict(list)
    for _, user, follower, _, event_time, _ in ON_TIME_FOLLOWS:
        latest_start = event_time.replace(
            hour=event_time.hour - event_time.hour % slide_hours,
            minute=0,
            second=0,
            microsecond=0,
        )
        for offset in range(windows_per_follow):
            pairs_by_window[
                latest_start - timedelta(hours=offset * slide_hours)
            ].append((user, follower))
    return {
        start: brute.build_adjacency(pairs) for start, pairs in pairs_by_window.items()
    }


def test_sliding_windows_quarantine_late_or_invalid_follows(feed):
    job = feed(WindowTriangles, fail_after=lambda job: (job.edges, "append"))
    graphs = build_window_graphs(slide_hours=6, windows_per_follow=4)
    expected = [
        (start, len(brute.supports(graph)), len(brute.triangles(graph)))
        for start, graph in graphs.items()
    ]
    assert_rows_equal(job.read(), expected)
    assert_rows_equal(
        job.set_aside.read(),
        [event for event in FOLLOWS if event not in ON_TIME_FOLLOWS],
    )


def test_edges_expire_after_window_end_plus_allowed_lateness(spark, tmp_path):
    job = BurstAlerts(spark, str(tmp_path))
    midnight = datetime(2025, 1, 1, tzinfo=UTC)
    assert job.expired_folders(midnight) == []
    for version, hours in enumerate(([0], [0, 5], [0]), 1):
        window_edges = [
            (int(midnight.timestamp() + 3600 * hour) * 10**6, 1, 2) for hour in hours
        ]
        job.edges.append(version, spark.createDataFrame(window_edges, job.edges.schema))
    first, second, _ = (f"file:{folder}" for folder in sorted(tmp_path.glob("edges/*")))
    expired = [
        job.expired_folders(midnight + timedelta(hours=hours))
        for hours in (48.9, 49, 54)
    ]
    assert expired == [[], [first], [first, second]]


def test_burst_alerts(feed):
    job = feed(BurstAlerts, fail_after=lambda job: (job.results, "upsert"))
    expected = [
        (hour, vertex, count, len(graph[vertex]))
        for hour, graph in build_window_graphs(
            slide_hours=1, windows_per_follow=1
        ).items()
        for vertex, count in brute.vertex_triangles(graph).items()
        if count >= 3
    ]
    assert expected
    assert_rows_equal(job.read(), expected)
