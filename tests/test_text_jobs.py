"""Tests for the text jobs, the staged pipeline and the CLI. Malformed lines are synthetic."""

import pytest

from tests.support.compare import assert_rows_equal, text_lines
from wedgework.cli import main
from wedgework.jobs import text_jobs
from wedgework.jobs.staged import StagedJob

# Two triangles, plus a self-loop on a vertex with three higher-ID neighbors.
EDGES = "1 3\n3 1\n1 4\n1 5\n2 3\n4 2\n3 4\n1 1\n"

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    file = tmp_path / "input.txt"
    file.write_text(EDGES)
    return file


def run(*args) -> int:
    return main(list(map(str, args)))


@pytest.mark.parametrize(
    ("text", "mode", "lines"),
    [
        (EDGES, "drop", ["result\t2"]),
        (EDGES, "keep", ["result\t5"]),
        ("7 7\n", "drop", ["result\t0"]),
        ("1,2\n\n", "drop", []),
    ],
)
def test_total(source, tmp_path, text, mode, lines):
    source.write_text(text)
    assert run("total", source, tmp_path / "out", "--self-loops", mode) == 0
    assert (tmp_path / "out" / "_SUCCESS").exists()
    assert text_lines(tmp_path / "out") == lines


@pytest.mark.parametrize(
    "command", ["total", "records", "closures", "sum", "chained", "renumber"]
)
def test_malformed_line_fails_job_without_blocking_rerun(
    source, tmp_path, caplog, command
):
    source.write_text(EDGES + "user follower\n")
    assert run(command, source, tmp_path / "out") == 1
    assert '"user follower"' in caplog.text
    assert list(tmp_path.iterdir()) == [source]
    source.write_text(EDGES)
    assert run(command, source, tmp_path / "out") == 0


@pytest.mark.parametrize(
    "command", ["total", "records", "closures", "sum", "chained", "renumber", "staged"]
)
def test_existing_output_fails_job_and_is_not_overwritten(
    source, tmp_path, caplog, command
):
    options = ["--work", tmp_path / "work"] if command == "staged" else []
    assert run(command, source, tmp_path, *options) == 1
    assert "exists already" in caplog.text
    assert list(tmp_path.iterdir()) == [source]


def test_missing_input_fails_job(tmp_path):
    assert run("total", tmp_path / "nowhere", tmp_path / "out") == 1


def test_three_text_stages_run_in_sequence(source, tmp_path):
    records = tmp_path / "records"
    closures = tmp_path / "closures"
    total = tmp_path / "total"
    source.write_text("1 2\n1 10\n10 2\n1 3\n")
    assert [
        run("records", source, records),
        run("closures", records, closures),
        run("sum", closures, total),
    ] == [0] * 3
    edge_markers = ["1,2\t-1", "1,3\t-1", "1,10\t-1", "2,10\t-1"]
    wedges = ["2,3\t1", "2,10\t1", "3,10\t1"]
    assert text_lines(records) == sorted(edge_markers + wedges)
    assert text_lines(closures) == ["result\t0"] * 3 + ["result\t1"]
    assert text_lines(total) == ["result\t1"]


def test_chained_total_matches_separate_stages(source, tmp_path):
    records, closures, total, chained = (
        tmp_path / name for name in ("records", "closures", "total", "direct")
    )
    source.write_text(EDGES + "-1 3\n-1 4\n-1 5\n-1 -1\n-2 -1\n-2 5\n")
    assert [
        run("records", source, records),
        run("closures", records, closures),
        run("sum", closures, total),
    ] == [0] * 3
    assert run("chained", source, chained) == 0
    assert text_lines(chained) == text_lines(total) == ["result\t8"]


def test_renumbering_orders_vertices_by_ascending_degree(spark, source, tmp_path):
    source.write_text(EDGES + "-1 3\n")
    actual = text_jobs.write_renumbered_edges(spark, str(source), str(tmp_path / "out"))
    expected = [
        (-1, 0, 1, 1),
        (5, 1, 1, 1),
        (2, 2, 2, 2),
        (1, 3, 3, 2),
        (4, 4, 3, 1),
        (3, 5, 4, 0),
    ]
    assert_rows_equal(actual, expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "dictionary")),
        [row[:3] for row in expected],
    )
    assert text_lines(tmp_path / "out" / "edges") == [
        "0\t5",
        "1\t3",
        "2\t4",
        "2\t5",
        "3\t4",
        "3\t5",
        "4\t5",
    ]


def test_edge_closures_compare_pairs_as_strings_and_markers_as_integers(
    spark, source, tmp_path
):
    source.write_text("3,4 -01\n3,4 -1\n3,4 1\n3,4 1 extra\n4,3 2\n5,6 -1\n")
    assert_rows_equal(
        text_jobs.write_edge_closures(spark, str(source), str(tmp_path / "out")),
        [("3,4", 2), ("5,6", 0)],
    )


@pytest.fixture
def staged(spark, source, tmp_path):
    return StagedJob(spark, str(source), str(tmp_path / "work"), str(tmp_path / "out"))


def test_restart_skips_completed_stages(spark, source, tmp_path):
    source.write_text(EDGES + "-1 3\n-1 4\n")
    paths = str(source), str(tmp_path / "work"), str(tmp_path / "out")
    job = StagedJob(spark, *paths)
    assert job.run(stop_after="records") == ["records"]
    assert not (tmp_path / "out").exists()
    assert StagedJob(spark, *paths).run() == ["closures", "total"]
    assert run("staged", source, tmp_path / "out", "--work", tmp_path / "work") == 0
    assert job.run() == []
    assert text_lines(tmp_path / "out") == ["result\t6"]
    assert_rows_equal(
        job.report(), [("records", 17, 8), ("closures", 9, 6), ("total", 1, 6)]
    )


def test_changed_source_is_recomputed_and_stale_output_is_rejected(tmp_path):
    input_dir = tmp_path / "input"
    work_args = ("--work", tmp_path / "work")
    input_dir.mkdir()
    (input_dir / "first.txt").write_text("1 2\n2 3\n3 1\n")
    assert run("staged", input_dir, tmp_path / "old", *work_args) == 0
    (input_dir / "second.txt").write_text("4 1\n4 2\n4 3\n")
    assert [
        run("staged", input_dir, tmp_path / name, *work_args) for name in ("old", "new")
    ] == [1, 0]
    assert [text_lines(tmp_path / name) for name in ("old", "new")] == [
        ["result\t1"],
        ["result\t4"],
    ]


def test_completed_run_rejects_output_it_did_not_publish(staged, source, tmp_path):
    staged.run()
    (tmp_path / "foreign").mkdir()
    assert run("staged", source, tmp_path / "foreign", "--work", staged.work) == 1
    assert not any((tmp_path / "foreign").iterdir())


def test_partially_written_stage_is_rerun(staged, tmp_path):
    staged.run(stop_after="closures")
    [attempt_dir] = (tmp_path / "work" / "closures").iterdir()
    (attempt_dir / "_FINISHED").unlink()
    for part_file in attempt_dir.glob("part-*"):
        part_file.write_text("cut short")
    assert staged.run() == ["closures", "total"]
    assert text_lines(tmp_path / "out") == ["result\t5"]


def test_failed_stage_blocks_downstream_stages(staged, source, tmp_path):
    source.write_text("user follower\n")
    assert run("staged", source, tmp_path / "out", "--work", tmp_path / "work") == 1
    assert not (tmp_path / "work" / "closures").exists()
    with pytest.raises(FileNotFoundError):
        staged.read("records")


def test_stages_from_different_source_are_not_reused(spark, staged, tmp_path):
    staged.run(stop_after="records")
    (tmp_path / "other.txt").write_text("#nothing\n")
    other_job = StagedJob(
        spark, str(tmp_path / "other.txt"), staged.work, staged.output
    )
    assert other_job.run() == ["records", "closures", "total"]
    assert_rows_equal(
        other_job.report(), [("records", 0, 0), ("closures", 0, 0), ("total", 0, 0)]
    )
