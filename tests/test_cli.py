"""Test the ``query`` and ``stream`` CLI commands."""

import pytest

from tests.support import tables
from tests.support.compare import assert_rows_equal, text_lines
from wedgework.cli import STREAMS, main
from wedgework.queries.catalog import QUERIES
from wedgework.sources.dataset import SCHEMAS, read_table
from wedgework.streaming.follows import FollowTagger


@pytest.mark.parametrize(
    ("command", "names"), [("query", QUERIES), ("stream", STREAMS)]
)
def test_help_lists_all_queries_and_streams(capsys, command, names):
    assert [main([command, "--help"]), main([command, "unknown"])] == [0, 1]
    assert set(names) <= set(capsys.readouterr().out.split())


def test_stream_resumes_from_previous_run(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, text in enumerate(["1 2\n2 3", "3 1\n1 2"]):
        (input_dir / f"{index}.txt").write_text(text)
        assert main(["stream", "total", str(input_dir), str(tmp_path / "state")]) == 0
    assert list(map(text_lines, sorted(tmp_path.glob("state/published/*")))) == [
        ["result\t0"],
        ["result\t1"],
    ]


def test_stream_reads_snapshot(spark, tmp_path):
    data_dir = tables.write(tmp_path, {"follow_edges": [(1, 2, None), (2, 3, None)]})
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    spark.createDataFrame(
        [(9, 1, 3, "follow", None, None)], SCHEMAS["follow_events"]
    ).write.parquet(input_dir)
    assert (
        main(
            [
                "stream",
                "tags",
                input_dir,
                state_dir,
                "--snapshot",
                f"{data_dir}/follow_edges.parquet",
            ]
        )
        == 0
    )
    assert_rows_equal(
        FollowTagger(
            spark, state_dir, read_table(spark, data_dir, "follow_edges")
        ).read(),
        [(9, 1, 3, 1, False)],
    )
