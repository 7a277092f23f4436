"""Tests for reading and writing the text formats. Malformed lines are synthetic."""

import bz2
import gzip

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows_equal, text_lines
from tests.support.tables import (
    MAX_ID,
    MIN_ID,
    NOT_INTEGER_LINES,
    OUT_OF_RANGE_LINES,
    SKIPPED_LINES,
)
from wedgework import canonical_edges, read_edge_list, read_key_values, write_key_values
from wedgework.sources.text import classify_edge_lines

PAIR_LINES = {
    "1 2": (1, 2),
    "2\t1": (2, 1),
    "  3   4  ": (3, 4),
    "\t5\x0b\x0c6": (5, 6),
    "7 8 0.5 x": (7, 8),
    "+9 010": (9, 10),
    "007 " + "9" * 18: (7, 10**18 - 1),
    f"0\t{MAX_ID}": (0, MAX_ID),
    "-0 " + "0" * 30 + "7": (0, 7),
    "\x00\x0113 14\x01": (13, 14),
    f"{MAX_ID} {MIN_ID}": (MAX_ID, MIN_ID),
}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_line_classification_is_independent_of_ansi_mode(request, session):
    expected = [(line, "loaded", *pair) for line, pair in PAIR_LINES.items()]
    expected += [(line, "not_integer", None, None) for line in NOT_INTEGER_LINES]
    expected += [(line, "out_of_range", None, None) for line in OUT_OF_RANGE_LINES]
    expected += [
        (line, "one_token", None, None)
        for line in ("12\t", "1,2", "#c", "1\xa02", "\xa0")
    ]
    expected += [(line, "blank", None, None) for line in (None, "", " \t", "\x01")]
    lines = request.getfixturevalue(session).createDataFrame(
        [row[:1] for row in expected], "line_text string"
    )
    assert_rows_equal(classify_edge_lines(lines), expected)


def test_reads_files_directories_and_globs_with_mixed_compression(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("\n".join([*PAIR_LINES, *SKIPPED_LINES]))
    (tmp_path / "packed-1.gz").write_bytes(gzip.compress(b"20 21\r\n20 21\r\n"))
    (tmp_path / "packed-2.bz2").write_bytes(bz2.compress(b"22 22"))
    compressed_pairs = [(20, 21), (20, 21), (22, 22)]
    assert_rows_equal(
        read_edge_list(spark, str(tmp_path)), [*PAIR_LINES.values(), *compressed_pairs]
    )
    assert_rows_equal(
        read_edge_list(spark, str(tmp_path / "plain.txt")), PAIR_LINES.values()
    )
    assert_rows_equal(
        read_edge_list(spark, str(tmp_path / "packed-*")), compressed_pairs
    )


@pytest.mark.parametrize(
    "action",
    [
        pytest.param(lambda pairs: pairs.collect(), id="collect"),
        pytest.param(lambda pairs: pairs.count(), id="count"),
        pytest.param(
            lambda pairs: pairs.filter("src IS NOT NULL AND dst > 100").count(),
            id="filter",
        ),
        pytest.param(lambda pairs: canonical_edges(pairs).count(), id="edges"),
    ],
)
def test_malformed_line_raises_for_every_action(spark, tmp_path, action):
    (tmp_path / "edges.txt").write_text("1 2\n50% of 3\n")
    with pytest.raises(PySparkException, match='"50% of 3"'):
        action(read_edge_list(spark, str(tmp_path)))


def test_key_values_round_trip(spark, tmp_path):
    records = [
        ("result", 0),
        ("Result", -1),
        ("007", MAX_ID),
        ('"a,b"', 2),
        ("é", 3),
        ("é", 4),
    ]
    write_key_values(
        spark.createDataFrame(records, "key string, value long"), str(tmp_path / "out")
    )
    assert text_lines(tmp_path / "out") == sorted(
        f"{key}\t{value}" for key, value in records
    )
    assert_rows_equal(read_key_values(spark, str(tmp_path / "out")), records)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(3).selectExpr(
        "id", "IF(id = 2, raise_error('made-up failure'), id) AS value"
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_key_values(failing_df, str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())
