"""Tests for line-level cleaning against a pure Python reference. The low-quality lines are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, strategies

from tests.llm.corpus import generate_text, words
from tests.support import tables
from tests.support.compare import assert_rows_equal, rows
from wedgework.llm import queries
from wedgework.llm.line_rules import LineRules, clean_lines, build_line_report

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BODY = generate_text(1, 200)


def base_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def evaluate_rules(*texts: str, rules: LineRules = LineRules()) -> list[dict]:
    return pa.table(rules.judge(pa.array(texts))).to_pylist()


@given(
    strategies.lists(
        strategies.text("aab é#\n\r\xa0  ", max_size=60), min_size=1, max_size=4
    )
)
def test_statistics_match_reference(texts):
    assert [
        tuple(result[name] for name in BASE_COLUMNS)
        for result in evaluate_rules(*texts)
    ] == list(map(base_statistics, texts))


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | News | Sport | Contact us.", "navigation"),
        ("» Back to Top «", "navigation"),
        ("This site USES COOKIES to improve your visit.", "boilerplate"),
        (BODY.split("\n")[0], "boilerplate"),
        ("ten best holiday deals", "punctuation"),
        ("BUY!! NOW!! cheap$$$ pills### today.", "punctuation"),
    ],
)
def test_removes_low_quality_line_and_keeps_document(line, rule):
    [result] = evaluate_rules(f"{BODY}\n\n{line}\nThe end.")
    assert (result["kept"], result["text"]) == (True, f"{BODY}\n\nThe end.")
    assert {name for name in result if name.endswith("_lines") and result[name]} - {
        "n_dup_lines"
    } == {f"{rule}_lines"}
    assert result["lost_chars"] == sum(map(len, words(line)))


@pytest.mark.parametrize(
    "line",
    [
        'She said "go."',
        "It ended. Then a",
        "We need:",
        "Yes.\nYes.",
        "東京です。",
        "A & B.",
    ],
)
def test_keeps_valid_line(line):
    assert evaluate_rules(f"{BODY}\n{line}")[0]["text"] == f"{BODY}\n{line}"


def test_max_lost_share_is_inclusive():
    rules = LineRules(min_words=1, max_lost_share=0.5)
    assert [
        result["kept"]
        for result in evaluate_rules("Abc.\nabcd", "Abc.\nabcde", rules=rules)
    ] == [True, False]


def test_report_includes_all_rows(docs, records):
    assert_rows_equal(
        build_line_report(docs).select("doc_id", *BASE_COLUMNS),
        [(doc_id, *base_statistics(text)) for doc_id, text in records],
    )


def test_cleaning_leaves_valid_rows_unchanged(docs):
    cleaned_df = clean_lines(docs)
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(
        cleaned_df, [row for row in rows(docs) if len(words(row[1])) >= 50]
    )


def test_query_matches_reference_statistics_and_quality_labels(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.line_quality(spark, medium_dir).collect()
    }
    for doc_id, text in tables.read(medium_dir, "documents", "doc_id", "text"):
        assert tuple(
            rows_by_id[doc_id][name] for name in BASE_COLUMNS
        ) == base_statistics(text)
    labels = tables.read(medium_dir, "labels", "doc_id", "quality")
    assert (
        sum(
            rows_by_id[doc_id].kept != (quality and not rows_by_id[doc_id].base_failed)
            for doc_id, quality in labels
        )
        <= len(labels) / 100
    )
