"""Tests for anchor-based PII detection against reference regexes. All addresses, numbers and credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpus import create_docs_df
from tests.support import tables
from tests.support.compare import assert_rows_equal, rows
from wedgework.llm import queries
from wedgework.llm.pii import BASE_KINDS, PiiScanner, find_pii, redact_pii

SCANNER = PiiScanner()


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"@@..+- ()a_é🙂\n012",
    "255",
    "256",
    "0007",
    "1.2",
    "x.org",
    "+1 555",
    "4111 1111 1111 1111",
    "00000000",
]


@settings(max_examples=1500)
@given(
    strategies.lists(
        strategies.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=40
    ).map("".join)
)
def test_base_spans_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in BASE_KINDS
    ] == find_base_spans(text)
    assert SCANNER.spans(SCANNER.redact(text)) == []


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("a@b.c@d.e and 1.2.3.4.5.6.7.8", "[EMAIL]@d.e and [IP].[IP]"),
        ("at 10.0.0.111 4111111111111111.", "at [IP] [CARD]."),
        ("root@10.1.2.3", "[EMAIL]"),
        ("Write to ann [at] example [dot] org.", "Write to [SPELLED_EMAIL]."),
        ("ftp://bob:hunter2@intranet/files", "ftp://[LOGIN]@intranet/files"),
        ("from 2001:db8::8a2e:370:7334, twice", "from [IPV6], twice"),
        ("at 12b Old Mill Road, upstairs", "at [STREET], upstairs"),
        ("Tel. (030) 555-0199 today", "Tel. [LOCAL_PHONE] today"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC", "IBAN: [IBAN] BIC"),
        ("my SSN is 123-45-6789.", "my SSN is [SSN]."),
        ("Account no.: 1234-5678", "Account no.: [ACCOUNT]"),
        ('AUTH_TOKEN = "0123abcdef4567"', 'AUTH_TOKEN = "[SECRET]"'),
    ],
)
def test_parsers_detect_span_boundaries(text, redacted):
    assert SCANNER.redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Meet @noon at 12:30:45, in std::vector, for version 1.2.3 or 300.1.1.1.",
        "The card 4111 1111 1111 1112 and the IBAN GB82 WEST 1234 5698 7654 33 are mistyped.",
        "A token: something small. The hotel 555-0199, on Main Street, opened an account in 1999.",
        "See https://example.org/a@b and SSN 000-12-3456.",
        "1" * 200_000 + ".1.1.1",
        "a" * 200_000 + "@",
        "token=" * 50_000,
    ],
    ids=lambda text: text[:12],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


def test_returns_spans_for_all_rows(docs, records):
    expected = [
        (
            doc_id,
            [
                dict(zip(("kind", "start", "end"), span))
                for span in find_base_spans(text)
            ],
        )
        for doc_id, text in records
    ]
    assert_rows_equal(find_pii(docs), expected)


def test_redaction_keeps_all_rows_and_columns(docs):
    def redact_known_pii(text):
        return (
            (text or "")
            .replace("ann.lee@mail.example.org", "[EMAIL]")
            .replace("+1 (555) 010-2030", "[PHONE]")
        )

    redacted_df = redact_pii(docs)
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df,
        [(doc_id, redact_known_pii(text), *rest) for doc_id, text, *rest in rows(docs)],
    )


def test_redaction_updates_n_chars(spark):
    docs_df = create_docs_df(spark, [(1, "é someone@example.org")]).selectExpr(
        "*", "99L AS n_chars"
    )
    assert_rows_equal(redact_pii(docs_df), [(1, "é [EMAIL]", 9)])


def test_query_returns_counts_and_hash_of_base_spans(spark, medium_dir):
    def summarize_spans(text):
        spans = find_base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *(serialized.count(kind) for kind in BASE_KINDS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    spans_df = queries.personal_data_spans(spark, medium_dir)
    expected = [
        (doc_id, *summarize_spans(text))
        for doc_id, text in tables.read(medium_dir, "documents", "doc_id", "text")
    ]
    assert all(map(any, list(zip(*expected))[1:5]))
    assert_rows_equal(spans_df.drop("spans"), expected)
