"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all *anchors* in a text: at-signs, URL schemes, digit pairs and keywords such as
"IBAN". Each anchor triggers the parser for its kind, which inspects only the surrounding text to find the value's
boundaries and validate it. Text without anchors is never parsed, and no shuffle is required.

The four base kinds use leftmost matching, with no overlap within a kind. A candidate that fails validation is
discarded entirely, and its substrings are not retried.

- ``email``: a local part, an at-sign and a domain of two or more labels
- ``ip``: four dot-separated numbers, each at most 255
- ``card``: 14 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check
- ``phone``: a plus sign and 10 to 15 digits, with common separators

The other kinds only add spans: ``spelled_email`` (name [at] host), ``login`` (URL credentials), ``ipv6``,
``street``, and, after a keyword, ``local_phone``, ``iban``, ``ssn``, ``account`` and ``secret``.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from wedgework.llm.batches import filter_and_rewrite, apply_text_udf, report

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_IPV6_CHARS = frozenset(string.ascii_letters + string.digits + ":")
_NOT_DIGIT = re.compile(r"[^0-9]")
# Patterns that each parser matches to the right of its anchor.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++", re.IGNORECASE | re.ASCII
)
_IP_PARTS = re.compile(r"(?:\.[0-9]++){3}")
_MORE_DIGITS = re.compile(r"(?:[ -]?[0-9])*+")
_PHONE_REST = re.compile(r"[ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"[^\s/?#@\[\]]++(?=@)")
_IPV6_REST = re.compile(r"[A-Za-z0-9:]*+")
# The separator between a keyword and its value, as in "Account no.: ", followed by the value patterns.
_KEYWORD_SUFFIX = r"(?i: (?:number|no\.?|nr\.?|id))?(?i: is)?[ :#=]{1,4}"
_LOCAL_PHONE = re.compile(_KEYWORD_SUFFIX + r"(\(?[0-9][ ().0-9-]{5,20}[0-9])(?![0-9])")
_IBAN = re.compile(_KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_SSN = re.compile(
    _KEYWORD_SUFFIX
    + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![0-9])"
)
_ACCOUNT = re.compile(
    _KEYWORD_SUFFIX + r"([A-Z]{0,3}[0-9](?:-?[0-9]){5,19})(?![A-Za-z0-9])"
)
_SECRET = re.compile(
    r"""["']? {0,3}[:=] {0,3}["']?((?=[\w+/=.~-]{0,64}[0-9])[\w+/=.~-]{7,}[\w+/=])""",
    re.ASCII,
)
# The house number and street name that precede a suffix such as "Street".
_ADDRESS_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,20}){1,3}\Z")
_MAX_ADDRESS_PREFIX_CHARS = 72


class Candidate(NamedTuple):
    """The span consumed by a parser, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


# Takes the text, the anchor's start and end, and the first position that the parser may consume.
Parser = Callable[[str, int, int, int], Candidate | None]


def _find_run_start(
    text: str, end: int, allowed_chars: frozenset[str], floor: int
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return (
        len(iban) >= 15
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    local_start = _find_run_start(text, start, _LOCAL_PART_CHARS, floor)
    domain = _DOMAIN.match(text, end)
    return (
        Candidate(local_start, domain.end()) if domain and local_start < start else None
    )


def _parse_ipv4(text: str, start: int, _end: int, floor: int) -> Candidate | None:
    if not (match := _IP_PARTS.match(text, start + 1)):
        return None
    address_start = _find_run_start(text, start, _DIGITS, floor)
    octets = (
        octet.lstrip("0") for octet in text[address_start : match.end()].split(".")
    )
    return Candidate(
        address_start,
        match.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, _floor: int) -> Candidate:
    end = _MORE_DIGITS.match(text, end).end()
    digits = _extract_digits(text[start:end])
    return Candidate(start, end, 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, _floor: int) -> Candidate | None:
    match = _PHONE_REST.match(text, end)
    return match and Candidate(
        start, match.end(), 10 <= len(_extract_digits(text[start : match.end()])) <= 15
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    local_end = start - text.endswith(" ", 0, start)
    local_start = _find_run_start(text, local_end, _LOCAL_PART_CHARS, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        Candidate(local_start, domain.end())
        if domain and local_start < local_end
        else None
    )


def _parse_url_credentials(
    text: str, start: int, end: int, _floor: int
) -> Candidate | None:
    user_info = _USER_INFO.match(text, end)
    return user_info and Candidate(
        end, user_info.end(), text[start - 1 : start].isalnum()
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    start = _find_run_start(text, start, _IPV6_CHARS, floor)
    end = _IPV6_REST.match(text, end).end()
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return Candidate(start, end, False)
    # Require at least three groups: shorter matches, such as "a::b", are usually source code.
    return Candidate(start, end, sum(map(bool, text[start:end].split(":"))) >= 3)


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    prefix = _ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_CHARS), start
    )
    return prefix and Candidate(prefix.start(), end, not text[end : end + 1].isalpha())


def _parse_iban(text: str, _start: int, end: int, _floor: int) -> Candidate | None:
    """Return the longest candidate that ends at a word boundary and has valid check digits."""
    if match := _IBAN.match(text, end):
        for stop in range(match.end(), match.start(1), -1):
            at_word_boundary = (
                text[stop - 1] != " " and not text[stop : stop + 1].isalnum()
            )
            if at_word_boundary and _passes_mod_97(
                text[match.start(1) : stop].replace(" ", "")
            ):
                return Candidate(match.start(1), stop)
    return None


def _make_keyword_parser(pattern: re.Pattern, min_digits: int = 0) -> Parser:
    """Build a parser for a value that follows a keyword."""

    def parse(text: str, start: int, end: int, _floor: int) -> Candidate | None:
        inside_word = text[start - 1 : start].islower() and text[start].islower()
        match = None if inside_word else pattern.match(text, end)
        return match and Candidate(
            *match.span(1), len(_extract_digits(match[1])) >= min_digits
        )

    return parse


def _case_variants(*keywords: str) -> list[str]:
    return [
        variant
        for keyword in keywords
        for variant in dict.fromkeys(
            (keyword, keyword.capitalize(), keyword.title(), keyword.upper())
        )
    ]


def _cartesian_strings(*choices: Sequence[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


# The parser and anchors for each PII kind. This order breaks ties between spans with the same start offset.
_DETECTORS_BY_KIND: dict[str, tuple[Parser, Sequence[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, _cartesian_strings(string.digits, ".", string.digits)),
    "card": (
        _parse_card,
        _cartesian_strings(string.digits, ["", " ", "-"], string.digits),
    ),
    "phone": (_parse_phone, _cartesian_strings("+", string.digits)),
    "spelled_email": (_parse_obfuscated_email, _case_variants("[at]", "(at)")),
    "login": (_parse_url_credentials, ["://"]),
    "ipv6": (_parse_ipv6, ["::", *_cartesian_strings(string.digits, ":")]),
    "street": (
        _parse_street_address,
        [" Street", " Avenue", " Road", " Boulevard", " Lane", " Drive"],
    ),
    "local_phone": (
        _make_keyword_parser(_LOCAL_PHONE, 7),
        _case_variants("tel", "tel.", "telephone", "phone", "mobile", "fax"),
    ),
    "iban": (_parse_iban, _case_variants("iban")),
    "ssn": (_make_keyword_parser(_SSN), _case_variants("ssn", "social security")),
    "account": (
        _make_keyword_parser(_ACCOUNT),
        _case_variants("account", "acct", "passport"),
    ),
    "secret": (
        _make_keyword_parser(_SECRET),
        _case_variants(
            "token", "secret", "password", "passwd", "api_key", "apikey", "access_key"
        ),
    ),
}


class PiiScanner:
    """Detect and redact PII using an Aho-Corasick automaton of all anchors."""

    def __init__(self) -> None:
        self._kinds = list(_DETECTORS_BY_KIND)
        self._anchors = ahocorasick.Automaton()
        for kind_index, (_, anchors) in enumerate(_DETECTORS_BY_KIND.values()):
            for anchor in anchors:
                self._anchors.add_word(anchor, (kind_index, len(anchor)))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return all ``(kind, start, end)`` spans in a text, sorted by start offset and then by detector order."""
        parsers = [parser for parser, _ in _DETECTORS_BY_KIND.values()]
        min_starts, matches = [0] * len(parsers), []
        for last_index, (kind_index, length) in self._anchors.iter(text):
            start = last_index + 1 - length
            if start >= min_starts[kind_index] and (
                candidate := parsers[kind_index](
                    text, start, last_index + 1, min_starts[kind_index]
                )
            ):
                min_starts[kind_index] = candidate.end
                if candidate.valid:
                    matches.append((candidate.start, kind_index, candidate.end))
        return [
            (self._kinds[kind_index], start, end)
            for start, kind_index, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        """Replace spans with placeholders until none remain, since redacting one can expose an adjacent match."""
        while spans := self.spans(text):
            parts, cursor = [], 0
            for kind, start, end in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            text = "".join([*parts, text[cursor:]])
        return text


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each document's PII ``spans``: an array of ``(kind, start, end)`` in code points, end-exclusive.

    Produces one row per input row, regardless of its id. A null or empty text has no spans.
    """
    scanner = PiiScanner()

    def scan_batch(texts: pa.Array) -> dict:
        return {"spans": [scanner.spans(text) for text in texts.to_pylist()]}

    return report(
        docs,
        apply_text_udf(
            scan_batch, "spans array<struct<kind: string, start: long, end: long>>"
        ),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in the text with placeholders such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. A null text becomes an empty string.
    """
    scanner = PiiScanner()

    def redact_batch(texts: pa.Array) -> dict:
        return {"text": [scanner.redact(text) for text in texts.to_pylist()]}

    return filter_and_rewrite(docs, apply_text_udf(redact_batch, "text string"))
