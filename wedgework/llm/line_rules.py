"""Line-level text cleaning and document-level quality filtering.

Text is split on line feeds. A non-blank line that violates any rule is removed and attributed to the first match:

- ``navigation``: a list of items with separators, or a common link label such as "Back to top";
- ``boilerplate``: a short line with a standard notice, or a sufficiently long duplicate of an earlier line;
- ``punctuation``: no sentence-ending punctuation, or most words contain symbols or repeated punctuation.

A document is rejected if cleaning removes too much of its text, or if the original is too short or repetitive.
Documents are evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wedgework.llm.arrays import from_binary, lengths_to_offsets, segment_sums
from wedgework.llm.batches import filter_and_rewrite, apply_text_udf, report
from wedgework.llm.words import Words, in_repeated_trigram

SYMBOLS = "#*$%&|<>"
# Standalone tokens that separate menu or breadcrumb items.
SEPARATORS = ("|", "||", ">", ">>", "/", "::", "»", "›", "·", "•")
# Link phrases match the whole line; notice phrases match anywhere in it. Both are case-insensitive.
LINK_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "learn more",
    "click here",
    "back to top",
    "skip to content",
    "skip to main content",
    "share this",
)
NOTICE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
_LINK_PATTERN = rf"^[^\pL\pN]*(?:{'|'.join(LINK_PHRASES)})[^\pL\pN]*$"
_NOTICE_PATTERN = "|".join(NOTICE_PHRASES)
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]|:\s*$"""
_NOISE_PATTERN = rf"[{SYMBOLS}]|[!?]{{2}}"

_FILTER_RESULT_SCHEMA = "kept boolean, text string"
_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, navigation_lines long, boilerplate_lines long, punctuation_lines long, lost_chars long"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for line cleaning and document filtering.

    A document must have at least ``min_words`` words, with at most ``max_repeat_share`` of them in repeated
    trigrams. Cleaning may remove at most ``max_lost_share`` of the characters in its words.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.3
    max_separator_share: float = 0.2
    max_clutter_share: float = 0.5
    max_notice_words: int = 30
    min_repeated_line_words: int = 4

    def judge(self, texts: pa.Array) -> dict:
        """Return the quality metrics and cleaned ``text`` for each document."""
        doc_lines = pc.split_pattern(texts, "\n")
        lines = doc_lines.flatten()
        offsets = lengths_to_offsets(doc_lines.value_lengths().to_numpy())
        doc_indices = doc_lines.value_parent_indices().to_numpy()
        words = Words.of(lines)
        line_chars = words.total(pc.utf8_length(words.vocabulary))
        is_duplicate = _flag_duplicate_lines(lines, doc_indices) & (words.counts > 0)

        metrics, is_removed = {}, np.zeros(len(lines), bool)
        for rule, violations in self._broken_rules(lines, words, is_duplicate).items():
            violations &= (words.counts > 0) & ~is_removed
            metrics[f"{rule}_lines"] = segment_sums(violations, offsets)
            is_removed |= violations

        n_words, word_chars, lost_chars = (
            segment_sums(values, offsets)
            for values in (words.counts, line_chars, line_chars * is_removed)
        )
        n_repeat_words = segment_sums(
            in_repeated_trigram(words.ids, np.repeat(doc_indices, words.counts)),
            words.offsets[offsets],
        )
        base_failed = (n_words < self.min_words) | (
            n_repeat_words > self.max_repeat_share * n_words
        )
        cleaned_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(segment_sums(~is_removed, offsets)),
            lines.filter(~is_removed),
        )
        return metrics | {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": _count_symbols(texts),
            "n_dup_lines": segment_sums(is_duplicate, offsets),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "lost_chars": lost_chars,
            "kept": ~base_failed & (lost_chars <= self.max_lost_share * word_chars),
            "text": pc.binary_join(cleaned_lines, pa.scalar("\n", lines.type)),
        }

    def _broken_rules(
        self, lines: pa.Array, words: Words, is_duplicate: np.ndarray
    ) -> dict[str, np.ndarray]:
        n_separators = words.total(pc.is_in(words.vocabulary, pa.array(SEPARATORS)))
        is_menu = (n_separators >= 2) & (
            n_separators > self.max_separator_share * words.counts
        )
        is_noisy = (
            words.total(_matches(words.vocabulary, _NOISE_PATTERN))
            > self.max_clutter_share * words.counts
        )
        short_lines = pc.if_else(words.counts <= self.max_notice_words, lines, "")
        return {
            "navigation": is_menu | _matches(short_lines, _LINK_PATTERN),
            "boilerplate": _matches(short_lines, _NOTICE_PATTERN)
            | is_duplicate & (words.counts >= self.min_repeated_line_words),
            "punctuation": is_noisy | ~_matches(lines, _SENTENCE_END_PATTERN),
        }


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(strings, pattern, ignore_case=True))


def _flag_duplicate_lines(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    keys = doc_indices * len(lines) + pc.dictionary_encode(lines).indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_symbols(texts: pa.Array) -> np.ndarray:
    text_bytes, offsets = from_binary(texts, np.uint8)
    positions = np.flatnonzero(
        np.logical_or.reduce([text_bytes == symbol for symbol in SYMBOLS.encode()])
    )
    return np.diff(positions.searchsorted(offsets))


def build_line_report(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each document.

    Metrics on the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank duplicates of earlier lines), ``n_repeat_words`` (words in repeated trigrams) and ``base_failed``
    (too short or too repetitive). Cleaning metrics: the number of lines removed by each rule, and ``lost_chars``.
    Null or empty text has all counts set to 0 and is rejected. A ratio exactly at its threshold passes.
    """
    return report(docs, apply_text_udf(rules.judge, _REPORT_SCHEMA))


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Keep the rows that ``build_line_report`` accepts and remove lines that violate a rule, preserving all columns."""
    return filter_and_rewrite(docs, apply_text_udf(rules.judge, _FILTER_RESULT_SCHEMA))
