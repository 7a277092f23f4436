"""Column expressions for parsing and formatting lines in edge lists and key/value files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat_ws,
    lit,
    replace,
    split,
    substring_index,
    when,
)

# Lines may be padded with any characters up to U+0020, tokens are separated by ASCII whitespace,
# and an integer is an optional sign followed by ASCII digits.
TRIM_CHARS = "".join(map(chr, range(0x21)))
SEPARATOR_PATTERN = r"[ \t-\r]+"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Fast path for typical edge list lines: two ids guaranteed to fit in 64 bits, separated by one space or tab.
SIMPLE_PAIR_PATTERN = r"\A[0-9]{1,18}+[ \t][0-9]{1,18}+\z"


def parse_simple_pair(line: Column) -> Column:
    """Parse a simple pair into an array of two ids, or null if the line does not match. Much faster than tokenizing."""
    tsv_line = replace(line, lit(" "), lit("\t"))
    return when(
        line.rlike(SIMPLE_PAIR_PATTERN),
        array(*(substring_index(tsv_line, "\t", n).cast("long") for n in (1, -1))),
    )


def split_leading_tokens(line: Column | str) -> Column:
    """Split a line into its first two tokens and the remainder. Returns ``[""]`` for a blank line."""
    return split(btrim(line, lit(TRIM_CHARS)), SEPARATOR_PATTERN, 3)


def is_integer(token: Column) -> Column:
    """Check whether the token is an integer literal of any size."""
    return token.rlike(INTEGER_PATTERN)


def to_long(token: Column) -> Column:
    """Cast the token to long, returning null unless it is an integer in the signed 64-bit range."""
    return when(is_integer(token), token.try_cast("long"))


def format_tsv_line(key: Column | str, value: Column | str) -> Column:
    """Format an output line as ``key<TAB>value``."""
    return concat_ws("\t", key, value)


def join_with_commas(numbers: Column) -> Column:
    """Format an integer array as a comma-separated string in plain decimal notation."""
    return array_join(numbers.cast("array<string>"), ",")
