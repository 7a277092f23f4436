"""Text edge lists (``src dst [ignored ...]``) and key/value files (``key value [ignored ...]``).

Lines with fewer than two tokens are skipped. Any other line is malformed if a numeric field cannot be
parsed as a signed 64-bit integer. There is no header, quoting or comment syntax.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    raise_error,
    size,
    when,
)

from wedgework.functions.text import (
    is_integer,
    split_leading_tokens,
    parse_simple_pair,
    format_tsv_line,
    to_long,
)
from wedgework.sources.files import published_folder

BLANK = "blank"
ONE_TOKEN = "one_token"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"
LOADED = "loaded"
MALFORMED = (NOT_INTEGER, OUT_OF_RANGE)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a ``line_text`` column, decompressing by file extension."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line_text")


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` without raising, adding ``status`` and, for ``loaded`` lines, ``src`` and ``dst``."""
    first = get("tokens", 0)
    second = get("tokens", 1)
    tokenized = lines.withColumn("plain", parse_simple_pair(col("line_text")))
    tokenized = tokenized.withColumn(
        "tokens", when(isnull("plain"), split_leading_tokens("line_text"))
    )
    ids = {
        "src": coalesce(get("plain", 0), to_long(first)),
        "dst": coalesce(get("plain", 1), to_long(second)),
    }
    return _classify(
        tokenized, lines.columns, ids, is_integer(first) & is_integer(second)
    )


def classify_key_value_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` without raising, adding ``status`` and, for ``loaded`` lines, ``key`` and ``value``."""
    first = get("tokens", 0)
    second = get("tokens", 1)
    tokenized = lines.withColumn("tokens", split_leading_tokens("line_text"))
    return _classify(
        tokenized,
        lines.columns,
        {"key": first, "value": to_long(second)},
        is_integer(second),
    )


def _classify(
    df: DataFrame,
    input_cols: list[str],
    fields: dict[str, Column],
    has_integer_syntax: Column,
) -> DataFrame:
    first_col, second_col = fields
    status = (
        when(isnotnull(first_col) & isnotnull(second_col), LOADED)
        .when(isnull("tokens") | (get("tokens", 0) == ""), BLANK)
        .when(size("tokens") == 1, ONE_TOKEN)
        .when(has_integer_syntax, OUT_OF_RANGE)
        .otherwise(NOT_INTEGER)
    )
    # The explode blocks predicate pushdown, so a downstream filter on status does not re-parse the line.
    return (
        df.withColumns(fields)
        .withColumn("status", explode(array(status)))
        .select(
            *input_cols,
            "status",
            *(when(is_loaded(), col(name)).alias(name) for name in fields),
        )
    )


def is_loaded() -> Column:
    """Return a predicate matching classified lines that parsed successfully."""
    return col("status") == LOADED


def is_malformed() -> Column:
    """Return a predicate matching classified lines that would fail a strict read."""
    return col("status").isin(*MALFORMED)


def filter_loaded_or_fail(classified: DataFrame) -> DataFrame:
    """Filter to loaded lines. On a malformed line, any action (even ``count``) raises an error quoting it."""
    error_message = format_string('Malformed line (%s): "%s"', "status", "line_text")
    return classified.filter(
        when(is_malformed(), raise_error(error_message)).otherwise(is_loaded())
    )


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(src, dst)`` edges, failing on malformed lines. Duplicates, reversed pairs and self-loops are kept."""
    return filter_loaded_or_fail(classify_edge_lines(read_lines(spark, path))).select(
        "src", "dst"
    )


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(key, value)`` records, failing on malformed lines. Keys are preserved verbatim as strings."""
    return filter_loaded_or_fail(
        classify_key_value_lines(read_lines(spark, path))
    ).select("key", "value")


def write_key_values(df: DataFrame, path: str, marker: str | None = None) -> None:
    """Write a two-column DataFrame as ``key<TAB>value`` lines, with no header or quoting.

    Fails if the directory already exists. A failed write leaves no output.
    """
    key_col, value_col = df.columns
    with published_folder(df.sparkSession, path, marker) as staging_path:
        df.select(format_tsv_line(key_col, value_col)).write.text(staging_path)
