"""Check each web page capture against the blocklists and allowlists in effect at its fetch time.

A list is a change log of entries ``(list_name, pattern, action, effective_at)``. The action is ``block``, ``allow`` or
``remove``, and applies until the next entry for the same pattern and list. A pattern is a host, which also matches
its subdomains, and an optional path, which also matches its subpaths. Matching ignores scheme, credentials, port,
query, fragment, empty path segments, percent-encoding and host case.

The as-of join is implemented as an equi-join on time bins of 64, 64^2, 64^3, ... microseconds. Each validity
interval is assigned to at most two bins, using the smallest bin width that is at least the interval's length. The
intervals of a pattern do not overlap, so a capture joins to at most 66 of them per bin, regardless of how often a
host was listed or fetched. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    unix_micros,
    unix_seconds,
    when,
)

from wedgework.plans.checkpoints import materialize
from wedgework.plans.sizes import with_join_hint, materialize_sized
from wedgework.plans.skew import skew_aware_join

# In order of precedence, for entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_LEVEL_BITS = 6
# Upper bound on all timestamps, in microseconds.
_MAX_MICROS = (1 << 60) - 1
# Host and path depths are capped at this value to bound the number of distinct shapes in a list.
_MAX_SHAPE_DEPTH = 15
_RULE_KEY = ("list_name", "host", "path")
_VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from")


def _parts(url: Column) -> dict[str, Column]:
    """Parse a URL into host ``labels`` and path ``segments``. An IP address is a single label."""
    host = lower(regexp_extract(url, _URL, 1))
    path = rtrim(regexp_extract(url, _URL, 2))
    labels = when(host.rlike(r"^\[|^[0-9.]*[0-9]$"), array(host)).otherwise(
        split(host, r"\.")
    )
    segments = split(
        coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path), "/"
    )
    return {"labels": array_remove(labels, ""), "segments": array_remove(segments, "")}


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to validity intervals ``(list_name, host, path, action, valid_from, valid_to)``.

    ``valid_to`` is exclusive, or null for an open-ended interval. Entries are deduplicated, and those missing a
    host, a known action or a timestamp are dropped. A null ``list_name`` is treated as its own list. Timestamp
    ties are resolved in the order block, allow, remove. Windows are partitioned by day so that a frequently
    updated pattern is not sorted in a single task.
    """
    action = lower(trim("action"))
    effective_at = col("effective_at").cast("timestamp")
    parts = _parts(col("pattern"))
    changes = (
        entries.select(
            "list_name",
            array_join(parts["labels"], ".").alias("host"),
            array_join(parts["segments"], "/").alias("path"),
            effective_at.alias("valid_from"),
            array_position(lit(list(ACTIONS)), action).cast("int").alias("action"),
        )
        .filter("host != '' AND action > 0 AND valid_from IS NOT NULL")
        .groupBy(*_RULE_KEY, "valid_from")
        .agg(element_at(lit(list(ACTIONS)), F.min("action")).alias("action"))
        .withColumn("day", floor(unix_seconds("valid_from") / 86_400))
    )
    # Close each day's last interval with a sentinel row, timestamped at the pattern's first entry on a later day.
    next_start = lead("valid_from").over(Window.partitionBy(*_RULE_KEY).orderBy("day"))
    sentinels = changes.groupBy(*_RULE_KEY, "day").agg(
        F.min("valid_from").alias("valid_from")
    )
    sentinels = sentinels.withColumns(
        {"valid_from": next_start, "action": lit("remove")}
    ).dropna(subset="valid_from")
    valid_to = lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "day").orderBy("valid_from")
    )
    intervals = (
        changes.unionByName(sentinels)
        .withColumn("valid_to", valid_to)
        .filter("action != 'remove'")
    )
    return intervals.select(*_RULE_KEY, "action", "valid_from", "valid_to")


def _time_bin(micros: Column) -> Column:
    return call_function("shiftright", micros, col("level") * _LEVEL_BITS)


def _encode_shape(host_depth: Column, path_depth: Column) -> Column:
    """Encode an interval's bin level, host depth and path depth as a single integer."""
    depths = [least(depth, lit(_MAX_SHAPE_DEPTH)) for depth in (host_depth, path_depth)]
    return (col("level") * (_MAX_SHAPE_DEPTH + 1) + depths[0]) * (
        _MAX_SHAPE_DEPTH + 1
    ) + depths[1]


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    first = unix_micros("valid_from")
    last = coalesce(unix_micros("valid_to") - 1, lit(_MAX_MICROS))
    level = ceil(
        log2(least(last - first + 1, lit(_MAX_MICROS >> 1))) / _LEVEL_BITS
    ).cast("int")
    return intervals.withColumn("level", level).withColumn(
        "bin", explode(sequence(_time_bin(first), _time_bin(last)))
    )


def _build_lookup_keys(fetches: DataFrame, binned_rules: DataFrame) -> DataFrame:
    """Explode each ``fetch`` into all join keys (host, path, level, bin) that could match a rule."""
    host_depth = size(_parts(col("host"))["labels"])
    path_depth = size(array_remove(split("path", "/"), ""))
    aggs = (
        F.max(host_depth),
        F.max(path_depth),
        collect_set("level"),
        collect_set(_encode_shape(host_depth, path_depth)),
    )
    max_host_depth, max_path_depth, levels, shapes = binned_rules.agg(*aggs).first()

    def explode_depths(column: str, min_depth: int, max_depth: int | None) -> Column:
        return explode(
            sequence(lit(min_depth), least(size(column), lit(max_depth or min_depth)))
        )

    return (
        fetches.withColumns(_parts(col("fetch.url")))
        .filter("size(labels) > 0 AND fetch.at IS NOT NULL")
        .withColumn("host_depth", explode_depths("labels", 1, max_host_depth))
        .withColumn("path_depth", explode_depths("segments", 0, max_path_depth))
        .withColumn("level", explode(lit(levels).cast("array<int>")))
        .filter(_encode_shape(col("host_depth"), col("path_depth")).isin(shapes))
        .select(
            "fetch",
            "host_depth",
            "path_depth",
            expr("array_join(slice(labels, -host_depth, host_depth), '.') AS host"),
            expr("array_join(slice(segments, 1, path_depth), '/') AS path"),
            "level",
            _time_bin(unix_micros("fetch.at")).alias("bin"),
        )
    )


def _attach_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture as a ``row`` struct with its ``verdict``, which is null if no rule matches."""
    fetch = struct("url", col("fetched_at").cast("timestamp").alias("at")).alias(
        "fetch"
    )
    rules = materialize_sized(_bin_intervals(validity_intervals(entries)))
    lookup_keys = _build_lookup_keys(
        materialize(captures.select(fetch).distinct()), rules.rows
    )
    candidates = skew_aware_join(
        lookup_keys,
        rules.rows,
        ["host", "path", "level", "bin"],
        size=rules.size,
        spread=["fetch"],
    )
    pattern = concat_ws("/", "host", nullif("path", lit("")))
    verdicts = materialize_sized(
        candidates.filter(
            "valid_from <= fetch.at AND (valid_to IS NULL OR fetch.at < valid_to)"
        )
        .withColumns({"blocked": col("action") == "block", "pattern": pattern})
        .groupBy("fetch")
        .agg(
            F.max(struct("host_depth", "path_depth", *_VERDICT_COLUMNS)).alias(
                "verdict"
            )
        )
    )
    # This join comes last, so Spark can split partitions that are skewed by duplicate captures.
    return captures.select(struct("*").alias("row"), fetch).join(
        with_join_hint(*verdicts), "fetch", "left"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` column indicating whether each capture's ``url`` was blocked as of ``fetched_at``.

    Also adds the ``list_name``, ``pattern`` and ``valid_from`` of the applied entry, replacing any existing columns
    with these names. Entries take precedence by longest host, then longest path, then block over allow, then last
    list name in sort order. Captures with no matching entry, a null URL or timestamp, or no host are not blocked.
    """
    input_cols = (
        col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in _VERDICT_COLUMNS
    )
    blocked = coalesce("verdict.blocked", lit(False)).alias("blocked")
    return _attach_verdicts(captures, entries).select(
        *input_cols, blocked, *(f"verdict.{name}" for name in _VERDICT_COLUMNS[1:])
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out captures that ``flag_blocked_captures`` flags as blocked, leaving the other rows unchanged."""
    return (
        _attach_verdicts(captures, entries)
        .filter("verdict.blocked IS NOT TRUE")
        .select("row.*")
    )
