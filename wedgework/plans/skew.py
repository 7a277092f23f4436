"""Skew-aware joins for data in which one key holds a large share of all rows.

Graph jobs join many rows to a table with one row per key, such as edges to degrees. Spark's adaptive
skew handling does not apply to such a join when it is adjacent to an aggregation, so this module counts
rows per key and salts each hot key across a number of shards based on its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log2,
    sequence,
    xxhash64,
)

from wedgework import settings
from wedgework.functions.arithmetic import deterministic_randint, total
from wedgework.plans.checkpoints import Checkpoint
from wedgework.plans.sizes import (
    with_join_hint,
    fits_in_broadcast,
    table_bytes,
    partition_count_for_size,
)

# A hot key must exceed a quarter of the average partition size, so there are at most this many per partition.
HOT_KEYS_PER_PARTITION = 4
MIN_ROWS_PER_TASK = 15_000
MIN_ROWS_PER_FILE = 200_000
_MIN_FILES_TO_COMPACT = 16
_SHARD_SEED = 11


def repartition_for_fanout(
    df: DataFrame, key_cols: Sequence[Column | str], count: int
) -> DataFrame:
    """Repartition about ``count`` rows by ``key_cols`` before a step that multiplies the row count.

    Spark would size the partitions by the small input and run the fan-out on too few tasks. Very large inputs
    get more than the configured shuffle partitions, so that each task can sort its partition in memory.
    """
    num_partitions = min(
        partition_count_for_size(df, table_bytes(df, count)),
        1 + count // MIN_ROWS_PER_TASK,
    )
    return df.repartition(num_partitions, *key_cols)


def compact_for_write(df: DataFrame, count: int) -> DataFrame:
    """Repartition at most ``count`` rows before a write, if one file per shuffle partition would give tiny files."""
    num_files = 1 + count // MIN_ROWS_PER_FILE
    should_compact = num_files * _MIN_FILES_TO_COMPACT <= settings.shuffle_partitions(
        df.sparkSession
    )
    return df.repartition(num_files) if should_compact else df


def shard_id(shards: Column, spread: Sequence[str]) -> Column:
    """Return each row's shard id, hashed from the ``spread`` columns so it is deterministic across task retries."""
    return deterministic_randint(shards, _SHARD_SEED, *spread).cast("int")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    size: int,
    shards: Column | None,
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of ``size`` bytes. The join type must not keep unmatched lookup rows.

    ``shards`` gives each key's shard count, or is ``None`` if no key is hot. The ``spread`` columns
    must distinguish rows with the same key. Each lookup row is replicated to every shard of its key.
    """
    if shards is None or fits_in_broadcast(lookup_df, size):
        return _hash_join(df, lookup_df, list(on), size, how)
    salted_df = df.withColumn("_shard", shard_id(shards, spread))
    replicated_df = lookup_df.withColumn(
        "_shard", explode(sequence(lit(0), shards - 1))
    )
    return _hash_join(salted_df, replicated_df, [*on, "_shard"], size, how).drop(
        "_shard"
    )


def _hash_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], size: int, how: str
) -> DataFrame:
    """Hash join with extra partitions for a large lookup table, since a sort-merge join would spill all the rows."""
    num_partitions = partition_count_for_size(lookup_df, size)
    if fits_in_broadcast(
        lookup_df, size
    ) or num_partitions == settings.shuffle_partitions(lookup_df.sparkSession):
        return df.join(with_join_hint(lookup_df, size), on, how)
    return df.repartition(num_partitions, *on).join(
        lookup_df.repartition(num_partitions, *on).hint("shuffle_hash"), on, how
    )


@dataclass(frozen=True)
class KeyProfile:
    """How a table's rows are distributed over its keys.

    ``hot`` maps a shard count to the hashes of the keys that need that many shards. A hash collision
    only causes a key to be salted unnecessarily.
    """

    keys: int
    rows: int
    largest: int
    hot: Mapping[int, Sequence[int]]

    @property
    def most_shards(self) -> int:
        """The shard count of the hottest key."""
        return max(self.hot, default=1)

    def shards(self, key_cols: Sequence[str]) -> Column | None:
        """Return an expression for each key's shard count, or ``None`` if no key is hot."""
        if not self.hot:
            return None
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in key_cols)})"
        cases = (
            f"WHEN {hash_expr} IN ({', '.join(map(str, hashes))}) THEN {n}"
            for n, hashes in self.hot.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def cluster(
        self, df: DataFrame, key_cols: Sequence[str], *, spread: Sequence[str]
    ) -> DataFrame:
        """Repartition by key, salting hot keys, and sort by key within each partition."""
        shards = self.shards(key_cols)
        partition_cols = (
            key_cols if shards is None else [*key_cols, shard_id(shards, spread)]
        )
        return repartition_for_fanout(
            df, partition_cols, self.rows
        ).sortWithinPartitions(*key_cols)

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        *,
        spread: Sequence[str],
        how: str = "inner",
        size: int | None = None,
    ) -> DataFrame:
        """Join ``df``, whose key distribution matches this profile, to a table with at most one row per key."""
        size = table_bytes(lookup_df, self.keys) if size is None else size
        return salted_join(
            df, lookup_df, on, size=size, shards=self.shards(on), spread=spread, how=how
        )

    def lookup_each(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key_cols: Sequence[str],
        join_cols: Sequence[str],
        *,
        how: str = "inner",
        size: int | None = None,
    ) -> DataFrame:
        """Join to ``lookup_df`` once per column in ``join_cols``, matching it to the last of ``key_cols``.

        Non-key lookup columns are prefixed with the join column, so ``x`` becomes ``u_x`` when joining on ``u``.
        """
        value_cols = [name for name in lookup_df.columns if name not in key_cols]
        for column in join_cols:
            renamed_df = lookup_df.withColumnsRenamed(
                {key_cols[-1]: column} | {c: f"{column}_{c}" for c in value_cols}
            )
            df = self.lookup(
                df,
                renamed_df,
                [*key_cols[:-1], column],
                spread=join_cols,
                how=how,
                size=size,
            )
        return df


def count_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    *aggs: Column,
    at_least: int = 1,
    count: int | None = None,
) -> tuple[DataFrame, KeyProfile]:
    """Checkpoint each key's row count as ``count_col``, with any extra aggregates, and detect hot keys.

    Keys with fewer than ``at_least`` rows are excluded from both the result and the profile. If the input row
    ``count`` is known, a small result is compacted into fewer files.
    """
    spark = df.sparkSession
    counts_df = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias(count_col), *aggs)
        .filter(col(count_col) >= at_least)
    )
    checkpoint = Checkpoint(
        counts_df if count is None else compact_for_write(counts_df, count // at_least),
        keys=F.count("*"),
        total=total(count_col),
        largest=coalesce(F.max(count_col), lit(0)),
    )
    key_count, row_count, max_key_rows = (
        checkpoint.metrics[metric] for metric in ("keys", "total", "largest")
    )
    skew_threshold = row_count // (
        HOT_KEYS_PER_PARTITION * settings.shuffle_partitions(spark)
    )
    rows_per_shard = max(settings.hot_key_rows(spark), skew_threshold)
    hot_key_hashes = {}
    if max_key_rows > rows_per_shard:
        shard_count = F.pow(lit(2), ceil(log2(col(count_col) / rows_per_shard))).cast(
            "int"
        )
        hot_keys = checkpoint.rows.filter(col(count_col) > rows_per_shard).select(
            shard_count, xxhash64(*key_cols)
        )
        # Safe to collect: each of these keys exceeds the skew threshold, which bounds their number.
        for shards, key_hash in hot_keys.collect():
            hot_key_hashes.setdefault(shards, []).append(key_hash)
    return checkpoint.rows, KeyProfile(
        key_count, row_count, max_key_rows, hot_key_hashes
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    size: int,
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run ``salted_join`` without an existing profile. Keys are counted unless the lookup table is broadcast."""
    shards = (
        None
        if fits_in_broadcast(lookup_df, size)
        else count_keys(df, on, "rows")[1].shards(on)
    )
    return salted_join(
        df, lookup_df, on, size=size, shards=shards, spread=spread, how=how
    )


def with_key_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    *aggs: Column,
    spread: Sequence[str],
) -> DataFrame:
    """Add per-key row counts and aggregates to each row, as a skew-safe alternative to a window function."""
    totals_df, profile = count_keys(df, key_cols, count_col, *aggs)
    return profile.lookup(df, totals_df, key_cols, spread=spread)
