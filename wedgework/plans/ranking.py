"""Skew-aware window rankings that avoid sorting all of a hot key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from wedgework.functions.arithmetic import integer_divide
from wedgework.plans.checkpoints import materialize
from wedgework.plans.sizes import with_join_hint, materialize_sized, table_bytes
from wedgework.plans.skew import KeyProfile, skew_aware_join, shard_id

SHARDS_PER_MERGE = 32
# Large row number ranges are exploded in pages of this size.
NUMBERS_PER_PAGE = 1 << 16
# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: Column,
    *,
    profile: KeyProfile,
    spread: Sequence[str],
) -> DataFrame:
    """Return the top ``limit`` rows per key. ``limit`` may vary by key, and ``order_by`` must be a total order.

    Hot keys are ranked per shard, and the partial results are merged into progressively fewer shards.
    """

    def filter_top_n(candidates: DataFrame, *shard_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*key_cols, *shard_cols).orderBy(*order_by)
        )
        return (
            candidates.withColumn("_place", rank)
            .filter(col("_place") <= limit)
            .drop("_place")
        )

    shards_per_group = 1
    while shards_per_group < profile.most_shards:
        df = filter_top_n(
            df,
            integer_divide(
                shard_id(profile.shards(key_cols), spread), shards_per_group
            ),
        )
        shards_per_group *= SHARDS_PER_MERGE
    return filter_top_n(df)


def random_row_number_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    member_col: str,
    output_col: str,
    *,
    profile: KeyProfile,
    seed: int,
) -> DataFrame:
    """Assign zero-based row numbers to each key's distinct members, in a random order determined by ``seed``.

    Hot keys are sharded into ranges of that order. Each shard is numbered independently, then offset by the
    row counts of the preceding shards, so the result does not depend on the sharding.
    """
    sort_hash = xxhash64(lit(seed), *key_cols, member_col)

    def add_row_number(members: DataFrame, *shard_cols: str) -> DataFrame:
        return members.withColumn(
            output_col,
            row_number().over(
                Window.partitionBy(*key_cols, *shard_cols).orderBy(
                    sort_hash, member_col
                )
            ),
        )

    num_shards = profile.shards(key_cols)
    if num_shards is None:
        return add_row_number(df).withColumn(
            output_col, col(output_col).cast("long") - 1
        )
    sharded_df = df.withColumn(
        "_shard", shiftright((shiftright(sort_hash, 32) + (1 << 31)) * num_shards, 32)
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sharded_df.filter(num_shards > 1)
        .groupBy(*key_cols, "_shard")
        .count()
        .select(
            *key_cols, "_shard", F.sum("count").over(preceding_window).alias("_offset")
        )
    )
    num_hot_shards = sum(count * len(hashes) for count, hashes in profile.hot.items())
    return (
        add_row_number(sharded_df, "_shard")
        .join(
            with_join_hint(offsets, table_bytes(offsets, num_hot_shards)),
            [*key_cols, "_shard"],
            "left",
        )
        .withColumn(output_col, coalesce("_offset", lit(0)) + col(output_col) - 1)
        .drop("_shard", "_offset")
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number and return the result with its row count. The data is read twice.

    ``order_by`` must be a total order. Each range partition is numbered independently, then offset by the
    row counts of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS)
    # Only one row per partition is collected to the driver.
    partition_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_counts.get(index, 0)
                for index in range(max(partition_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = get(
        expr(f"array({', '.join(map(str, offsets))})"), partition_id.cast("int")
    )
    return (
        materialized_df.withColumn(
            output_col, offset + col(output_col) % (1 << _ROW_BITS)
        ),
        offsets[-1],
    )


def join_top_n(
    requests: DataFrame,
    df: DataFrame,
    join_key: str,
    order_by: Sequence[Column | str],
    *,
    spread: Sequence[str],
) -> DataFrame:
    """Join each materialized request to the top ``wanted`` rows for its key. ``order_by`` must be a total order.

    Join cost scales with the output: requests match only the rows they need, and no task sorts all rows of a key.
    """
    numbered_df, row_count = add_global_row_number(df, [join_key, *order_by], "_number")
    bound_exprs = F.min("_number").alias("_from"), F.max("_number").alias("_to")
    bounds = materialize_sized(numbered_df.groupBy(join_key).agg(*bound_exprs))
    requested_row_numbers = (
        skew_aware_join(
            requests, bounds.rows, [join_key], size=bounds.size, spread=spread
        )
        .withColumn("_to", expr("least(_to, _from + wanted - 1)"))
        .withColumn("_from", expr(f"explode(sequence(_from, _to, {NUMBERS_PER_PAGE}))"))
        .repartition(*spread, "_from")
        .withColumn(
            "_number",
            expr(
                f"explode(sequence(_from, least(_to, _from + {NUMBERS_PER_PAGE - 1})))"
            ),
        )
    )
    joined_df = skew_aware_join(
        requested_row_numbers,
        numbered_df.drop(join_key),
        ["_number"],
        size=table_bytes(numbered_df, row_count),
        spread=spread,
    )
    return joined_df.drop("wanted", "_number", "_from", "_to")


def rank_top_n(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a one-based rank in ``place``. Empty ``key_cols`` ranks globally.

    Because the limit is constant, Spark applies it per key within each input partition before the shuffle.
    """
    if not key_cols:
        df = df.orderBy(*order_by).limit(limit)
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)
