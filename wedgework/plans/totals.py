"""Combine counts from several DataFrames with one union and one aggregation instead of outer joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from wedgework.functions.arithmetic import Operand, as_column, total


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_columns(key_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns by ``key_cols``, with 0 for empty sums. Empty ``key_cols`` gives a single row."""
    df = union_all(*dfs)
    return df.groupBy(*key_cols).agg(
        *(total(name).alias(name) for name in df.columns if name not in key_cols)
    )


def add_sums(base_df: DataFrame, key_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Add per-key sums of the non-key columns of ``dfs`` to ``base_df``, which must have one row for every key."""
    values_df = union_all(*dfs)
    base_aggs = (
        F.max(name).alias(name) for name in base_df.columns if name not in key_cols
    )
    sum_aggs = (
        total(name).alias(name) for name in values_df.columns if name not in key_cols
    )
    return union_all(base_df, values_df).groupBy(*key_cols).agg(*base_aggs, *sum_aggs)


def explode_variants(*variants: Mapping[str, Operand]) -> Column:
    """Explode into one row per variant. Each variant maps output names to columns, column names or numbers."""
    structs = (
        struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))
