"""In-memory table size estimation and size-based join strategy selection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wedgework import settings
from wedgework.functions.arithmetic import total
from wedgework.plans.checkpoints import Checkpoint

# A shuffle hash join cannot spill, so it is hinted only up to this many bytes per task.
HASH_TABLE_BYTES = 64 << 20
WORD_BYTES = 8


class SizedTable(NamedTuple):
    """Materialized ``rows`` and their measured ``size`` in bytes."""

    rows: DataFrame
    size: int


def table_bytes(df: DataFrame, row_count: int) -> int:
    """Estimate the size in bytes of ``row_count`` rows of a DataFrame with fixed-width columns."""
    return row_count * WORD_BYTES * (len(df.columns) + 1)


def materialize_sized(df: DataFrame) -> SizedTable:
    """Materialize a DataFrame and measure its size in the same pass, including string and array contents."""
    row_bytes = sum(
        (_value_bytes(col(field.name), field.dataType) for field in df.schema),
        WORD_BYTES,
    )
    checkpoint = Checkpoint(df, size=total(row_bytes))
    return SizedTable(checkpoint.rows, checkpoint.metrics["size"])


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            2 * WORD_BYTES,
        )
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        element_bytes = _value_bytes(get(value, 0), data_type.elementType)
        if isinstance(element_bytes, int):
            payload_bytes = array_size(value).cast("long") * element_bytes
        else:
            payload_bytes = aggregate(
                value,
                expr("0L"),
                lambda acc, x: acc + _value_bytes(x, data_type.elementType),
            )
    else:
        return WORD_BYTES
    return coalesce(payload_bytes, lit(0)) + 3 * WORD_BYTES


def fits_in_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= settings.broadcast_bytes(df.sparkSession)


def partition_count_for_size(df: DataFrame, size_bytes: int) -> int:
    """Return the shuffle partition count, increased if needed so each task's share of ``size_bytes`` fits in memory."""
    return max(
        settings.shuffle_partitions(df.sparkSession), -(-size_bytes // HASH_TABLE_BYTES)
    )


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast, shuffle hash or sort-merge join hint based on ``size_bytes``.

    Without a hint, Spark may broadcast the other side, since its size estimates ignore rows added by ``explode``.
    """
    if fits_in_broadcast(df, size_bytes):
        return broadcast(df)
    fits_in_task_memory = size_bytes <= HASH_TABLE_BYTES * settings.shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash" if fits_in_task_memory else "merge")
