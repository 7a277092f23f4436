"""Pack training examples into sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder 2011). Each step
adds the piece whose demand vector has the largest dot product with the sequence's remaining capacity. A sequence
low on loss-token capacity therefore favours prompt-heavy pieces, and one low on segments favours long pieces.

Examples are hash-partitioned into pools of a few thousand, and each pool is packed independently. This requires
one shuffle, mixes the sources, and is deterministic across runs and clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    length,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
)

from wedgework.functions.arithmetic import deterministic_randint, total
from wedgework.llm.arrays import (
    ID_BYTES,
    ID_TYPE,
    byte_lengths,
    from_binary,
    segment_sums,
    to_binary,
)
from wedgework.llm.batches import (
    RowMeasure,
    arrow_schema,
    chunks,
    apply_text_udf,
    group_consecutive_rows,
    sanitized_text,
)
from wedgework.llm.tokenizer import shared_encoder

# Target token count per pool. Each example adds a fixed overhead, which also bounds the examples per pool.
POOL_TOKENS = 4_000_000
EXAMPLE_TOKENS = 512
BYTES_PER_TOKEN = 2
_POOL_SEED = 41
_PIECE_SCHEMA = "start long, length long, loss_tokens long, example_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def cut(
    loss_mask: np.ndarray, offsets: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Convert example offsets to piece offsets, splitting only the examples that exceed a limit."""
    oversized = (np.diff(offsets) > limits.tokens) | (
        segment_sums(loss_mask, offsets) > limits.loss_tokens
    )
    split_points = []
    for start, stop in zip(
        offsets[:-1][oversized], offsets[1:][oversized], strict=True
    ):
        while start < stop:
            cumulative_loss_tokens = loss_mask[
                start : min(stop, start + limits.tokens)
            ].cumsum()
            start += cumulative_loss_tokens.searchsorted(limits.loss_tokens, "right")
            split_points.append(start)
    return np.union1d(offsets, np.array(split_points, np.int64))


def place(
    token_counts: np.ndarray, loss_token_counts: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a zero-based sequence id and an offset in that sequence. Ties go to the earlier piece."""
    capacity = np.array(astuple(limits))
    demands = np.stack([token_counts, np.ones_like(token_counts), loss_token_counts])
    # Weight each dimension by its total normalised demand.
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.sum(axis=1) / capacity)[:, None]
    )
    sequence_ids = np.full(len(token_counts), -1)
    offsets = np.zeros(len(token_counts), np.int64)
    sequence_id = 0
    while len(candidates := np.flatnonzero(sequence_ids < 0)):
        remaining = capacity.copy()
        while len(candidates):
            best = candidates[
                (remaining[:, None] * weighted_demands.take(candidates, axis=1))
                .sum(axis=0)
                .argmax()
            ]
            sequence_ids[best], offsets[best] = (
                sequence_id,
                limits.tokens - remaining[0],
            )
            remaining -= demands[:, best]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        sequence_id += 1
    return sequence_ids, offsets


def pack_examples(
    examples: DataFrame,
    key_cols: Sequence[str],
    num_pools: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Split and pack examples that have binary ``ids`` and a ``loss_mask`` of one byte (0 or 1) per token.

    Returns one row per piece: the example's ``key_cols`` and ``example_tokens``; the piece's ``start`` within the
    example, ``length``, ``loss_tokens``, ``ids`` and ``loss_mask``; and its ``sequence_id`` and ``offset``.
    Pieces are contiguous within a sequence. Sequence ids are unique but not consecutive. Every token belongs to
    exactly one piece, so null or empty ``ids`` produce no rows, and identical examples are not deduplicated.
    A null mask means that all tokens contribute to the loss.
    """

    def unpack_tokens(batch: pa.RecordBatch) -> _TokenBatch:
        (ids, offsets), mask = from_binary(batch["ids"], ID_TYPE), from_binary(
            batch["loss_mask"], np.uint8
        )
        if not np.array_equal(offsets, mask[1]) or mask[0].max() > 1:
            raise ValueError("A loss mask must hold one byte, 0 or 1, for each id")
        return _TokenBatch(ids, offsets, mask[0])

    loss_mask = coalesce("loss_mask", _build_loss_mask(col("ids"), lit(True))).alias(
        "loss_mask"
    )
    non_empty_examples = examples.select(*key_cols, "ids", loss_mask).filter(
        length("ids") > 0
    )
    return _pack_rows(
        non_empty_examples,
        key_cols,
        num_pools,
        limits,
        lambda batch: byte_lengths(batch["loss_mask"]),
        unpack_tokens,
    )


class _TokenBatch(NamedTuple):
    """Concatenated ``ids`` and ``loss_mask`` for a batch of examples, delimited by ``offsets``."""

    ids: np.ndarray
    offsets: np.ndarray
    loss_mask: np.ndarray


def _pack_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    num_pools: int,
    limits: SequenceLimits,
    estimate_token_counts: RowMeasure,
    get_tokens: Callable[[pa.RecordBatch], _TokenBatch],
) -> DataFrame:
    schema = f"{df.select(*key_cols).schema.toNullable().toDDL()}, {_PIECE_SCHEMA}, ids binary, loss_mask binary"
    batch_schema = arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in group_consecutive_rows(
            batches, lambda batch: batch["_pool"].to_numpy()
        ):
            first_sequence_id = pool_id << 32
            for chunk in chunks(
                pool_batches,
                lambda batch: estimate_token_counts(batch) + EXAMPLE_TOKENS,
                2 * POOL_TOKENS,
            ):
                pieces = _build_pieces(
                    chunk.select(key_cols), get_tokens(chunk), limits, first_sequence_id
                )
                first_sequence_id = pieces["sequence_id"].max() + 1
                yield pa.RecordBatch.from_pydict(pieces, batch_schema)

    pooled = df.withColumn(
        "_pool", deterministic_randint(num_pools, _POOL_SEED, *df.columns)
    )
    return (
        pooled.repartition("_pool")
        .sortWithinPartitions("_pool", *df.columns)
        .mapInArrow(pack_partition, schema)
    )


def _build_pieces(
    keys: pa.RecordBatch,
    tokens: _TokenBatch,
    limits: SequenceLimits,
    first_sequence_id: int,
) -> dict:
    ids, offsets, loss_mask = tokens
    piece_bounds = cut(loss_mask, offsets, limits)
    example_indices = offsets.searchsorted(piece_bounds[:-1], "right") - 1
    lengths = np.diff(piece_bounds)
    loss_token_counts = segment_sums(loss_mask, piece_bounds)
    sequence_ids, sequence_offsets = place(lengths, loss_token_counts, limits)
    return {name: keys[name].take(example_indices) for name in keys.column_names} | {
        "start": piece_bounds[:-1] - offsets[example_indices],
        "length": lengths,
        "loss_tokens": loss_token_counts,
        "example_tokens": np.diff(offsets)[example_indices],
        "sequence_id": first_sequence_id + sequence_ids,
        "offset": sequence_offsets,
        "ids": to_binary(ids, piece_bounds),
        "loss_mask": to_binary(loss_mask, piece_bounds),
    }


def _build_loss_mask(ids: Column, include_in_loss: Column) -> Column:
    mask_byte = when(include_in_loss, lit(b"\x01")).otherwise(lit(b"\x00"))
    return rpad(lit(b""), (length(ids) / ID_BYTES).cast("int"), mask_byte)


def _concat_binary(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def _estimate_pool_count(df: DataFrame) -> int:
    estimated_bytes = (
        coalesce(octet_length("text"), lit(0)) + EXAMPLE_TOKENS * BYTES_PER_TOKEN
    )
    return (
        df.agg(total(estimated_bytes)).first()[0] // (POOL_TOKENS * BYTES_PER_TOKEN) + 1
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize documents and pack them as in ``pack_examples``, keyed by ``doc_id``.

    Each example is a text's token ids followed by ``end_id``, and all of them contribute to the loss. A null or
    empty text encodes to just ``end_id``. Rows with a null or duplicate ``doc_id`` are packed like any other.
    Text is smaller than its token ids, so tokenization runs after the shuffle.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)

    def estimate_token_counts(batch: pa.RecordBatch) -> np.ndarray:
        return byte_lengths(batch["text"]) // BYTES_PER_TOKEN

    def tokenize_batch(batch: pa.RecordBatch) -> _TokenBatch:
        ids, offsets = from_binary(encoder().encode(batch["text"], end_id), ID_TYPE)
        return _TokenBatch(ids, offsets, np.ones(len(ids), np.uint8))

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return _pack_rows(
        texts,
        ["doc_id"],
        _estimate_pool_count(docs),
        limits,
        estimate_token_counts,
        tokenize_batch,
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_example: int = 64,
) -> DataFrame:
    """Pack instruction rows ``(conv_id, turn, role, text)`` with ``pack_examples``, keyed by ``(conv_id, first_turn)``.

    An example is a conversation's turns in order, each followed by ``end_id``; only turns from ``loss_roles``
    contribute to the loss. Conversations longer than ``turns_per_example`` are split into several examples to
    bound the aggregation size. Duplicate rows are dropped, and ties on turn number are broken by token ids.
    Null text is treated as empty, a null role is excluded from the loss, and a turn with a null ``conv_id`` or
    ``turn`` becomes its own example.
    """
    has_null_key = col("conv_id").isNull() | col("turn").isNull()
    encoder = shared_encoder(turns.sparkSession, tokenizer)
    ids = apply_text_udf(
        lambda texts: {"ids": encoder().encode(texts, end_id)}, "ids binary"
    )["ids"]
    encoded = turns.select("conv_id", "turn", "role", ids.alias("ids"))
    turn_struct = struct(
        "turn",
        "ids",
        _build_loss_mask(col("ids"), col("role").isin(*loss_roles)).alias("loss_mask"),
        "role",
    )
    examples = (
        encoded.groupBy(
            "conv_id",
            floor(col("turn") / turns_per_example),
            when(has_null_key, turn_struct),
        )
        .agg(array_distinct(sort_array(collect_set(turn_struct))).alias("turns"))
        .select(
            "conv_id",
            col("turns")[0]["turn"].alias("first_turn"),
            *(
                _concat_binary(col("turns")[name]).alias(name)
                for name in ("ids", "loss_mask")
            ),
        )
    )
    return pack_examples(
        examples, ["conv_id", "first_turn"], _estimate_pool_count(turns), limits
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build one training row per ``sequence_id``, with padded ``ids`` and ``loss_mask``, and ``segment_lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    ).alias("pieces")
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            rpad(
                _concat_binary(col("pieces.ids")), limits.tokens * ID_BYTES, padding
            ).alias("ids"),
            rpad(
                _concat_binary(col("pieces.loss_mask")), limits.tokens, lit(b"\x00")
            ).alias("loss_mask"),
            col("pieces.length").alias("segment_lengths"),
        )
    )
