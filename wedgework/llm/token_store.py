"""Write and read a corpus's token ids as binary files of directly addressable codes (DAC).

A store is a directory. Each ``shards/*.dac`` file is a sequence of *segments*. A segment is a record (see ``dac``)
covering a few million tokens: document ids, one validity byte per document (0 for a null id), document offsets,
and the codes. ``index`` is a Parquet table with one row per segment: ``start`` (its global token offset),
``tokens``, ``documents``, ``shard``, ``byte_offset`` and ``bytes``.

Each task attempt writes its own shard. The index is written last and references only shards from successful
attempts, so a lost executor leaves at most an orphaned file. Tasks access shards through PyArrow, on a shared
mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, xxhash64

from wedgework import settings
from wedgework.functions.arithmetic import integer_divide, total
from wedgework.llm.arrays import ID_TYPE, from_binary, to_binary
from wedgework.llm.batches import (
    arrow_schema,
    chunks,
    group_consecutive_rows,
    text_weights,
    sanitized_text,
)
from wedgework.llm.dac import DacSequence, pack_record, unpack_record
from wedgework.llm.tokenizer import shared_encoder
from wedgework.plans.checkpoints import materialize
from wedgework.sources.files import qualify_path, read_folders, require_absent

SEGMENT_TEXT_BYTES = 4 << 20
# Bin size, in tokens, for the range join between positions and segments.
_BIN_TOKENS = 1 << 20
_SEGMENT_SCHEMA = (
    "tokens long, documents long, shard string, byte_offset long, bytes long"
)


class Segment(NamedTuple):
    """A block of consecutive documents, with the ``offsets`` of their token ids in ``codes``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: DacSequence

    def to_bytes(self) -> bytes:
        """Serialize the segment as a binary record."""
        doc_ids = np.asarray(self.doc_ids.fill_null(0), "<i8")
        validity = np.asarray(self.doc_ids.is_valid())
        return pack_record(
            [doc_ids, validity, self.offsets.astype("<i8"), *self.codes.arrays()]
        )


def _resolve_shard_dir(store: str) -> tuple[pafs.FileSystem, str]:
    scheme = urlsplit(store).scheme
    if scheme in ("", "file"):
        return (
            pafs.LocalFileSystem(use_mmap=True),
            f"{store.removeprefix('file:')}/shards",
        )
    return pafs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}{store.removeprefix(scheme)}/shards"
    )


def open_segment(store: str, shard: str, byte_offset: int, size: int) -> Segment:
    """Open the segment at a location from the index. Does not require Spark; local shards are memory-mapped."""
    file_system, shard_dir = _resolve_shard_dir(store)
    with file_system.open_input_file(f"{shard_dir}/{shard}") as file:
        file.seek(byte_offset)
        doc_ids, validity, offsets, *codes = unpack_record(file.read_buffer(size))
    return Segment(
        pa.array(doc_ids.view("<i8"), mask=validity == 0),
        offsets.view("<i8"),
        DacSequence.from_arrays(*codes),
    )


def write_token_store(docs: DataFrame, store: str, tokenizer: str, end_id: int) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new directory in ascending ``doc_id`` order.

    A null or empty text encodes to just ``end_id``. Null document ids sort first, and rows with duplicate ids are
    all written, ordered by text hash. Empty input produces a store with no segments. Text is smaller than its
    token ids, so it is shuffled once, before tokenization.
    """
    spark = docs.sparkSession
    require_absent(spark, store)
    store, encoder = qualify_path(spark, store), shared_encoder(spark, tokenizer)
    schema = f"part int, start long, {_SEGMENT_SCHEMA}"
    batch_schema = arrow_schema(schema)

    def encode_segment(batch: pa.RecordBatch) -> Segment:
        ids, offsets = from_binary(encoder().encode(batch["text"], end_id), ID_TYPE)
        return Segment(batch["doc_id"], offsets, DacSequence.encode(ids))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = map(
            encode_segment, chunks(batches, text_weights, SEGMENT_TEXT_BYTES)
        )
        if first_segment := next(segments, None):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(store, chain([first_segment], segments))),
                batch_schema,
            )

    sort_keys = ("doc_id", xxhash64("text"))
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    segment_metadata = materialize(
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, schema)
    )
    # An unpartitioned window is safe here: it holds only one row per task.
    cumulative_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partition_totals = segment_metadata.groupBy("part").agg(
        total("tokens").alias("own")
    )
    partition_offsets = partition_totals.select(
        "part", (F.sum("own").over(cumulative_window) - col("own")).alias("before")
    )
    index = (
        segment_metadata.join(partition_offsets, "part")
        .withColumn("start", col("before") + col("start"))
        .drop("part", "before")
    )
    index.write.parquet(f"{store}/index")


def _write_shard(store: str, segments: Iterator[Segment]) -> Iterator[dict]:
    file_system, shard_dir = _resolve_shard_dir(store)
    file_system.create_dir(shard_dir)
    partition_id = TaskContext.get().partitionId()
    start = 0
    shard = f"{partition_id:06d}-{uuid.uuid4().hex}.dac"
    with file_system.open_output_stream(f"{shard_dir}/{shard}") as file:
        for segment in segments:
            location = {
                "shard": shard,
                "byte_offset": file.tell(),
                "bytes": file.write(segment.to_bytes()),
            }
            counts = {"tokens": len(segment.codes), "documents": len(segment.doc_ids)}
            yield {"part": partition_id, "start": start} | counts | location
            start += len(segment.codes)


def read_index(spark: SparkSession, store: str) -> DataFrame:
    """Read the store's index, which has one row per segment."""
    return read_folders(spark, f"start long, {_SEGMENT_SCHEMA}", f"{store}/index")


def read_token_store(spark: SparkSession, store: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset) and binary ``ids``."""
    store, schema = qualify_path(spark, store), "doc_id long, start long, ids binary"
    batch_schema = arrow_schema(schema)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, offsets, codes = open_segment(
                store, index_row["shard"], index_row["byte_offset"], index_row["bytes"]
            )
            yield pa.record_batch(
                [
                    doc_ids,
                    index_row["start"] + offsets[:-1],
                    to_binary(codes.decode(), offsets),
                ],
                batch_schema,
            )

    return (
        read_index(spark, store)
        .repartition(settings.shuffle_partitions(spark), "start")
        .mapInArrow(read_segments, schema)
    )


def lookup_tokens(positions: DataFrame, store: str) -> DataFrame:
    """Look up the ``doc_id`` and ``token_id`` at each distinct ``position`` without decoding other tokens.

    A position is a global token offset in the store. Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    store, schema = (
        qualify_path(spark, store),
        "position long, doc_id long, token_id long",
    )
    batch_schema = arrow_schema(schema)

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, segment_batches in group_consecutive_rows(
            batches, lambda batch: batch["start"].to_numpy()
        ):
            first_batch = next(segment_batches)
            segment = open_segment(
                store,
                *(
                    first_batch[name][0].as_py()
                    for name in ("shard", "byte_offset", "bytes")
                ),
            )
            for segment_batch in chain([first_batch], segment_batches):
                local_positions = segment_batch["position"].to_numpy() - start
                doc_ids = segment.doc_ids.take(
                    segment.offsets.searchsorted(local_positions, "right") - 1
                )
                yield pa.record_batch(
                    [
                        segment_batch["position"],
                        doc_ids,
                        segment.codes.at(local_positions).astype(np.int64),
                    ],
                    batch_schema,
                )

    def compute_bin(position: Column) -> Column:
        return integer_divide(position, _BIN_TOKENS)

    start = col("start")
    position = col("position").cast("long")
    last_position = start + col("tokens") - 1
    binned_segments = read_index(spark, store).withColumn(
        "bin", explode(sequence(compute_bin(start), compute_bin(last_position)))
    )
    binned_positions = (
        positions.select(position).distinct().withColumn("bin", compute_bin(position))
    )
    matched_positions = binned_positions.join(binned_segments, "bin").filter(
        position.between(start, last_position)
    )
    return (
        matched_positions.repartition("start")
        .sortWithinPartitions("position")
        .mapInArrow(read_tokens, schema)
    )
