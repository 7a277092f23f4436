"""Run NumPy and Arrow text processing inside Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wedgework.llm.arrays import byte_lengths, lengths_to_offsets, run_offsets

SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256

# Maps non-null texts to named columns with one value per text.
TextFunction = Callable[[pa.Array], Mapping[str, object]]
Batches = Iterable[pa.RecordBatch]
RowMeasure = Callable[[pa.RecordBatch], np.ndarray]


def sanitized_text() -> Column:
    """Return the ``text`` column as all operators read it: valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def group_consecutive_rows(
    batches: Batches, key_fn: RowMeasure
) -> Iterator[tuple[int, Batches]]:
    """Yield the key and a batch iterator for each run of consecutive rows with the same key."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = key_fn(batch)
            for start, stop in pairwise(run_offsets(keys)):
                yield int(keys[start]), batch.slice(start, stop - start)

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def chunks(
    batches: Batches, size_fn: RowMeasure, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch's total size, excluding its last row, is below ``limit``.

    Output boundaries depend only on row order, not on the input batch boundaries.
    """
    total_size = 0

    def assign_chunk_ids(batch: pa.RecordBatch) -> np.ndarray:
        nonlocal total_size
        offsets = total_size + lengths_to_offsets(size_fn(batch))
        total_size = offsets[-1]
        return offsets[:-1] // limit

    for _, slices in group_consecutive_rows(batches, assign_chunk_ids):
        yield pa.concat_batches(list(slices))


def text_weights(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate each row's size as the byte length of its ``text`` plus a fixed overhead."""
    return byte_lengths(batch["text"]) + ROW_BYTES


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each roughly ``limit`` bytes."""
    return (
        chunk["text"]
        for chunk in chunks([pa.record_batch({"text": texts})], text_weights, limit)
    )


def apply_text_udf(
    func: TextFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning a struct with the given ``schema``.

    Only the text is transferred out of the JVM. The UDF is marked nondeterministic solely so that Spark
    evaluates it once per row instead of re-evaluating it for a filter on its result.
    """
    output_schema = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(func(part), output_schema)
            for part in iter_text_slices(texts, slice_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(apply, schema).asNondeterministic()(sanitized_text())


def report(docs: DataFrame, result_struct: Column) -> DataFrame:
    """Select ``doc_id`` and flatten the fields of ``result_struct`` into columns."""
    return docs.select("doc_id", result_struct.alias("findings")).select(
        "doc_id", "findings.*"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def filter_and_rewrite(docs: DataFrame, result_struct: Column) -> DataFrame:
    """Filter documents on the struct's ``kept`` field and rewrite them from its ``text`` field. Both are optional."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, result_struct)
    fields = df.schema[temp_col].dataType.names
    if "kept" in fields:
        df = df.where(col(temp_col)["kept"])
    if "text" in fields:
        df = df.withColumn("text", col(temp_col)["text"])
        if "n_chars" in docs.columns:
            df = df.withColumn("n_chars", length("text").cast("long"))
    return df.drop(temp_col)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], object], content: bytes
) -> Callable:
    """Return a getter that computes ``factory(content)`` once per Python worker and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_create() -> object:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_create
