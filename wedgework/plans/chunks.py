"""Run multiple iterations locally within each task to avoid a shuffle per iteration."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wedgework import settings

# Takes one array per input column and returns one per output column, all of non-null 64-bit integers.
ArrayFunction = Callable[..., Sequence[np.ndarray]]


def map_chunks(
    df: DataFrame,
    input_cols: Sequence[str],
    func: ArrayFunction,
    output_cols: Sequence[str],
    **func_kwargs: int,
) -> DataFrame:
    """Apply ``func`` to the ``input_cols`` of each partition in chunks of bounded size.

    No shuffle is needed. Each partition is sorted by all columns, so chunks are deterministic across task retries.
    """
    arrow_func = _wrap_for_arrow(func, output_cols, func_kwargs)
    max_rows = settings.chunk_rows(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch_slice in (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        ):
            if row_count + len(batch_slice) > max_rows:
                yield from arrow_func(pa.Table.from_batches(chunk)).to_batches()
                chunk, row_count = [], 0
            chunk.append(batch_slice)
            row_count += len(batch_slice)
        if chunk:
            yield from arrow_func(pa.Table.from_batches(chunk)).to_batches()

    return (
        df.sortWithinPartitions(df.columns)
        .select(*input_cols)
        .mapInArrow(process_partition, _schema(output_cols))
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: ArrayFunction,
    output_cols: Sequence[str],
    **func_kwargs: int,
) -> DataFrame:
    """Group by ``key_cols`` and apply ``func`` to each group. The caller must ensure each group fits in one chunk."""
    return df.groupBy(*key_cols).applyInArrow(
        _wrap_for_arrow(func, output_cols, func_kwargs), _schema(output_cols)
    )


def _schema(column_names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` long" for name in column_names)


def _wrap_for_arrow(
    func: ArrayFunction, output_cols: Sequence[str], func_kwargs: dict
) -> Callable[[pa.Table], pa.Table]:
    # Pickle the function by value, so executors need NumPy and PyArrow but not this package.
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))
    return lambda table: pa.table(
        list(func(*(column.to_numpy() for column in table), **func_kwargs)),
        list(output_cols),
    )
