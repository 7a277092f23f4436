"""Truncate lineage by writing Parquet tables to the shared directory set in ``spark.checkpoint.dir``.

A Parquet checkpoint survives executor loss, supports column pruning, and gives the optimizer a
measured size instead of an estimate that drifts with every join.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wedgework.settings import CHECKPOINT_DIR
from wedgework.sources.files import PrivateFolder, read_folders

WRITE_OPTIONS = {
    # Vertex id cardinality is too high for dictionary encoding.
    "parquet.enable.dictionary": "false",
    # Small row groups allow finer input splits in downstream scans.
    "parquet.block.size": str(32 << 20),
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

log = logging.getLogger(__name__)
_block_folder: ContextVar[PrivateFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wedgework-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Log and return a unique path in the checkpoint directory, for output that outlives the application."""
    path = PrivateFolder(spark, get_checkpoint_dir(spark), label).path
    log.info("Storing %s in %s", label, path)
    return path


@cache
def _application_folder(spark: SparkSession, parent: str) -> PrivateFolder:
    folder = PrivateFolder(spark, parent, "checkpoints")
    folder.remove_at_exit()
    return folder


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete checkpoints created in the ``with`` block when it exits, rather than at application exit.

    Use this around work that writes its results elsewhere, such as a streaming micro-batch.
    """
    folder = PrivateFolder(spark, get_checkpoint_dir(spark), "checkpoints")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def table_folder(spark: SparkSession) -> PrivateFolder:
    """Return a directory for one intermediate table.

    It is deleted when the enclosing ``temporary_checkpoints`` block exits, or otherwise at application exit.
    """
    parent = _block_folder.get() or _application_folder(
        spark, get_checkpoint_dir(spark)
    )
    return PrivateFolder(spark, parent.path, "table")


class Checkpoint:
    """A DataFrame written to the checkpoint directory, with ``metrics`` aggregated in the same pass."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        spark = rows.sparkSession
        self._folder = table_folder(spark)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        rows.write.options(**WRITE_OPTIONS).parquet(self._folder.path)
        self.metrics = observation.get if metrics else {}
        self._schema = rows.schema
        self.rows = self.read_in(spark)

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the checkpoint as a DataFrame in the given session."""
        return read_folders(spark, self._schema, self._folder.path)

    def discard(self) -> None:
        """Delete the checkpoint files. Call this only when no plan will read them again."""
        self._folder.remove()


class CheckpointSeries:
    """Rolling checkpoints for an iterative computation, retaining only the latest on disk."""

    def __init__(self) -> None:
        self._newest: Checkpoint | None = None

    def advance(self, rows: DataFrame, /, **metrics: Column) -> Checkpoint:
        """Checkpoint the next state, then delete the previous checkpoint."""
        previous, self._newest = self._newest, Checkpoint(rows, **metrics)
        if previous:
            previous.discard()
        return self._newest


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse without recomputation."""
    return Checkpoint(rows).rows


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the materialized DataFrame with its row count."""
    checkpoint = Checkpoint(rows, count=count("*"))
    return checkpoint.rows, checkpoint.metrics["count"]


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    times: int,
    cut_every: int = 4,
) -> DataFrame:
    """Apply ``step`` a fixed number of times, retaining only the latest checkpoint.

    ``step`` should reference its input once, so that the query plan grows linearly between checkpoints.
    """
    checkpoints = CheckpointSeries()
    for iteration in range(1, times + 1):
        state = step(state)
        if iteration % cut_every == 0 or iteration == times:
            state = checkpoints.advance(state).rows
    return state
