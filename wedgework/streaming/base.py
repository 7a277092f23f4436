"""Streaming file sources and a base class for exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wedgework.plans.checkpoints import Checkpoint, temporary_checkpoints
from wedgework.sources.dataset import SCHEMAS
from wedgework.sources.files import attempt_folder, finished_attempts


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``line_text`` rows from plain or compressed text files as they arrive in a directory."""
    return _file_stream_reader(spark, files_per_batch).text(folder).toDF("line_text")


def watch_events(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream follow events from Parquet files as they arrive in a directory."""
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["follow_events"])
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under ``path``.

    Spark replays an interrupted micro-batch with the same rows and batch ID. A job reads its tables
    as they were before that batch and writes one version of each, so a replay is idempotent: it
    completes any missing writes without creating duplicates.

    The ``settings`` that affect the state are stored with it. Restarting with different ones raises ``ValueError``.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, **settings: int):
        self.spark, self.path = spark, path
        signature = ",".join(
            [
                type(self).__name__,
                *(f"{name}={value}" for name, value in settings.items()),
            ]
        )
        stored_signatures = list(finished_attempts(spark, f"{path}/settings"))
        if not stored_signatures:
            with attempt_folder(spark, f"{path}/settings", signature):
                stored_signatures = [signature]
        if stored_signatures != [signature]:
            raise ValueError(
                f"The state in {path} belongs to {' and '.join(stored_signatures)}, not to {signature}"
            )

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of prepared rows to the tables. Versions start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or with ``availableNow`` if it is unset."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_checkpoints(self.spark):
                # Materialize the batch so the source is read once and any state is committed, even on a replay.
                materialized_batch = Checkpoint(batch).read_in(self.spark)
                self.apply(materialized_batch, batch_id + 1)

        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def catch_up(self, source: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(source).awaitTermination()
