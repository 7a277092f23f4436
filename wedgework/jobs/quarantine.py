"""Load unvalidated uploads, quarantining malformed lines instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wedgework.plans.checkpoints import materialize, temporary_checkpoints
from wedgework.plans.totals import union_all
from wedgework.sources.tables import AppendTable
from wedgework.sources.text import LOADED, classify_edge_lines, is_loaded, is_malformed

LINE_KEY_COLUMNS = ["upload_id", "line_no"]


class UploadStore:
    """Store parsed lines in the ``edges`` table, and malformed lines in ``quarantine`` with their status and raw text."""

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "upload_id long, line_no long"
        self.edges = AppendTable(
            spark,
            f"{path}/edges",
            f"{key_schema}, src long, dst long",
            [LINE_KEY_COLUMNS],
        )
        quarantine_schema = f"{key_schema}, status string, bad_text string"
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", quarantine_schema, [LINE_KEY_COLUMNS]
        )

    def load(self, lines: DataFrame) -> None:
        """Load ``(upload_id, line_no, line_text)`` rows idempotently, skipping lines that are already stored."""
        with temporary_checkpoints(lines.sparkSession):
            bad_text = when(is_malformed(), col("line_text"))
            classified = materialize(
                classify_edge_lines(lines)
                .withColumn("bad_text", bad_text)
                .drop("line_text")
            )
            for table, condition in (
                (self.edges, is_loaded()),
                (self.quarantine, is_malformed()),
            ):
                table.append(
                    table.next_version(),
                    table.absent(classified.filter(condition), LINE_KEY_COLUMNS),
                )

    def read(self) -> DataFrame:
        """Return the union of loaded and quarantined lines, each with its ``status``."""
        all_lines = union_all(
            self.edges.read().withColumn("status", lit(LOADED)), self.quarantine.read()
        )
        return all_lines.select(*LINE_KEY_COLUMNS, "status", "src", "dst", "bad_text")
