"""Count triangles in three persisted stages, resuming after the last completed stage on restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wedgework.functions.arithmetic import total
from wedgework.operators.graph import canonical_edges
from wedgework.operators.wedges import (
    to_result_records,
    count_stored_closed_wedges,
    edge_wedge_records,
    sum_by_key,
)
from wedgework.plans.checkpoints import materialize, temporary_checkpoints
from wedgework.plans.totals import union_all
from wedgework.sources.files import (
    attempt_folder,
    exists,
    fingerprint,
    finished_attempts,
    read_folders,
    require_absent,
)
from wedgework.sources.text import read_edge_list, write_key_values

STAGE_SCHEMAS = {
    "records": "apex long, u long, v long",
    "closures": "u long, v long, closed long",
    "total": "key string, total long",
}
STAGES = tuple(STAGE_SCHEMAS)


class StagedJob:
    """Count triangles in the edge lists at ``source``, keeping self-loops, and write ``result<TAB>sum`` to ``output``.

    Each stage writes Parquet to its own directory under ``work``, so -1 is a regular id rather than a sentinel.
    A stage is complete only once it has a completion marker for the current input fingerprint: any change to the
    input files reruns all stages. Existing output is rejected unless it was published for the same input files.
    """

    def __init__(self, spark: SparkSession, source: str, work: str, output: str):
        self.spark = spark
        self.source = source
        self.work = work
        self.output = output
        self._label = fingerprint(spark, source)

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the pending stages in order through ``stop_after``, and return their names."""
        marker = f"_TOTAL_OF_{self._label}"
        is_published = exists(self.spark, f"{self.output}/{marker}")
        if not is_published:
            require_absent(self.spark, self.output)
        pending = [
            stage
            for stage in STAGES[: STAGES.index(stop_after) + 1]
            if not self._folder(stage)
        ]
        for stage in pending:
            attempt = attempt_folder(self.spark, f"{self.work}/{stage}", self._label)
            with temporary_checkpoints(self.spark), attempt as stage_dir:
                self._compute(stage).write.parquet(stage_dir)
        if self._folder("total") and not is_published:
            write_key_values(self.read("total"), self.output, marker)
        return pending

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        stage_dir = self._folder(stage)
        if not stage_dir:
            raise FileNotFoundError(
                f"Stage {stage} of {self.source} has not finished in {self.work}"
            )
        return read_folders(self.spark, STAGE_SCHEMAS[stage], stage_dir)

    def report(self) -> DataFrame:
        """Return per-stage row and wedge counts for a completed run as ``(stage, stored_rows, wedges)``."""
        wedge_counts = {
            "records": count("apex"),
            "closures": total("closed"),
            "total": total("total"),
        }
        stage_stats = (
            self.read(stage).agg(lit(stage), count("*"), wedge_counts[stage])
            for stage in STAGES
        )
        return union_all(
            *(df.toDF("stage", "stored_rows", "wedges") for df in stage_stats)
        )

    def _folder(self, stage: str) -> str | None:
        return finished_attempts(self.spark, f"{self.work}/{stage}").get(self._label)

    def _compute(self, stage: str) -> DataFrame:
        if stage == "records":
            pairs = read_edge_list(self.spark, self.source)
            return edge_wedge_records(
                materialize(canonical_edges(pairs, self_loops="keep"))
            )
        if stage == "closures":
            return count_stored_closed_wedges(self.read("records"))
        return sum_by_key(to_result_records(self.read("closures"), "closed"))


def run_stages(
    spark: SparkSession,
    source: str,
    work: str,
    output: str,
    stop_after: str = STAGES[-1],
) -> None:
    """Start or resume a ``StagedJob``."""
    StagedJob(spark, source, work, output).run(stop_after)
