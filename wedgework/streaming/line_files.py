"""Streaming jobs over text files of edge lists and partial counts. Malformed lines never fail the query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from wedgework.functions.arithmetic import WIDE_INTEGER, to_long_checked, decimal_sum
from wedgework.operators.changes import MARKED, added_triangles, extract_neighborhood
from wedgework.operators.estimates import is_sampled_edge
from wedgework.operators.graph import canonical_edges, ordered_ends
from wedgework.operators.wedges import to_result_records
from wedgework.plans.totals import sum_columns
from wedgework.sources.files import exists
from wedgework.sources.tables import ENDPOINT_LAYOUTS, AppendTable, KeyedTable
from wedgework.sources.text import (
    classify_edge_lines,
    classify_key_value_lines,
    is_loaded,
    is_malformed,
    write_key_values,
)
from wedgework.streaming.base import StreamJob


class EdgeIngest(StreamJob):
    """Maintains deduplicated edges with their ``source_lines`` counts and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.edges = KeyedTable(
            spark, f"{path}/edges", "u long, v long, source_lines long", ["u", "v"]
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", "status string, bad_text string"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        bad_text = when(is_malformed(), col("line_text")).alias("bad_text")
        return classify_edge_lines(source).select("src", "dst", "status", bad_text)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.quarantine.append(version, batch.filter(is_malformed()))
        batch_edges = canonical_edges(
            batch, self_loops="keep", values=[count("*").alias("source_lines")]
        )
        self.edges.upsert(
            version,
            sum_columns(
                ["u", "v"], batch_edges, self.edges.read(version, among=batch_edges)
            ),
        )

    def read(self) -> DataFrame:
        return self.edges.read()


class TriangleTotal(StreamJob):
    """Maintains a running triangle count, adding only the triangles completed by each batch's new edges.

    If ``keep_one_in`` exceeds 1, edges are sampled at a rate of ``1 / keep_one_in`` and the count is scaled
    up to an estimate. Sampling is hash-based so that duplicates cannot bias it. After each batch, the total
    is written as ``result<TAB>n`` to a new directory under ``published``.
    """

    def __init__(self, spark: SparkSession, path: str, keep_one_in: int = 1):
        super().__init__(spark, path, keep_one_in=keep_one_in)
        self.keep_one_in = keep_one_in
        self.edges = AppendTable(
            spark, f"{path}/edges", "u long, v long", ENDPOINT_LAYOUTS
        )
        self.increments = AppendTable(
            spark, f"{path}/increments", "pair_lines long, edges long, triangles long"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            classify_edge_lines(source)
            .filter("src != dst")
            .select(*ordered_ends("src", "dst"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        sampled_edges = batch.filter(is_sampled_edge(self.keep_one_in))
        neighborhood = extract_neighborhood(
            self.edges.around(sampled_edges, version), sampled_edges
        )
        new_edges = neighborhood.edges.filter(col("flags") == MARKED)
        self.edges.append(version, new_edges)
        dfs_by_metric = {
            "pair_lines": batch,
            "edges": new_edges,
            "triangles": added_triangles(neighborhood),
        }
        unit_counts = (
            df.select(lit(1).alias(name)) for name, df in dfs_by_metric.items()
        )
        self.increments.append(version, sum_columns([], *unit_counts))
        if not exists(self.spark, self.published_path(version)):
            write_key_values(
                to_result_records(self.read(), "estimate"), self.published_path(version)
            )

    def published_path(self, version: int) -> str:
        """Return the text output directory for the total as of ``version``."""
        return f"{self.path}/published/{version:010d}"

    def read(self) -> DataFrame:
        """Return one row: ``pair_lines`` read, stored ``edges``, their ``triangles``, and a full-graph ``estimate``."""
        totals = sum_columns([], self.increments.read())
        return totals.withColumn("estimate", col("triangles") * self.keep_one_in**3)


class KeyTotals(StreamJob):
    """Aggregates ``total`` and ``source_lines`` per key in Spark's state store and upserts changed rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"key string, total {WIDE_INTEGER}, source_lines long"
        self.totals = KeyedTable(spark, f"{path}/totals", schema, ["key"])

    def prepare(self, source: DataFrame) -> DataFrame:
        records = classify_key_value_lines(source).filter(is_loaded())
        return records.groupBy("key").agg(
            decimal_sum("value").alias("total"), count("*").alias("source_lines")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.totals.upsert(version, batch)

    def read(self) -> DataFrame:
        return self.totals.read().withColumn("total", to_long_checked("total"))
