"""Text file jobs for triangle counting, either end to end or as three separate stages.

Every job rejects an existing output directory before reading any input, raises an error quoting the
offending line on malformed input, and leaves no partial output on failure.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, isnull, lit

from wedgework.functions.text import format_tsv_line
from wedgework.operators.graph import Graph, SelfLoops, canonical_edges, ordered_ends
from wedgework.operators.uploads import text_stage_totals
from wedgework.operators.wedges import (
    EDGE_MARKER,
    to_result_records,
    count_closed_wedges,
    edge_wedge_records,
    labelled_total,
    sum_by_key,
)
from wedgework.plans.checkpoints import materialize, temporary_checkpoints
from wedgework.plans.ranking import add_global_row_number
from wedgework.plans.totals import add_sums
from wedgework.sources.files import published_folder, require_absent
from wedgework.sources.text import read_edge_list, read_key_values, write_key_values

log = logging.getLogger(__name__)


def exit_code(
    job: Callable[..., object], spark: SparkSession, **job_kwargs: str
) -> int:
    """Run a job, discarding its return value. Return 0 on success, or log the error and return 1."""
    try:
        with temporary_checkpoints(spark):
            job(spark, **job_kwargs)
    except (
        OSError,
        ValueError,
        ArithmeticError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.error("%s failed: %s", job.__name__, error)
        return 1
    return 0


def write_triangle_total(
    spark: SparkSession, source: str, output: str, self_loops: SelfLoops = "drop"
) -> None:
    """Count triangles in edge lists and write ``result<TAB>total``. No line is written if the input has no pairs.

    ``self_loops="keep"`` matches the three-stage pipeline, where self-loops also close wedges.
    """
    require_absent(spark, output)
    write_key_values(
        labelled_total(read_edge_list(spark, source), self_loops=self_loops), output
    )


def write_edge_wedge_records(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Stage 1: read edge lists and write ``u,v<TAB>-1`` for each edge and ``u,v<TAB>apex`` for each wedge.

    Returns the records with an ``is_edge`` flag, since the text format is ambiguous when a vertex has id -1.
    """
    require_absent(spark, output)
    edges = materialize(
        canonical_edges(read_edge_list(spark, source), self_loops="keep")
    )
    records = materialize(edge_wedge_records(edges)).select(
        "u",
        "v",
        coalesce("apex", lit(EDGE_MARKER)).alias("apex"),
        isnull("apex").alias("is_edge"),
    )
    pair_key = concat_ws(",", "u", "v")
    write_key_values(records.select(pair_key.alias("pair"), "apex"), output)
    return records.withColumn("record", format_tsv_line(pair_key, "apex"))


def write_edge_closures(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Stage 2: read edge and wedge records and write ``result<TAB>closed`` per edge. Returns ``(pair, closed)``."""
    require_absent(spark, output)
    records = read_key_values(spark, source).selectExpr(
        "key AS pair", f"nullif(value, {EDGE_MARKER}) AS apex"
    )
    closures = materialize(count_closed_wedges(records, ["pair"]))
    write_key_values(to_result_records(closures, "closed"), output)
    return closures


def write_key_totals(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Stage 3: read key/value files and write ``key<TAB>total`` per key. Returns ``(key, total)``."""
    require_absent(spark, output)
    totals = materialize(sum_by_key(read_key_values(spark, source)))
    write_key_values(totals, output)
    return totals


def write_chained_total(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Read edge lists and write the same total as the three-stage pipeline, without writing intermediate wedges.

    As in that pipeline, the total includes self-loops and miscounts vertex id -1. Returns ``(key, total)``.
    """
    require_absent(spark, output)
    totals = materialize(
        to_result_records(
            text_stage_totals(read_edge_list(spark, source)), "legacy_total"
        )
    )
    write_key_values(totals, output)
    return totals.toDF("key", "total")


def write_renumbered_edges(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Renumber vertices from 0 in degree order, writing ``edges`` as text and the id mapping ``dictionary`` as Parquet.

    Hubs get the largest ids, which reduces the number of wedges the stages generate. Edges are deduplicated and
    written with the smaller id first, and self-loops are dropped. Returns the mapping ``(vertex, new_id, degree)``
    plus ``forward_lines``, the number of output lines that start with each id.
    """
    require_absent(spark, output)
    graph = Graph.from_pairs(read_edge_list(spark, source))
    id_mapping = add_global_row_number(graph.vertices, ["degree", "vertex"], "new_id")[
        0
    ].select("vertex", "new_id", "degree")
    renumbered = materialize(graph.lookup_ends(graph.edges, id_mapping.drop("degree")))
    with published_folder(spark, output) as staging_dir:
        renumbered.select(
            format_tsv_line(*ordered_ends("u_new_id", "v_new_id"))
        ).write.text(f"{staging_dir}/edges")
        id_mapping.write.parquet(f"{staging_dir}/dictionary")
    lines = renumbered.selectExpr(
        "IF(u_new_id < v_new_id, u, v) AS vertex", "1 AS forward_lines"
    )
    return add_sums(id_mapping, ["vertex"], lines)


def export_edge_list(
    pairs: DataFrame, output: str, src: str = "src", dst: str = "dst"
) -> None:
    """Write a DataFrame's distinct non-null directed pairs as an edge list that these jobs can read."""
    ids = pairs.select(col(src).cast("long"), col(dst).cast("long"))
    write_key_values(ids.filter(isnotnull(src) & isnotnull(dst)).distinct(), output)
