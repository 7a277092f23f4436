"""Batch queries over unvalidated edge list uploads, each treated as a separate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs.quarantine import UploadStore
from wedgework.operators import uploads
from wedgework.plans.checkpoints import new_output_path
from wedgework.queries.inputs import parsed_lines_sql
from wedgework.sources.dataset import read_table

_UPLOAD_TABLES = f"""{parsed_lines_sql("upload_lines")},
edges AS (SELECT DISTINCT upload_id, least(src, dst) AS u, greatest(src, dst) AS v FROM parsed WHERE is_pair),
wedges AS (
    SELECT p.upload_id, p.u AS apex, p.v AS u, q.v AS v,
           EXISTS (FROM edges r WHERE r.upload_id = p.upload_id AND r.u = p.v AND r.v = q.v) AS is_closed
    FROM edges p JOIN edges q ON p.upload_id = q.upload_id AND p.u = q.u AND p.v < q.v)"""


def upload_triangle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in all uploads with strict parsing; a malformed line fails only its own upload.

    Returns one row per upload. Valid uploads have ``exit_code`` 0 and edge and triangle counts. Failed uploads have
    ``exit_code`` 1, a ``first_bad_line`` and null counts.
    """
    return uploads.strict_totals(read_table(spark, data_dir, "upload_lines"))


UPLOAD_TRIANGLE_TOTALS_SQL = f"""WITH {_UPLOAD_TABLES},
runs AS (SELECT upload_id AS id, min(line_no) FILTER (is_malformed) AS bad FROM parsed GROUP BY upload_id)
SELECT id AS upload_id, (bad IS NOT NULL)::INT AS exit_code, bad AS first_bad_line,
       if(bad IS NULL, (SELECT count(*) FROM edges WHERE upload_id = id AND u < v), NULL) AS edges,
       if(bad IS NULL, (SELECT count(*) FROM wedges WHERE upload_id = id AND apex < u AND is_closed), NULL) AS triangles
FROM runs"""


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped lines, malformed lines and valid edges in each upload.

    Every line falls into exactly one of six categories. A high ``one_token_lines`` count usually indicates a
    comma-separated file, which the triangle job would silently treat as an empty graph.
    """
    return uploads.line_report(read_table(spark, data_dir, "upload_lines"))


UPLOAD_VALIDATION_REPORT_SQL = f"""WITH {_UPLOAD_TABLES}
SELECT upload_id, count(*) AS total_lines,
       count(*) FILTER (coalesce(len(tokens), 0) = 0) AS blank_lines,
       count(*) FILTER (len(tokens) = 1) AS one_token_lines,
       count(*) FILTER (is_malformed) AS malformed_lines,
       count(*) FILTER (src = dst) AS self_loop_lines,
       count(DISTINCT list_sort([src, dst])) FILTER (src <> dst) AS edges,
       count(*) FILTER (src <> dst) - count(DISTINCT list_sort([src, dst])) FILTER (src <> dst) AS repeat_lines
FROM parsed GROUP BY upload_id"""


def upload_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into a typed edge table and a quarantine table, and return the rows of both.

    Valid lines have status ``loaded`` and their two IDs. Malformed lines are kept in ``bad_text`` with status
    ``not_integer`` or ``out_of_range``. Lines with fewer than two tokens are dropped.
    """
    store = UploadStore(spark, new_output_path(spark, "uploads"))
    store.load(read_table(spark, data_dir, "upload_lines"))
    return store.read()


UPLOAD_QUARANTINE_LOAD_SQL = f"""WITH {_UPLOAD_TABLES}
SELECT upload_id, line_no,
       CASE WHEN is_pair THEN 'loaded' WHEN src_is_integer AND dst_is_integer THEN 'out_of_range'
            ELSE 'not_integer' END AS status,
       if(is_pair, src, NULL) AS src, if(is_pair, dst, NULL) AS dst, if(is_pair, NULL, line_text) AS bad_text
FROM parsed WHERE len(tokens) > 1"""


def legacy_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each upload's correct triangle count with the total from the legacy text stages.

    Self-loops and the ID -1 distort the legacy results: ``loops_kept_total`` shows the effect of self-loops alone,
    and ``legacy_total`` shows the effect of both. Uploads that are malformed or have no ID pairs are excluded.
    """
    return uploads.reconcile_totals(read_table(spark, data_dir, "upload_lines"))


LEGACY_TOTAL_AUDIT_SQL = f"""WITH {_UPLOAD_TABLES},
clean AS (SELECT upload_id FROM parsed GROUP BY upload_id HAVING bool_or(is_pair) AND NOT bool_or(is_malformed)),
read_back AS (SELECT *, bool_or(apex = -1) OVER (PARTITION BY upload_id, u, v) AS seems_closed FROM wedges)
SELECT upload_id, count(*) FILTER (is_closed AND apex < u) AS triangles,
       count(*) FILTER (is_closed) AS loops_kept_total,
       count(*) FILTER (apex <> -1 AND (is_closed OR seems_closed)) AS legacy_total
FROM clean LEFT JOIN read_back USING (upload_id) GROUP BY upload_id"""
