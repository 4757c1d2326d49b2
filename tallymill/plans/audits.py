"""Audit queries for uploads and files left over from past exports."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analysis.audits import (
    reconcile_staged_files,
    check_uploads,
    manifest_of_reports,
)
from tallymill.sources.tables import read_table

_REPORTED_CTE = """reported AS (
  SELECT *, unnest(file_results) AS entry, generate_subscripts(file_results, 1) AS entry_no
  FROM (SELECT DISTINCT * FROM writer_results))"""


def check_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's status and its line, blank line and word counts."""
    return check_uploads(read_table(spark, data_dir, "text_files"))


FINAL_NAMES_SQL = f"""
WITH {_REPORTED_CTE},
named AS (
  SELECT report_id, CAST(entry_no AS INTEGER) AS entry_no, export_id, entry.data_key,
         entry.file_name AS temp_name,
         output_prefix || entry.data_key || entry.bundle_uid
           || CASE WHEN coalesce(file_ext, '') = '' THEN ''
                   WHEN starts_with(file_ext, '.') THEN file_ext
                   ELSE '.' || file_ext END AS final_name
  FROM reported)
SELECT *, count(final_name) OVER (PARTITION BY final_name) > 1 AS name_clash FROM named
"""


def writer_results_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file reported by past exports, with its final name and a name collision flag."""
    return manifest_of_reports(read_table(spark, data_dir, "writer_results"))


STAGED_FILE_STATUS_SQL = f"""
WITH {_REPORTED_CTE},
claims AS (
  SELECT entry.file_name, count(*) AS n FROM reported WHERE entry.file_name IS NOT NULL GROUP BY 1)
SELECT file_name, coalesce(n, 0) AS n_claims, size_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN n IS NULL THEN 'orphan'
            WHEN n > 1 THEN 'overwritten' WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status
FROM claims FULL JOIN staged_files USING (file_name)
"""


def staged_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged file as missing, orphaned, overwritten, empty or OK."""
    reports = read_table(spark, data_dir, "writer_results")
    return reconcile_staged_files(reports, read_table(spark, data_dir, "staged_files"))
