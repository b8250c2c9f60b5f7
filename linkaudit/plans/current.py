"""Current decision per instance and source across report snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkaudit.operators import current as CU
from linkaudit.plans.common import tables


def upsert_current_decisions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The current-decision table of all reports; with ``store`` the reports
    are merged into the stored table (insert or update by key)."""
    (reports,) = tables(spark, folder, "link_reports")
    if store is None:
        return CU.current_decisions(reports).select(*CU.COLUMNS)
    return CU.upsert_current(spark, store, reports).select(*CU.COLUMNS)


UPSERT_CURRENT_DECISIONS_SQL = """
WITH k AS (
  SELECT nullif(regexp_extract(file_name, '[A-Za-z0-9_]+-[A-Za-z0-9_]+'), '') AS instance,
         regexp_replace(source_id, '^[\\s\\x{85}\\x{A0}]+|[\\s\\x{85}\\x{A0}]+$', '', 'g') AS source_id,
         regexp_extract_all(file_name, '[0-9]{8}')[-1] AS snapshot,
         received_at, line_no, file_name, target_id, candidates, decision, reviewer
  FROM link_reports)
SELECT instance, source_id, snapshot, target_id, candidates, decision, reviewer, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY instance, source_id
                               ORDER BY snapshot DESC, received_at DESC, line_no DESC, file_name DESC,
                                        target_id DESC NULLS LAST, candidates DESC NULLS LAST,
                                        decision DESC NULLS LAST, reviewer DESC NULLS LAST) AS rn
  FROM k WHERE instance IS NOT NULL AND snapshot IS NOT NULL) WHERE rn = 1
"""
