"""Export of manual decisions to the crosswalk partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkaudit.operators import export as X
from linkaudit.plans.common import tables


def export_manual_links(spark: SparkSession, folder: str, out: str | None = None,
                        combined: bool = False) -> DataFrame:
    """Manual decisions in the partner's ids; with ``out``, written as TSV."""
    reports, crosswalk = tables(spark, folder, "link_reports", "crosswalk")
    export = X.export_manual_links(reports, crosswalk)
    if out is not None:
        X.write_partner_export(export, out, combined)
    return export


EXPORT_MANUAL_LINKS_SQL = """
SELECT r.file_name AS report, nullif(regexp_extract(coalesce(c.id_rero, c.id_rero_a), '[0-9]+'), '') AS id_rero,
       r.target_id AS id_idref, '' AS type
FROM link_reports r JOIN crosswalk c ON r.source_id = c.id
WHERE r.decision = 'manuel'
"""
