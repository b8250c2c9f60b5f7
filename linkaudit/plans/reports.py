"""Jobs over the matcher's reports alone: instance tags, decision classes,
row selections, progress counts and heading comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import instance_of
from linkaudit.functions.text import (
    DISTANCE_LIMIT, clean_heading, dates_conflict, life_dates, relative_distance,
)
from linkaudit.operators import decisions as D
from linkaudit.operators import progress as P
from linkaudit.plans.common import SQL_INSTANCE, tables


def tag_instance(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows labelled with their matcher instance."""
    (reports,) = tables(spark, folder, "link_reports")
    return P.tag_instance(reports).select("file_name", "line_no", "source_id", "instance")


TAG_INSTANCE_SQL = f"SELECT file_name, line_no, source_id, {SQL_INSTANCE} AS instance FROM link_reports"


def classify_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every decision in its class: automatic link, automatic no-link, other."""
    (reports,) = tables(spark, folder, "link_reports")
    return D.classify_decisions(reports).select("file_name", "line_no", "source_id", "target_id", "class")


CLASSIFY_DECISIONS_SQL = """
SELECT file_name, line_no, source_id, target_id,
  CASE WHEN decision IS NOT DISTINCT FROM 'auto' AND candidates IS DISTINCT FROM '0' THEN 'auto_link'
       WHEN decision IS NOT DISTINCT FROM 'auto' THEN 'auto_nolink' ELSE 'non_auto' END AS class
FROM link_reports
"""


def manual_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions made by hand, links and no-links alike."""
    (reports,) = tables(spark, folder, "link_reports")
    return D.manual_decisions(reports).select(
        "file_name", "line_no", "source_id", "target_id", "candidates", "decision", "reviewer")


MANUAL_DECISIONS_SQL = """
SELECT file_name, line_no, source_id, target_id, candidates, decision, reviewer
FROM link_reports WHERE decision = 'manuel'
"""


def nolinks_to_review(spark: SparkSession, folder: str) -> DataFrame:
    """No-links not made by the automatic pass, for a human to recheck."""
    (reports,) = tables(spark, folder, "link_reports")
    return D.nolinks_to_review(reports).select(
        "file_name", "line_no", "source_id", "decision", "source_heading", "reviewer")


NOLINKS_TO_REVIEW_SQL = """
SELECT file_name, line_no, source_id, decision, source_heading, reviewer
FROM link_reports WHERE candidates IS NOT DISTINCT FROM '0' AND decision IS DISTINCT FROM 'auto'
"""


def validation_scope(spark: SparkSession, folder: str, decisions=(D.AUTO,)) -> DataFrame:
    """Whether the link checks apply to each report row."""
    (reports,) = tables(spark, folder, "link_reports")
    return D.validation_scope(reports, decisions).select("file_name", "line_no", "source_id", "in_scope")


VALIDATION_SCOPE_SQL = """
SELECT file_name, line_no, source_id,
       coalesce(decision IN ('auto') AND target_repo = 'idref', false) AS in_scope
FROM link_reports
"""


def decision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (instance, link or no-link, decision value)."""
    (reports,) = tables(spark, folder, "link_reports")
    return P.decision_counts(reports)


DECISION_COUNTS_SQL = f"""
SELECT {SQL_INSTANCE} AS instance,
       CASE WHEN candidates IS NOT DISTINCT FROM '0' THEN 'nolink' ELSE 'link' END AS outcome,
       decision, count(*) AS n
FROM link_reports WHERE decision IS NOT NULL GROUP BY ALL
"""


def progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per instance: links and no-links by decision, and pending records."""
    reports, pending = tables(spark, folder, "link_reports", "pending_reports")
    return P.progress_report(reports, pending)


def _progress_sql_columns() -> str:
    cols = []
    for outcome, cond in (("links", "candidates IS DISTINCT FROM '0'"),
                          ("nolinks", "candidates IS NOT DISTINCT FROM '0'")):
        for value in P.DECISIONS:
            cols.append(f"count(*) FILTER (WHERE kind = 'r' AND {cond} AND decision = '{value}') AS {outcome}_{value}")
        cols.append(f"count(*) FILTER (WHERE kind = 'r' AND {cond} AND decision IS NOT NULL "
                    f"AND decision NOT IN ('auto', 'manuel', 'externe')) AS {outcome}_other")
    cols.append("count(*) FILTER (WHERE kind = 'p') AS pending")
    return ",\n       ".join(cols)


PROGRESS_REPORT_SQL = f"""
WITH u AS (SELECT 'r' AS kind, file_name, candidates, decision FROM link_reports
           UNION ALL SELECT 'p', file_name, NULL, NULL FROM pending_reports)
SELECT {SQL_INSTANCE} AS instance,
       {_progress_sql_columns()}
FROM u GROUP BY 1
"""


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct linked targets per instance, with exact row counts."""
    (reports,) = tables(spark, folder, "link_reports")
    return P.approx_distinct_targets(reports)


def clean_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Letters-only source and target headings of each report row."""
    (reports,) = tables(spark, folder, "link_reports")
    return reports.select("file_name", "line_no", clean_heading("source_heading").alias("source_clean"),
                          clean_heading("target_heading").alias("target_clean"))


def life_dates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and death tokens of the first life-date expression of each heading."""
    (reports,) = tables(spark, folder, "link_reports")
    sb, sd = life_dates("source_heading")
    tb, td = life_dates("target_heading")
    return reports.select("file_name", "line_no", sb.alias("source_birth"), sd.alias("source_death"),
                          tb.alias("target_birth"), td.alias("target_death"))


def life_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose two headings carry incompatible life dates."""
    (reports,) = tables(spark, folder, "link_reports")
    sb, sd = life_dates("source_heading")
    tb, td = life_dates("target_heading")
    conflict = F.when(sb.isNotNull() & tb.isNotNull(), dates_conflict(sb, tb) | dates_conflict(sd, td))
    return reports.select("file_name", "line_no", conflict.alias("conflict"))


def heading_distance_column(limit: float = DISTANCE_LIMIT):
    src, tgt = clean_heading("source_heading"), clean_heading("target_heading")
    distance = F.when((F.char_length(src) > 0) & (F.char_length(tgt) > 0), relative_distance(src, tgt))
    return distance, distance <= F.lit(limit)


def heading_distance(spark: SparkSession, folder: str, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Relative edit distance between the cleaned headings of each row."""
    (reports,) = tables(spark, folder, "link_reports")
    distance, match = heading_distance_column(limit)
    return reports.select("file_name", "line_no", distance.alias("distance"), match.alias("match"))


def heading_distance_quantiles(spark: SparkSession, folder: str,
                               quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of heading distance among in-scope links
    (rank error at most 1/accuracy of n), with the exact n."""
    (reports,) = tables(spark, folder, "link_reports")
    distance, _ = heading_distance_column()
    values = reports.where(D.in_scope()).select(distance.alias("d")).where(F.col("d").isNotNull())
    agg = values.agg(F.percentile_approx("d", list(quantiles), accuracy).alias("v"),
                     F.count(F.lit(1)).alias("n"))
    found = F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("double") for _ in quantiles]))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), found.alias("value"))
    return agg.select(F.inline(rows), "n").select("q", "value", "n")


def ingest_reports(spark: SparkSession, folder: str, out: str | None = None, delivery: str | None = None) -> DataFrame:
    """Established and pending report rows in one table with kind, instance
    and validity; with ``out`` stored partitioned by instance, invalid rows
    quarantined beside it.  ``delivery`` names a folder of delivered files to
    load into ``folder`` first."""
    from linkaudit.operators.ingest import report_table, store_report_table
    reports, pending = tables(spark, folder, "link_reports", "pending_reports", delivery=delivery)
    table = report_table(reports, pending)
    if out is not None:
        store_report_table(table, out)
    return table


INGEST_REPORTS_SQL = f"""
SELECT 'established' AS kind, {SQL_INSTANCE} AS instance, file_name, line_no, source_id, target_id, candidates,
       decision, target_repo, source_heading, target_heading, reviewer,
       coalesce(regexp_matches(regexp_replace(source_id, '^[\\s\\x{{85}}\\x{{A0}}]+|[\\s\\x{{85}}\\x{{A0}}]+$', '', 'g'),
                               '^[0-9]{{18}}$'), false) AS valid
FROM link_reports
UNION ALL
SELECT 'pending', {SQL_INSTANCE}, file_name, line_no, source_id, NULL, NULL, NULL, NULL, source_heading, NULL,
       NULL,
       coalesce(regexp_matches(regexp_replace(source_id, '^[\\s\\x{{85}}\\x{{A0}}]+|[\\s\\x{{85}}\\x{{A0}}]+$', '', 'g'),
                               '^[0-9]{{18}}$'), false)
FROM pending_reports
"""
