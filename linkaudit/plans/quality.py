"""Delivery and concentration checks on the matcher's reports.

These jobs watch the inputs of every other audit: a registry target that
absorbs a large share of automatic links (a catch-all record, usually a
matcher fault), source ids that are not well-formed local ids, and report
snapshots delivered after a newer snapshot of the same instance (which
changes what "current decision" means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import (
    PLACEHOLDER_TARGET, instance_of, snapshot_of, strip_space,
)
from linkaudit.functions.rates import percent_one_decimal
from linkaudit.operators.decisions import auto_links
from linkaudit.plans.common import SQL_AUTO_LINK, SQL_INSTANCE, tables, with_views

# A well-formed local id: exactly 18 ASCII digits, nothing around them.
LOCAL_ID = r"^[0-9]{18}\z"

# White space stripped by the checks, as a DuckDB (RE2) class.
SQL_WHITE_SPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                   "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')"


def target_concentration(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` registry targets receiving the most automatic links, with
    their distinct sources and instances and their share of all automatic
    links to a real target (placeholder and null targets left out).

    The per-target count combines map-side, so a catch-all target holding a
    large share of the rows never lands whole in one task; the total is a
    scalar subquery, and only the ``top`` rows are ranked.
    """
    (reports,) = tables(spark, folder, "link_reports")
    links = auto_links(reports).where(F.col("target_id").isNotNull() & (F.col("target_id") != PLACEHOLDER_TARGET))
    total = links.agg(F.count(F.lit(1))).scalar()
    per_target = links.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.countDistinct(strip_space("source_id")).alias("n_sources"),
        F.countDistinct(instance_of("file_name")).alias("n_instances"))
    ranked = per_target.orderBy(F.desc("n_links"), "target_id").limit(top)
    return ranked.select(
        "target_id", "n_links", "n_sources", "n_instances",
        percent_one_decimal(F.col("n_links"), total).alias("share_pct"),
        F.row_number().over(Window.orderBy(F.desc("n_links"), "target_id")).alias("rank"))


TARGET_CONCENTRATION_SQL = with_views(SQL_AUTO_LINK) + f""",
l AS (SELECT * FROM auto_link WHERE target_id IS NOT NULL AND target_id <> '"loc-nz-auth-none"'),
tot AS (SELECT count(*) AS n FROM l),
t AS (SELECT target_id, count(*) AS n_links, count(DISTINCT {_sql_strip('source_id')}) AS n_sources,
             count(DISTINCT {SQL_INSTANCE}) AS n_instances
      FROM l GROUP BY target_id)
SELECT target_id, n_links, n_sources, n_instances,
       floor((2000 * n_links + tot.n) / (2 * tot.n)) / 10 AS share_pct,
       row_number() OVER (ORDER BY n_links DESC, target_id) AS rank
FROM t, tot ORDER BY n_links DESC, target_id LIMIT 20
"""


def _report_rows(spark: SparkSession, folder: str) -> DataFrame:
    reports, pending = tables(spark, folder, "link_reports", "pending_reports")
    cols = ["file_name", "line_no", "source_id", "received_at"]
    return (reports.select(F.lit("established").alias("report"), *cols)
            .unionByName(pending.select(F.lit("pending").alias("report"), *cols)))


def malformed_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Established and pending report rows whose source id is not exactly 18
    ASCII digits as delivered: 'surrounding space' when stripping white space
    repairs it, else 'not 18 digits'.  Such rows miss every join on the id."""
    rows = _report_rows(spark, folder)
    raw_ok = F.coalesce(F.col("source_id").rlike(LOCAL_ID), F.lit(False))
    stripped_ok = F.coalesce(strip_space("source_id").rlike(LOCAL_ID), F.lit(False))
    return rows.where(~raw_ok).select(
        "report", instance_of("file_name").alias("instance"), "file_name", "line_no", "source_id",
        F.when(stripped_ok, F.lit("surrounding space")).otherwise(F.lit("not 18 digits")).alias("reason"))


MALFORMED_SOURCE_IDS_SQL = f"""
WITH r AS (SELECT 'established' AS report, file_name, line_no, source_id FROM link_reports
           UNION ALL SELECT 'pending', file_name, line_no, source_id FROM pending_reports)
SELECT report, {SQL_INSTANCE} AS instance, file_name, line_no, source_id,
       CASE WHEN coalesce(regexp_full_match({_sql_strip('source_id')}, '[0-9]{{18}}'), false)
            THEN 'surrounding space' ELSE 'not 18 digits' END AS reason
FROM r WHERE NOT coalesce(regexp_full_match(source_id, '[0-9]{{18}}'), false)
"""


def late_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Report files that landed after a file of the same report kind and
    instance with a newer snapshot date had already landed.

    A file lands at its earliest ``received_at``.  Rows are first reduced to
    one row per file, so the window runs over files, not lines.
    """
    files = (_report_rows(spark, folder)
             .groupBy("report", instance_of("file_name").alias("instance"), "file_name")
             .agg(F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("n_rows"))
             .withColumn("snapshot", snapshot_of("file_name"))
             .where(F.col("instance").isNotNull() & F.col("snapshot").isNotNull()))
    earlier = (Window.partitionBy("report", "instance").orderBy(F.unix_micros("first_received"))
               .rangeBetween(Window.unboundedPreceding, -1))
    flagged = files.withColumn("newest_before", F.max("snapshot").over(earlier))
    return flagged.where(F.col("newest_before") > F.col("snapshot")).select(
        "report", "instance", "file_name", "snapshot", "first_received", "newest_before", "n_rows")


LATE_SNAPSHOTS_SQL = f"""
WITH r AS (SELECT 'established' AS report, file_name, received_at FROM link_reports
           UNION ALL SELECT 'pending', file_name, received_at FROM pending_reports),
f AS (SELECT report, {SQL_INSTANCE} AS instance, file_name, CAST(min(received_at) AS TIMESTAMP) AS first_received,
             count(*) AS n_rows, regexp_extract_all(file_name, '[0-9]{{8}}')[-1] AS snapshot
      FROM r GROUP BY ALL),
w AS (SELECT *, max(snapshot) OVER (PARTITION BY report, instance ORDER BY epoch_us(first_received)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM f WHERE instance IS NOT NULL AND snapshot IS NOT NULL)
SELECT report, instance, file_name, snapshot, first_received, newest_before, n_rows
FROM w WHERE newest_before > snapshot
"""
