"""Benchmark of matcher decisions against the direct partner's sure links and
refusals: every bucket is a filter on one classified join (see
``linkaudit.operators.compare``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import embedded_source_id
from linkaudit.operators import compare as C
from linkaudit.operators.decisions import auto_links, auto_nolinks, non_auto
from linkaudit.operators.links import nolink_set, sure_link_set
from linkaudit.plans.common import (
    SQL_AUTO_LINK, SQL_AUTO_NOLINK, SQL_NOLINK, SQL_NON_AUTO, SQL_SURE, tables, with_views,
)
from linkaudit.sources import sinks

log = logging.getLogger(__name__)

PAIR_COLUMNS = ["source_id", "matcher_target", "partner_target", "target_heading",
                "nomcandidat", "prenomcandidat"]


def _pairs(partner: DataFrame, matcher: DataFrame) -> DataFrame:
    return C.pair(partner, matcher, keep_absent=False)


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every sure link paired with every automatic link of the same source."""
    sure, reports = tables(spark, folder, "sure_links", "link_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure)), C.matcher_side(auto_links(reports)))
    return pairs.select(*PAIR_COLUMNS)


SOURCE_OVERLAP_SQL = with_views(SQL_SURE, SQL_AUTO_LINK) + """
SELECT s.src AS source_id, r.target_id AS matcher_target, s.idref AS partner_target,
       r.target_heading, s.nomcandidat, s.prenomcandidat
FROM sure s JOIN auto_link r ON s.src = r.source_id
"""


def agreed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic links the partner made to the same target."""
    sure, reports = tables(spark, folder, "sure_links", "link_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure)), C.matcher_side(auto_links(reports)))
    return pairs.where(C.same_target()).select(
        "source_id", F.col("matcher_target").alias("target_id"), "target_heading",
        "nomcandidat", "prenomcandidat")


AGREED_LINKS_SQL = with_views(SQL_SURE, SQL_AUTO_LINK) + """
SELECT s.src AS source_id, r.target_id, r.target_heading, s.nomcandidat, s.prenomcandidat
FROM sure s JOIN auto_link r ON s.src = r.source_id AND s.idref = r.target_id
"""


def divergent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic links the partner made to another target (nulls diverge)."""
    sure, reports = tables(spark, folder, "sure_links", "link_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure)), C.matcher_side(auto_links(reports)))
    return pairs.where(~C.same_target()).select(*PAIR_COLUMNS)


DIVERGENT_LINKS_SQL = with_views(SQL_SURE, SQL_AUTO_LINK) + """
SELECT s.src AS source_id, r.target_id AS matcher_target, s.idref AS partner_target,
       r.target_heading, s.nomcandidat, s.prenomcandidat
FROM sure s JOIN auto_link r ON s.src = r.source_id
WHERE NOT coalesce(r.target_id = s.idref, false)
"""


def false_nolinks(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic no-links for sources the partner links."""
    sure, reports = tables(spark, folder, "sure_links", "link_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure)), C.matcher_side(auto_nolinks(reports)))
    return pairs.select("source_id", "matcher_target", "partner_target", "nomcandidat", "prenomcandidat")


FALSE_NOLINKS_SQL = with_views(SQL_SURE, SQL_AUTO_NOLINK) + """
SELECT s.src AS source_id, r.target_id AS matcher_target, s.idref AS partner_target,
       s.nomcandidat, s.prenomcandidat
FROM sure s JOIN auto_nolink r ON s.src = r.source_id
"""


def missed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pending records that the partner already links."""
    sure, pending = tables(spark, folder, "sure_links", "pending_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure)), _pending_side(pending))
    return pairs.select("source_id", F.col("partner_target").alias("target_id"), "source_heading",
                        "nomcandidat", "prenomcandidat")


def _pending_side(pending: DataFrame) -> DataFrame:
    return pending.select(
        "source_id", F.lit("pending").alias("matcher"),
        F.lit(None).cast("string").alias("matcher_target"), "source_heading",
        F.lit(None).cast("string").alias("target_heading"))


MISSED_LINKS_SQL = with_views(SQL_SURE) + """
SELECT s.src AS source_id, s.idref AS target_id, p.source_heading, s.nomcandidat, s.prenomcandidat
FROM sure s JOIN pending_reports p ON s.src = p.source_id
"""


def agreed_nolinks(spark: SparkSession, folder: str) -> DataFrame:
    """Sources both the automatic pass and the partner declared without counterpart."""
    nolinks, reports = tables(spark, folder, "partner_nolinks", "link_reports")
    pairs = _pairs(C.partner_side(None, nolink_set(nolinks)), C.matcher_side(auto_nolinks(reports)))
    return pairs.select("source_id")


AGREED_NOLINKS_SQL = with_views(SQL_NOLINK, SQL_AUTO_NOLINK) + """
SELECT n.src AS source_id FROM nol n JOIN auto_nolink r ON n.src = r.source_id
"""


def contested_links(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic links for sources the partner refused."""
    nolinks, reports = tables(spark, folder, "partner_nolinks", "link_reports")
    pairs = _pairs(C.partner_side(None, nolink_set(nolinks)), C.matcher_side(auto_links(reports)))
    return pairs.select(*PAIR_COLUMNS)


CONTESTED_LINKS_SQL = with_views(SQL_NOLINK, SQL_AUTO_LINK) + """
SELECT n.src AS source_id, r.target_id AS matcher_target, CAST(NULL AS VARCHAR) AS partner_target,
       r.target_heading, n.nomcandidat, n.prenomcandidat
FROM nol n JOIN auto_link r ON n.src = r.source_id
"""


def missed_nolinks(spark: SparkSession, folder: str) -> DataFrame:
    """Pending records that the partner already refused."""
    nolinks, pending = tables(spark, folder, "partner_nolinks", "pending_reports")
    pairs = _pairs(C.partner_side(None, nolink_set(nolinks)), _pending_side(pending))
    return pairs.select("source_id", F.col("partner_target").alias("target_id"), "source_heading",
                        "nomcandidat", "prenomcandidat")


MISSED_NOLINKS_SQL = with_views(SQL_NOLINK) + """
SELECT n.src AS source_id, CAST(NULL AS VARCHAR) AS target_id, p.source_heading,
       n.nomcandidat, n.prenomcandidat
FROM nol n JOIN pending_reports p ON n.src = p.source_id
"""


def ignored_manual(spark: SparkSession, folder: str) -> DataFrame:
    """Number of partner links whose source was decided by hand or externally."""
    sure, reports = tables(spark, folder, "sure_links", "link_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure)), C.matcher_side(non_auto(reports)))
    return pairs.agg(F.count(F.lit(1)).alias("n"))


IGNORED_MANUAL_SQL = with_views(SQL_SURE, SQL_NON_AUTO) + """
SELECT count(*) AS n FROM sure s JOIN non_auto r ON s.src = r.source_id
"""


def leftover_links(spark: SparkSession, folder: str) -> DataFrame:
    """Partner links whose source is null or in no report, established or pending."""
    sure, reports, pending = tables(spark, folder, "sure_links", "link_reports", "pending_reports")
    known = reports.select("source_id").unionByName(pending.select("source_id")).distinct()
    links = sure.withColumn("source_id", embedded_source_id("id_ec"))
    return links.join(known, "source_id", "left_anti").select(
        "file_name", "line_no", "id_ec", "idref", "nomcandidat", "prenomcandidat", "source_id")


LEFTOVER_LINKS_SQL = with_views(SQL_SURE) + """
SELECT file_name, line_no, id_ec, idref, nomcandidat, prenomcandidat, src AS source_id
FROM sure s
WHERE src IS NULL
   OR (src NOT IN (SELECT source_id FROM link_reports WHERE source_id IS NOT NULL)
       AND src NOT IN (SELECT source_id FROM pending_reports WHERE source_id IS NOT NULL))
"""


def divergence_list(spark: SparkSession, folder: str) -> DataFrame:
    """Partner links to another target plus partner refusals, on automatic links."""
    sure, nolinks, reports = tables(spark, folder, "sure_links", "partner_nolinks", "link_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure), nolink_set(nolinks)),
                   C.matcher_side(auto_links(reports)))
    pairs = pairs.where((F.col("partner") == "nolink") | ~C.same_target())
    return pairs.select(
        F.when(F.col("partner") == "nolink", F.lit("refused")).otherwise(F.lit("other_target")).alias("kind"),
        "source_id", "matcher_target", "partner_target", "nomcandidat", "prenomcandidat")


DIVERGENCE_LIST_SQL = with_views(SQL_SURE, SQL_NOLINK, SQL_AUTO_LINK) + """
SELECT 'other_target' AS kind, s.src AS source_id, r.target_id AS matcher_target,
       s.idref AS partner_target, s.nomcandidat, s.prenomcandidat
FROM sure s JOIN auto_link r ON s.src = r.source_id
WHERE NOT coalesce(r.target_id = s.idref, false)
UNION ALL
SELECT 'refused', n.src, r.target_id, NULL, n.nomcandidat, n.prenomcandidat
FROM nol n JOIN auto_link r ON n.src = r.source_id
"""


def missed_list(spark: SparkSession, folder: str) -> DataFrame:
    """Pending records on which the partner has decided: links and refusals."""
    sure, nolinks, pending = tables(spark, folder, "sure_links", "partner_nolinks", "pending_reports")
    pairs = _pairs(C.partner_side(sure_link_set(sure), nolink_set(nolinks)), _pending_side(pending))
    return pairs.select("partner", "source_id", F.col("partner_target").alias("target_id"),
                        "source_heading", "nomcandidat", "prenomcandidat") \
        .withColumnRenamed("partner", "kind")


MISSED_LIST_SQL = with_views(SQL_SURE, SQL_NOLINK) + """
SELECT 'link' AS kind, s.src AS source_id, s.idref AS target_id, p.source_heading,
       s.nomcandidat, s.prenomcandidat
FROM sure s JOIN pending_reports p ON s.src = p.source_id
UNION ALL
SELECT 'nolink', n.src, NULL, p.source_heading, n.nomcandidat, n.prenomcandidat
FROM nol n JOIN pending_reports p ON n.src = p.source_id
"""


def direct_pairs(sure: DataFrame, nolinks: DataFrame | None, reports: DataFrame,
                 pending: DataFrame) -> DataFrame:
    """The one classified join of the direct-partner benchmark."""
    partner = C.partner_side(sure_link_set(sure), nolink_set(nolinks) if nolinks is not None else None)
    return C.pair(partner, C.matcher_side(reports, pending), keep_absent=True)


def benchmark_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pair count of every (matcher class, partner answer) cell, in one pass."""
    sure, nolinks, reports, pending = tables(
        spark, folder, "sure_links", "partner_nolinks", "link_reports", "pending_reports")
    pairs = direct_pairs(sure, nolinks, reports, pending)
    return pairs.groupBy("matcher", F.col("answer").alias("partner")).agg(F.count(F.lit(1)).alias("n"))


BENCHMARK_MATRIX_SQL = with_views(SQL_SURE, SQL_NOLINK) + """,
m AS (SELECT source_id, target_id,
        CASE WHEN decision IS NOT DISTINCT FROM 'auto' AND candidates IS DISTINCT FROM '0' THEN 'auto_link'
             WHEN decision IS NOT DISTINCT FROM 'auto' THEN 'auto_nolink' ELSE 'non_auto' END AS cls
      FROM link_reports
      UNION ALL SELECT source_id, NULL, 'pending' FROM pending_reports),
p AS (SELECT src, idref AS tgt, 'link' AS kind FROM sure
      UNION ALL SELECT src, NULL, 'nolink' FROM nol)
SELECT coalesce(m.cls, 'absent') AS matcher,
       CASE WHEN p.kind = 'nolink' THEN 'nolink'
            WHEN m.cls IN ('auto_link', 'auto_nolink', 'non_auto') AND m.target_id = p.tgt THEN 'same_target'
            ELSE 'other_target' END AS partner,
       count(*) AS n
FROM p LEFT JOIN m ON p.src = m.source_id
GROUP BY ALL
"""


def set_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of inputs, matcher classes and benchmark sets."""
    sure, nolinks, reports, pending = tables(
        spark, folder, "sure_links", "partner_nolinks", "link_reports", "pending_reports")
    pairs = direct_pairs(sure, nolinks, reports, pending)
    return C.benchmark_counts(pairs, reports, pending, sure, nolinks)


def comparison_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement, divergence, no-link agreement, contested and false no-link rates."""
    sure, nolinks, reports = tables(spark, folder, "sure_links", "partner_nolinks", "link_reports")
    partner = C.partner_side(sure_link_set(sure), nolink_set(nolinks))
    pairs = C.pair(partner, C.matcher_side(reports.where(F.col("decision") == "auto")), keep_absent=False)
    counts = C.benchmark_counts(pairs, reports)
    return C.rate_rows(counts, C.DIRECT_RATES)


COMPARISON_RATES_SQL = with_views(SQL_SURE, SQL_NOLINK, SQL_AUTO_LINK, SQL_AUTO_NOLINK) + """,
c AS (SELECT
  (SELECT count(*) FROM sure s JOIN auto_link r ON s.src = r.source_id AND s.idref = r.target_id) AS agreed,
  (SELECT count(*) FROM sure s JOIN auto_link r ON s.src = r.source_id) AS overlap,
  (SELECT count(*) FROM nol n JOIN auto_nolink r ON n.src = r.source_id) AS agreed_nolinks,
  (SELECT count(*) FROM nol n JOIN auto_link r ON n.src = r.source_id) AS contested,
  (SELECT count(*) FROM sure s JOIN auto_nolink r ON s.src = r.source_id) AS false_nolinks,
  (SELECT count(*) FROM auto_link) AS n_link,
  (SELECT count(*) FROM auto_nolink) AS n_nolink),
r AS (
  SELECT 'agreement' AS metric, agreed AS n, overlap AS base FROM c
  UNION ALL SELECT 'divergence', overlap - agreed, overlap FROM c
  UNION ALL SELECT 'nolink_agreement', agreed_nolinks, n_nolink FROM c
  UNION ALL SELECT 'contested', contested, n_link FROM c
  UNION ALL SELECT 'false_nolink', false_nolinks, n_nolink FROM c)
SELECT metric, n, base,
       CASE WHEN base > 0 THEN floor((2000 * n + base) / (2 * base)) / 10 END AS pct
FROM r
"""


def benchmark_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row: partner links against the buckets they land in.  The row is
    computed at once, and an alert is logged when links are unaccounted for."""
    sure, reports, pending = tables(spark, folder, "sure_links", "link_reports", "pending_reports")
    pairs = direct_pairs(sure, None, reports, pending)
    found = reconciliation_row(C.benchmark_counts(pairs, partner_links=sure))
    return spark.createDataFrame([check_reconciliation(found)], found.schema)


def reconciliation_row(counts: DataFrame) -> DataFrame:
    names = ["partner_links", "source_overlap", "false_nolinks", "missed_links", "ignored_manual",
             "leftover_links"]
    wide = counts.groupBy().pivot("set_name", names).agg(F.sum("n"))
    cols = [F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in names]
    out = wide.select(
        cols[0].alias("partner_links"), cols[1].alias("overlap"), cols[2].alias("false_nolinks"),
        cols[3].alias("missed"), cols[4].alias("ignored"), cols[5].alias("leftovers"))
    return out.withColumn("unaccounted", F.col("partner_links") - (
        F.col("overlap") + F.col("false_nolinks") + F.col("missed") + F.col("ignored") + F.col("leftovers")))


BENCHMARK_RECONCILIATION_SQL = with_views(SQL_SURE, SQL_AUTO_LINK, SQL_AUTO_NOLINK, SQL_NON_AUTO) + """,
c AS (SELECT
  (SELECT count(*) FROM sure_links) AS partner_links,
  (SELECT count(*) FROM sure s JOIN auto_link r ON s.src = r.source_id) AS overlap,
  (SELECT count(*) FROM sure s JOIN auto_nolink r ON s.src = r.source_id) AS false_nolinks,
  (SELECT count(*) FROM sure s JOIN pending_reports p ON s.src = p.source_id) AS missed,
  (SELECT count(*) FROM sure s JOIN non_auto r ON s.src = r.source_id) AS ignored,
  (SELECT count(*) FROM sure s WHERE src IS NULL OR (src NOT IN (SELECT source_id FROM link_reports WHERE source_id IS NOT NULL)
      AND src NOT IN (SELECT source_id FROM pending_reports WHERE source_id IS NOT NULL))) AS leftovers)
SELECT *, partner_links - (overlap + false_nolinks + missed + ignored + leftovers) AS unaccounted FROM c
"""


def check_reconciliation(row_df: DataFrame) -> dict:
    """Collect the one reconciliation row and log an alert when some partner
    links are unaccounted for (or counted several times)."""
    row = row_df.first().asDict()
    if row["unaccounted"] != 0:
        log.warning("benchmark reconciliation: %d partner links unaccounted for (%s)",
                    row["unaccounted"], row)
    return row


def agreement_by_instance(spark: SparkSession, folder: str) -> DataFrame:
    """Per matcher instance: automatic links shared with the partner and the
    share pointing to the same target."""
    from linkaudit.operators.progress import agreement_counts
    sure, reports = tables(spark, folder, "sure_links", "link_reports")
    return agreement_counts(auto_links(reports), sure_link_set(sure))


AGREEMENT_BY_INSTANCE_SQL = with_views(SQL_SURE, SQL_AUTO_LINK) + """,
p AS (SELECT nullif(regexp_extract(r.file_name, '[A-Za-z0-9_]+-[A-Za-z0-9_]+'), '') AS instance,
             r.target_id = s.idref AS same
      FROM sure s JOIN auto_link r ON s.src = r.source_id)
SELECT instance, count(*) AS overlap, count(*) FILTER (WHERE same) AS agreed,
       floor((2000 * count(*) FILTER (WHERE same) + count(*)) / (2 * count(*))) / 10 AS pct
FROM p GROUP BY instance
"""


def benchmark_direct_partner(spark: SparkSession, folder: str, out: str | None = None,
                             with_nolinks: bool = True, null_keys_match: bool = False) -> DataFrame:
    """Every bucket row of the direct-partner benchmark.  With
    ``null_keys_match`` links of both sides without a target also agree.

    With ``out`` the job also writes one CSV folder per bucket (``restes``
    only when non-empty), the rates, the ignored-manual count and the
    reconciliation row, and logs an alert when links are unaccounted for.
    """
    sure, nolinks, reports, pending = tables(
        spark, folder, "sure_links", "partner_nolinks", "link_reports", "pending_reports")
    nolinks = nolinks if with_nolinks else None
    pairs = direct_pairs(sure, nolinks, reports, pending)
    buckets = lambda df: C.in_buckets(df, null_keys_match).select(
        "bucket", "source_id", "matcher_target", "partner_target", "target_heading",
        "nomcandidat", "prenomcandidat")
    if out is not None:
        # The pairs are counted while they are written, so they are joined once; the inputs take one narrow scan.
        found = Observation()
        sinks.write_buckets(buckets(C.observe_counts(pairs, found)), f"{out}/buckets", skip_empty=[C.LEFTOVER])
        sizes = {r["set_name"]: r["n"] for r in C.benchmark_counts(None, reports, pending, sure, nolinks).collect()} | found.get
        counts = spark.createDataFrame([*sizes.items()], "set_name string, n long")
        sinks.write_csv(C.rate_rows(counts, C.DIRECT_RATES), f"{out}/rates")
        sinks.write_csv(counts, f"{out}/counts")
        check_reconciliation(reconciliation_row(counts))
        log.info("benchmark counts: %s", sizes)
    return buckets(pairs)


BENCHMARK_DIRECT_PARTNER_SQL = with_views(SQL_SURE, SQL_NOLINK) + """,
m AS (SELECT source_id, target_id, target_heading,
        CASE WHEN decision IS NOT DISTINCT FROM 'auto' AND candidates IS DISTINCT FROM '0' THEN 'auto_link'
             WHEN decision IS NOT DISTINCT FROM 'auto' THEN 'auto_nolink' ELSE 'non_auto' END AS cls
      FROM link_reports
      UNION ALL SELECT source_id, NULL, NULL, 'pending' FROM pending_reports),
p AS (SELECT src, idref AS tgt, nomcandidat, prenomcandidat, 'link' AS kind FROM sure
      UNION ALL SELECT src, NULL, nomcandidat, prenomcandidat, 'nolink' FROM nol),
j AS (SELECT p.*, m.* FROM p LEFT JOIN m ON p.src = m.source_id),
b AS (SELECT CASE
        WHEN cls = 'auto_link' AND kind = 'link' AND target_id = tgt THEN 'communs'
        WHEN cls = 'auto_link' THEN 'divergences'
        WHEN cls = 'auto_nolink' AND kind = 'link' THEN 'divergences-nonalignements'
        WHEN cls = 'auto_nolink' AND kind = 'nolink' THEN 'communs-nonalignements'
        WHEN cls = 'pending' THEN 'manquants'
        WHEN cls IS NULL AND kind = 'link' THEN 'restes' END AS bucket, * FROM j)
SELECT bucket, src AS source_id, target_id AS matcher_target, tgt AS partner_target, target_heading,
       nomcandidat, prenomcandidat
FROM b WHERE bucket IS NOT NULL
"""
