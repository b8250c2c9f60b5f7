"""Review audit: human review decisions against the matcher's automatic links
and against the links that matcher and direct partner agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.operators import compare as C
from linkaudit.operators import review as R
from linkaudit.operators.decisions import auto_links
from linkaudit.operators.links import nolink_set, priority_union, sure_link_set
from linkaudit.plans.common import SQL_AUTO_LINK, SQL_AUTO_NOLINK, SQL_NOLINK, SQL_SURE, tables, with_views
from linkaudit.sources import sinks
from linkaudit.sources.tables import table_path

SQL_CLEAN = ("regexp_replace(regexp_replace({c}, '[\\x{{2000}}-\\x{{206F}}\\x{{2E00}}-\\x{{2E7F}}\\x{{3000}}-\\x{{303F}}]', '', 'g'), "
             "'^[\\s\\x{{85}}\\x{{A0}}\\x{{1C}}-\\x{{1F}}]+|[\\s\\x{{85}}\\x{{A0}}\\x{{1C}}-\\x{{1F}}]+$', '', 'g')")


def _clean_sql(c: str) -> str:
    return SQL_CLEAN.format(c=c)


SQL_REVIEW_SPLIT = f"""rv AS (SELECT *, CASE
      WHEN tgt IS NOT NULL AND tgt <> '"loc-nz-auth-none"' THEN 'link'
      WHEN tgt IS NULL AND decision IS DISTINCT FROM 'auto' THEN 'nolink' END AS part
    FROM (SELECT *, {_clean_sql('source_id')} AS src, {_clean_sql('target_id')} AS tgt FROM review_decisions))"""


def clean_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows with cleaned source and target ids."""
    (review,) = tables(spark, folder, "review_decisions")
    return R.clean_review_ids(review).select("file_name", "line_no", "source_id", "target_id")


CLEAN_REVIEW_IDS_SQL = f"""
SELECT file_name, line_no, {_clean_sql('source_id')} AS source_id, {_clean_sql('target_id')} AS target_id
FROM review_decisions
"""


def split_review_set(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned review rows split into reviewed links and reviewed no-links."""
    (review,) = tables(spark, folder, "review_decisions")
    return R.split_review_set(review).select(
        "part", "file_name", "line_no", "source_id", "target_id", "decision", "reviewer")


SPLIT_REVIEW_SET_SQL = with_views(SQL_REVIEW_SPLIT) + """
SELECT part, file_name, line_no, src AS source_id, tgt AS target_id, decision, reviewer
FROM rv WHERE part IS NOT NULL
"""


def _auto_reference(reports: DataFrame) -> DataFrame:
    return auto_links(reports).select(
        "source_id", F.col("target_id").alias("ref_target"), "source_heading", "target_heading")


def review_against_auto(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reviewed decisions against automatic links: confirmed, different
    target, and reviewed no-links the matcher linked."""
    review, reports = tables(spark, folder, "review_decisions", "link_reports")
    pairs = R.review_pairs(_auto_reference(reports), review)
    result = pairs.select(
        "bucket", "source_id", F.col("ref_target").alias("matcher_target"), "review_target",
        "source_heading", "target_heading", "review_target_heading", "review_decision", "reviewer")
    if out is not None:
        _write_review(result, R.review_rates(pairs, review), out)
    return result


def _write_review(result: DataFrame, rates: DataFrame, out: str) -> None:
    sinks.write_categories(result, f"{out}/buckets", [R.CONFIRMED, R.DIVERGENT, R.CONTRADICTED], "bucket")
    rates.write.mode("overwrite").option("header", True).csv(f"{out}/rates")


REVIEW_AGAINST_AUTO_SQL = with_views(SQL_REVIEW_SPLIT, SQL_AUTO_LINK) + """
SELECT CASE WHEN part = 'nolink' THEN 'nolink_contradicted'
            WHEN a.target_id = rv.tgt THEN 'confirmed' ELSE 'divergent' END AS bucket,
       rv.src AS source_id, a.target_id AS matcher_target, rv.tgt AS review_target,
       a.source_heading, a.target_heading, rv.target_heading AS review_target_heading,
       rv.decision AS review_decision, rv.reviewer
FROM rv JOIN auto_link a ON rv.src = a.source_id
WHERE part IS NOT NULL
"""


def consensus_of(sure: DataFrame, exp: DataFrame, reports: DataFrame) -> DataFrame:
    """Links on which the automatic pass and the merged partner agree."""
    partner = priority_union(sure, exp).select(
        F.col("source_id").alias("p_source"), F.col("target_id").alias("p_target"),
        "nomcandidat", "prenomcandidat")
    auto = auto_links(reports).select("source_id", "target_id", "target_heading")
    joined = auto.join(partner, (auto["source_id"] == partner["p_source"])
                       & (auto["target_id"] == partner["p_target"]), "inner")
    return joined.select("source_id", "target_id", "target_heading", "nomcandidat", "prenomcandidat")


def _consensus_inputs(folder: str) -> list[str]:
    return [table_path(folder, name) for name in ("sure_links", "experimental_links", "link_reports")]


def consensus_links(spark: SparkSession, folder: str, store: str | None = None,
                    refresh: bool = False) -> DataFrame:
    """The consensus link set; with ``store`` it is kept as a table and reused
    while its inputs stay the same, unless ``refresh`` is asked."""
    sure, exp, reports = tables(spark, folder, "sure_links", "experimental_links", "link_reports")
    if store is None:
        return consensus_of(sure, exp, reports)
    return sinks.materialize(spark, store, lambda: consensus_of(sure, exp, reports), refresh, inputs=_consensus_inputs(folder))


SQL_PRIORITY = """pu AS (
  WITH c AS (
    SELECT nullif(regexp_extract(id_ec, '[0-9]{18}'), '') AS source_id, idref AS target_id, nomcandidat,
           prenomcandidat, 1 AS rnk, file_name, line_no FROM sure_links
    UNION ALL
    SELECT auth_id, idref_candidat, appellation_idref, NULL, 2, file_name, line_no FROM experimental_links)
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY rnk, file_name, line_no) AS rn
                 FROM c WHERE source_id IS NOT NULL) WHERE rn = 1)"""

SQL_CONSENSUS = """cons AS (SELECT a.source_id, a.target_id, a.target_heading, pu.nomcandidat, pu.prenomcandidat
  FROM auto_link a JOIN pu ON a.source_id = pu.source_id AND a.target_id = pu.target_id)"""

CONSENSUS_LINKS_SQL = with_views(SQL_AUTO_LINK, SQL_PRIORITY, SQL_CONSENSUS) + "SELECT * FROM cons"


def review_against_consensus(spark: SparkSession, folder: str, consensus: DataFrame | None = None,
                             out: str | None = None) -> DataFrame:
    """Reviewed decisions against the consensus links (built here unless a
    stored consensus table is given)."""
    review, sure, exp, reports = tables(
        spark, folder, "review_decisions", "sure_links", "experimental_links", "link_reports")
    if consensus is None:
        consensus = consensus_of(sure, exp, reports)
    consensus = _normalise_consensus(consensus)
    reference = consensus.select("source_id", F.col("target_id").alias("ref_target"), "nomcandidat")
    pairs = R.review_pairs(reference, review)
    result = pairs.select(
        "bucket", "source_id", F.col("ref_target").alias("consensus_target"), "review_target", "nomcandidat",
        "review_target_heading", "review_decision", "reviewer")
    if out is not None:
        _write_review(result, R.review_rates(pairs, review), out)
    return result


def _normalise_consensus(consensus: DataFrame) -> DataFrame:
    """Accept a consensus in link shape or in the delivered layout
    (``source``, ``cible``, ``NOMCANDIDAT`` ...)."""
    names = {c.lower(): c for c in consensus.columns}
    if "source_id" in names:
        return consensus
    mapping = {"source": "source_id", "cible": "target_id", "nomcandidat": "nomcandidat",
               "prenomcandidat": "prenomcandidat", "forme principale cible": "target_heading"}
    return consensus.select(*[F.col(f"`{names[k]}`").alias(v) for k, v in mapping.items() if k in names])


REVIEW_AGAINST_CONSENSUS_SQL = with_views(SQL_AUTO_LINK, SQL_PRIORITY, SQL_CONSENSUS, SQL_REVIEW_SPLIT) + """
SELECT CASE WHEN part = 'nolink' THEN 'nolink_contradicted'
            WHEN c.target_id = rv.tgt THEN 'confirmed' ELSE 'divergent' END AS bucket,
       rv.src AS source_id, c.target_id AS consensus_target, rv.tgt AS review_target, c.nomcandidat,
       rv.target_heading AS review_target_heading, rv.decision AS review_decision, rv.reviewer
FROM rv JOIN cons c ON rv.src = c.source_id
WHERE part IS NOT NULL
"""


def reviewer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: how often reviewed links confirm the automatic link."""
    review, reports = tables(spark, folder, "review_decisions", "link_reports")
    return R.reviewer_agreement(auto_links(reports), review)


REVIEWER_AGREEMENT_SQL = with_views(SQL_REVIEW_SPLIT, SQL_AUTO_LINK) + """
SELECT rv.reviewer, count(*) AS overlap, count(*) FILTER (WHERE a.target_id = rv.tgt) AS confirmed,
       floor((2000 * count(*) FILTER (WHERE a.target_id = rv.tgt) + count(*)) / (2 * count(*))) / 10 AS pct
FROM rv JOIN auto_link a ON rv.src = a.source_id
WHERE part = 'link'
GROUP BY rv.reviewer
"""


def merged_partner_pairs(sure: DataFrame, exp: DataFrame, nolinks: DataFrame, reports: DataFrame) -> DataFrame:
    """The merged partner links and the partner's refusals paired with the
    matcher's automatic decisions on the same source.

    Automatic no-links are held against every line of the sure links only,
    since an experimental link is too weak to call one false."""
    merged = priority_union(sure, exp).withColumnRenamed("target_id", "partner_target").where("source_id is not null")
    columns = ["source_id", "partner_target", "nomcandidat", "prenomcandidat"]
    links = merged.select(*columns, F.lit("auto_link").alias("against")).unionByName(
        sure_link_set(sure).select(*columns, F.lit("auto_nolink").alias("against")))
    pairs = C.pair(C.partner_side(links, nolink_set(nolinks)),
                   C.matcher_side(reports, classes=("auto_link", "auto_nolink")), keep_absent=False)
    return pairs.where("against is null or against = matcher")


def benchmark_merged_partner(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Automatic decisions against the direct partner's merged links and
    refusals, in the buckets of the partner benchmarks.  With ``out`` one table
    per bucket and the rates are written."""
    sure, exp, nolinks, reports = tables(
        spark, folder, "sure_links", "experimental_links", "partner_nolinks", "link_reports")
    pairs = merged_partner_pairs(sure, exp, nolinks, reports)
    buckets = pairs.select(C.bucket_of().alias("bucket"), "source_id", "matcher_target", "partner_target",
                           "target_heading", "nomcandidat", "prenomcandidat")
    if out is not None:
        sinks.write_buckets(buckets, f"{out}/buckets")
        sinks.write_csv(C.rate_rows(C.benchmark_counts(pairs, reports), C.DIRECT_RATES), f"{out}/rates")
    return buckets


BENCHMARK_MERGED_PARTNER_SQL = with_views(SQL_SURE, SQL_NOLINK, SQL_AUTO_LINK, SQL_AUTO_NOLINK, SQL_PRIORITY) + """
SELECT CASE WHEN r.target_id = p.target_id THEN 'communs' ELSE 'divergences' END AS bucket, r.source_id,
       r.target_id AS matcher_target, p.target_id AS partner_target, r.target_heading, p.nomcandidat, p.prenomcandidat
FROM pu p JOIN auto_link r ON p.source_id = r.source_id
UNION ALL SELECT 'divergences', r.source_id, r.target_id, NULL, r.target_heading, n.nomcandidat, n.prenomcandidat
FROM nol n JOIN auto_link r ON n.src = r.source_id
UNION ALL SELECT 'communs-nonalignements', r.source_id, r.target_id, NULL, r.target_heading, n.nomcandidat, n.prenomcandidat
FROM nol n JOIN auto_nolink r ON n.src = r.source_id
UNION ALL SELECT 'divergences-nonalignements', r.source_id, r.target_id, s.idref, r.target_heading, s.nomcandidat,
                 s.prenomcandidat
FROM sure s JOIN auto_nolink r ON s.src = r.source_id
"""


def consensus_audit(spark: SparkSession, folder: str, out: str | None = None,
                    refresh: bool = False) -> DataFrame:
    """Three comparisons in one table.

    ``comparison`` is 'partner' (matcher against the merged partner, refusals
    included, in the buckets of the partner benchmarks), 'review_auto'
    (reviews against automatic links) or 'review_consensus' (reviews against
    links that matcher and partner agree on).  Columns of a side that takes
    no part are null.  With ``out`` the consensus is stored under ``out`` and
    reused on later runs unless ``refresh``; bucket tables and rates of each
    comparison are written beside it.
    """
    review, sure, exp, nolinks, reports = tables(
        spark, folder, "review_decisions", "sure_links", "experimental_links", "partner_nolinks", "link_reports")
    if out is not None:
        consensus = sinks.materialize(spark, f"{out}/consensus", lambda: consensus_of(sure, exp, reports), refresh,
                                      inputs=_consensus_inputs(folder))
    else:
        consensus = consensus_of(sure, exp, reports)
    against_auto = R.review_pairs(_auto_reference(reports), review)
    against_cons = R.review_pairs(
        consensus.select("source_id", F.col("target_id").alias("ref_target"), "nomcandidat"), review)
    pairs = merged_partner_pairs(sure, exp, nolinks, reports)
    against_partner = pairs.withColumn("bucket", C.bucket_of()).where(F.col("bucket").isNotNull()).select(
        "bucket", "source_id", "matcher_target", "partner_target")
    reviewed = ["review_target", "review_decision", "reviewer"]
    matcher_target = F.col("ref_target").alias("matcher_target")
    result = (against_partner.select(F.lit("partner").alias("comparison"), "*")
              .unionByName(against_auto.select(F.lit("review_auto").alias("comparison"), "bucket", "source_id",
                                               matcher_target, *reviewed), allowMissingColumns=True)
              .unionByName(against_cons.select(F.lit("review_consensus").alias("comparison"), "bucket", "source_id",
                                               matcher_target, F.col("ref_target").alias("partner_target"),
                                               *reviewed), allowMissingColumns=True))
    if out is not None:
        sinks.write_buckets(against_partner, f"{out}/against_partner/buckets")
        C.rate_rows(C.benchmark_counts(pairs, reports), C.DIRECT_RATES).write.mode("overwrite").option(
            "header", True).csv(f"{out}/against_partner/rates")
        _write_review(against_auto.drop("part"), R.review_rates(against_auto, review), f"{out}/against_auto")
        _write_review(against_cons.drop("part"), R.review_rates(against_cons, review), f"{out}/against_consensus")
    return result
