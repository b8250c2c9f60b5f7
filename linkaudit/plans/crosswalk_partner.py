"""Benchmarks against the crosswalk partner (links translated to local ids)
and against the direct partner's experimental links."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkaudit.operators import compare as C
from linkaudit.operators.links import experimental_link_set, translate_partner_ids
from linkaudit.plans.common import tables
from linkaudit.sources import sinks

log = logging.getLogger(__name__)

CROSSWALK_RATES = [
    ("agreement", "agreed_links", "source_overlap"),
    ("divergence", "divergent_links", "source_overlap"),
]


def _write_outputs(pairs: DataFrame, columns: list[str], out: str, inputs: dict[str, DataFrame],
                   null_keys_match: bool = False) -> None:
    """Write the buckets; their rates come from counts taken on the way."""
    found = Observation()
    sinks.write_buckets(C.in_buckets(C.observe_counts(pairs, found), null_keys_match).select(*columns), f"{out}/buckets")
    counts = C.observed_counts(pairs.sparkSession, found)
    sinks.write_csv(C.rate_rows(counts, CROSSWALK_RATES), f"{out}/rates")
    # Stored tables are counted from their footers.
    log.info("input and set counts: %s", {name: df.count() for name, df in inputs.items()} | found.get)


def crosswalk_pairs(partner_links: DataFrame, crosswalk: DataFrame, reports: DataFrame, pending: DataFrame,
                    null_keys_match: bool = False) -> DataFrame:
    """The crosswalk partner's links, by local id, paired with automatic
    decisions and pending records."""
    partner = translate_partner_ids(partner_links, crosswalk, null_keys_match).select(
        "source_id", F.col("target_id").alias("partner_target"), "main_form")
    return C.pair(C.partner_side(partner), automatic_side(reports, pending), keep_absent=False)


def automatic_side(reports: DataFrame, pending: DataFrame) -> DataFrame:
    return C.matcher_side(reports.where(F.col("decision") == "auto"), pending)


def benchmark_crosswalk_partner(spark: SparkSession, folder: str, out: str | None = None,
                                null_keys_match: bool = False) -> DataFrame:
    """Bucket rows comparing automatic decisions and pending records with
    the crosswalk partner's translated links; with ``out``, also writes one
    CSV per bucket, the agreement and divergence rates, and logs counts.

    ``null_keys_match`` lets null partner numbers and null targets match each
    other, as tools that join nulls do; lines without a number then match each
    with each, which can be very many rows."""
    reports, pending, partner_links, crosswalk = tables(
        spark, folder, "link_reports", "pending_reports", "partner_links", "crosswalk")
    pairs = crosswalk_pairs(partner_links, crosswalk, reports, pending, null_keys_match)
    columns = ["bucket", "source_id", "matcher_target", "partner_target", "target_heading", "main_form"]
    if out is not None:
        _write_outputs(pairs, columns, out, {"reports": reports, "pending": pending,
                                             "partner_links": partner_links, "crosswalk": crosswalk}, null_keys_match)
    return C.in_buckets(pairs, null_keys_match).select(*columns)


BENCHMARK_CROSSWALK_PARTNER_SQL = """
WITH p0 AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY rero_id ORDER BY file_name, line_no) AS rn FROM partner_links)
  WHERE rn = 1),
c AS (SELECT *, nullif(regexp_extract(coalesce(id_rero, id_rero_a), '[0-9]+'), '') AS k FROM crosswalk),
p AS (SELECT c.id AS src, p0.idref_id AS tgt, c.main_form
      FROM p0 JOIN c ON nullif(regexp_extract(p0.rero_id, '[0-9]+'), '') = c.k),
m AS (SELECT source_id, target_id, target_heading,
        CASE WHEN candidates IS DISTINCT FROM '0' THEN 'auto_link' ELSE 'auto_nolink' END AS cls
      FROM link_reports WHERE decision = 'auto'
      UNION ALL SELECT source_id, NULL, NULL, 'pending' FROM pending_reports)
SELECT CASE WHEN cls = 'auto_link' AND m.target_id = p.tgt THEN 'communs'
            WHEN cls = 'auto_link' THEN 'divergences'
            WHEN cls = 'auto_nolink' THEN 'divergences-nonalignements'
            ELSE 'manquants' END AS bucket,
       p.src AS source_id, m.target_id AS matcher_target, p.tgt AS partner_target, m.target_heading, p.main_form
FROM p JOIN m ON p.src = m.source_id
"""


def benchmark_experimental_partner(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bucket rows comparing matcher decisions with the experimental links,
    one line per distinct pair, without refusals; with ``out``, also writes
    one CSV per bucket and the agreement and divergence rates."""
    reports, pending, exp = tables(spark, folder, "link_reports", "pending_reports", "experimental_links")
    partner = experimental_link_set(exp).select("source_id", "partner_target", "appellation_idref")
    pairs = C.pair(C.partner_side(partner), C.matcher_side(reports, pending), keep_absent=True)
    columns = ["bucket", "source_id", "matcher_target", "partner_target", "source_heading", "target_heading",
               "appellation_idref"]
    if out is not None:
        _write_outputs(pairs, columns, out, {"reports": reports, "pending": pending, "experimental": exp})
    return C.in_buckets(pairs).select(*columns)


BENCHMARK_EXPERIMENTAL_PARTNER_SQL = """
WITH p AS (SELECT auth_id AS src, idref_candidat AS tgt, appellation_idref FROM (
  SELECT *, row_number() OVER (PARTITION BY auth_id, idref_candidat ORDER BY file_name, line_no) AS rn
  FROM experimental_links) WHERE rn = 1),
m AS (SELECT source_id, target_id, source_heading, target_heading,
        CASE WHEN decision IS NOT DISTINCT FROM 'auto' AND candidates IS DISTINCT FROM '0' THEN 'auto_link'
             WHEN decision IS NOT DISTINCT FROM 'auto' THEN 'auto_nolink' ELSE 'non_auto' END AS cls
      FROM link_reports
      UNION ALL SELECT source_id, NULL, source_heading, NULL, 'pending' FROM pending_reports),
j AS (SELECT CASE WHEN cls = 'auto_link' AND m.target_id = p.tgt THEN 'communs'
            WHEN cls = 'auto_link' THEN 'divergences'
            WHEN cls = 'auto_nolink' THEN 'divergences-nonalignements'
            WHEN cls = 'pending' THEN 'manquants'
            WHEN cls IS NULL THEN 'restes' END AS bucket, *
      FROM p LEFT JOIN m ON p.src = m.source_id)
SELECT bucket, src AS source_id, target_id AS matcher_target, tgt AS partner_target, source_heading,
       target_heading, appellation_idref
FROM j WHERE bucket IS NOT NULL
"""
