"""Follow-up lists for the people who run the audit: what changed between
snapshots, who reviewed how much, and crosswalk ids to clean before export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import instance_of, partner_key, strip_space
from linkaudit.operators.current import keyed_decisions
from linkaudit.operators.decisions import auto_links, manual_decisions
from linkaudit.operators.review import split_review_set
from linkaudit.plans.common import SQL_AUTO_LINK, SQL_INSTANCE, tables, with_views
from linkaudit.plans.quality import _sql_strip
from linkaudit.plans.review import SQL_REVIEW_SPLIT


def decision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions and targets that differ from the nearest older snapshot with
    the same instance and source, to follow how the matcher drifts.  Repeated
    rows of a snapshot are first reduced to the last one received, so a window
    never holds more rows than there are snapshots."""
    (reports,) = tables(spark, folder, "link_reports")
    last = F.max(F.struct("received_at", "line_no", "file_name", "decision", "target_id")).alias("last")
    rows = keyed_decisions(reports).groupBy("instance", "source_id", "snapshot").agg(last).select(
        "instance", "source_id", "snapshot", "last.decision", "last.target_id")
    older = Window.partitionBy("instance", "source_id").orderBy("snapshot")
    compared = rows.select("*", *[F.lag(c).over(older).alias(name) for c, name in (
        ("snapshot", "snapshot_before"), ("decision", "decision_before"), ("target_id", "target_before"))])
    return compared.where(F.col("snapshot_before").isNotNull()).select(
        "instance", "source_id", "snapshot", "snapshot_before", "decision_before", "decision", "target_before",
        "target_id", (~F.col("decision").eqNullSafe(F.col("decision_before"))).alias("decision_changed"),
        (~F.col("target_id").eqNullSafe(F.col("target_before"))).alias("target_changed"),
    ).where("decision_changed or target_changed")


DECISION_CHANGES_SQL = f"""
WITH k AS (
  SELECT {SQL_INSTANCE} AS instance, {_sql_strip('source_id')} AS source_id,
         regexp_extract_all(file_name, '[0-9]{{8}}')[-1] AS snapshot, received_at, line_no, file_name, decision, target_id
  FROM link_reports),
r AS (SELECT * FROM k WHERE instance IS NOT NULL AND snapshot IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY instance, source_id, snapshot
        ORDER BY received_at DESC NULLS LAST, line_no DESC NULLS LAST, file_name DESC,
                 decision DESC NULLS LAST, target_id DESC NULLS LAST) = 1),
c AS (SELECT *, lag(snapshot) OVER w AS s, lag(decision) OVER w AS d, lag(target_id) OVER w AS t
      FROM r WINDOW w AS (PARTITION BY instance, source_id ORDER BY snapshot))
SELECT instance, source_id, snapshot, s AS snapshot_before, d AS decision_before, decision, t AS target_before, target_id,
       decision IS DISTINCT FROM d AS decision_changed, target_id IS DISTINCT FROM t AS target_changed
FROM c WHERE s IS NOT NULL AND (decision IS DISTINCT FROM d OR target_id IS DISTINCT FROM t)
"""


def reviewer_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer and instance: sources decided by hand, links reviewed, and
    reviewed links that the matcher also made, to plan review effort."""
    reports, review = tables(spark, folder, "link_reports", "review_decisions")
    who = ["reviewer", instance_of("file_name").alias("instance")]
    manual = manual_decisions(reports).select(*who, strip_space("source_id").alias("source_id")).distinct()
    reviewed = split_review_set(review).where("part = 'link'").select(*who, "source_id", "target_id").distinct()
    auto = auto_links(reports).select(F.col("source_id").alias("s"), F.col("target_id").alias("t")).distinct()
    checked = reviewed.join(auto, (reviewed["source_id"] == auto["s"]) & (reviewed["target_id"] == auto["t"]), "left")
    zero, one = F.lit(0), F.lit(1)
    found = manual.select("reviewer", "instance", F.col("source_id").isNotNull().cast("int").alias("m"),
                          zero.alias("r"), zero.alias("c")).unionByName(
        checked.select("reviewer", "instance", zero.alias("m"), one.alias("r"),
                       F.col("s").isNotNull().cast("int").alias("c")))
    return found.groupBy("reviewer", "instance").agg(
        F.sum("m").alias("manual_decisions"), F.sum("r").alias("reviewed_links"), F.sum("c").alias("confirmed_links"))


REVIEWER_WORKLOAD_SQL = with_views(SQL_REVIEW_SPLIT, SQL_AUTO_LINK) + f""",
m AS (SELECT reviewer, {SQL_INSTANCE} AS instance, count(DISTINCT {_sql_strip('source_id')}) AS n
      FROM link_reports WHERE decision = 'manuel' GROUP BY ALL),
l AS (SELECT DISTINCT reviewer, {SQL_INSTANCE} AS instance, src, tgt FROM rv WHERE part = 'link'),
r AS (SELECT reviewer, instance, count(*) AS n,
             count(*) FILTER (WHERE EXISTS (FROM auto_link a WHERE a.source_id = src AND a.target_id = tgt)) AS c
      FROM l GROUP BY ALL)
SELECT coalesce(m.reviewer, r.reviewer) AS reviewer, coalesce(m.instance, r.instance) AS instance,
       coalesce(m.n, 0) AS manual_decisions, coalesce(r.n, 0) AS reviewed_links, coalesce(r.c, 0) AS confirmed_links
FROM m FULL JOIN r ON m.reviewer IS NOT DISTINCT FROM r.reviewer AND m.instance IS NOT DISTINCT FROM r.instance
"""


def crosswalk_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Local ids whose lines in both crosswalk deliveries name different
    partner keys or headings."""
    first, update = tables(spark, folder, "crosswalk", "crosswalk_update")
    columns = ["id", partner_key("id_rero", "id_rero_a").alias("partner_key"), "main_form"]
    lines = first.select(*columns).unionByName(update.select(*columns)).where(F.col("id").isNotNull())
    found = lines.groupBy("id").agg(
        F.array_sort(F.collect_set("partner_key")).alias("partner_keys"),
        F.array_sort(F.collect_set("main_form")).alias("headings"), F.count(F.lit(1)).alias("n_lines"))
    return found.where((F.size("partner_keys") > 1) | (F.size("headings") > 1))


CROSSWALK_CONFLICTS_SQL = """
WITH l AS (SELECT id, nullif(regexp_extract(coalesce(id_rero, id_rero_a), '[0-9]+'), '') AS k, main_form AS h
           FROM (SELECT id, id_rero, id_rero_a, main_form FROM crosswalk
                 UNION ALL SELECT id, id_rero, id_rero_a, main_form FROM crosswalk_update)),
g AS (SELECT id, coalesce(list_sort(list(DISTINCT k) FILTER (WHERE k IS NOT NULL)), []) AS partner_keys,
             coalesce(list_sort(list(DISTINCT h) FILTER (WHERE h IS NOT NULL)), []) AS headings, count(*) AS n_lines
      FROM l WHERE id IS NOT NULL GROUP BY id)
SELECT * FROM g WHERE len(partner_keys) > 1 OR len(headings) > 1
"""
