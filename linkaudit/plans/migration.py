"""Where the migration to the registry stands: whether the matcher improves,
what became of every local record, and what the crosswalk partner lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import (
    PLACEHOLDER_TARGET, embedded_source_id, first_digit_run, partner_key, snapshot_of, strip_space,
)
from linkaudit.functions.marc import record_id
from linkaudit.operators import records as RC
from linkaudit.operators.current import keyed_decisions
from linkaudit.operators.decisions import is_auto, is_nolink, manual_decisions
from linkaudit.operators.dedup import first_per_key
from linkaudit.operators.export import export_manual_links, write_partner_export
from linkaudit.plans.common import SQL_INSTANCE, SQL_SURE, tables, with_views
from linkaudit.plans.export import EXPORT_MANUAL_LINKS_SQL
from linkaudit.plans.quality import _sql_strip


def matcher_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Per instance and pair of snapshots: automatic decisions that stayed
    right, were fixed, broke or stayed wrong, by the direct partner's links.

    A decision is right if it links the source to a target that the partner
    links too.  Only sources with partner links count, each compared with its
    nearest older automatic decision."""
    reports, sure = tables(spark, folder, "link_reports", "sure_links")
    known = sure.select(embedded_source_id("id_ec").alias("s"), F.col("idref").alias("t")).where(
        "s is not null and t is not null").distinct()
    last = F.max(F.struct("received_at", "line_no", "file_name", "decision", "target_id", "candidates")).alias("last")
    rows = keyed_decisions(reports).groupBy("instance", "source_id", "snapshot").agg(last).select(
        "instance", "source_id", "snapshot", "last.*").where(is_auto())
    rows = rows.join(known.select("s").distinct(), F.col("source_id") == F.col("s"), "left_semi")
    linked = rows.join(known, (F.col("source_id") == F.col("s")) & (F.col("target_id") == F.col("t")), "left")
    judged = linked.withColumn("right", F.col("t").isNotNull() & ~is_nolink())
    older = Window.partitionBy("instance", "source_id").orderBy("snapshot")
    compared = judged.select("instance", "snapshot", "right", F.lag("snapshot").over(older).alias("snapshot_before"),
                             F.lag("right").over(older).alias("before")).where("snapshot_before is not null")
    return compared.groupBy("instance", "snapshot_before", "snapshot").agg(
        F.count_if(F.expr("before and right")).alias("kept_right"),
        F.count_if(F.expr("not before and right")).alias("fixed"),
        F.count_if(F.expr("before and not right")).alias("broken"),
        F.count_if(F.expr("not before and not right")).alias("kept_wrong"))


MATCHER_REGRESSIONS_SQL = with_views(SQL_SURE) + f""",
k AS (SELECT {SQL_INSTANCE} AS instance, {_sql_strip('source_id')} AS source_id,
             regexp_extract_all(file_name, '[0-9]{{8}}')[-1] AS snapshot, * EXCLUDE (source_id) FROM link_reports),
r AS (SELECT * FROM k WHERE instance IS NOT NULL AND snapshot IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY instance, source_id, snapshot
        ORDER BY received_at DESC NULLS LAST, line_no DESC NULLS LAST, file_name DESC, decision DESC NULLS LAST,
                 target_id DESC NULLS LAST, candidates DESC NULLS LAST) = 1),
j AS (SELECT instance, source_id, snapshot, candidates IS DISTINCT FROM '0'
             AND EXISTS (FROM sure WHERE src = source_id AND idref = target_id) AS ok
      FROM r WHERE decision = 'auto' AND source_id IN (SELECT src FROM sure WHERE src IS NOT NULL AND idref IS NOT NULL)),
c AS (SELECT *, lag(snapshot) OVER w AS snapshot_before, lag(ok) OVER w AS was
      FROM j WINDOW w AS (PARTITION BY instance, source_id ORDER BY snapshot))
SELECT instance, snapshot_before, snapshot, count(*) FILTER (WHERE was AND ok) AS kept_right,
       count(*) FILTER (WHERE NOT was AND ok) AS fixed, count(*) FILTER (WHERE was AND NOT ok) AS broken,
       count(*) FILTER (WHERE NOT was AND NOT ok) AS kept_wrong
FROM c WHERE snapshot_before IS NOT NULL GROUP BY ALL
"""


def migration_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every local record with the state of its newest report row: linked,
    nolink, no_target, pending, or unseen if no report names it."""
    local, reports, pending = tables(spark, folder, "local_records", "link_reports", "pending_reports")
    columns = [strip_space("source_id").alias("source_id"), snapshot_of("file_name").alias("snapshot"),
               "received_at", "line_no", "file_name"]
    seen = reports.select(*columns, F.lit(True).alias("established"), "decision", "target_id", "candidates").unionByName(
        pending.select(*columns, F.lit(False).alias("established")), allowMissingColumns=True)
    newest = F.max(F.struct("snapshot", "established", "received_at", "line_no", "file_name", "decision", "target_id",
                            "candidates")).alias("newest")
    current = seen.where("source_id is not null and snapshot is not null").groupBy("source_id").agg(newest).select(
        "source_id", "newest.*")
    ids = local.select("id").where("id is not null").distinct()
    status = (F.when(F.col("source_id").isNull(), "unseen").when(~F.col("established"), "pending")
              .when(is_nolink(), "nolink")
              .when(F.col("target_id").isNull() | (F.col("target_id") == PLACEHOLDER_TARGET), "no_target")
              .otherwise("linked"))
    return ids.join(current, ids["id"] == current["source_id"], "left").select(
        "id", status.alias("status"), "snapshot", "decision", "target_id")


MIGRATION_STATUS_SQL = f"""
WITH s AS (
  SELECT source_id, file_name, received_at, line_no, 1 AS est, decision, target_id, candidates FROM link_reports
  UNION ALL SELECT source_id, file_name, received_at, line_no, 0, NULL, NULL, NULL FROM pending_reports),
k AS (SELECT * EXCLUDE (source_id), {_sql_strip('source_id')} AS src,
             regexp_extract_all(file_name, '[0-9]{{8}}')[-1] AS snapshot FROM s),
c AS (SELECT * FROM k WHERE src IS NOT NULL AND snapshot IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY src ORDER BY snapshot DESC, est DESC, received_at DESC NULLS LAST,
        line_no DESC NULLS LAST, file_name DESC, decision DESC NULLS LAST, target_id DESC NULLS LAST,
        candidates DESC NULLS LAST) = 1)
SELECT id, CASE WHEN src IS NULL THEN 'unseen' WHEN est = 0 THEN 'pending' WHEN candidates = '0' THEN 'nolink'
                WHEN target_id IS NULL OR target_id = '{PLACEHOLDER_TARGET}' THEN 'no_target' ELSE 'linked' END AS status,
       snapshot, decision, target_id
FROM (SELECT DISTINCT id FROM local_records WHERE id IS NOT NULL) LEFT JOIN c ON id = src
"""


def partner_export_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Manual links in the crosswalk partner's ids, each marked as new to the
    partner, known to it, or different from the partner's own links."""
    reports, crosswalk, partner_links = tables(spark, folder, "link_reports", "crosswalk", "partner_links")
    links = export_manual_links(reports, crosswalk).select("id_rero", "id_idref").where(
        F.col("id_rero").isNotNull() & (F.col("id_idref") != PLACEHOLDER_TARGET)).distinct()
    held = partner_links.select(first_digit_run("rero_id").alias("key"), "idref_id").where("key is not null").groupBy(
        "key").agg(F.array_sort(F.collect_set("idref_id")).alias("held"))
    targets = F.coalesce("held", F.array().cast("array<string>"))
    found = links.join(held, links["id_rero"] == held["key"], "left").withColumn("partner_targets", targets)
    status = (F.when(F.size("partner_targets") == 0, "new")
              .when(F.array_contains("partner_targets", F.col("id_idref")), "known").otherwise("different"))
    return found.select("id_rero", "id_idref", status.alias("status"), "partner_targets")


PARTNER_EXPORT_DELTA_SQL = f"""
WITH e AS (SELECT DISTINCT id_rero, id_idref FROM ({EXPORT_MANUAL_LINKS_SQL})
           WHERE id_rero IS NOT NULL AND id_idref <> '{PLACEHOLDER_TARGET}'),
h AS (SELECT nullif(regexp_extract(rero_id, '[0-9]+'), '') AS k, list_sort(list(DISTINCT idref_id)) AS t
      FROM partner_links WHERE idref_id IS NOT NULL GROUP BY 1)
SELECT id_rero, id_idref, CASE WHEN t IS NULL THEN 'new' WHEN list_contains(t, id_idref) THEN 'known' ELSE 'different' END
         AS status, coalesce(t, []) AS partner_targets
FROM e LEFT JOIN h ON id_rero = k
"""


#: The registry field that holds the name of a record of each kind.
NAME_FIELDS = {"person": "100", "corporate": "110", "meeting": "111"}
_PACKED = r"\$\$([a-z0-9]) ([^$]*)"


def migration_losses(spark: SparkSession, folder: str) -> DataFrame:
    """(id, target_id, code, local_values): subfields of linked local records
    whose registry record has none with that code, to carry them over before
    the local records go.  Only presence counts, not what a subfield says."""
    local, records = tables(spark, folder, "local_records", "authority_records")
    linked = migration_status(spark, folder).where("status = 'linked'").select("id", "target_id")
    text = F.regexp_replace("part.text", r"[,\s\x{85}\x{A0}]+$", "")
    parts = F.arrays_zip(F.regexp_extract_all("subfields_content_for_tag2", F.lit(_PACKED), 1).alias("code"),
                         F.regexp_extract_all("subfields_content_for_tag2", F.lit(_PACKED), 2).alias("text"))
    own = RC.collapse_local_records(local).where("kind is not null").select("id", "kind", F.posexplode(parts).alias("at", "part")) \
        .withColumn("text", text).where("text != ''").groupBy("id", "kind", F.col("part.code").alias("code")).agg(
            F.array_sort(F.collect_list(F.struct("at", "text")))["text"].alias("local_values"))
    # Of the registry records only the codes that hold something are needed.
    filled = lambda field: F.transform(F.filter(field["subfield"], lambda s: strip_space(s["value"]) != ""),
                                       lambda s: F.concat(field["tag"], s["code"]))
    named = F.filter("datafield", lambda field: field["tag"].isin(*NAME_FIELDS.values()))
    held = records.where(RC.has_001()).select("file_name", "record_no", record_id().alias("held_id"), F.array_distinct(F.flatten(
        F.filter(F.transform(named, filled), lambda codes: codes.isNotNull()))).alias("held"))
    held = first_per_key(held, ["held_id"], ["file_name", "record_no"]).select("held_id", "held")
    # Very many records can be linked to one target.
    found = RC.left_lookup(linked, held, "target_id", "held_id", spread_by=["id"]).where("held_id is not null").drop("held_id")
    kinds = F.create_map(*(F.lit(x) for pair in NAME_FIELDS.items() for x in pair))
    return found.join(own, "id").where(~F.array_contains(F.coalesce("held", F.array().cast("array<string>")), F.concat(
        kinds[F.col("kind")], "code"))).select("id", "target_id", "code", "local_values")


MIGRATION_LOSSES_SQL = f"""
WITH l AS (SELECT * FROM ({MIGRATION_STATUS_SQL}) WHERE status = 'linked'),
k AS (SELECT *, CASE file_name WHEN 'local-persons.tsv' THEN '100' WHEN 'local-corporates.tsv' THEN '110'
                               WHEN 'local-meetings.tsv' THEN '111' END AS tag_of FROM local_records WHERE id IS NOT NULL),
c AS (SELECT id, arg_min(tag_of, (file_name, line_no)) FILTER (tag_of IS NOT NULL) AS field,
             arg_min(subfields_content_for_tag2, (file_name, line_no)) FILTER (subfields_content_for_tag2 IS NOT NULL) AS packed
      FROM k GROUP BY id),
s AS (SELECT id, field, unnest(regexp_extract_all(packed, '\\$\\$[a-z0-9] [^$]*')) AS part,
             generate_subscripts(regexp_extract_all(packed, '\\$\\$[a-z0-9] [^$]*'), 1) AS pos FROM c WHERE field IS NOT NULL),
v AS (SELECT id, field, part[3] AS code, list(regexp_replace(part[5:], '[,\\s\\x{{85}}\\x{{A0}}]+$', '') ORDER BY pos) AS local_values
      FROM s WHERE regexp_replace(part[5:], '[,\\s\\x{{85}}\\x{{A0}}]+$', '') <> '' GROUP BY ALL),
r AS (SELECT {_sql_strip("replace(list_filter(controlfield, lambda f: f.tag = '001')[1].value, '(IDREF)', '')")} AS rid, datafield
      FROM authority_records WHERE len(list_filter(controlfield, lambda f: f.tag = '001')) > 0
      QUALIFY row_number() OVER (PARTITION BY rid ORDER BY file_name, record_no) = 1),
h AS (SELECT rid, d.tag AS tag, unnest(d.subfield) AS sub FROM (SELECT rid, unnest(datafield) AS d FROM r))
SELECT l.id, l.target_id, code, local_values FROM l JOIN v USING (id) JOIN r ON l.target_id = rid
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.rid = l.target_id AND h.tag = v.field AND h.sub.code = v.code
                                    AND {_sql_strip('h.sub.value')} <> '')
"""


def export_corrections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(id_rero, id_idref, action, source_ids): manual links in the crosswalk
    partner's ids that a new delivery of the crosswalk changes.  A pair that no
    local id gives any more is to be withdrawn, a new one to be sent;
    ``source_ids`` are the local ids that give it.  With ``out`` one export per
    action is written."""
    reports, crosswalk, update = tables(spark, folder, "link_reports", "crosswalk", "crosswalk_update")
    after = update.unionByName(crosswalk.join(update.select("id").distinct(), "id", "left_anti").select(*update.columns))
    walk = lambda df, side: df.select("id", partner_key("id_rero", "id_rero_a").alias("id_rero"), F.lit(side).alias("side"))
    links = manual_decisions(reports).where(F.col("target_id") != PLACEHOLDER_TARGET).select("source_id", F.col("target_id").alias("id_idref"))
    both = walk(crosswalk, "withdraw").unionAll(walk(after, "send")).where("id_rero is not null").distinct()
    found = links.distinct().join(both, F.col("source_id") == F.col("id")).groupBy("id_rero", "id_idref").agg(
        F.min("side").alias("action"), F.max("side").alias("other"), F.array_sort(F.collect_set("source_id")).alias("source_ids"))
    found = found.where("action = other").select("id_rero", "id_idref", "action", "source_ids")
    if out is not None:
        write_partner_export(found.select(F.col("action").alias("report"), "id_rero", "id_idref", F.lit("").alias("type")), out)
    return found


EXPORT_CORRECTIONS_SQL = f"""
WITH u AS (SELECT id, id_rero, id_rero_a FROM crosswalk_update
           UNION ALL SELECT id, id_rero, id_rero_a FROM crosswalk WHERE id NOT IN (SELECT id FROM crosswalk_update WHERE id IS NOT NULL)),
w AS (SELECT 'withdraw' AS side, id, id_rero, id_rero_a FROM crosswalk UNION ALL SELECT 'send', * FROM u),
p AS (SELECT DISTINCT side, nullif(regexp_extract(coalesce(w.id_rero, w.id_rero_a), '[0-9]+'), '') AS id_rero,
             r.target_id AS id_idref, r.source_id
      FROM link_reports r JOIN w ON r.source_id = w.id WHERE r.decision = 'manuel' AND r.target_id <> '{PLACEHOLDER_TARGET}')
SELECT id_rero, id_idref, min(side) AS action, list_sort(list(DISTINCT source_id)) AS source_ids
FROM p WHERE id_rero IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT side) = 1
"""
