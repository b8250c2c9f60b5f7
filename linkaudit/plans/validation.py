"""Validation of automatic links: registry and local records are extracted,
deduplicated and attached to in-scope links, then every check runs as one
projection and the results are folded into a verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import instance_of
from linkaudit.functions.marc import json_has_tag
from linkaudit.functions.rates import percent_whole
from linkaudit.functions.text import DISTANCE_LIMIT, dates_conflict, life_dates, min_pair_distance, numbers_overlap
from linkaudit.operators.joins import hot_keys
from linkaudit.operators import records as RC
from linkaudit.operators import rules as RU
from linkaudit.operators.decisions import AUTO, in_scope
from linkaudit.plans.common import tables
from linkaudit.sources import sinks
from linkaudit.sources.tables import table_path

ANNOTATED_COLUMNS = ["file_name", "line_no", "source_id", "target_id", "decision", "in_scope",
                     "verdict", "distance", "findings"]


# ---------------------------------------------------------------- registry records

def person_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Person heading subfields of every registry record."""
    (records,) = tables(spark, folder, "authority_records")
    return RC.person_authorities(records)


def corporate_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Corporate and meeting subfield lists of every registry record."""
    (records,) = tables(spark, folder, "authority_records")
    return RC.corporate_authorities(records)


def gather_target_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Registry lists compared by the meeting and corporate checks."""
    (records,) = tables(spark, folder, "authority_records")
    return RC.gather_target_fields(RC.corporate_authorities(records))


def dedup_authority_records(spark: SparkSession, folder: str) -> DataFrame:
    """One registry record per id, the first in dump order."""
    (records,) = tables(spark, folder, "authority_records")
    keyed = records.where(RC.has_001()).select(
        F.col("file_name"), "record_no", RC.M.record_id().alias("id"))
    return RC.first_per_key(keyed, ["id"], ["file_name", "record_no"]).select("id", "file_name", "record_no")


def _registry(records: DataFrame, count_as: str | None = None) -> DataFrame:
    return RC.dedup_registry(RC.registry_extract(records), count_as=count_as)


def ingest_authority_records(spark: SparkSession, folder: str, store: str | None = None,
                             refresh: bool = False, delivery: str | None = None) -> DataFrame:
    """The deduplicated registry extract; with ``store`` it is stored and
    reused while the registry records stay the same, unless ``refresh`` is
    asked.  ``delivery`` names a folder of delivered files to load into
    ``folder`` first."""
    (records,) = tables(spark, folder, "authority_records", delivery=delivery)

    def build():
        return _registry(records, count_as="n_copies").select(
            "id", "a100", "b100", "c100", "d100", "tags", "n_copies")

    return build() if store is None else sinks.materialize(
        spark, store, build, refresh, inputs=[table_path(folder, "authority_records")])


# ---------------------------------------------------------------- local records

def person_subfields(spark: SparkSession, folder: str) -> DataFrame:
    """Packed local person subfields parsed into name, numeration, title, dates."""
    (local,) = tables(spark, folder, "local_records")
    return RC.person_subfields(local)


def meeting_subfields(spark: SparkSession, folder: str) -> DataFrame:
    """Packed local meeting and corporate subfields parsed into lists."""
    (local,) = tables(spark, folder, "local_records")
    return RC.meeting_subfields(local)


def collapse_local_records(spark: SparkSession, folder: str) -> DataFrame:
    """One local record per id, first non-null value of each column."""
    (local,) = tables(spark, folder, "local_records")
    return RC.collapse_local_records(local)


def ingest_local_records(spark: SparkSession, folder: str, store: str | None = None,
                         refresh: bool = False, delivery: str | None = None) -> DataFrame:
    """Collapsed local records with parsed person subfields; with ``store``
    written as a table keyed by id and reused while the local records stay the
    same, unless ``refresh``.  ``delivery`` names a folder of delivered files
    to load into ``folder`` first."""
    (local,) = tables(spark, folder, "local_records", delivery=delivery)

    def build():
        return RC.local_extract(RC.collapse_local_records(local)).select(
            "id", "kind", "repo_id", "tag", "subfields_content_for_tag2", "a100", "b100", "c100", "d100")

    return build() if store is None else sinks.materialize(
        spark, store, build, refresh, inputs=[table_path(folder, "local_records")])


# ---------------------------------------------------------------- attachment

def _responses(responses: DataFrame) -> DataFrame:
    return responses.select(F.col("target_id").alias("r_target"), F.col("status").alias("r_status"),
                            F.when(F.col("status") == 200, json_has_tag("body", "240")).alias("r_has_240"))


def attached_links(spark: SparkSession, folder: str, decisions=(AUTO,),
                   with_responses: bool = True) -> DataFrame:
    """In-scope report rows with everything that the checks compare."""
    (reports,) = tables(spark, folder, "link_reports")
    return attach_evidence(spark, folder, reports.where(in_scope(decisions)), with_responses)


def attach_evidence(spark: SparkSession, folder: str, links: DataFrame, with_responses: bool = True) -> DataFrame:
    """Report rows with registry record, local record and stored registry
    answer attached."""
    records, local, responses = tables(spark, folder, "authority_records", "local_records", "registry_responses")
    hot_targets = hot_keys(links, "target_id")
    out = RC.attach_records(links, _registry(records), RC.local_extract(RC.collapse_local_records(local)),
                            hot_targets)
    if with_responses:
        out = RC.left_lookup(out, _responses(responses), "target_id", "r_target", hot_targets, RC.LINK_SPREAD)
    return out


def attach_authority_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each in-scope link with its registry and local records, misses flagged."""
    out = attached_links(spark, folder, with_responses=False)
    return out.select("file_name", "line_no", "source_id", "target_id",
                      F.col("t_record_no").alias("target_record_no"), F.col("l_kind").alias("local_kind"),
                      F.col("l_subfields_content_for_tag2").alias("local_packed"),
                      "has_target_record", "has_local_record")


def checked_links(spark: SparkSession, folder: str, settings: RU.RuleSettings = RU.RuleSettings(),
                  decisions=(AUTO,)) -> DataFrame:
    """In-scope links with every check applied."""
    return RU.apply_rules(attached_links(spark, folder, decisions), settings)


# ---------------------------------------------------------------- single checks

_KEY = ["file_name", "line_no"]


def _present(df: DataFrame) -> DataFrame:
    return df.where(RU.headings_present())


def check_headings_present(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope links that cannot be checked because a heading is missing."""
    (reports,) = tables(spark, folder, "link_reports")
    cols = RU.check_headings_present()
    return reports.where(in_scope()).select(*_KEY, cols["error"].alias("error"),
                                            cols["heading_label"].alias("label"))


CHECK_HEADINGS_PRESENT_SQL = """
SELECT file_name, line_no,
       (source_heading IS NULL OR source_heading = '' OR target_heading IS NULL OR target_heading = '') AS error,
       CASE WHEN (source_heading IS NULL OR source_heading = '' OR target_heading IS NULL OR target_heading = '')
            THEN 'Erreur de validation' END AS label
FROM link_reports WHERE decision = 'auto' AND target_repo = 'idref'
"""


def check_profession(spark: SparkSession, folder: str, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Profession subfields of local and registry person records compared."""
    out = _present(attached_links(spark, folder, with_responses=False))
    return RU.check_profession(out, limit).select(
        *_KEY, F.col("profession_label").alias("label"), F.col("profession_distance").alias("distance"))


def _meeting_rows(spark, folder) -> DataFrame:
    out = _present(attached_links(spark, folder, with_responses=False))
    return out.where((F.col("l_kind") == "meeting") & F.col("has_target_record"))


def match_meeting_place(spark: SparkSession, folder: str, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """+10 for a meeting whose place is close to a registry place."""
    return _meeting_rows(spark, folder).select(*_KEY, RU.match_meeting_place(limit).cast("bigint").alias("points"))


def match_meeting_number(spark: SparkSession, folder: str) -> DataFrame:
    """+10 for a meeting whose number equals a registry number."""
    return _meeting_rows(spark, folder).select(*_KEY, RU.match_meeting_number().cast("bigint").alias("points"))


def match_meeting_year(spark: SparkSession, folder: str) -> DataFrame:
    """+10 for a meeting whose year equals a registry year."""
    return _meeting_rows(spark, folder).select(*_KEY, RU.match_meeting_year().cast("bigint").alias("points"))


def match_meeting_title(spark: SparkSession, folder: str, limit: float = DISTANCE_LIMIT,
                        target_set: str = "corporate") -> DataFrame:
    """+10 for a meeting whose title is close to a registry name or title."""
    return _meeting_rows(spark, folder).select(
        *_KEY, RU.match_meeting_title(limit, target_set).cast("bigint").alias("points"))


def check_corporate_name(spark: SparkSession, folder: str, limit: float = DISTANCE_LIMIT,
                         target_set: str = "corporate") -> DataFrame:
    """Local corporate name and subdivision against registry corporate names."""
    out = _present(attached_links(spark, folder, with_responses=False))
    out = out.where((F.col("l_kind") == "corporate") & F.col("has_target_record"))
    return RU.check_corporate_name(out, limit, target_set).select(
        *_KEY, F.col("corporate_label").alias("label"), F.col("corporate_distance").alias("distance"),
        F.col("corporate_points").cast("bigint").alias("points"))


def score_meeting(spark: SparkSession, folder: str, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Summed meeting score and its label."""
    out = _present(attached_links(spark, folder, with_responses=False)).where(F.col("l_kind") == "meeting")
    points = (RU.match_meeting_place(limit) + RU.match_meeting_number() + RU.match_meeting_year()
              + RU.match_meeting_title(limit))
    return out.select(*_KEY, points.cast("bigint").alias("score"), RU.score_meeting(points).alias("label"))


def check_heading_similarity(spark: SparkSession, folder: str, limit: float = DISTANCE_LIMIT,
                             target_set: str = RU.PERSONS) -> DataFrame:
    """Relative edit distance of the compared name terms of each link."""
    out = _present(attached_links(spark, folder, with_responses=False))
    return RU.check_heading_similarity(out, limit, target_set).select(
        *_KEY, "source_term", "target_term", F.col("similarity_distance").alias("distance"),
        F.col("similarity_label").alias("label"))


def check_life_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Life dates of linked persons compared."""
    out = _present(attached_links(spark, folder, with_responses=False))
    cols = RU.check_life_dates()
    return out.select(*_KEY, *[cols[c].alias(c) for c in
                               ("source_birth", "source_death", "target_birth", "target_death")],
                      cols["dates_label"].alias("label"))


def flag_author_title(spark: SparkSession, folder: str) -> DataFrame:
    """Targets without a held record that are author-title records or could
    not be fetched."""
    out = _present(attached_links(spark, folder)).where(~F.col("has_target_record"))
    return out.select(*_KEY, "target_id", F.col("r_status").alias("status"), RU.flag_author_title().alias("label"))


def author_title_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored registry answer is an author-title record."""
    (responses,) = tables(spark, folder, "registry_responses")
    return responses.select("target_id", "status",
                            F.when(F.col("status") == 200, json_has_tag("body", "240")).alias("has_240"))


def min_pair_distance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Least distance between local and registry meeting places of each link."""
    out = attached_links(spark, folder, with_responses=False)
    out = out.where((F.col("l_kind") == "meeting") & F.col("has_target_record") & F.col("has_local_record"))
    return out.select(*_KEY, min_pair_distance("l_places", "t_places").alias("distance"))


def numbers_overlap_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whether local and registry meeting numbers share an integer."""
    out = attached_links(spark, folder, with_responses=False)
    out = out.where((F.col("l_kind") == "meeting") & F.col("has_target_record") & F.col("has_local_record"))
    return out.select(*_KEY, numbers_overlap("l_numbers", "t_numbers").alias("overlap"))


def rule_option_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose number or date check would change if non-numeric meeting
    numbers were skipped, or years before 1000 compared, to decide on both
    settings (see ``RuleSettings``)."""
    links = attached_links(spark, folder, with_responses=False).where(
        (F.col("l_kind") == "meeting") & F.col("has_target_record") & F.col("has_local_record"))
    numbers = links.where(numbers_overlap("l_numbers", "t_numbers") != numbers_overlap("l_numbers", "t_numbers", True))
    (reports,) = tables(spark, folder, "link_reports")
    (sb, sd), (tb, td) = life_dates("source_heading"), life_dates("target_heading")

    def conflict(early):
        return dates_conflict(sb, tb, early) | dates_conflict(sd, td, early)

    dates = reports.where(sb.isNotNull() & tb.isNotNull() & (conflict(False) != conflict(True)))
    columns = [*_KEY, "source_id", "target_id"]
    return numbers.select(F.lit("skip_non_numeric").alias("option"), *columns).unionByName(
        dates.select(F.lit("compare_early_years").alias("option"), *columns))


# ---------------------------------------------------------------- verdicts

def resolve_verdict(spark: SparkSession, folder: str, settings: RU.RuleSettings = RU.RuleSettings()) -> DataFrame:
    """One verdict and distance per in-scope link, with every finding."""
    out = checked_links(spark, folder, settings)
    return out.select(*_KEY, "verdict", "distance", "score", "findings")


def explain_verdict(spark: SparkSession, folder: str, settings: RU.RuleSettings = RU.RuleSettings()) -> DataFrame:
    """Readable trace of the checks behind each verdict."""
    out = checked_links(spark, folder, settings)
    return out.select(*_KEY, "source_id", "target_id", "verdict", "score", "distance", "trace")


def route_suspects(spark: SparkSession, folder: str, out: str | None = None,
                   settings: RU.RuleSettings = RU.RuleSettings()) -> DataFrame:
    """Doubtful links by category; with ``out`` one table per category."""
    checked = checked_links(spark, folder, settings)
    rows = checked.select(F.explode(RU.suspect_categories()).alias("category"),
                          *_KEY, "source_id", "target_id", "verdict")
    if out is not None:
        sinks.write_categories(rows, out, RU.SUSPECT_CATEGORIES)
    return rows


def annotate_report(spark: SparkSession, folder: str, settings: RU.RuleSettings = RU.RuleSettings(),
                    decisions=(AUTO,)) -> DataFrame:
    """Every report row; in-scope rows carry the check results, the others
    nulls.  The two parts come from one scan and are stacked, so no join is
    needed to put the report back together."""
    (reports,) = tables(spark, folder, "link_reports")
    checked = checked_links(spark, folder, settings, decisions).withColumn("in_scope", F.lit(True))
    rest = reports.where(~in_scope(decisions)).withColumn("in_scope", F.lit(False))
    return checked.unionByName(rest, allowMissingColumns=True)


def recombine_report(spark: SparkSession, folder: str, out: str | None = None,
                     settings: RU.RuleSettings = RU.RuleSettings()) -> DataFrame:
    """The whole report with validation results on in-scope rows."""
    annotated = annotate_report(spark, folder, settings).select(*ANNOTATED_COLUMNS)
    if out is not None:
        annotated.write.mode("overwrite").parquet(out)
    return annotated


def validate_links(spark: SparkSession, folder: str, out: str | None = None,
                   settings: RU.RuleSettings = RU.RuleSettings()) -> DataFrame:
    """The annotated report: report columns plus verdict, distance, score,
    findings and trace.  With ``out`` it is written with the suspect lists."""
    (reports,) = tables(spark, folder, "link_reports")
    annotated = annotate_report(spark, folder, settings).select(
        *reports.columns, "in_scope", "verdict", "distance", "score", "findings", "trace")
    if out is not None:
        annotated.write.mode("overwrite").parquet(f"{out}/annotated")
        annotated = spark.read.parquet(f"{out}/annotated")
        rows = annotated.where(F.col("in_scope")).select(
            F.explode(RU.suspect_categories()).alias("category"), *_KEY, "source_id", "target_id", "verdict")
        sinks.write_categories(rows, f"{out}/suspects", RU.SUSPECT_CATEGORIES)
    return annotated


def verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows per (instance, decision, verdict), to steer manual checks."""
    annotated = annotate_report(spark, folder)
    return annotated.groupBy(instance_of("file_name").alias("instance"), "decision", "in_scope", "verdict") \
        .agg(F.count(F.lit(1)).alias("n"))


def _registry_ids(records: DataFrame) -> DataFrame:
    return records.where(RC.has_001()).select(RC.M.record_id().alias("t_id")).distinct()


def lookup_share(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope links whose target has no registry record at hand."""
    reports, records = tables(spark, folder, "link_reports", "authority_records")
    per_target = reports.where(in_scope() & RU.headings_present()).groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n"))
    ids = _registry_ids(records)
    out = per_target.join(ids, per_target["target_id"] == ids["t_id"], "left")
    agg = out.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in
                    (("lookups", F.when(F.col("t_id").isNull(), F.col("n"))), ("rows", F.col("n")))])
    return agg.withColumn("pct", percent_whole("lookups", "rows"))


LOOKUP_SHARE_SQL = """
WITH ids AS (SELECT DISTINCT regexp_replace(replace(list_filter(controlfield, lambda x: x.tag = '001')[1].value, '(IDREF)', ''),
                    '^[\\s\\x{85}\\x{A0}]+|[\\s\\x{85}\\x{A0}]+$', '', 'g') AS id
             FROM authority_records WHERE len(list_filter(controlfield, lambda x: x.tag = '001')) > 0),
l AS (SELECT r.*, ids.id IS NOT NULL AS has_record FROM link_reports r LEFT JOIN ids ON r.target_id = ids.id
      WHERE decision = 'auto' AND target_repo = 'idref' AND source_heading <> '' AND target_heading <> '')
SELECT count(*) FILTER (WHERE NOT has_record) AS lookups, count(*) AS rows,
       CASE WHEN count(*) > 0 THEN floor((200 * count(*) FILTER (WHERE NOT has_record) + count(*)) / (2 * count(*))) END AS pct
FROM l
"""


def registry_fetch_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct targets needing a registry lookup, with their link counts and
    whether an answer is already stored; with ``out`` written for a batch fetch."""
    reports, records, responses = tables(spark, folder, "link_reports", "authority_records", "registry_responses")
    links = reports.where(in_scope() & RU.headings_present() & F.col("target_id").isNotNull())
    per_target = links.groupBy("target_id").agg(F.count(F.lit(1)).alias("n_links"))
    missing = per_target.join(_registry_ids(records), per_target["target_id"] == F.col("t_id"), "left_anti")
    answered = responses.select(F.col("target_id").alias("r_target")).distinct()
    result = missing.join(answered, missing["target_id"] == answered["r_target"], "left").select(
        "target_id", "n_links", F.col("r_target").isNotNull().alias("answered"))
    if out is not None:
        result.write.mode("overwrite").parquet(out)
    return result


REGISTRY_FETCH_LIST_SQL = """
WITH ids AS (SELECT DISTINCT regexp_replace(replace(list_filter(controlfield, lambda x: x.tag = '001')[1].value, '(IDREF)', ''),
                    '^[\\s\\x{85}\\x{A0}]+|[\\s\\x{85}\\x{A0}]+$', '', 'g') AS id
             FROM authority_records WHERE len(list_filter(controlfield, lambda x: x.tag = '001')) > 0),
t AS (SELECT target_id, count(*) AS n_links FROM link_reports
      WHERE decision = 'auto' AND target_repo = 'idref' AND source_heading <> '' AND target_heading <> ''
        AND target_id IS NOT NULL GROUP BY target_id)
SELECT t.target_id, t.n_links, t.target_id IN (SELECT target_id FROM registry_responses) AS answered
FROM t WHERE t.target_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
"""
