"""Jobs that prepare partner link sets: identifier recovery, crosswalk
translation, layout adaptation, deduplication and the sure-first merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import embedded_source_id
from linkaudit.operators import links as L
from linkaudit.plans.common import tables
from linkaudit.sources import sinks
from linkaudit.sources.tables import table_path


def embedded_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The local id embedded in every direct-partner record key."""
    sure, nolinks = tables(spark, folder, "sure_links", "partner_nolinks")

    def ids(df, kind):
        return df.select(F.lit(kind).alias("kind"), "file_name", "line_no", F.col("id_ec").alias("raw"),
                         embedded_source_id("id_ec").alias("source_id"))

    return ids(sure, "sure").unionByName(ids(nolinks, "nolink"))


EMBEDDED_SOURCE_IDS_SQL = """
SELECT 'sure' AS kind, file_name, line_no, id_ec AS raw, nullif(regexp_extract(id_ec, '[0-9]{18}'), '') AS source_id
FROM sure_links
UNION ALL
SELECT 'nolink', file_name, line_no, id_ec, nullif(regexp_extract(id_ec, '[0-9]{18}'), '') FROM partner_nolinks
"""


def partner_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric crosswalk-partner key of every crosswalk row."""
    (crosswalk,) = tables(spark, folder, "crosswalk")
    return L.partner_keys(crosswalk)


PARTNER_KEYS_SQL = """
SELECT row_no, id, nullif(regexp_extract(coalesce(id_rero, id_rero_a), '[0-9]+'), '') AS partner_key FROM crosswalk
"""


def dedup_partner_ids(spark: SparkSession, folder: str) -> DataFrame:
    """First delivered line of each crosswalk-partner id."""
    (partner_links,) = tables(spark, folder, "partner_links")
    return L.dedup_partner_ids(partner_links).select(
        "rero_id", "file_name", "line_no", "idref_id", "author_heading")


DEDUP_PARTNER_IDS_SQL = """
SELECT rero_id, file_name, line_no, idref_id, author_heading FROM (
  SELECT *, row_number() OVER (PARTITION BY rero_id ORDER BY file_name, line_no) AS rn FROM partner_links)
WHERE rn = 1
"""


def translate_partner_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk-partner links with local source ids."""
    partner_links, crosswalk = tables(spark, folder, "partner_links", "crosswalk")
    return L.translate_partner_ids(partner_links, crosswalk)


TRANSLATE_PARTNER_IDS_SQL = """
WITH p AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY rero_id ORDER BY file_name, line_no) AS rn FROM partner_links)
  WHERE rn = 1),
c AS (SELECT *, nullif(regexp_extract(coalesce(id_rero, id_rero_a), '[0-9]+'), '') AS k FROM crosswalk)
SELECT c.id AS source_id, p.idref_id AS target_id, p.rero_id,
       nullif(regexp_extract(p.rero_id, '[0-9]+'), '') AS partner_key, p.author_heading, c.main_form
FROM p JOIN c ON nullif(regexp_extract(p.rero_id, '[0-9]+'), '') = c.k
"""


def dedup_link_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One experimental line per distinct source-target pair."""
    (exp,) = tables(spark, folder, "experimental_links")
    return L.dedup_link_pairs(exp).select(
        "auth_id", "idref_candidat", "file_name", "line_no", "auth_heading", "appellation_idref", "n_lines")


DEDUP_LINK_PAIRS_SQL = """
SELECT auth_id, idref_candidat, file_name, line_no, auth_heading, appellation_idref, n_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY auth_id, idref_candidat ORDER BY file_name, line_no) AS rn,
         count(*) OVER (PARTITION BY auth_id, idref_candidat) AS n_lines
  FROM experimental_links)
WHERE rn = 1
"""


def adapt_partner_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Both direct-partner layouts in link shape."""
    sure, exp = tables(spark, folder, "sure_links", "experimental_links")
    return L.adapt_partner_layout(sure).unionByName(L.adapt_partner_layout(exp))


ADAPT_PARTNER_LAYOUT_SQL = """
SELECT 'sure' AS layout, nullif(regexp_extract(id_ec, '[0-9]{18}'), '') AS source_id, idref AS target_id,
       nomcandidat AS name, prenomcandidat AS given, line_no FROM sure_links
UNION ALL
SELECT 'experimental', auth_id, idref_candidat, auth_heading, appellation_idref, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY auth_id, idref_candidat ORDER BY file_name, line_no) AS rn
  FROM experimental_links) WHERE rn = 1
"""


def priority_union(spark: SparkSession, folder: str) -> DataFrame:
    """One direct-partner link per source, sure links first."""
    sure, exp = tables(spark, folder, "sure_links", "experimental_links")
    return L.priority_union(sure, exp)


PRIORITY_UNION_SQL = """
WITH c AS (
  SELECT nullif(regexp_extract(id_ec, '[0-9]{18}'), '') AS source_id, idref AS target_id, nomcandidat,
         prenomcandidat, 1 AS rnk, file_name, line_no, 'sure' AS origin FROM sure_links
  UNION ALL
  SELECT auth_id, idref_candidat, appellation_idref, NULL, 2, file_name, line_no, 'experimental'
  FROM experimental_links)
SELECT source_id, target_id, nomcandidat, prenomcandidat, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY rnk, file_name, line_no) AS rn FROM c
  WHERE source_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT source_id, target_id, nomcandidat, prenomcandidat, origin FROM c WHERE source_id IS NULL
"""


def find_records(spark: SparkSession, folder: str, key: str | None = None,
                 pattern: str | None = None, index: str | None = None) -> DataFrame:
    """Crosswalk and partner rows for a partner number or a heading pattern.

    With ``index`` they are looked up in an index stored there, which is built
    on first use and again when the tables change; a number then takes a few
    row groups instead of both tables.

    Without arguments it traces the partner number of the first crosswalk
    row (by file order) and headings of people born in the 1840s.
    """
    crosswalk, partner_links = tables(spark, folder, "crosswalk", "partner_links")
    if key is None and pattern is None:
        from linkaudit.functions.identifiers import partner_key
        first = crosswalk.where(partner_key("id_rero", "id_rero_a").isNotNull()) \
            .orderBy("row_no").select(partner_key("id_rero", "id_rero_a").alias("k")).first()
        key = first["k"] if first else None
        pattern = r"\(184[0-9]-"
    if index is not None:
        stored = sinks.materialize(spark, index, lambda: L.record_index(crosswalk, partner_links), options=L.INDEX_OPTIONS,
                                   inputs=[table_path(folder, name) for name in ("crosswalk", "partner_links")])
        return L.find_in_index(stored, key, pattern)
    return L.find_records(crosswalk, partner_links, key, pattern)


def ingest_partner_links(spark: SparkSession, folder: str, out: str | None = None, delivery: str | None = None) -> DataFrame:
    """Every partner file in one link table, one kind per row; with ``out`` the
    table is written there by kind.  ``delivery`` names a folder of delivered
    files to load into ``folder`` first."""
    partner_links, crosswalk, sure, exp, nolinks = tables(
        spark, folder, "partner_links", "crosswalk", "sure_links", "experimental_links", "partner_nolinks",
        delivery=delivery)
    links = L.partner_link_table(partner_links, crosswalk, sure, exp, nolinks)
    if out is not None:
        links.write.mode("overwrite").partitionBy("kind").parquet(out)
    return links


INGEST_PARTNER_LINKS_SQL = """
WITH p AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY rero_id ORDER BY file_name, line_no) AS rn FROM partner_links)
  WHERE rn = 1),
c AS (SELECT *, nullif(regexp_extract(coalesce(id_rero, id_rero_a), '[0-9]+'), '') AS k FROM crosswalk)
SELECT 'sure' AS kind, file_name, line_no, nullif(regexp_extract(id_ec, '[0-9]{18}'), '') AS source_id,
       idref AS target_id,
       CASE WHEN prenomcandidat IS NOT NULL THEN concat_ws(', ', nomcandidat, prenomcandidat) ELSE nomcandidat END
         AS heading
FROM sure_links
UNION ALL
SELECT 'nolink', file_name, line_no, nullif(regexp_extract(id_ec, '[0-9]{18}'), ''), NULL,
       CASE WHEN prenomcandidat IS NOT NULL THEN concat_ws(', ', nomcandidat, prenomcandidat) ELSE nomcandidat END
FROM partner_nolinks
UNION ALL
SELECT 'experimental', file_name, line_no, auth_id, idref_candidat, auth_heading FROM experimental_links
UNION ALL
SELECT 'crosswalk', p.file_name, p.line_no, c.id, p.idref_id, p.author_heading
FROM p JOIN c ON nullif(regexp_extract(p.rero_id, '[0-9]+'), '') = c.k
"""
