"""Partner link sets brought to the shared link shape, and their preparation.

The common currency is a link set: ``source_id`` (local id) and a target
(registry id), plus payload columns.  The direct partner delivers two layouts
(sure files keyed by ``id_ec``, experimental files keyed by ``auth_id``) and
refusals; the crosswalk partner uses its own ids, translated through the
crosswalk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import embedded_source_id, first_digit_run, partner_key
from linkaudit.operators.dedup import first_per_key


def sure_link_set(sure_links: DataFrame) -> DataFrame:
    """Sure links: source from the 18-digit run of ``id_ec``, target ``idref``."""
    return sure_links.select(
        "file_name", "line_no", "id_ec",
        embedded_source_id("id_ec").alias("source_id"),
        F.col("idref").alias("partner_target"),
        "nomcandidat", "prenomcandidat")


def nolink_set(partner_nolinks: DataFrame) -> DataFrame:
    """Partner refusals: source from ``id_ec``, a null target."""
    return partner_nolinks.select(
        "file_name", "line_no", "id_ec",
        embedded_source_id("id_ec").alias("source_id"),
        F.lit(None).cast("string").alias("partner_target"),
        "nomcandidat", "prenomcandidat")


def dedup_link_pairs(experimental_links: DataFrame) -> DataFrame:
    """One line per distinct (auth_id, idref_candidat): the earliest by file
    name then line; ``n_lines`` counts the pair's lines."""
    return first_per_key(experimental_links, ["auth_id", "idref_candidat"],
                         ["file_name", "line_no"], count_as="n_lines")


def experimental_link_set(experimental_links: DataFrame, dedup: bool = True) -> DataFrame:
    """Experimental links as a link set, one line per distinct pair by default."""
    df = dedup_link_pairs(experimental_links) if dedup else experimental_links
    return df.select(
        "file_name", "line_no",
        F.col("auth_id").alias("source_id"),
        F.col("idref_candidat").alias("partner_target"),
        "auth_heading", "appellation_idref")


def adapt_partner_layout(df: DataFrame) -> DataFrame:
    """Map one direct-partner file to (layout, source_id, target_id, name,
    given, line_no), recognising its layout by its columns."""
    cols = {c.lower() for c in df.columns}
    if "id_ec" in cols:
        return df.select(
            F.lit("sure").alias("layout"),
            embedded_source_id("id_ec").alias("source_id"),
            F.col("idref").alias("target_id"),
            F.col("nomcandidat").alias("name"),
            F.col("prenomcandidat").alias("given"),
            "line_no")
    if "auth_id" in cols:
        return dedup_link_pairs(df).select(
            F.lit("experimental").alias("layout"),
            F.col("auth_id").alias("source_id"),
            F.col("idref_candidat").alias("target_id"),
            F.col("auth_heading").alias("name"),
            F.col("appellation_idref").alias("given"),
            "line_no")
    raise ValueError(f"unknown partner layout: columns {sorted(df.columns)} have neither id_ec nor auth_id")


def priority_union(sure_links: DataFrame, experimental_links: DataFrame) -> DataFrame:
    """One link per source: sure beats experimental, then the earliest line.
    Candidates with a null source are all kept."""
    sure = sure_links.select(
        embedded_source_id("id_ec").alias("source_id"), F.col("idref").alias("target_id"),
        "nomcandidat", "prenomcandidat", F.lit(1).alias("rank"), "file_name", "line_no",
        F.lit("sure").alias("origin"))
    exp = experimental_links.select(
        F.col("auth_id").alias("source_id"), F.col("idref_candidat").alias("target_id"),
        F.col("appellation_idref").alias("nomcandidat"),
        F.lit(None).cast("string").alias("prenomcandidat"), F.lit(2).alias("rank"),
        "file_name", "line_no", F.lit("experimental").alias("origin"))
    both = sure.unionByName(exp)
    keyed = first_per_key(both.where(F.col("source_id").isNotNull()), ["source_id"],
                          ["rank", "file_name", "line_no"])
    cols = ["source_id", "target_id", "nomcandidat", "prenomcandidat", "origin"]
    return keyed.select(*cols).unionByName(both.where(F.col("source_id").isNull()).select(*cols))


def dedup_partner_ids(partner_links: DataFrame) -> DataFrame:
    """First delivered line of each exact crosswalk-partner id across files."""
    return first_per_key(partner_links, ["rero_id"], ["file_name", "line_no"])


def partner_keys(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows with their numeric partner key."""
    return crosswalk.select("row_no", "id", partner_key("id_rero", "id_rero_a").alias("partner_key"))


def translate_partner_ids(partner_links: DataFrame, crosswalk: DataFrame, null_keys_match: bool = False) -> DataFrame:
    """Crosswalk-partner links given local source ids.

    Partner ids are deduplicated first; both sides are keyed by their first
    digit run and joined on equal non-null keys, so a repeated crosswalk key
    multiplies rows.  With ``null_keys_match`` lines without a key match all
    others without one.
    """
    partner = dedup_partner_ids(partner_links).select(
        "rero_id", "idref_id", "author_heading", first_digit_run("rero_id").alias("partner_key"))
    walk = crosswalk.select("id", "main_form", partner_key("id_rero", "id_rero_a").alias("walk_key"))
    same = Column.eqNullSafe if null_keys_match else Column.__eq__
    joined = partner.join(walk, same(partner["partner_key"], walk["walk_key"]), "inner")
    return joined.select(
        F.col("id").alias("source_id"), F.col("idref_id").alias("target_id"),
        "rero_id", "partner_key", "author_heading", "main_form")


def record_index(crosswalk: DataFrame, partner_links: DataFrame) -> DataFrame:
    """(number, origin, partner_id, other_id, heading): every row of both
    tables by its partner number."""
    return crosswalk.select(
        partner_key("id_rero", "id_rero_a").alias("number"), F.lit("crosswalk").alias("origin"), F.col("id_rero").alias("partner_id"),
        F.col("id").alias("other_id"), F.col("main_form").alias("heading")).unionAll(partner_links.select(
            first_digit_run("rero_id"), F.lit("partner_links"), "rero_id", "idref_id", "author_heading"))


#: A Bloom filter per row group tells which groups can hold a number, so a lookup reads few of them.
INDEX_OPTIONS = {"parquet.bloom.filter.enabled#number": "true", "parquet.bloom.filter.adaptive.enabled": "true",
                 "parquet.block.size": str(16 << 20)}


def find_in_index(index: DataFrame, key: str | None, pattern: str | None) -> DataFrame:
    """As ``find_records``, from a stored ``record_index``.  A number alone
    takes only the row groups that may hold it; a pattern takes all."""
    wanted = [F.col("number") == key] if key is not None else []
    wanted += [F.col("heading").rlike(pattern)] if pattern is not None else []
    return index.where(reduce(Column.__or__, wanted) if wanted else F.lit(False)).drop("number")


def find_records(crosswalk: DataFrame, partner_links: DataFrame, key: str | None,
                 pattern: str | None) -> DataFrame:
    """Trace a partner number, or a heading pattern, through the crosswalk and
    the partner links.  A null heading never matches."""

    def hit(id_col, heading):
        cond = F.lit(False)
        if key is not None:
            cond = cond | F.coalesce(id_col == F.lit(key), F.lit(False))
        if pattern is not None:
            cond = cond | F.coalesce(F.col(heading).rlike(pattern), F.lit(False))
        return cond

    walk = crosswalk.where(hit(partner_key("id_rero", "id_rero_a"), "main_form")).select(
        F.lit("crosswalk").alias("origin"), F.col("id_rero").alias("partner_id"),
        F.col("id").alias("other_id"), F.col("main_form").alias("heading"))
    links = partner_links.where(hit(first_digit_run("rero_id"), "author_heading")).select(
        F.lit("partner_links").alias("origin"), F.col("rero_id").alias("partner_id"),
        F.col("idref_id").alias("other_id"), F.col("author_heading").alias("heading"))
    return walk.unionByName(links)


def _name_with_given(name, given):
    return F.when(F.col(given).isNotNull(), F.concat_ws(", ", F.col(name), F.col(given))) \
        .otherwise(F.col(name))


def partner_link_table(partner_links: DataFrame, crosswalk: DataFrame, sure_links: DataFrame,
                       experimental_links: DataFrame, partner_nolinks: DataFrame) -> DataFrame:
    """Every partner file in one link table (kind, file_name, line_no,
    source_id, target_id, heading)."""
    cols = ["kind", "file_name", "line_no", "source_id", "target_id", "heading"]
    sure = sure_links.select(
        F.lit("sure").alias("kind"), "file_name", "line_no",
        embedded_source_id("id_ec").alias("source_id"), F.col("idref").alias("target_id"),
        _name_with_given("nomcandidat", "prenomcandidat").alias("heading"))
    nolink = partner_nolinks.select(
        F.lit("nolink").alias("kind"), "file_name", "line_no",
        embedded_source_id("id_ec").alias("source_id"), F.lit(None).cast("string").alias("target_id"),
        _name_with_given("nomcandidat", "prenomcandidat").alias("heading"))
    exp = experimental_links.select(
        F.lit("experimental").alias("kind"), "file_name", "line_no",
        F.col("auth_id").alias("source_id"), F.col("idref_candidat").alias("target_id"),
        F.col("auth_heading").alias("heading"))
    partner = dedup_partner_ids(partner_links).select(
        "file_name", "line_no", "idref_id", "author_heading",
        first_digit_run("rero_id").alias("partner_key"))
    walk = crosswalk.select("id", partner_key("id_rero", "id_rero_a").alias("walk_key"))
    cross = partner.join(walk, partner["partner_key"] == walk["walk_key"], "inner").select(
        F.lit("crosswalk").alias("kind"), "file_name", "line_no", F.col("id").alias("source_id"),
        F.col("idref_id").alias("target_id"), F.col("author_heading").alias("heading"))
    return sure.select(*cols).unionByName(nolink).unionByName(exp).unionByName(cross)
