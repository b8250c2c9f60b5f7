"""Registry (MARC) and local authority records: extraction, deduplication,
and attachment to the links they describe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.functions import marc as M
from linkaudit.operators.dedup import first_non_null_per_key, first_per_key
from linkaudit.operators.joins import hot_keys, salted_lookup

PERSON_CODES = ("a", "b", "c", "d")
CORPORATE_FIELDS = (("110", "a"), ("110", "b"), ("110", "g"), ("111", "a"), ("111", "c"), ("111", "d"),
                    ("111", "n"), ("411", "a"), ("411", "c"), ("411", "d"), ("411", "n"))

# Local record kind by delivered file name.
LOCAL_KINDS = {"local-persons.tsv": "person", "local-corporates.tsv": "corporate",
               "local-meetings.tsv": "meeting"}


def has_001() -> F.Column:
    return F.exists("controlfield", lambda f: f["tag"] == "001")


def person_authorities(records: DataFrame) -> DataFrame:
    """(record_no, id, a100..d100) for every record with a 001 field."""
    return records.where(has_001()).select(
        "record_no", M.record_id().alias("id"),
        *[M.first_subfield("datafield", "100", c).alias(f"{c}100") for c in PERSON_CODES])


def corporate_authorities(records: DataFrame) -> DataFrame:
    """(record_no, id, f110a .. f411n) value lists for every record with a 001."""
    return records.where(has_001()).select(
        "record_no", M.record_id().alias("id"),
        *[M.field_values("datafield", t, c).alias(f"f{t}{c}") for t, c in CORPORATE_FIELDS])


def gather_target_fields(corporate: DataFrame) -> DataFrame:
    """Registry lists compared by the meeting and corporate checks."""
    return corporate.select(
        "record_no", "id",
        M.gather("f111c", "f411c").alias("places"), M.gather("f111n", "f411n").alias("numbers"),
        M.gather("f111d", "f411d").alias("years"),
        M.gather("f110a", "f110b", "f111a", "f411a").alias("titles"),
        M.gather("f110a", "f110b").alias("names"))


def registry_extract(records: DataFrame) -> DataFrame:
    """Everything the checks read from a registry record, one row per record
    with a 001 field (duplicates kept)."""
    return records.where(has_001()).select(
        "file_name", "record_no", M.record_id().alias("id"),
        *[M.first_subfield("datafield", "100", c).alias(f"{c}100") for c in PERSON_CODES],
        M.gather(M.field_values("datafield", "111", "c"), M.field_values("datafield", "411", "c")).alias("places"),
        M.gather(M.field_values("datafield", "111", "n"), M.field_values("datafield", "411", "n")).alias("numbers"),
        M.gather(M.field_values("datafield", "111", "d"), M.field_values("datafield", "411", "d")).alias("years"),
        M.gather(M.field_values("datafield", "110", "a"), M.field_values("datafield", "110", "b"),
                 M.field_values("datafield", "111", "a"), M.field_values("datafield", "411", "a")).alias("titles"),
        M.gather(M.field_values("datafield", "110", "a"), M.field_values("datafield", "110", "b")).alias("names"),
        M.distinct_tags("datafield").alias("tags"))


def dedup_registry(extract: DataFrame, count_as: str | None = None) -> DataFrame:
    """One extract row per registry id: smallest file name, then record number."""
    return first_per_key(extract, ["id"], ["file_name", "record_no"], count_as=count_as)


def person_subfields(local: DataFrame) -> DataFrame:
    """Packed person subfields of local person rows parsed into a100..d100."""
    rows = local.where(F.col("file_name") == "local-persons.tsv")
    return rows.select("line_no", "id", *[M.packed_first("subfields_content_for_tag2", c).alias(f"{c}100")
                                          for c in PERSON_CODES])


def meeting_subfields(local: DataFrame) -> DataFrame:
    """Packed meeting and corporate subfields parsed into lists."""
    packed = F.col("subfields_content_for_tag2")
    rows = local.where(F.col("file_name").isin("local-meetings.tsv", "local-corporates.tsv") & packed.isNotNull())
    return rows.select("line_no", "id", *_meeting_lists(packed))


def _meeting_lists(packed) -> list:
    return [M.packed_all(packed, M.TITLE_PATTERN).alias("titles"),
            M.packed_all(packed, M.PLACE_PATTERN).alias("places"),
            M.packed_all(packed, M.NUMBER_PATTERN).alias("numbers"),
            M.packed_all(packed, M.YEAR_PATTERN).alias("years"),
            M.corporate_pair(packed).alias("corp_pair")]


def local_kind() -> F.Column:
    expr = None
    for name, kind in LOCAL_KINDS.items():
        expr = (F.when(F.col("file_name") == name, F.lit(kind)) if expr is None
                else expr.when(F.col("file_name") == name, F.lit(kind)))
    return expr


def collapse_local_records(local: DataFrame) -> DataFrame:
    """One local record per id: each column's earliest non-null value in file
    order, the kind from the file, and the number of rows."""
    rows = local.where(F.col("id").isNotNull()).withColumn("kind", local_kind())
    out = first_non_null_per_key(rows, "id", ["file_name", "line_no"],
                                 ["kind", "repo_id", "tag", "subfields_content_for_tag2"], count_as="n_rows")
    return out.select("id", "kind", "repo_id", "tag", "subfields_content_for_tag2", "n_rows")


def local_extract(collapsed: DataFrame) -> DataFrame:
    """Collapsed local records with parsed person subfields and meeting lists."""
    packed = F.col("subfields_content_for_tag2")
    person = F.col("kind") == "person"
    return collapsed.select(
        "id", "kind", "repo_id", "tag", "subfields_content_for_tag2",
        *[F.when(person, M.packed_first(packed, c)).alias(f"{c}100") for c in PERSON_CODES],
        *[c for c in _meeting_lists(F.coalesce(packed, F.lit("")))])


# Narrow columns that tell the links of one target apart.
LINK_SPREAD = ("source_id", "line_no")


def left_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                hot: DataFrame | None = None, spread_by: Sequence[str] = ()) -> DataFrame:
    """Left join of facts to a dimension unique on ``dim_key``.

    A key holding a large share of the facts (a catch-all registry target)
    is split over several tasks and rows with a null key are spread out, by
    ``joins.salted_lookup``; the result is that of a plain left join.
    ``hot`` optionally gives the hot keys, counted on the base rows, and
    ``spread_by`` the columns that tell rows of one key apart.
    """
    return salted_lookup(facts, dim, fact_key, dim_key, "left", hot, spread_by)


def attach_records(links: DataFrame, registry: DataFrame, local: DataFrame,
                   hot_targets: DataFrame | None = None) -> DataFrame:
    """Links with their deduplicated registry record (prefix ``t_``) and
    collapsed local record (prefix ``l_``); misses leave nulls.  Many links can
    share a target, so hot targets are split (counted on ``links`` unless
    given); sources are nearly unique and join as they are."""
    reg = registry.select(*[F.col(c).alias(f"t_{c}") for c in registry.columns])
    loc = local.select(*[F.col(c).alias(f"l_{c}") for c in local.columns])
    hot_targets = hot_targets if hot_targets is not None else hot_keys(links, "target_id")
    out = left_lookup(links, reg, "target_id", "t_id", hot_targets, LINK_SPREAD)
    out = out.join(loc, out["source_id"] == loc["l_id"], "left")
    return out.withColumns({"has_target_record": F.col("t_id").isNotNull(),
                            "has_local_record": F.col("l_id").isNotNull()})
