"""Expressions over MARC records (arrays of control and data fields) and over
the packed ``$$x value`` subfield strings of local records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import WHITE_SPACE, strip_space


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_id(controlfield="controlfield") -> Column:
    """Registry id of a record: its first 001 value with every "(IDREF)"
    removed and white space stripped; null without a 001 field."""
    first = F.get(F.filter(_col(controlfield), lambda f: f["tag"] == "001"), 0)
    return strip_space(F.replace(first["value"], F.lit("(IDREF)"), F.lit("")))


def first_subfield(datafield, tag: str, code: str) -> Column:
    """First value of a subfield in the first data field with the tag."""
    field = F.get(F.filter(_col(datafield), lambda f: f["tag"] == tag), 0)
    return F.get(F.filter(field["subfield"], lambda s: s["code"] == code), 0)["value"]


def field_values(datafield, tag: str, code: str) -> Column:
    """All values of one subfield over the fields with a tag, in order.

    A field lacking the subfield contributes one empty string; the list is
    null when the record has no field with the tag.
    """
    fields = F.filter(_col(datafield), lambda f: f["tag"] == tag)

    def values(field):
        found = F.transform(F.filter(field["subfield"], lambda s: s["code"] == code),
                            lambda s: s["value"])
        return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))

    return F.when(F.size(fields) > 0, F.flatten(F.transform(fields, values)))


def distinct_tags(datafield) -> Column:
    """Distinct data field tags of a record, ascending."""
    return F.array_sort(F.array_distinct(F.transform(_col(datafield), lambda f: f["tag"])))


def gather(*lists) -> Column:
    """Concatenate several lists, skipping null ones; empty when all are null."""
    return F.flatten(F.array(*[F.coalesce(_col(c), F.array().cast("array<string>")) for c in lists]))


def packed_first(packed, code: str) -> Column:
    """Text after the first ``$$<code> `` up to the next ``$``, with trailing
    commas and white space removed; null when absent or empty."""
    value = F.regexp_extract(_col(packed), f"\\$\\${code} ([^$]+)", 1)
    value = F.regexp_replace(value, f"[,{WHITE_SPACE[1:-1]}]+$", "")
    return F.nullif(value, F.lit(""))


# Patterns for the repeated subfields of packed meeting and corporate values.
TITLE_PATTERN = r"\$\$a ([^$]+)"
PLACE_PATTERN = r"\$\$c ([^$^)]+)"
NUMBER_PATTERN = r"\$\$n \(?([0-9]+)"
YEAR_PATTERN = r"\$\$d \(?([0-9]+)"
CORPORATE_PAIR_PATTERN = r"^\$\$a ([^$]+)\$\$b ([^$]+)$"


def packed_all(packed, pattern: str) -> Column:
    """Every first-group match of a pattern, in order."""
    return F.regexp_extract_all(_col(packed), F.lit(pattern), 1)


def corporate_pair(packed) -> Column:
    """[name, subdivision] when the whole value is ``$$a X$$b Y``, else empty."""
    packed = _col(packed)
    return F.when(packed.rlike(CORPORATE_PAIR_PATTERN),
                  F.array(F.regexp_extract(packed, CORPORATE_PAIR_PATTERN, 1),
                          F.regexp_extract(packed, CORPORATE_PAIR_PATTERN, 2))
                  ).otherwise(F.array().cast("array<string>"))


_TAG_LIST = "array<struct<tag:string>>"
_TAG_ONE = "struct<tag:string>"


def json_has_tag(body, tag: str) -> Column:
    """Whether a registry JSON answer holds a data field with the tag.

    ``record.datafield`` may be a list or one object; a tag may be a number or
    text.  An unparsable body gives false.
    """
    fields = F.get_json_object(_col(body), "$.record.datafield")
    as_list = F.when(strip_space(fields).startswith("["), F.from_json(fields, _TAG_LIST)) \
        .otherwise(F.array(F.from_json(fields, _TAG_ONE)))
    return F.coalesce(F.exists(as_list, lambda f: f["tag"] == tag), F.lit(False))
