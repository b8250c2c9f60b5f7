"""Identifier expressions: instance labels, embedded ids, partner keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted placeholder that reports and review sets put in the target column for
# a record without counterpart (the quotes are part of the value).
PLACEHOLDER_TARGET = '"loc-nz-auth-none"'

# Matcher instance inside a report file name: the first word-word run, where a
# word character is an ASCII letter, digit or underscore.
INSTANCE_PATTERN = r"[A-Za-z0-9_]+-[A-Za-z0-9_]+"

# Local identifiers are 18 ASCII digits.
EMBEDDED_ID_PATTERN = r"[0-9]{18}"

# Code points removed from review-set identifiers: general punctuation,
# supplemental punctuation and CJK symbols blocks (invisible marks, wide spaces).
INVISIBLE_PUNCTUATION = "[\\u2000-\\u206F\\u2E00-\\u2E7F\\u3000-\\u303F]"

# White space as Python's str.strip() understands it (Unicode White_Space plus
# the ASCII file, group, record and unit separators), as a regex class.
WHITE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def instance_of(file_name) -> Column:
    """Matcher instance of a report file, or null when the name has none."""
    return F.regexp_substr(_col(file_name), F.lit(INSTANCE_PATTERN))


def snapshot_of(file_name) -> Column:
    """Snapshot date of a report file: its last run of eight digits."""
    runs = F.regexp_extract_all(_col(file_name), F.lit("[0-9]{8}"), 0)
    return F.try_element_at(runs, F.lit(-1))


def embedded_source_id(text) -> Column:
    """Leftmost run of 18 consecutive ASCII digits, or null."""
    return F.regexp_substr(_col(text), F.lit(EMBEDDED_ID_PATTERN))


def first_digit_run(text) -> Column:
    """First run of ASCII digits, leading zeros kept, or null."""
    return F.regexp_substr(_col(text), F.lit("[0-9]+"))


def partner_key(primary, fallback) -> Column:
    """Crosswalk-partner number: digits of the primary id, or of the fallback
    only when the primary is null."""
    return first_digit_run(F.coalesce(_col(primary), _col(fallback)))


def clean_identifier(c) -> Column:
    """Delete invisible punctuation, then strip white space.  An emptied value
    stays the empty string."""
    return strip_space(F.regexp_replace(_col(c), INVISIBLE_PUNCTUATION, ""))
