"""Heading, life-date, distance and number expressions used by the link checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import WHITE_SPACE, strip_space

# Characters removed from a heading before name comparison: ASCII digits, the
# range from comma to dot (comma, hyphen, dot), question mark and parentheses.
HEADING_NOISE = "[0-9,.?()\\-]"

# A life-date expression: optional "ca." or "fl.", a token, an optional hyphen
# and an optional second token; a token is four digits-or-dots, or one "?".
LIFE_DATE_PATTERN = r"(?:ca\.|fl\.)?([0-9.]{4}|\?)-?([0-9.]{4}|\?)?"

# Relative edit distance at or below which two terms are taken as the same.
DISTANCE_LIMIT = 0.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_heading(c) -> Column:
    """Letters-only form of a heading: noise characters deleted, then stripped."""
    return strip_space(F.regexp_replace(_col(c), HEADING_NOISE, ""))


def life_dates(c) -> tuple[Column, Column]:
    """(birth, death) tokens of the first life-date expression; death is the
    empty string when absent; both null when there is no expression."""
    c = _col(c)
    found = c.rlike(LIFE_DATE_PATTERN)
    birth = F.when(found, F.regexp_extract(c, LIFE_DATE_PATTERN, 1))
    death = F.when(found, F.regexp_extract(c, LIFE_DATE_PATTERN, 2))
    return birth, death


def dates_conflict(a, b, compare_early_years: bool = False) -> Column:
    """True when two date tokens cannot denote the same year.

    Question marks are ignored.  An empty token, or one starting with 0, never
    conflicts.  With a dot on either side only positions held by both, and
    undotted on both, are compared; otherwise the texts must be equal.  With
    ``compare_early_years`` a token starting with 0 is compared like any other.
    """
    a = F.replace(_col(a), F.lit("?"), F.lit(""))
    b = F.replace(_col(b), F.lit("?"), F.lit(""))
    blank = (a == "") | (b == "")
    if not compare_early_years:
        blank = blank | a.startswith("0") | b.startswith("0")
    dotted = a.contains(".") | b.contains(".")

    def differs(i):
        ca, cb = F.substr(a, i, F.lit(1)), F.substr(b, i, F.lit(1))
        return (ca != ".") & (cb != ".") & (ca != cb)

    positions = F.sequence(F.lit(1), F.least(F.char_length(a), F.char_length(b)))
    return (F.when(blank, F.lit(False))
            .when(dotted, F.exists(positions, differs))
            .otherwise(a != b))


def relative_distance(source, target) -> Column:
    """Levenshtein distance over the source length in code points.

    Asymmetric and case-sensitive; may exceed 1; null when the source term is
    empty or either term is null.
    """
    source, target = _col(source), _col(target)
    length = F.char_length(source)
    return F.when(length > 0, (F.levenshtein(source, target) / length).cast("double"))


def cut_term(c) -> Column:
    """The part of a term before its first comma, stripped."""
    return strip_space(F.substring_index(_col(c), ",", 1))


def min_pair_distance(sources, targets) -> Column:
    """Least relative distance over all (source, target) pairs of two lists,
    terms cut at their first comma; pairs with an empty source term are
    skipped; null when no pair is left."""
    src = F.filter(F.transform(_col(sources), cut_term), lambda x: F.char_length(x) > 0)
    tgt = F.transform(_col(targets), cut_term)
    per_pair = F.transform(
        src, lambda x: F.transform(tgt, lambda y: (F.levenshtein(x, y) / F.char_length(x)).cast("double")))
    return F.array_min(F.flatten(per_pair))


INTEGER_TEXT = f"^{WHITE_SPACE}*[+-]?[0-9]+{WHITE_SPACE}*$"


def _integer_canonical(x: Column) -> Column:
    t = strip_space(x)
    digits = F.regexp_replace(F.regexp_replace(t, "^[+-]", ""), "^0+", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    negative = t.startswith("-") & (digits != "0")
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits)


def numbers_overlap(sources, targets, skip_non_numeric: bool = False) -> Column:
    """Whether some pair of the two lists is equal as integers.

    Both lists must be non-empty and hold only integers (optional surrounding
    white space and sign, ASCII digits); one other value, an empty string
    included, makes the answer false, unless ``skip_non_numeric`` leaves such
    values out.  Never null.
    """
    sources, targets = _col(sources), _col(targets)

    def is_int(x):
        return x.rlike(INTEGER_TEXT)

    if skip_non_numeric:
        sources, targets = F.filter(sources, is_int), F.filter(targets, is_int)
    pair = F.arrays_overlap(F.transform(sources, _integer_canonical), F.transform(targets, _integer_canonical))
    return F.coalesce(
        (F.size(sources) > 0) & (F.size(targets) > 0)
        & F.forall(sources, is_int) & F.forall(targets, is_int) & pair,
        F.lit(False))
