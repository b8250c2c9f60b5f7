"""Link checks on links with attached records (see ``records.attach_records``).

Each check is a set of named columns; a disabled check is simply left out of
the plan.  Labels are the ones reviewers read in
the annotated report.  Every check except the heading check needs both
headings present (non-null, non-empty).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.text import (
    DISTANCE_LIMIT, LIFE_DATE_PATTERN, clean_heading, dates_conflict, life_dates,
    min_pair_distance, numbers_overlap, relative_distance,
)

# Verdict labels, as written in annotated reports.
HEADING_ERROR = "Erreur de validation"
AUTHOR_TITLE = "Cible de type auteur-titre"
API_ERROR_PREFIX = "Erreur de requête API IdRef. Code:"
CHECK_FORM = "Vérifier forme principale"
OK_DISTANCE = "OK (levenshtein)"
CHECK_DATES = "Vérifier dates"
OK_DATES = "OK (dates)"
CHECK_MEETING = "Vérifier congrès"
OK_MEETING = "OK (congrès score %d)"
CHECK_PROFESSION = "Vérifier professions"
OK_PROFESSION = "OK ($$c)"

PERSONS = "persons"
ALL_RULES = frozenset({"author_title", "similarity", "dates", "places", "numbers", "years",
                       "titles", "corporate", "profession"})
DEFAULT_RULES = ALL_RULES - {"profession"}


@dataclass(frozen=True)
class RuleSettings:
    """Which checks run, the distance limit, and the registry record set the
    name checks assume (``persons`` compares person name subfields; any
    other set enables the meeting-title and corporate-name checks).  Meeting
    numbers and years that aren't integers can be skipped instead of ruling a
    match out, and years before 1000 compared instead of never conflicting."""
    rules: frozenset = field(default=DEFAULT_RULES)
    limit: float = DISTANCE_LIMIT
    similarity_set: str = PERSONS
    corporate_set: str = "corporate"
    skip_non_numeric: bool = False
    compare_early_years: bool = False


def headings_present() -> Column:
    s, t = F.col("source_heading"), F.col("target_heading")
    return s.isNotNull() & (s != "") & t.isNotNull() & (t != "")


def check_headings_present() -> dict[str, Column]:
    error = ~headings_present()
    return {"error": error, "heading_label": F.when(error, F.lit(HEADING_ERROR))}


def _distance_label(distance: str, limit: float, doubtful: str, fine: str) -> Column:
    """Label of a computed distance; none where there is no distance."""
    return F.when(F.col(distance) > limit, F.lit(doubtful)).when(F.col(distance).isNotNull(), F.lit(fine))


def check_profession(links: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Add ``profession_distance`` and ``profession_label``."""
    distance = F.when(headings_present(), relative_distance("l_c100", "t_c100"))
    return links.withColumn("profession_distance", distance).withColumn(
        "profession_label", _distance_label("profession_distance", limit, CHECK_PROFESSION, OK_PROFESSION))


def _meeting_with_record() -> Column:
    return headings_present() & (F.col("l_kind") == "meeting") & F.col("has_target_record")


def _close(sources: str, targets: str, limit: float) -> Column:
    s, t = F.col(sources), F.col(targets)
    return F.coalesce((F.size(s) > 0) & (F.size(t) > 0) & (min_pair_distance(s, t) <= limit), F.lit(False))


def match_meeting_place(limit: float = DISTANCE_LIMIT) -> Column:
    return F.when(_meeting_with_record() & _close("l_places", "t_places", limit), 10).otherwise(0)


def match_meeting_number(skip_non_numeric: bool = False) -> Column:
    return F.when(_meeting_with_record() & numbers_overlap("l_numbers", "t_numbers", skip_non_numeric), 10).otherwise(0)


def match_meeting_year(skip_non_numeric: bool = False) -> Column:
    return F.when(_meeting_with_record() & numbers_overlap("l_years", "t_years", skip_non_numeric), 10).otherwise(0)


def match_meeting_title(limit: float = DISTANCE_LIMIT, target_set: str = "corporate") -> Column:
    if target_set == PERSONS:
        return F.lit(0)
    return F.when(_meeting_with_record() & _close("l_titles", "t_titles", limit), 10).otherwise(0)


def check_corporate_name(links: DataFrame, limit: float = DISTANCE_LIMIT,
                         target_set: str = "corporate") -> DataFrame:
    """Add ``corporate_distance``, ``corporate_label`` and ``corporate_points``."""
    if target_set == PERSONS:
        none = F.lit(None)
        return links.withColumns({"corporate_distance": none.cast("double"), "corporate_label": none.cast("string"),
                                  "corporate_points": F.lit(0)})
    pair, names = F.col("l_corp_pair"), F.col("t_names")
    cond = (headings_present() & (F.col("l_kind") == "corporate") & F.col("has_target_record")
            & (F.size(pair) > 0) & (F.size(names) > 0))
    return links.withColumn("corporate_distance", F.when(cond, min_pair_distance(pair, names))).withColumns({
        "corporate_label": _distance_label("corporate_distance", limit, CHECK_FORM, OK_DISTANCE),
        "corporate_points": F.when(F.col("corporate_distance") <= limit, 20).otherwise(0)})


def score_meeting(points: Column) -> Column:
    """Label of a meeting from its summed score (exactly 10 gives none)."""
    is_meeting = headings_present() & (F.col("l_kind") == "meeting")
    return F.when(is_meeting & (points > 10), F.format_string(OK_MEETING, points)) \
        .when(is_meeting & (points < 10), F.lit(CHECK_MEETING))


def heading_terms(target_set: str = PERSONS) -> tuple[Column, Column]:
    """Compared name terms: person name subfields for the persons set, each
    falling back to the cleaned heading; cleaned headings otherwise."""
    src, tgt = clean_heading("source_heading"), clean_heading("target_heading")
    if target_set == PERSONS:
        la, ta = F.col("l_a100"), F.col("t_a100")
        src = F.when(la.isNull() | (la == ""), src).otherwise(la)
        tgt = F.when(ta.isNull() | (ta == ""), tgt).otherwise(ta)
    return src, tgt


def check_heading_similarity(links: DataFrame, limit: float = DISTANCE_LIMIT,
                             target_set: str = PERSONS) -> DataFrame:
    """Add ``source_term``, ``target_term``, ``similarity_distance`` and
    ``similarity_label``."""
    src, tgt = heading_terms(target_set)
    cond = headings_present() & (F.char_length("source_term") > 0) & (F.char_length("target_term") > 0)
    return (links.withColumns({"source_term": src, "target_term": tgt})
            .withColumn("similarity_distance", F.when(cond, relative_distance("source_term", "target_term")))
            .withColumn("similarity_label", _distance_label("similarity_distance", limit, CHECK_FORM, OK_DISTANCE)))


def _date_text(subfield: str, heading: str) -> Column:
    sub = F.col(subfield)
    return F.when(F.coalesce(sub.rlike(LIFE_DATE_PATTERN), F.lit(False)), sub).otherwise(F.col(heading))


def check_life_dates(compare_early_years: bool = False) -> dict[str, Column]:
    sb, sd = life_dates(_date_text("l_d100", "source_heading"))
    tb, td = life_dates(_date_text("t_d100", "target_heading"))
    both = headings_present() & sb.isNotNull() & tb.isNotNull()
    conflict = dates_conflict(sb, tb, compare_early_years) | dates_conflict(sd, td, compare_early_years)
    label = F.when(both, F.when(conflict, F.lit(CHECK_DATES)).otherwise(F.lit(OK_DATES)))
    return {"source_birth": sb, "source_death": sd, "target_birth": tb, "target_death": td,
            "dates_label": label}


def flag_author_title() -> Column:
    """Label for targets without a held record, from the stored registry
    answer (``r_status``, ``r_has_240``)."""
    status = F.col("r_status")
    applies = headings_present() & ~F.col("has_target_record")
    return (F.when(applies & (status == 200) & F.coalesce(F.col("r_has_240"), F.lit(False)), F.lit(AUTHOR_TITLE))
            .when(applies & (status != 200), F.concat(F.lit(API_ERROR_PREFIX), status.cast("string"))))


def apply_rules(attached: DataFrame, settings: RuleSettings = RuleSettings()) -> DataFrame:
    """All enabled checks, the combined score, the verdict, its distance, the
    list of every rule's label (``findings``) and a readable ``trace``.

    Precedence of the verdict (first non-null wins): missing heading; author-
    title or registry error; heading similarity when it gave a distance, the
    dates did not confirm the link and the score is at most 10; life dates;
    meeting score; corporate name; profession.
    """
    rules, t = settings.rules, settings.limit
    cols: dict[str, Column] = dict(check_headings_present())
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    cols["author_label"] = flag_author_title() if "author_title" in rules else null_s
    dates = check_life_dates(settings.compare_early_years) if "dates" in rules else {
        "source_birth": null_s, "source_death": null_s, "target_birth": null_s, "target_death": null_s,
        "dates_label": null_s}
    cols.update(dates)
    cols["place_points"] = match_meeting_place(t) if "places" in rules else F.lit(0)
    cols["number_points"] = match_meeting_number(settings.skip_non_numeric) if "numbers" in rules else F.lit(0)
    cols["year_points"] = match_meeting_year(settings.skip_non_numeric) if "years" in rules else F.lit(0)
    cols["title_points"] = match_meeting_title(t, settings.corporate_set) if "titles" in rules else F.lit(0)
    out = attached.withColumns(cols)
    # Each distance is a column of its own before labels and points use it, so it is computed once.
    out = check_corporate_name(out, t, settings.corporate_set if "corporate" in rules else PERSONS)
    if "similarity" in rules:
        out = check_heading_similarity(out, t, settings.similarity_set)
    else:
        out = out.withColumns({"source_term": null_s, "target_term": null_s, "similarity_distance": null_d,
                               "similarity_label": null_s})
    if "profession" in rules:
        out = check_profession(out, t)
    else:
        out = out.withColumns({"profession_distance": null_d, "profession_label": null_s})

    meeting = F.col("place_points") + F.col("number_points") + F.col("year_points") + F.col("title_points")
    out = out.withColumns({
        "meeting_score": meeting.cast("bigint"),
        "score": (meeting + F.col("corporate_points")).cast("bigint"),
        "meeting_label": score_meeting(meeting)})
    dist_ok = (F.col("similarity_distance").isNotNull() & ~F.col("dates_label").eqNullSafe(OK_DATES)
               & (F.col("score") <= 10))
    similarity = F.when(dist_ok, F.col("similarity_label"))
    labels = [F.col("heading_label"), F.col("author_label"), similarity, F.col("dates_label"),
              F.col("meeting_label"), F.col("corporate_label"), F.col("profession_label")]
    distance = (F.when(dist_ok, F.col("similarity_distance"))
                .otherwise(F.coalesce(F.col("corporate_distance"),
                                      F.when(F.col("profession_distance") > t, F.col("profession_distance")))))
    out = out.withColumns({"verdict": F.coalesce(*labels), "distance": distance,
                           "findings": F.array_compact(F.array(*labels))})
    return out.withColumn("trace", trace())


def trace() -> Column:
    """Readable account of what the checks compared and found."""
    def num(c):
        return F.format_number(F.col(c), 3)

    parts = [
        F.when(F.col("place_points") > 0, F.lit("meeting place matched")),
        F.when(F.col("number_points") > 0, F.lit("meeting number matched")),
        F.when(F.col("year_points") > 0, F.lit("meeting year matched")),
        F.when(F.col("title_points") > 0, F.lit("meeting title matched")),
        F.when(F.col("corporate_points") > 0, F.lit("corporate name matched")),
        F.when(F.col("source_birth").isNotNull() | F.col("target_birth").isNotNull(),
               F.format_string("dates %s-%s against %s-%s", F.coalesce(F.col("source_birth"), F.lit("none")),
                               F.coalesce(F.col("source_death"), F.lit("")),
                               F.coalesce(F.col("target_birth"), F.lit("none")),
                               F.coalesce(F.col("target_death"), F.lit("")))),
        F.when(F.col("source_term").isNotNull(),
               F.format_string("terms '%s' against '%s'", F.col("source_term"), F.col("target_term"))),
        F.when(F.col("similarity_distance").isNotNull(), F.concat(F.lit("distance "), num("similarity_distance"))),
        F.when(F.col("corporate_distance").isNotNull(),
               F.concat(F.lit("corporate distance "), num("corporate_distance"))),
    ]
    return F.when(F.col("error"), F.lit("")).otherwise(F.concat_ws(" | ", *parts))


SUSPECT_CATEGORIES = ("dates", "forms", "author_title", "errors")


def suspect_categories() -> Column:
    """Categories of a checked link from its findings, each at most once."""
    f = F.col("findings")
    return F.array_compact(F.array(
        F.when(F.array_contains(f, CHECK_DATES), F.lit("dates")),
        F.when(F.array_contains(f, CHECK_FORM), F.lit("forms")),
        F.when(F.array_contains(f, AUTHOR_TITLE), F.lit("author_title")),
        F.when(F.array_contains(f, HEADING_ERROR) | F.exists(f, lambda x: x.startswith("Erreur de requête API")),
               F.lit("errors"))))
