"""Hand-derived cases for the expressions and for each check and precedence
step.  All names, ids and records below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkaudit.functions import identifiers as I
from linkaudit.functions import text as T
from linkaudit.operators.links import find_records
from linkaudit.operators.rules import RuleSettings
from linkaudit.plans import validation

REPORT_SCHEMA = ("file_name string, line_no bigint, source_id string, target_id string, candidates string, "
                 "decision string, target_repo string, source_heading string, target_heading string, "
                 "reviewer string, received_at timestamp")
RECORD_SCHEMA = ("file_name string, record_no bigint, controlfield array<struct<tag:string,value:string>>, "
                 "datafield array<struct<tag:string,ind1:string,ind2:string,"
                 "subfield:array<struct<code:string,value:string>>>>")
LOCAL_SCHEMA = "file_name string, line_no bigint, id string, repo_id string, tag string, subfields_content_for_tag2 string"
RESPONSE_SCHEMA = "target_id string, status int, body string, fetched_at timestamp"
WHEN = dt.datetime(2024, 1, 1)


def _one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("primary,fallback,want", [
    ("(RERO)vtls000022969", None, "000022969"), (None, "A003180228", "003180228"),
    ("none-here", "A003180228", None)])
def test_partner_key(spark, primary, fallback, want):
    assert _one(spark, I.partner_key("a", "b"), "a string, b string", primary, fallback) == want


def test_identifier_expressions(spark):
    assert _one(spark, I.embedded_source_id("a"), "a string", "x-980000000000072851-y") == "980000000000072851"
    assert _one(spark, I.embedded_source_id("a"), "a string", "98000000000007285") is None
    assert _one(spark, I.clean_identifier("a"), "a string", "‎123 ") == "123"
    assert _one(spark, I.clean_identifier("a"), "a string", "　​ ") == ""
    assert _one(spark, I.instance_of("a"), "a string", "export_XX-YY-established-20240101.tsv") == "export_XX-YY"
    assert _one(spark, I.instance_of("a"), "a string", "established.tsv") is None


@pytest.mark.parametrize("a,b,want", [("19..", "1950", False), ("?", "1950", False), ("0950", "0951", False),
                                      ("18..", "1950", True), ("1901", "1902", True), ("1901", "1901", False)])
def test_dates_conflict(spark, a, b, want):
    assert _one(spark, T.dates_conflict("a", "b"), "a string, b string", a, b) is want


def test_text_expressions(spark):
    assert _one(spark, T.clean_heading("a"), "a string", "Morel, Anne-Lise (1901-1980)") == "Morel AnneLise"
    assert _one(spark, F.array(*T.life_dates("a")), "a string", "1850?-1900") == ["1850", "?"]
    assert _one(spark, T.relative_distance("a", "b"), "a string, b string", "Bern", "Berne") == 0.25
    assert _one(spark, T.relative_distance("a", "b"), "a string, b string", "Berne", "Bern") == 0.2
    assert abs(_one(spark, T.relative_distance("a", "b"), "a string, b string", "Genève", "Geneve") - 1 / 6) < 1e-12
    assert _one(spark, T.min_pair_distance("a", "b"), "a array<string>, b array<string>",
                ["Lausanne, Suisse"], ["Sion", "Lausanne"]) == 0.0
    assert _one(spark, T.numbers_overlap("a", "b"), "a array<string>, b array<string>", ["5"], ["05"]) is True
    assert _one(spark, T.numbers_overlap("a", "b"), "a array<string>, b array<string>", ["5"], ["5", "5e"]) is False
    assert _one(spark, T.numbers_overlap("a", "b"), "a array<string>, b array<string>", ["5"], ["", "5"]) is False


def _rec(no, rid, fields):
    return ("dump.xml", no, [("001", f"(IDREF){rid}")],
            [(tag, " ", " ", [(c, v) for c, v in subs]) for tag, subs in fields])


def _tables(spark, tmp, reports, records=(), local=(), responses=()):
    spark.createDataFrame(reports, REPORT_SCHEMA).write.parquet(f"{tmp}/link_reports.parquet")
    spark.createDataFrame(list(records), RECORD_SCHEMA).write.parquet(f"{tmp}/authority_records.parquet")
    spark.createDataFrame(list(local), LOCAL_SCHEMA).write.parquet(f"{tmp}/local_records.parquet")
    spark.createDataFrame(list(responses), RESPONSE_SCHEMA).write.parquet(f"{tmp}/registry_responses.parquet")
    return tmp


def _report(line, src, tgt, sh, th):
    return ("T-1-established-20240101.tsv", line, src, tgt, "1", "auto", "idref", sh, th, None, WHEN)


def test_person_cases(spark, scratch):
    rows = [_report(1, "s1", "t1", "Morel, Anne (1901-1980)", "Morel, Anna (1901-1980)"),
            _report(2, "s2", "t2", "Morel, Anne (1901-1980)", "Morel, Anna (1902-1980)"),
            _report(3, "s3", "t3", "Morel, Anne (19..-....)", "Favre, Luc (1950-2001)"),
            _report(4, "s4", "t4", "Morel, Anne", "Favre, Luc"),
            _report(5, "s5", "t5", "Morel, Anne", None)]
    folder = _tables(spark, scratch, rows)
    got = {r["line_no"]: r for r in validation.resolve_verdict(spark, folder).collect()}
    assert (got[1]["verdict"], got[1]["distance"]) == ("OK (dates)", None)
    assert (got[2]["verdict"], got[2]["distance"]) == ("OK (levenshtein)", 0.1)
    assert "Vérifier dates" in got[2]["findings"]
    assert (got[3]["verdict"], got[3]["distance"]) == ("OK (dates)", None)
    assert got[4]["verdict"] == "Vérifier forme principale" and abs(got[4]["distance"] - 0.8) < 1e-12
    assert (got[5]["verdict"], got[5]["distance"]) == ("Erreur de validation", None)


MEETING = "$$a Forum alpin $$n (5 : $$d 1998 : $$c Lausanne)"


def test_meeting_and_corporate_cases(spark, scratch):
    full = [("111", [("a", "Forum alpin"), ("n", "05"), ("d", "1998"), ("c", "Lausanne")])]
    fifth = [("111", [("a", "Forum alpin"), ("n", "5e"), ("d", "1998"), ("c", "Lausanne")])]
    title_only = [("111", [("a", "Forum alpin"), ("n", "7"), ("d", "2001"), ("c", "Genf")])]
    corp = [("110", [("a", "Ville de Sion"), ("b", "Musée")])]
    records = [_rec(1, "m1", full), _rec(2, "m2", fifth), _rec(3, "m3", title_only), _rec(5, "c1", corp)]
    local = [("local-meetings.tsv", 1, "sm", "L1", "111", MEETING),
             ("local-corporates.tsv", 1, "sc", "L2", "110", "$$a Ville de Sion $$b Archives"),
             ("local-corporates.tsv", 2, "sd", "L3", "110", "$$a Ville de Sion")]
    # headings without a four-character year, so the life-date check stays silent
    rows = [_report(1, "sm", "m1", "Forum alpin (5 ; Lausanne)", "Forum alpin (05 ; Lausanne)"),
            _report(2, "sm", "m2", "Forum alpin (5 ; Lausanne)", "Forum alpin (5e)"),
            _report(3, "sm", "m3", "Forum alpin", "Forum alpin"),
            _report(4, "sm", "m9", "Forum alpin", "Forum alpino"),
            _report(5, "sc", "c1", "Ville de Sion. Archives", "Ville de Sion. Musée"),
            _report(6, "sd", "c1", "Ville de Sion", "Ville de Sion. Musée")]
    folder = _tables(spark, scratch, rows, records, local)
    got = {r["line_no"]: r for r in validation.resolve_verdict(spark, folder).collect()}
    assert (got[1]["score"], got[1]["verdict"]) == (40, "OK (congrès score 40)")
    assert (got[2]["score"], got[2]["verdict"]) == (30, "OK (congrès score 30)")
    assert got[3]["score"] == 10 and got[3]["verdict"] == "OK (levenshtein)"
    assert got[4]["score"] == 0 and got[4]["verdict"] == "OK (levenshtein)"
    assert "Vérifier congrès" in got[4]["findings"]
    assert (got[5]["score"], got[5]["verdict"], got[5]["distance"]) == (20, "OK (levenshtein)", 0.0)
    assert got[6]["score"] == 0


def test_author_title_and_errors(spark, scratch):
    rows = [_report(1, "s1", "t1", "A, B", "A, B"), _report(2, "s2", "t2", "A, B", "A, B"),
            _report(3, "s3", "t3", "A, B", "A, B"), _report(4, "s4", "t4", "A, B", "A, B")]
    responses = [("t1", 200, '{"record":{"datafield":[{"tag":100},{"tag":240}]}}', WHEN),
                 ("t2", 200, '{"record":{"datafield":{"tag":"240"}}}', WHEN),
                 ("t3", 503, None, WHEN), ("t4", 200, "not json", WHEN)]
    folder = _tables(spark, scratch, rows, responses=responses)
    got = {r["line_no"]: r["verdict"] for r in validation.resolve_verdict(spark, folder).collect()}
    assert got == {1: "Cible de type auteur-titre", 2: "Cible de type auteur-titre",
                   3: "Erreur de requête API IdRef. Code:503", 4: "OK (levenshtein)"}
    cats = {(r["line_no"], r["category"]) for r in validation.route_suspects(spark, folder).collect()}
    assert cats == {(1, "author_title"), (2, "author_title"), (3, "errors")}


def test_suspect_tables_all_written(spark, scratch):
    rows = [_report(1, "s1", "t1", "A, B", None)]
    folder = _tables(spark, f"{scratch}/in", rows)
    validation.route_suspects(spark, folder, out=f"{scratch}/out")
    import os
    assert sorted(os.listdir(f"{scratch}/out")) == ["author_title", "dates", "errors", "forms"]


@pytest.mark.parametrize("a,b,want", [("0950", "0951", True), ("0950", "0950", False), ("095.", "0951", False),
                                      ("", "0951", False), ("1901", "1902", True)])
def test_early_years_compared_on_request(spark, a, b, want):
    assert _one(spark, T.dates_conflict("a", "b", True), "a string, b string", a, b) is want


@pytest.mark.parametrize("a,b,want", [(["5"], ["5e", "05"], True), (["", "5"], ["5"], True), (["5e"], ["5e"], False),
                                      ([], ["5"], False), ([None, "4"], ["5"], False), (None, ["5"], False)])
def test_non_numeric_values_skipped_on_request(spark, a, b, want):
    assert _one(spark, T.numbers_overlap("a", "b", True), "a array<string>, b array<string>", a, b) is want


def test_rule_option_effects(spark, scratch):
    records = [_rec(1, "m1", [("111", [("a", "Forum alpin"), ("n", "5e"), ("n", "05")])])]
    local = [("local-meetings.tsv", 1, "sm", "L1", "111", MEETING)]
    rows = [_report(1, "sm", "m1", "Forum alpin", "Forum alpin"),
            _report(2, "s2", "t2", "Morel, Anne (0950-1001)", "Morel, Anne (0951-1001)"),
            _report(3, "s3", "t3", "Morel, Anne (1950-)", "Morel, Anne (1951-)")]
    folder = _tables(spark, scratch, rows, records, local)
    assert sorted(map(tuple, validation.rule_option_effects(spark, folder).collect())) == [
        ("compare_early_years", rows[1][0], 2, "s2", "t2"), ("skip_non_numeric", rows[0][0], 1, "sm", "m1")]
    lenient = RuleSettings(skip_non_numeric=True, compare_early_years=True)
    assert {r["line_no"]: r["score"] for r in validation.resolve_verdict(spark, folder, lenient).collect()}[1] == 20
    assert {r["line_no"]: r["score"] for r in validation.resolve_verdict(spark, folder).collect()}[1] == 10


def test_professions_summary_and_trace(spark, scratch):
    records = [_rec(n, f"t{n}", [("100", [("a", "Morel, Anne"), ("c", c)])]) for n, c in ((1, "peintres"), (2, "abbe"))]
    local = [("local-persons.tsv", 1, "s1", "L1", "100", "$$a Morel, Anne $$c peintre"),
             ("local-persons.tsv", 2, "s2", "L2", "100", "$$a Morel, Anne $$c abbé"),
             ("local-persons.tsv", 3, "s3", "L3", "100", "$$a Morel, Anne")]
    rows = [_report(1, "s1", "t1", "Morel, Anne", "Morel, Anne"), _report(2, "s2", "t2", "Morel, Anne", "Morel, Anne"),
            _report(3, "s3", "t2", "Morel, Anne", "Morel, Anne"), _report(4, "s1", "t1", "Morel, Anne", None)]
    folder = _tables(spark, scratch, rows, records, local)
    found = {r["line_no"]: (r["label"], r["distance"]) for r in validation.check_profession(spark, folder).collect()}
    assert found == {1: ("OK ($$c)", 1 / 7), 2: ("Vérifier professions", 0.25), 3: (None, None)}
    counts = {r["verdict"]: (r["instance"], r["decision"], r["in_scope"], r["n"])
              for r in validation.verdict_summary(spark, folder).collect()}
    assert counts == {"OK (levenshtein)": ("T-1", "auto", True, 3),
                      "Erreur de validation": ("T-1", "auto", True, 1)}
    traces = {r["line_no"]: r["trace"] for r in validation.explain_verdict(spark, folder).collect()}
    assert traces[1] == "terms 'Morel, Anne' against 'Morel, Anne' | distance 0.000" and traces[4] == ""


def test_find_records(spark):
    crosswalk = spark.createDataFrame(
        [("(RERO)vtls0012", None, "a", "Morel (1840-)"), (None, "A0012", "b", None), ("x12", None, "c", "Favre")],
        "id_rero string, id_rero_a string, id string, main_form string")
    links = spark.createDataFrame([("vtls0012", "t1", None), ("13", "t2", "Morel, Anne"), ("14", "t3", "morel")],
                                  "rero_id string, idref_id string, author_heading string")
    found = {(r["origin"], r["other_id"]) for r in find_records(crosswalk, links, "0012", "Morel").collect()}
    assert found == {("crosswalk", "a"), ("crosswalk", "b"), ("partner_links", "t1"), ("partner_links", "t2")}
    assert [r["other_id"] for r in find_records(crosswalk, links, None, "Favre").collect()] == ["c"]
