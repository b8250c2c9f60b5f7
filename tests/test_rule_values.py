"""Every record and rule query on a handful of invented links, against results
worked out by hand."""

import pytest

from linkaudit.plans import validation as V
from tests.test_rules_cases import LOCAL_SCHEMA, RECORD_SCHEMA, REPORT_SCHEMA, RESPONSE_SCHEMA, WHEN


def _record(no, key, *fields, file="dump-1.xml"):
    control = [("001", key)] if key else [("003", "x")]
    return file, no, control, [(tag, " ", " ", [(sub[0], sub[1:]) for sub in subs]) for tag, *subs in fields]


RECORDS = [
    _record(1, "(IDREF)M1", ("111", "aForum alpin", "n05", "d1998", "cLausanne"), ("411", "aCongrès alpin", "cSion", "d1999", "n6")),
    _record(2, " M2 ", ("111", "aTout autre chose", "n5", "n5e", "d2001", "cBernex")),
    _record(3, "(IDREF)C1", ("110", "aVille de Gol", "bArchives", "b")),
    _record(4, "(IDREF)P1", ("100", "aMorel", "cPeintre", "d1850-1901")),
    _record(5, "(IDREF)M1", ("111", "aForum, later version")),
    _record(6, None, ("100", "aNobody")),
    _record(1, "(IDREF)P1", ("100", "aMorel, earlier file"), file="dump-0.xml"),
]
LOCAL = [
    ("local-meetings.tsv", 1, "s1", "r", "111", "$$a Forum alpim $$n (5 : $$d 1998 : $$c Lausanne)"),
    ("local-meetings.tsv", 2, "s2", "r", "111", "$$a Gala $$n (5 : $$d 2001 : $$c Berne^x)"),
    ("local-meetings.tsv", 3, "s3", "r", None, None),
    ("local-meetings.tsv", 4, "s3", "q", "111", "$$a Gala $$a Bal"),
    ("local-corporates.tsv", 11, "s4", "r", "110", "$$a Ville de Gol$$b Archives"),
    ("local-corporates.tsv", 12, "s5", "r", "110", "$$a Ville de Gol$$b Archives$$c x"),
    ("local-corporates.tsv", 13, "s6", "r", "110", "$$a abcd$$b wxyz"),
    ("local-persons.tsv", 21, "s7", "r", "100", "$$a Morel, $$c peintre, $$d 1850-1900"),
    ("local-persons.tsv", 22, None, "r", "100", "$$a Nobody"),
]
ANSWERS = [("X9", 200, '{"record":{"datafield":[{"tag":100},{"tag":240}]}}'), ("X8", 503, None), ("X7", 200, '{"record":{"datafield":{"tag":"240"}}}'),
           ("X6", 200, '{"record":{"datafield":{"tag":"024"}}}'), ("X5", 200, "cut {"), ("X4", 404, '{"record":{"datafield":{"tag":240}}}')]
#: line, source, target, headings; the last two lines are out of scope.
LINKS = [(1, "s1", "M1", "Forum", "Forum"), (2, "s2", "M2", "Gala", "Gala"), (3, "s3", "X9", "Gala", "Gala"), (4, "s4", "C1", "Gol", "Gol"),
         (5, "s5", "C1", "Gol", "Gol"), (6, "s6", "C1", "Gol", "Gol"), (7, "s7", "P1", "Morel, Anne (1850-1900)", "Morel, Anne (1850-1901)"),
         (8, "none", "P1", "Moral, A. (1850-)", "Morel, Anne"), (9, "s7", "X8", "Morel", "Morel"), (10, "s7", "X6", "Morel", "Morel"),
         (11, "s7", None, "Morel", "Morel"), (12, "s1", "M1", None, "Forum"), (13, "s1", "M1", "Forum", "Forum"), (14, "s1", "M1", "Forum", "Forum")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rules"))
    scope = {13: ("manuel", "idref"), 14: ("auto", "local")}
    reports = [("A-B.tsv", no, source, target, "1", *scope.get(no, ("auto", "idref")), *headings, None, WHEN) for no, source, target, *headings in LINKS]
    for name, rows, schema in (("link_reports", reports, REPORT_SCHEMA), ("authority_records", RECORDS, RECORD_SCHEMA), ("local_records", LOCAL, LOCAL_SCHEMA),
                               ("registry_responses", [(*a, WHEN) for a in ANSWERS], RESPONSE_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


NO_RECORD = (None, None, None, False, False)
WANT = {
    V.dedup_authority_records: [("M1", "dump-1.xml", 1), ("M2", "dump-1.xml", 2), ("C1", "dump-1.xml", 3), ("P1", "dump-0.xml", 1)],
    V.gather_target_fields: [
        (1, "M1", ["Lausanne", "Sion"], ["05", "6"], ["1998", "1999"], ["Forum alpin", "Congrès alpin"], []),
        (2, "M2", ["Bernex"], ["5", "5e"], ["2001"], ["Tout autre chose"], []),
        (3, "C1", [], [], [], ["Ville de Gol", "Archives", ""], ["Ville de Gol", "Archives", ""]),
        (4, "P1", [], [], [], [], []), (5, "M1", [""], [""], [""], ["Forum, later version"], []), (1, "P1", [], [], [], [], [])],
    V.meeting_subfields: [
        (1, "s1", ["Forum alpim "], ["Lausanne"], ["5"], ["1998"], []), (2, "s2", ["Gala "], ["Berne"], ["5"], ["2001"], []),
        (4, "s3", ["Gala ", "Bal"], [], [], [], []), (11, "s4", ["Ville de Gol"], [], [], [], ["Ville de Gol", "Archives"]),
        (12, "s5", ["Ville de Gol"], ["x"], [], [], []), (13, "s6", ["abcd"], [], [], [], ["abcd", "wxyz"])],
    V.author_title_tags: [("X9", 200, True), ("X8", 503, None), ("X7", 200, True), ("X6", 200, False), ("X5", 200, False), ("X4", 404, None)],
    V.ingest_local_records: [
        ("s1", "meeting", "r", "111", LOCAL[0][5], None, None, None, None), ("s2", "meeting", "r", "111", LOCAL[1][5], None, None, None, None),
        ("s3", "meeting", "r", "111", "$$a Gala $$a Bal", None, None, None, None), ("s4", "corporate", "r", "110", LOCAL[4][5], None, None, None, None),
        ("s5", "corporate", "r", "110", LOCAL[5][5], None, None, None, None), ("s6", "corporate", "r", "110", LOCAL[6][5], None, None, None, None),
        ("s7", "person", "r", "100", LOCAL[7][5], "Morel", None, "peintre", "1850-1900")],
    V.attach_authority_records: [("A-B.tsv", no, source, target, record, kind, packed, record is not None, kind is not None)
                                 for (no, source, target, *_), (record, kind, packed) in zip(LINKS, [
                                     (1, "meeting", LOCAL[0][5]), (2, "meeting", LOCAL[1][5]), (None, "meeting", "$$a Gala $$a Bal"),
                                     (3, "corporate", LOCAL[4][5]), (3, "corporate", LOCAL[5][5]), (3, "corporate", LOCAL[6][5]),
                                     (1, "person", LOCAL[7][5]), (1, None, None), (None, "person", LOCAL[7][5]), (None, "person", LOCAL[7][5]),
                                     (None, "person", LOCAL[7][5]), (1, "meeting", LOCAL[0][5])])],
    # Line 2: 'Berne' is one letter in five from 'Bernex', and '5e' is no number.
    V.match_meeting_place: [("A-B.tsv", 1, 10), ("A-B.tsv", 2, 0)],
    V.match_meeting_number: [("A-B.tsv", 1, 10), ("A-B.tsv", 2, 0)],
    V.match_meeting_year: [("A-B.tsv", 1, 10), ("A-B.tsv", 2, 10)],
    V.match_meeting_title: [("A-B.tsv", 1, 10), ("A-B.tsv", 2, 0)],
    V.score_meeting: [("A-B.tsv", 1, 40, "OK (congrès score 40)"), ("A-B.tsv", 2, 10, None), ("A-B.tsv", 3, 0, "Vérifier congrès")],
    # 'abcd' is closest to the empty registry term: four letters of four go.
    V.check_corporate_name: [("A-B.tsv", 4, "OK (levenshtein)", 0.0, 20), ("A-B.tsv", 5, None, None, 0), ("A-B.tsv", 6, "Vérifier forme principale", 1.0, 0)],
    V.flag_author_title: [("A-B.tsv", 3, "X9", 200, "Cible de type auteur-titre"), ("A-B.tsv", 9, "X8", 503, "Erreur de requête API IdRef. Code:503"),
                          ("A-B.tsv", 10, "X6", 200, None), ("A-B.tsv", 11, None, None, None)],
}


@pytest.mark.parametrize("query", WANT, ids=lambda query: query.__name__)
def test_rows(spark, folder, query):
    assert sorted(map(tuple, query(spark, folder).collect()), key=str) == sorted(WANT[query], key=str)


def test_life_dates_come_from_records_before_headings(spark, folder):
    got = {r["line_no"]: tuple(r)[2:] for r in V.check_life_dates(spark, folder).collect()}
    # The registry record of line 7 is the one of the earlier file, which has no dates: its heading decides.
    assert got[7] == ("1850", "1900", "1850", "1901", "Vérifier dates")
    assert got[8][-1] is None and got[1] == (None,) * 5 and 12 not in got


def test_compared_names(spark, folder):
    got = {r["line_no"]: tuple(r)[2:] for r in V.check_heading_similarity(spark, folder).collect()}
    # A record's own name goes before the heading; line 8 has no local record, line 1 no person's name.
    assert got[7] == ("Morel", "Morel, earlier file", 14 / 5, "Vérifier forme principale")
    assert got[8] == ("Moral A", "Morel, earlier file", 13 / 7, "Vérifier forme principale")
    assert got[1] == ("Forum", "Forum", 0.0, "OK (levenshtein)")
    other = {r["line_no"]: tuple(r)[2:] for r in V.check_heading_similarity(spark, folder, target_set="corporate").collect()}
    assert other[7][:2] == ("Morel Anne", "Morel Anne") and other[7][3] == "OK (levenshtein)"
