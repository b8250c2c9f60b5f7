"""Spark jobs against plain-Python statements of the same rules, on the small
tables and on the copy with nulls, repeats and repeated keys."""

from collections import Counter

import pytest

from linkaudit.plans import reports, validation
from tests import pyref
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def _rows(spark, scale, name):
    return spark.read.parquet(str(data_dir() / scale / f"{name}.parquet")).collect()


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) < 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_clean_headings_and_life_dates(spark, scale):
    folder = str(data_dir() / scale)
    base = {(r["file_name"], r["line_no"]): r for r in _rows(spark, scale, "link_reports")}
    for r in reports.clean_headings(spark, folder).collect():
        src = base[(r["file_name"], r["line_no"])]
        assert r["source_clean"] == pyref.clean_heading(src["source_heading"])
        assert r["target_clean"] == pyref.clean_heading(src["target_heading"])
    for r in reports.life_dates_query(spark, folder).collect():
        src = base[(r["file_name"], r["line_no"])]
        assert (r["source_birth"], r["source_death"]) == pyref.life_dates(src["source_heading"])
        assert (r["target_birth"], r["target_death"]) == pyref.life_dates(src["target_heading"])


@pytest.mark.parametrize("scale", SCALES)
def test_heading_distance_and_conflicts(spark, scale):
    folder = str(data_dir() / scale)
    base = {(r["file_name"], r["line_no"]): r for r in _rows(spark, scale, "link_reports")}
    for r in reports.heading_distance(spark, folder).collect():
        src = base[(r["file_name"], r["line_no"])]
        s, t = pyref.clean_heading(src["source_heading"]), pyref.clean_heading(src["target_heading"])
        want = pyref.rel(s, t) if s and t else None
        assert _close(r["distance"], want)
        assert r["match"] == (None if want is None else want <= 0.15)
    for r in reports.life_date_conflicts(spark, folder).collect():
        src = base[(r["file_name"], r["line_no"])]
        sb, sd = pyref.life_dates(src["source_heading"])
        tb, td = pyref.life_dates(src["target_heading"])
        want = None if sb is None or tb is None else (pyref.date_conflict(sb, tb) or pyref.date_conflict(sd, td))
        assert r["conflict"] == want


@pytest.mark.parametrize("scale", SCALES)
def test_record_extraction(spark, scale):
    folder = str(data_dir() / scale)
    records = {r["record_no"]: r for r in _rows(spark, scale, "authority_records")}
    for r in validation.person_authorities(spark, folder).collect():
        rec = records[r["record_no"]]
        assert r["id"] == pyref.record_id(rec["controlfield"])
        for c in "abcd":
            assert r[f"{c}100"] == pyref.first_sub(rec["datafield"], "100", c)
    for r in validation.corporate_authorities(spark, folder).collect():
        rec = records[r["record_no"]]
        for tag, code in [("110", "a"), ("110", "b"), ("111", "c"), ("111", "n"), ("411", "d")]:
            assert r[f"f{tag}{code}"] == pyref.field_values(rec["datafield"], tag, code)
    want_ids = Counter(pyref.record_id(r["controlfield"]) for r in records.values()
                       if any(f["tag"] == "001" for f in r["controlfield"]))
    got = validation.ingest_authority_records(spark, folder).collect()
    assert {r["id"]: r["n_copies"] for r in got} == dict(want_ids)


@pytest.mark.parametrize("scale", SCALES)
def test_local_parsing(spark, scale):
    folder = str(data_dir() / scale)
    local = {(r["file_name"], r["line_no"]): r for r in _rows(spark, scale, "local_records")}
    by_line = {}
    for (f, n), r in local.items():
        by_line.setdefault(n, []).append(r)
    for r in validation.person_subfields(spark, folder).collect():
        src = local[("local-persons.tsv", r["line_no"])]
        for c in "abcd":
            assert r[f"{c}100"] == pyref.packed_first(src["subfields_content_for_tag2"], c)
    idx = pyref.local_index(list(local.values()))
    got = validation.collapse_local_records(spark, folder).collect()
    assert len(got) == len(idx)
    for r in got:
        rec = idx[r["id"]]
        assert (r["kind"], r["repo_id"], r["tag"], r["subfields_content_for_tag2"]) == (
            rec["kind"], rec["repo_id"], rec["tag"], rec["packed"])


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_verdict(spark, scale):
    folder = str(data_dir() / scale)
    reg = pyref.registry_index(_rows(spark, scale, "authority_records"))
    loc = pyref.local_index(_rows(spark, scale, "local_records"))
    responses = {r["target_id"]: (r["status"], r["body"]) for r in _rows(spark, scale, "registry_responses")}
    want = Counter()
    for row in _rows(spark, scale, "link_reports"):
        if row["decision"] == "auto" and row["target_repo"] == "idref":
            v, d, s, f = pyref.resolve(row, reg, loc, responses)
            want[(row["file_name"], row["line_no"], v, None if d is None else round(d, 9), s, tuple(f))] += 1
    got = Counter()
    for r in validation.resolve_verdict(spark, folder).collect():
        got[(r["file_name"], r["line_no"], r["verdict"], None if r["distance"] is None else round(r["distance"], 9),
             r["score"], tuple(r["findings"]))] += 1
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
