"""Delivery and concentration checks: against their reference SQL on the
stored tables, and on small hand-built reports with odd rows."""

import datetime as dt

import pytest

from linkaudit.plans import quality as Q
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck

CASES = {
    "target_concentration": (Q.target_concentration, Q.TARGET_CONCENTRATION_SQL),
    "malformed_source_ids": (Q.malformed_source_ids, Q.MALFORMED_SOURCE_IDS_SQL),
    "late_snapshots": (Q.late_snapshots, Q.LATE_SNAPSHOTS_SQL),
}

REPORT = ("file_name string, line_no bigint, source_id string, target_id string, candidates string, "
          "decision string, target_repo string, source_heading string, target_heading string, "
          "reviewer string, received_at timestamp")
PENDING = "file_name string, line_no bigint, source_id string, source_heading string, received_at timestamp"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = data_dir() / scale
    assert_same_rows(fn(spark, str(folder)), duck(folder), sql)


def _write(spark, folder, reports, pending):
    spark.createDataFrame(reports, REPORT).write.parquet(f"{folder}/link_reports.parquet")
    spark.createDataFrame(pending, PENDING).write.parquet(f"{folder}/pending_reports.parquet")


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_hand_built_reports(spark, scratch):
    sid = "1" * 18
    reports = [
        # the newest snapshot lands first; the older one lands two days later (late)
        ("AA-P1-established-20240301.tsv", 1, sid, "T1", "1", "auto", "idref", "a", "b", None, _t(1)),
        ("AA-P1-established-20240201.tsv", 1, sid, "T1", "1", "auto", "idref", "a", "b", None, _t(3)),
        ("AA-P1-established-20240201.tsv", 2, f" {sid} ", "T1", "2", "auto", "idref", "a", "b", None, _t(5)),
        # landing at the very same time as a newer file is not late
        ("BB-P2-established-20240101.tsv", 1, "1O" + "1" * 16, "T2", "1", "auto", "idref", "a", "b", None, _t(2)),
        ("BB-P2-established-20240105.tsv", 1, "2" * 17, '"loc-nz-auth-none"', "1", "auto", "idref", "a", "b",
         None, _t(2)),
        # a file name without instance or snapshot is never flagged; a manual decision is not counted
        ("report.tsv", 1, sid + "\n", "T1", "1", "manuel", "idref", "a", "b", "r1", _t(9)),
        ("AA-P1-established-20240201.tsv", 3, "3" * 18, "T1", "0", "auto", "idref", "a", "b", None, _t(4)),
    ]
    pending = [("AA-P1-undefined-20240101.tsv", 1, "4" * 18, "x", _t(8))]
    _write(spark, scratch, reports, pending)

    late = [tuple(r) for r in Q.late_snapshots(spark, scratch).collect()]
    assert late == [("established", "AA-P1", "AA-P1-established-20240201.tsv", "20240201", _t(3), "20240301", 3)]

    bad = {(r["line_no"], r["source_id"], r["reason"]) for r in Q.malformed_source_ids(spark, scratch).collect()}
    assert bad == {(2, f" {sid} ", "surrounding space"), (1, "1O" + "1" * 16, "not 18 digits"),
                   (1, "2" * 17, "not 18 digits"), (1, sid + "\n", "surrounding space")}

    top = [tuple(r) for r in Q.target_concentration(spark, scratch, top=5).collect()]
    # automatic links to a real target: T1 three times (one source, padded once), T2 once; the
    # no-link, the manual decision and the placeholder are left out
    assert top == [("T1", 3, 1, 1, 75.0, 1), ("T2", 1, 1, 1, 25.0, 2)]
