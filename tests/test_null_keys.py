"""Benchmarks in which null keys match, against their rows."""

from collections import Counter

import pytest

from linkaudit.plans import crosswalk_partner, direct_partner, null_keys
from tests.conftest import data_dir
from tests.test_rules_cases import REPORT_SCHEMA, WHEN


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param != "made up":
        return str(data_dir() / request.param)
    # Invented lines: sources 1 to 4 have no partner number, and some targets are null.
    path = str(tmp_path_factory.mktemp("nulls"))
    ids = [str(i) * 18 for i in range(1, 7)]
    reports = [("f", i, source, target, candidates, "auto", "idref", None, None, None, WHEN) for i, (source, target, candidates) in enumerate([
        (ids[0], "t1", "1"), (ids[0], None, "1"), (ids[1], None, "0"), (ids[4], None, "2"), (ids[5], "t1", "1"), (None, None, "1")])]
    link = "file_name string, line_no long, id_ec string, idref string, nomcandidat string, prenomcandidat string"
    for name, rows, schema in (
            ("link_reports", reports, REPORT_SCHEMA),
            ("pending_reports", [("p", 1, ids[2], None)], "file_name string, line_no long, source_id string, source_heading string"),
            ("partner_links", [("q", i, key, target, None) for i, (key, target) in enumerate([
                ("none", "t1"), ("nil", "t1"), ("void", None), ("x5", None), ("x6", "t1"), (None, "t2")])],
             "file_name string, line_no long, rero_id string, idref_id string, author_heading string"),
            ("crosswalk", [(i, source, key, None, None) for i, (source, key) in enumerate(
                [*((s, None) for s in ids[:4]), (ids[0], "no"), (ids[4], "y5"), (ids[5], "y6")])],
             "row_no long, id string, id_rero string, id_rero_a string, main_form string"),
            ("sure_links", [("s", i, source, target, None, None) for i, (source, target) in enumerate([(ids[0], None), (ids[4], None), (ids[4], "t1"), (None, None)])], link),
            ("partner_nolinks", [("n", 1, ids[0], None, None)], link.replace("idref string, ", ""))):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_counts_equal_the_rows_of_both_benchmarks(spark, folder):
    want = {}
    for name, job in (("crosswalk", crosswalk_partner.benchmark_crosswalk_partner), ("direct", direct_partner.benchmark_direct_partner)):
        off, on = (Counter(r["bucket"] for r in job(spark, folder, null_keys_match=option).select("bucket").collect()) for option in (False, True))
        want |= {(name, bucket): (off[bucket], on[bucket]) for bucket in null_keys.BUCKETS[name]}
        assert {*off, *on} <= {*null_keys.BUCKETS[name]}
    got = {(r["benchmark"], r["bucket"]): (r["n_off"], r["n_on"]) for r in null_keys.null_key_effects(spark, folder).collect()}
    assert got == want
    if "nulls" in folder:
        # Source 6 agrees anyway and source 5 by null targets.  Source 1 stands twice without a number: each time its link
        # to t1 meets two lines with that target, and its link without a target one.
        assert got["crosswalk", "communs"] == (1, 1 + 1 + 2 * (2 + 1))
