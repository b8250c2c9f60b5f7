"""The consensus audit, the doubt scores, the decision store and the partner
export against results worked out separately."""

import logging
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from linkaudit.operators import current as CU
from linkaudit.operators.export import write_partner_export
from linkaudit.plans import current, direct_partner, graph, review
from linkaudit.plans.common import SQL_AUTO_LINK, SQL_AUTO_NOLINK, SQL_NOLINK, SQL_SURE, with_views
from linkaudit.streaming import jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck, rows_of_spark

SMALL = data_dir() / "sf0.001"

PARTNER_BUCKETS_SQL = with_views(SQL_SURE, SQL_AUTO_LINK, SQL_AUTO_NOLINK, SQL_NOLINK, review.SQL_PRIORITY) + """
SELECT 'communs' AS bucket, a.source_id, a.target_id AS matcher_target, pu.target_id AS partner_target
FROM auto_link a JOIN pu USING (source_id) WHERE a.target_id = pu.target_id
UNION ALL SELECT 'divergences', a.source_id, a.target_id, pu.target_id
FROM auto_link a JOIN pu USING (source_id) WHERE (a.target_id = pu.target_id) IS NOT TRUE
UNION ALL SELECT 'divergences', a.source_id, a.target_id, NULL FROM auto_link a JOIN nol ON a.source_id = nol.src
UNION ALL SELECT 'divergences-nonalignements', a.source_id, a.target_id, s.idref
FROM auto_nolink a JOIN sure s ON a.source_id = s.src
UNION ALL SELECT 'communs-nonalignements', a.source_id, a.target_id, NULL
FROM auto_nolink a JOIN nol ON a.source_id = nol.src
"""


def test_audit_compares_matcher_partner_and_reviews(spark):
    audit = review.consensus_audit(spark, str(SMALL))
    partner = audit.where("comparison = 'partner'").select("bucket", "source_id", "matcher_target", "partner_target")
    assert_same_rows(partner, duck(SMALL), PARTNER_BUCKETS_SQL)
    for name, job, target in (("review_auto", review.review_against_auto, "matcher_target"),
                              ("review_consensus", review.review_against_consensus, "consensus_target")):
        columns = ["bucket", "source_id", target, "review_target", "review_decision", "reviewer"]
        got = audit.where(F.col("comparison") == name).select(
            *["matcher_target" if c == target else c for c in columns])
        assert rows_of_spark(got) == rows_of_spark(job(spark, str(SMALL)).select(*columns))


def test_audit_writes_each_comparison(spark, scratch):
    review.consensus_audit(spark, str(SMALL), out=scratch)
    assert {"against_auto", "against_consensus", "against_partner", "consensus"} <= set(os.listdir(scratch))
    rates = spark.read.option("header", True).csv(f"{scratch}/against_partner/rates")
    assert {r["metric"] for r in rates.collect()} == {
        "agreement", "divergence", "nolink_agreement", "contested", "false_nolink"}


def test_every_automatic_link_gets_a_doubt_score(spark):
    found = graph.learned_link_doubt(spark, str(SMALL))
    links = duck(SMALL).sql(with_views(SQL_AUTO_LINK) + "SELECT file_name, line_no FROM auto_link").fetchall()
    rows = found.select("file_name", "line_no", "doubt").collect()
    assert Counter((r[0], r[1]) for r in rows) == Counter(links)
    assert all(0 <= r[2] <= 1 for r in rows)


def test_batches_and_stream_share_one_decision_store(spark, scratch):
    store = f"{scratch}/store"
    reports = spark.read.parquet(str(SMALL / "link_reports.parquet"))
    names = sorted(r[0] for r in reports.select("file_name").distinct().collect())
    for name in names[:3]:
        CU.upsert_current(spark, store, reports.where(F.col("file_name") == name))
    # The last merge stored its own instance only.
    assert len([x for x in os.listdir(f"{store}/version=3") if x.startswith("instance=")]) == 1
    want = rows_of_spark(current.upsert_current_decisions(spark, str(SMALL)))
    assert rows_of_spark(jobs.stream_current_decisions(spark, str(SMALL), store)) == want
    CU.upsert_current(spark, store, reports.where(F.col("file_name") == names[0]))
    assert rows_of_spark(CU.read_current(spark, store).select(*CU.COLUMNS)) == want


def test_empty_rerun_replaces_an_older_export(spark, scratch):
    rows = spark.createDataFrame([("A-B-20240101.tsv", "001", "t", "")],
                                 "report string, id_rero string, id_idref string, type string")
    for combined in (True, False):
        out = f"{scratch}/export-{combined}"
        write_partner_export(rows, out, combined)
        assert len(list(Path(out).rglob("*.csv"))) == 1
        write_partner_export(rows.limit(0), out, combined)
        assert not any("001" in f.read_text() for f in Path(out).rglob("*.csv"))
    write_partner_export(rows.limit(0), f"{scratch}/none", combined=True)
    assert not os.path.exists(f"{scratch}/none")


def test_unaccounted_partner_links_raise_an_alert(spark, caplog):
    with caplog.at_level(logging.WARNING):
        row = direct_partner.benchmark_reconciliation(spark, str(SMALL)).first()
    assert row["unaccounted"] != 0 and "unaccounted" in caplog.text
