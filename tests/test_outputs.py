"""Jobs that write their results: every expected table is written, once,
with the rows the job returns."""

import os

from linkaudit.plans import direct_partner, review, validation
from tests.conftest import data_dir


def _listing(path):
    return sorted(x for x in os.listdir(path) if not x.startswith((".", "_")))


def test_review_writes_buckets_and_rates(spark, scratch):
    folder = str(data_dir() / "sf0.001")
    result = review.review_against_auto(spark, folder, out=f"{scratch}/rev")
    assert _listing(f"{scratch}/rev") == ["buckets", "rates"]
    assert _listing(f"{scratch}/rev/buckets") == ["confirmed", "divergent", "nolink_contradicted"]
    rates = spark.read.option("header", True).csv(f"{scratch}/rev/rates")
    assert sorted(r["metric"] for r in rates.collect()) == ["confirmed", "divergent", "nolink_contradicted"]
    written = sum(spark.read.parquet(f"{scratch}/rev/buckets/{b}").count() for b in _listing(f"{scratch}/rev/buckets"))
    assert written == result.count()


def test_validation_writes_report_and_suspects(spark, scratch):
    folder = str(data_dir() / "sf0.001")
    annotated = validation.validate_links(spark, folder, out=f"{scratch}/val")
    assert _listing(f"{scratch}/val") == ["annotated", "suspects"]
    assert _listing(f"{scratch}/val/suspects") == ["author_title", "dates", "errors", "forms"]
    suspects = validation.route_suspects(spark, folder)
    for cat in ["author_title", "dates", "errors", "forms"]:
        assert (spark.read.parquet(f"{scratch}/val/suspects/{cat}").count()
                == suspects.where(suspects["category"] == cat).count())
    assert annotated.count() == spark.read.parquet(f"{folder}/link_reports.parquet").count()


def test_benchmark_writes_buckets_rates_and_counts(spark, scratch):
    folder = str(data_dir() / "sf0.001")
    buckets = direct_partner.benchmark_direct_partner(spark, folder, out=f"{scratch}/bd")
    assert _listing(f"{scratch}/bd") == ["buckets", "counts", "rates"]
    names = {b.split("=", 1)[1] for b in _listing(f"{scratch}/bd/buckets")}
    assert names == {r["bucket"] for r in buckets.select("bucket").distinct().collect()}
