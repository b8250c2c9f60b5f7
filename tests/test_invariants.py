"""Invariants of the benchmark and validation jobs, approximate answers
within their stated error, and plan checks (no Python evaluation, no
cartesian product, filters pushed to the scan)."""

import pytest
from pyspark.sql import functions as F

from linkaudit.plans import direct_partner, reports, validation
from tests.conftest import data_dir
from tests.helpers import duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_classes_partition_reports(spark, scale):
    folder = str(data_dir() / scale)
    counts = {r["class"]: r["n"] for r in reports.classify_decisions(spark, folder)
              .groupBy("class").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = spark.read.parquet(f"{folder}/link_reports.parquet").count()
    assert set(counts) <= {"auto_link", "auto_nolink", "non_auto"} and sum(counts.values()) == total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlap_splits_into_agreed_and_divergent(spark, scale):
    folder = str(data_dir() / scale)
    sets = {r["set_name"]: r["n"] for r in direct_partner.set_counts(spark, folder).collect()}
    assert sets["source_overlap"] == sets["agreed_links"] + sets["divergent_links"]
    assert sets["source_overlap"] == direct_partner.source_overlap(spark, folder).count()
    rec = direct_partner.benchmark_reconciliation(spark, folder).first()
    assert rec["partner_links"] == sets["partner_links"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_validation_keeps_every_row(spark, scale):
    folder = str(data_dir() / scale)
    total = spark.read.parquet(f"{folder}/link_reports.parquet").count()
    assert validation.recombine_report(spark, folder).count() == total


def test_repartitioning_changes_nothing(spark):
    folder = str(data_dir() / "sf0.001")
    first = rows_of_spark(direct_partner.benchmark_direct_partner(spark, folder))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of_spark(direct_partner.benchmark_direct_partner(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == again


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_targets_within_five_percent(spark, scale):
    folder = data_dir() / scale
    exact = dict(duck(folder).sql(
        "SELECT nullif(regexp_extract(file_name, '[A-Za-z0-9_]+-[A-Za-z0-9_]+'), '') AS i, "
        "count(DISTINCT CASE WHEN candidates IS DISTINCT FROM '0' THEN target_id END) FROM link_reports GROUP BY 1"
    ).fetchall())
    for r in reports.approx_distinct_targets(spark, str(folder)).collect():
        assert abs(r["targets_est"] - exact[r["instance"]]) <= 0.05 * exact[r["instance"]]


def test_heading_distance_quantiles_rank(spark):
    folder = str(data_dir() / "sf0.01")
    got = reports.heading_distance_quantiles(spark, folder).collect()
    from tests import pyref
    values = []
    for row in spark.read.parquet(f"{folder}/link_reports.parquet").collect():
        if row["decision"] == "auto" and row["target_repo"] == "idref":
            s, t = pyref.clean_heading(row["source_heading"]), pyref.clean_heading(row["target_heading"])
            if s and t:
                values.append(pyref.rel(s, t))
    values.sort()
    n = len(values)
    for r in got:
        assert r["n"] == n
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n


PLANNED = [direct_partner.benchmark_direct_partner, direct_partner.set_counts, reports.progress_report,
           validation.resolve_verdict, validation.recombine_report]


@pytest.mark.parametrize("job", PLANNED, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm(spark, job):
    plan = job(spark, str(data_dir() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = reports.manual_decisions(spark, str(data_dir() / "sf0.001"))._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(decision), EqualTo(decision,manuel)]" in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint,source_id:string,target_id:string," \
           "candidates:string,decision:string,reviewer:string>" in plan
