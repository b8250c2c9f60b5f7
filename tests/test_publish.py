"""Benchmark files against the benchmark's rows."""

import os

import pytest

from linkaudit.plans import crosswalk_partner, direct_partner, publish
from linkaudit.sources import sinks
from tests.conftest import data_dir
from tests.helpers import duck

SMALL = data_dir() / "sf0.001"


def _read(spark, path):
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def test_files_hold_the_benchmark(spark, scratch):
    listed = {r["bucket"]: r for r in publish.publish_benchmark_files(spark, str(SMALL), out=scratch).collect()}
    sizes = dict(duck(SMALL).sql(f"SELECT bucket, count(*) FROM ({direct_partner.BENCHMARK_DIRECT_PARTNER_SQL}) GROUP BY 1").fetchall())
    names = ["target_heading", "nomcandidat", "prenomcandidat"]
    assert {b: r["columns"] for b, r in listed.items()} == {
        "communs": ["source_id", "target_id", *names], "communs-nonalignements": ["source_id"],
        "divergences": ["source_id", "matcher_target", "partner_target", *names],
        "divergences-nonalignements": ["source_id", "matcher_target", "partner_target", *names],
        "manquants": ["source_id", "target_id", "source_heading", *names[1:]],
        "restes": ["file_name", "line_no", "id_ec", "idref", *names[1:]]}
    for bucket, row in listed.items():
        found = _read(spark, f"{scratch}/{bucket}")
        assert found.columns == row["columns"] and found.count() == row["n_rows"] == sizes.get(bucket, 0)
    agreed = {tuple(r) for r in _read(spark, f"{scratch}/communs").select("source_id", "target_id").collect()}
    assert agreed == set(duck(SMALL).sql(
        f"SELECT source_id, partner_target FROM ({direct_partner.BENCHMARK_DIRECT_PARTNER_SQL}) WHERE bucket = 'communs'").fetchall())


def _tables(spark, folder, sure):
    report = "file_name string, line_no long, source_id string, target_id string, candidates string, decision string, source_heading string, target_heading string"
    link = "file_name string, line_no long, id_ec string, idref string, nomcandidat string, prenomcandidat string"
    for name, rows, ddl in (("link_reports", [("f", 1, "1" * 18, "t", "1", "auto", "s", "h")], report), ("sure_links", sure, link),
                            ("pending_reports", [], "file_name string, line_no long, source_id string, source_heading string"),
                            ("partner_nolinks", [], link.replace("idref string, ", ""))):
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_rerun_replaces_files_also_by_none(spark, scratch):
    # Two invented links: one that the matcher shares, one for an unknown source.
    links = [("p", 1, "1" * 18, "t", "n, \"q\"\nr", None), ("p", 2, "2" * 18, "t", None, None)]
    out = f"{scratch}/out"
    job = lambda sure, **chosen: {r["bucket"]: r["n_rows"] for r in publish.publish_benchmark_files(
        spark, _tables(spark, f"{scratch}/in", sure), out, **chosen).collect()}
    none = {"communs-nonalignements": 0, "divergences": 0, "divergences-nonalignements": 0, "manquants": 0}
    assert job(links, matcher_columns=["decision", "candidates"], partner_columns=[]) == none | {"communs": 1, "restes": 1}
    assert [tuple(r) for r in _read(spark, f"{out}/communs").collect()] == [("1" * 18, "t", "auto", "1")]
    assert job([]) == none | {"communs": 0}
    assert not [name for name in os.listdir(f"{out}/restes") if name.endswith(".csv") or "=" in name]
    assert _read(spark, f"{out}/communs").columns == ["source_id", "target_id", "target_heading", "nomcandidat", "prenomcandidat"]
    assert _read(spark, f"{out}/communs").count() == 0


@pytest.mark.parametrize("chosen, said", [({"matcher_columns": ["target_heading", "colour"]}, "colour"),
                                          ({"partner_columns": ["size"]}, "size"), ({"matcher_columns": ["source_id"]}, "source_id")])
def test_a_wrong_column_fails_before_writing(spark, scratch, chosen, said):
    with pytest.raises(ValueError, match=said):
        publish.publish_benchmark_files(spark, str(SMALL), out=f"{scratch}/out", **chosen)
    assert not os.path.exists(f"{scratch}/out")


def test_counts_taken_while_writing(spark, scratch):
    """Written counts equal those of a query of their own."""
    direct_partner.benchmark_direct_partner(spark, str(SMALL), out=f"{scratch}/direct")
    got = {r["set_name"]: int(r["n"]) for r in _read(spark, f"{scratch}/direct/counts").collect()}
    assert got == {r["set_name"]: r["n"] for r in direct_partner.set_counts(spark, str(SMALL)).collect()}
    buckets = crosswalk_partner.benchmark_crosswalk_partner(spark, str(SMALL), out=f"{scratch}/walk")
    rates = {r["metric"]: (int(r["n"]), int(r["base"])) for r in _read(spark, f"{scratch}/walk/rates").collect()}
    agreed = buckets.where("bucket = 'communs'").count()
    other = buckets.where("bucket = 'divergences'").count()
    assert rates == {"agreement": (agreed, agreed + other), "divergence": (other, agreed + other)}


def test_a_stored_table_follows_its_inputs(spark, scratch):
    source, path = f"{scratch}/source", f"{scratch}/stored"
    get = lambda: sinks.materialize(spark, path, lambda: spark.read.parquet(source).selectExpr("count(*) n", "uuid() run"), inputs=[source]).first()
    spark.range(3).write.parquet(source)
    first = get()
    assert first["n"] == 3 and get() == first
    spark.range(4).write.mode("append").parquet(source)
    assert get()["n"] == 7
