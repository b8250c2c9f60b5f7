"""File round trips in fresh folders: quoting, Latin-1, reordered headers,
missing columns, XML namespaces, and the writers."""

import os
from pathlib import Path

import pytest

from linkaudit.operators import export as X
from linkaudit.sources import delimited, marcxml, sinks


def _write(path: Path, text: str, encoding: str = "utf-8") -> str:
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_reports_read_as_text_with_file_and_line(spark, scratch):
    d = Path(scratch)
    header = "id source\tid cible\tnombre de candidats\tdécision d'alignement\tréservoir cible\t" \
             "forme principale source\tforme principale cible\tarbitre\n"
    a = _write(d / "AI-P1-established-20220927.tsv", header +
               "000000000000000012\t00000012X\t1\tauto\tidref\tMorel, \"Anne\"\tMorel, Anne\t\n"
               "000000000000000013\t\t0\tmanuel\tidref\tFavre, Luc\t\tarb_01\n"
               "000000000000000014\tNaN\t2\tauto\tidref\tx\ty\t\n")
    # same columns in another order
    b = _write(d / "AI-P2-established-20221001.txt",
               "arbitre\tid source\tid cible\tnombre de candidats\tdécision d'alignement\n"
               "arb_02\t000000000000000099\t000000099\t3\tmanuel\n")
    df = delimited.read_reports(spark, [a, b])
    rows = {(r["file_name"], r["line_no"]): r for r in df.collect()}
    assert rows[("AI-P1-established-20220927.tsv", 1)]["source_id"] == "000000000000000012"
    assert rows[("AI-P1-established-20220927.tsv", 2)]["target_id"] is None
    assert rows[("AI-P1-established-20220927.tsv", 3)]["target_id"] is None  # the NaN token
    assert rows[("AI-P2-established-20221001.txt", 1)]["reviewer"] == "arb_02"
    assert rows[("AI-P2-established-20221001.txt", 1)]["target_id"] == "000000099"


def test_line_numbers_follow_file_order_across_splits(spark, scratch):
    d = Path(scratch)
    lines = "".join(f"{i:018d}\t{i:09d}\t1\tauto\n" for i in range(5000))
    p = _write(d / "BIG-ONE-established-20240101.tsv",
               "id source\tid cible\tnombre de candidats\tdécision d'alignement\n" + lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = delimited.read_reports(spark, [p])
        got = sorted((r["line_no"], r["source_id"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, f"{i:018d}") for i in range(5000)]


def test_missing_required_column_fails_before_work(spark, scratch):
    p = _write(Path(scratch) / "X-Y-established-20240101.tsv", "id source\tarbitre\n1\ta\n")
    with pytest.raises(delimited.MissingColumns):
        delimited.read_reports(spark, [p])


def test_latin1_partner_file_with_spaces_in_names(spark, scratch):
    p = _write(Path(scratch) / "partner.tsv", "rero id\tidref id\tauthor heading\n(RERO)vtls000022969\t00000012X\tGenève, Hélène\n",
               encoding="latin-1")
    rows = delimited.read_partner_files(spark, [p]).collect()
    assert rows[0]["rero_id"] == "(RERO)vtls000022969" and rows[0]["author_heading"] == "Genève, Hélène"


XML = """<?xml version="1.0" encoding="UTF-8"?>
<collection xmlns="http://www.loc.gov/MARC21/slim">
  <record>
    <controlfield tag="001">(IDREF)00000012X</controlfield>
    <datafield tag="111" ind1="2" ind2=" ">
      <subfield code="a">Forum alpin</subfield><subfield code="n">05</subfield>
      <subfield code="d">1998</subfield><subfield code="c">Lausanne</subfield>
    </datafield>
  </record>
  <marc:record xmlns:marc="http://www.loc.gov/MARC21/slim">
    <marc:controlfield tag="001"> 000000139 </marc:controlfield>
    <marc:datafield tag="100" ind1="1" ind2=" "><marc:subfield code="a">Morel, Anne</marc:subfield></marc:datafield>
  </marc:record>
</collection>
"""


def test_marcxml_dump_with_namespaces_and_file_cap(spark, scratch):
    d = Path(scratch)
    _write(d / "dump-002.xml", XML)
    _write(d / "dump-001.xml", XML.replace("00000012X", "00000013X"))
    _write(d / "readme.txt", "not a dump")
    df = marcxml.read_marcxml(spark, str(d))
    rows = sorted((r["file_name"], r["record_no"], r["controlfield"][0]["value"]) for r in df.collect())
    assert rows == [("dump-001.xml", 1, "(IDREF)00000013X"), ("dump-001.xml", 2, " 000000139 "),
                    ("dump-002.xml", 1, "(IDREF)00000012X"), ("dump-002.xml", 2, " 000000139 ")]
    capped = marcxml.read_marcxml(spark, str(d), max_files=1)
    assert {r["file_name"] for r in capped.collect()} == {"dump-001.xml"}
    from linkaudit.operators.records import person_authorities
    ids = sorted(r["id"] for r in person_authorities(df).collect())
    assert ids == sorted(["000000139", "000000139", "00000012X", "00000013X"])


def test_partner_export_files(spark, scratch):
    rows = [("A-B-established-20240101.tsv", "000123", None, ""),
            ("A-B-established-20240101.tsv", "000124", '"loc-nz-auth-none"', ""),
            ("C-D-established-20240101.tsv", None, "00000012X", "")]
    df = spark.createDataFrame(rows, "report string, id_rero string, id_idref string, type string")
    out = f"{scratch}/export"
    X.write_partner_export(df, out)
    X.write_partner_export(df, out)  # a rerun overwrites
    part = Path(out) / "report=A-B-established-20240101.tsv"
    text = "".join(p.read_text() for p in sorted(part.glob("part-*")))
    assert text.splitlines()[0] == "id rero\tid idref\ttype"
    assert "NaN" not in text and text.count("000123") == 1
    combined = f"{scratch}/combined"
    X.write_partner_export(df, combined, combined=True)
    lines = "".join(p.read_text() for p in sorted(Path(combined).glob("part-*"))).splitlines()
    assert lines[0] == "id rero\tid idref\ttype" and len(lines) == 4
    X.write_partner_export(df.limit(0), f"{scratch}/empty", combined=True)
    assert not os.path.exists(f"{scratch}/empty")


def test_materialize_reuses_until_refresh(spark, scratch):
    path = f"{scratch}/stored"
    first = sinks.materialize(spark, path, lambda: spark.range(3)).count()
    again = sinks.materialize(spark, path, lambda: spark.range(10)).count()
    fresh = sinks.materialize(spark, path, lambda: spark.range(5), refresh=True).count()
    assert (first, again, fresh) == (3, 3, 5)


def test_record_lookup_reads_few_row_groups(spark, scratch, monkeypatch):
    from linkaudit.operators import links
    from linkaudit.plans import partners
    monkeypatch.setitem(links.INDEX_OPTIONS, "parquet.block.size", "20000")
    spark.range(40_000).selectExpr("id row_no", "cast(id as string) id", "concat('(PRT)sys', lpad(reverse(cast(id as string)), 9, '0')) id_rero",
                                   "cast(null as string) id_rero_a", "concat('Name ', id) main_form").coalesce(1).write.parquet(f"{scratch}/crosswalk.parquet")
    spark.createDataFrame([("p", 1, "000000021", "t", "Morel")], "file_name string, line_no long, rero_id string, idref_id string, author_heading string") \
        .write.parquet(f"{scratch}/partner_links.parquet")
    find = lambda *args: partners.find_records(spark, scratch, *args, index=f"{scratch}/index")
    found = find("000000021")
    assert {(r["origin"], r["other_id"]) for r in found.collect()} == {("crosswalk", "12"), ("crosswalk", "120"), ("crosswalk", "1200"), ("crosswalk", "12000"), ("partner_links", "t")}
    plan = found._jdf.queryExecution().executedPlan()
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < read < 20_000, read
    assert [tuple(r) for r in find(None, "^Name 77$").collect()] == [("crosswalk", "(PRT)sys000000077", "77", "Name 77")]
