"""Deliveries as they come: layouts, odd lines, damaged dumps, and the jobs
that start from them.  All files here are made up for the tests."""

from pathlib import Path

import pytest

from linkaudit.plans import delivery, partners, reports, validation
from linkaudit.sources import delimited
from linkaudit.sources.delivery import UnknownLayout, recognise

REPORT = "id source\tid cible\tnombre de candidats\tdécision d'alignement\tforme principale source\n"


def _deliver(folder: str, **files: str | bytes) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (Path(folder) / name).write_bytes(text if isinstance(text, bytes) else text.encode())
    return folder


FILES = {
    # A byte-order mark, line breaks and separators inside values, and a target whose quotes belong to it.
    "A-B established+20240101.tsv": "﻿" + REPORT + '012\t00000012X\t1\tauto\t"two\nlines\tand a ""quote"""\n 013 \t"""loc-nz-auth-none"""\t0\tmanuel\t\n\t\t\t\t\n',
    "C-D [x].txt": REPORT.replace("\n", "\r\n") + "014\t\t0\tauto\tLuc\r\n" * 2,
    "C-D-undefined.tsv": "forme principale source\tid source\nAnne\t099\n",
    "partner.tsv": "rero id\tidref id\tauthor heading\tnote\n(PRT)sys000000012\t00000012X\tGenève\tx\n".encode("latin-1"),
    "sure.csv": 'ID_EC,IdRef,nomcandidat,prenomcandidat\nEC000000000000000012,00000012X,"Morel, A.",\n',
    "refused.csv": "ID_EC,nomcandidat,prenomcandidat\n",
    "experimental.csv": "auth_id,IdRef_CANDIDAT\n000000000000000012,00000012X\n",
    "walk.csv": "id,id_rero,id_rero_a,main_form\n000000000000000012,(PRT)sys000000012,,Morel\n",
    "local-persons.tsv": "id\trepo_id\ttag\tsubfields_content_for_tag2\n000000000000000012\tr\t100\t$$a Morel\n",
    "dump.xml": '<?xml version="1.0"?>\n<collection><record type="a"><controlfield tag="001"> (IDREF)1 </controlfield>'
                '<datafield tag="100" ind1="1" ind2=" "><subfield code="a">Morel &amp; Co</subfield></datafield></record></collection>',
}


def test_every_layout_is_recognised_and_listed(spark, scratch):
    listed = delivery.load_delivery(spark, _deliver(f"{scratch}/in", **FILES), f"{scratch}/out")
    assert sorted(map(tuple, listed.collect())) == [
        ("authority_records", "dump.xml", 1, 1), ("crosswalk", "walk.csv", 1, 1), ("experimental_links", "experimental.csv", 1, 1),
        ("link_reports", "A-B established+20240101.tsv", 3, 2), ("link_reports", "C-D [x].txt", 2, 1),
        ("local_records", "local-persons.tsv", 1, 1), ("partner_links", "partner.tsv", 1, 1), ("partner_nolinks", "refused.csv", 0, 0),
        ("pending_reports", "C-D-undefined.tsv", 1, 1), ("sure_links", "sure.csv", 1, 1)]
    rows = spark.read.parquet(f"{scratch}/out/link_reports.parquet").orderBy("file_name", "line_no").collect()
    assert [(r["source_id"], r["target_id"], r["source_heading"]) for r in rows] == [
        ("012", "00000012X", 'two\nlines\tand a "quote"'), (" 013 ", '"loc-nz-auth-none"', None), (None, None, None),
        ("014", None, "Luc"), ("014", None, "Luc")]
    assert len({(r["file_name"], r["line_no"]) for r in rows}) == 5
    (partner,) = spark.read.parquet(f"{scratch}/out/partner_links.parquet").collect()
    assert (partner["author_heading"], partner["note"]) == ("Genève", "x")


def test_jobs_start_from_a_delivery(spark, scratch):
    folder = _deliver(f"{scratch}/in", **FILES)
    table = reports.ingest_reports(spark, f"{scratch}/a", out=f"{scratch}/stored", delivery=folder)
    assert table.count() == 6 and spark.read.parquet(f"{scratch}/stored/quarantine").count() == 6
    links = partners.ingest_partner_links(spark, f"{scratch}/b", out=f"{scratch}/links", delivery=folder)
    want = {("sure", "000000000000000012"), ("experimental", "000000000000000012"), ("crosswalk", "000000000000000012")}
    assert {(r["kind"], r["source_id"]) for r in links.collect()} == want
    assert {(r["kind"], r["source_id"]) for r in spark.read.schema(links.schema).parquet(f"{scratch}/links").collect()} == want
    (record,) = validation.ingest_authority_records(spark, f"{scratch}/c", delivery=folder).collect()
    assert (record["id"], record["a100"]) == ("1", "Morel & Co")
    (local,) = validation.ingest_local_records(spark, f"{scratch}/d", delivery=folder).collect()
    assert (local["id"], local["a100"]) == ("000000000000000012", "Morel")


@pytest.mark.parametrize("header, error, said", [
    ("a\tb\n1\t2\n", UnknownLayout, "odd.tsv"),
    ("id source\tid cible\tnombre de candidats\n1\t2\t3\n", delimited.MissingColumns, "decision"),
    ("id_ec,idref,idref\n1,2,3\n", UnknownLayout, "twice"),
])
def test_a_bad_file_stops_the_load_before_it_begins(spark, scratch, header, error, said):
    folder = _deliver(f"{scratch}/in", **{"good.tsv": REPORT + "1\t2\t3\tauto\tx\n", "odd.tsv": header})
    with pytest.raises(error, match=said):
        delivery.load_delivery(spark, folder, f"{scratch}/out")
    assert not Path(f"{scratch}/out").exists()


def test_the_closest_layout_wins():
    of = lambda line: recognise("f", line)[0].table
    assert of("source_id\tsource_heading") == "pending_reports"
    assert of("id_ec,nomcandidat,prenomcandidat") == "partner_nolinks"
    assert of("id_ec,nomcandidat,prenomcandidat,idref") == "sure_links"


def test_order_and_splits(spark, scratch):
    """A large file is read by several tasks, and line numbers keep its order."""
    lines = "".join(f"{i:018d}\t{i:09d}\t1\tauto\tx\n" for i in range(5000))
    folder = _deliver(f"{scratch}/in", **{"a.tsv": REPORT + lines, "b.tsv": REPORT + lines[:400]})
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "3000"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        from linkaudit.sources import delivery as source
        table = source.read_tables(spark, source.recognise_files(spark, folder))["link_reports"]
        assert table.rdd.getNumPartitions() > 5
        rows = table.where("file_name = 'a.tsv'").orderBy("line_no").collect()
        plan = table._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert [int(r["source_id"]) for r in rows] == list(range(5000))
    assert len({r["line_no"] for r in rows}) == 5000
    assert "Exchange" not in plan and "Join" not in plan


RECORD = '<{p}record><{p}controlfield tag="001">(IDREF){i} &amp; </{p}controlfield><{p}datafield tag="100" ind1="1" ind2=" ">' \
         '<{p}subfield code="a">N{i}</{p}subfield><{p}subfield code="b">x</{p}subfield></{p}datafield>{damage}</{p}record>\n'


@pytest.mark.parametrize("prefix, size", [("", "128MB"), ("marc:", "128MB"), ("", "3000")])
def test_damaged_records_cost_no_other(spark, scratch, prefix, size):
    damage = {7: f"<{prefix}datafield>", 8: "</wrong>", 50: "<"}
    dump = "<collection>" + "".join(RECORD.format(p=prefix, i=i, damage=damage.get(i, "")) for i in range(1, 101))
    # The text of one record breaks off, and another has no id.
    dump += f'<{prefix}record><{prefix}controlfield tag="001">cut<\n' + RECORD.format(p=prefix, i=102, damage="")
    dump += f"<{prefix}record><{prefix}datafield></{prefix}record></collection>"
    folder = _deliver(f"{scratch}/in", **{"one.xml": dump, "two.xml": dump})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        found = sorted(map(tuple, delivery.load_registry_dumps(spark, folder, f"{scratch}/out").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [(7, "7 &"), (8, "8 &"), (50, "50 &"), (101, "cut"), (103, None)]
    assert found == sorted(((name, *row) for name in ("one.xml", "two.xml") for row in want), key=str)
    intact = spark.read.parquet(f"{scratch}/out/authority_records.parquet").where("file_name = 'two.xml'").orderBy("record_no").collect()
    assert [r["datafield"][0]["subfield"][0]["value"] for r in intact] == [f"N{i}" for i in range(1, 103) if i not in (7, 8, 50, 101)]
    assert intact[0]["controlfield"][0]["value"] == "(IDREF)1 & " and len(intact[0]["datafield"][0]["subfield"]) == 2
    raw = spark.read.parquet(f"{scratch}/out/damaged_records.parquet").where("position = 7").first()["raw"]
    assert raw == RECORD.format(p=prefix, i=7, damage=damage[7]).strip()
