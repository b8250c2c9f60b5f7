"""Web archives: round trips, revisits, filters and archives of other tools."""

import gzip
import hashlib
import io
import re

import pytest

from linkaudit.llm import warc

# Invented pages; the odd ones test addresses, sizes and repeats.
PAGES = [(i, f"http://a.example/{i}", f"<p>{i % 7}</p>" * 20) for i in range(40)]
PAGES += [(100, "http://a.example/x y\r\nWARC-Type: fake", None), (101, None, ""), (102, "é", "short"), (103, "b", "short"),
          (104, "c", "é" * 50), (105, "c", "é" * 50), (106, "d", "WARC/1.1\r\n\r\n" * 20), (107, "e", "long " * 500_000),
          (None, "f", "<p>1</p>" * 20), (5, PAGES[5][1], PAGES[5][2])]


def want(pages):
    first = {}
    for key, _, html in sorted((p for p in pages if p[0] is not None), key=lambda p: p[0]):
        first.setdefault(html or "", key)
    for key, _, html in pages:
        data = (html or "").encode()
        to = first.get(html or "")
        again = key is not None and len(data) >= 100 and to < key
        yield key, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", to if again else None


@pytest.mark.parametrize("size", [warc.ARCHIVE_BYTES, 500])
def test_round_trip(spark, scratch, monkeypatch, size):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", size)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as first", "2 as digest")
    pages.repartition(4).write.parquet(f"{scratch}/pages.parquet")
    got = warc.archived_pages(spark, scratch)
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got.collect()) == order(want(PAGES))


def test_filters_reach_the_reader(spark, scratch):
    rows = [("response", "<urn:a:1>", "http://a.example/1", b"one"), ("response", "<urn:a:2>", "http://b.example/", b"two" * 90_000),
            ("metadata", "<urn:a:3>", None, None)]
    warc.write_archives(spark.createDataFrame(rows, "record_type string, record_id string, uri string, payload binary"), f"{scratch}/a b")
    read = lambda *args: warc.read_archives(spark, f"{scratch}/a b", *args)
    found = read("record_type = 'response' and uri like 'http://b%' and payload_bytes > 5")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Filter.*(StartsWith|response)", plan), plan
    assert [(r["record_id"], bytes(r["payload"])) for r in found.collect()] == [("<urn:a:2>", b"two" * 90_000)]
    assert read("payload is not null", False).count() == 0


def test_queries_on_one_frame_keep_their_filters_apart(spark, scratch):
    rows = [("response", "<urn:a:1>", "http://a"), ("metadata", "<urn:a:2>", None)]
    warc.write_archives(spark.createDataFrame(rows, "record_type string, record_id string, uri string"), scratch)
    every = warc.read_archives(spark, scratch, "record_type in ('response', 'metadata')")
    one, other = every.where("uri = 'http://a'"), every.where("record_type = 'metadata'")
    assert one.select("record_id").union(other.select("record_id")).count() == 2
    assert [r["record_id"] for r in other.collect()] == ["<urn:a:2>"]
    assert every.count() == 2


def test_unwanted_payloads_are_not_unpacked(monkeypatch):
    data = b"".join(warc._record({"WARC-Type": kind}, b"x" * 5_000_000) for kind in ("response", "request", "response"))
    content = []
    more = warc._Content._more
    monkeypatch.setattr(warc._Content, "_more", lambda self, n: (content.append(n), more(self, n))[1])
    assert [r[0] for r in warc.records(io.BufferedReader(io.BytesIO(data)), [warc.EqualTo(("record_type",), "request")], False)] == ["request"]
    assert len(content) <= 6


@pytest.mark.parametrize("pack", [lambda r: r, gzip.compress], ids=["plain", "gzip"])
@pytest.mark.parametrize("whole", [True, False])
def test_other_tools(pack, whole):
    # Made-up records, with a folded header line and an answer cut off after its headers.
    block = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"body\r\n\r\n" * 20_000
    made = [b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a\r\n  b\r\nContent-Type: application/http; msgtype=response\r\n"
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block),
            b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"] * 2
    data = pack(b"".join(made)) if whole else b"".join(map(pack, made))
    found = list(warc.records(io.BufferedReader(io.BytesIO(data)), []))
    assert [(r[0], r[2], r[-2]) for r in found] == [("response", "http://a b", 160_000), ("resource", None, 3)] * 2
    assert found[0][-1] == b"body\r\n\r\n" * 20_000 and found[1][-1] == b"abc"
    only = list(warc.records(io.BufferedReader(io.BytesIO(data)), [warc.EqualTo(("record_type",), "resource")]))
    assert [r[-1] for r in only] == [b"abc"] * 2
    with pytest.raises(EOFError):
        list(warc.records(io.BufferedReader(io.BytesIO(data[:-30] if pack is gzip.compress else data[:-8])), []))


def test_empty(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    none.write.parquet(f"{scratch}/pages.parquet")
    assert warc.archived_pages(spark, scratch).collect() == []
