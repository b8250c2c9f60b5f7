"""The stages together on a table with planted junk and copies."""

import random

import numpy as np

import corpus_pipeline
from linkaudit.llm import mixing


def test_stages_keep_one_clean_copy(spark, scratch):
    numbers = random.Random(6)
    word = lambda: "".join(numbers.choices("etaoinshr", k=numbers.randrange(2, 9)))
    prose = lambda: "\n".join(" ".join(word() for _ in range(12)) for _ in range(12))
    rows = [(i, prose(), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1].replace(" ", "%%% "), "en", "s0", 0) for i in range(5)]
    near = [list(rows[i][1]) for i in range(5)]
    for text in near:
        text[::60] = "x" * len(text[::60])
    rows += [(200 + i, "".join(text), "en", "s1", 0) for i, text in enumerate(near)]
    rows += [(300, rows[9][1], "en", "s2", 0), (301, None, None, None, None), (302, "", "en", "s1", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        assert name == "byte-level BPE" or result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    ids = [r["doc_id"] for r in docs.collect()]
    assert set(range(60)) <= set(ids) and not set(ids) & {100, 101, 102, 103, 104, 300, 301, 302}
    assert len(ids) == len(set(ids))
    assert all(len(np.frombuffer(r["ids"], "<u4")) for r in docs.collect())


def test_the_mixed_order_reaches_the_result(spark, scratch, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 2000)
    numbers = random.Random(3)
    words = ["".join(numbers.choices("etaoinshr", k=numbers.randrange(2, 9))) for _ in range(4000)]
    rows = [(i, "\n".join(" ".join(numbers.choices(words, k=12)) for _ in range(8)), "en", "ab"[i % 4 == 0], 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    mixed = []
    stages = dict(corpus_pipeline.STAGES)

    def mix(spark, docs, folder):
        mixed.append({r["doc_id"]: r["slot"] for r in mixing.mix(docs).collect()})
        return stages["source mixture"](spark, docs, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, mix if name == "source mixture" else stage) for name, stage in corpus_pipeline.STAGES])
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = corpus_pipeline.run(spark, scratch).orderBy("place").collect()
    finally:
        spark.conf.unset(merging)
    assert len({r["place"] >> 40 for r in found}) > 2
    slots = [mixed[0][r["doc_id"]] for r in found]
    assert slots == sorted(slots) and len(slots) == len(mixed[0]) > 300


def test_run_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
