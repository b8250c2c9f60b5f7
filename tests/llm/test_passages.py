"""Recurring passages against a count of all windows."""

import random
import re
from collections import Counter

from linkaudit.llm import passages


def test_documents_against_all_windows(spark, monkeypatch):
    monkeypatch.setattr(passages, "_SHARD_WORDS", 500)
    numbers = random.Random(8)
    words = lambda n: numbers.choices([f"w{i}" for i in range(300)] + ["é", "a"], k=n)
    shared = [words(numbers.choice([34, 35, 36, 60, 200])) for _ in range(12)]
    texts = [None, "", " \n", "one", "again " * 36, "again " * 34, "a b " * 40, " ".join(words(35)), "x\x1cy " * 3]
    for _ in range(80):
        parts = [words(numbers.randrange(0, 50))]
        for _ in range(numbers.randrange(3)):
            passage = numbers.choice(shared)
            a = numbers.randrange(0, 3)
            parts += [passage[a:len(passage) - numbers.randrange(0, 3)], words(numbers.randrange(0, 40))]
        texts.append(numbers.choice([" ", "\n", " \t "]).join(w for part in parts for w in part))
    texts += [texts[20], texts[21] + " end"]
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    windows = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, region int")
    got = {r["doc_id"]: r for r in passages.without_recurring_passages(docs.repartition(5)).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(split):
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert got[i]["n_words"] == len(w) and got[i]["n_removed"] == len(gone), i
        assert got[i]["text"] == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_regions_of_a_frequent_passage_are_spread(spark, monkeypatch):
    monkeypatch.setattr(passages, "_SHARD_WORDS", 500)
    locate = passages._locate

    def bounded(batches):
        batches = list(batches)
        anchors = Counter(anchor for batch in batches for anchor in batch.column(0).to_pylist())
        assert max(anchors.values(), default=0) < 150
        yield from locate(iter(batches))
    monkeypatch.setattr(passages, "_locate", bounded)
    # Small partitions stay apart, as large ones would.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    shared = " ".join(f"w{i}" for i in range(50))
    texts = [" ".join([*(f"a{i}-{k}" for k in range(40)), shared, *(f"b{i}-{k}" for k in range(40))]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    try:
        got = passages.without_recurring_passages(docs).collect()
    finally:
        spark.conf.unset(merging)
    assert [r["n_removed"] for r in got] == [50] * 300
    assert all("w" not in r["text"] for r in got)


def test_empty_table(spark):
    assert passages.without_recurring_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
