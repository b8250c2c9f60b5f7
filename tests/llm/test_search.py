"""Ranked search against scores of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from linkaudit.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, c) for i, c in counts if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("held, chars", [(4_000_000, 4_000_000), (200, 4_000_000), (200, 900)])
def test_all_scores(spark, monkeypatch, held, chars):
    monkeypatch.setattr(search, "HELD", held)
    monkeypatch.setattr(search, "ITEM_CHARS", chars)
    numbers = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "ABC", "abc", "x\u0085y", "日本", "a1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: numbers.choice([" ", "-", "\n"]).join(numbers.choices(vocabulary, weights, k=n))
    docs = [(i, text(numbers.choice([1, 5, 30, 200]))) for i in range(300)]
    # Repeated texts tie; odd texts hold no term at all.
    docs += [(1000 + i, docs[i % 7][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, " .,\n"), (2003, "w1 " * 50_000)]
    items = [(i, text(12)) for i in range(30)] + [(90, None), (91, "nowhere"), (92, "w1"), (93, " ".join(vocabulary))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", search.F.lit("own")).repartition(6)
    got = search.rank(frame, spark.createDataFrame(items + items[:3], "item_id long, text string"), k=10)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 10)


def test_accumulators_stop_growing(monkeypatch):
    """Common terms no longer add documents once the rare ones have decided."""
    import numpy as np
    found = [np.array([1] + [0] * (i < 20)) for i in range(1000)]
    postings = search.Postings(found, [5] * 1000, np.array([5000, 1]), 1000, 5000)
    docs, scores = postings.best(np.array([0, 1]), 10, 1)
    assert sorted(docs) == list(range(20)) and len(set(scores)) == 1
    assert not postings.sums.any()


def test_empty_and_null(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (None, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (4, "c"), (5, "c"), (6, "c d")], "doc_id long, text string")
    assert search.rank(none, items).collect() == []
    assert search.rank(docs, items.limit(0)).collect() == []
    got = search.rank(docs, items).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [
        (None, 1, None), (None, 2, 3), (None, 3, 3), (1, 1, None), (1, 2, 3), (1, 3, 3)]
