"""Near copies of texts and vectors against all pairs."""

import random
import re

import numpy as np

from linkaudit.llm import buckets, embeddings, near_copies


def _classes(n, linked, ids):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                root[find(i)] = find(j)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(ids[i])
    return [min(groups[find(i)]) for i in range(n)]


def _texts():
    numbers = random.Random(5)
    word = lambda: "".join(numbers.choices("abcdefgh", k=4))
    passage = " ".join(word() for _ in range(60))
    texts = [None, None, "", "one", "one", "one two", " one  two\n", "a b c d e", "\t"]
    for _ in range(60):
        base = [word() for _ in range(numbers.randrange(20, 120))]
        for _ in range(numbers.randrange(1, 7)):
            copy = list(base)
            for _ in range(numbers.randrange(0, 4)):
                copy[numbers.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(passage + " " + " ".join(word() for _ in range(30)))
    return texts


def test_documents_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(buckets, "CELL", 7)
    monkeypatch.setattr(near_copies, "BUCKET", 12)
    texts = _texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = lambda i, j: bool(sets[i] and sets[j]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    ids = [(i * 37) % 10_007 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, node int")
    got = {r["doc_id"]: r for r in near_copies.near_copies(docs.repartition(5)).collect()}
    want = _classes(len(texts), linked, ids)
    assert [got[i]["class_id"] for i in ids] == want
    assert [got[i]["n_links"] for i in ids] == [sum(linked(i, j) for j in range(len(ids)) if j != i) for i in range(len(ids))]
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in got.values())


def test_copies_are_compared_as_one_set(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))
    compared = []

    def links(items, sets, compare):
        compared.append(sets.where("node != 0").count())
        return buckets.links_in_buckets(items, sets, compare)
    monkeypatch.setattr(near_copies, "links_in_buckets", links)
    docs = spark.createDataFrame([(i, text) for i in range(200)] + [(200, text + " end"), (201, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_copies.near_copies(docs.repartition(4)).collect()}
    assert compared == [2]
    assert all(got[i]["n_links"] == 200 and got[i]["class_id"] == 0 for i in range(201))


def test_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(buckets, "CELL", 50)
    monkeypatch.setattr(embeddings, "LEAF", 60)
    numbers = np.random.default_rng(2)
    base = numbers.normal(size=(300, 16))
    near = base[numbers.integers(0, 40, 300)] + numbers.normal(scale=0.25, size=(300, 16))
    vectors = [v.tolist() for v in np.concatenate([base, near, near[:40], 3 * near[:5]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 0.0], [2.0, 0.0], [float("inf")] + [1.0] * 15, [1e-300] * 16]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, node int")
    got = {r["vec_id"]: r for r in embeddings.link_vectors(table.repartition(4)).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    n = len(vectors)
    links = sum(got[i]["n_links"] for i in range(n)) / (close.sum() - n)
    assert 0.97 < links <= 1
    assert all(got[i]["n_links"] <= close[i].sum() - 1 for i in range(n))
    assert sum(a == got[i]["class_id"] for i, a in enumerate(_classes(n, lambda i, j: close[i, j], range(n)))) > 0.97 * n
    assert [got[n + k]["n_links"] for k in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1, 0, 0]


def test_empty_tables(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
