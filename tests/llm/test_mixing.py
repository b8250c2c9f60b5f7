"""Deviation of the mixture from its target weights, and odd tables."""

import math
import random

import pytest

from linkaudit.llm import mixing


def _order(slots):
    """The source of every slot; each slot is taken once."""
    placed = sorted((slot, s) for s, own in slots.items() for slot in own)
    assert [slot for slot, _ in placed] == list(range(len(placed)))
    return [s for _, s in placed]


@pytest.mark.parametrize("seed", range(6))
def test_every_source_stays_within_a_block_of_its_share(seed):
    numbers = random.Random(seed)
    weights = {f"s{i}": numbers.random() ** 4 + 1e-6 for i in range(numbers.randrange(2, 40))} | {"rare": 1e-4}
    total, length = sum(weights.values()), 30_000
    # The first source to run out does so at about the given length.
    blocks = {s: math.ceil(length * w / total) + 1 for s, w in weights.items()}
    seen = dict.fromkeys(weights, 0)
    for now, source in enumerate(_order(mixing.schedule(weights, blocks)), 1):
        seen[source] += 1
        assert all(abs(seen[s] - now * w / total) < 1 + 1e-6 for s, w in weights.items())
        if seen[source] == blocks[source]:
            break
    assert now > length / 2


def test_every_block_has_a_slot_of_its_own():
    blocks = {"a": 5000, "b": 700, None: 13, "d": 1, "unweighted": 4, "empty": 0}
    slots = mixing.schedule({"a": 1, "b": 2, None: 0.5, "d": 3, "empty": 1}, blocks)
    assert {s: len(own) for s, own in slots.items()} == blocks
    assert _order(slots)[-4:] == ["unweighted"] * 4


def test_documents_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 40)
    rows = [(i, "x" * (i % 30), "ab"[i % 5 == 0], 0) for i in range(400)]
    rows += [(7, "x", "a", 1), (None, None, None, None), (None, "", None, 2), (500, "y" * 5000, "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    assert mixing.mix(docs).count() == len(rows)
    # Until a source runs out, both keep to half of the text.
    placed = mixing.mix(docs.where("doc_id < 400"), {"a": 1, "b": 1}).collect()
    last = min(max(r["slot"] for r in placed if r["source"] == s) for s in "ab")
    blocks = {s: len({r["slot"] for r in placed if r["source"] == s and r["slot"] < last}) for s in "ab"}
    assert abs(blocks["a"] - blocks["b"]) <= 2
    ordered = mixing.in_mixed_order(docs)
    assert ordered.columns == docs.columns
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, ordered.collect()), key=key) == sorted(rows, key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).collect() == []
    assert mixing.in_mixed_order(docs).collect() == []
