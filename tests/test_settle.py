"""Settled links against a calculation over all rows."""

from collections import defaultdict

import pytest

from linkaudit.operators import settle as S
from linkaudit.plans import current, partners, review, settle
from tests.conftest import data_dir

PLACEHOLDER = '"loc-nz-auth-none"'


def by_hand(opinions):
    """The same rules on every row instead of on patterns."""
    rows = defaultdict(set)
    for source, target, voice in opinions:
        rows[source, target].add(voice)
    sources = defaultdict(list)
    for (source, target), voices in rows.items():
        sources[source].append((target, voices))
    trust = {voice: 1.0 for voices in rows.values() for voice in voices}
    belief = lambda: {(s, t): sum(trust[v] for v in voices) / sum(trust[v] for _, other in own for v in other)
                      for s, own in sources.items() for t, voices in own}
    while True:
        now, seen = belief(), defaultdict(list)
        for (source, target), voices in rows.items():
            if len(set().union(*(v for _, v in sources[source]))) > 1:
                for voice in voices:
                    seen[voice].append(now[source, target])
        new = trust | {voice: sum(own) / len(own) for voice, own in seen.items()}
        done = all(abs(new[v] - trust[v]) <= 1e-9 for v in trust)
        trust = new
        if done:
            break
    now = belief()
    for source, own in sources.items():
        best = max(now[source, t] for t, _ in own)
        chosen = min((t for t, _ in own if now[source, t] >= best - 1e-9), key=lambda t: (t is not None, t or ""))
        for target, voices in own:
            yield source, target, sorted(voices), now[source, target], target == chosen


def compare(got, opinions):
    key = lambda row: (row[0], row[1] is not None, row[1] or "")
    got, want = sorted(map(tuple, got), key=key), sorted(by_hand(opinions), key=key)
    assert [(*r[:3], r[4]) for r in got] == [(*r[:3], r[4]) for r in want]
    assert all(abs(a[3] - b[3]) < 1e-7 for a, b in zip(got, want))
    return got


def test_made_up_voices(spark):
    opinions = [("1", "a", "x"), ("1", "b", "y"), ("1", "b", "z"), ("2", "a", "x"), ("2", None, "y"), ("3", "c", "x"), ("3", "c", "y"),
                ("4", "d", "w"), ("5", "f", "w"), ("5", "e", "w"), ("3", "c", "x"), ("6", "q", "z"), ("6", None, "x")]
    frame = S.distinct_opinions(spark.createDataFrame(opinions, "source_id string, target_id string, voice string"))
    trust = S.trust_of_voices(S.patterns(frame))
    assert trust["w"] == 1 and trust["y"] > trust["x"]
    got = compare(S.settle(frame, trust).collect(), opinions)
    assert ("5", "e", ["w"], 0.5, True) in got and ("4", "d", ["w"], 1.0, True) in got
    assert S.settle(frame.limit(0), {}).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_tables(spark, scratch, scale):
    folder = str(data_dir() / scale)
    rows = [(r["source_id"], r["target_id"], "matcher" if r["decision"] == "auto" else "manual", r["candidates"] == "0")
            for r in current.upsert_current_decisions(spark, folder).collect()]
    rows += [(r["source_id"], r["target_id"], {"sure": "direct", "nolink": "direct"}.get(r["kind"], r["kind"]), r["kind"] == "nolink")
             for r in partners.ingest_partner_links(spark, folder).collect()]
    rows += [(r["source_id"], r["target_id"], "review", r["part"] == "nolink") for r in review.split_review_set(spark, folder).collect()]
    opinions = [(source, None if none else target, voice) for source, target, voice, none in rows
                if source and (none or target not in (None, "", PLACEHOLDER))]
    compare(settle.settle_links(spark, folder, out=f"{scratch}/trust").collect(), opinions)
    trust = {r["voice"]: float(r["trust"]) for r in spark.read.option("header", True).csv(f"{scratch}/trust").collect()}
    assert trust.keys() == {voice for _, _, voice in opinions} and all(0 < t <= 1 for t in trust.values())
