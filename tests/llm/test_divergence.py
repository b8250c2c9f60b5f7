"""Divergence of sources against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from linkaudit.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs):
    groups, df, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lang, source, found = lang or "", source or "", terms(text)
        groups[lang].add(source)
        df[lang].update(set(found))
        counts[lang, source].update(found)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in df[lang].items() if n >= 10]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources - {s})
            own = sorted((-apart(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            for part, rows in (("pair", pairs), ("term", own[:10])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, terms_at_once, sources_at_once", [(24_000_000, 4096, 256), (3_000, 7, 2)])
def test_plain_counts(spark, monkeypatch, block, terms_at_once, sources_at_once):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block)
    monkeypatch.setattr(divergence, "_TERMS", terms_at_once)
    monkeypatch.setattr(divergence, "_SOURCES", sources_at_once)
    numbers = random.Random(6)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"] + ["Été", "été", "Été,été", "dog", "dog.", "(Dog)", "a-b", "日本", "12", "x\u0085y", "\U0001F600"]
    docs = []
    for i in range(400):
        lang = numbers.choice(["en", "en", "fr", None])
        source = numbers.choice(["s1", "s1", "s1", "s2", "s3", "é", "z", None])
        weights = [1 + (w * len(lang or "x") + 7 * len(source or "")) % 5 for w in map(len, words)]
        docs.append((numbers.choice([" ", "\n", "\t\x0b "]).join(numbers.choices(words, weights, k=numbers.choice([0, 3, 40]))), lang, source))
    # Sources without terms, a language that keeps none, repeated rows and a very long text.
    docs += [(None, "en", "empty"), ("", "en", "s1"), ("one two", "de", "s1"), (None, "de", "s2"), (" 12 ", "it", "only")]
    docs += [docs[0]] * 3 + [("dog ax " * 20_000, "fr", "s2")]
    frame = spark.createDataFrame(docs, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as part").repartition(5)
    assert sorted(map(tuple, divergence.divergence(frame).collect())) == brute_force(docs)


def test_empty_table(spark):
    assert divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
