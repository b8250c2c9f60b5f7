"""Text counts against a plain count, and the outliers of a planted table."""

import random
import re
from collections import Counter

from linkaudit.llm import quality


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    numbers = random.Random(3)
    texts = [None, "", " \n\n", "a", "a a a a", "a b c a b c", "x y\x1cz \x0b#", "é\nb\né\n \n \n", "w " * 20_000]
    texts += [" ".join(numbers.choices("abc|", k=numbers.randrange(40))).replace("b a", "b\na") for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    for row in quality.judge(docs).collect():
        want = _plain(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (want[0] < 50 or want[4] * 100 > 50 * want[0])


def test_symbol_junk_is_rejected_and_prose_kept(spark):
    numbers = random.Random(4)
    word = lambda: "".join(numbers.choices("etaoinshr", k=numbers.randrange(1, 10)))
    rows = []
    for i in range(1500):
        words = [word() + ("%%%" if i % 10 == 0 and numbers.random() < 0.6 else "") for _ in range(numbers.randrange(60, 300))]
        rows.append((i, " ".join(words), ("en", None)[i % 2], f"s{i % 3 if i % 50 else i}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r["kept"] for r in quality.judge(docs).collect()}
    assert len(found) == 1500
    assert not any(found[i] for i in range(0, 1500, 10))
    assert sum(found[i] for i in range(1500) if i % 10) >= 0.99 * 1350


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judge(docs).collect() == []
