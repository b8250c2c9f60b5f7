"""Line dedup against all pairs of lines."""

import random

import pyarrow as pa
import pytest

from linkaudit.llm import lines


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(numbers, line, edits):
    for _ in range(edits):
        at = numbers.randrange(len(line) + 1)
        line = line[:at] + numbers.choice(["", "x", "é"]) + line[at + numbers.randrange(2):]
    return line


def test_edit_distance():
    numbers = random.Random(1)
    for _ in range(3000):
        a = "".join(numbers.choices("abc", k=numbers.randrange(12)))
        b = _edited(numbers, a, numbers.randrange(5)) if numbers.random() < 0.7 else "".join(numbers.choices("abc", k=9))
        limit = numbers.randrange(4)
        assert lines.within(a, b, limit) == (_distance(a, b) <= limit), (a, b, limit)


def test_banded_edit_distance():
    numbers = random.Random(2)
    a, b = [], []
    for _ in range(1500):
        a.append("".join(numbers.choices("abcé", k=numbers.choice((30, 99, 150, 230, 420, 3300)[:5 + (numbers.random() < 0.02)]))))
        b.append(_edited(numbers, a[-1], numbers.randrange(3 + len(a[-1]) // 60)))
    near = lambda x, y: lines.within(x, y, max(1, min(len(x), len(y)) // 100))
    found = lines.close(a, b, 1).tolist()
    assert found == [near(x, y) for x, y in zip(a, b)]
    assert 300 < sum(found) < 1200
    assert lines.close([], [], 1).tolist() == []


@pytest.mark.parametrize("edits", [1, 2])
def test_documents_against_all_pairs(spark, edits):
    numbers = random.Random(edits)
    pool = ["".join(numbers.choices("abcdef ", k=numbers.randrange(28, 45))) for _ in range(60)]
    texts = ["\n".join(_edited(numbers, numbers.choice(pool), numbers.randrange(4)) for _ in range(numbers.randrange(1, 8)))
             for _ in range(80)] + ["", "\n\n", "short\nshort", None, "shore\n \n\t", "short\n \n\t\nshore"]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, line string")
    got = {r["doc_id"]: r for r in lines.without_repeated_lines(docs.repartition(4), edits).collect()}
    seen = []
    for i, text in enumerate(texts):
        kept, gone = [], []
        for k, line in enumerate((text or "").split("\n")):
            near = [other for other in seen if min(len(line), len(other)) >= lines.MIN_CHARS]
            if line.strip() and (line in seen or any(_distance(line, other) <= edits for other in near)):
                gone.append(k)
            else:
                kept.append(line)
            seen.append(line)
        assert got[i]["dropped_lines"] == gone
        assert got[i]["text"] == (None if text is None else "\n".join(kept))
    assert got[0].asDict().keys() == {"doc_id", "text", "n_chars", "line", "dropped_lines"}


def test_long_lines_may_have_more_edits(spark):
    numbers = random.Random(4)
    pool = ["".join(numbers.choices("abcdefghij ", k=n)) for n in (150, 197, 200, 203, 299, 301, 450, 820, 1700)]
    texts = [_edited(numbers, line, numbers.randrange(2 + len(line) // 60)) for line in pool for _ in range(12)]
    numbers.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: bool(r["dropped_lines"]) for r in lines.without_repeated_lines(docs.repartition(4)).collect()}
    near = lambda a, b: lines.within(a, b, max(1, min(len(a), len(b)) // 100))
    want = [any(near(line, other) for other in texts[:i]) for i, line in enumerate(texts)]
    assert [got[i] for i in range(len(texts))] == want
    assert any(want[i] and not any(lines.within(line, other, 1) for other in texts[:i]) for i, line in enumerate(texts))


def test_near_copies_of_a_long_line_meet_a_few_times():
    numbers = random.Random(6)
    line = "".join(numbers.choices("abcdefghij ", k=1500))
    copies = [_edited(numbers, line, 3) for _ in range(80)]

    texts = pa.record_batch({"doc_id": [*range(80)], "text": copies})
    keys = pa.Table.from_batches(lines._signatures(1)(iter([texts, texts])))
    found = pa.Table.from_batches(lines._meet(1)(iter(keys.to_batches())))
    # Equal rows of equal texts are one, and no line meets more others than it has keys.
    assert found.num_rows <= keys.num_rows / 2
    leaders = {}
    for row in found.to_pylist():
        leaders[row["line"]] = min(leaders.get(row["line"], (80, 0)), (row["leader_first"], row["leader"]))
    assert len(leaders) == 80 and {number for number, _ in leaders.values()} == {0}

    def others(late):
        own = [leaders[line][1] for line in found["line"].to_pylist()]
        marked = found.drop(["leader", "leader_first"]).append_column("leader", pa.array(own)).append_column(
            "late", pa.array([late and line != leader for line, leader in zip(found["line"].to_pylist(), own)]))
        return {frozenset(r.values()) for b in lines._others(1)(iter(marked.to_batches())) for r in b.to_pylist()}
    # Near copies of the first line need no other comparison; if none were near it, all pairs would be compared.
    assert others(late=True) == set()
    assert len(others(late=False)) == 80 * 79 // 2 - 79


def test_other_columns_keep_their_values(spark):
    line = "a line that is long enough to be compared"
    docs = spark.createDataFrame([(1, line, "x", 5, 7, "l"), (2, line + "\nnew", "y", 6, 8, "m")],
                                 "doc_id long, text string, gone string, of int, _doc int, row string")
    got = sorted(lines.without_repeated_lines(docs).collect())
    assert [tuple(r) for r in got] == [(1, line, "x", 5, 7, "l", []), (2, "new", "y", 6, 8, "m", [0])]


def test_empty_table(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
