"""Line dedup: drop lines that stand, up to a few characters, earlier in the corpus.

The limit is ``EDITS`` characters, or one in ``CHARS_PER_EDIT`` of the shorter
line if that is more.  Lines within k edits share one of k + 1 segments, almost in place.  So every
line is split into that many segments by its length, and looks for the segments
of lines that are up to k characters shorter at the few places where they can
stand.  With more edits there would be too many such places.  But long lines
within their limit also have a stretch in common that is longer than half of
``CHARS_PER_EDIT``, and with it the run of ``_RUN`` characters that has the
least fingerprint there; so they look for each other by the least runs of all
their stretches.  Of neighbouring runs that two lines share only the first
brings them together, so near copies meet about once for each edit.  Lines that
meet, and whose lengths and letter counts allow it, are compared by a banded
bit-parallel edit distance, many pairs at once.

One earlier line is enough for a line to go.  So every line is first compared
with the earliest line that it meets, and only if that is not close enough with the
others that stand before it.  In a group of near copies
that makes about one comparison for each copy, not one for each pair of copies.

A line goes if it equals an earlier line, or is within the limit of a different
line that first stands earlier, in the order of doc_id, then line number.
Lines under ``MIN_CHARS`` characters go only if they equal an earlier line, as
an edit makes another word or number of them; if they are blank, they carry the
layout and stay.  With one edit, copies that differ in a digit of a year or in
a full stop are found.

Every row stays, with all its columns; ``n_chars`` follows the text if there is
such a column, and a column ``dropped_lines`` is replaced.  Null texts stay null.  Rows equal in doc_id and text count as
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm.textarrays import Texts, chunks, least, mixed
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

EDITS = 1
#: Characters of a long line for each edit that it may have.
CHARS_PER_EDIT = 100
#: Characters from which a line is also held against lines that differ.
MIN_CHARS = 30
_RUN = 24
#: Characters of all lines that are compared at once.
_CELLS = 500_000
#: Characters handled at once; arrays of this length stay in a processor's cache.
_CHUNK_CHARS = 250_000


def within(a: str, b: str, limit: int) -> bool:
    """Whether the edit distance is at most ``limit``.  One integer holds the
    differences of a whole column; what both strings begin and end with is
    left out, and the count stops once the limit is out of reach."""
    if abs(len(a) - len(b)) > limit:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[first:], b[first:]
    last = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - last], b[:len(b) - last]
    if not a or not b:
        return len(a) + len(b) <= limit
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    more, less, distance = full, 0, len(a)
    for left, char in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(char, 0)
        level = (((same & more) + more) ^ more) | same | less
        up, down = less | (full & ~(level | more)), more & level
        distance += bool(up & top) - bool(down & top)
        if distance - left > limit:
            return False
        up, down = up << 1 | 1, down << 1
        more, less = full & (down | ~(level | up)), full & up & level
    return distance <= limit


def _banded(a: list[str], b: list[str], k: int) -> np.ndarray:
    """Edit distances of pairs whose lengths differ by at most ``k`` < 32; those
    above ``k`` may come out too high.  One word holds the differences between
    the rows j - k to j + k of column j, the last row in its top bit."""
    n = max(map(len, b))
    rows = np.full((len(a), n + 2 * k), 0xFFFFFFFF, np.uint32)
    columns = np.empty((len(a), n), np.uint32)
    for i, (x, y) in enumerate(zip(a, b)):
        # The same end on both sides gives all columns one length and leaves the distance.
        end = "\n" * (n - len(y))
        rows[i, k:k + len(x) + len(end)] = np.frombuffer((x + end).encode("utf-32-le", "surrogatepass"), np.uint32)
        columns[i] = np.frombuffer((y + end).encode("utf-32-le", "surrogatepass"), np.uint32)
    same = np.zeros((len(a), n), np.uint64)
    for t in range(2 * k + 1):
        same |= (rows[:, t:t + n] == columns).astype(np.uint64) << np.uint64(63 - 2 * k + t)
    one, top = np.uint64(1), np.uint64(63)
    more = np.full(len(a), (1 << 64) - (1 << 63 - k), np.uint64)
    less, distance = np.zeros_like(more), np.full(len(a), k)
    for match in np.ascontiguousarray(same.T):
        level = (((match & more) + more) ^ more) | match | less
        up, down = less | ~(level | more), level & more
        distance += 1 - (level >> top).astype(np.int64)
        level >>= one
        more, less = down | ~(level | up), level & up
    # From the last row of the band back up to the end of a.
    below = np.array([k + len(y) - len(x) for x, y in zip(a, b)]).astype(np.uint64)
    behind = ((one << below) - one) << (top - below)
    return distance - np.bitwise_count(more & behind).astype(np.int64) + np.bitwise_count(less & behind)


def close(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """Which pairs of lines are within their limit."""
    sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)]).reshape(-1, 2)
    limit = allowed(sizes.min(axis=1), edits)
    found = np.abs(sizes[:, 0] - sizes[:, 1]) <= limit
    for k in np.unique(limit[found]).tolist():
        own = np.flatnonzero(found & (limit == k))
        step = max(1, _CELLS // int(sizes[own].max()))
        for part in (own[i:i + step] for i in range(0, len(own), step)):
            one, other = [a[i] for i in part], [b[i] for i in part]
            found[part] = _banded(one, other, k) <= k if k < 32 else [within(x, y, k) for x, y in zip(one, other)]
    return found


def allowed(length, edits: int = EDITS):
    """The limit for lines of which the shorter one has this length."""
    return np.maximum(length // CHARS_PER_EDIT, edits)


def _least_runs(block: Texts, starts: np.ndarray, ends: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(line index, fingerprint, fingerprint before it in the line or 0) of the
    least run in every stretch of the lines that may have more than ``edits``
    edits.  The stretch is the longest that the edits of a line must leave
    whole, also if the other line is longer; it is rounded down to eights, so
    that few widths occur."""
    length = ends - starts
    limit = allowed(length, edits)
    stretch = np.where(limit > edits, -(-(length - 2 * limit) // (limit + 1)) // 8 * 8, 0)
    sizes = np.unique(stretch[stretch > 0])
    runs, reach = block.runs(_RUN) if len(sizes) else None, _RUN
    for size in sizes.tolist():
        long = np.flatnonzero(stretch == size)
        # Windows a little wider than the last ones consist of two of those.
        wider = size - reach
        runs = least(runs, wider + 1) if wider > reach - _RUN + 1 else np.minimum(runs[:len(runs) - wider], runs[wider:])
        reach = size
        count = length[long] - size + 1
        owner = np.repeat(long, count)
        found = runs[np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + starts[owner]]
        new = np.ones(len(owner), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        owner, found = owner[new], found[new]
        before = np.zeros_like(found)
        before[1:] = np.where(owner[1:] == owner[:-1], found[:-1], np.uint64(0))
        yield owner, found, before


def _segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of every segment of lines of this length."""
    count = edits + 1
    sizes = [(length + k) // count for k in range(count)]
    return [(sum(sizes[:k], np.zeros_like(length)), sizes[k]) for k in range(count)]


def _lines(texts: list[str | None], short: bool) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By chunk: the texts, and starts, ends, fingerprints, text numbers and
    line numbers of all long lines, with ``short`` also of shorter ones that
    are not blank."""
    for first, run in chunks(texts, _CHUNK_CHARS):
        block = Texts(run)
        starts, ends, lines = block.lines()
        owner = np.repeat(np.arange(len(run)), np.diff(lines))
        number = np.arange(len(starts)) - lines[owner]
        taken = ends - starts >= MIN_CHARS
        if short:
            filled = np.concatenate(([0], np.cumsum((block.codes != 32) & ((block.codes < 9) | (block.codes > 13)))))
            taken |= filled[ends] > filled[starts]
        starts, ends = starts[taken], ends[taken]
        yield block, starts, ends, block.hashes(starts, ends).view(np.int64), owner[taken] + first, number[taken]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, doc_id, doc, number) of every line but short blank ones."""
    for batch in batches:
        ids = batch.select(["doc_id", "doc"])
        for _, _, _, line, owner, number in _lines(batch.column("text").to_pylist(), short=True):
            own = ids.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(line), own.column(0), own.column(1), pa.array(number.astype(np.int32))],
                                             ["line", "doc_id", "doc", "number"])


_KEYS = "key int, before int, line long, first long, letters long, size int, own boolean"
_ARROW_KEYS = [("key", pa.int32()), ("before", pa.int32()), ("line", pa.int64()), ("first", pa.int64()), ("letters", pa.int64()),
               ("size", pa.int32()), ("own", pa.bool_())]


def _signatures(edits: int):
    """(key, before, line, first, letters, size, own): segments of each line, and
    where it looks for those of others, or the least runs of long lines with the
    run before each; each different line of a chunk once, with the least doc_id."""
    def short(keys: np.ndarray) -> pa.Array:
        return pa.array((keys >> np.uint64(32)).astype(np.uint32).view(np.int32))

    def rows(key, before, line, first, letters, size, own) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            short(key), short(before), pa.array(line), pa.array(first), pa.array(letters), pa.array(size.astype(np.int32)),
            pa.array(np.full(len(line), own))], schema=pa.schema(_ARROW_KEYS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block, starts, ends, line, owner, _ in _lines(batch.column("text").to_pylist(), short=False):
                order = np.argsort(ids[owner], kind="stable")
                line, at = np.unique(line[order], return_index=True)
                at = order[at]
                starts, length, first = starts[at], (ends - starts)[at], ids[owner[at]]
                kinds = np.uint64(1) << (block.codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(60) << np.uint64(2))
                sums = np.concatenate(([np.uint64(0)], np.cumsum(kinds, dtype=np.uint64)))
                letters = (sums[starts + length] - sums[starts]).view(np.int64)
                for owner, found, before in _least_runs(block, starts, starts + length, edits):
                    yield rows(mixed(found), before, line[owner], first[owner], letters[owner], length[owner], True)
                # Lines with more edits than these find shorter ones only just above the bound.
                few = allowed(length - edits, edits) <= edits
                starts, length, line, first, letters = starts[few], length[few], line[few], first[few], letters[few]
                for shorter in range(edits + 1):
                    for k, (begin, size) in enumerate(_segments(length - shorter, edits)):
                        for move in range(max(-k, shorter - edits + k), min(k, shorter + edits - k) + 1):
                            found = block.hashes(starts + begin + move, starts + begin + move + size)
                            key = mixed(found + ((length - shorter) * (edits + 1) + k).astype(np.uint64))
                            yield rows(key, np.zeros_like(key), line, first, letters, length, shorter == 0 and move == 0)
    return run


def _letters_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much the letter counts of two lines differ, if by little."""
    rest, total = a.view(np.uint64) - b.view(np.uint64), np.zeros(len(a), np.int64)
    for _ in range(16):
        digit = (rest & np.uint64(15)).astype(np.int64)
        total += np.minimum(digit, 16 - digit)
        rest = (rest >> np.uint64(4)) + (digit > 7)
    return total


def _shared(batches: Iterator[pa.RecordBatch], more: list[tuple[str, pa.DataType]]) -> list[np.ndarray]:
    """The columns of all rows whose key stands in another row, too, by key and size."""
    schema = pa.schema(_ARROW_KEYS + more)
    table = pa.Table.from_batches([pa.RecordBatch.from_arrays(batch.columns, schema=schema) for batch in batches], schema)
    columns = [c.to_numpy() for c in table.columns]
    key, size = columns[0], columns[5]
    order = np.lexsort((size, key))
    same = key[order][1:] == key[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    return [x[order] for x in columns]


def _candidates(key, before, line, letters, size, own, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of different lines that share a key and may be close; in
    each part no row comes twice on the same side."""
    limit = allowed(size, edits)
    at, step = np.arange(len(key)), 0
    while len(at):
        step += 1
        at = at[at + step < len(key)]
        at = at[(key[at] == key[at + step]) & (size[at + step] - size[at] <= limit[at])]
        # Lines that share the run before, too, have met there.
        found = at[(line[at] != line[at + step]) & (own[at] | own[at + step]) & (
            (before[at] != before[at + step]) | (before[at] == 0))]
        # Counts that differ by eight wrap around, which can add one for every third edit.
        most = 2 * limit[found] + limit[found] // 3
        found = found[_letters_apart(letters[found], letters[found + step]) <= most]
        if len(found):
            yield found, found + step


def _meet(edits: int):
    """The rows of lines that may be close to a different line with the same
    key, and ``leader``, the earliest such line, or the line itself if it
    stands before all of them, with its doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _shared(batches, [])
        key, before, line, first, _, size, own = columns
        # Chunks that hold the same line give the same rows; the earliest is enough.
        order = np.lexsort((first, own, before, line, size, key))
        new = np.ones(len(order), bool)
        new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (key, line, before, own)], axis=0)
        columns = [x[order[new]] for x in columns]
        key, before, line, first, letters, size, own = columns
        rank = np.empty(len(line), np.int64)
        rank[np.lexsort((line, first))] = np.arange(len(line))
        leader, met = np.arange(len(line)), np.zeros(len(line), bool)
        for one, other in _candidates(key, before, line, letters, size, own, edits):
            met[one] = met[other] = True
            for early, late in ((one, other), (other, one)):
                better = rank[early] < rank[leader[late]]
                leader[late[better]] = early[better]
        yield pa.RecordBatch.from_arrays([pa.array(x[met]) for x in (*columns, line[leader], first[leader])],
                                         schema=pa.schema([*_ARROW_KEYS, ("leader", pa.int64()), ("leader_first", pa.int64())]))
    return run


def _others(edits: int):
    """Pairs of lines that share a key and may be close, without those of a
    line and its leader, and those whose later line is known to go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, before, line, first, letters, size, own, leader, late = _shared(batches, [("leader", pa.int64()), ("late", pa.bool_())])
        for one, other in _candidates(key, before, line, letters, size, own, edits):
            # Of two lines that begin in the same document either may be the later one.
            known = (late[one] | (first[one] < first[other])) & (late[other] | (first[other] < first[one]))
            found = ~known & (leader[one] != line[other]) & (leader[other] != line[one])
            yield pa.RecordBatch.from_arrays([pa.array(line[one[found]]), pa.array(line[other[found]])], ["a", "b"])
    return run


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text."""
    for batch in batches:
        found = []
        for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = text.split("\n")
            found += [(w["line"], own[w["number"]]) for w in wanted]
        lines, texts = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int64()), pa.array(texts, pa.string())], ["line", "text"])


def late_lines(docs: DataFrame, firsts: DataFrame, store: StoredTables, edits: int = EDITS) -> DataFrame:
    """The lines, by fingerprint, that are within the limit of a different line
    that first stands earlier.  Reads the tables ``met``, ``texts`` and ``late``
    that it puts into ``store``."""
    # A document without an id stands before all others.
    keys = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), "text").mapInArrow(_signatures(edits), _KEYS)
    met = store.save(keys.repartition("key").mapInArrow(_meet(edits), f"{_KEYS}, leader long, leader_first long"), "met")
    leaders = met.where("leader != line").groupBy("line").agg(F.min(F.struct("leader_first", "leader"))["leader"].alias("leader"))
    wanted = met.select("line").distinct().join(firsts, "line")
    wanted = wanted.groupBy(F.col("first.doc").alias("of")).agg(F.collect_list(F.struct("line", "first.number")).alias("wanted"))
    # Both sides grow with the corpus, so the join is a merge at every size.
    texts = docs.select("doc", "text").join(wanted.hint("merge"), F.col("doc") == F.col("of")).select("text", "wanted").mapInArrow(
        _wanted_lines, "line long, text string").dropDuplicates(["line"])
    texts = store.save(texts.join(firsts.select("line", "first"), "line"), "texts")
    one, other = (texts.toDF(c, f"text_{c}", f"first_{c}") for c in "ab")

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(close(a.tolist(), b.tolist(), edits))

    def later(pairs: DataFrame) -> DataFrame:
        return pairs.join(one, "a").join(other, "b").where(near("text_a", "text_b")).select(
            F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("line")).distinct()

    late = store.save(later(leaders.toDF("a", "b")), "late")
    known = leaders.join(late.withColumn("late", F.lit(True)), "line", "left")
    marked = met.drop("leader", "leader_first").join(known, "line", "left").select(
        *met.columns[:-2], F.coalesce("leader", "line").alias("leader"), F.coalesce("late", F.lit(False)).alias("late"))
    return late.union(later(marked.repartition("key").mapInArrow(_others(edits), "a long, b long").distinct())).distinct()


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """The documents without lines that stand earlier, and ``dropped_lines``,
    the numbers of the lines that went, from 0."""
    store = StoredTables(docs.sparkSession, "lines")
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    places = keyed.mapInArrow(_places, "line long, doc_id long, doc long, number int")
    firsts = store.save(places.groupBy("line").agg(F.min(F.struct("doc_id", "doc", "number")).alias("first"),
                                                   F.count(F.lit(1)).alias("n")), "firsts")
    late = late_lines(keyed, firsts, store, edits).withColumn("late", F.lit(True))
    repeated = firsts.join(late, "line", "left").where("n > 1 or late")
    gone = places.join(repeated, "line").where(F.coalesce("late", F.lit(False)) | (
        F.struct("doc_id", "doc", "number") != F.col("first")))
    gone = store.save(gone.groupBy(F.col("doc").alias("of")).agg(F.sort_array(F.collect_set("number")).alias("gone")), "gone")
    store.drop("firsts", "met", "texts", "late")
    # The columns travel in a struct, so that none can clash with those of the join.
    joined = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc")).join(
        gone.hint("merge"), F.col("doc") == F.col("of"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    changed = {"text": kept, "n_chars": F.length(kept)}
    own = [F.when(F.col("gone").isNull(), F.col("row")[c]).otherwise(changed[c].cast(docs.schema[c].dataType)).alias(c)
           if c in changed else F.col("row")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*own, F.coalesce("gone", F.array().cast("array<int>")).alias("dropped_lines"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that stand earlier."""
    return without_repeated_lines(read_table(spark, folder, "documents"))
