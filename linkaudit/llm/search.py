"""Ranked lexical search: the best documents for every item of a query set.

A first pass over the corpus counts the documents that hold each query term; a
second one ranks.  A task keeps the occurrences of query terms in its documents
and works through the terms of an item from the rarest to the most common.
Every document with one of them gets an accumulator, until the terms still to
come cannot lift a new document to the k-th best score so far.  From then on
only the accumulators that exist are updated, so every score is exact.  The
best k of all tasks are merged in the end.

Terms are runs of ASCII letters, ASCII digits and all other characters beyond
ASCII; only A to Z are lower-cased.  A null or empty text has none and never
matches.  Every row of the corpus is a document of its own, equal ids or not; a
null id ranks first among equal scores.  Items with equal ids are one query
with the terms of all of them; an item whose terms stand nowhere has no rows.
Items are taken in portions of bounded size, one pass over the corpus each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkaudit.sources.tables import read_table

#: Characters of query items that go to every task at once.
ITEM_CHARS = 4_000_000
#: Occurrences of query terms that a task holds before it searches them.
HELD = 4_000_000
#: Share of a document's length, in percent, by which long documents score less.
LENGTH_SHARE = 50

_FOLDED = bytes(c | 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_NO_ID = -1 << 63


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return (text or b"").translate(_FOLDED).split()


def _count(numbers: dict[bytes, int]):
    """Documents per query term, then all documents with a term, then all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = terms(text.as_py())
                held = numbers.keys() & found
                counts[np.fromiter(map(numbers.__getitem__, held), np.int64, len(held))] += 1
                counts[-2] += bool(found)
                counts[-1] += len(found)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])
    return run


class Postings:
    """Score gains of query terms in some documents, by term."""

    def __init__(self, found: list[np.ndarray], lengths: list[int], weights: np.ndarray, docs: int, total: int):
        size = np.array(lengths, np.int64)
        owner = np.repeat(np.arange(len(found)), [*map(len, found)])
        keys, tf = np.unique(np.concatenate(found).astype(np.int64) * len(found) + owner, return_counts=True)
        term, self.docs = keys // len(found), keys % len(found)
        spread = 100 - LENGTH_SHARE + LENGTH_SHARE * size * docs // total
        self.gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * spread[self.docs]))
        self.cuts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, term, self.gains)
        self.sums = np.zeros(len(found), np.int64)

    def best(self, item: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of an item, given its terms from the rarest
        on: all that may be among the best k and reach ``least``."""
        item = item[self.most[item] > 0]
        to_come = np.cumsum(self.most[item][::-1])[::-1]
        known = np.empty(0, np.int64)
        growing = True
        for term, bound in zip(item.tolist(), to_come.tolist()):
            if growing and bound < least:
                growing = False
            docs = self.docs[self.cuts[term]:self.cuts[term + 1]]
            gains = self.gains[self.cuts[term]:self.cuts[term + 1]]
            if growing:
                known = np.concatenate((known, docs[(self.sums[docs] == 0) & (gains > 0)]))
                self.sums[docs] += gains
                if len(known) >= k:
                    least = max(least, int(np.partition(self.sums[known], -k)[-k]))
            elif not len(known):
                break
            else:
                held = self.sums[docs] > 0
                self.sums[docs[held]] += gains[held]
        scores = self.sums[known]
        self.sums[known] = 0
        return known[scores >= least], scores[scores >= least]


def _search(items: list[tuple[int | None, np.ndarray]], numbers: dict[bytes, int], weights: np.ndarray,
            docs: int, total: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        ids, found, lengths, held = [], [], [], 0

        def look() -> None:
            postings = Postings(found, lengths, weights, docs, total)
            own = np.array(ids, np.int64)
            for i, (_, item) in enumerate(items):
                known, scores = best[i]
                at, new = postings.best(item, k, int(scores[-1]) if len(scores) == k else 1)
                if len(at):
                    known, scores = np.concatenate((known, own[at])), np.concatenate((scores, new))
                    order = np.lexsort((known, -scores))[:k]
                    best[i] = known[order], scores[order]

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                hits = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                hits = hits[hits >= 0]
                if len(hits):
                    ids.append(_NO_ID if key is None else key)
                    found.append(hits)
                    lengths.append(len(words))
                    held += len(hits)
                if held >= HELD:
                    look()
                    ids, found, lengths, held = [], [], [], 0
        if found:
            look()
        owners = [key for (key, _), (known, _) in zip(items, best) for _ in range(len(known))]
        known, scores = (np.concatenate([np.empty(0, np.int64), *parts]) for parts in ([b[0] for b in best], [b[1] for b in best]))
        yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(known, mask=known == _NO_ID),
                                          pa.array(scores)], ["item_id", "doc_id", "score"])
    return run


def _rank_portion(docs: DataFrame, portion: DataFrame, k: int) -> DataFrame:
    """The best documents that each task finds for some items."""
    wanted: dict[int | None, set[bytes]] = {}
    for row in portion.collect():
        wanted.setdefault(row["item_id"], set()).update(terms(row["text"]))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    counts = np.zeros(len(numbers) + 2, np.int64)
    for row in docs.select("text").mapInArrow(_count(numbers), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    *df, n_docs, total = counts.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df], np.int64)
    items = []
    for key, own in wanted.items():
        known = [i for i in map(numbers.__getitem__, own) if df[i]]
        items.append((key, np.array(sorted(known, key=lambda i: (df[i], i)), np.int64)))
    return docs.mapInArrow(_search(items, numbers, weights, n_docs, total, k), "item_id long, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of ``docs``
    (doc_id, text) for every row of ``items`` (item_id, text), equal scores by
    ascending id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = max(1, -(-size // ITEM_CHARS))
    found = reduce(DataFrame.unionAll, (
        _rank_portion(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == i), k) for i in range(portions)))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    # Neighbouring tasks first, so that no task merges the finds of all.
    near = Window.partitionBy("item_id", "tasks").orderBy(*order)
    found = found.withColumn("tasks", F.shiftright(F.spark_partition_id(), 8)) \
        .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
    every = Window.partitionBy("item_id").orderBy(*order)
    return found.withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
