"""N-gram Jaccard join by chosen paths.

A document is the set of its five-word runs.  In every run of the search, a
set chooses one of its elements pseudo-randomly, the same that any set with
this element first in line chooses, and sets with the same choice share a
bucket.  Buckets above ``BUCKET`` sets, as a passage in very many documents
makes them, are split by a further choice, down to ``DEPTH`` choices.  Members
of a bucket are then compared in full.  Two sets of similarity s stay together
with a chance of at least s ** DEPTH a run, and the runs are repeated until
the target recall is reached.

Texts with equal sets are one item with a weight, so groups of copies cost no
more than one document.  Words are runs without ASCII white space, as they
stand.  A text of one to four words has one element, all of its words; null
and empty texts are like nothing.  Every row gets a result, also with equal or
null ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm.buckets import links_in_buckets
from linkaudit.llm.textarrays import Texts, chunks, mixed, rolled
from linkaudit.operators.components import connected_components
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
BUCKET = 256


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTH))


def _sets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By chunk of texts: the elements of all sets, and where each set begins,
    the end last."""
    for _, run in chunks(texts):
        block = Texts(run)
        starts, ends, first = block.words()
        hashes = block.hashes(starts, ends)
        count = np.diff(first)
        grams = rolled(hashes, WORDS)
        owner = np.repeat(np.arange(len(run)), count)
        whole = owner[:len(grams)] == owner[WORDS - 1:] if len(grams) else np.empty(0, bool)
        short = [rolled(hashes[a:b], b - a)[0] for a, b in zip(first[:-1], first[1:]) if 0 < b - a < WORDS]
        owners = np.concatenate([owner[:len(grams)][whole], np.flatnonzero((count > 0) & (count < WORDS))])
        values = np.concatenate([grams[whole], np.array(short, np.uint64)])
        order = np.lexsort((values, owners))
        owners, values = owners[order], values[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        yield values[new], np.searchsorted(owners[new], np.arange(len(run) + 1))


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for every set, 0 for the empty one."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(values), dtype=np.uint64)))
    return mixed((sums[bounds[1:]] - sums[bounds[:-1]]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _choices(runs: int):
    """(doc_id, node, paths): for every run, the choices along its path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, paths = [np.empty(0, np.int64)], [np.empty((0, runs * DEPTH), np.int64)]
            for values, bounds in _sets(batch.column(1).to_pylist()):
                filled = np.flatnonzero(np.diff(bounds))
                chosen = np.zeros((len(bounds) - 1, runs * DEPTH), np.int64)
                for k in range(runs * DEPTH) if len(filled) else ():
                    seed = mixed(np.array([k + 1], np.uint64))[0]
                    lined_up = (values ^ seed) * np.uint64(0x9E3779B97F4A7C15)
                    lined_up ^= lined_up >> np.uint64(32)
                    lined_up *= np.uint64(0xD6E8FEB86659FD93)
                    chosen[filled, k] = np.minimum.reduceat(lined_up, bounds[filled]).view(np.int64)
                ids = _set_ids(values, bounds)
                ids[np.diff(bounds) == 0] = 0
                nodes.append(ids)
                paths.append(chosen)
            flat = np.concatenate(paths)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.concatenate(nodes)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * runs * DEPTH, pa.int32()), pa.array(flat.ravel()))],
                ["doc_id", "node", "paths"])
    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets themselves, by 32 bits of each element."""
    for batch in batches:
        nodes, sets = [np.empty(0, np.int64)], []
        for values, bounds in _sets(batch.column(0).to_pylist()):
            nodes.append(_set_ids(values, bounds))
            short = (values >> np.uint64(32)).astype("<u4")
            sets += [short[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(sets, pa.binary())], ["node", "payload"])


def alike(similarity: float = SIMILARITY):
    """Compares sets by their Jaccard similarity."""
    def compare(payloads: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(data, "<u4") for data in payloads]
        size = np.array([len(s) for s in sets])
        number, _ = pd.factorize(np.concatenate(sets))
        owner = np.repeat(np.arange(len(sets)), size)
        shared = np.bincount(number)[number] > 1
        number, owner = pd.factorize(number[shared])[0], owner[shared]
        order = np.argsort(number, kind="stable")
        number, owner = number[order], owner[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        # Columns are taken in slices to bound the memory.
        for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            a, b = np.searchsorted(number, [low, low + 4096])
            members = np.zeros((len(sets), 4096), np.float32)
            members[owner[a:b], number[a:b] - low] = 1
            common += members @ members.T
        return common * (1 + similarity) >= similarity * (size[:, None] + size[None, :]) - 1e-6
    return compare


def _with_buckets(chosen: DataFrame, runs: int) -> DataFrame:
    """(node, weight, buckets) of every different set: per run the first
    bucket on its path that is small enough, or the last."""
    sets = chosen.where("node != 0").groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.first("paths").alias("paths"))
    step = lambda run, depth: F.xxhash64(run, *(F.get("paths", run * DEPTH + k) for k in range(depth + 1)))
    paths = sets.select("node", "weight", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.struct(
        *(step(run, depth).alias(f"b{depth}") for depth in range(DEPTH))))).alias("run", "b")).select("node", "weight", "b.*")
    bucket = F.col(f"b{DEPTH - 1}")
    for depth in range(DEPTH - 2, -1, -1):
        large = paths.groupBy(f"b{depth}").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET).select(
            f"b{depth}", F.lit(True).alias(f"large{depth}"))
        paths = paths.join(large, f"b{depth}", "left")
        bucket = F.when(F.col(f"large{depth}"), bucket).otherwise(F.col(f"b{depth}"))
    return paths.groupBy("node").agg(F.first("weight").alias("weight"), F.collect_list(bucket).alias("buckets"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, n_links, kept) of every row: the least id that links
    lead to, the number of other documents directly alike, and whether this is
    the document that stands for its class."""
    store = StoredTables(docs.sparkSession, "near-copies")
    runs = runs_needed(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = store.save(texts.mapInArrow(_choices(runs), "doc_id long, node long, paths array<long>"), "choices")
    items = store.save(_with_buckets(chosen, runs), "items")
    # Of copies one set goes on, or a large group would meet in one bucket with all of them.
    sets = docs.select("text").mapInArrow(_elements, "node long, payload binary").dropDuplicates(["node"])
    found = store.save(links_in_buckets(items, sets, alike(similarity)), "links")
    return classes(chosen.select("doc_id", "node"), items, found, "doc_id")


def classes(rows: DataFrame, items: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Bring links between items to the rows that the items stand for; node 0
    stands for rows that are like nothing."""
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    info = items.select("node", "weight").join(links, "node", "left").join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    placed = rows.join(info, "node", "left")
    least = placed.where("component is not null").groupBy("component").agg(F.min(key).alias("class_id"))
    return placed.join(least, "component", "left").select(
        key, F.when(F.col("component").isNull(), F.col(key)).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("class_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies(read_table(spark, folder, "documents"))
