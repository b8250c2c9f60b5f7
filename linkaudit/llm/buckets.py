"""Comparing the members of buckets, each pair once, in bounded pieces.

A similarity index puts every item into several buckets, and items that share
a bucket are compared.  Three things keep this in proportion to the input:

- buckets with the same members are compared once;
- a large bucket is dealt into cells of bounded size, and every pair of cells
  is a piece of work of its own, so no bucket has to fit into one task;
- a pair that shares several buckets counts in the one with the lowest number
  only, which a task can tell from the bucket lists of both items.  So links
  are added up per item where they are found, and only one row per item and
  piece leaves the task, not one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a bucket that meet in one piece of work, from either side.
CELL = 1024

#: Which of the given payloads are alike, as a square matrix of booleans.
Compare = Callable[[list[bytes]], np.ndarray]


def _earlier(lists: list[list[int]], bucket: int) -> np.ndarray:
    """Pairs that share a bucket with a lower number."""
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    number, _ = pd.factorize(np.concatenate([np.asarray(x, np.int64) for x in lists]))
    low = np.concatenate([np.asarray(x, np.int64) < bucket for x in lists])
    shared = low & (np.bincount(number[low], minlength=number.max() + 1)[number] > 1)
    members = np.zeros((len(lists), len(np.unique(number[shared]))), np.float32)
    members[owner[shared], pd.factorize(number[shared])[0]] = 1
    return members @ members.T > 0


def _trees(linked: np.ndarray) -> np.ndarray:
    """For every item the first one it is connected with."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        reached = np.array([i]) if root[i] < 0 else np.empty(0, int)
        while len(reached):
            root[reached] = i
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _cell(rows: list[dict], compare: Compare) -> tuple[list, list, list]:
    rows = list({row["node"]: row for row in rows}.values())
    linked = compare([row["payload"] for row in rows])
    np.fill_diagonal(linked, False)
    first = rows[0]
    if first["low"] != first["high"]:
        side = np.array([row["own"] for row in rows])
        linked &= side[:, None] != side[None, :]
    some = np.flatnonzero(linked.any(axis=0))
    rows, linked = [rows[i] for i in some], linked[np.ix_(some, some)]
    if not rows:
        return [], [], []
    root = _trees(linked)
    new = linked & ~_earlier([row["buckets"] for row in rows], first["bucket"])
    weights = np.array([row["weight"] for row in rows])
    return [row["node"] for row in rows], (new @ weights).tolist(), [rows[i]["node"] for i in root]


def _cells(compare: Compare):
    key = lambda row: (row["bucket"], row["low"], row["high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found: tuple[list, list, list] = ([], [], [])
        for _, members in groupby(rows, key):
            for whole, part in zip(found, _cell(list(members), compare)):
                whole += part
            if len(found[0]) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "links", "root"])
                found = ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "links", "root"])
    return run


def links_in_buckets(items: DataFrame, payloads: DataFrame, compare: Compare) -> DataFrame:
    """(node, links, root): links of an item found in one piece, weighted by
    the other items' ``weight``, and an item it is connected with.

    ``items`` has (node, weight, buckets), ``payloads`` (node, payload).
    """
    places = items.select("node", F.explode("buckets").alias("bucket"))
    members = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("who"))
    different = members.where("size > 1").groupBy("size", "who").agg(F.min("bucket").alias("bucket")).drop("who")
    cells = F.ceil(F.col("size") / CELL)
    places = places.join(different, "bucket").withColumn("cells", cells).withColumn(
        "own", F.pmod(F.xxhash64("node", "bucket"), F.col("cells")))
    places = places.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))).select(
        "node", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    joined = places.join(items, "node").join(payloads, "node").repartition("bucket", "low", "high").sortWithinPartitions(
        "bucket", "low", "high").select("node", "weight", "buckets", "payload", "bucket", "own", "low", "high")
    return joined.mapInArrow(_cells(compare), "node long, links long, root long")
