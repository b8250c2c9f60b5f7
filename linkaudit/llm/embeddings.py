"""Near copies among embeddings by a forest of random projection trees.

Every level of a tree projects the vectors on a random direction and splits
each node at the median of its projections.  Vectors close to a split go to
both sides, so that neighbours seldom part.  Vectors are compared with all
others in their leaves, by exact cosine, and linked ones are united.

The splits come from at most ``SAMPLE`` vectors, drawn by a hash, and a tree
has at most ``DEPTH`` levels, so the forest that goes to every task has a fixed
size; every vector is put into leaves, and larger leaves are compared in
pieces.  Equal vectors are one item with a weight.  Vectors that are null,
zero, or hold null or non-finite components are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm.buckets import links_in_buckets
from linkaudit.llm.near_copies import classes
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

COSINE = 0.9
TREES = 6
DEPTH = 14
LEAF = 512
SAMPLE = 20_000
#: Width of the overlap to either side of a split, in typical distances
#: between the projections of two vectors that are just similar enough.
SPILL = 0.6


def _unit(payloads: list[bytes]) -> np.ndarray:
    vectors = np.stack([np.frombuffer(data, "<f8") for data in payloads])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _directions(dimensions: int, depth: int) -> np.ndarray:
    found = np.random.default_rng(dimensions).normal(size=(TREES, depth, dimensions))
    return found / np.linalg.norm(found, axis=2, keepdims=True)


def grow(sample: np.ndarray, depth: int) -> np.ndarray:
    """Split points of all trees by node; the children of node i are 2i and
    2i + 1.  A node without enough of the sample splits as its parent's does."""
    directions = _directions(sample.shape[1], depth)
    splits = np.zeros((TREES, 1 << depth))
    for tree in range(TREES):
        members = {1: np.arange(len(sample))}
        for level in range(depth):
            projected, below = sample @ directions[tree, level], {}
            for node, own in members.items():
                cut = splits[tree, node] = np.median(projected[own])
                left, right = own[projected[own] < cut], own[projected[own] >= cut]
                below[2 * node], below[2 * node + 1] = (left if len(left) > 8 else own), (right if len(right) > 8 else own)
            members = below
    return splits


def leaves(vectors: np.ndarray, splits: np.ndarray, cosine: float) -> list[list[int]]:
    """The leaves of every vector, over all trees."""
    depth = splits.shape[1].bit_length() - 1
    directions = _directions(vectors.shape[1], depth)
    margin = SPILL * math.sqrt(2 - 2 * cosine) / math.sqrt(vectors.shape[1])
    found: list[list[int]] = [[] for _ in vectors]
    for tree in range(TREES):
        row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for level in range(depth):
            away = (vectors @ directions[tree, level])[row] - splits[tree][node]
            left, right = away < margin, away >= -margin
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        for r, n in zip(row.tolist(), node.tolist()):
            found[r].append(tree << 32 | n)
    return found


def similar(cosine: float = COSINE):
    def compare(payloads: list[bytes]) -> np.ndarray:
        vectors = _unit(payloads)
        return vectors @ vectors.T >= cosine
    return compare


def link_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """(key, class_id, n_links, kept) of every row.  Vectors of different
    length are never alike and are indexed apart."""
    spark = table.sparkSession
    store = StoredTables(spark, "embeddings")
    vectors = table.select(F.col(key).cast("long").alias(key), F.col(vector).cast("array<double>").alias("v"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce((F.size("v") > 0) & ~F.exists("v", odd) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = store.save(vectors.select(key, F.when(usable, F.col("v")).alias("v")).withColumn(
        "node", F.when(F.col("v").isNull(), F.lit(0)).otherwise(F.xxhash64("v"))), "rows")
    distinct = rows.where("v is not null").groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.first("v").alias("v"))
    distinct = store.save(distinct.withColumn("size", F.size("v")), "vectors")
    forest = {}
    for size, n in sorted(tuple(r) for r in distinct.groupBy("size").count().collect()):
        sample = distinct.where(F.col("size") == size).orderBy(F.xxhash64("node")).limit(SAMPLE).select("v").collect()
        depth = min(DEPTH, max(0, math.ceil(math.log2(n / LEAF))))
        forest[size] = grow(_unit([np.array(r["v"]).tobytes() for r in sample]), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.array(v).astype("<f8").tobytes() for v in batch.column(2).to_pylist()]
            buckets: list[list[int]] = [[]] * len(data)
            for size in {len(d) // 8 for d in data}:
                own = [i for i, d in enumerate(data) if len(d) // 8 == size]
                for i, found in zip(own, leaves(_unit([data[i] for i in own]), forest[size], cosine)):
                    buckets[i] = [size << 40 | leaf for leaf in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(buckets, pa.list_(pa.int64())),
                                              pa.array(data, pa.binary())], ["node", "weight", "buckets", "payload"])

    placed = store.save(distinct.select("node", "weight", "v").mapInArrow(
        place, "node long, weight long, buckets array<long>, payload binary"), "placed")
    items = placed.select("node", "weight", "buckets")
    found = store.save(links_in_buckets(items, placed.select("node", "payload"), similar(cosine)), "links")
    return classes(rows.select(key, "node"), items, found, key)


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", F.col("class_id").alias("component_id"), "kept")
