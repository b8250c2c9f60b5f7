"""Mixing sources to target weights by a proportionate-fair schedule.

Documents are dealt into blocks of about equal size within their source.  The
k-th block of a source with weight w is released at slot (k - 1) / w, rounded
down, and due at slot k / w, rounded up; the released block that is due first
gets the next slot.  At any slot every source is then less than one block away
from its share.

Release and due times follow from the weights as given, in whole numbers, for
every block of the corpus, so the bound holds however long the mixture is and
however small a weight.  When a source runs out, the others go on with their
weights in proportion, and a new schedule starts at that slot.  The schedule is
worked out in one place, from the number of blocks alone: a terabyte of text
has about four million.

All documents stay.  A null source is a source of its own, a null text counts
as empty, and rows with equal ids stand together.  Sources without a weight
have no claim to a slot and come last, one after the other by name.  The
number of sources is taken to be small, as someone sets or reads their weights.
"""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkaudit.sources.tables import read_table

#: Characters of text in a block.
BLOCK_CHARS = 1 << 18
#: Without given weights a source weighs its size to this power, which lifts small sources.
SIZE_EXPONENT = 0.7
#: Blocks whose slots travel in one row, as a power of two.
_ROW_BITS = 12


def schedule(weights: dict[str | None, float], blocks: dict[str | None, int]) -> dict[str | None, array]:
    """The slots of all blocks of every source: earliest deadline first among
    the released blocks."""
    names = sorted(blocks, key=lambda s: (s is None, s or ""))
    exact = {s: Fraction(weights[s]) for s in names if blocks[s] and weights.get(s, 0) > 0}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    slots = {s: array("q") for s in names}
    left, start = list(exact), 0
    while left:
        claims = [int(exact[s] * unit) for s in left]
        total = sum(claims)
        released: list[tuple[int, int, int]] = []
        later = [(0, i, 1) for i in range(len(left))]
        now, out = 0, False
        while not out:
            while later and later[0][0] <= now:
                _, i, k = heapq.heappop(later)
                heapq.heappush(released, (-(-k * total // claims[i]), i, k))
            _, i, k = heapq.heappop(released)
            own = slots[left[i]]
            own.append(start + now)
            heapq.heappush(later, (k * total // claims[i], i, k + 1))
            now, out = now + 1, len(own) == blocks[left[i]]
        start += now
        left = [s for s in left if len(slots[s]) < blocks[s]]
    for s in names:
        if s not in exact:
            slots[s].extend(range(start, start + blocks[s]))
            start += blocks[s]
    return slots


def _slot_table(slots: dict[str | None, array]) -> pa.Table:
    """(of, range, places): the slots by source and range of blocks."""
    rows = [(s, k >> _ROW_BITS, np.array(own[k:k + (1 << _ROW_BITS)])) for s, own in slots.items()
            for k in range(0, len(own), 1 << _ROW_BITS)]
    return pa.table([pa.array(column, kind) for column, kind in zip(
        zip(*rows) if rows else ((), (), ()), (pa.string(), pa.int64(), pa.list_(pa.int64())))], ["of", "range", "places"])


def _with_blocks(sizes: DataFrame) -> DataFrame:
    """Add ``block``, the number of the block within the source, to (doc_id,
    source, size).  Documents stand in a pseudo-random order, which is cut into
    ranges that are summed up apart, so no task needs a whole source."""
    ordered = sizes.withColumn("order", F.xxhash64("doc_id", "source"))
    ordered = ordered.withColumn("range", F.shiftright("order", 52))
    ranges = ordered.groupBy("source", "range").agg(F.sum("size").alias("total"))
    ranges = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"), (F.sum("total").over(
        Window.partitionBy("source").orderBy("range")) - F.col("total")).alias("before"))
    within = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = ordered.withColumn("within", F.sum("size").over(within) - F.col("size")).join(
        ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    return joined.select("doc_id", "source", "size",
                         F.floor((F.col("before") + F.col("within")) / BLOCK_CHARS).alias("block"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """(doc_id, source, size, block, slot) of every document: its length, the
    number of its block within the source, and the place of that block in the
    mixture."""
    sizes = docs.select("doc_id", "source", (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    totals = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    if weights is None:
        weights = {source: size ** SIZE_EXPONENT for source, size in totals.items()}
    placed = docs.sparkSession.createDataFrame(_slot_table(schedule(
        weights, {source: (size - 1) // BLOCK_CHARS + 1 for source, size in totals.items()})))
    slot = F.get("places", F.col("block").bitwiseAND((1 << _ROW_BITS) - 1).cast("int"))
    return _with_blocks(sizes).join(F.broadcast(placed), F.col("source").eqNullSafe(F.col("of")) & (
        F.shiftright("block", _ROW_BITS) == F.col("range"))).select("doc_id", "source", "size", "block", slot.alias("slot"))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None,
                   rows: DataFrame | None = None) -> DataFrame:
    """The documents, or ``rows`` that belong to them by doc_id, sorted by the
    place of the documents in the mixture."""
    slots = mix(docs, weights).groupBy(F.col("doc_id").alias("id")).agg(F.min("slot").alias("slot"))
    rows = docs if rows is None else rows
    return rows.join(slots, rows["doc_id"].eqNullSafe(slots["id"])).sort(slots["slot"], F.xxhash64(slots["id"])).select(
        *(rows[c] for c in rows.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    return mix(read_table(spark, folder, "documents"))
