"""Source divergence audit: how the vocabulary of every source differs from
that of its language and of each other source.

Documents are taken in blocks.  A block counts the white-space-separated chunks
of each of its documents and keeps them as numbers into its own list of
distinct chunks.  These lists are dealt out by chunk, so that equal chunks of
all blocks meet in one task, which splits each of them into terms once.  The
terms are joined back to the blocks, which add up documents and occurrences per
source.

A term is a run of ASCII letters and characters beyond ASCII, with A to Z
lower-cased.  A language keeps the terms that stand in at least ``MIN_DOCS`` of
its documents.  With V kept terms, N occurrences of them in a source (or in the
whole language) and n occurrences of one of them there, that term has the share

    p = 1 + floor(1000000000 * (n + 2) / (N + 2 * V))

and two shares p and q are floor((p - q)^2 / (p + q)) apart.

Null texts, languages and sources count as empty strings.  A source without
terms, or whose language keeps none, still has its rows.  Repeated rows are
documents of their own, and other columns are left out.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkaudit.llm.pretokens import expand
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

#: A term is kept in a language from this number of documents on.
MIN_DOCS = 10
#: Bytes of text in a block; a longer text forms a block of its own.
BLOCK_BYTES = 32_000_000
#: Kept terms, and sources on one side, that are compared in one group.
_TERMS, _SOURCES = 4096, 256

_BLOCK = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("langs", pa.list_(pa.string())), ("sources", pa.list_(pa.string())),
                    *((c, pa.binary()) for c in ("groups", "sizes", "chunks", "counts", "dealt", "words"))])
_BLOCK_DDL = ("block long, shard int, langs array<string>, sources array<string>, groups binary, sizes binary, "
              "chunks binary, counts binary, dealt binary, words binary")
#: What stands in no term becomes a blank, and A to Z small letters.
_FOLDED = bytes(c | 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 32-bit values; equal bytes of neighbours compress well."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view("u1").reshape(-1, 4).T).tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


class _Block:
    """The chunks of some documents as numbers into a list of distinct ones."""

    def __init__(self) -> None:
        self.bytes, self.groups, self.sizes, self.chunks, self.counts = 0, [], [], [], []
        self.sources: dict[tuple[str, str], int] = defaultdict(lambda: len(self.sources))
        self.words: dict[bytes, int] = defaultdict(lambda: len(self.words))

    def add(self, lang: str, source: str, text: bytes) -> None:
        found = text.split()
        numbers = np.fromiter(map(self.words.__getitem__, found), np.uint32, len(found))
        chunks, counts = np.unique(numbers, return_counts=True)
        self.groups.append(self.sources[lang, source])
        self.sizes.append(len(chunks))
        self.chunks.append(chunks)
        self.counts.append(counts.astype(np.uint32))
        self.bytes += len(text)

    def rows(self, number: int, shards: int) -> pa.RecordBatch:
        """The documents, and the distinct chunks by the shard they are dealt to."""
        words = list(self.words)
        dealt = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % shards
        arrays = {"groups": np.array(self.groups), "sizes": np.array(self.sizes), "chunks": np.concatenate(self.chunks),
                  "counts": np.concatenate(self.counts), "dealt": dealt}
        rows = [{"block": number, "shard": -1, "langs": [lang for lang, _ in self.sources],
                 "sources": [source for _, source in self.sources]} | {name: _packed(a) for name, a in arrays.items()}]
        order = np.argsort(dealt, kind="stable")
        bounds = np.searchsorted(dealt[order], np.arange(shards + 1)).tolist()
        order = order.tolist()
        rows += [{"block": number, "shard": shard, "words": zstandard.compress(b"\n".join([words[i] for i in order[a:b]]), 3)}
                 for shard, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        return pa.RecordBatch.from_pylist(rows, _BLOCK)


def _blocks(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                if block.bytes and block.bytes + len(text) > BLOCK_BYTES:
                    yield block.rows(number, shards)
                    number, block = number + 1, _Block()
                block.add(lang, source, text)
        if block.groups:
            yield block.rows(number, shards)
    return run


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of all chunks in the lists of a shard; each distinct chunk is
    split once."""
    known: dict[bytes, bytes] = {}
    shard = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                shard = row["shard"]
                known.clear()
            words = zstandard.decompress(row["words"]).split(b"\n")
            known.update((word, b" ".join(word.translate(_FOLDED).split())) for word in set(words) - known.keys())
            terms = zstandard.compress(b"\n".join(map(known.__getitem__, words)), 3)
            yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([shard], pa.int32()), pa.array([terms], pa.binary())],
                                             ["owner", "shard", "terms"])


_COUNTS = "lang string, source string, term string, docs long, n long"


def _count(left: pa.Table, right: pa.Table) -> pa.Table:
    """Documents and occurrences of every term in the sources of a block."""
    block = left.to_pylist()[0]
    groups, sizes, chunks, counts, dealt = map(_unpacked, (block[c] for c in ("groups", "sizes", "chunks", "counts", "dealt")))
    # The chunks of this list by shard, as their terms come back; most have one term.
    found = [zstandard.decompress(row["terms"]) for row in sorted(right.to_pylist(), key=lambda row: row["shard"])]
    texts = pa.array(b"\n".join(found).split(b"\n") if found else [], pa.binary()).cast(pa.string())
    lists = pc.split_pattern(texts, " ")
    per_chunk = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0,
                         pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = lists.flatten()
    coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    terms, names = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    place = np.empty(len(dealt), np.int64)
    place[np.argsort(dealt, kind="stable")] = np.arange(len(dealt))
    chunks = place[chunks]
    docs = np.repeat(np.repeat(np.arange(len(sizes)), sizes), per_chunk[chunks])
    times = np.repeat(counts, per_chunk[chunks])
    width = max(len(names), 1)
    # One entry per document and term, then one per source and term.
    held, place = np.unique(docs * width + expand(chunks, per_chunk, terms), return_inverse=True)
    n = np.bincount(place, times, len(held)).astype(np.int64)
    found, place = np.unique(groups[held // width] * width + held % width, return_inverse=True)
    take = lambda names, at: pa.array(names, pa.string()).take(pa.array(at))
    return pa.table({
        "lang": take(block["langs"], found // width), "source": take(block["sources"], found // width),
        "term": take(names, found % width), "docs": np.bincount(place, minlength=len(found)).astype(np.int64),
        "n": np.bincount(place, n, len(found)).astype(np.int64)})


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, docs, n): the documents that hold each term, and
    its occurrences in them."""
    store = StoredTables(docs.sparkSession, "divergence")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = store.save(docs.select(text("lang").alias("lang"), text("source").alias("source"),
                                    text("text").cast("binary").alias("text")).mapInArrow(_blocks(shards), _BLOCK_DDL), "blocks")
    terms = blocks.where("shard >= 0").select("block", "shard", "words").repartition("shard").sortWithinPartitions("shard") \
        .mapInArrow(_split, "owner long, shard int, terms binary")
    found = blocks.where("shard < 0").drop("words").groupBy("block").cogroup(terms.groupBy("owner")).applyInArrow(_count, _COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _share(n: str, total: str) -> Column:
    """The share of a term with ``n`` of ``total`` occurrences; decimals keep
    the product exact."""
    return F.expr(f"1 + cast(1000000000 as decimal(10)) * ({n} + 2) div ({total} + 2 * terms)")


def _apart(left: pa.Table, right: pa.Table) -> pa.Table:
    """The distance of some sources from all others over some terms; ``right``
    holds all sources, with the share of a term that they lack."""
    names, terms = right["source"], pc.unique(left["term"])
    shares = np.repeat(right["least"].to_numpy()[:, None], len(terms), axis=1)
    at = [pc.index_in(left[c], values).to_numpy() for c, values in (("source", names), ("term", terms))]
    shares[at[0], at[1]] = left["p"].to_numpy()
    own = np.flatnonzero(right["own"].to_numpy(zero_copy_only=False))
    rows = [((shares[i] - shares) ** 2 // (shares[i] + shares)).sum(axis=1) for i in own]
    take = lambda at: names.take(pa.array(at))
    return pa.table({"lang": pa.repeat(right["lang"][0], len(own) * len(names)), "source": take(np.repeat(own, len(names))),
                     "item": take(np.tile(np.arange(len(names)), len(own))), "value": np.concatenate(rows)})


def divergence(docs: DataFrame, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank).  Part ``pair`` compares a
    source with each other source of its language over all kept terms; part
    ``term`` names the ``top`` kept terms that set it apart from the language,
    of those that it uses more."""
    store = StoredTables(docs.sparkSession, "divergence")
    counts = store.save(term_counts(docs), "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")) \
        .where(F.col("docs") >= MIN_DOCS).drop("docs")
    used = store.save(counts.drop("docs").join(kept, ["lang", "term"]), "used")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    # One row per source; every later step reads it, so it is stored.
    sources = store.save(docs.select(text("lang"), text("source")).distinct().join(totals, ["lang", "source"], "left")
                         .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "sources")
    shares = used.join(sources, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})

    order = [F.col("value").desc(), "item"]
    own = Window.partitionBy("lang", "source").orderBy(*order)
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.expr("(p - q) * (p - q) div (p + q)").alias("value")) \
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= top)

    # Groups of terms and of sources on one side keep the table of shares small, however many there are.
    sides = sources.groupBy("lang").agg(F.count("*").alias("sources"))
    part, side = F.expr(f"terms div {_TERMS} + 1"), F.expr(f"sources div {_SOURCES} + 1")
    left = shares.join(sides, "lang").select(
        "lang", "source", "term", "p", F.pmod(F.xxhash64("term"), part).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), side - 1)).alias("side"))
    right = sources.where("terms > 0").join(sides, "lang").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), part - 1))) \
        .withColumn("side", F.explode(F.sequence(F.lit(0).cast("long"), side - 1))) \
        .select(F.col("lang").alias("lang"), "source", "part", "side", _share("0L", "total").alias("least"),
                (F.pmod(F.xxhash64("source"), side) == F.col("side")).alias("own"))
    keys = ["lang", "part", "side"]
    apart = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_apart, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item") \
        .join(apart, ["lang", "source", "item"], "left").fillna(0, ["value"]) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(own).alias("rank"))
    return pairs.unionByName(terms)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ."""
    return divergence(read_table(spark, folder, "documents"))
