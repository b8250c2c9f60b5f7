"""Substring dedup: remove passages of ``WINDOW`` or more words that recur.

Every window of 35 words holds 28 runs of eight words.  The one with the least
fingerprint is the window's anchor, and neighbouring windows with the same
anchor form a region.  Equal windows have equal anchors wherever they stand, so
only regions whose anchor occurs elsewhere can hold a recurring window; most of
the corpus drops out there.

The words of the other regions, each different region once, are dealt out by
anchor.  Every shard confirms which windows recur, joins neighbouring ones into
passages, compiles these into an Aho-Corasick automaton over words and streams
its regions through it, which finds every occurrence.  The places found go back
to all documents that hold the region.

A passage in very many documents has other words around it in each, and so as
many different regions with one anchor.  Regions of such an anchor are dealt out
one by one instead, and their windows are counted over all tasks.

Words are runs without ASCII white space, as they stand; null texts have none.
Windows are judged on the input.  Rows keep their number; a text that occurs in
two rows recurs, also under one id.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm.textarrays import Stretches, Texts, chunks, least, rolled
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

WINDOW = 35
_ANCHOR = 8
#: Words that an automaton is compiled from at once; an anchor whose regions
#: have more is frequent.
_SHARD_WORDS = 400_000

_REGION = "anchor long, region long, doc long, start int, size int, weight int"


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor, fingerprint, place and size (in windows) of every region; the
    weight is 2 if one window occurs twice in it."""
    for batch in batches:
        docs = batch.column(1).to_numpy()
        for base, run in chunks(batch.column(0).to_pylist()):
            block = Texts(run)
            starts, ends, first = block.words()
            if len(starts) < WINDOW:
                continue
            words = block.hashes(starts, ends)
            owner = np.repeat(np.arange(len(run)), np.diff(first))
            anchors = least(rolled(words, _ANCHOR), WINDOW - _ANCHOR + 1)
            at = np.flatnonzero(owner[:len(anchors)] == owner[WINDOW - 1:])
            if not len(at):
                continue
            stretches = Stretches(words)
            new = np.ones(len(at), bool)
            new[1:] = (anchors[at[1:]] != anchors[at[:-1]]) | (at[1:] != at[:-1] + 1)
            begins = np.flatnonzero(new)
            size = np.diff(np.append(begins, len(at)))
            number = np.repeat(np.arange(len(begins), dtype=np.uint64), size)
            window, _ = pd.factorize(stretches.between(at, at + WINDOW) + number * np.uint64(0x9E3779B97F4A7C15))
            twice = np.maximum.reduceat(np.bincount(window)[window] > 1, begins)
            start = at[begins]
            yield pa.RecordBatch.from_arrays([
                pa.array(anchors[start].view(np.int64)),
                pa.array(stretches.between(start, start + size + WINDOW - 1).view(np.int64)),
                pa.array(docs[owner[start] + base]), pa.array((start - first[owner[start]]).astype(np.int32)),
                pa.array(size.astype(np.int32)), pa.array(1 + twice.astype(np.int32))],
                ["anchor", "region", "doc", "start", "size", "weight"])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _region_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the regions wanted from each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = _words(text)
            rows += [(w["anchor"], w["region"], w["copies"], w["frequent"], b" ".join(words[w["start"]:w["start"] + w["size"] + WINDOW - 1]))
                     for w in wanted]
        columns = zip(*rows) if rows else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
            columns, (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()))], ["anchor", "region", "copies", "frequent", "words"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _occurrences(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, list[int], list[int]]]:
    """(region, starts, ends) of the recurring passages in the regions of some
    anchors, in words from the start of the region."""
    texts = [words.split(b" ") for _, _, words in rows]
    number, _ = pd.factorize(np.array([word for text in texts for word in text], object))
    bounds = np.cumsum([0] + [len(text) for text in texts])
    at = np.concatenate([np.arange(a, b - WINDOW + 1) for a, b in zip(bounds[:-1], bounds[1:])])
    owner = np.repeat(np.arange(len(rows)), np.diff(bounds) - WINDOW + 1)
    window, _ = pd.factorize(Stretches(number.astype(np.uint64)).between(at, at + WINDOW))
    copies = np.array([copies for _, copies, _ in rows])
    recurs = np.bincount(window, copies[owner])[window] > 1
    flagged = np.zeros(len(number) + 1, bool)
    flagged[at[recurs]] = True
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for begin, end in zip(*_runs(flagged[:-1])):
        passage = tuple(number[begin:end + WINDOW - 1].tolist())
        automaton.add_word(passage, len(passage))
    if not len(automaton):
        return
    automaton.make_automaton()
    for (region, _, _), a, b in zip(rows, bounds[:-1], bounds[1:]):
        covered = np.zeros(b - a, bool)
        for last, size in automaton.iter(tuple(number[a:b].tolist())):
            covered[last + 1 - size:last + 1] = True
        if covered.any():
            starts, ends = _runs(covered)
            yield region, starts.tolist(), ends.tolist()


def _windows(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, None, None, int, np.ndarray]]:
    """The fingerprints of all windows of each region."""
    block = Texts([words.decode("utf-8", "surrogatepass") for _, _, words in rows])
    starts, ends, first = block.words()
    stretches = Stretches(block.hashes(starts, ends))
    for (region, copies, _), a, b in zip(rows, first[:-1], first[1:]):
        at = np.arange(a, b - WINDOW + 1)
        yield region, None, None, copies, stretches.between(at, at + WINDOW).view(np.int64)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Works through regions sorted by anchor, some whole anchors at a time.
    Regions of frequent anchors get their windows instead of places."""
    kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int64())]

    def table(rows: list) -> pa.RecordBatch:
        columns = [*zip(*rows)] or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["region", "starts", "ends", "copies", "windows"])

    def found(rows: list) -> pa.RecordBatch:
        return table([(*row, None, None) for row in _occurrences(rows)])

    rows, size, last = [], 0, None
    for batch in batches:
        apart = []
        for anchor, region, copies, frequent, words in zip(*(column.to_pylist() for column in batch.columns)):
            if frequent:
                apart.append((region, copies, words))
                continue
            if anchor != last and size > _SHARD_WORDS:
                yield found(rows)
                rows, size = [], 0
            rows.append((region, copies, words))
            size += words.count(b" ") + 1
            last = anchor
        if apart:
            yield table(list(_windows(apart)))
    if rows:
        yield found(rows)


def _recurring_windows(places: DataFrame) -> DataFrame:
    """(region, starts, ends) of the windows that recur, from regions whose
    windows are listed."""
    windows = places.where("windows is not null").select("region", "copies", F.posexplode("windows").alias("at", "window"))
    recurring = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    return windows.join(recurring, "window").groupBy("region").agg(F.collect_list("at").alias("starts")).select(
        "region", "starts", F.transform("starts", lambda at: at + WINDOW).alias("ends"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the found stretches of words out of the texts."""
    for batch in batches:
        totals, removed, texts = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = _words(text)
            kept, end = [], 0
            for span in spans or ():
                if span["start"] > end:
                    kept += words[end:span["start"]]
                end = max(end, span["end"])
            kept += words[end:]
            totals.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_recurring_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text): every text without its recurring
    passages, words joined by single blanks."""
    store = StoredTables(docs.sparkSession, "passages")
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    regions = keyed.select("text", "doc").mapInArrow(_regions, _REGION)
    recurring = regions.groupBy("anchor").agg(F.sum("weight").alias("n"), F.sum(F.col("size") + WINDOW - 1).alias("words")).where(
        "n > 1").select("anchor", (F.col("words") > _SHARD_WORDS).alias("frequent"))
    hits = store.save(regions.join(recurring, "anchor"), "regions")
    # One place to read each different region from, by document.
    different = hits.groupBy("region").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(
        "doc", "start", "size", "anchor", "frequent")).alias("at"))
    wanted = different.groupBy(F.col("at.doc").alias("of")).agg(F.collect_list(F.struct(
        "region", F.least("copies", F.lit(2)).cast("int").alias("copies"), "at.start", "at.size", "at.anchor", "at.frequent")).alias("wanted"))
    words = keyed.join(wanted, F.col("doc") == F.col("of")).select("text", "wanted").mapInArrow(
        _region_words, "anchor long, region long, copies int, frequent boolean, words binary")
    places = store.save(words.repartition("anchor", F.when(F.col("frequent"), F.col("region"))).sortWithinPartitions(
        "anchor", "region").mapInArrow(
        _locate, "region long, starts array<int>, ends array<int>, copies int, windows array<long>"), "places")
    places = places.where("windows is null").select("region", "starts", "ends").unionByName(_recurring_windows(places))
    spans = hits.join(places, "region").select("doc", F.explode(F.arrays_zip("starts", "ends")).alias("s"), "start").groupBy(
        F.col("doc").alias("of")).agg(F.sort_array(F.collect_set(F.struct(
            (F.col("start") + F.col("s.starts")).alias("start"), (F.col("start") + F.col("s.ends")).alias("end")))).alias("spans"))
    return keyed.join(spans, F.col("doc") == F.col("of"), "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digests of all documents without recurring passages."""
    return without_recurring_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
