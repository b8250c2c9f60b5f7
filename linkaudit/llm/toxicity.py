"""Toxicity scores: FTRL-proximal logistic regression over hashed n-grams.

A text is the set of its lower-case words, the beginnings of longer words (so
that inflected forms share evidence), neighbouring pairs and pairs with one word
between, hashed to ``1 << BITS`` weights.  Every weight has a learning
rate of its own, which falls with the gradients it has seen, and the L1 term
keeps weights without evidence at exactly zero, so the model is a short list
that goes to every task.

The model is fitted on at most ``MAX_TRAINING`` labelled documents, drawn by a
hash of their ids; every document is scored.  Null and empty texts get the
score of a text without words; documents with a null label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm import pretokens
from linkaudit.llm.textarrays import Texts, chunks, mixed
from linkaudit.sources.tables import read_table

BITS = 20
MAX_TRAINING = 12_000
EPOCHS = 4
#: Letters in the beginning of a longer word.
STEM = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1


def _features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(text number, feature) pairs by chunk, repeats included, and the number
    of texts in the chunk."""
    for _, run in chunks([(text or "").lower() for text in texts]):
        block = Texts(run)
        starts, ends, first = pretokens.letters(block)
        words = block.hashes(starts, ends)
        owner = np.repeat(np.arange(len(run)), np.diff(first))
        long = ends - starts > STEM
        stems = mixed(block.hashes(starts[long], starts[long] + STEM) + np.uint64(1))
        found, owners = [words, stems], [owner, owner[long]]
        for gap in (1, 2):
            same = np.flatnonzero(owner[:-gap] == owner[gap:]) if len(owner) > gap else np.empty(0, np.int64)
            found.append(mixed(words[same] * np.uint64(2 * gap + 1) + words[same + gap]))
            owners.append(owner[same])
        hashed = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
        yield np.concatenate(owners), hashed, len(run)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of every text, for training."""
    for batch in batches:
        rows = []
        for owner, feature, n in _features(batch.column(0).to_pylist()):
            pairs = np.unique(owner << BITS | feature)
            cuts = np.searchsorted(pairs, np.arange(n + 1) << BITS)
            values = (pairs & ((1 << BITS) - 1)).astype("<u4")
            rows += [values[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])


def fit(features: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, float]:
    """(weights, bias) by follow-the-regularised-leader, one text at a time."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS
    order = np.random.default_rng(0)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for k in order.permutation(len(features)).tolist():
            at = np.append(features[k].astype(np.int64), bias)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    found = weights(np.arange(bias + 1))
    return found[:bias], float(found[bias])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, labels = [], []
    for batch in batches:
        features += [np.frombuffer(data, "<u4") for data in batch.column(0).to_pylist()]
        labels += batch.column(1).to_pylist()
    weights, bias = fit(features, labels)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array([used.astype("<u4").tobytes()], pa.binary()),
                                      pa.array([weights[used].tobytes()], pa.binary()), pa.array([bias])],
                                     ["at", "weights", "bias"])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> tuple[bytes, bytes, float]:
    """The model: places of its weights, the weights, the bias."""
    sample = labels.where(F.col(label).isNotNull()).select(
        F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("id"), "id", "label").limit(MAX_TRAINING)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id")).select("text", "label")
    sets = texts.mapInArrow(_sets, "features binary, label int")
    row = sets.repartition(1).mapInArrow(_train, "at binary, weights binary, bias double").first()
    return (bytes(row["at"]), bytes(row["weights"]), row["bias"]) if row else (b"", b"", 0.0)


def score(docs: DataFrame, model: tuple[bytes, bytes, float]) -> DataFrame:
    """(doc_id, score): how likely each text is toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[np.frombuffer(model[0], "<u4")] = np.frombuffer(model[1])
        for batch in batches:
            sums = [np.empty(0)]
            for owner, feature, n in _features(batch.column(1).to_pylist()):
                known = weights[feature] != 0
                pairs = np.unique(owner[known] << BITS | feature[known])
                sums.append(np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], n))
            total = np.clip(np.concatenate(sums) + model[2], -35, 35)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
