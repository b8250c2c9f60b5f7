"""Token-id files: a corpus as entropy-coded blocks of token ids.

A token file set is a folder with two Parquet tables.  ``frequencies`` has one
row per token id with its count in the whole corpus, the table that all blocks
share.  ``blocks`` holds the documents in ascending key order, several to a
block: their keys and token counts, the number of tokens before the block, the
interleaved stream, its checkpoints and a CRC-32 of the ids.  Every block can
be decoded without the others, by any task.

A null text counts as empty; every document ends with the end id.  Rows with
equal keys stay separate documents.  An empty table gives an empty file set.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from linkaudit.llm import bpe, rans
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

#: A block is closed once it has this many tokens.
BLOCK_TOKENS = 1 << 20

_BLOCK = ("part int, number int, keys array<long>, counts array<long>, n_tokens long, stream binary, "
          "checkpoints binary, crc32 long")
_ARROW_BLOCK = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("keys", pa.list_(pa.int64())),
                          ("counts", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("stream", pa.binary()),
                          ("checkpoints", pa.binary()), ("crc32", pa.int64())])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> np.ndarray:
    """How many bytes of text every token id stands for: the byte-level
    alphabet writes each byte as one character."""
    vocabulary = _tokenizer(definition).get_vocab()
    sizes = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
    sizes[[*vocabulary.values()]] = [*map(len, vocabulary)]
    return sizes


def tokenizer_encoder(definition: str) -> bpe.Encoder:
    """Encodes words with the tokenizers library.  Byte-level BPE never merges
    across pre-tokens, so they give the ids of whole texts.

    The library takes longer for many short texts than for a long one.  Words
    that begin with a blank and go on with other text stay pre-tokens when they
    stand in a row, so they are encoded as one text, whose ids are cut where
    the words end."""
    def ids(texts: list[str]) -> list[np.ndarray]:
        found = _tokenizer(definition).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4") for one in found]

    def encode(words: list[str]) -> list[bytes]:
        row = [word for word in words if len(word) > 1 and word[0] == " " and not word[1].isspace()]
        joined, = ids(["".join(row)])
        reached = np.append(0, np.cumsum(_token_bytes(definition)[joined]))
        ends = np.cumsum([len(word.encode()) for word in row], dtype=np.int64)
        cuts = np.searchsorted(reached, ends)
        known = {}
        # A tokenizer that changes texts, say by normalizing them, gives no such places.
        if (reached[np.minimum(cuts, len(joined))] == ends).all():
            known = {word: joined[a:b].tobytes() for word, a, b in zip(row, [0, *cuts.tolist()], cuts.tolist())}
        others = [word for word in words if word not in known]
        known.update((word, one.tobytes()) for word, one in zip(others, ids(others)))
        return [known[word] for word in words]
    return encode


def _count(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                own = np.bincount(np.frombuffer(data, kind))
                if len(own) > len(counts):
                    counts = np.pad(counts, (0, len(own) - len(counts)))
                counts[:len(own)] += own
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "n"])
    return run


def _encode_blocks(counts: np.ndarray, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.scaled(counts)
        number, keys, parts, size = 0, [], [], 0

        def block() -> pa.RecordBatch:
            symbols = np.concatenate(parts).astype("<u4")
            stream, checkpoints = rans.encode(symbols, table)
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "keys": keys, "counts": [*map(len, parts)],
                "n_tokens": len(symbols), "stream": stream, "checkpoints": checkpoints,
                "crc32": zlib.crc32(symbols.tobytes())}], _ARROW_BLOCK)

        for batch in batches:
            for part, key, data in zip(*(column.to_pylist() for column in batch.columns)):
                keys.append(key)
                parts.append(np.frombuffer(data, kind))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, keys, parts, size = number + 1, [], [], 0
        if keys:
            yield block()
    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode all texts with the tokenizer of this definition (JSON text) and
    write the token file set to ``path``."""
    store = StoredTables(docs.sparkSession, "tokens")
    symbols = max(_tokenizer(definition).get_vocab_size(), end_id + 1)
    kind = "<u2" if symbols <= 1 << 16 else "<u4"

    def finish(found: pa.Table) -> pa.Table:
        ids = [np.append(np.frombuffer(data, "<u4"), end_id).astype(kind).tobytes() for data in found["ids"].to_pylist()]
        return pa.table({"key": found["key"], "ids": pa.array(ids, pa.binary())})

    encoded = bpe.encode(docs, tokenizer_encoder(definition), key, text, then=finish, store=store)
    tokens = store.save(encoded.withColumnRenamed(key, "key"), "tokens")
    # The texts as word numbers are not needed beside their ids, which the sort below writes once more.
    store.drop("blocks")
    seen = tokens.select("ids").mapInArrow(_count(kind), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    every = docs.sparkSession.range(symbols).withColumnRenamed("id", "token")
    every.join(seen, "token", "left").select("token", F.coalesce("n", F.lit(0)).alias("n")).write.parquet(
        f"{path}/frequencies")
    counts = _counts(docs.sparkSession, path)
    ordered = tokens.repartitionByRange("key").sortWithinPartitions("key").select(
        F.spark_partition_id().alias("part"), "key", "ids")
    ordered.mapInArrow(_encode_blocks(counts, kind), _BLOCK).write.parquet(f"{path}/blocks")
    store.drop("tokens")


def _counts(spark: SparkSession, path: str) -> np.ndarray:
    """The shared frequencies: one number per token of the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    counts = np.zeros(len(rows), np.int64)
    for row in rows:
        counts[row["token"]] = row["n"]
    return counts


def _decode_blocks(counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.scaled(counts)
        for batch in batches:
            for row in batch.to_pylist():
                ids = rans.decode(row["stream"], row["checkpoints"], row["n_tokens"], table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"block {row['part']}/{row['number']} is damaged: its checksum differs")
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["keys"], pa.int64()), pa.array(starts + row["before"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["key", "start", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every document: the tokens before it in the whole
    set, and its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    # One row per written part: as many as the files, not the documents.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    parts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("number")
    starts = blocks.select("part", "number", "n_tokens").join(parts, "part").select(
        "part", "number", (F.col("part_start") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("before"))
    symbols = _counts(spark, path)
    return blocks.join(F.broadcast(starts), ["part", "number"]).mapInArrow(
        _decode_blocks(symbols), "key long, start long, ids binary").withColumnRenamed("key", key)


def end_marked_documents(spark: SparkSession, folder: str, tokenizers: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """All documents written as token files and read back: position, token
    count and checksum of each."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.dumps(json.load(file), ensure_ascii=False)
    path = f"{StoredTables(spark, 'token-files').root}/documents"
    write_token_files(read_table(spark, folder, "documents"), path, definition, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
