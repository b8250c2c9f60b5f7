"""Byte-level BPE: encode every distinct word of a corpus once, and decode.

Texts are split into pre-tokens in blocks.  A block keeps its texts as numbers
into its own list of distinct words, and only these lists travel: they are
dealt out by word, so that equal words of all blocks meet in one task, which
encodes each of them once.  The ids go back to their blocks, where the numbers
put them in the order of the text.  A frequent word travels once per block,
not once per occurrence.

Null and empty texts have no tokens.  Rows keep their number and their key;
other columns are left out.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm import pretokens
from linkaudit.llm.textarrays import chunks
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

#: Characters of text in a block; a longer text forms a block of its own.
BLOCK_CHARS = 16_000_000
#: Texts of about this many characters are put together at once.
_PIECE = 2_000_000


@lru_cache(maxsize=2)
def _ranks(lines: tuple[bytes, ...]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The lines of a rank file (base64 token, rank)."""
    with open(path, "rb") as file:
        return tuple(line for line in file.read().splitlines() if line)


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 32-bit values, most of them small, in compressed form: one
    byte each holds a small value or the upper part of a larger one, whose
    lower bytes stand apart."""
    values = np.asarray(values, np.int64)
    head = np.where(values < 192, values, np.where(values < _ONE, 192 + (values - 192 >> 8), np.where(
        values < _TWO, 248 + (values - _ONE >> 16), 255))).astype(np.uint8)
    one = (values[(head >= 192) & (head < 248)] - 192).astype(np.uint8)
    two = (values[(head >= 248) & (head < 255)] - _ONE).astype("<u2")
    four = values[head == 255].astype("<u4")
    parts = [zstandard.compress(x.tobytes(), 3) for x in (head, one, two, four)]
    return np.array([*map(len, parts)], "<u4").tobytes() + b"".join(parts)


_ONE = 192 + (56 << 8)
_TWO = _ONE + (7 << 16)


def _unpacked(data: bytes) -> np.ndarray:
    ends = 16 + np.cumsum(np.frombuffer(data[:16], "<u4")).astype(int)
    head, one, two, four = (np.frombuffer(zstandard.decompress(data[a:b]), kind) for a, b, kind in zip(
        [16, *ends], ends, ("u1", "u1", "<u2", "<u4")))
    values = head.astype(np.uint32)
    for low, high, base, bits, rest in ((192, 248, 192, 8, one), (248, 255, _ONE, 16, two)):
        found = (head >= low) & (head < high)
        values[found] = base + (values[found] - low << bits) + rest
    values[head == 255] = four
    return values


#: Gives the token ids of every word of a list, as little-endian unsigned 32-bit integers.
Encoder = Callable[[list[str]], list[bytes]]

_BLOCK = "block long, shard int, keys array<long>, counts binary, sequence binary, words binary"


def _runs(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list, list]]:
    """(keys, texts) of one block after the other."""
    for batch in batches:
        for first, texts in chunks(batch.column(1).to_pylist(), chars):
            yield batch.column(0).slice(first, len(texts)).to_pylist(), texts


def _blocks(shards: int, chars: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        schema = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("keys", pa.list_(pa.int64())),
                            ("counts", pa.binary()), ("sequence", pa.binary()), ("words", pa.binary())])
        for k, (keys, texts) in enumerate(_runs(batches, chars)):
            block = task << 32 | k
            words, sequence, counts = pretokens.distinct(texts)
            dealt = np.array([hash_of(w) for w in words], np.uint64) % np.uint64(shards)
            yield pa.RecordBatch.from_pylist([{
                "block": block, "shard": -1, "keys": keys, "counts": _packed(counts),
                "sequence": _packed(sequence), "words": _packed(dealt)}], schema)
            order = np.argsort(dealt, kind="stable")
            bounds = np.searchsorted(dealt[order], np.arange(shards + 1))
            rows = []
            for shard in np.flatnonzero(np.diff(bounds)).tolist():
                own = [words[i] for i in order[bounds[shard]:bounds[shard + 1]].tolist()]
                rows.append({"block": block, "shard": shard, "counts": _packed(np.array([*map(len, own)])),
                             "words": zstandard.compress("".join(own).encode("utf-8", "surrogatepass"), 3)})
            yield pa.RecordBatch.from_pylist(rows, schema)
    return pack


def hash_of(word: str) -> int:
    """A hash that is the same in every Python process."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


@lru_cache(maxsize=2)
def _encoding(lines: tuple[bytes, ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=_ranks(lines), special_tokens={})


def rank_encoder(lines: tuple[bytes, ...]) -> Encoder:
    """Encodes words by a rank file with the tiktoken library."""
    def encode(words: list[str]) -> list[bytes]:
        encoding = _encoding(lines)
        return [np.array(encoding.encode_ordinary(word), "<u4").tobytes() for word in words]
    return encode


def _encode_words(encoder: Encoder):
    """Each distinct word of a shard is encoded once."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        shard = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard = row["shard"]
                    known.clear()
                ends = np.cumsum(_unpacked(row["counts"])).tolist()
                joined = zstandard.decompress(row["words"]).decode("utf-8", "surrogatepass")
                words = [joined[a:b] for a, b in zip([0, *ends], ends)]
                new = [word for word in words if word not in known]
                known.update(zip(new, encoder(new)))
                ids = [known[word] for word in words]
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "shard": shard,
                    "lengths": _packed(np.fromiter(map(len, ids), np.uint32, len(ids)) // 4),
                    "ids": _packed(np.frombuffer(b"".join(ids), "<u4"))}], pa.schema([
                        ("block", pa.int64()), ("shard", pa.int32()), ("lengths", pa.binary()), ("ids", pa.binary())]))
    return encode


def _assemble(left: pa.Table, right: pa.Table) -> pa.Table:
    """The token ids of all texts of one block."""
    block = left.to_pylist()[0]
    dealt, sequence, counts = (_unpacked(block[c]) for c in ("words", "sequence", "counts"))
    order = np.argsort(dealt, kind="stable")
    found = sorted(right.to_pylist(), key=lambda row: row["shard"])
    none = np.empty(0, np.uint32)
    sizes = np.concatenate([none, *(_unpacked(row["lengths"]) for row in found)])
    ids = np.concatenate([none, *(_unpacked(row["ids"]) for row in found)])
    # Words stand by shard here; bring lengths and ids back to the order of the block's own list.
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    sequence = place[sequence] if len(order) else sequence.astype(np.int64)
    ends = np.cumsum(counts.astype(np.int64))
    encoded, first, start = [], 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, start + _PIECE // 4, "right")))
        part = sequence[start:ends[last - 1]]
        tokens = pretokens.expand(part, sizes.astype(np.int64), ids).astype("<u4")
        cuts = np.concatenate(([0], np.cumsum(sizes[part], dtype=np.int64)))[
            np.concatenate(([start], ends[first:last])) - start]
        encoded += [tokens[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        first, start = last, int(ends[last - 1])
    return pa.table({"key": pa.array(block["keys"], pa.int64()), "ids": pa.array(encoded, pa.binary())})


def encode(docs: DataFrame, encoder: Encoder, key: str = "doc_id", text: str = "text",
           block_chars: int = BLOCK_CHARS, then: Callable[[pa.Table], pa.Table] | None = None,
           added: str = "", store: StoredTables | None = None) -> DataFrame:
    """(key, ids): the token ids of every text as little-endian unsigned
    32-bit integers.  Smaller blocks need less memory, but more of the
    frequent words travel again.

    ``then`` changes the finished rows of a block while they are still in its
    task, so that no more than a block is held at once; ``added`` names the
    columns that it appends, as in a schema.  The result reads the table
    ``blocks`` in ``store``; who passes one can drop it once the result is
    stored."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = store or StoredTables(spark, "bpe")
    blocks = store.save(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
                        .mapInArrow(_blocks(shards, block_chars), _BLOCK), "blocks")
    words = blocks.where("shard >= 0").select("block", "shard", "counts", "words").repartition("shard") \
        .sortWithinPartitions("shard").mapInArrow(_encode_words(encoder), "block long, shard int, lengths binary, ids binary")

    def finished(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _assemble(left, right)
        return then(found) if then else found

    joined = blocks.where("shard < 0").groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        finished, ", ".join(filter(None, ["key long, ids binary", added])))
    return joined.withColumnRenamed("key", key)


@lru_cache(maxsize=2)
def _tokens(lines: tuple[bytes, ...]) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(lines).items()}


def _decoded(values: Iterable[bytes | None], ranks: tuple[bytes, ...]) -> list[bytes | None]:
    tokens = _tokens(ranks)
    return [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
            for ids in values]


def decode(encoded: DataFrame, ranks: tuple[bytes, ...], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null stays null.  The
    table of tokens has a fixed size and goes to every task."""
    @F.pandas_udf("binary")
    def joined(column):
        return pd.Series(_decoded(column, ranks), dtype=object)
    return encoded.withColumn(into, joined(ids))


def with_decoded(ranks: tuple[bytes, ...]) -> Callable[[pa.Table], pa.Table]:
    """For ``encode``: decodes the ids of a block again into ``decoded``."""
    def add(found: pa.Table) -> pa.Table:
        return found.append_column("decoded", pa.array(_decoded(found["ids"].to_pylist(), ranks), pa.binary()))
    return add


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = encode(read_table(spark, folder, "documents"), rank_encoder(ranks), then=with_decoded(ranks),
                   added="decoded binary")
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
