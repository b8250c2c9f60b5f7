"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``.  Rows with equal ids are judged by
their texts, and stay or go together if the texts do.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm import bpe, lines, mixing, near_copies, quality
from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table


def _chosen(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is marked as kept."""
    ids = kept.where("kept").select(kept["doc_id"].alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _chosen(docs, quality.judge(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that stand earlier, and documents that have no words after it."""
    found = lines.without_repeated_lines(docs)
    return found.where(r"size(dropped_lines) = 0 or text rlike '[^ \\t-\\r]'").drop("dropped_lines")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _chosen(docs, near_copies.near_copies(docs)).dropDuplicates()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that mixes their sources."""
    return mixing.in_mixed_order(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, place): token ids (little-endian unsigned 32-bit integers),
    and the place of each document in the mixture, to be read in ascending order.

    ``docs`` are the files of the stage before.  Their order is that of the
    mixture, but Spark doesn't keep it when it reads several files, so the
    place is taken from the number of the file and of the row in it."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    place = F.shiftleft(part, 40).bitwiseOR(F.col("_metadata.row_index"))
    places = docs.select(F.col("doc_id").alias("id"), place.alias("place"))
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(docs, bpe.rank_encoder(ranks))
    # Rows with equal ids have equal texts by now, or stand side by side.
    places = places.groupBy("id").agg(F.min("place").alias("place"))
    return encoded.join(places, encoded["doc_id"].eqNullSafe(places["id"])).drop("id")


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each stored before the next one reads it."""
    store = StoredTables(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            store.drop(f"stage-{number - 1}")
    return docs
