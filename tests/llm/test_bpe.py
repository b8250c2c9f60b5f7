"""Encoding against the tiktoken library, and the way back."""

import os

import numpy as np
import tiktoken

from linkaudit.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the test: odd spacing, contractions, rare scripts, control strings.
TEXTS = [None, "", " ", "  \n\n  a", "it's 'tis we'll they'VE 'l x''s '", "a 　b\x1cc\x85d", "1२३ ½x²",
         "<|endoftext|> 😀👍🏽 é", "same words same words", "same words same words", "word " * 30_000, "\t\r\n",
         "x" * 5000, "\x00 end\n"]


def test_ids_equal_tiktoken_and_decode(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=bpe._ranks(ranks), special_tokens={})
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs.repartition(3), bpe.rank_encoder(ranks)), ranks).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == plain.encode_ordinary(text or ""), repr(text)[:60]
        assert bytes(rows[i]["decoded"]) == (text or "").encode()


def test_decoding_beside_encoding(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = bpe.encode(docs, bpe.rank_encoder(ranks), block_chars=1000, then=bpe.with_decoded(ranks), added="decoded binary")
    assert {r["doc_id"]: bytes(r["decoded"]) for r in found.collect()} == {
        i: (text or "").encode() for i, text in enumerate(TEXTS)}


def test_empty_table(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, bpe.rank_encoder(ranks)), ranks).collect() == []
