"""Token files read back against the tokenizer run on whole texts."""

import glob
import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkaudit.llm import rans, token_files
from tests.llm.test_bpe import TEXTS


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_files_hold_the_ids_of_whole_texts(spark, scratch, definition, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 20_000)
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    docs = spark.createDataFrame([(i * 7 % 16, t, "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, start string")
    token_files.write_token_files(docs.repartition(3), f"{scratch}/set", definition, 2)
    rows = token_files.read_token_files(spark, f"{scratch}/set").orderBy("doc_id").collect()
    want = {i * 7 % 16: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(TEXTS)}
    start = 0
    assert [r["doc_id"] for r in rows] == sorted(want)
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == want[row["doc_id"]]
        assert row["start"] == start
        start += len(want[row["doc_id"]])


# Made up for the test: blanks before letters, digits, marks, other white space and nothing.
WORDS = [" the", " ", " the", "the", " 12", " ½x", "'s", " '", "  ", " \u3000", "\n", " <|endoftext|>", " é", " e\u0301", " 👍🏽", " Ünïcode", "\x1c", " \x1c"]


@pytest.mark.parametrize("normalizer", [None, {"type": "NFC"}])
def test_ids_of_words_in_a_row_are_cut_where_words_end(definition, normalizer):
    changed = json.dumps(json.loads(definition) | {"normalizer": normalizer})
    plain = token_files._tokenizer(changed)
    found = token_files.tokenizer_encoder(changed)(WORDS)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        plain.encode(word, add_special_tokens=False).ids for word in WORDS]
    assert token_files.tokenizer_encoder(changed)([]) == []


def test_words_after_a_blank_go_to_the_library_as_one_text(definition, monkeypatch):
    given, real = [], token_files._tokenizer(definition)

    class Counted:
        get_vocab = real.get_vocab

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files, "_tokenizer", lambda _: Counted())
    assert len(token_files.tokenizer_encoder(definition)([" one", "\n", " two", " three"])) == 4
    assert given == [" one two three", "\n"]


def test_word_numbers_are_gone_before_the_ids_are_sorted(spark, scratch, definition, monkeypatch):
    stored = lambda: {*glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/linkaudit/*/*/blocks")}
    before, during, encode = stored(), [], token_files._encode_blocks
    monkeypatch.setattr(token_files, "_encode_blocks", lambda *args: during.append(stored()) or encode(*args))
    token_files.write_token_files(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), f"{scratch}/set", definition, 2)
    assert during == [before]


def test_empty_table(spark, scratch, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/set", definition, 2)
    assert token_files.read_token_files(spark, f"{scratch}/set").collect() == []


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 200_000, 400_001])
def test_stream_round_trip_from_any_place(n):
    numbers = np.random.default_rng(n)
    symbols = np.minimum(numbers.zipf(1.3, n), 4999).astype(np.uint32)
    table = rans.scaled(np.bincount(symbols, minlength=5000))
    stream, checkpoints = rans.encode(symbols, table)
    assert (rans.decode(stream, checkpoints, n, table) == symbols).all()
    for first, last in ((n // 3, n // 2), (n - 5, n), (0, 3), (n, n + 9)):
        first = max(first, 0)
        assert (rans.decode(stream, checkpoints, n, table, first, last) == symbols[first:last]).all()
