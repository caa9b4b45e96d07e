"""Byte-level BPE against the library that the rank files are made for."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest
import tiktoken

from crashlens.llm import bpe
from crashlens.llm.tokens import WORD_PATTERN


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_file):
    with open(ranks_file, "rb") as file:
        return bpe.read_ranks(file.read())


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("expected", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_and_round_trip(spark, ranks_file, expected):
    draw = random.Random(3)
    pieces = ["a", "the", " ", "  ", "\n", "é", "1", "'s", "'", "!", "漢", "\t", "ing", "\r\n", " ", "\x00", "🙂", "<|endoftext|>"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(3000)]
    texts += ["", None, " ", "x" * 5000, "".join(draw.choices("abcdefgh", k=20_000)), "same", "same"]
    rows = spark.createDataFrame([(text, i, "old") for i, text in enumerate(texts)], "text string, n int, ids string")
    coded = bpe.encode(rows, ranks_file)
    assert coded.columns == ["n", "ids"]
    assert [row.ids for row in coded.orderBy("n").collect()] == [expected(text or "") for text in texts]
    decoded = bpe.decode(coded, ranks_file).orderBy("n").collect()
    assert [bytes(row.bytes).decode() for row in decoded] == [text or "" for text in texts]
    assert bpe.encode(rows.limit(0), ranks_file).collect() == []


def test_both_ways_of_merging_agree(ranks):
    draw = random.Random(4)
    pairs = bpe.PairRanks(ranks)
    encoder = bpe.Encoder(ranks)
    words = [bytes(draw.choices(b"abcdeingthr \xc3\xa9\xff", k=draw.randint(2, 64))) for _ in range(2000)]
    for word, ids in zip(words, bpe.merge_words(words, encoder.single, pairs), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in bpe.merge_word(word, ranks))


def test_frequent_words_cost_less_than_merging_them_again(ranks, expected):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["the", "and", "of", "house", "street", "river"], k=400)) for _ in range(3000)]
    column, encoder = pa.array(texts), bpe.Encoder(ranks)

    def seconds(work):
        taken = []
        for _ in range(3):
            began = time.process_time()
            work()
            taken.append(time.process_time() - began)
        return min(taken)

    assert seconds(lambda: bpe._ids_of(column, encoder, None)) < seconds(lambda: [*map(expected, texts)])


def test_only_short_chunks_are_remembered(ranks, expected):
    encoder = bpe.Encoder(ranks)
    texts = ["漢字" * 2000 + " short", "x" * 900, "a\n b  c\t " * 50]
    assert encoder.encode_all(pa.array(texts)).to_pylist() == [*map(expected, texts)]
    assert max(map(len, encoder.known)) <= bpe.SHORT_WORD
