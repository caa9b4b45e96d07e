"""Packing, line removal and SimHash against plain readings of their rules."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each_group
from crashlens.llm.components import smallest_reachable
from crashlens.llm.line_dedup import drop_repeated_lines
from crashlens.llm.packing import pack
from crashlens.llm.simhash import close_pairs, near_duplicates
from crashlens.llm.tokens import TokenIds

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts made up for these tests.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "Ünïcode  two\tblanks \n here ", "a " * 3000 + "end", "word" * 2000, "<|endoftext|> x", "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else f"s{i % 2}", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [(100 + i, "some words of text number %d to pack " % i * (i % 40), f"s{i % 5}", i) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, queue int").repartition(3)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def token_ids():
    with open(TOKENIZER, encoding="utf-8") as file:
        return TokenIds(file.read())


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab Z\n\t,.'s1é中 \x1f\x85"), max_size=40) | st.text(max_size=30))
def test_token_ids_equal_the_tokenizers_library(encode, token_ids, text):
    assert np.frombuffer(token_ids.encode(text), "<u4").tolist() == encode(text)


def test_rare_words_take_no_longer_than_encoding_whole_texts(token_ids):
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("aeiounrstlhd", k=8)) for _ in range(400)) for _ in range(300)]

    def seconds(encode):
        began = time.process_time()
        for text in texts:
            encode(text)
        return time.process_time() - began

    # The first run also meets each word for the first time.
    assert seconds(token_ids.encode) < 2 * max(seconds(token_ids.bpe.encode_ordinary) for _ in range(3))


def test_packing_places_every_token_once(odd_docs, encode):
    pieces = pack(odd_docs, TOKENIZER, held_tokens=5000).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        docs[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
        assert len(piece.ids) == 4 * piece.length > 0
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        parts = sorted(docs.pop(doc_id), key=lambda p: p.start)
        ids = b"".join(p.ids for p in parts)
        assert np.frombuffer(ids, "<u4").tolist() == [*encode(text or ""), 0]
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts[:-1]]).tolist()
        assert {p.doc_tokens for p in parts} == {len(ids) // 4}
    assert not docs
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts[:-1]]).tolist()
        total = sum(p.length for p in parts)
        assert total <= 1024 and total & (total - 1) == 0


def test_windows_follow_the_target_mix(spark):
    rows = [(i, "some words to pack " * 30, "ab"[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    pieces = pack(docs, TOKENIZER, {"a": 3, "b": 1}).where("sequence_id between 0 and 99").collect()
    tokens = Counter()
    for piece in pieces:
        tokens[piece.doc_id % 2] += piece.length
    assert tokens[0] / sum(tokens.values()) == pytest.approx(0.75, abs=0.01)


def test_windows_mix_sources_that_are_stored_one_after_the_other(spark):
    rows = [(i, "some words to pack " * 30, "abcd"[i // 1000]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    sequences = defaultdict(Counter)
    for piece in pack(docs, TOKENIZER, held_tokens=100_000).collect():
        sequences[piece.sequence_id][piece.doc_id // 1000] += piece.length
    full = [tokens for tokens in sequences.values() if sum(tokens.values()) == 1024]
    assert len(full) > 400
    assert sum(len(tokens) == 4 and max(tokens.values()) <= 512 for tokens in full) > 0.9 * len(full)


def test_packing_an_empty_table(odd_docs):
    assert pack(odd_docs.limit(0), TOKENIZER).collect() == []


def test_repeated_lines_stay_in_the_last_document(spark):
    rng = random.Random(5)
    shared = ["A line that documents share %s" % c for c in "abcdéf"] + ["short", "", "  spaced LINE that documents share "]
    rows = [(i, None if i == 7 else "\n".join(rng.choice(shared).upper() if rng.random() < 0.3 else rng.choice(shared) + " " * rng.randrange(2)
                                              for _ in range(rng.randrange(9)))) for i in range(40)]
    rows += [(50, "only in this document, many times\n" * 5), (51, "found in two documents only"), (52, "found in two documents only")]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n_lines int, key int").repartition(4)

    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        expected[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))

    for bits in (1 << 10, 1 << 20):
        result = drop_repeated_lines(frame, filter_bits=bits)
        assert result.columns.count("key") == 1
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in result.collect()} == expected
    assert drop_repeated_lines(frame.limit(0)).collect() == []


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    texts = [*ODD_TEXTS]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(150)]
        texts += [" ".join(base[: 150 - rng.randrange(3)]) + rng.choice(["", " X", " y z"]) for _ in range(6)]
    docs = spark.createDataFrame([(i + 1, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {i + 1: plain_simhash(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = components(prints, links)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}
    assert len(set(roots.values())) < len(texts) - 30
    assert near_duplicates(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abcd")
    rows = [(3, a), (1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_one_of_each_group(spark, docs.repartition(3), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (None, b), (2, c), (2, d)])
    assert kept.columns == docs.columns


def test_close_pairs_find_every_pair_within_three_bits(spark):
    rng = random.Random(1)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(5):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    prints = dict(enumerate(prints))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    found = {tuple(sorted(r)) for r in close_pairs(spark.createDataFrame(rows, "id long, fingerprint long")).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(9, 8), (8, 7), (7, 9), (7, 7)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    nodes = {n for link in links for n in link}
    roots = components(nodes, links)
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    assert dict(map(tuple, smallest_reachable(frame).collect())) == {n: r for n, r in roots.items() if n != r}


def test_checksum_reads_little_endian_ids(spark, odd_docs):
    from pyspark.sql import functions as F

    row = pack(odd_docs, TOKENIZER).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(row.ids)
