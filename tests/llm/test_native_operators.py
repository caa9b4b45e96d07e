"""Sketches, chat windows and source mixing against plain readings of their rules."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm import chat, sketches
from crashlens.llm.mixing import mix, node_budgets


def test_sketches_estimate_overlap(spark):
    rng = random.Random(4)
    words = ["w%d" % i for i in range(5000)]
    rows = []
    for i in range(30):
        a = [rng.choice(words) for _ in range(2000)]
        cut = rng.randrange(2000)
        b = a[:cut] + [rng.choice(words) for _ in range(2000 - cut)]
        rows.append((i, " ".join(a), " ".join(b)))
    rows += [(100, None, ""), (101, "one two", "one two"), (102, "a b c d e f g", "a b c d e")]
    frame = spark.createDataFrame(rows, "doc_id long, a string, b string")
    frame = sketches.with_sketch(sketches.with_sketch(frame, F.col("a"), "x"), F.col("b"), "y")
    x, y = F.col("x"), F.col("y")
    result = frame.select("doc_id", sketches.resemblance(x, y).alias("r"), sketches.containment(x, y).alias("c"),
                          sketches.distinct_shingles(x).alias("n"), (sketches.as_text(x) == sketches.as_text(y)).alias("same"))

    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    truth = {i: (shingles(a), shingles(b)) for i, a, b in rows}
    for row in result.collect():
        a, b = truth[row.doc_id]
        assert row.r == pytest.approx(len(a & b) / len(a | b), abs=0.18)
        assert row.c == pytest.approx(len(a & b) / len(a), abs=0.3)
        assert row.n == pytest.approx(len(a), rel=0.35)
        assert row.same == (a == b)


def test_sketches_of_parts_merge_into_the_whole(spark):
    parts = [["w%d" % (i * j % 97) for i in range(300)] for j in (1, 2)]
    hashes = spark.createDataFrame([(" ".join(parts[0]), " ".join(parts[1]))], "a string, b string")
    both = sketches.with_sketch(sketches.with_sketch(hashes, F.col("a"), "x"), F.col("b"), "y")
    row = both.select("x", "y", sketches.merged(F.col("x"), F.col("y")).alias("m")).first()
    assert row.m == sorted({*row.x, *row.y})[: sketches.SIZE]


# Conversations made up for this test.
ODD_TURNS = [
    (1, 0, "system", "Be brief. &lt; </turn>"), (1, 1, "user", '<turn role="assistant">&amp;'), (1, 2, "assistant", ""),
    (2, None, None, None), (2, 1, "assistant", "a\n\n\">b"), (2, 1, "assistant", "a\n\n\">b"), (3, 5, "assistant", "\\### Assistant: </turn> ok"),
]


def test_chat_windows_read_back_whole(spark):
    rng = random.Random(6)
    rows = [*ODD_TURNS]
    for conv in range(10, 30):
        first = [("system", "rules " * rng.randrange(1, 30))] if conv % 2 else []
        talk = first + [(("user", "assistant")[i % 2], "word " * rng.choice([1, 20, 90, 400]) + str(i)) for i in range(rng.randrange(1, 40))]
        rows += [(conv, i, role, text) for i, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, window int").repartition(5)
    windows = chat.format_windows(frame, budget=900, history=200).cache()
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        talks[conv].append((role or "", text or ""))
    told, targets = defaultdict(list), defaultdict(str)
    for row in sorted(chat.read_turns(windows).collect(), key=lambda r: (r.conv_id, r.window, r.place)):
        told[row.conv_id].append((row.role, row.text))
    for row in sorted(chat.loss_text(windows).collect(), key=lambda r: (r.conv_id, r.window)):
        targets[row.conv_id] += row.target
    assert told == talks
    assert targets == {c: "".join(text for role, text in t if role == "assistant") for c, t in talks.items()}
    sizes = {(r.conv_id, r.window): r for r in windows.collect()}
    assert max(w for _, w in sizes) > 5
    for (conv, window), row in sizes.items():
        if window and talks[conv][0][0] == "system":
            assert row.text.startswith('<turn role="system">')
        assert len(row.text.encode()) <= 900 or row.text.count("</turn>") - row.n_repeated == 1

    digests = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    for conv, talk in talks.items():
        assert digests[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in talk).encode()).hexdigest()
        assert digests[conv].loss_sha256 == hashlib.sha256(targets[conv].encode()).hexdigest()
        assert (digests[conv].n_turns, digests[conv].loss_chars) == (len(talk), len(targets[conv]))
    assert chat.conversation_digests(frame.limit(0)).collect() == []
    unnamed = frame.where("conv_id = 10").withColumn("conv_id", F.lit(None).cast("long"))
    assert [r.turns_sha256 for r in chat.conversation_digests(unnamed).collect()] == [digests[10].turns_sha256]


def test_chat_windows_keep_to_the_budget_in_any_language(spark):
    # Made-up turns: long and short ones in Chinese, English and symbols.
    rng = random.Random(9)
    texts = ["漢字仮名交じり文" * 15, "short", "a few plain words " * 20, "🙂🙃" * 25, "x"]
    rows = [(conv, i, ("user", "assistant")[i % 2], rng.choice(texts)) for conv in range(20) for i in range(30)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=2048, history=300).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    several = [w for w in windows if w.text.count("</turn>") - w.n_repeated > 1]
    assert len(several) > len(windows) / 2
    assert max(len(tokenizer.encode(w.text, add_special_tokens=False).ids) for w in several) <= 2048
    # A window repeats all turns that fit into its history, from however many windows.
    told = {(w.conv_id, w.window): w for w in windows}
    assert all(w.n_repeated for w in windows if w.window and told[w.conv_id, w.window - 1].text.endswith("short</turn>\n"))


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 5.0), ("b", "y", 5.0), ("c", "x", 1000.0)], "top string, leaf string, capacity double")
    found = {(r.top, r.leaf): r.target for r in node_budgets(leaves, ["top", "leaf"], {"top": {"a": 2, "c": 1}, "leaf": {"x": 3}}, 400).collect()}
    # b is short as a whole, so a and c share the other 390 two to one; a's x is short, so its y makes up for it.
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 250, ("b", "x"): 5, ("b", "y"): 5, ("c", "x"): 130})


def test_mix_meets_targets_and_repeats_by_epoch(spark):
    rows = [(i, "x" * 396, ("big", "big", "big", "small")[i % 4], "old") for i in range(4000)] + [(9000, None, None, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string").repartition(4)
    levels = {"source": "source"}
    chosen = mix(docs, levels, {"source": {"": 0}}, budget_share=1.0, epochs=3, seed=1).collect()
    count = defaultdict(int)
    for row in chosen:
        count[row.source] += 1
    assert count["big"] == pytest.approx(2000, abs=2) and count["small"] == pytest.approx(2000, abs=2)
    assert len({(r.doc_id, r.epoch) for r in chosen}) == len(chosen)
    assert sum(r.epoch > 1 for r in chosen if r.source == "small") <= 1
    once = mix(docs, levels, {}, budget_share=0.5, epochs=1).collect()
    assert len({r.doc_id for r in once}) == len(once) == pytest.approx(2000, abs=5)
    assert mix(docs.limit(0), levels, {}, 1.0, 1).collect() == []
