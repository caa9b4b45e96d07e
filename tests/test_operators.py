"""Generic operators and column functions on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F
from crashlens.operators import (
    attach_totals,
    count_by,
    drop_missing,
    keep_keys,
    pivot_levels,
    share_within,
    stack_offsets,
    top_k_counts,
    top_k_per_group,
)


def test_pivot_levels_fills_and_drops(spark):
    df = spark.createDataFrame(
        [("a", 1, 2.0), ("a", 2, 3.0), ("b", 2, 5.0), ("b", 9, 1.0), (None, 1, 7.0)], "k string, lv int, v double"
    )
    got = {r.k: (r.lv_1, r.lv_2, r.lv_3) for r in pivot_levels(df, "k", "lv", "v", [1, 2, 3], "lv_").collect()}
    assert got == {"a": (2.0, 3.0, 0.0), "b": (0.0, 5.0, 0.0)}


def test_join_and_semi_join(spark):
    counts = spark.createDataFrame([("a", 1, 2), ("b", 1, 3), (None, 1, 4)], "k string, s int, n long")
    totals = spark.createDataFrame([("a", 10), ("b", 20), (None, 30)], "k string, total long")
    joined = {r.k: r.total for r in attach_totals(counts, totals, "k").collect()}
    assert joined == {"a": 10, "b": 20}
    kept = [r.k for r in keep_keys(counts, spark.createDataFrame([("b",)], "k string"), "k").collect()]
    assert kept == ["b"]


def test_stack_offsets_order_nulls_last(spark):
    df = spark.createDataFrame([("a", 3, 5), ("a", None, 1), ("a", 1, 2), ("b", 2, 4)], "c string, s int, n long")
    got = {(r.c, r.s): r.stack_offset for r in stack_offsets(df, "c", [F.asc_nulls_last("s")], "n").collect()}
    assert got == {("a", 1): 0, ("a", 3): 2, ("a", None): 7, ("b", 2): 0}


def test_counts_rank_and_shares(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,), (None,)], "k string")
    assert [tuple(r) for r in top_k_counts(df, "k", 2).collect()] == [("y", 2), (None, 2)]
    assert sorted(tuple(r) for r in count_by(df, "k").collect() if r.k) == [("x", 1), ("y", 2)]
    pairs = spark.createDataFrame([("g", "a"), ("g", "a"), ("g", "b"), ("h", "a")], "g string, c string")
    shares = {(r.g, r.c): r.percentage for r in share_within(pairs, "g", "c").collect()}
    assert shares[("g", "a")] == 2 / 3 * 100 and shares[("h", "a")] == 100.0
    ranked = top_k_per_group(count_by(pairs, ["g", "c"]), "g", [F.desc("count"), F.asc("c")], 1)
    assert sorted((r.g, r.c, r.rank) for r in ranked.collect()) == [("g", "a", 1), ("h", "a", 1)]


def test_drop_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, y string")
    assert drop_missing(df).count() == 1
    assert drop_missing(df, ["y"]).count() == 3
