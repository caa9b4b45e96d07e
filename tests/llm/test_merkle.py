"""Merkle trees against a plain reading of their definition."""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from crashlens.llm.merkle import folded_root, record_digest, with_proofs


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings level by level."""
    nodes, siblings = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, members) in enumerate(run):
                for i in members:
                    siblings[i].append("".join(d for k, (d, _) in enumerate(run) if k != place))
        nodes = [(digest(*[d for d, _ in run]), [i for _, members in run for i in members]) for run in runs]
    return nodes[0][0], siblings


def plain_leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2])])


def compare(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, root int").repartition(5)
    docs = docs.withColumn("leaf", record_digest(F.col("doc_id"), F.col("text"), F.col("lang")))
    found = with_proofs(docs).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    key = lambda row: (row[2] is not None, (row[2] or "").encode())
    trees = []
    for _, members in groupby(sorted(rows, key=key), key):
        ordered = sorted(members, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row)))
        leaves = [plain_leaf(row) for row in ordered]
        trees.append((leaves, *plain_tree(leaves)))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    want = sorted((leaf, subroot, root, "|".join([*own, *upper]))
                  for (leaves, subroot, siblings), upper in zip(trees, above, strict=True)
                  for leaf, own in zip(leaves, siblings, strict=True))
    assert sorted((r.leaf, r.subroot, r.root, "|".join(step.siblings for step in r.proof)) for r in found) == want
    assert {r.folded for r in found} == {root}


def test_trees_of_many_sizes(spark):
    sizes = {None: 1, "": 2, "a": 8, "b": 9, "c": 65, "é": 4097, "z": 600}
    compare(spark, [(i * 7 % 5000, f"text {i}", lang, 1) for lang, n in sizes.items() for i in range(n)])


def test_odd_rows(spark):
    compare(spark, [(None, None, "a", 1), (None, "x", "a", 1), (3, "", "a", 1), (3, "", "a", 1), (-1, "y" * 100_000, "a", None)])
    compare(spark, [(5, "alone", "a", 1)])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, leaf string, lang string")
    assert with_proofs(empty).collect() == []


def test_changed_rows_do_not_verify(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang"), F.concat(F.lit("Text "), "id").alias("text"))
    docs = docs.withColumn("leaf", record_digest(F.col("text"))).withColumn("changed", record_digest(F.lower("text")))
    proved = with_proofs(docs)
    assert proved.where(folded_root(F.col("changed"), F.col("proof")) == F.col("root")).isEmpty()
    assert proved.where(folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 100
