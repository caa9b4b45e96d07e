"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each value of the tree column has a tree of its own, whose leaves are its rows
in order. Every eight consecutive nodes become one; the trees' roots are joined
in the same way into the dataset's root. A row and its proof are enough to
recompute that root, so anyone can check a single row against it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

FANOUT = 8
DIGITS = 4
BLOCK = FANOUT**DIGITS
HEX = 64
STEPS = "array<struct<position int, siblings string>>"


def record_digest(*values: Column) -> Column:
    """The leaf of a row: a SHA-256 of its values, each with its length, so that none runs into the next."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def up(node: Column, step: Column) -> Column:
        siblings, left = step["siblings"], step["position"] * HEX
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), left), node, F.substring(siblings, left + 1, F.length(siblings))), 256)

    return F.aggregate(proof, leaf, up)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with each one's ``rank`` in its ``tree`` by ``order``, from 0, and the tree's size ``total``.

    Rows are sorted across tasks; only each task's row counts are added up.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("place", 33)
    sizes = placed.groupBy(task.alias("task"), F.col("tree").alias("of")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("task", "of", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("total"))
    found = placed.join(sizes, (task == F.col("task")) & F.col("tree").eqNullSafe(F.col("of")))
    return found.withColumn("rank", F.col("place") - F.col("shift")).drop("place", "task", "of", "shift")


def _blocks(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """One row per 4096 neighbouring ``nodes (tree, rank, total, digest, row)``, the nodes nested in it.

    The digits of the rank are grouped away one after the other, the last
    first, which nests runs of at most eight nodes. All groupings share one
    shuffle by block. ``above (tree, rank, path)`` brings what lies above each
    block into the last grouping, so no join is needed.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    digit = [F.pmod(F.shiftright("rank", 3 * i), F.lit(FANOUT)).cast("int").alias(name) for i, name in enumerate(digits)]
    frame = nodes.select("tree", F.shiftright("rank", 3 * DIGITS).alias("block"), "total", *digit, F.struct("digest", "row").alias("node"))
    if above is not None:
        frame = frame.unionByName(above.select("tree", F.col("rank").alias("block"), "path"), allowMissingColumns=True)
    frame = frame.repartition("tree", "block")
    keys = ["tree", "block", *digits[::-1]]
    for level in range(DIGITS):
        # A row from above has no node and adds nothing to the run.
        child = F.when(F.col("node").isNotNull(), F.struct(F.col(digits[level]).alias("digit"), "node"))
        carried = [F.max(name).alias(name) for name in ("total", "path") if name in frame.columns]
        frame = frame.groupBy(*keys[: -level - 1]).agg(F.array_sort(F.collect_list(child)).alias("run"), *carried)
        run = F.array_join("run.node.digest", "")
        digest = F.when(F.col("total") > FANOUT**level, F.sha2(run, 256)).otherwise(run)
        node = F.struct(digest.alias("digest"), F.col("run.node").alias("children"))
        frame = frame.withColumn("node", F.when(F.size("run") > 0, node)).drop("run")
    return frame


def _unfolded(blocks: DataFrame) -> DataFrame:
    """``(tree, node, path)`` for every node nested in ``blocks``, its siblings on the way up added to the path."""
    frame = blocks
    for level in reversed(range(DIGITS)):
        frame = frame.select("tree", "total", "path", F.array_join("node.children.digest", "").alias("run"),
                             F.posexplode("node.children").alias("position", "node"))
        left = F.col("position") * HEX
        siblings = F.concat(F.substring("run", F.lit(1), left), F.substring("run", left + HEX + 1, F.length("run")))
        longer = F.concat(F.array(F.struct("position", siblings.alias("siblings"))), "path.steps")
        steps = F.when(F.col("total") > FANOUT**level, longer).otherwise(F.col("path.steps"))
        frame = frame.withColumn("path", F.col("path").withField("steps", steps))
    return frame.select("tree", "node", "path")


def _proved(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(tree, node, path)`` for every one of ``nodes``.

    Only the digests of the blocks go on to the next level. ``finish`` gives
    the paths of the trees' roots.
    """
    blocks = _blocks(nodes.withColumn("row", F.lit(0)))
    size = F.shiftright(F.col("total") + (BLOCK - 1), 3 * DIGITS)
    upper = stored(blocks.select("tree", F.col("block").alias("rank"), size.alias("total"), "node.digest", F.struct(F.col("block").alias("rank")).alias("row")), "blocks")
    above = finish(upper) if upper.where("total > 1").isEmpty() else _proved(upper, finish)
    return _unfolded(_blocks(nodes, above.select("tree", "node.row.rank", "path")))


def _joined(roots: DataFrame) -> DataFrame:
    """``(tree, node, path)`` for the roots of all trees, which are the leaves of one last tree."""
    def finish(last: DataFrame) -> DataFrame:
        path = F.struct(F.array().cast(STEPS).alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
        return last.select("tree", F.struct("digest", "row").alias("node"), path.alias("path"))

    nodes = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest", F.struct(F.col("tree"), "rank").alias("row"))
    proved = _proved(_ranked(nodes, ["order"]), finish)
    return proved.select("node.row.tree", "node", F.col("path").withField("subroot", F.col("node.digest")).alias("path"))


def with_proofs(rows: DataFrame, leaf: str = "leaf", tree: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``proof`` lists, from the leaf to the root, the row's position in each run
    of up to eight nodes and the digests of the others, joined. Trees are
    ordered by their value, null first. Within a tree, null orders come first
    and equal ones are ordered by leaf, so repeated rows are leaves of their
    own. An empty table has no root and gives no rows. Columns already named
    like the new ones are replaced.

    Nodes are nested in blocks of 4096, so no task ever holds a whole tree.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    leaves = rows.select(F.col(tree).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    proved = _proved(_ranked(stored(leaves, "leaves"), ["order", "digest"]).drop("order"), _joined)
    return proved.select("node.row.*", "path.subroot", "path.root", F.col("path.steps").alias("proof"))
