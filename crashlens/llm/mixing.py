"""Choosing documents so that sources meet target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

BUCKET_BITS = 10


def _weight(level: str, weights: dict[str, float]) -> Column:
    """The weight a level's label has among its siblings, 1 unless stated."""
    stated = [F.when(F.col(level) == label, F.lit(float(weight))) for label, weight in weights.items()]
    return F.coalesce(*stated, F.lit(1.0))


def node_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """``leaves`` (levels, ``capacity``) with ``target``, the tokens each one is to give.

    The budget runs down the tree. At each node siblings share it by weight;
    one that holds less than its share gives all it has, and its siblings make
    up for it. Only what a whole branch lacks goes to the branches beside it.
    """
    above = None
    for depth, level in enumerate(levels):
        path, parent = list(levels[: depth + 1]), list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.join(above, parent) if parent else nodes.withColumn("given", F.lit(float(budget)))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        fullest_last = siblings.orderBy((F.col("capacity") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), level)
        spent = F.coalesce(F.sum("capacity").over(fullest_last.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(fullest_last.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("per_weight", (F.col("given") - spent) / F.nullif(sharing, F.lit(0.0)))
        level_share = F.coalesce(F.max("per_weight").over(siblings), F.lit(0.0)) * F.col("weight")
        above = nodes.select(*path, F.least("capacity", level_share).alias("given"))
    return leaves.join(above.withColumnRenamed("given", "target"), list(levels))


def mix(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[str, dict[str, float]],
    budget_share: float,
    epochs: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents chosen to give each source its part of a token budget.

    ``levels`` names the tree from the top, such as domain, language, source,
    with the SQL expression that reads each level from a row; ``weights`` weighs labels among
    their siblings. The budget is ``budget_share`` of all tokens, counted as
    one for four bytes of text. A leaf repeats its documents up to ``epochs``
    times, each time in a new order drawn from ``seed``, and stops at the
    document that reaches its target.

    Returns the chosen rows with all their columns and ``epoch``. Null labels
    count as empty ones, a null or empty text as one token, and repeated rows
    as rows of their own. An empty table gives no rows.
    """
    names = [f"_{name}" for name in levels]
    rows = docs.select("*", *[F.coalesce(F.expr(label).cast("string"), F.lit("")).alias(f"_{name}") for name, label in levels.items()],
                       (1 + F.floor(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4)).cast("double").alias("_tokens"))
    leaves = stored(rows.groupBy(*names).agg(F.sum("_tokens").alias("available")), "leaves")
    total = leaves.agg(F.sum("available")).first()[0] or 0.0
    plan = node_budgets(leaves.withColumn("capacity", F.col("available") * epochs), names,
                        {f"_{name}": known for name, known in weights.items()}, budget_share * total)
    whole = F.floor(F.col("target") / F.col("available") + 1e-9)
    plan = stored(plan.select(*names, whole.alias("_whole"), F.greatest(F.col("target") - whole * F.col("available"), F.lit(0.0)).alias("_rest")), "plan")

    ordered = rows.join(plan, names).withColumn("_draw", F.xxhash64(F.lit(seed), "_whole", id_col))
    ordered = ordered.withColumn("_bucket", F.shiftrightunsigned("_draw", 64 - BUCKET_BITS))
    cells = ordered.groupBy(*names, "_bucket", "_rest").agg(F.sum("_tokens").alias("held"))
    upto = F.sum("held").over(Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    cells = cells.withColumn("before", upto - F.col("held")).where("before < _rest and _rest <= before + held")
    cuts = stored(cells.select(*names, F.col("_bucket").alias("_cut"), (F.col("_rest") - F.col("before")).alias("_short")), "cuts")

    ordered = ordered.join(cuts, names, "left").withColumn("_cut", F.coalesce("_cut", F.lit(-1)))
    inside = ordered.where("_bucket <> _cut").withColumn("_copies", F.col("_whole") + F.when(F.col("_bucket") < F.col("_cut"), 1).otherwise(0))
    earlier = Window.partitionBy(*names).orderBy("_draw", id_col).rowsBetween(Window.unboundedPreceding, -1)
    edge = ordered.where("_bucket = _cut").withColumn("_before", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0.0)))
    edge = edge.withColumn("_copies", F.col("_whole") + F.when(F.col("_before") < F.col("_short"), 1).otherwise(0)).drop("_before")
    chosen = inside.unionByName(edge).where("_copies > 0")
    kept = [c for c in docs.columns if c != "epoch"]
    return chosen.select(*kept, F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1)).alias("epoch"))
