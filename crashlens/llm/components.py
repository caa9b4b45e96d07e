"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored


def _linked_to_lowest(neighbours: DataFrame) -> DataFrame:
    """Each ``(node, other)`` row with the lowest id among the node and its neighbours."""
    lowest = neighbours.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    return neighbours.join(lowest, "node")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` but the lowest of each component.

    ``component`` is the lowest id that links lead to. Each pass first ties a
    node's larger neighbours to its lowest one, then the node itself and its
    smaller neighbours. All links end up as stars around the lowest ids after
    a number of passes that grows with the logarithm of the longest chain.
    No step holds a component in one task: lowest ids are pre-aggregated and
    joined back. Links with a null end and links from a node to itself are
    ignored. An empty table gives an empty table.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct(),
        "links", "snappy",
    )
    digest = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")))
    before = edges.agg(*digest).first()
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _linked_to_lowest(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        small = _linked_to_lowest(large)
        edges = stored(
            small.select("node", F.col("low").alias("other"))
            .unionByName(small.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other")))
            .distinct(),
            "links", "snappy",
        )
        after = edges.agg(*digest).first()
        if after == before:
            return edges.select("node", F.col("other").alias("component"))
        before = after


def with_component(rows: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """``rows`` with ``component_id``: the lowest key that links lead to, the row's own if none."""
    reached = smallest_reachable(links).withColumnRenamed("node", key)
    return rows.join(reached, key, "left").withColumn("component_id", F.coalesce("component", key)).drop("component")
