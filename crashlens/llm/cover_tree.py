"""Exact near-duplicates of embeddings, found by traversing cover trees in pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import with_component
from crashlens.llm.storage import stored

RADII = (1.0, 0.5, 0.25)
LEVELS = len(RADII)
LINKS = "id long, links long, root long"
TREES = "part int, ball int, near array<boolean>, ids binary, copies binary, points binary, holders binary"
STRIP = 1024

# A task gets its pairs of parts in one batch of about this size, or a single pair if that is larger.
TASK_BYTES = 64 << 20


def unit(vectors: Iterable) -> np.ndarray:
    """Vectors in double precision, scaled to length 1."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a.astype(np.float32) @ b.astype(np.float32).T)))


def grow(points: np.ndarray) -> np.ndarray:
    """The centre that holds each point at each level of a cover tree, as positions.

    Levels are nested and their radii halve: a level keeps the centres above
    it and adds points farther than its radius from all of them. A point
    belongs to its nearest finest centre, each centre to its nearest one above.
    """
    apart = _distances(points, points)
    centres: list[int] = []
    levels = []
    for radius in RADII:
        covered = (apart[centres] <= radius).any(axis=0) if centres else np.zeros(len(points), bool)
        for point in np.flatnonzero(~covered):
            if not covered[point]:
                centres.append(point)
                covered |= apart[point] <= radius
        levels.append(np.array(centres))
    holders = np.empty((len(points), LEVELS), np.int32)
    below = np.arange(len(points))
    for level in reversed(range(LEVELS)):
        nearest = levels[level][apart[np.unique(below)][:, levels[level]].argmin(axis=1)]
        below = nearest[np.searchsorted(np.unique(below), below)]
        holders[:, level] = below
    return holders


class Tree:
    """The points of one part with their centres; covering radii are those really needed."""

    def __init__(self, points: np.ndarray, holders: np.ndarray):
        self.points, self.holders = points, holders
        self.levels = []
        for level in range(LEVELS):
            nodes, inside = np.unique(holders[:, level], return_inverse=True)
            reach = np.zeros(len(nodes))
            np.maximum.at(reach, inside, np.linalg.norm(points - points[holders[:, level]], axis=1))
            self.levels.append((nodes, inside, reach))


def close_points(a: Tree, b: Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of points with at least this cosine, in blocks.

    Both trees are walked down together. A pair of nodes whose centres lie
    farther apart than the threshold and both covering radii holds no close
    pair. A level with almost as many nodes as points is passed over.
    """
    limit = np.sqrt(2 - 2 * cosine) + 1e-3
    open_pairs, above = None, None
    for level in range(LEVELS):
        (nodes_a, inside_a, reach_a), (nodes_b, inside_b, reach_b) = a.levels[level], b.levels[level]
        if 4 * len(nodes_a) * len(nodes_b) > len(a.points) * len(b.points):
            continue
        near = _distances(a.points[nodes_a], b.points[nodes_b]) <= limit + reach_a[:, None] + reach_b
        if open_pairs is not None:
            near &= open_pairs[above[0][nodes_a]][:, above[1][nodes_b]]
        open_pairs, above = near, (inside_a, inside_b)
    if open_pairs is None:
        open_pairs, above = np.ones((1, 1), bool), (np.zeros(len(a.points), int), np.zeros(len(b.points), int))
    order = np.argsort(above[0], kind="stable")
    for at in range(0, len(order), STRIP):
        rows = order[at : at + STRIP]
        columns = np.flatnonzero(open_pairs[np.unique(above[0][rows])].any(axis=0)[above[1]])
        rough = a.points[rows].astype(np.float32) @ b.points[columns].astype(np.float32).T
        left, right = np.nonzero(rough >= cosine - 1e-5)
        left, right = rows[left], columns[right]
        exact = np.einsum("ij,ij->i", a.points[left], b.points[right]) >= cosine
        yield left[exact], right[exact]


def _tied(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the pairs given, at most one per id."""
    ids, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    return ids, ids[root]


def _parts(classes: DataFrame, part_rows: int, most_balls: int, sample_rows: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Classes with their ball and part, each ball's first part, and how far balls lie apart."""
    spark, count = classes.sparkSession, classes.count()
    wanted = min(most_balls, -(-count // part_rows))
    share = min(1.0, sample_rows / max(1, count))
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).orderBy("id").limit(2 * sample_rows)
    sample = unit([row[0] for row in sample.select("vector").collect()] or [[1.0]])
    pivots, nearest = [0], _distances(sample, sample[:1])[:, 0]
    while len(pivots) < min(wanted, len(sample)):
        pivots.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[pivots[-1:]])[:, 0])
    pivots = spark.sparkContext.broadcast(sample[pivots])

    @F.pandas_udf("ball int, reach double")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"ball": [], "reach": []})
        apart = _distances(unit(vectors), pivots.value)
        return pd.DataFrame({"ball": apart.argmin(axis=1), "reach": apart.min(axis=1)})

    rows = classes.withColumn("at", placed("vector")).select("id", "vector", "copies", "at.*")
    balls = rows.groupBy("ball").agg(F.count(F.lit(1)).alias("n"), F.max("reach").alias("reach")).toPandas().set_index("ball")
    balls = balls.reindex(range(len(pivots.value)), fill_value=0)
    slices = -(-balls["n"].to_numpy(int) // part_rows)
    first = np.concatenate([[0], np.cumsum(slices)])
    near = _distances(pivots.value, pivots.value) - balls["reach"].to_numpy()[:, None] - balls["reach"].to_numpy()
    sizes, starts = F.array(*map(F.lit, slices.tolist())), F.array(*map(F.lit, first[:-1].tolist()))
    part = starts[F.col("ball")] + F.pmod(F.xxhash64("id"), sizes[F.col("ball")])
    return rows.select("id", "vector", "copies", "ball", part.cast("int").alias("part")), first, near


def _meetings(trees: DataFrame, total: int, together: int) -> DataFrame:
    """Every two parts that may link, and each part with itself, in one row.

    Tasks read the parts where they lie, ``together`` of them a side. So each
    part is written once, however many others it meets.
    """
    dealt = trees.repartitionById(-(-total // together), F.floor(F.col("part") / together).cast("int"))
    others = dealt.select([F.col(name).alias(f"other_{name}") for name in dealt.columns])
    return dealt.hint("shuffle_replicate_nl").join(others, F.expr("part <= other_part AND near[other_ball]"))


def _links(classes: DataFrame, length: int, cosine: float, part_rows: int, most_balls: int, sample_rows: int) -> DataFrame:
    """``(id, links, root)``: how many vectors each class links with, and rows that tie linked classes together."""
    parts, first, apart = _parts(classes.where(F.size("vector") == length), part_rows, most_balls, sample_rows)
    near = apart <= float(np.sqrt(2 - 2 * cosine)) + 1e-3

    def planted(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        points, ball = unit(part["vector"]), part["ball"].iloc[0]
        packed = [column.tobytes() for column in (part["id"].to_numpy(), part["copies"].to_numpy(), points, grow(points))]
        return pd.DataFrame([(part["part"].iloc[0], ball, near[ball].tolist(), *packed)])

    def side(pair: dict, prefix: str) -> tuple[np.ndarray, np.ndarray, Tree]:
        ids, copies = (np.frombuffer(pair[prefix + name], np.int64) for name in ("ids", "copies"))
        points, holders = np.frombuffer(pair[prefix + "points"]), np.frombuffer(pair[prefix + "holders"], np.int32)
        return ids, copies, Tree(points.reshape(len(ids), length), holders.reshape(len(ids), LEVELS))

    def linked(pair: dict) -> pd.DataFrame:
        alone = pair["part"] == pair["other_part"]
        ids, copies, trees = zip(*[side(pair, prefix) for prefix in ([""] if alone else ["", "other_"])], strict=True)
        links = [np.zeros(len(i), np.int64) for i in ids]
        found = [pd.DataFrame({"id": [], "links": [], "root": []})]
        for left, right in close_points(trees[0], trees[-1], cosine):
            if alone:
                left, right = left[left != right], right[left != right]
            else:
                np.add.at(links[1], right, copies[0][left])
            np.add.at(links[0], left, copies[-1][right])
            nodes, roots = _tied(ids[0][left], ids[-1][right])
            found.append(pd.DataFrame({"id": nodes, "links": 0, "root": roots}))
        found += [pd.DataFrame({"id": i[n > 0], "links": n[n > 0]}) for i, n in zip(ids, links, strict=True)]
        return pd.concat(found).astype({"id": "int64", "links": "int64", "root": "Int64"})

    def met(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            yield from map(linked, table.to_dict("records"))

    trees = stored(parts.groupBy("part").applyInPandas(planted, TREES), "trees")
    together = max(1, isqrt(TASK_BYTES // (2 * part_rows * (8 * length + 28))))
    return stored(_meetings(trees, int(first[-1]), together).mapInPandas(met, LINKS), "links")


def near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    part_rows: int = 4096,
    most_balls: int = 256,
    sample_rows: int = 4096,
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``rows``.

    Two vectors link if their cosine, in double precision, is at least
    ``cosine``. ``n_links`` counts a row's links, ``component_id`` is the
    smallest id they lead to, and ``kept`` marks the rows that name a component.

    Equal vectors are compared once and counted as often as they occur. The
    top level of the cover tree splits the rest into balls around at most
    ``most_balls`` pivots, drawn from about ``sample_rows`` rows; balls that
    are too far apart are never compared. Balls are cut into parts of about
    ``part_rows`` rows. Each part grows its tree once, is stored once and meets
    each part it may link to; a task holds a few parts whatever the input. So
    disk and shuffles grow with the rows, even where all parts must meet.

    Vectors that are null, empty or zero or hold null or non-finite numbers link
    with nothing. Rows with a null id do not either. Vectors of different
    lengths never link; each length has trees of its own.
    """
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    usable = rows.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    length = F.size("vector").alias("length")
    lengths = [row.length for row in classes.groupBy(length).count().where("count > 1").orderBy("length").collect()]
    found = [_links(classes, n, cosine, part_rows, most_balls, sample_rows) for n in lengths]
    links = reduce(DataFrame.unionAll, found, rows.sparkSession.createDataFrame([], LINKS))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = with_component(classes, "id", links.select(F.col("id").alias("a"), F.col("root").alias("b"))).join(counts, "id", "left")
    named = named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    found = rows.join(named, "vector", "left").withColumn("linking", F.col("component_id").isNotNull() & F.col("id").isNotNull())
    component = F.when(F.col("linking"), F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("linking"), F.col("links")).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
