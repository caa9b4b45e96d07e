"""Ranked search of all documents for a set of query texts, exact to the last place."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

# ASCII letters in lower case, digits and all bytes of other characters form terms; what is left parts them.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

OWNERS = 4
BLOCK_DOCS = 8192
BLOCK_ITEMS = 256
QUERY_BYTES = 16_000_000

INDEX = "row long, doc_id long, n long, terms array<int>, counts array<int>"
POSTINGS = "owner int, block long, row long, doc_id long, m long, terms array<int>, counts array<int>"
BUNDLES = "block long, item_block int, item int, rows array<long>, docs array<long>, scores array<long>"


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.empty(0)]), kind, safe=False))


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds each of the terms in ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                counted = Counter(map(shared.value.get, words))
                counted.pop(None, None)
                found.append(counted)
            terms = _lists([np.fromiter(c, np.int64) for c in found], pa.int32())
            counts = _lists([np.fromiter(c.values(), np.int64) for c in found], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), terms, counts],
                                             ["row", "doc_id", "n", "terms", "counts"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(count, INDEX).where("n > 0")


def _owners(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The owner of each term: rare terms first, about as many postings for each owner."""
    order = np.argsort(-weights, kind="stable")
    owners = np.empty(len(weights), np.int64)
    owners[order] = np.minimum(OWNERS - 1, np.cumsum(found[order]) * OWNERS // max(1, found.sum()))
    return owners


def _postings(index: DataFrame, owners: np.ndarray, blocks: int) -> DataFrame:
    """``index`` cut by the owner of the terms, documents dealt to ``blocks`` blocks."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("terms").flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy()
            place = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            for owner in range(OWNERS):
                own = owners[terms] == owner
                rows, sizes = np.unique(place[own], return_counts=True)
                ends = pa.array(np.cumsum([0, *sizes], dtype=np.int32))
                kept = batch.select(["block", "row", "doc_id", "m"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), owner, np.int32)), *kept.columns,
                     pa.ListArray.from_arrays(ends, pa.array(terms[own])), pa.ListArray.from_arrays(ends, pa.array(counts[own]))],
                    ["owner", "block", "row", "doc_id", "m", "terms", "counts"])

    block = F.pmod(F.xxhash64("row"), F.lit(blocks))
    return index.select(block.alias("block"), "row", "doc_id", "m", "terms", "counts").mapInArrow(cut, POSTINGS)


def _stage(bundles: DataFrame, postings: DataFrame, wanted: list[dict[int, int]], weights: np.ndarray, later: np.ndarray, k: int) -> DataFrame:
    """The bundles after one owner has added what its terms contribute.

    ``wanted`` holds each item's terms of this owner and ``later`` the most
    that the following owners can add. Documents that cannot reach the item's
    best ``k`` of the block any more leave the bundle.
    """
    def add(held: pa.Table, owned: pa.Table) -> pa.Table:
        owned = owned.sort_by("row").combine_chunks()
        rows, docs = owned["row"].to_numpy(), owned["doc_id"].fill_null(-(1 << 63)).to_numpy()
        sizes = pa.compute.list_value_length(owned["terms"]).to_numpy()
        terms, tf = (pa.compute.list_flatten(owned[name]).to_numpy().astype(np.int64) for name in ("terms", "counts"))
        gains = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(owned["m"].to_numpy(), sizes)))
        order = np.argsort(terms, kind="stable")
        places, gains, terms = np.repeat(np.arange(len(rows)), sizes)[order], gains[order], terms[order]
        bundles = []
        for bundle in held.to_pylist():
            item = bundle["item"]
            scores = np.zeros(len(rows), np.int64)
            for term, times in wanted[item].items():
                first, last = np.searchsorted(terms, [term, term + 1])
                scores[places[first:last]] += times * gains[first:last]
            old, old_docs, old_scores = (np.array(bundle[name], np.int64) for name in ("rows", "docs", "scores"))
            here = np.searchsorted(rows, old)
            known = here < len(rows)
            known[known] = rows[here[known]] == old[known]
            scores[here[known]] += old_scores[known]
            some = np.flatnonzero(scores)
            found = [np.concatenate(pair) for pair in ((rows[some], old[~known]), (docs[some], old_docs[~known]), (scores[some], old_scores[~known]))]
            if len(found[2]) > k:
                if later[item]:
                    best = found[2] + later[item] >= np.partition(found[2], -k)[-k]
                else:
                    best = np.lexsort((found[1], -found[2]))[:k]
                found = [column[best] for column in found]
            order = np.argsort(found[0])
            bundles.append([column[order] for column in found])
        lists = [_lists([bundle[i] for bundle in bundles], pa.int64()) for i in range(3)]
        return pa.Table.from_arrays([*[held[name] for name in ("block", "item_block", "item")], *lists], ["block", "item_block", "item", "rows", "docs", "scores"])

    keys = "block", "item_block"
    return bundles.groupBy(*keys).cogroup(postings.groupBy(*keys)).applyInArrow(add, BUNDLES)


def search(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item, as long as they share a term.

    A term counts more the fewer documents hold it, the more often the
    document does, and the shorter the document is. All arithmetic but the
    logarithm is on whole numbers, so scores don't depend on the order of
    addition. Equal scores rank by document id, null first.

    The terms are dealt to successive owners, rare ones first. For each block
    of documents, an item's bundle of scores passes from owner to owner, and
    each adds what its terms contribute. A document leaves the bundle once
    what follows cannot lift it among the best.

    Null and empty texts match nothing. Repeated rows of ``docs`` are
    documents of their own, repeated rows of ``items`` are one item. Other
    columns are not read. Items are taken in parts of 16 MB of text, since
    their terms are sent to all tasks.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_search(docs, items.where(part == i), k) for i in range(parts)]
    return reduce(DataFrame.unionAll, found)


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    queries = items.collect()
    asked = [Counter(terms_of(query.text)) for query in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    index = stored(_index(docs, numbers), "terms")
    n_docs, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = np.zeros(len(numbers), np.int64)
    for term, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found.tolist()], np.int64)
    owners = _owners(weights, found)
    wanted = [[{} for _ in queries] for _ in range(OWNERS)]
    most = np.zeros((OWNERS + 1, len(queries)), np.int64)
    for item, terms in enumerate(asked):
        for term, times in terms.items():
            number = numbers[term]
            if found[number] and weights[number]:
                wanted[owners[number]][item][number] = times
                most[owners[number], item] += times * weights[number] * 1_000_000
    later = most[::-1].cumsum(0)[::-1]

    blocks, item_blocks = 1 + n_docs // BLOCK_DOCS, 1 + len(queries) // BLOCK_ITEMS
    m = F.lit(75) + F.expr(f"(25 * n * {n_docs}L) div {max(1, length)}L")
    postings = stored(_postings(index.withColumn("m", m), owners, blocks), "postings")
    postings = postings.withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
    # Every block of documents gets the items' empty bundles.
    numbered = spark.range(blocks).select(F.col("id").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(len(queries) - 1))).alias("item"))
    none = F.array().cast("array<long>")
    bundles = numbered.select("block", F.floor(F.col("item") / BLOCK_ITEMS).cast("int").alias("item_block"), "item", none.alias("rows"), none.alias("docs"), none.alias("scores"))
    if not queries:
        bundles = bundles.limit(0)
    for owner in range(OWNERS):
        bundles = _stage(bundles, postings.where(F.col("owner") == owner), wanted[owner], weights, later[owner + 1], k)

    scored = bundles.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("hit")).select("item", "hit.docs", "hit.scores")
    in_order = Window.partitionBy("item").orderBy(F.desc("scores"), "docs")
    best = scored.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, query.item_id) for i, query in enumerate(queries)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    doc = F.when(F.col("docs") != -(1 << 63), F.col("docs"))
    return best.join(ids, "item").select("item_id", "rank", doc.alias("doc_id"), F.col("scores").alias("score"))
