"""Removing lines that many documents repeat."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = 64
HELD_KEYS = 1_000_000


def line_keys(text: str | None, least: int) -> list[bytes | None]:
    """The key of each line of a text, ``None`` where it is too short to count.

    Lines end at ``\\n``. A key is the line without ASCII white space at its
    ends and with A-Z lower-cased, as UTF-8; ``least`` is in code points.
    """
    keys = [line.strip() for line in (text or "").encode().lower().split(b"\n")]
    return [k if len(k) >= least and (len(k) >= 4 * least or len(k.decode()) >= least) else None for k in keys]


def _positions(keys: Iterable[bytes | None], bits: int) -> np.ndarray:
    """A document's distinct keys as bit positions of a filter."""
    return np.array([xxhash.xxh3_64_intdigest(key) % bits for key in set(keys) if key is not None], np.int64)


def _repeated_filter(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """A Bloom filter of the keys that two or more documents hold.

    Each task lists the bits its documents set, once-seen and twice-seen
    apart, in segments. Whoever merges a segment keeps two filters: a bit set
    before and set again moves on to the twice-seen one. The filters have a
    fixed size whatever the input; where they fill up, more lines than needed
    are checked exactly, and the result stays the same.
    """
    size = bits // SEGMENTS

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def segments() -> pa.RecordBatch:
            once, times = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(once, np.arange(1, SEGMENTS) * size)
            rows = [(s, (p % size).astype("<u4").tobytes(), (p[t > 1] % size).astype("<u4").tobytes())
                    for s, (p, t) in enumerate(zip(np.split(once, cuts), np.split(times, cuts), strict=True)) if len(p)]
            return pa.RecordBatch.from_pylist(
                [dict(zip(("segment", "once", "twice"), row, strict=True)) for row in rows],
                pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())]))

        for batch in batches:
            for text in batch.column(0):
                held.append(_positions(line_keys(text.as_py(), least), bits))
                count += len(held[-1])
                if count >= HELD_KEYS:
                    yield segments()
                    held, count = [], 0
        if count:
            yield segments()

    def merged(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, once, twice in batch.itertuples(index=False):
                seen, again = filters.setdefault(segment, (np.zeros(size, bool), np.zeros(size, bool)))
                once, twice = np.frombuffer(once, "<u4"), np.frombuffer(twice, "<u4")
                again[once[seen[once]]] = True
                again[twice] = True
                seen[once] = True
        for segment, (_, again) in filters.items():
            yield pd.DataFrame({"segment": [segment], "bits": [np.packbits(again).tobytes()]})

    parts = texts.select("text").mapInArrow(listed, "segment int, once binary, twice binary")
    parts = parts.repartition(SEGMENTS, "segment").mapInPandas(merged, "segment int, bits binary")
    found = np.zeros((SEGMENTS, size // 8), np.uint8)
    for segment, packed in parts.collect():
        found[segment] = np.frombuffer(packed, np.uint8)
    return found.reshape(-1)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_chars: int = 20,
    least_docs: int = 3,
    filter_bits: int = 1 << 28,
) -> DataFrame:
    """``docs`` without the lines that ``least_docs`` or more documents share.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. Keys of at least ``least_chars`` code points found in at
    least ``least_docs`` documents keep their lines only in the document with
    the largest id. Returns all columns, ``text_col`` holding the lines kept,
    plus ``n_lines`` (before) and ``n_dropped``.

    A first pass fills two Bloom filters, for keys seen once and twice
    (``filter_bits`` bits, 32 MB by default, each). Only lines in the second
    are shuffled, as 128-bit digests, to be counted exactly.

    A null or empty text is one empty line. Rows that repeat an id count as
    one document and lose the same lines; rows with a null id share one
    document. A document that loses all its lines keeps an empty text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_filter(texts, least_chars, filter_bits))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for key in set(line_keys(text.as_py(), least_chars)) - {None}:
                    bit = xxhash.xxh3_64_intdigest(key) % filter_bits
                    if repeated.value[bit >> 3] >> (7 - (bit & 7)) & 1:
                        ids.append(doc_id)
                        keys.append(hashlib.md5(key).digest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(keys, pa.binary())], ["id", "key"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(suspects, f"id {kind}, key binary").distinct()
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= least_docs)
    lost = found.join(shared, "key").where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id").agg(F.collect_list("key").alias("keys"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost, strict=True):
            lines = (text or "").split("\n")
            kept = lines
            if keys is not None:
                keys = set(keys)
                kept = [line for line, key in zip(lines, line_keys(text, least_chars), strict=True)
                        if key is None or hashlib.md5(key).digest() not in keys]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    lost = lost.select(F.col("id").alias("_lost_id"), F.col("keys").alias("_lost_keys"))
    joined = docs.join(lost, docs[id_col].eqNullSafe(lost["_lost_id"]), "left")
    joined = joined.withColumn("_kept", without(F.col(text_col), "_lost_keys"))
    others = [F.col(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return joined.select(*others, F.col("_kept.text").alias(text_col), "_kept.n_lines", "_kept.n_dropped")
