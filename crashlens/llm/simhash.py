"""SimHash near-duplicates: fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import with_component
from crashlens.llm.storage import stored

SEED = 42
BLOCK = 65_536  # shingles whose bits are counted at once


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. Each shingle, its
    words joined by one blank, is hashed with XXH64; a bit is 1 if it is set
    in over half the hashes. Fewer words than a shingle form one shingle. A
    text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words_per_shingle, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for block in range(0, len(spans), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[block : block + BLOCK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` for every row, the fingerprint as a signed long."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        hashed, "id long, fingerprint long"
    )


def _segment_counts(half: Column) -> Column:
    """A 32-bit half as sixteen 2-bit segments, each holding the number of its ones."""
    return half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``prints (id, fingerprint)`` that differ in at most 3 bits.

    A fingerprint is embedded as the counts of ones in its 2-bit segments. The
    Manhattan distance of two embeddings never exceeds the bits in which the
    fingerprints differ, so of the two halves of close fingerprints one has
    distance 0 or 1. A grid over each half therefore finds every close pair:
    one side looks up its own cell, the other stands in its own cell and in
    those with one segment's count lower by 1. Candidates are then checked bit
    by bit. ``prints`` should hold each fingerprint once.
    """
    cells = prints.select("id", "fingerprint", F.posexplode(F.array(
        F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))).alias("half", "bits"))
    cells = cells.withColumn("cell", _segment_counts(F.col("bits")))
    units = F.array(*[F.lit(1 << (2 * segment)).cast("long") for segment in range(16)])
    lowered = F.transform(
        F.filter(units, lambda unit: F.col("cell").bitwiseAND(unit * 3) > 0), lambda unit: F.col("cell") - unit)
    around = cells.select(F.col("id").alias("b"), F.col("fingerprint").alias("other"), "half", F.col("cell").alias("own"),
                          F.explode(F.concat(F.array("cell"), lowered)).alias("cell"))
    found = cells.join(around, ["half", "cell"]).where(
        (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= 3)
        & ((F.col("cell") != F.col("own")) | (F.col("id") < F.col("b"))))
    return found.select(F.col("id").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Rows link where their fingerprints differ in at most 3 bits;
    ``component_id`` is the smallest id that links lead to, a row's own id if
    it has none. Rows with one fingerprint are joined as a class, so thousands
    of copies cost one comparison. ``fingerprint`` is 16 lower-case hex digits.
    Repeated rows stay repeated; a row with a null id links with others but
    never names a component. Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints", "snappy")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    named = with_component(classes, "id", close_pairs(classes.where("id is not null")))
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
