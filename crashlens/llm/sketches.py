"""Bottom-k sketches: small document fingerprints that estimate overlap.

A sketch is the ``SIZE`` smallest distinct hashes of a text's word shingles.
Sketches of the parts of a text merge into the sketch of the whole. All
functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 128
WORDS_PER_SHINGLE = 5


def with_sketch(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """``rows`` with column ``name``: the sketch of ``text``.

    Words end at ASCII white space and are lower-cased. A text with fewer words than a
    shingle is one shingle; a null text counts as empty. Equal texts have
    equal sketches.
    """
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"[\x20\x09-\x0D]+")
    hashes, count = F.col("_hashes"), F.size("_hashes")
    shingles = F.when(count <= WORDS_PER_SHINGLE, F.array(F.xxhash64(hashes))).otherwise(
        F.transform(
            F.sequence(F.lit(0), count - WORDS_PER_SHINGLE),
            lambda at: F.xxhash64(*[hashes[at + step] for step in range(WORDS_PER_SHINGLE)]),
        )
    )
    hashed = rows.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
    return hashed.withColumn(name, F.slice(F.array_distinct(F.sort_array(shingles)), 1, SIZE)).drop("_hashes")


def merged(a: Column, b: Column) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1."""
    both = merged(a, b)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return shared / F.size(both)


def distinct_shingles(sketch: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    covered = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < SIZE, F.size(sketch).cast("double")).otherwise((SIZE - 1) / covered)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has, 0 to 1."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.least(F.lit(1.0), shared / distinct_shingles(a))


def as_text(sketch: Column) -> Column:
    """A sketch as base64 text, eight bytes per hash."""
    joined = F.array_join(F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), "")
    return F.replace(F.base64(F.unhex(joined)), F.lit("\r\n"), F.lit(""))


def edit_likeness(pairs: DataFrame) -> DataFrame:
    """Fingerprints of ``pairs (doc_id, text, edited, next_sketch)`` and how alike they are.

    ``near_edited`` compares a text with its edited version, ``near_next``
    with another document's sketch.
    """
    both = with_sketch(with_sketch(pairs, F.col("text"), "own"), F.col("edited"), "changed")
    return both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"),
    )
