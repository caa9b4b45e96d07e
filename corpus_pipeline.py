"""Raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import language
from crashlens.llm.line_dedup import drop_repeated_lines
from crashlens.llm.mixing import mix
from crashlens.llm.packing import pack
from crashlens.llm.queries import MIX_LEVELS, MIX_WEIGHTS, tokenizer_file
from crashlens.llm.simhash import near_duplicates
from crashlens.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no known language and corrects ``lang`` in the others."""
    found = language.identify(docs, language.fit(docs), "text", F.col("lang"), F.col("source"))
    return found.where(F.col("language") != language.UNKNOWN).withColumn("lang", F.col("language")).select(COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that three or more documents share, but for one of them."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest id.

    Of rows that share this id one stays, and so does one of a group without
    ids. Rows with one id but different texts are different documents.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "rows")
    groups = stored(near_duplicates(rows, "row").join(rows.select("row", "doc_id"), "row"), "groups", "snappy")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(groups.join(kept, "row", "left_anti").select("row"), "row", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Chooses nine tenths of the tokens so that sources come closer to their target weights, no document twice."""
    return mix(docs, MIX_LEVELS, MIX_WEIGHTS, budget_share=0.9, epochs=1).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The chosen documents as sequences of 1024 tokens, a row per piece."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_common_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result stored for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES):
            docs = stored(docs, f"stage-{number}")
    return docs
