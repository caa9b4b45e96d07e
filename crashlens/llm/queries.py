"""The corpus operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import bpe, language
from crashlens.llm.cover_tree import near_duplicate_vectors
from crashlens.llm.line_dedup import drop_repeated_lines
from crashlens.llm.mixing import mix
from crashlens.llm.packing import pack
from crashlens.llm.search import search
from crashlens.llm.simhash import near_duplicates
from crashlens.llm.surrogates import with_surrogates
from crashlens.llm.toxicity import train, with_toxicity

# The mix to train on: long and short documents alike, twice as much English
# as any other language, all sources of a language alike.
MIX_LEVELS = {
    "domain": "IF(length(text) >= 5000, 'long', 'short')",
    "lang": "lang",
    "source": "source",
}
MIX_WEIGHTS = {"domain": {"long": 1, "short": 1}, "lang": {"en": 2}}

# Labels that the toxicity model learns from at most, so that they can be broadcast.
LABELLED_ROWS = 40_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the packed corpus, its token ids as a checksum."""
    pieces = pack(table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text it keeps."""
    kept = drop_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's language, from its text, markup, address and host."""
    model = language.fit(table(spark, tables_dir, "documents"))
    pages = table(spark, tables_dir, "pages")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)
    found = language.identify(pages, model, "html", declared, F.col("url"), markup=True)
    return found.select("page_id", "url", declared.alias("declared"), "language", "confidence")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and group at a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, small sources up to four times."""
    chosen = mix(table(spark, tables_dir, "documents"), MIX_LEVELS, MIX_WEIGHTS, budget_share=1.0, epochs=4)
    return chosen.select("doc_id", "lang", "source", "epoch")


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced; ``SURROGATE_KEY`` in the environment is the secret that decides how."""
    key = os.environ.get("SURROGATE_KEY", "").encode()
    if not key:
        raise ValueError("Set SURROGATE_KEY to a secret: whoever knows it can undo the replacements.")
    return with_surrogates(table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels, by a checksum of the id, is held out of training.

    The model learns from about ``LABELLED_ROWS`` of the other labels, drawn by a hash of the id.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    share = min(1.0, LABELLED_ROWS / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("labels")), F.lit(1 << 20)) < int(share * (1 << 20)))
    model = train(docs.join(F.broadcast(labels), "doc_id").select(F.col("doc_id").alias("id"), "text", "label"))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test data."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=20)


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = bpe.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    decoded = bpe.decode(coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids"), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))
