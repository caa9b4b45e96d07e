"""Language identification that weighs text, markup, address and host together."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

BUCKETS = 1 << 16
UNKNOWN = "und"

# Countries' address suffixes and the language most of their pages are in.
SUFFIX_LANGUAGES = {
    "at": "de", "ar": "es", "cl": "es", "co": "es", "de": "de", "es": "es", "fr": "fr", "ie": "en",
    "mx": "es", "nz": "en", "pe": "es", "uk": "en", "us": "en",
}
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|nav|footer)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)


def visible_text(page: str) -> str:
    """The text a page shows, without markup, scripts, menus and footers."""
    return html.unescape(HIDDEN.sub(" ", page))


def trigram_buckets(text: str) -> np.ndarray:
    """A hash below ``BUCKETS`` for each run of three characters, digits aside and lower-cased."""
    letters = re.sub(r"[\W\d_]+", " ", text.lower())
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint64(15))) % np.uint64(BUCKETS)).astype(np.int64)


class LanguageModel:
    """Log-probabilities of trigrams for each language and for text of none of them."""

    def __init__(self, languages: Sequence[str], counts: np.ndarray):
        self.languages = [*languages, UNKNOWN]
        spread = np.full((1, BUCKETS), 1 / BUCKETS)
        known = (counts + 0.01) / (counts.sum(axis=1, keepdims=True) + 0.01 * BUCKETS)
        self.table = np.log(np.vstack([known, spread])).astype(np.float32)

    def scores(self, text: str | None) -> list[float]:
        """Log-likelihood per language; texts count as at most 100 independent trigrams."""
        found = trigram_buckets(text or "")
        if len(found) < 2:
            return [0.0] * len(self.languages)
        total = self.table[:, found].sum(axis=1, dtype=np.float64)
        return (total * min(1.0, 100 / len(found))).tolist()


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", training_rows: int = 20_000) -> LanguageModel:
    """A model of all languages in ``labelled``, from a sample of rows drawn by a hash.

    About ``training_rows`` rows are drawn from the whole, and more of rare
    languages: an equal part of ``training_rows`` for each language, at least
    100 rows, or all it has. Rows without text or language are left out. Without any row every text is of unknown language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    lang = F.col(lang_col).cast("string")
    sizes = dict(map(tuple, rows.groupBy(lang).count().collect()))
    least, total = max(100, training_rows / max(1, len(sizes))), sum(sizes.values())
    shares = {name: min(1.0, max(training_rows / total, least / size)) for name, size in sizes.items()}
    limits = F.create_map(*[F.lit(part) for name, share in shares.items() for part in (name, int(share * (1 << 40)))])
    drawn = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 40)) < F.try_element_at(limits, lang)
    sample = rows.where(drawn) if sizes else rows

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(trigram_buckets(text.as_py()), minlength=BUCKETS)
        for lang, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(row[used])], ["lang", "bucket", "n"])

    found = sample.select(lang, text_col).mapInArrow(counted, "lang string, bucket long, n long")
    totals = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[totals["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), totals["bucket"].to_numpy(int)] = totals["n"]
    return LanguageModel(languages, table)


def _normal(values: Column) -> Column:
    """Log scores as probabilities."""
    raised = F.transform(values, lambda v: F.exp(v - F.array_max(values)))
    return F.transform(raised, lambda v: v / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def host_priors(votes: DataFrame, size: int, strength: float = 10.0) -> DataFrame:
    """``(_host, _prior)`` from ``votes (_suffix, _domain, _host, _votes)``, a language distribution per row.

    Votes are summed per host. A host's distribution leans on its domain's
    as if that were ``strength`` further pages, the domain's on its suffix's
    and the suffix's on that of all pages.
    """
    sums = [F.sum(F.col("_votes")[i]).alias(f"v{i}") for i in range(size)]
    hosts = votes.groupBy("_suffix", "_domain", "_host").agg(*sums)
    hosts = stored(hosts.select("_suffix", "_domain", "_host", F.array(*[f"v{i}" for i in range(size)]).alias("_votes")), "hosts")
    smoothed = hosts.groupBy().agg(*sums).select(F.array(*[(F.coalesce(f"v{i}", F.lit(0.0)) + 1) for i in range(size)]).alias("all"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    whole = (smoothed.select(F.transform("all", lambda v: v / total(F.col("all"))).alias("p")).first() or [[]])[0]
    prior, keys = F.array(*[F.lit(float(p)) for p in whole]), []
    above = None
    for key in ("_suffix", "_domain", "_host"):
        level = hosts.groupBy(*keys, key).agg(*sums)
        if above is not None:
            level, prior = level.join(above, keys), F.col("_prior")
        own = F.array(*[f"v{i}" for i in range(size)])
        keys = [*keys, key]
        above = level.select(*keys, F.zip_with(own, prior, lambda v, p: (v + strength * p) / (total(own) + strength)).alias("_prior"))
    return above


def identify(
    rows: DataFrame, model: LanguageModel, text_col: str, declared: Column, address: Column, markup: bool = False
) -> DataFrame:
    """``rows`` with ``language`` and ``confidence``.

    Adds up, as log-probabilities, what the text's trigrams say, the
    ``declared`` language (right nine times in ten), the country suffix of
    ``address``, and what other pages of its host, domain and suffix are in.
    ``markup`` says that the text is HTML. A text without letters has
    language ``und``; so has one that fits random letters better than any
    known language. Null evidence counts for nothing; a null address shares
    the prior of all such rows. Columns named like the results are replaced.
    """
    languages, known = model.languages, model.languages[:-1]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def text_scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.scores(visible_text(t) if markup and t else t) for t in texts])

    host = F.lower(F.coalesce(F.nullif(F.regexp_extract(address, r"^(?:\w+://)?([^/:?#]+)", 1), F.lit("")), F.lit("")))
    kept = [c for c in rows.columns if c not in ("language", "confidence")]
    scored = rows.select(*kept, host.alias("_host"), F.lower(F.substring(declared, 1, 2)).alias("_declared"), text_scores(text_col).alias("_text"))
    scored = scored.withColumn("_suffix", F.substring_index("_host", ".", -1)).withColumn("_domain", F.substring_index("_host", ".", -2))
    priors = stored(host_priors(scored.select("_suffix", "_domain", "_host", _normal(F.col("_text")).alias("_votes")), len(languages)), "priors")

    def agreement(said: Column, right: float) -> Column:
        """Log-probability of naming ``said`` under each language."""
        wrong = (1 - right) / max(1, len(known) - 1)
        odds = [F.log(F.when(said == lang, right).otherwise(wrong)) for lang in known] + [F.log(F.lit(1 / max(1, len(known))))]
        return F.when(said.isin(known), F.array(*odds)).otherwise(F.array(*[F.lit(0.0)] * len(languages)))

    by_suffix = F.create_map(*[F.lit(part) for pair in SUFFIX_LANGUAGES.items() for part in pair])
    joined = scored.join(priors.select("_host", "_prior"), "_host")
    evidence = joined.withColumn("_declared", agreement(F.col("_declared"), 0.9)).withColumn("_suffix", agreement(F.try_element_at(by_suffix, F.col("_suffix")), 0.8))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = add(add(F.col("_text"), F.transform("_prior", lambda p: F.log(p))), add(F.col("_declared"), F.col("_suffix")))
    result = evidence.withColumn("_fused", fused).withColumn("_p", _normal(F.col("_fused")))
    best = F.array_position("_p", F.array_max("_p")).cast("int")
    empty = F.array_max("_text") == F.array_min("_text")
    return result.select(
        *kept,
        F.when(empty, UNKNOWN).otherwise(F.element_at(F.array(*map(F.lit, languages)), best)).alias("language"),
        F.when(empty, 0.0).otherwise(F.array_max("_p")).alias("confidence"),
    )
