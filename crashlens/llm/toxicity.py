"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
CHANCE = 6.0  # evidence that terms spread by chance stay below, about three standard errors
WORD = re.compile(r"[^\W\d_]+")


class Terms(dict):
    """Buckets of a word and of its first four and five letters, remembered per word."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        parts = {word} | {f"{word[:n]}*" for n in (4, 5) if len(word) >= n}
        found = tuple(xxhash.xxh32_intdigest(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in sorted(parts))
        if len(self) >= 300_000:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str | None) -> set[int]:
        """The distinct buckets of a text."""
        return {bucket for word in set(WORD.findall((text or "").lower())) for bucket in self[word]}


class FactorizationMachine:
    """Linear weights and pairwise interactions of the chosen terms.

    The score of a text is a sigmoid of the bias, its terms' weights and, for
    each pair of its terms, the product of their factor vectors. Two harmless
    terms can thus be toxic together.
    """

    def __init__(self, terms: np.ndarray, factors: int = 4, seed: int = 0):
        self.terms = {int(term): i for i, term in enumerate(terms)}
        self.bias, self.weights = -2.0, np.zeros(len(terms))
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (len(terms), factors))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 3e-5) -> None:
        """Full-batch Adam on the log loss; ``rows`` list each text's terms by position."""
        x = np.zeros((len(rows), len(self.terms)), np.float32)
        for i, row in enumerate(rows):
            x[i, row] = 1
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (np.zeros(1), self.weights, self.factors)]
        for step in range(1, steps + 1):
            summed = x @ self.factors.astype(np.float32)
            error = (1 / (1 + np.exp(-self._raw(x @ self.weights.astype(np.float32), summed, x @ (self.factors**2).sum(1).astype(np.float32)))) - labels) / len(rows)
            pull = x.T @ error.astype(np.float32)
            slopes = [np.array([error.sum()]), pull + decay * self.weights,
                      x.T @ (error[:, None] * summed).astype(np.float32) - pull[:, None] * self.factors + decay * self.factors]
            moves = []
            for (mean, square), slope in zip(moments, slopes, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                moves.append(rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
            self.bias -= float(moves[0][0])
            self.weights -= moves[1]
            self.factors -= moves[2]

    def _raw(self, linear, summed, squares):
        return np.clip(self.bias + linear + 0.5 * ((summed**2).sum(-1) - squares), -30, 30)

    def positions(self, buckets: set[int]) -> np.ndarray:
        return np.array(sorted(self.terms[b] for b in buckets & self.terms.keys()), np.int64)

    def score(self, buckets: set[int]) -> float:
        at = self.positions(buckets)
        factors = self.factors[at]
        return float(1 / (1 + np.exp(-self._raw(self.weights[at].sum(), factors.sum(0), (factors**2).sum()))))


def train(labelled: DataFrame, training_rows: int = 16_000, chosen_terms: int = 1024, seed: int = 0) -> FactorizationMachine:
    """A model of ``labelled (id, text, label)`` with labels 0 and 1.

    How often each hashed term occurs in either class is counted over all
    rows; the terms that tell the classes apart beyond chance, ``chosen_terms`` at most, become
    features. The machine is fitted on at most about ``training_rows`` rows, drawn by a
    hash of their id. Rows with another label or none are left out. Without
    rows of both classes the model scores every text alike.
    """
    rows = labelled.where("label in (0, 1)").select("id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = Terms(), np.zeros((2, BUCKETS), np.int64)
        texts = np.zeros(2, np.int64)
        for batch in batches:
            for text, label in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                counts[label, list(terms.of(text.as_py()))] += 1
                texts[label] += 1
        used = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *used], pa.int64()), pa.array([texts[0], *counts[0, used]], pa.int64()), pa.array([texts[1], *counts[1, used]], pa.int64())],
            ["term", "clean", "toxic"])

    found = rows.mapInArrow(counted, "term long, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    texts, found = found[found.term < 0], found[found.term >= 0]
    clean, toxic = (int(texts[name].sum()) for name in ("clean", "toxic"))
    if not clean or not toxic:
        return FactorizationMachine(np.array([], int))
    rates = (found.toxic + 0.5) / (toxic + 1), (found.clean + 0.5) / (clean + 1)
    evidence = np.abs(np.log(rates[0] / rates[1])) * np.sqrt(found.toxic + found.clean * toxic / clean)
    found = found.assign(evidence=evidence)[evidence > CHANCE].sort_values(["evidence", "term"], ascending=[False, True])
    chosen = found.term.to_numpy()[:chosen_terms]
    model = FactorizationMachine(np.sort(chosen), seed=seed)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            at = [model.positions(terms.of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at, pa.list_(pa.int64())), batch.column(2)], ["id", "terms", "label"])

    share = min(1.0, training_rows / (clean + toxic))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = sample.mapInArrow(features, "id long, terms array<long>, label int").orderBy("id").toPandas()
    model.fit([np.asarray(row, int) for row in sample.terms], sample.label.to_numpy(float))
    return model


def with_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, from each whole text.

    A null or empty text has no terms and gets the bias alone. An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        terms = remembered_terms()
        return pd.Series([shared.value.score(terms.of(text)) for text in texts], dtype=float)

    return docs.withColumn("score", scored(text_col))


_TERMS = Terms()


def remembered_terms() -> Terms:
    """The worker process's words and buckets, kept between tasks."""
    return _TERMS
