"""Toxicity of texts by logistic regression over hashed word n-grams and skip-grams.

The model is fitted online with FTRL-proximal: every weight has its own learning
rate, and an L1 penalty keeps weights at exactly 0 until the evidence for them is
strong.  A few thousand weights remain, small enough to send to every task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, utf8
from growthlens.llm.decontamination import words_of
from growthlens.llm.storage import read_table, stored

FEATURE_BITS = 20
STEM_BYTES = 4
#: Labelled rows that the model is fitted on at most, chosen by a hash of their ids.
FIT_ROWS = 20_000
FOLDS = 5


@dataclass(frozen=True)
class Ftrl:
    """Settings of the fit: learning rate, its smoothing, L1 and L2 penalties, and passes over the rows."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    passes: int = 3


def features_of(text: bytes) -> np.ndarray:
    """Feature numbers of all words, word beginnings, pairs of neighbours and pairs with one word between them.

    Beginnings let a word count in forms and compounds that the labels never showed.
    """
    words = words_of(text)
    h = np.fromiter(map(zlib.crc32, words), "u8", len(words))
    stems = np.fromiter((zlib.crc32(word[:STEM_BYTES]) for word in words), "u8", len(words))
    with np.errstate(over="ignore"):
        grams = np.concatenate([h * np.uint64(0x9E3779B97F4A7C15), stems * np.uint64(0xD6E8FEB86659FD93)] + [
            (h[:-gap] * np.uint64(0xBF58476D1CE4E5B9 + 2 * gap) + h[gap:]) * np.uint64(0x94D049BB133111EB)
            for gap in (1, 2)
        ])
    return (grams >> np.uint64(64 - FEATURE_BITS)).astype("i4")


def fit(rows: list[tuple[np.ndarray, int]], settings: Ftrl = Ftrl()) -> tuple[np.ndarray, float]:
    """Weights and bias from (distinct features, label) rows, taken in the given order."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    positive = sum(label for _, label in rows)
    bias = math.log((positive + 0.01) / (len(rows) - positive + 1))  # without labels all scores are near 0
    bias_n = settings.beta

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        rate = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        return np.where(np.abs(z) > settings.l1, (np.sign(z) * settings.l1 - z) / rate, 0.0)

    for _ in range(settings.passes):
        for features, label in rows:
            zi, ni = z[features], n[features]
            w = weights(zi, ni)
            error = 1 / (1 + math.exp(-max(-35.0, min(35.0, bias + w.sum())))) - label
            square = error * error
            root = np.sqrt(ni + square)
            z[features] = zi + error - (root - np.sqrt(ni)) / settings.alpha * w
            n[features] = ni + square
            bias_n += square
            bias -= settings.alpha * error / math.sqrt(bias_n)
    return weights(z, n), bias


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[np.ndarray, float]:
    """Fit on at most ``fit_rows`` labelled documents outside the held-out fold; the rows meet in one task."""
    usable = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ids = usable.groupBy(F.col("doc_id").alias("__id")).agg(F.max("toxic").cast("int").alias("__toxic"))
    sample = stored(ids.orderBy(F.xxhash64("__id"), "__id").limit(fit_rows), "toxicity-sample")
    rows = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("__id")).select(F.xxhash64("__id"), "text", "__toxic")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(features_of(text)).tobytes() for text in utf8(batch.column(1))]
            columns = [batch.column(0), pa.array(found, pa.binary()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["place", "features", "toxic"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += zip(*(column.to_pylist() for column in batch.columns))
        rows.sort()
        weights, bias = fit([(np.frombuffer(found, "i4"), toxic) for _, found, toxic in rows])
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(kept, -1).astype("i4")), pa.array(np.append(weights[kept], bias))], ["feature", "weight"]
        )

    sampled = rows.mapInArrow(features, "place long, features binary, toxic int")
    model = sampled.repartition(1).mapInArrow(train, "feature int, weight double").toPandas()
    weights, bias = np.zeros(1 << FEATURE_BITS, "f4"), fit([])[1]
    if len(model):
        bias = float(model["weight"][model["feature"] < 0].iloc[0])
        weights[model["feature"][model["feature"] >= 0]] = model["weight"][model["feature"] >= 0]
    return weights, bias


class Scorer:
    """Scores texts with a fitted model; holds one weight for every feature number."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self._weights, self._bias = np.zeros(1 << FEATURE_BITS, "f4"), bias
        self._weights[features] = weights

    def score(self, text: bytes) -> float:
        found = features_of(text)
        weighted = np.unique(found[self._weights[found] != 0])
        total = self._bias + float(self._weights[weighted].sum(dtype="f8"))
        return 1 / (1 + math.exp(-max(-35.0, min(35.0, total))))


def _fitted(docs: DataFrame, labels: DataFrame, fit_rows: int) -> Broadcast:
    """Arguments for ``Scorer``; only the few weights that are not 0 are sent."""
    weights, bias = fit_toxicity(docs, labels, fit_rows)
    kept = np.flatnonzero(weights).astype("i4")
    return docs.sparkSession.sparkContext.broadcast((kept, weights[kept], bias))


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """doc_id and score (0 to 1) of every text; null and empty texts get the score of a text without features.

    Only the text is scored.  Repeated rows get equal scores.  Without any usable
    label all scores are near 0.
    """
    model = _fitted(docs, labels, fit_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model.value)
        for batch in slices(batches):
            scores = [scorer.score(text) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, unchanged, in one pass over the table."""
    model, text = _fitted(docs, labels, fit_rows), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model.value)
        for batch in slices(batches):
            yield batch.filter(pa.array([scorer.score(t) < 0.5 for t in utf8(batch.column(text))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return score_toxicity(docs, labels).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
