"""A text quality classifier: naive Bayes ratios inside a linear support vector machine.

Features are indicators of a document's byte trigrams, hashed to a fixed number of
places, and of how much of the text repeats longer n-grams (in steps of a thirty-second).  Each is scaled by the log ratio of its counts in the two classes, counted
over all labelled documents.  A linear model with hinge loss is then fitted to the
scaled indicators by dual coordinate descent, on a bounded random sample (``fit_rows``),
and its margin is turned into a probability on a part of the sample left out of the fit.

Labels are 0 or 1; others, and null labels, are ignored, and of repeated labels of one
key the highest counts.  Null and empty texts have no features and get the model's
base score.  Every row is scored, repeated and null keys too; other columns are ignored.
Without labelled rows of both classes every text gets the share of label 1, 0.5 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.encoding import small_batches, text_batches

BITS = 18
PLACES = (1 << BITS) + 32  # trigrams, then shares of repeated twelve-byte strings
FIT_ROWS = 12_000
BROADCAST_LABELS = 5_000_000  # rows of 16 bytes


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        margin = self.bias + float(self.weights[features].sum()) / max(1.0, len(features)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def features_of(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct feature numbers of each text."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(raw) + b"\0\0", np.uint8).astype(np.uint32)
    grams = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    places = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    long = sum((grams[i:max(i, len(grams) - 9 + i)] * np.uint32(m)
                for i, m in ((0, 0x85EBCA6B), (3, 0xC2B2AE35), (6, 0x27D4EB2F), (9, 0x165667B1))), np.uint32(0))
    at = 0
    for text in raw:
        own = np.sort(places[at:max(at, at + len(text) - 2)])
        if len(own):
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        if len(text) >= 24:
            window = np.sort(long[at:at + len(text) - 11])
            repeated = np.count_nonzero(window[1:] == window[:-1]) / len(window)
            own = np.concatenate([own, (1 << BITS) + np.arange(int(32 * repeated), dtype=np.uint32)])
        yield own
        at += len(text)


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, PLACES), np.int64)
    for batch in small_batches(batches, 0):
        texts, labels = [t or "" for t in batch.column(0).to_pylist()], batch.column(1).to_pylist()
        for a, b in text_batches(texts):
            for label, own in zip(labels[a:b], features_of(texts[a:b])):
                counts[label, own] += 1
    for label in (0, 1):
        used = np.flatnonzero(counts[label])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), label)), pa.array(used), pa.array(counts[label, used])],
                                         names=["label", "feature", "n"])


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 0):
        rows = [own.astype("<u4").tobytes() for own in features_of([t or "" for t in batch.column(0).to_pylist()])]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["features", "label"])


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, costs: np.ndarray,
                            epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge-loss model; each row is scaled to its feature count."""
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [ratios[r] / max(1, len(r)) ** 0.5 for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    random = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in random.permutation(len(rows)).tolist():
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), costs[i])
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights * ratios, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margin to probability (Newton steps, softened targets)."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta = beta + step
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
          fit_rows: int = FIT_ROWS) -> Model:
    """Learn from the documents that have a label; ``fit_rows`` bounds the sample of the linear fit."""
    known = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
             .where("label IN (0, 1) AND key IS NOT NULL").groupBy("key").agg(F.max("label").alias("label")))
    n_known = known.count()
    if n_known <= BROADCAST_LABELS:
        known = F.broadcast(known)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(known, "key")
    counted = (rows.select("text", "label").mapInArrow(_counter, "label long, feature long, n long")
               .groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas())
    counts = np.ones((2, PLACES))
    counts[counted["label"], counted["feature"]] += counted["n"]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    share = min(1.0, fit_rows / max(1, n_known))
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = chosen.select("text", "label").mapInArrow(_featurise, "features binary, label int").toArrow()
    features = [np.frombuffer(f, "<u4") for f in sample["features"].to_pylist()]
    marks = np.array(sample["label"].to_pylist(), np.int64)
    if len(set(marks.tolist())) < 2:
        # nothing to tell apart: every text gets the smoothed share of label 1
        return Model(np.zeros(PLACES, np.float32), 0.0, 0.0, float(np.log((marks == 1).sum() + 1) - np.log((marks == 0).sum() + 1)))
    held = np.arange(len(marks)) % 5 == 4 if min(np.bincount(marks)) >= 25 else np.zeros(len(marks), bool)
    fit = np.flatnonzero(~held)
    weight = len(fit) / (2 * np.bincount(marks[fit], minlength=2))
    weights, bias = dual_coordinate_descent([features[i] for i in fit], 2 * marks[fit] - 1, ratios, weight[marks[fit]])
    check = np.flatnonzero(held) if held.any() else fit
    margins = np.array([bias + weights[features[i]].sum() / max(1, len(features[i])) ** 0.5 for i in check])
    return Model(weights.astype(np.float32), bias, *_calibrate(margins, marks[check]))


def score(docs: DataFrame, model: Model, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: key and score, the probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            scores = [shared.value.score(own) for a, b in text_batches(texts) for own in features_of(texts[a:b])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text))
            .mapInArrow(run, "key long, score double").withColumnRenamed("key", key))


def keep_good(docs: DataFrame, model: Model, *, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            good = [shared.value.score(own) >= least for a, b in text_batches(texts) for own in features_of(texts[a:b])]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
