"""Quality scores from support vectors on naive Bayes features.

A text is described by which runs of one to three bytes occur in it. Each run is scaled by how
much more often it occurs in good documents than in bad ones (the log of the ratio), and a
linear model with hinge loss is fitted to the scaled features, document by document, in the
dual. A logistic curve turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.language import remainder
from panelspark.llm.tables import documents_text, slices
from panelspark.sources.tables import read_table

GRAMS = 1 << 15  # hashed runs of bytes
SLICE_ROWS = 256
FOLDS = 4


def byte_runs(texts: list[str]) -> np.ndarray:
    """For each whole text, which runs of one to three bytes occur in it. Case counts."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    found = np.zeros((len(parts), GRAMS), dtype=bool)
    runs = np.zeros(len(codes), dtype=np.uint32)
    for n in range(min(3, len(codes))):
        runs = runs[:len(codes) - n] * np.uint32(0x9E3779B1) + codes[n:] + np.uint32(n + 1)
        same = row[:len(runs)] == row[n:]
        mixed = (runs ^ runs >> np.uint32(15)) * np.uint32(0x85EBCA6B)
        found[row[n:][same], (mixed >> np.uint32(17))[same]] = True
    return found


@dataclass(frozen=True)
class Classifier:
    """Squared log-count ratios, the fitted weights in units of them, and the logistic curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 0.0
    level: float = 0.0

    def margins(self, found: np.ndarray) -> np.ndarray:
        products = found.astype(np.float32) @ np.stack([self.ratios * self.weights, self.ratios], axis=1)
        return products[:, 0] / np.sqrt(np.maximum(products[:, 1], 1e-12))

    def scores(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(found) + self.level, -700, 700)))


def hinge_model(runs: list[np.ndarray], good: np.ndarray, most: float = 10.0, turns: int = 15) -> Classifier:
    """Dual coordinate descent on unit-length features; ``most`` bounds each document's weight."""
    counts = np.ones((2, GRAMS))
    for found, label in zip(runs, good):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratios = (ratio * ratio).astype(np.float32)
    scale = np.array([1 / np.sqrt(max(ratios[r].sum(), 1e-12)) for r in runs]) * np.where(good, 1, -1)
    weights, dual = np.zeros(GRAMS, dtype=np.float32), np.zeros(len(runs))
    order = np.random.default_rng(0)
    for _ in range(turns):
        for i in order.permutation(len(runs)):
            found = runs[i]
            new = min(max(dual[i] + 1 - scale[i] * float(weights[found] @ ratios[found]), 0.0), most)
            if new != dual[i]:
                weights[found] += (new - dual[i]) * scale[i]
                dual[i] = new
    return Classifier(ratios, weights)


def logistic_curve(margins: np.ndarray, good: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and level of the curve that best gives ``good``; documents count ``times``."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -700, 700)))
        steep = (x * (times * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(steep, x.T @ (times * (good - p)) - 1e-3 * curve)
        curve = curve + np.clip(step, -5, 5)
    return float(curve[0]), float(curve[1])


def fit_quality(runs: list[np.ndarray], good: np.ndarray, share: float) -> Classifier:
    """A classifier from the runs found in each text; ``share`` is the part of good documents.

    The curve is fitted to margins of documents that the model behind them has not seen.
    """
    margins = np.zeros(len(runs))
    for fold in range(FOLDS):
        seen = np.arange(len(runs)) % FOLDS != fold
        if len(set(good[seen])) == 2:
            part = hinge_model([r for r, s in zip(runs, seen) if s], good[seen])
            for i in np.flatnonzero(~seen):
                of_text = np.zeros((1, GRAMS), dtype=bool)
                of_text[0, runs[i]] = True
                margins[i] = part.margins(of_text)[0]
    times = np.where(good, share / good.mean(), (1 - share) / (1 - good.mean()))
    model = hinge_model(runs, good)
    return Classifier(model.ratios, model.weights, *logistic_curve(margins, good, times))


def labelled_sample(docs: DataFrame, labels: DataFrame, learnable: Column, per_class: int) -> tuple[pd.DataFrame, float]:
    """``runs`` and ``good`` of up to ``per_class`` documents of each label, picked by a hash of
    their ids, and the part of good documents among all that are labelled and learnable."""
    known = (labels.where(learnable & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg((F.max("quality") == 1).alias("good")))
    counts = dict(known.groupBy("good").count().collect())
    bad, fine = (known.where(F.col("good") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                 for label in (False, True))
    picked = bad.union(fine)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            for start, end in slices(texts, rows=SLICE_ROWS):
                yield batch.iloc[start:end].assign(
                    runs=[np.flatnonzero(r).astype("<u2").tobytes() for r in byte_runs(texts[start:end])])

    sample = (documents_text(docs).join(F.broadcast(picked), "doc_id").select("doc_id", "good", "text")
              .mapInPandas(describe, "doc_id long, good boolean, runs binary").dropDuplicates(["doc_id"])
              .toPandas().sort_values("doc_id"))  # bounded by the parameter
    return sample, counts.get(True, 0) / max(sum(counts.values()), 1)


def score_quality(docs: DataFrame, labels: DataFrame, learnable: Column, per_class: int = 2_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every document, from its whole text.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good); the classifier is fitted on at most
    ``per_class`` documents of each label among those that ``learnable`` allows. A document
    labelled twice counts as good if one label says so. Null texts are scored as empty ones. If
    only one label occurs, every score is 1 or 0 accordingly, and 0.5 if nothing is labelled.
    """
    sample, share = labelled_sample(docs, labels, learnable, per_class)
    good = sample["good"].to_numpy(dtype=bool)
    model, constant = None, float(good[0]) if len(good) else 0.5
    if len(set(good)) == 2:
        model = fit_quality([np.frombuffer(r, dtype="<u2") for r in sample["runs"]], good, share)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in slices(texts, rows=SLICE_ROWS):
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[start:end].astype("Int64").array,
                    "score": model.scores(byte_runs(texts[start:end])) if model else np.full(end - start, constant)})

    return documents_text(docs).mapInPandas(predict, "doc_id long, score double")


def held_out_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a third of them is held out from learning."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), remainder() != 1)
    return scored.select("doc_id", (remainder() == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
