"""Quality scores on held-out documents, and the features by brute force."""

import random

import numpy as np
import pytest

from panelspark.llm import quality_classifier as Q
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, score string, quality string, good string, runs string"


def test_byte_runs_equal_brute_force():
    def number(run):
        h = 0
        for n, byte in enumerate(run):
            h = (h * 0x9E3779B1 + byte + n + 1) % 2 ** 32
        return ((h ^ h >> 15) * 0x85EBCA6B) % 2 ** 32 >> 17

    texts = ["", "a", "ab", "Ünï AB ab\n", "x\ud800y", "abc" * 50_000]
    for text, found in zip(texts, Q.byte_runs(texts)):
        data = text.encode("utf-8", "surrogatepass")[:1000]
        assert set(np.flatnonzero(found)) == {number(data[i:i + n]) for n in (1, 2, 3) for i in range(len(data) - n + 1)}
    assert Q.byte_runs([]).shape == (0, Q.GRAMS)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents; bad ones shout. Odd ones are null, empty, very long, repeated or without an id."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 200))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), "x", "x", "x", "x"))
        labels.append((i, int(good)))
    odd = [(900, None), (901, ""), (902, "word " * 100_000), (None, "no id"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows + [(*o, "x", "x", "x", "x") for o in odd], SCHEMA).repartition(3)
    return docs, spark.createDataFrame(labels + [(900, 1), (None, 0), (7, None), (5, labels[5][1])],
                                       "doc_id long, quality int"), dict(labels)


def test_held_out_documents_are_told_apart(corpus):
    docs, labels, known = corpus
    found = Q.score_quality(docs, labels, F.col("doc_id") % 2 == 0).collect()
    assert len(found) == 405 and all(0 <= r["score"] <= 1 for r in found)
    held_out = [(r["score"] >= 0.5) == bool(known[r["doc_id"]]) for r in found if r["doc_id"] in known and r["doc_id"] % 2]
    assert np.mean(held_out) > 0.97
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores[900] == scores[901]


def test_labels_that_may_not_be_learned_have_no_effect(spark, corpus):
    docs, labels, _ = corpus
    turned = labels.withColumn("quality", F.when(F.col("doc_id") % 2 == 1, 1 - F.col("quality")).otherwise(F.col("quality")))
    one, two = (sorted(map(tuple, Q.score_quality(docs, of, F.col("doc_id") % 2 == 0).where("doc_id is not null").collect()))
                for of in (labels, turned))
    assert one == two


def test_one_label_no_labels_and_no_documents(spark, corpus):
    docs, labels, _ = corpus
    for condition, score in [("quality = 1", 1.0), ("quality = 0", 0.0), ("quality > 1", 0.5)]:
        assert {r["score"] for r in Q.score_quality(docs, labels.where(condition), F.lit(True)).collect()} == {score}
    assert Q.score_quality(docs.limit(0), labels, F.lit(True)).count() == 0
