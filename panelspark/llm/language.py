"""Language identification with a string kernel.

Two texts are alike as far as the same runs of one to three characters occur in both. That
presence kernel is learned by ridge regression, one language against the rest, on Nyström
landmarks: kernels are taken against a few hundred chosen texts only. As everything after
the presence vector is linear, landmarks and weights fold into one matrix, and a batch of
documents is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tables import documents_text, saved, slices
from panelspark.sources.tables import read_table

GRAMS = 1 << 15  # hashed runs of characters
SLICE_ROWS = 256
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """For each whole text, which runs of one to three characters occur in it, scaled to length 1."""
    lower = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    found = np.zeros((len(texts), GRAMS), dtype=bool)
    grams = np.zeros(len(codes), dtype=np.uint32)
    for n in range(3):
        grams = grams[:len(codes) - n] * np.uint32(0x9E3779B1) + codes[n:] + np.uint32(n + 1)
        same = row[:len(grams)] == row[n:]
        mixed = (grams ^ grams >> np.uint32(15)) * np.uint32(0x85EBCA6B)
        found[row[n:][same], (mixed >> np.uint32(17))[same]] = True
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 256,
                  ridge: float = 1e-4) -> tuple[list[str], np.ndarray]:
    """The languages and, for each, the weight of every run of characters."""
    names = sorted(set(languages))
    known = np.concatenate([presence(texts[a:b]) for a, b in slices(texts, rows=SLICE_ROWS)])
    chosen = known[np.linspace(0, len(known) - 1, min(landmarks, len(known))).astype(int)]
    one_to_rest = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    kernel, between = (known @ chosen.T).astype(np.float64), (chosen @ chosen.T).astype(np.float64)
    left = kernel.T @ kernel + ridge * len(known) * (between + 1e-6 * np.eye(len(chosen)))
    return names, (chosen.T @ np.linalg.lstsq(left, kernel.T @ one_to_rest, rcond=None)[0]).astype(np.float32)


def training_sample(docs: DataFrame, learnable: Column, per_language: int) -> DataFrame:
    """Up to ``per_language`` labelled texts of each language, picked by a hash of their ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (docs.where(learnable & F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_language)
              .select("doc_id").distinct())
    picked = saved(picked, "picked-documents")  # of known size, so Spark needn't move the texts to join them
    return (documents_text(docs.where(learnable & F.col("lang").isNotNull()), "lang")
            .join(picked, "doc_id", "left_semi").orderBy("lang", F.xxhash64("doc_id"), "text"))


def identify_languages(docs: DataFrame, learnable: Column, per_language: int = 250) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text alone.

    The classifier is fitted on at most ``per_language`` documents of each language among
    those that ``learnable`` allows. Texts that are null or have no letter are ``und`` with
    score 0. If nothing is labelled, the language of all other texts is null, with score 0.
    """
    sample = training_sample(docs, learnable, per_language).toPandas()  # bounded by the parameter
    names, weights = ([], None) if sample.empty else fit_languages(sample["text"].tolist(), sample["lang"].tolist())

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in slices(texts, rows=SLICE_ROWS):
                lang, score = [UNKNOWN] * (end - start), np.zeros(end - start)
                lettered = [i for i in range(end - start) if any(map(str.isalpha, texts[start + i]))]
                if not names:
                    for i in lettered:
                        lang[i] = None
                elif lettered:
                    margins = presence([texts[start + i] for i in lettered]) @ weights
                    score[lettered] = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
                    for i, best in zip(lettered, margins.argmax(axis=1)):
                        lang[i] = names[best]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:end].astype("Int64").array,
                                    "lang_pred": lang, "score": score})

    return documents_text(docs).mapInPandas(predict, "doc_id long, lang_pred string, score double")


def remainder(doc_id: str = "doc_id") -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo 3."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    predicted = identify_languages(docs, remainder() != 1)
    return predicted.select("doc_id", (remainder() == 1).alias("held_out"), "lang_pred", "score")
