"""How likely each document is under a language model that reads from both sides.

The score is a masked pseudo-likelihood: every word is predicted from the two words before
and the two after it, and the log-probabilities are summed. The commonest words of the corpus
have a cell each in the network's vocabulary; rarer ones share a cell by their ending, where
a word's probability is the cell's times its share of the cell in the whole corpus. The network
predicts in two steps, first a group of cells, then the cell within that group.

The network is trained on all documents: tasks train copies on their own blocks, Spark
averages the copies, and the next round goes on from the average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import saved
from panelspark.llm.word_blocks import packed_places, unpacked_places, word_blocks
from panelspark.sources.tables import read_table

GROUPS, MEMBERS = 64, 64
CELLS = GROUPS * MEMBERS
COMMON = 3_072  # words with a cell of their own; the other cells are for endings
SIDE = 2  # words read on each side
EMBEDDING, HIDDEN = 8, 16
BATCH = 8_192
SHAPES = [(CELLS + 1, EMBEDDING), (HIDDEN, 2 * SIDE * EMBEDDING), (HIDDEN, 1), (GROUPS, HIDDEN + 1),
          (GROUPS, MEMBERS, HIDDEN + 1)]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Each column's scores as probabilities, in place."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


class WindowNetwork:
    """Predicts a word's cell from its neighbours' cells; the cell CELLS stands for a text's edge.

    Words are columns. The last hidden unit is always 1, so its weights are what a group or a
    member scores whatever stands around it.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        cuts = np.cumsum([np.prod(s) for s in SHAPES])[:-1]
        self.parts = [w.reshape(s) for w, s in zip(np.split(self.weights, cuts), SHAPES)]

    @classmethod
    def untrained(cls, totals: np.ndarray) -> WindowNetwork:
        """Predicts every cell by its share of the corpus, of which ``totals`` holds the words per cell."""
        random = np.random.default_rng(1)
        cells = totals.reshape(GROUPS, MEMBERS) + 1.0
        parts = [random.normal(0, 0.3, SHAPES[0]), random.normal(0, SHAPES[1][1] ** -0.5, SHAPES[1]),
                 *(np.zeros(s) for s in SHAPES[2:])]
        parts[3][:, -1] = np.log(cells.sum(axis=1) / cells.sum())
        parts[4][:, :, -1] = np.log(cells / cells.sum(axis=1, keepdims=True))
        return cls(np.concatenate([p.ravel() for p in parts]))

    def _forward(self, around: np.ndarray, group: np.ndarray) -> tuple:
        """What is read, the hidden layer, the probabilities of all groups and of the members of each
        word's own ``group``, which must ascend, and the range of words of each group."""
        table, into, shift, out, inner = self.parts
        read = table.take(around, axis=0).reshape(len(around), -1)
        hidden = np.ones((HIDDEN + 1, len(around)), dtype=np.float32)
        np.tanh(into @ read.T + shift, out=hidden[:-1])
        ends = np.searchsorted(group, np.arange(GROUPS + 1)).tolist()
        ranges = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        members = np.empty((MEMBERS, len(around)), dtype=np.float32)
        for g, words in ranges:
            members[:, words] = inner[g] @ hidden[:, words]
        return read, hidden, _softmax(out @ hidden), _softmax(members), ranges

    def log_probabilities(self, around: np.ndarray, cells: np.ndarray) -> np.ndarray:
        order, group, member = _by_group(cells)
        _, _, groups, members, _ = self._forward(around[order], group)
        at, found = np.arange(len(cells)), np.empty(len(cells))
        found[order] = np.log(np.maximum(groups[group, at], 1e-30)) + np.log(np.maximum(members[member, at], 1e-30))
        return found

    def gradients(self, around: np.ndarray, cells: np.ndarray) -> list[np.ndarray]:
        """How the mean negative log-probability of ``cells`` changes with each weight."""
        order, group, member = _by_group(cells)
        around, at = around[order], np.arange(len(cells))
        _, into, _, out, inner = self.parts
        read, hidden, groups, members, ranges = self._forward(around, group)
        groups[group, at] -= 1
        members[member, at] -= 1
        back, d_inner = out[:, :-1].T @ groups, np.zeros_like(inner)
        for g, words in ranges:
            d_inner[g] = members[:, words] @ hidden[:, words].T
            back[:, words] += inner[g, :, :-1].T @ members[:, words]
        back *= 1 - hidden[:-1] ** 2
        reads = (into.T @ back).reshape(2 * SIDE, EMBEDDING, -1)
        d_table = np.stack([np.bincount(around.T.ravel(), reads[:, i].ravel(), CELLS + 1) for i in range(EMBEDDING)], 1)
        steps = [d_table, back @ read, back.sum(axis=1), groups @ hidden.T, d_inner]
        return [(s / np.float32(len(cells))).astype(np.float32, copy=False) for s in steps]

    def learn(self, around: np.ndarray, cells: np.ndarray, memory: np.ndarray, rate: float = 0.05) -> None:
        """One step of AdaGrad; ``memory`` holds the summed squares of earlier gradients."""
        step = np.concatenate([g.ravel() for g in self.gradients(around, cells)])
        memory += step * step
        step /= np.sqrt(memory + np.float32(1e-8))
        step *= np.float32(rate)
        self.weights -= step


def _by_group(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of ``cells`` by group, and their groups and members in that order."""
    group = (cells // MEMBERS).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    return order, group[order], (cells % MEMBERS)[order]


def windows(cells: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with edges between them, and where each word stands there."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(cells)) + SIDE * (text + 1)
    line = np.full(len(cells) + SIDE * (len(lengths) + 1), CELLS, dtype=np.int64)
    line[at] = cells
    return line, at


def neighbours(line: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.stack([line[at + s] for s in range(-SIDE, SIDE + 1) if s], axis=1)


def word_cells(counts: DataFrame) -> DataFrame:
    """Adds ``cell`` to ``word`` and ``total``: by rank for the commonest words, by ending for the others."""
    common = counts.orderBy(F.desc("total"), "word").limit(COMMON).select(F.xxhash64("word").alias("key")).collect()
    ranks = counts.sparkSession.createDataFrame([(r["key"], i) for i, r in enumerate(common)], "key long, rank int")
    ending = F.pmod(F.xxhash64(F.substring(F.lower("word"), -2, 2)), F.lit(CELLS - COMMON)) + COMMON
    return (counts.join(F.broadcast(ranks), F.xxhash64("word") == F.col("key"), "left")  # at most COMMON rows
            .select("word", "total", F.coalesce("rank", ending).cast("int").alias("cell")))


def celled_blocks(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The documents in blocks as packed word ``cells``, with each text's ``shares``: the summed
    log-shares of its words in their cells, counted over the whole corpus. Then all words per cell."""
    blocks = saved(word_blocks(docs), "words")
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "times")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    counts = word_cells(saved(words.groupBy("word").agg(F.sum("times").alias("total")), "word-counts"))
    totals = np.zeros(CELLS)
    for cell, total in counts.groupBy("cell").agg(F.sum("total")).collect():  # one row per cell
        totals[cell] = total

    def share(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row, known = block.iloc[0], known.sort_values("place")
        cells = known["cell"].to_numpy()
        shares = np.log(known["total"].to_numpy() / totals[cells])
        places, ends = unpacked_places(row["places"]), np.cumsum(row["lengths"])
        summed = np.concatenate([[0], np.cumsum(shares[places])])
        return pd.DataFrame({"doc_ids": [row["doc_ids"]], "lengths": [row["lengths"]],
                             "shares": [summed[ends] - summed[ends - row["lengths"]]],
                             "cells": [packed_places(cells[places])]})

    known = words.drop("times").join(counts, "word").select(F.col("block").alias("of"), "place", "total", "cell")
    celled = blocks.drop("words", "times").groupBy("block").cogroup(known.groupBy("of")).applyInPandas(
        share, "doc_ids array<long>, lengths array<int>, shares array<double>, cells binary")
    return saved(celled, "word-cells"), totals


def train_network(blocks: DataFrame, totals: np.ndarray, rounds: int = 2) -> WindowNetwork:
    """One pass over all words, an equal part of them in each round."""
    network = WindowNetwork.untrained(totals)
    for turn in range(rounds):
        def learn(batches: Iterator[pd.DataFrame], turn: int = turn,
                  start: np.ndarray = network.weights) -> Iterator[pd.DataFrame]:
            own, seen = WindowNetwork(start.copy()), 0
            memory = np.zeros_like(start)
            for batch in batches:
                for cells, lengths in zip(batch["cells"], batch["lengths"]):
                    line, at = windows(unpacked_places(cells), lengths)
                    at = np.random.default_rng(turn).permutation(at[turn::rounds])
                    for i in range(0, len(at), BATCH):
                        own.learn(neighbours(line, at[i:i + BATCH]), line[at[i:i + BATCH]], memory)
                    seen += len(at)
            if seen:
                parts = np.array_split(own.weights.astype(float) * seen, GROUPS)
                yield pd.DataFrame({"part": range(GROUPS), "weights": parts, "seen": seen})

        def add(key: tuple[int], copies: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weights, seen = 0, 0
            for some in copies:
                weights, seen = weights + some["weights"].sum(), seen + some["seen"].sum()
            yield pd.DataFrame({"part": [key[0]], "weights": [weights / seen]})

        copies = blocks.select("cells", "lengths").mapInPandas(learn, "part int, weights array<double>, seen long")
        mean = copies.groupBy("part").applyInPandas(add, "part int, weights array<double>").toPandas()  # one network
        if len(mean):
            network = WindowNetwork(np.concatenate(mean.sort_values("part")["weights"].tolist()))
    return network


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and its mean ``per_word`` of every whole text.

    A null or empty text has no words, likelihood 0 and no mean. Repeated rows are all scored;
    an empty table gives an empty one.
    """
    blocks, totals = celled_blocks(docs)
    weights = train_network(blocks, totals).weights

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = WindowNetwork(weights)
        for batch in batches:
            for b in batch.itertuples():
                line, at = windows(unpacked_places(b.cells), b.lengths)
                found = np.concatenate([np.zeros(1), *(
                    network.log_probabilities(neighbours(line, at[i:i + BATCH]), line[at[i:i + BATCH]])
                    for i in range(0, len(at), BATCH))]).cumsum(dtype=float)
                ends = np.cumsum(b.lengths)
                yield pd.DataFrame({"doc_id": pd.array(b.doc_ids, dtype="Int64"), "n_words": b.lengths,
                                    "log_likelihood": found[ends] - found[ends - b.lengths] + b.shares})

    scored = blocks.mapInPandas(score, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The pseudo-likelihood of every document."""
    return pseudo_likelihood(read_table(spark, folder, "documents"))
