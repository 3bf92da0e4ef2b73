"""What each of several filters removes, in every order in which they could be applied.

Documents are counted by the set of filters they fail, which is all that matters from then on.
For every coalition of filters the number of documents that it removes together is a game; its
Hart-Mas-Colell potential follows from smaller coalitions, and a filter's Shapley value is the
potential of all filters minus the potential without it. Steps of an order are differences
between the coalitions before and after.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import saved
from panelspark.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["documents", "good", "toxic"]
OUTPUT_ROWS = 100_000


def text_failures(text: Column) -> dict[str, Column]:
    """Short, repetitive, shouting and marked-up texts."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (a bit for each filter, A the lowest), ``good`` and ``toxic`` of every document.

    Filter E fails copies: texts that a document with a smaller id has too. Rows without an id
    are no copies and have none. A document labelled twice has what any of its labels says.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text).values()
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))
    read = saved(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("failed"),
                             F.unhex(F.sha2(text, 256)).alias("digest")), "failed-filters")
    copied = read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return (read.join(copied, "digest", "left")
            .select("doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(failures)).otherwise(0)).alias("failed"))
            .join(marks, "doc_id", "left").select(
                "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))


def potential(removed: np.ndarray, filters: int) -> np.ndarray:
    """The potential of every coalition in every row of ``removed``, times the number of orders.

    A coalition's potential is what it removes plus the potentials without one of its members,
    divided by its size. Times the number of orders, all of them are whole numbers.
    """
    found = np.zeros_like(removed)
    for coalition in range(1, removed.shape[1]):
        members = [1 << i for i in range(filters) if coalition >> i & 1]
        found[:, coalition] = (factorial(filters) * removed[:, coalition]
                               + sum(found[:, coalition ^ m] for m in members)) // len(members)
    return found


def audit_filters(failed: DataFrame, names: str) -> DataFrame:
    """A row for each part, order of the filters and step in it.

    ``failed`` has ``part``, ``failed`` (a bit for each of ``names``, the first the lowest),
    ``good`` and ``toxic``. Returns ``part``, ``filter_order``, ``step`` (from 1), ``filter`` and
    counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing the
    filter but removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (among the removed), and ``shapley`` (removed by the filter over all orders).
    An empty table has no parts, so it gives no rows.
    """
    size, everything = len(names), (1 << len(names)) - 1
    orders = list(permutations(range(size)))
    at = np.array([[sum(1 << i for i in order[:step]) for step in range(size + 1)] for order in orders])
    before, after, own = at[:, :-1].ravel(), at[:, 1:].ravel(), np.array(orders).ravel()
    sets = np.arange(everything + 1)
    hit = (sets[:, None] & sets[None, :]) != 0  # which coalitions remove a document that fails these filters
    labels = {"filter_order": np.repeat(["".join(names[i] for i in o) for o in orders], size),
              "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)), "filter": np.array(list(names))[own]}

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 1 + OUTPUT_ROWS // len(own)):
                batch = whole.iloc[start:start + 1 + OUTPUT_ROWS // len(own)]
                held = np.zeros((len(COUNTS), len(batch), everything + 1), dtype=np.int64)
                for row, counts in enumerate(batch["counts"]):
                    for entry in counts:
                        held[:, row, entry["failed"]] = [entry[c] for c in COUNTS]
                removed = held @ hit.astype(np.int64)
                here = removed[:, :, after] - removed[:, :, before]
                fails = held[0] @ hit[:, 1 << np.arange(size)].astype(np.int64)
                levels = potential(removed[0], size)
                shapley = levels[:, [everything]] - levels[:, everything ^ (1 << np.arange(size))]
                columns = {"kept": held[0].sum(axis=1, keepdims=True) - removed[0][:, after], "removed": here[0],
                           "redundant": fails[:, own] - here[0], "unique_fails": held[0][:, 1 << own],
                           "good_lost": here[1], "toxic_lost": here[2], "shapley": shapley[:, own]}
                yield pd.DataFrame({"part": np.repeat(batch["part"].to_numpy(), len(own)),
                                    **{name: np.tile(column, len(batch)) for name, column in labels.items()},
                                    **{name: column.ravel() for name, column in columns.items()}})

    counted = failed.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("counts"))  # 32 at most
    numbers = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
                                              "shapley"))
    return parts.mapInPandas(steps, f"part string, filter_order string, step int, filter string, {numbers}")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters on the documents of each source, in all 120 orders."""
    return audit_filters(failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")), "ABCDE")
