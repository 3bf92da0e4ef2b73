"""Exact top-k search by inner product with MaxScore.

Each dimension of a query is a term with a posting list: the vectors that are not zero
there. The most a term can add to any score in a shard is known. Once k results are found,
the terms with the smallest bounds, as long as their sum stays below the k-th score, are
non-essential: a vector that occurs in none of the other lists can't get in. Only the
essential lists are traversed; the rest is looked up term by term for vectors that can still
reach the k-th score. Shards are searched apart and their results merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tables import saved
from panelspark.sources.tables import read_table

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
BLOCK_ROWS = 4_096


class Shard:
    """Part of the vectors, as posting lists over blocks in ascending order of id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.blocks = [(ids[i:i + BLOCK_ROWS], np.ascontiguousarray(vectors[i:i + BLOCK_ROWS].T))
                       for i in range(0, len(ids), BLOCK_ROWS)]
        self.most, self.least = vectors.max(axis=0, initial=0), vectors.min(axis=0, initial=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to smaller ids."""
        bounds = np.maximum(query * self.most, query * self.least)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-bounds[terms], kind="stable")]
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what terms from here on can add
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=query.dtype)
        for block_ids, lists in self.blocks:
            # later ids lose ties, so with k results only a higher score gets in
            beat = scores[-1] if len(ids) == k else None
            essential = len(terms) if beat is None else int(np.argmax(rest <= beat))
            sums = query[terms[:essential]] @ lists[terms[:essential]]
            left = np.flatnonzero(block_ids != query_id)
            for at in range(essential, len(terms)):
                left = left[sums[left] + rest[at] > beat]
                sums[left] += query[terms[at]] * lists[terms[at], left]
            if beat is not None:
                left = left[sums[left] > beat]
            ids, scores = np.append(ids, block_ids[left]), np.append(scores, sums[left])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids, scores


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as rows, in the cheapest type that keeps every inner product exact."""
    parts = [np.frombuffer(r, dtype="<i8") for r in rows]
    matrix = np.zeros((len(parts), max(map(len, parts), default=0)), dtype=np.int64)
    for row, part in zip(matrix, parts):
        row[:len(part)] = part
    return matrix


def _search_shard(k: int, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` best of one shard for each query of one block."""
    def prepared(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_values(["vec_id", "codes"]).drop_duplicates("vec_id")
        return rows["vec_id"].to_numpy(dtype=np.int64), _matrix(rows["codes"])

    columns = ["query_id", "vec_id", "score"]
    if vectors.empty or queries.empty:
        return pd.DataFrame(columns=columns, dtype="int64")
    (ids, matrix), (query_ids, asked) = prepared(vectors), prepared(queries)
    width = max(matrix.shape[1], asked.shape[1])
    matrix, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, asked))
    largest = width * float(np.abs(matrix).max(initial=0)) * float(np.abs(asked).max(initial=0))
    exact = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    shard = Shard(ids, matrix.astype(exact))
    found = [(q, *shard.best(q, query, k)) for q, query in zip(query_ids, asked.astype(exact))]
    return pd.DataFrame({"query_id": np.repeat(query_ids, [len(i) for _, i, _ in found]),
                         "vec_id": np.concatenate([i for _, i, _ in found]),
                         "score": np.concatenate([s for _, _, s in found]).astype(np.int64)})


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``codes``: floor(``scale`` * component) as packed 64-bit integers.

    Rows without id, and vectors that are null, empty or hold a null or non-finite component,
    are left out.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vec_id": batch["vec_id"], "codes": [
                np.asarray(c, dtype="<i8").tobytes() for c in batch["codes"]]})

    limit = F.lit(float("inf"))
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
    return usable.select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("codes")) \
        .mapInPandas(pack, "vec_id long, codes binary")


def top_k(vectors: DataFrame, asked: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each
    row that ``asked`` selects, all other rows being candidates.

    ``vectors`` has ``vec_id`` and ``codes``. Each block of queries meets each shard once.
    Rows that share an id count as one vector, the smallest; a shorter vector is zero where
    it has no component.
    """
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(k, rows, queries)

    vectors = saved(vectors, "vectors")
    queries = vectors.where(asked)
    shards, blocks = 1 + vectors.count() // SHARD_ROWS, 1 + queries.count() // QUERY_ROWS
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = vectors.withColumn("shard", shard).withColumn("block", every(blocks))
    sent = queries.withColumn("block", block).withColumn("shard", every(shards))
    found = held.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20."""
    return top_k(whole_vectors(read_table(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0)
