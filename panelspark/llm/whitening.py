"""Whitening of embeddings with shifted CholeskyQR.

The centred vectors A are orthogonalised by passes over the data: each pass adds up the small
matrix of inner products of the current columns, takes its Cholesky factor (with a shift, so
that dimensions which depend on each other don't stop it) and divides the columns by it. The
factors compose to R with A = Q R and Q orthonormal, so A and R have the same singular values
and right singular vectors: the principal components and their variances.

Only sums of one number per pair of dimensions leave the tasks, added up by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import saved
from panelspark.sources.tables import read_table

PASSES = 6
ORTHONORMAL = 1e-13
FLAT = 1e-12  # a component whose deviation is below this share of the largest has none of its own
OUTPUT_ROWS = 1_000


def whole_numbers(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``: floor(``scale`` * component) + ``offset`` for each component.

    Vectors that are null, empty or hold a null or non-finite component are left out. Shorter
    vectors are filled up with zero components.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    usable = embeddings.where((F.size(v) > 0) & finite)
    x = F.transform(v, lambda c: F.floor(c.cast("double") * scale) + offset)
    found = saved(usable.select("vec_id", x.alias("x")), "whole-vectors")
    longest = found.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(offset).cast("long"), F.lit(longest) - F.size("x"))
    return found.select("vec_id", F.concat("x", missing).alias("x"))


@dataclass(frozen=True)
class Centre:
    """The exact mean of all vectors: ``sums`` / ``n``."""

    n: int
    sums: tuple[int, ...]

    def rows(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; whole numbers are subtracted before anything is rounded."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sums over dimensions of (n * x - sums)^2, exactly; null where 64 bits can't hold one."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n for s in self.sums], dtype=np.int64)
        about = (self.rows(x) ** 2).sum(axis=1) * float(self.n) ** 2
        exact = (((x - whole) * self.n - rest) ** 2).sum(axis=1)
        return [e if a < 9e18 else None for e, a in zip(exact.tolist(), about.tolist())]


def divided(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by substitution."""
    for r in factors:
        columns = np.empty(rows.shape[::-1])
        for j in range(len(r)):
            columns[j] = (rows[:, j] - r[:j, j] @ columns[:j]) / r[j, j]
        rows = columns.T
    return rows


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def inner_products(vectors: DataFrame, columns: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The inner products of all pairs of columns that ``columns`` makes of the vectors ``x``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = columns(_matrix(batch))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "part": total[i, j]})

    sums = (vectors.mapInArrow(add, "i int, j int, part double").groupBy("i", "j")
            .agg(F.sum("part").alias("part")).toPandas())  # one row to a pair of dimensions
    out = np.zeros((sums["i"].max() + 1,) * 2)
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["part"]
    return out


def column_sums(vectors: DataFrame) -> Centre | None:
    """How many vectors there are and the exact sum of every dimension; None for no vectors."""
    sums = (vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("total"), F.count("x").alias("n")).orderBy("at").collect())
    return Centre(sums[0]["n"], tuple(r["total"] for r in sums)) if sums else None


def cholesky(products: np.ndarray) -> np.ndarray:
    """An upper triangular R with R'R = ``products``, shifted as far as rounding makes it needed."""
    shift = len(products) * np.finfo(float).eps * np.trace(products)
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift *= 10


def triangular_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """R with the singular values and right singular vectors of the centred vectors."""
    factors: list[np.ndarray] = []
    composed = np.eye(len(centre.sums))
    for turn in range(PASSES):
        products = inner_products(vectors, lambda x: divided(centre.rows(x), factors))
        if turn == PASSES - 1 or np.abs(products - np.eye(len(products))).max() < ORTHONORMAL or not products.any():
            break
        factors = [*factors, cholesky(products)]
        composed = factors[-1] @ composed
    # what the last columns still lack in orthonormality belongs to R
    value, vector = np.linalg.eigh(products)
    return np.sqrt(np.maximum(value, 0))[:, None] * vector.T @ composed


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's coordinates on the principal components, scaled to variance 1.

    ``vectors`` has ``vec_id`` and whole numbers ``x``, all of one length. Returns a row per
    vector and component (from 1, by falling variance; at most ``components``): ``n``,
    ``deviation`` (n^2 times the squared distance from the mean, exactly; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the results is from the identity, the same in all rows).
    Repeated vectors count as often as they occur. Components without variance are left out,
    so equal vectors, a single one and an empty table give no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    centre = column_sums(vectors)
    scales = directions = np.zeros(0)
    if centre:
        _, scales, directions = np.linalg.svd(triangular_factor(vectors, centre))
    kept = min(components, int((scales > FLAT * scales.max(initial=0)).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    variance = scales ** 2 / centre.n
    explained = variance[:kept] / variance.sum()
    directions = directions[:kept]
    upward = np.sign(directions[np.arange(kept), np.abs(directions).argmax(axis=1)])
    turn = (directions * upward[:, None]).T / np.sqrt(variance[:kept])
    found = inner_products(vectors, lambda x: centre.rows(x) @ turn) / centre.n
    error = float(np.abs(found - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, OUTPUT_ROWS):
                batch = whole.slice(start, OUTPUT_ROWS)
                x, rows = _matrix(batch), batch.num_rows
                place = pa.array(np.repeat(np.arange(rows), kept))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(place), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, centre.n)), pa.array(centre.deviations(x), pa.int64()).take(place),
                    pa.array((centre.rows(x) @ turn).ravel()), pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * kept, error))], names=[c.split()[0] for c in schema.split(", ")])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 strongest components."""
    return whiten(whole_numbers(read_table(spark, folder, "embeddings")))
