"""Provinces grouped by the shape of their tourist year, whatever their size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.workspace import checkpoint_root

STARTS = 8  # k-means can end in a poor grouping; the best of several starts is kept


def year_shapes(profile: DataFrame) -> DataFrame:
    """``shape``: each calendar month's share of a province's mean year, January first.

    Provinces whose months do not add up to more than 0 have none. Shares are rounded to 12
    digits, so that provinces that differ in size alone have equal shapes.
    """
    total = F.sum("mean_value")
    months = [F.sum(F.when(F.col("month") == m, F.col("mean_value")).otherwise(0.0)) for m in range(1, 13)]
    return (profile.groupBy("province_name").agg(total.alias("total"), F.array(*months).alias("months"))
            .where(F.col("total") > 0)
            .select("province_name", F.transform("months", lambda v: F.round(v / F.col("total"), 12)).alias("shape")))


def best_centres(shapes: DataFrame, k: int, starts: int) -> list[list[float]]:
    """At most ``k`` centres; the shapes themselves where there are no more than ``k`` different ones."""
    different = [row["shape"] for row in shapes.select("shape").distinct().limit(k + 1).collect()]
    if len(different) <= k:
        return different
    vectors = shapes.select(array_to_vector("shape").alias("features"))
    fits = [KMeans(k=k, seed=seed, maxIter=300, tol=0.0).fit(vectors) for seed in range(1, starts + 1)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return [centre.tolist() for centre in best.clusterCenters()]


def province_segments(profile: DataFrame, k: int = 5, starts: int = STARTS) -> DataFrame:
    """The segment of every province, its distance from the segment's mean shape, and the segment's size.

    Segments are numbered by size, the largest first. ``profile`` holds the mean demand of every
    calendar month per province.
    """
    checkpoint_root(profile.sparkSession)
    shapes = year_shapes(profile).checkpoint()
    centres = best_centres(shapes, k, starts)
    if not centres:
        return shapes.select("province_name", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"),
                             F.lit(0).cast("long").alias("provinces"))

    def distance(centre):
        return F.sqrt(F.aggregate(F.zip_with("shape", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                                  lambda total, v: total + v))

    nearest = F.array_min(F.array(*[F.struct(distance(F.array(*map(F.lit, centre))).alias("d"), F.lit(i).alias("i"))
                                    for i, centre in enumerate(centres)]))
    placed = shapes.withColumn("found", nearest["i"])
    sizes = placed.groupBy("found").agg(
        F.count(F.lit(1)).alias("provinces"), F.array(*[F.avg(F.col("shape")[m]) for m in range(12)]).alias("centre"))
    # one row per segment
    numbered = sizes.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("provinces"), "found")))
    return placed.join(numbered, "found").select("province_name", "segment", distance(F.col("centre")).alias("distance"),
                                                 "provinces")
