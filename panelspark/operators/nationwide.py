"""One answer for all provinces: the effect of weather on demand, season and nationwide swings held fixed.

Logarithms of demand are fitted on all measures together with a constant for every province's
calendar month and one for every month of the calendar. Spark takes the province constants out
with a window over one province's Januaries, say, and sums squares and products. What reaches the
driver is bounded by the calendar and the number of measures, however many provinces there are.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators.correlation import SHOCK_YEARS, WEATHER_MEASURES
from panelspark.workspace import checkpoint_root

SAME_MONTHS = ("metric", "province_name", "month")
RESULT = "metric string, measure string, effect_pct double, std_error double, rows bigint, provinces bigint"


def usable_rows(panel: DataFrame, measures, metrics, exclude_years) -> DataFrame:
    """Every row with all measures, once per metric above 0: the measures and the metric's logarithm ``y``."""
    known = panel.where(~F.col("year").isin(*exclude_years)).dropna(subset=list(measures))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                 for m in metrics])).alias("d")
    return (known.select("province_name", "year", "month", *[F.col(c).cast("double").alias(c) for c in measures], values)
            .where(F.col("d.v") > 0).select("*", "d.metric", F.log("d.v").alias("y")).drop("d"))


def year_constants(centred: DataFrame, columns: list[str]) -> pd.DataFrame:
    """The constants of every month of the calendar in a fit of each column, province constants taken out."""
    years = F.collect_list("year").over(Window.partitionBy(*SAME_MONTHS))
    shared = (centred.select("metric", "month", "year", years.alias("years"))
              .select("metric", "month", "year", (1 / F.size("years")).alias("part"), F.explode("years").alias("other"))
              .groupBy("metric", "month", "year", "other").agg(F.sum("part").alias("shared")).toPandas())
    sums = (centred.groupBy("metric", "month", "year")
            .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in columns]).toPandas())
    found = []
    for (metric, month), part in sums.groupby(["metric", "month"]):
        part = part.sort_values("year").reset_index(drop=True)
        pairs = shared[(shared.metric == metric) & (shared.month == month)]
        common = pairs.pivot(index="year", columns="other", values="shared").reindex(
            index=part.year, columns=part.year).fillna(0.0).to_numpy()
        fit = np.linalg.lstsq(np.diag(part.rows.to_numpy(float)) - common, part[columns].to_numpy(float), rcond=1e-12)
        found.append(part[["metric", "month", "year"]].join(pd.DataFrame(fit[0], columns=[f"_{c}" for c in columns])))
    return pd.concat(found)


def less_mean(column: Column) -> Column:
    return column - F.avg(column).over(Window.partitionBy(*SAME_MONTHS))


def nationwide_effect(panel: DataFrame, measures=WEATHER_MEASURES, metrics=schemas.PANEL_METRICS,
                      exclude_years=SHOCK_YEARS) -> DataFrame:
    """``effect_pct``: by how many percent demand moves with one unit more of a measure.

    ``std_error`` allows for months of one province being alike. Both are null for a metric whose
    rows do not tell all measures apart. Every metric has a row per measure, without data too.
    """
    spark, n = panel.sparkSession, len(measures)
    columns = [*measures, "y"]
    rows = usable_rows(panel, measures, metrics, exclude_years)
    centred = rows.select(*SAME_MONTHS, "year", *[less_mean(F.col(c)).alias(c) for c in columns],
                          *[F.col(c).alias(f"{c}_given") for c in measures])
    empty = [(metric, measure, None, None, 0, 0) for metric in metrics for measure in measures]
    if rows.isEmpty():
        return spark.createDataFrame(empty, RESULT)
    constants = spark.createDataFrame(year_constants(centred, columns))
    left = centred.join(constants, ["metric", "month", "year"]).select(
        *SAME_MONTHS, *[(F.col(c) - less_mean(F.col(f"_{c}"))).alias(c) for c in columns],
        *[f"{c}_given" for c in measures])
    products = {f"p{i}_{j}": F.sum(F.col(columns[i]) * F.col(columns[j]))
                for i, j in itertools.combinations_with_replacement(range(n + 1), 2)}
    given = {f"g{i}": F.sum(F.col(f"{c}_given") ** 2) for i, c in enumerate(measures)}
    checkpoint_root(spark)
    provinces = left.groupBy("metric", "province_name").agg(
        F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in (products | given).items()]).checkpoint()
    totals = provinces.groupBy("metric").agg(F.count(F.lit(1)).alias("provinces"), F.sum("rows").alias("rows"),
                                             *[F.sum(c).alias(c) for c in (*products, *given)]).collect()
    found = {(metric, measure): (metric, measure, *rest) for metric, measure, *rest in empty}
    for total in totals:
        full = np.array([[total[f"p{min(i, j)}_{max(i, j)}"] for j in range(n + 1)] for i in range(n + 1)])
        effect, error = fitted(full, np.array([total[f"g{i}"] for i in range(n)]),
                               provinces.where(F.col("metric") == total["metric"]))
        for i, measure in enumerate(measures):
            found[total["metric"], measure] = (total["metric"], measure, effect[i], error[i], total["rows"],
                                               total["provinces"])
    return spark.createDataFrame(list(found.values()), RESULT)


def fitted(products: np.ndarray, given: np.ndarray, provinces: DataFrame) -> tuple[list, list]:
    """Effects and their standard errors in percent, from the summed products of what the constants leave."""
    n = len(given)
    own = np.diag(products)[:n]
    if (own <= 1e-20 * given).any():  # the constants explain a measure fully
        return [None] * n, [None] * n
    scale = np.sqrt(own)
    alike = products[:n, :n] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < 1e-10:
        return [None] * n, [None] * n
    inverse = np.linalg.inv(alike) / np.outer(scale, scale)
    effect = inverse @ products[:n, n]
    pulls = [F.col(f"p{i}_{n}") - sum(F.col(f"p{min(i, j)}_{max(i, j)}") * float(effect[j]) for j in range(n))
             for i in range(n)]
    sums = provinces.select(*[p.alias(f"u{i}") for i, p in enumerate(pulls)]).agg(
        *[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i in range(n) for j in range(n)]).first()
    spread = inverse @ np.array(sums, float).reshape(n, n) @ inverse
    return (100 * effect).tolist(), (100 * np.sqrt(np.maximum(np.diag(spread), 0))).tolist()
