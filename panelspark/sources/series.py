"""Downloaded demand series: ``{COD, Nombre, Data[]}`` rows, one per series.

A series belongs to a province when its name starts with the province name followed by
a dot, compared exactly. Province names never contain a dot, so the text before the
first dot must equal a province name: an equi-join replaces a prefix search per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas

# Metric codes and the literal, case-sensitive name fragments that select each. The
# first metric whose fragment occurs in the series name wins.
METRIC_RULES = (
    ("viajeros", ("Viajeros. Total.", "Viajero. Total categorías. Total.")),
    ("pernoctaciones", ("Pernoctaciones. Total.", "Pernoctaciones. Total categorías. Total.")),
)

KEPT, NO_PROVINCE, NO_METRIC = "kept", "no_province", "no_metric"


def read_series_json(spark: SparkSession, path: str) -> DataFrame:
    """A landed download (a JSON array of series) read with the declared nested schema."""
    return spark.read.schema(schemas.SERIES).option("multiLine", True).json(path)


def classify_metric(name: Column, rules=METRIC_RULES) -> Column:
    """Metric code of a series name, or NULL when no rule matches."""
    expr = None
    for code, fragments in rules:
        cond = None
        for fragment in fragments:
            hit = name.contains(fragment)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def validated_names(mapping: DataFrame) -> DataFrame:
    """Distinct province names of the mapping; a name with a dot fails the query."""
    name = F.col("province_name")
    checked = F.when(name.contains("."), F.raise_error(
        F.concat(F.lit("province name contains a dot: "), name))).otherwise(name)
    return mapping.select(checked.alias("province_name")).where(F.col("province_name").isNotNull()).distinct()


def classify_series(series: DataFrame, mapping: DataFrame, rules=METRIC_RULES) -> DataFrame:
    """Every series with its matched province and metric, outcome and observation count."""
    names = validated_names(mapping).withColumnRenamed("province_name", "_province")
    prefix = F.when(F.col("Nombre").contains("."), F.substring_index(F.col("Nombre"), ".", 1))
    matched = series.withColumn("_prefix", prefix).join(
        names, F.col("_prefix") == F.col("_province"), "left")
    metric = classify_metric(F.col("Nombre"), rules)
    outcome = (F.when(F.col("_province").isNull(), F.lit(NO_PROVINCE))
               .when(metric.isNull(), F.lit(NO_METRIC)).otherwise(F.lit(KEPT)))
    return matched.select(
        "COD", "Nombre",
        F.col("_province").alias("province_name"),
        F.when(outcome == KEPT, metric).alias("metric"),
        outcome.alias("outcome"),
        F.when(F.col("Data").isNull(), F.lit(0)).otherwise(F.size("Data")).cast("int").alias("observations"),
        "Data")


def flatten_series(classified: DataFrame, extracted_at: Column) -> DataFrame:
    """Raw demand rows: one per observation of every kept series (none for NULL or empty Data)."""
    kept = classified.where(F.col("outcome") == KEPT)
    return (kept.select("Nombre", "province_name", "metric", F.explode("Data").alias("d"))
            .select(F.col("Nombre").alias("serie_name"),
                    F.col("province_name").alias("provincia"),
                    "metric",
                    F.col("d.Anyo").cast("int").alias("year"),
                    F.col("d.T3_Periodo").alias("month"),
                    F.col("d.Fecha").alias("date"),
                    F.col("d.Valor").cast("double").alias("value"),
                    F.col("d.Secreto").cast("boolean").alias("secret"),
                    extracted_at.cast("timestamp_ntz").alias("extracted_at")))
