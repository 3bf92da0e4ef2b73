"""Audits of the raw demand table, which every load appends to and nothing truncates.

Distinct rows are counted by grouping on all nine columns first (NULLs group together),
then rolling the groups up; both steps aggregate partially before shuffling, so a
province refreshed very often costs only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import parse_month_code

RAW_COLUMNS = [f.name for f in schemas.RAW_TOURISM.fields]


def _distinct_rows(loads: DataFrame) -> DataFrame:
    return loads.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_loads(loads: DataFrame) -> DataFrame:
    """(load time, series) groups holding repeated rows."""
    out = (_distinct_rows(loads).groupBy("extracted_at", "serie_name")
           .agg(F.min("provincia").alias("provincia"),
                F.sum("_copies").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows")))
    return (out.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("duplicate_rows") > 0)
            .select("extracted_at", "serie_name", "provincia", "rows", "distinct_rows", "duplicate_rows"))


def load_history(loads: DataFrame) -> DataFrame:
    """One line per load: size, distinct rows, coverage and missing or suppressed values.

    Distinct provinces and series per load come from their own small distinct
    aggregates joined on the load time, rather than two distinct counts in one
    aggregate, which would expand every distinct row once per count.
    """
    month = parse_month_code("month")
    period = F.struct(F.col("year").alias("y"), month.alias("m"))
    per_load = (_distinct_rows(loads).groupBy("extracted_at")
                .agg(F.sum("_copies").cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"),
                     F.min(period).alias("_first"), F.max(period).alias("_last"),
                     F.sum(F.when(F.col("value").isNull(), F.col("_copies")).otherwise(0)).cast("bigint")
                     .alias("null_values"),
                     F.sum(F.when(F.col("secret").isNotNull(), F.col("_copies")).otherwise(0)).cast("bigint")
                     .alias("suppressed")))

    def distinct_per_load(column: str, name: str) -> DataFrame:
        return (loads.select("extracted_at", column).where(F.col(column).isNotNull()).distinct()
                .groupBy("extracted_at").agg(F.count(F.lit(1)).alias(name)))

    def label(c: str):
        return F.concat(F.col(f"{c}.y").cast("string"), F.lit("-"), F.lpad(F.col(f"{c}.m").cast("string"), 2, "0"))

    out = (per_load.join(distinct_per_load("provincia", "provinces"), "extracted_at", "left")
           .join(distinct_per_load("serie_name", "series"), "extracted_at", "left"))
    return out.select("extracted_at", "rows", "distinct_rows",
                      (F.col("rows") > F.col("distinct_rows")).alias("repeated"),
                      F.coalesce("provinces", F.lit(0)).alias("provinces"),
                      F.coalesce("series", F.lit(0)).alias("series"),
                      label("_first").alias("first_month"), label("_last").alias("last_month"),
                      "null_values", "suppressed")


def revision_audit(staged: DataFrame) -> DataFrame:
    """Per province, metric and month: the largest value (what the panel keeps) against
    the value of the latest load."""
    latest = F.max(F.struct(F.col("extracted_at").alias("t"), F.col("value").alias("v")))
    out = (staged.groupBy("province_name", "metric", "year", "month")
           .agg(F.count_distinct("extracted_at").alias("loads"),
                F.count(F.lit(1)).alias("rows"),
                F.max("value").alias("max_value"), latest.alias("_latest")))
    return out.select("province_name", "metric", "year", "month", "loads", "rows", "max_value",
                      F.col("_latest.t").alias("latest_at"), F.col("_latest.v").alias("latest_value"),
                      (F.col("max_value") == F.col("_latest.v")).alias("max_is_latest"))


def download_impact(staged_loads: DataFrame, staged_download: DataFrame, weather: DataFrame) -> DataFrame:
    """Monthly figures that a download adds or raises over all earlier loads.

    The largest revision wins, so a figure never falls. ``in_panel`` tells whether the month has
    a weather row, without which the panel lacks the figure. One aggregate gives both values.
    """
    keys = ["province_name", "year", "month"]
    names = F.create_map(*[F.lit(x) for pair in schemas.METRIC_COLUMNS for x in pair])
    both = (staged_loads.withColumn("old", F.col("value"))
            .unionByName(staged_download.withColumn("old", F.lit(None).cast(schemas.MEASURE_DECIMAL))))
    figures = (both.groupBy(*keys, F.element_at(names, F.col("metric")).alias("metric"))
               .agg(F.max("old").alias("old_value"), F.max("value").alias("new_value"))
               .where(F.col("metric").isNotNull() & ~F.col("new_value").eqNullSafe(F.col("old_value"))))
    covered = weather.select(*keys).distinct().withColumn("covered", F.lit(True))
    return figures.join(covered, keys, "left").select(
        *keys, "metric", "old_value", "new_value",
        F.when(F.col("old_value").isNull(), F.lit("added")).otherwise(F.lit("raised")).alias("change"),
        F.coalesce("covered", F.lit(False)).alias("in_panel"))


def revisions_by_age(staged: DataFrame) -> DataFrame:
    """How much demand figures of each age were still revised in later loads.

    ``staged`` are staged rows with ``serie_name``; a figure is a series' value for one month. Its
    values from earlier loads, but for zeros, are compared with the latest one. Age is counted in
    calendar months from the figure's month to that of the load. Repeated rows count once; of two
    values that a figure has in one load, the larger is the final one.
    """
    figure = ["serie_name", "metric", "year", "month"]
    latest = F.max(F.struct("extracted_at", "value")).over(Window.partitionBy(*figure))
    values = staged.select(*figure, "extracted_at", "value").distinct().withColumn("last", latest)
    value, final = F.col("value").cast("double"), F.col("last.value").cast("double")
    age = 12 * (F.year("extracted_at") - F.col("year")) + F.month("extracted_at") - F.col("month")
    compared = values.where((F.col("extracted_at") < F.col("last.extracted_at")) & (F.col("value") != 0)).select(
        "metric", age.cast("int").alias("age"), (100 * (final - value) / value).alias("change"),
        (F.col("value") != F.col("last.value")).cast("int").alias("revised"))
    return compared.groupBy("metric", "age").agg(
        F.count(F.lit(1)).alias("compared"), F.avg("change").alias("mean_change_pct"),
        F.avg(F.abs("change")).alias("mean_abs_change_pct"), (100 * F.avg("revised")).alias("revised_pct"))
