"""Headline figures of the panel: yearly KPIs, province summaries, the region hierarchy,
temperature extremes, the analysis domains and slices.

Every figure is computed for all years (and both metrics) at once; choosing a year or a
province is a filter on the result. The year-over-year step joins a year with year - 1
by value, so a missing year counts as empty instead of being replaced by an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import round_half_even
from panelspark.operators.ranking import global_position


def _metric_rows(panel: DataFrame, metrics=schemas.PANEL_METRICS, extra=()) -> DataFrame:
    """Each panel row once per metric: ``metric`` and its ``value``."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                  for m in metrics]))
    return (panel.select("year", "ccaa", "province_name", "avg_temp", *extra, stacked.alias("_m"))
            .select("year", "ccaa", "province_name", "avg_temp", *extra,
                    F.col("_m.metric").alias("metric"), F.col("_m.value").alias("value")))


def yearly_totals(panel: DataFrame, metrics=schemas.PANEL_METRICS) -> DataFrame:
    """Per year and metric: total (0 when all NULL), national temperature (mean of
    province means), distinct provinces and rows."""
    per_province = (_metric_rows(panel, metrics)
                    .groupBy("year", "metric", "province_name")
                    .agg(F.sum("value").alias("_total"), F.avg("avg_temp").alias("_temp"),
                         F.count(F.lit(1)).alias("_rows")))
    return (per_province.groupBy("year", "metric")
            .agg(F.coalesce(F.sum("_total"), F.lit(0)).cast(schemas.TOTAL_DECIMAL).alias("total"),
                 F.avg("_temp").cast("double").alias("national_temp"),
                 F.count(F.lit(1)).alias("provinces"),
                 F.sum("_rows").cast("bigint").alias("rows")))


def year_over_year(totals: DataFrame) -> DataFrame:
    """Adds the change against calendar year - 1; a year without rows counts as zero.

    ``change_pct`` is 0 unless the prior total is above 0; the first year's temperature
    delta is its whole temperature.
    """
    prior = totals.select((F.col("year") + 1).alias("year"), "metric",
                          F.col("total").alias("prior_total"),
                          F.col("national_temp").alias("prior_temp"),
                          F.lit(True).alias("has_prior_year"))
    joined = totals.join(prior, ["year", "metric"], "left")
    prior_total = F.coalesce(F.col("prior_total"), F.lit(0).cast(schemas.TOTAL_DECIMAL))
    has_prior = F.coalesce(F.col("has_prior_year"), F.lit(False))
    change = F.when(prior_total > 0, 100.0 * (F.col("total") - prior_total).cast("double")
                    / prior_total.cast("double")).otherwise(F.lit(0.0))
    prior_temp = F.when(has_prior, F.col("prior_temp")).otherwise(F.lit(0.0))
    return joined.select(F.col("year").cast("int"), "metric", "total", "national_temp", "provinces",
                         "rows", has_prior.alias("has_prior_year"), change.alias("change_pct"),
                         (F.col("national_temp") - prior_temp).alias("temp_delta"))


def yearly_kpis(panel: DataFrame) -> DataFrame:
    return year_over_year(yearly_totals(panel)).where(F.col("year").isNotNull())


def approx_yearly_coverage(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct provinces per year."""
    return (panel.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("province_name", rsd).cast("bigint").alias("approx_provinces"))
            .select(F.col("year").cast("int"), "rows", "approx_provinces"))


def province_summary(panel: DataFrame, metrics=schemas.PANEL_METRICS) -> DataFrame:
    """Per year, region, province and metric: total (0 when all NULL), mean temperature
    rounded to one decimal with ties to even (from an exact decimal mean), months."""
    temp = F.col("avg_temp")
    exact_mean = F.sum(temp) / F.count(temp)
    return (_metric_rows(panel, metrics).groupBy("year", "ccaa", "province_name", "metric")
            .agg(F.coalesce(F.sum("value"), F.lit(0)).cast(schemas.TOTAL_DECIMAL).alias("total"),
                 round_half_even(exact_mean, 1).cast("double").alias("avg_temp"),
                 F.count(F.lit(1)).alias("months"))
            .select(F.col("year").cast("int"), "ccaa", "province_name", "metric", "total",
                    "avg_temp", "months"))


def hierarchy_rollup(summary: DataFrame) -> DataFrame:
    """Country, region and province rows per year and metric (grouping sets).

    A parent's temperature is the total-weighted mean of its provinces' rounded
    temperatures, over provinces with a temperature; NULL when their total is 0.
    A province keeps its own temperature.
    """
    has_temp = F.col("avg_temp").isNotNull()
    weighted = F.sum(F.when(has_temp, F.col("total").cast("double") * F.col("avg_temp")))
    weight = F.sum(F.when(has_temp, F.col("total").cast("double")))
    level_id = F.grouping_id()
    out = (summary.groupingSets([["year", "metric", "ccaa", "province_name"], ["year", "metric", "ccaa"],
                                 ["year", "metric"]], "year", "metric", "ccaa", "province_name")
           .agg(level_id.alias("_level"),
                F.sum("total").cast(schemas.TOTAL_DECIMAL).alias("total"),
                F.max("avg_temp").alias("_own"),
                F.when(weight != 0, weighted / weight).alias("_weighted")))
    level = (F.when(F.col("_level") == 0, F.lit("province"))
             .when(F.col("_level") == 1, F.lit("region")).otherwise(F.lit("country")))
    return out.select(F.col("year").cast("int"), "metric", level.alias("level"), "ccaa", "province_name",
                      "total",
                      F.when(F.col("_level") == 0, F.col("_own")).otherwise(F.col("_weighted"))
                      .alias("temperature"))


def temperature_extremes(summary: DataFrame) -> DataFrame:
    """Hottest and coldest province per year by rounded temperature; ties go to the first
    in (region, province) order."""
    rows = summary.where((F.col("metric") == "tourists") & F.col("avg_temp").isNotNull())
    out = rows.groupBy("year").agg(
        F.min(F.struct((-F.col("avg_temp")).alias("k"), "ccaa", "province_name")).alias("_hot"),
        F.min(F.struct(F.col("avg_temp").alias("k"), "ccaa", "province_name")).alias("_cold"))
    return out.select(F.col("year").cast("int"),
                      F.col("_hot.province_name").alias("hottest_province"),
                      F.col("_hot.ccaa").alias("hottest_ccaa"), (-F.col("_hot.k")).alias("hottest_temp"),
                      F.col("_cold.province_name").alias("coldest_province"),
                      F.col("_cold.ccaa").alias("coldest_ccaa"), F.col("_cold.k").alias("coldest_temp"))


def domains(panel: DataFrame) -> DataFrame:
    """Sorted years and provinces to choose from; the latest year is the default.

    Years are bounded by the calendar, so one small window numbers them; provinces grow
    with the data and are numbered by a distributed ranking.
    """
    years = panel.where(F.col("year").isNotNull()).select("year").distinct()
    latest = years.select(F.max("year")).scalar()
    years = years.select(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value"),
                         F.row_number().over(Window.orderBy("year")).cast("int").alias("position"),
                         (F.col("year") == latest).alias("is_default"))
    names = panel.where(F.col("province_name").isNotNull()).select("province_name").distinct()
    names = global_position(names, [F.asc("province_name")])
    names = names.select(F.lit("province").alias("kind"), F.col("province_name").alias("value"),
                         "position", F.lit(False).alias("is_default"))
    return years.unionByName(names)


def panel_slice(panel: DataFrame, metric: str = "tourists", year: int | None = None,
                province: str | None = None) -> DataFrame:
    """One year (default: the latest) and optionally one province, with one metric."""
    if metric not in schemas.PANEL_METRICS:
        raise ValueError(f"metric must be one of {schemas.PANEL_METRICS}")
    chosen = F.lit(year) if year is not None else panel.select(F.max("year")).scalar()
    rows = panel.where(F.col("year") == chosen)
    if province is not None:
        rows = rows.where(F.col("province_name") == F.lit(province))
    return rows.select("province_name", "ccaa", "year", "month", "avg_temp", F.col(metric).alias("value"))
