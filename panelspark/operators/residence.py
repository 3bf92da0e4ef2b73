"""Guests from home and from abroad: their shares of demand and how each follows the temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.correlation import MIN_PAIRS, SHOCK_YEARS, pearson
from panelspark.operators.staging import stage_tourism

# What a series counts, by the text its name contains: metric, guests, text.
RESIDENCE_RULES = (
    ("tourists", "domestic", "Viajeros. Residentes en España."),
    ("tourists", "foreign", "Viajeros. Residentes en el Extranjero."),
    ("overnight_stays", "domestic", "Pernoctaciones. Residentes en España."),
    ("overnight_stays", "foreign", "Pernoctaciones. Residentes en el Extranjero."),
)


def residence_observations(classified: DataFrame, rules=RESIDENCE_RULES) -> DataFrame:
    """Typed observations of the series that tell guests apart: ``province_name``, ``metric``,
    ``guests``, ``year``, ``month``, ``value``. ``classified`` gives each series' province."""
    kinds = F.array_compact(F.array(*[
        F.when(F.col("Nombre").contains(text), F.struct(F.lit(metric).alias("metric"), F.lit(guests).alias("guests")))
        for metric, guests, text in rules]))
    raw = (classified.where(F.col("province_name").isNotNull())
           .select("province_name", F.explode(kinds).alias("kind"), "Data")
           .select("province_name", "kind", F.explode("Data").alias("d"))
           .select(F.col("province_name").alias("provincia"), "kind.metric", "kind.guests",
                   F.col("d.Anyo").alias("year"), F.col("d.T3_Periodo").alias("month"), F.col("d.Valor").alias("value"),
                   F.col("d.Secreto").alias("secret"), F.lit(None).alias("extracted_at")))
    return stage_tourism(raw, carry=("guests",)).drop("extracted_at")


def demand_by_residence(observations: DataFrame, weather: DataFrame, exclude_years=SHOCK_YEARS,
                        min_months: int = MIN_PAIRS) -> DataFrame:
    """Per province and metric: totals of both groups, the foreign share, and each group's
    correlation with the temperature over the months where all three are known.

    The largest value of a month counts, and the mean of several temperatures.
    """
    value = {g: F.max(F.when(F.col("guests") == g, F.col("value"))).alias(g) for g in ("domestic", "foreign")}
    guests = observations.groupBy("province_name", "metric", "year", "month").agg(*value.values())
    temperature = (weather.where(~F.col("year").isin(*exclude_years)).groupBy("province_name", "year", "month")
                   .agg(F.avg("avg_temp").cast("double").alias("temperature")))
    known = guests.join(temperature, ["province_name", "year", "month"]).dropna(
        subset=["domestic", "foreign", "temperature"])
    both = known.withColumns({f"{g}_value": F.col(g).cast("double") for g in value})
    totals = both.groupBy("province_name", "metric").agg(
        F.count(F.lit(1)).alias("months"), F.sum("domestic").cast("double").alias("domestic_total"),
        F.sum("foreign").cast("double").alias("foreign_total"),
        *[pearson("temperature", f"{g}_value").alias(f"{g}_correlation") for g in value])
    share = F.try_divide(100 * F.col("foreign_total"), F.col("domestic_total") + F.col("foreign_total"))
    return totals.where(F.col("months") >= min_months).select(
        "province_name", "metric", "months", "domestic_total", "foreign_total", share.alias("foreign_pct"),
        "domestic_correlation", "foreign_correlation")
