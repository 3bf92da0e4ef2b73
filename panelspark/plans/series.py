"""Time-series jobs: regular series, gap filling, STL and the insights drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import forecast, insights, segments, timeseries
from panelspark.operators.decomposition import stl_decompose
from panelspark.operators.stl import StlSettings
from panelspark.plans.common import decomposition, filled_series, regular_series
from panelspark.workspace import new_job_dir

# settings to compare a decomposition under: a smoother fit, a half-year cycle, a plain one
SETTINGS = {
    "smooth": StlSettings(period=12, seasonal=13, trend=35, low_pass=13),
    "half_year": StlSettings(period=6, seasonal=7, trend=13, low_pass=7),
    "plain": StlSettings(period=12, seasonal=7, trend=23, low_pass=13, robust=False, inner=5, outer=0),
}


def regularize_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's demand as a regular monthly series over its own panel span."""
    return regular_series(spark, folder)


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months per series and how many have no value before gap filling."""
    return timeseries.missing_months(regular_series(spark, folder))


def gap_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series with interior gaps interpolated and edges carried; decomposability flag."""
    return filled_series(spark, folder)


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean demand per calendar month of each decomposable series."""
    return timeseries.monthly_profile(filled_series(spark, folder))


def province_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Provinces grouped by how their travellers spread over the year: summer, winter, all year."""
    return segments.province_segments(monthly_profile(spark, folder).where(F.col("metric") == "tourists"), k)


def busiest_quietest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest and quietest calendar month of each decomposable series."""
    return timeseries.busiest_quietest(timeseries.monthly_profile(filled_series(spark, folder)))


def recovery_after_shock(spark: SparkSession, folder: str) -> DataFrame:
    """When each province's demand was back at its level of 2019, and where it stands now."""
    return timeseries.recovery_after_shock(filled_series(spark, folder))


def stl_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Robust STL of every decomposable demand series in one job."""
    return decomposition(spark, folder)


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seasonal effect per calendar month of every decomposed series."""
    return insights.seasonal_profile(decomposition(spark, folder))


def seasonal_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Peak month, low month and seasonal amplitude of every decomposed series."""
    return insights.seasonal_extremes(insights.seasonal_profile(decomposition(spark, folder)))


def residual_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Biggest residual drop and spike of every decomposed series, edges ignored."""
    return insights.residual_extremes(decomposition(spark, folder))


def annual_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trend per calendar year after trimming the series edges."""
    return insights.annual_trend(decomposition(spark, folder))


def trend_change(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last change of the annual trend, growth or decline."""
    return insights.trend_change(insights.annual_trend(decomposition(spark, folder)))


def shock_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the annual trend from 2019 to 2020 per series."""
    return insights.shock_impact(insights.annual_trend(decomposition(spark, folder)))


def province_insights(spark: SparkSession, folder: str) -> DataFrame:
    """One row per decomposed series combining all insights.

    The monthly profile comes from the decomposition table, whose ``observed`` column
    holds the gap-filled values, instead of filling the series again.
    """
    stl = decomposition(spark, folder)
    annual = insights.annual_trend(stl)
    filled = stl.select("province_name", "metric", "date", F.col("observed").alias("value"),
                        F.lit(True).alias("decomposable"))
    busiest = timeseries.busiest_quietest(timeseries.monthly_profile(filled))
    return insights.province_insights(
        busiest, insights.seasonal_extremes(insights.seasonal_profile(stl)),
        insights.residual_extremes(stl), insights.trend_change(annual), insights.shock_impact(annual))


def seasonality_strength(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly trend and season shape each province's demand (0 to 1)."""
    return insights.seasonality_strength(decomposition(spark, folder))


def stl_decomposition_settings(spark: SparkSession, folder: str,
                               settings: dict[str, StlSettings] = SETTINGS) -> DataFrame:
    """Every decomposable demand series decomposed under each of the named ``settings``."""
    filled = filled_series(spark, folder)
    out = None
    for name, chosen in settings.items():
        found = stl_decompose(filled, settings=chosen).select(F.lit(name).alias("setting"), "*")
        out = found if out is None else out.unionByName(found)
    return out


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's demand of every province, and how such forecasts did on the last known year."""
    return forecast.forecast_with_test(regular_series(spark, folder))


def decomposed_insights(filled: DataFrame, keys: list[str]) -> DataFrame:
    """Decomposes gap-filled series of any kind once and draws all insights from the stored result."""
    path = f"{new_job_dir(filled.sparkSession, 'series-insights')}/stl"
    stl_decompose(filled, keys).write.parquet(path)
    return insights.series_insights(filled.sparkSession.read.parquet(path), keys)
