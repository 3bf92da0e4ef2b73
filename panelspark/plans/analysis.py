"""Analysis jobs over the panel: KPIs, geography, correlation rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import correlation, history, kpis, nationwide, residence, staging
from panelspark.operators.panel import mapped_weather
from panelspark.plans import common
from panelspark.plans.common import panel
from panelspark.sources import landed, series

# the first day of every quarter from 2025-04-01 to 2027-01-01
QUARTERS = [dt.date(2025 + q // 4, 3 * (q % 4) + 1, 1) for q in range(1, 9)]


def yearly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Demand totals, national temperature, coverage and change against year - 1, for
    every year and both metrics."""
    return kpis.yearly_kpis(panel(spark, folder))


def approx_yearly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an approximate distinct-province count per year."""
    return kpis.approx_yearly_coverage(panel(spark, folder))


def province_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, region, province and metric: total and rounded mean temperature."""
    return kpis.province_summary(panel(spark, folder))


def region_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Country, region and province totals with demand-weighted parent temperatures."""
    return kpis.hierarchy_rollup(kpis.province_summary(panel(spark, folder)))


def temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest and coldest province of every year."""
    return kpis.temperature_extremes(kpis.province_summary(panel(spark, folder)))


def panel_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted years and provinces of the panel; the latest year is the default."""
    return kpis.domains(panel(spark, folder))


def panel_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The latest year's rows with travellers as the chosen metric."""
    return kpis.panel_slice(panel(spark, folder))


def demand_temperature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-province correlation of monthly mean temperature with travellers, shock years
    2020-2021 excluded, at least 13 pairs, ranked ascending."""
    return correlation.rank_correlations(correlation.grouped_correlation(panel(spark, folder)))


def correlation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean correlation and how many provinces qualified."""
    return correlation.correlation_summary(correlation.grouped_correlation(panel(spark, folder)))


def top_bottom_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The five most and five least temperature-driven provinces by signed correlation."""
    return correlation.top_bottom(correlation.grouped_correlation(panel(spark, folder)), 5)


def correlation_both_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation for both demand metrics, with and without the shock years."""
    return correlation.correlation_settings(panel(spark, folder))


def weather_effect_beyond_season(spark: SparkSession, folder: str) -> DataFrame:
    """How changes of demand over a year follow changes of the weather, per province."""
    return correlation.weather_effect(panel(spark, folder))


def weather_effect_nationwide(spark: SparkSession, folder: str) -> DataFrame:
    """Does weather drive demand? One answer for all provinces, season and nationwide swings held fixed."""
    return nationwide.nationwide_effect(panel(spark, folder))


def demand_by_residence(spark: SparkSession, folder: str) -> DataFrame:
    """Who follows the temperature, guests from home or from abroad?"""
    classified = series.classify_series(common.tourism_series(spark, folder), common.mapping(spark, folder))
    return residence.demand_by_residence(residence.residence_observations(classified), common.weather(spark, folder))


def ranking_as_of(spark: SparkSession, folder: str, days: list[dt.date] = QUARTERS) -> DataFrame:
    """The temperature-demand ranking as it stood at the start of each day, from what had arrived by then."""
    raw = landed.climate_records(common.climate_files(spark, folder), common.run_timestamp(), carry=("modified",))
    weather = mapped_weather(staging.stage_climate(raw, carry=("modified",)), common.mapping(spark, folder))
    return history.ranking_as_of(weather, common.staged_tourism(spark, folder), days)
