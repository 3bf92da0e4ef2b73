"""Staging: typed monthly weather rows and typed demand rows.

Periods are filtered before any measure is cast, so text such as ``Ip`` in dropped rows
(annual summaries, years before the first analysed year) is never read as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schemas
from panelspark.functions import parse_month_code, split_period, strict_cast

FIRST_YEAR = 2019


def stage_climate(raw: DataFrame, min_year: int = FIRST_YEAR,
                  measures=schemas.CLIMATE_MEASURES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw weather records -> ``station_id, year, month`` and nine typed measures.

    Keeps months 1-12 (annual summaries use 13) of years from ``min_year``; a kept value
    that is not a plain number fails the query. Repeated records stay repeated.
    ``carry`` names further columns passed through unchanged.
    """
    periods = raw.select("*", split_period("fecha", 1).alias("_year"),
                         split_period("fecha", 2).alias("_month"))
    kept = periods.where(F.col("_month").between(1, 12) & (F.col("_year") >= min_year))
    return kept.select(
        F.col("indicativo").alias("station_id"),
        F.col("_year").alias("year"),
        F.col("_month").alias("month"),
        *[strict_cast(F.col(src), dtype, name).alias(name) for src, name, dtype in measures],
        F.col("extracted_at").cast(T.TimestampNTZType()).alias("extracted_at"), *carry)


def stage_tourism(raw: DataFrame, min_year: int = FIRST_YEAR, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw demand rows -> typed rows; suppressed (any non-NULL flag), missing and early
    values are dropped. Every load and every repeated row is kept. ``carry`` names raw
    columns to keep."""
    kept = raw.where(F.col("secret").isNull() & F.col("value").isNotNull()
                     & (F.col("year").cast("int") >= min_year))
    return kept.select(
        F.col("provincia").alias("province_name"),
        "metric",
        F.col("year").cast("int").alias("year"),
        parse_month_code("month").alias("month"),
        F.col("value").cast(schemas.MEASURE_DECIMAL).alias("value"),
        F.col("extracted_at").cast(T.TimestampNTZType()).alias("extracted_at"), *carry)
