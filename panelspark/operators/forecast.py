"""Seasonal forecasts of monthly series, and their test on held-out months.

A forecast is the level of a series' last twelve months times the usual share of the
calendar month in a year. The share is a median over all years, so that one exceptional
year neither sets nor spoils it. Everything is a grouped aggregate keyed by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.timeseries import fill_gaps
from panelspark.workspace import saved

SERIES_KEYS = ("province_name", "metric")
YEAR = 12
MIN_MONTHS = 36


def _months_before(last: Column, date: Column) -> Column:
    return (F.year(last) - F.year(date)) * 12 + F.month(last) - F.month(date)


def next_year(filled: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """``keys``, ``date`` and ``forecast`` for the twelve months after each series' end.

    ``filled`` holds gap-filled series. Years are counted back from a series' last month; an
    incomplete first year is left out. A series without any value is forecast as 0, and no
    forecast is negative.
    """
    keys = list(keys)
    ends = filled.groupBy(*keys).agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("size"))
    back = _months_before(F.col("last"), F.col("date"))
    placed = (filled.join(ends, keys)
              .select(*keys, "last", "value", F.floor(back / YEAR).alias("age"), (back % YEAR).alias("slot"),
                      F.floor(F.col("size") / YEAR).alias("years"))
              .where(F.col("age") < F.col("years")))
    levels = placed.groupBy(*keys, "age").agg(F.avg("value").alias("level"))
    shares = placed.join(levels, [*keys, "age"]).groupBy(*keys, "last", "slot").agg(
        F.median(F.try_divide("value", "level")).alias("share"),
        F.max(F.when(F.col("age") == 0, F.col("level"))).alias("level"))
    expected = F.coalesce(F.col("level") * F.coalesce("share", F.lit(1.0)), F.lit(0.0))
    return shares.select(*keys, F.add_months("last", F.lit(YEAR) - F.col("slot").cast("int")).alias("date"),
                         F.greatest(expected, F.lit(0.0)).alias("forecast"))


def forecast_with_test(regular: DataFrame, keys=SERIES_KEYS, min_months: int = MIN_MONTHS) -> DataFrame:
    """Forecasts of the next twelve months (``part`` 'future') and of the last twelve known ones
    ('test'), the latter from the months before them only: gaps there are filled anew without
    the held-out values.

    ``regular`` holds regular series with gaps. Series of fewer than ``min_months`` months or
    without any value give no rows. ``actual`` is the held-out value and ``naive`` the
    gap-filled value of a year earlier. The gap-filled series are stored, as each is read several times.
    """
    keys = list(keys)
    filled = saved(fill_gaps(regular, keys, min_months).where("decomposable"), "filled-series")
    ends = filled.groupBy(*keys).agg(F.max("date").alias("end"))
    earlier = regular.join(ends, keys).where(F.col("date") <= F.add_months("end", -YEAR)).drop("end")
    forecasts = (next_year(saved(fill_gaps(earlier, keys), "earlier-series"), keys).withColumn("part", F.lit("test"))
                 .unionByName(next_year(filled, keys).withColumn("part", F.lit("future"))))
    known = filled.select(*keys, "date", F.when(~F.col("filled"), F.col("value")).alias("actual"))
    year_before = filled.select(*keys, F.add_months("date", YEAR).alias("date"), F.col("value").alias("naive"))
    return (forecasts.join(known, [*keys, "date"], "left").join(year_before, [*keys, "date"], "left")
            .select(*keys, "date", "part", "forecast", "actual", "naive"))
