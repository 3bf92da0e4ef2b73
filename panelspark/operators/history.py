"""The temperature-demand ranking as it stood on past days.

All days are worked out together: every row is marked with the days that already knew it, and
the panel's own operators keep the days apart. Weather is read and parsed once however many
days are asked for; demand is reduced to its largest values before days multiply it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators import correlation, panel
from panelspark.operators.ranking import global_position

DAY = ("as_of",)


def days_after(arrived: Column, days: list[dt.date], start: str) -> Column:
    """Those of ``days`` that begin after ``arrived``; ``start`` is the type of its clock.

    A ``timestamp`` is compared with midnight in UTC, a ``timestamp_ntz`` with midnight as written.
    """
    zone = "+00:00" if start == "timestamp" else ""
    starts = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(f"{day} 00:00:00{zone}").cast(start).alias("start"))
                       for day in sorted(set(days))])
    return F.transform(F.filter(starts, lambda d: arrived < d["start"]), lambda d: d["day"])


def ranking_as_of(weather: DataFrame, demand: DataFrame, days: list[dt.date]) -> DataFrame:
    """One ranking per day, from the rows that had arrived before it began.

    ``weather`` is mapped weather with its files' ``modified``, ``demand`` staged demand. Missing
    temperatures, too, are filled from what was known. A day without enough data has no rows.
    """
    known_weather = panel.impute_temperatures(
        weather.withColumn("as_of", F.explode(days_after(F.col("modified"), days, "timestamp"))), by=DAY)
    first_known = F.element_at(days_after(F.col("extracted_at"), days, "timestamp_ntz"), 1)
    arrivals = panel.pivot_tourism(
        demand.where(F.col("extracted_at") < F.lit(f"{max(days)} 00:00:00").cast("timestamp_ntz"))
        .withColumn("as_of", first_known), by=DAY)
    later = F.filter(F.array(*[F.lit(day) for day in sorted(set(days))]), lambda day: day >= F.col("as_of"))
    known_demand = (arrivals.withColumn("as_of", F.explode(later)).groupBy("as_of", "province_name", "year", "month")
                    .agg(F.max("tourists").alias("tourists"), F.max("overnight_stays").alias("overnight_stays")))
    found = correlation.grouped_correlation(panel.build_panel(known_weather, known_demand, by=DAY), by=DAY)
    placed = global_position(found, [F.asc("as_of"), F.asc_nulls_last("correlation"), F.asc("province")])
    before = placed.groupBy("as_of").agg((F.min("position") - 1).alias("before"))
    return placed.join(before, "as_of").select(
        "as_of", "province", "ccaa", "correlation", "total_volume", "pairs",
        (F.col("position") - F.col("before")).cast("int").alias("rank"))
