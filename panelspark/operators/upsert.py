"""Merges that keep curated tables current without re-reading every load.

Curated demand has one row per (province, metric, year, month) with the largest value over all
loads, the first and last load time and the number of loads. All four follow from the figures
of single loads by maximum, minimum and sum, in any order and in any number of steps; a load's
figure that is already known counts as no further load.

Staged weather: a station-year is replaced as a whole by the rows of its most recently
landed file; other station-years stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURATED_KEYS = ["province_name", "metric", "year", "month"]
STATION_YEAR = ["station_id", "year"]


def load_figures(staged: DataFrame) -> DataFrame:
    """The largest value of each curated key in each load, as a curated row of its own."""
    at = F.col("extracted_at")
    return (staged.groupBy(*CURATED_KEYS, "extracted_at").agg(F.max("value").alias("value"))
            .select(*CURATED_KEYS, "value", at.alias("first_loaded"), at.alias("last_loaded"),
                    at.isNotNull().cast("bigint").alias("loads")))


def without_known_loads(figures: DataFrame, known: DataFrame) -> DataFrame:
    """``figures``, counting no load where ``known`` already has the key's figure of that load."""
    keys = [*CURATED_KEYS, "first_loaded"]
    seen = known.select(*keys).distinct().withColumn("_known", F.lit(True))
    return (figures.join(seen, keys, "left")
            .withColumn("loads", F.when(F.col("_known"), F.lit(0)).otherwise(F.col("loads")).cast("bigint"))
            .select(figures.columns))


def combined(figures: DataFrame) -> DataFrame:
    """Curated rows brought together: one per key."""
    return figures.groupBy(*CURATED_KEYS).agg(
        F.max("value").alias("value"), F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"), F.sum("loads").alias("loads"))


def merge_station_years(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Replaces every station-year of ``batch`` by the rows of its latest landed file.

    Both sides carry ``landed_at``. For each station-year the rows with the latest
    landing time win, the batch winning ties, so re-merging a batch changes nothing and
    an older file arriving late does not replace a newer one.
    """
    tagged = current.withColumn("_src", F.lit(0)).unionByName(batch.withColumn("_src", F.lit(1)))
    version = F.struct(F.col("landed_at").alias("t"), F.col("_src").alias("s"))
    best = F.max(version).over(Window.partitionBy(*STATION_YEAR))
    return (tagged.withColumn("_best", best).where(version == F.col("_best"))
            .drop("_src", "_best"))
