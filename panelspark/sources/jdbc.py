"""Relational tables through Spark's JDBC source.

Reads split the table into parallel ranges of a numeric column, so each executor reads
one slice instead of one task reading everything. Writes append, or replace the rows
while keeping the table definition (``truncate``). Connection errors surface as errors;
nothing falls back to another source silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
               partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """The whole ``table``, read in ``partitions`` ranges of the numeric ``column``.

    ``lower`` and ``upper`` only shape the ranges; rows outside them are still read by
    the first and last range.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def bounds(spark: SparkSession, url: str, table: str, column: str,
           properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).select(
        F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_panel(spark: SparkSession, url: str, table: str = "mart_weather_tourism", column: str = "year",
               partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """The panel table of a database, read in parallel ranges of ``column``."""
    lo, hi = bounds(spark, url, table, column, properties)
    return read_table(spark, url, table, column, lo, hi + 1, partitions, properties)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Appends rows, creating the table when it does not exist."""
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replaces the rows of the table, keeping its definition."""
    df.write.mode("overwrite").option("truncate", True).jdbc(url, table, properties=dict(properties or {}))
