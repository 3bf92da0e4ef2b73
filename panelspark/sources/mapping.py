"""The province dimension: province, region (ccaa) and weather station per row.

Station ids are text with leading zeros (``0076``), so the CSV reader never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark import schemas


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """The mapping CSV: header row, UTF-8, quoted fields may hold commas."""
    return (spark.read.schema(schemas.MAPPING).option("header", True)
            .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").csv(path))
