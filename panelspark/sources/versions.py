"""Parquet tables that are replaced, as a whole or part by part, without ever being incomplete.

Every write goes to a new folder. Only when it is there in full does one entry in the table's
log, a single file, make it current. A write that stops half-way leaves the table as it was, and
the next one needs no repair. Readers that have begun keep the files they began with: old
versions stay until the storage's own rules expire them. One writer at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "version long, part long"


def _store(df: DataFrame, path: str, partition_by: tuple[str, ...], part: str | None = None) -> tuple[int, int, list[int]]:
    """Writes ``df`` as a new version that nobody reads yet: its number, rows and values of ``part``."""
    version, seen = time.time_ns(), Observation()
    values = F.collect_set(part) if part else F.array()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), values.alias("parts")).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{path}/data/version={version}")
    return version, seen.get["rows"], sorted(seen.get["parts"])


def _switch(spark: SparkSession, path: str, version: int, parts: list[int | None]) -> None:
    spark.createDataFrame([(version, p) for p in parts], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def _log(spark: SparkSession, path: str) -> dict[int | None, int]:
    """The current version of every part; the whole table is the part None."""
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/log/_SUCCESS")
    if not log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return {}
    entries = spark.read.schema(LOG).parquet(f"{path}/log").groupBy("part").agg(F.max("version")).collect()
    return dict(map(tuple, entries))


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), keep_if_empty: bool = False) -> int:
    """Replaces the table at ``path`` by ``df`` and returns the rows written.

    With ``keep_if_empty``, an empty ``df`` leaves the table as it is.
    """
    version, rows, _ = _store(df, path, partition_by)
    if rows or not keep_if_empty:
        if not rows and partition_by:  # a partitioned write without rows leaves no file to tell the columns
            version = _store(df.sparkSession.createDataFrame([], df.schema), path, ())[0]
        _switch(df.sparkSession, path, version, [None])
    return rows


def current_version(spark: SparkSession, path: str) -> int:
    """The number of the table's current version, 0 before the first."""
    return _log(spark, path).get(None, 0)


def current_folder(spark: SparkSession, path: str) -> str:
    """Where the files of the table's current version are."""
    return f"{path}/data/version={current_version(spark, path)}"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as it is now; without rows before the first write."""
    version = current_version(spark, path)
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data/version={version}").select(*schema.fieldNames())


def replace_parts(df: DataFrame, path: str, part: str) -> None:
    """Replaces those parts of the table at ``path`` whose number in the column ``part`` occurs in
    ``df``, all at once; other parts stay as they are. A part's rows are brought together first, so
    that it has few files."""
    version, rows, parts = _store(df.hint("rebalance", part), path, (part,), part)
    if rows:
        _switch(df.sparkSession, path, version, parts)


def read_parts(spark: SparkSession, path: str, part: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame:
    """The current version of every part, or of those in ``only``: no file of another is opened."""
    found = [f"{path}/data/version={version}/{part}={value}" for value, version in sorted(_log(spark, path).items())
             if only is None or value in only]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*found).select(*schema.fieldNames())
