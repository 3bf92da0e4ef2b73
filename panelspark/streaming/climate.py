"""Weather files ingested continuously as they land, each file exactly once.

The source is a folder of landed JSON files read whole, oldest first, or a table to which
landed files are appended as rows. Every micro-batch
writes its valid records under ``rows/batch_id=<n>`` and its unparsable files under
``rejected/batch_id=<n>``, replacing any earlier attempt of the same batch, so a batch
replayed after a failure produces the same output once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark import schemas
from panelspark.sources import landed
from panelspark.streaming.batches import start_batches


def landed_stream(spark: SparkSession, landing_dir: str, relative_to: str | None = None,
                  max_files_per_trigger: int = 1000, pattern: str = "*.json") -> DataFrame:
    """Landed files as a stream of ``(path, modified, length, content)`` rows.

    ``relative_to`` is a path prefix removed from file paths (for example the landing
    root), so paths read the same wherever the folder is mounted.
    """
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("pathGlobFilter", pattern).option("maxFilesPerTrigger", max_files_per_trigger)
             .load(landing_dir))
    path = F.col("_metadata.file_path")
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    return files.select(path.alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
                        F.col("_metadata.file_size").alias("length"), F.col("value").alias("content"))


def landed_table_stream(spark: SparkSession, table_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Landed files as a stream from a Parquet table ``(path, modified, length, content)`` that
    every download appends to."""
    return (spark.readStream.schema(schemas.LANDED_FILE)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(table_dir))


def write_landed_batch(files: DataFrame, batch_id: int, target: str) -> None:
    """Parses one micro-batch of landed files into the raw table and the reject list."""
    files.persist()
    try:
        at = F.lit(dt.datetime.now().isoformat(sep=" ")).cast("timestamp_ntz")
        landed.climate_records(files, at).write.mode("overwrite").parquet(f"{target}/rows/batch_id={batch_id}")
        landed.rejected_files(files).write.mode("overwrite").parquet(f"{target}/rejected/batch_id={batch_id}")
    finally:
        files.unpersist()


def start_climate_ingest(files: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts ingesting a stream of landed files; ``available_now`` processes what has landed and stops."""
    return start_batches(files, lambda batch, number: write_landed_batch(batch, number, target), checkpoint, available_now)


def ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    """Raw climate rows written so far."""
    return (spark.read.schema(schemas.RAW_CLIMATE).parquet(f"{target}/rows")
            .select(*schemas.RAW_CLIMATE.fieldNames()))


def rejected(spark: SparkSession, target: str) -> DataFrame:
    """Files set aside so far."""
    return spark.read.schema("path string, length bigint").parquet(f"{target}/rejected").select("path", "length")
