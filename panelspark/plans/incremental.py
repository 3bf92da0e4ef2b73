"""Incremental jobs: merges into curated tables and an ingestion that can resume.

A demand merge appends the figures of its loads; now and then the figures appended since are
folded into the curated rows. A weather merge reads the years its batch touches and replaces just
those. Every merge is independent of order, and repeating one, whole or in part, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schemas
from panelspark.operators import staging, upsert
from panelspark.plans import common
from panelspark.sources import landed, versions
from panelspark.workspace import new_job_dir

# ---------------------------------------------------------------- demand

CURATED = T.StructType([
    T.StructField("province_name", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("value", schemas.MEASURE_DECIMAL),
    T.StructField("first_loaded", T.TimestampNTZType()), T.StructField("last_loaded", T.TimestampNTZType()),
    T.StructField("loads", T.LongType()),
])
# figures lie in folders by the curated rows they come after and by the day of their load
FIGURES = T.StructType([*CURATED.fields, T.StructField("since", T.LongType()), T.StructField("loaded_on", T.DateType())])


def _figures(spark: SparkSession, path: str) -> DataFrame:
    """All figures ever merged into the table at ``path``."""
    spark.createDataFrame([], FIGURES).write.mode("append").partitionBy("since", "loaded_on").parquet(f"{path}/figures")
    return spark.read.schema(FIGURES).parquet(f"{path}/figures")


def curated_demand(spark: SparkSession, path: str) -> DataFrame:
    """The curated demand table at ``path``: its curated rows and the figures merged since."""
    rows = versions.read_table(spark, f"{path}/curated", CURATED)
    recent = _figures(spark, path).where(F.col("since") == versions.current_version(spark, f"{path}/curated"))
    return upsert.combined(rows.unionByName(recent.select(*rows.columns)))


def merge_tourism_loads(spark: SparkSession, path: str, staged: DataFrame) -> None:
    """Merges staged demand rows into the curated table at ``path``.

    The merge appends one figure for each key and load in ``staged``, and reads only figures of
    loads of the same days, to tell which of them are new. The figures of a day are brought together
    before they are written, so that the table's files don't multiply with the days of a merge.
    """
    figures = upsert.load_figures(staged).withColumn("loaded_on", F.to_date("first_loaded")).persist()
    try:
        days = [r[0] for r in figures.select("loaded_on").distinct().collect()]  # named, so that others aren't read
        known = _figures(spark, path).where(F.col("loaded_on").isin(days))
        since = F.lit(versions.current_version(spark, f"{path}/curated"))
        (upsert.without_known_loads(figures, known).withColumn("since", since).hint("rebalance", "loaded_on")
         .write.mode("append").partitionBy("since", "loaded_on").parquet(f"{path}/figures"))
    finally:
        figures.unpersist()


def compact_demand(spark: SparkSession, path: str) -> None:
    """Folds the figures merged so far into the curated rows, so that readers have less to do.

    Nothing may be merged meanwhile. If it stops half-way, the table is as it was.
    """
    versions.replace_table(curated_demand(spark, path), f"{path}/curated")


def _time_batches(df: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Splits ``df`` into consecutive ranges of ``column`` (rows of one time stay together).

    Rows without a time are in the first. Only ``parts - 1`` approximate quantiles come to the driver. The ranges compare the
    column itself with constant bounds, so Parquet statistics can skip row groups.
    """
    ntz = isinstance(df.schema[column].dataType, T.TimestampNTZType)
    secs = F.col(column).cast("timestamp").cast("double")
    probs = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(secs, probs, 10000).alias("q")).first()["q"] or []
    bounds = [None, *sorted(set(cuts)), None]

    def at(value: float):
        stamp = F.lit(value).cast("timestamp")
        return stamp.cast("timestamp_ntz") if ntz else stamp

    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) > at(lo))
        if hi is not None:
            cond = cond & (F.col(column) <= at(hi))
        if lo is None:
            cond = cond | F.col(column).isNull()
        batches.append(df.where(cond))
    return batches


def tourism_upsert(spark: SparkSession, folder: str, batches: int = 4, compact_every: int = 3) -> DataFrame:
    """Merges the raw demand table's loads, in time order and in batches, into a curated
    table keyed by province, metric and month."""
    path = f"{new_job_dir(spark, 'tourism_upsert')}/curated_tourism"
    for done, batch in enumerate(_time_batches(common.staged_tourism(spark, folder), "extracted_at", batches), 1):
        merge_tourism_loads(spark, path, batch)
        if done % compact_every == 0:
            compact_demand(spark, path)
    return curated_demand(spark, path)


# ---------------------------------------------------------------- weather

STAGED_UPSERT_COLUMNS = [c for c in schemas.STAGED_CLIMATE_COLUMNS if c != "extracted_at"] + ["landed_at"]
STAGED_STORED = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("year", T.IntegerType()),
     T.StructField("month", T.IntegerType())]
    + [T.StructField(name, dtype) for _, name, dtype in schemas.CLIMATE_MEASURES]
    + [T.StructField("landed_at", T.TimestampType())])


def staged_with_landing(files: DataFrame, at) -> DataFrame:
    """Staged weather rows of landed files, each with its file's landing time."""
    rows = landed.climate_records(files, at, carry=("modified",))
    staged = staging.stage_climate(rows, carry=("modified",))
    return staged.withColumnRenamed("modified", "landed_at").select(*STAGED_UPSERT_COLUMNS)


def staged_weather(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """The staged weather table at ``path``, or only some years of it."""
    return versions.read_parts(spark, path, "year", STAGED_STORED, years)


def merge_staged_weather(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Replaces the station-years of ``batch`` (rows of :func:`staged_with_landing`) in the
    staged weather table; only the years the batch touches are read and rewritten.

    ``batch`` is read twice (its years, then its rows): persist it when it is costly.
    """
    years = [r["year"] for r in batch.select("year").distinct().collect()]
    merged = upsert.merge_station_years(staged_weather(spark, path, years), batch)
    versions.replace_parts(merged.select(*STAGED_STORED.fieldNames()), path, "year")


def merge_climate_files(spark: SparkSession, path: str, files: DataFrame) -> None:
    """Parses newly landed files once and merges their rows into the staged weather table."""
    batch = staged_with_landing(files, common.run_timestamp()).persist()
    try:
        merge_staged_weather(spark, path, batch)
    finally:
        batch.unpersist()


def climate_upsert(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Keeps a staged weather table current by merging landed files in landing order."""
    path = f"{new_job_dir(spark, 'climate_upsert')}/staged_climate"
    for batch in _time_batches(common.climate_files(spark, folder), "modified", batches):
        merge_climate_files(spark, path, batch)
    return staged_weather(spark, path)


# ---------------------------------------------------------------- resumable ingestion

FINISHED = "chunk string"


def resumable_climate_ingest(spark: SparkSession, files: DataFrame, state_dir: str, chunks: int = 8,
                             max_chunks: int | None = None) -> DataFrame:
    """Ingests landed weather files in chunks by landing time, so that a stopped run can go on.

    A chunk writes its rows and the paths of its files to a folder of its own, and then one
    entry with that folder's name to the log. The entry is a single file, so a chunk counts
    as a whole or not at all wherever a run stops, and its files are done only if its rows
    are in the table. ``max_chunks`` bounds the chunks of this run.
    """
    done = _finished(spark, state_dir, "files", "path string")
    pending = files.join(done, "path", "left_anti")
    run = common.run_timestamp()
    for part in [] if pending.isEmpty() else _time_batches(pending, "modified", chunks)[:max_chunks]:
        chunk = uuid.uuid4().hex
        landed.climate_records(part, run).write.parquet(f"{state_dir}/chunks/{chunk}/rows")
        part.select("path").write.parquet(f"{state_dir}/chunks/{chunk}/files")
        spark.createDataFrame([(chunk,)], FINISHED).coalesce(1).write.mode("append").parquet(f"{state_dir}/finished")
    return resumable_table(spark, state_dir)


def _finished(spark: SparkSession, state_dir: str, kind: str, schema: str | T.StructType) -> DataFrame:
    """The ``rows`` or ``files`` of every finished chunk."""
    log = f"{state_dir}/finished"
    spark.createDataFrame([], FINISHED).write.mode("append").parquet(log)  # creates the log if absent
    found = [f"{state_dir}/chunks/{r[0]}/{kind}" for r in spark.read.schema(FINISHED).parquet(log).collect()]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def resumable_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The raw climate rows of every finished chunk."""
    return _finished(spark, state_dir, "rows", schemas.RAW_CLIMATE)
