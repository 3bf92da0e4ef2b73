"""Inputs and shared stages of the jobs.

The panel and the decomposition are materialized once per session and state of the inputs (a
Parquet table under the checkpoint root); later analyses scan it instead of recomputing
the ingestion and staging plans, the way the analysis table is read in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.operators import panel as panel_ops
from panelspark.operators import staging, timeseries
from panelspark.operators.decomposition import estimate_series, stl_decompose
from panelspark.sources import landed
from panelspark.sources.tables import read_table
from panelspark.workspace import new_job_dir

# folder, columns and, where known, the schema of every stored stage
_MATERIALIZED: dict[tuple, tuple[str, tuple[str, ...], StructType | None]] = {}


def run_timestamp() -> Column:
    """One extraction time for a whole run, taken when the run starts, to the microsecond: loads
    are told apart by it."""
    return F.lit(dt.datetime.now().isoformat(sep=" ")).cast("timestamp_ntz")


def mapping(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "province_map")


def climate_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "climate_files")


def tourism_series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tourism_series")


def tourism_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tourism_loads")


def raw_climate_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw climate rows of every valid landed file, parsed from the landed text."""
    return landed.climate_records(climate_files(spark, folder), run_timestamp())


def raw_climate(spark: SparkSession, folder: str) -> DataFrame:
    """The raw climate table: the landed files are parsed once and the rows written, so
    the stages after it scan columns instead of parsing JSON again."""
    return materialized(spark, folder, "raw_climate", raw_climate_plan)


def staged_climate(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_climate(raw_climate(spark, folder))


def staged_tourism(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_tourism(tourism_loads(spark, folder))


def weather(spark: SparkSession, folder: str, keep_original: bool = False) -> DataFrame:
    """Mapped, imputed weather: the panel's weather side."""
    mapped = panel_ops.mapped_weather(staged_climate(spark, folder), mapping(spark, folder))
    return panel_ops.impute_temperatures(mapped, keep_original=keep_original)


def demand(spark: SparkSession, folder: str) -> DataFrame:
    """Pivoted demand: the panel's demand side."""
    return panel_ops.pivot_tourism(staged_tourism(spark, folder))


def panel_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as one lazy plan from the raw tables."""
    return panel_ops.build_panel(weather(spark, folder), demand(spark, folder))


INPUTS = ("province_map", "climate_files", "tourism_series", "tourism_loads")


def input_files(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file of the input tables, so that a stored
    stage is reused only while its inputs stay as they were."""
    found = []
    for name in INPUTS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if store.exists(path):
            files = store.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def _key(spark: SparkSession, folder: str, kind: str) -> tuple:
    return (spark.sparkContext.applicationId, kind, folder.rstrip("/"), input_files(spark, folder))


def materialized(spark: SparkSession, folder: str, kind: str, build,
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``build(spark, folder)`` written once per session and folder, then scanned.

    ``partition_by`` lays the table out by those columns so filters on them prune files;
    the columns come back in their original order.
    """
    key = _key(spark, folder, kind)
    entry = _MATERIALIZED.get(key)
    if entry is None:
        path = f"{new_job_dir(spark, kind)}/{kind}"
        df = build(spark, folder)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = _MATERIALIZED[key] = (path, tuple(df.columns), df.schema)
    path, columns, schema = entry
    # a partitioned table without rows has no file to take a schema from
    return (spark.read.schema(schema) if schema else spark.read).parquet(path).select(*columns)


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel table of ``folder``, built on first use in this session."""
    return materialized(spark, folder, "panel", panel_plan, partition_by=("year",))


def dated_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel_ops.with_month_start(panel(spark, folder))


def regular_series(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.regularize(dated_panel(spark, folder))


def filled_series(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.fill_gaps(regular_series(spark, folder))


def decomposition_plan(spark: SparkSession, folder: str) -> DataFrame:
    # at most one series per province and metric: estimate from the written panel
    provinces = estimate_series(panel(spark, folder), ["province_name"])
    return stl_decompose(filled_series(spark, folder), series_estimate=2 * provinces)


def decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """The STL table of ``folder``'s demand series, computed on first use in this session."""
    return materialized(spark, folder, "decomposition", decomposition_plan)


def remember(spark: SparkSession, folder: str, kind: str, path: str, columns: list[str]) -> None:
    """Records a freshly written stage so later jobs of this session scan it."""
    _MATERIALIZED[_key(spark, folder, kind)] = (path, tuple(columns), None)
