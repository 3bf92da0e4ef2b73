"""One full run over lasting tables: weather reloaded, demand appended, panel rebuilt.

The tables keep their names in one folder from run to run. The raw weather, the panel and
its snapshot are replaced by every run; the raw demand table is only ever appended to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from panelspark import schemas
from panelspark.operators import panel as panel_ops
from panelspark.operators import staging
from panelspark.plans import common
from panelspark.plans.pipeline import run_ingest_climate, run_ingest_tourism
from panelspark.sources import sinks, versions
from panelspark.workspace import checkpoint_root

WEATHER, DEMAND, PANEL = "raw_aemet_climate", "raw_ine_tourism", "mart_weather_tourism"
SNAPSHOT, REPORT = f"{PANEL}.parquet", "load_report"


def lasting_tables(spark: SparkSession, folder: str) -> str:
    """Where the tables fed from ``folder`` are kept unless a job is told otherwise."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/panelspark/tables-{name}"


def _started(spark: SparkSession, table: str) -> bool:
    """Whether rows have ever been appended to ``table``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def refresh_tables(spark: SparkSession, folder: str, tables: str) -> dict[str, int]:
    """Runs every step on the tables kept in ``tables`` and returns the rows of each.

    The first run starts the raw demand table with the loads made so far. Invalid weather files
    are set aside; a download without rows leaves the table it would fill as it is. The counts
    are appended to the table ``load_report`` too.
    """
    demand = f"{tables}/{DEMAND}"
    if not _started(spark, demand):
        loads = common.tourism_loads(spark, folder)
        loads.select([loads[f.name].cast(f.dataType) for f in schemas.RAW_TOURISM]).write.mode("overwrite").parquet(demand)
    mapping = common.mapping(spark, folder)
    _, climate = run_ingest_climate(spark, common.climate_files(spark, folder), f"{tables}/{WEATHER}")
    _, tourism = run_ingest_tourism(spark, common.tourism_series(spark, folder), mapping, demand)
    raw = versions.read_table(spark, f"{tables}/{WEATHER}", schemas.RAW_CLIMATE)
    weather = panel_ops.impute_temperatures(panel_ops.mapped_weather(staging.stage_climate(raw), mapping))
    loaded = spark.read.schema(schemas.RAW_TOURISM).parquet(demand)
    built = panel_ops.build_panel(weather, panel_ops.pivot_tourism(staging.stage_tourism(loaded)))
    sinks.materialize(built, PANEL, kind="table", path=f"{tables}/{PANEL}", partition_by=("year",))
    exported = sinks.export_parquet(read_panel(spark, tables), f"{tables}/{SNAPSHOT}")
    counts = {"weather extracted": climate["extracted"], "weather loaded": climate["loaded"],
              "demand extracted": tourism["extracted"], "demand loaded": tourism["loaded"],
              "panel exported": exported.rows}
    report = spark.createDataFrame(list(counts.items()), "step string, rows long")
    report.withColumn("finished_at", common.run_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{tables}/{REPORT}")
    return counts


def read_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The panel table as the last run left it."""
    return versions.read_table(spark, f"{tables}/{PANEL}", schemas.PANEL)


def refresh_all_tables(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """One full run over the lasting tables; returns the panel read back after it."""
    tables = tables or lasting_tables(spark, folder)
    refresh_tables(spark, folder, tables)
    return read_panel(spark, tables)
