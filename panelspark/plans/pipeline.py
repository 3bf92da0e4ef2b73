"""Ingestion, staging and panel jobs, and the checks and audits around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators import loads as load_ops
from panelspark.operators import panel as panel_ops
from panelspark.operators import quality, staging
from panelspark.plans import common
from panelspark.sources import jdbc, landed, series, sinks, versions
from panelspark.workspace import new_job_dir

# Years the weather download covers: from the first analysed year to the last complete
# year of the landed data.
FIRST_YEAR, LAST_YEAR = 2019, 2025


def run_ingest_climate(spark: SparkSession, files: DataFrame, target: str) -> tuple[DataFrame, dict]:
    """Parses every landed file and replaces the raw climate table at ``target``.

    Invalid files are set aside, one extraction time is stamped on the run, an empty
    result skips the write. Returns the table and the rows extracted and loaded.
    """
    rows = landed.climate_records(files, common.run_timestamp())
    result = sinks.refresh_table(rows, target)
    return versions.read_table(spark, target, schemas.RAW_CLIMATE), {"extracted": result.rows, "loaded": result.rows}


def run_ingest_tourism(spark: SparkSession, downloaded: DataFrame, mapping: DataFrame,
                       target: str) -> tuple[DataFrame, dict]:
    """Flattens today's series into raw demand rows and appends them at ``target``.

    Earlier loads are never truncated. Returns this load's rows and the counts.
    """
    at = common.run_timestamp()
    rows = series.flatten_series(series.classify_series(downloaded, mapping), at)
    result = sinks.append_table(rows, target)
    table = spark.read.schema(schemas.RAW_TOURISM).parquet(target).where(F.col("extracted_at") == at)
    return table, {"extracted": result.rows, "loaded": result.rows}


def ingest_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every landed weather file into a fresh raw climate table; later stages of
    this session read that table."""
    target = f"{new_job_dir(spark, 'ingest_climate')}/raw_aemet_climate"
    table, counts = run_ingest_climate(spark, common.climate_files(spark, folder), target)
    if counts["loaded"]:
        common.remember(spark, folder, "raw_climate", versions.current_folder(spark, target), table.columns)
    return table


def rejected_climate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed weather files that cannot be parsed and are skipped."""
    return landed.rejected_files(common.climate_files(spark, folder))


def pending_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped station-years without a non-empty landed file."""
    return landed.pending_units(common.mapping(spark, folder), common.climate_files(spark, folder),
                                FIRST_YEAR, LAST_YEAR)


def climate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """State and month coverage of each mapped station-year's weather file."""
    return landed.coverage(common.mapping(spark, folder), common.climate_files(spark, folder),
                           FIRST_YEAR, LAST_YEAR)


def ingest_tourism(spark: SparkSession, folder: str) -> DataFrame:
    """Appends today's province travellers and overnight-stay series to a raw demand table."""
    target = f"{new_job_dir(spark, 'ingest_tourism')}/raw_ine_tourism"
    return run_ingest_tourism(spark, common.tourism_series(spark, folder),
                              common.mapping(spark, folder), target)[0]


def classify_series(spark: SparkSession, folder: str) -> DataFrame:
    """Province, metric and outcome of every downloaded series."""
    return series.classify_series(common.tourism_series(spark, folder),
                                  common.mapping(spark, folder)).drop("Data")


def stage_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed monthly weather rows, published as the view ``stg_aemet``."""
    return sinks.materialize(common.staged_climate(spark, folder), "stg_aemet")


def stage_tourism(spark: SparkSession, folder: str) -> DataFrame:
    """Typed demand rows of every load, published as the view ``stg_ine_tourism``."""
    return sinks.materialize(common.staged_tourism(spark, folder), "stg_ine_tourism")


def impute_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped weather with missing temperatures filled by province-month means."""
    return common.weather(spark, folder)


def pivot_tourism(spark: SparkSession, folder: str) -> DataFrame:
    """Travellers and overnight stays side by side per province and month."""
    return common.demand(spark, folder)


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the panel and writes it as the table ``mart_weather_tourism``."""
    staged_weather = stage_climate(spark, folder)
    staged_demand = stage_tourism(spark, folder)
    weather = panel_ops.impute_temperatures(
        panel_ops.mapped_weather(staged_weather, common.mapping(spark, folder)))
    built = panel_ops.build_panel(weather, panel_ops.pivot_tourism(staged_demand))
    path = f"{new_job_dir(spark, 'build_panel')}/mart_weather_tourism"
    table = sinks.materialize(built, "mart_weather_tourism", kind="table", path=path, partition_by=("year",))
    common.remember(spark, folder, "panel", versions.current_folder(spark, path), schemas.PANEL_COLUMNS)
    return table


def publish_panel(spark: SparkSession, folder: str, name: str = "published_panel", place: str | None = None) -> DataFrame:
    """Publishes the panel as the lasting table ``name`` and returns it as another session finds it.

    Each run replaces all rows, which are kept in ``place``, by default beside the catalog's own
    tables. Until the new rows are complete, and if a run fails, ``name`` gives the former ones.
    """
    database = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri
    sinks.materialize(common.panel(spark, folder), name, kind="table", path=place or f"{database}/{name}_versions",
                      partition_by=("year",))
    return spark.newSession().table(name)


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen declared checks of the staged tables and the panel."""
    return quality.run_checks({"stage_climate": common.staged_climate(spark, folder),
                               "stage_tourism": common.staged_tourism(spark, folder),
                               "build_panel": common.panel(spark, folder)})


def export_snapshot(spark: SparkSession, folder: str) -> tuple[str, int]:
    path = f"{new_job_dir(spark, 'export_panel_snapshot')}/mart_weather_tourism.parquet"
    return path, sinks.export_parquet(common.panel(spark, folder), path).rows


def export_panel_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the panel's Parquet snapshot and returns it as read back."""
    path, _ = export_snapshot(spark, folder)
    return spark.read.parquet(path)


def load_panel_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The panel read from its snapshot, with the month-start date added."""
    path, _ = export_snapshot(spark, folder)
    return panel_ops.with_month_start(spark.read.parquet(path))


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per province and temperature: missing, imputed and still missing months."""
    return panel_ops.imputation_audit(common.weather(spark, folder, keep_original=True))


def tourism_without_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Demand months the panel loses for lack of weather, with the reason."""
    return panel_ops.tourism_without_weather(common.demand(spark, folder), common.weather(spark, folder),
                                             common.mapping(spark, folder))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows extracted, loaded and exported by one run of the ingestion and export jobs."""
    job = new_job_dir(spark, "load_counts")
    _, climate = run_ingest_climate(spark, common.climate_files(spark, folder), f"{job}/raw_aemet_climate")
    _, tourism = run_ingest_tourism(spark, common.tourism_series(spark, folder),
                                    common.mapping(spark, folder), f"{job}/raw_ine_tourism")
    exported = sinks.export_parquet(common.panel_plan(spark, folder), f"{job}/mart_weather_tourism.parquet")
    rows = [("ingest_climate", "extracted", climate["extracted"]),
            ("ingest_climate", "loaded", climate["loaded"]),
            ("ingest_tourism", "extracted", tourism["extracted"]),
            ("ingest_tourism", "loaded", tourism["loaded"]),
            ("export_panel_snapshot", "exported", exported.rows)]
    return spark.createDataFrame(rows, "job string, step string, rows bigint")


def duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads appended more than once, by load time and series."""
    return load_ops.duplicate_loads(common.tourism_loads(spark, folder))


def revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Largest kept value against the latest loaded value per province, metric and month."""
    return load_ops.revision_audit(common.staged_tourism(spark, folder))


def revisions_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """How final a fresh demand figure is: later revisions by the age of the figure."""
    return load_ops.revisions_by_age(staging.stage_tourism(common.tourism_loads(spark, folder), carry=("serie_name",)))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """One line per load of the raw demand table."""
    return load_ops.load_history(common.tourism_loads(spark, folder))


def download_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures that today's download adds or raises, and whether they reach the panel."""
    mapping = common.mapping(spark, folder)
    downloaded = series.flatten_series(
        series.classify_series(common.tourism_series(spark, folder), mapping), common.run_timestamp())
    return load_ops.download_impact(common.staged_tourism(spark, folder), staging.stage_tourism(downloaded),
                                    panel_ops.mapped_weather(common.staged_climate(spark, folder), mapping))


def configured_panel(spark: SparkSession, snapshot: str, database: dict | None = None) -> DataFrame:
    """The panel from ``database`` if one is configured, otherwise from its ``snapshot``.

    ``database`` holds the arguments of :func:`panelspark.sources.jdbc.read_panel` (``url`` at
    least). The configuration alone decides: a database that cannot be reached is an error.
    """
    found = spark.read.parquet(snapshot) if database is None else jdbc.read_panel(spark, **database)
    dated = panel_ops.with_month_start(found)
    return dated.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PANEL], "date",
                        F.lit("snapshot" if database is None else "database").alias("source"))


def load_configured_panel(spark: SparkSession, folder: str, database: dict | None = None) -> DataFrame:
    """The panel for an analysis, from wherever the configuration says it is kept."""
    return configured_panel(spark, "" if database else export_snapshot(spark, folder)[0], database)
