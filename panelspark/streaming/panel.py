"""The panel kept current while weather files and demand loads keep arriving.

Provinces are dealt into buckets by a hash of their names. Three tables are kept, all divided by
bucket: mapped weather, the largest demand value of each month, and the panel. A batch reads and
replaces only the buckets of provinces it touches, in its own table and then in the panel, whose
rows follow from the other two. So imputation sees values of later years as they arrive, and demand
maxima rise with later loads. One lock in the driver keeps the two streams from merging at once.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelspark import schemas
from panelspark.operators import panel as panel_ops
from panelspark.operators import staging, upsert
from panelspark.plans import common
from panelspark.plans.incremental import STAGED_STORED, staged_with_landing
from panelspark.sources.versions import read_parts, replace_parts
from panelspark.streaming.batches import start_batches
from panelspark.streaming.tourism import tourism_stream

BUCKET = T.StructField("bucket", T.IntegerType())
WEATHER = T.StructType([*STAGED_STORED.fields, *schemas.PANEL.fields[:2], BUCKET])  # with province and region
DEMAND = T.StructType([T.StructField("province_name", T.StringType()), T.StructField("metric", T.StringType()),
                       T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                       T.StructField("value", schemas.MEASURE_DECIMAL), BUCKET])
PANEL = T.StructType([*schemas.PANEL.fields, BUCKET])


class PanelRefresh:
    """State tables of a refreshing panel under ``root``."""

    def __init__(self, spark: SparkSession, root: str, mapping: DataFrame, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.mapping = mapping
        self.buckets = buckets
        self.lock = threading.Lock()

    def _table(self, name: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/{name}", "bucket", schema, buckets)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("province_name"), F.lit(self.buckets)).cast("int"))

    def _merge(self, rows: DataFrame, name: str, schema: T.StructType, merge) -> None:
        """Merges ``rows`` into a table and rebuilds the panel for the buckets they are in."""
        rows = self._bucketed(rows).select(*schema.fieldNames()).persist()
        try:
            with self.lock:
                touched = [r[0] for r in rows.select("bucket").distinct().collect()]  # at most all buckets
                replace_parts(merge(self._table(name, schema, touched), rows), f"{self.root}/{name}", "bucket")
                weather = panel_ops.impute_temperatures(self._table("weather", WEATHER, touched))
                demand = panel_ops.pivot_tourism(self._table("demand", DEMAND, touched))
                replace_parts(self._bucketed(panel_ops.build_panel(weather, demand)), f"{self.root}/panel", "bucket")
        finally:
            rows.unpersist()

    def merge_weather(self, files: DataFrame) -> None:
        """Brings in landed weather files."""
        staged = staged_with_landing(files, common.run_timestamp())
        self._merge(panel_ops.mapped_weather(staged, self.mapping), "weather", WEATHER, upsert.merge_station_years)

    def merge_demand(self, loads: DataFrame) -> None:
        """Brings in raw demand rows."""
        def largest(current: DataFrame, rows: DataFrame) -> DataFrame:
            keys = [c for c in DEMAND.fieldNames() if c != "value"]
            return current.unionByName(rows).groupBy(*keys).agg(F.max("value").alias("value"))

        self._merge(staging.stage_tourism(loads), "demand", DEMAND, largest)

    def start_weather(self, files: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Starts bringing in a stream of landed files."""
        return start_batches(files, lambda batch, _: self.merge_weather(batch), checkpoint, available_now)

    def start_demand(self, source_dir: str, checkpoint: str, max_files_per_trigger: int = 16,
                     available_now: bool = True) -> StreamingQuery:
        """Starts bringing in raw demand files as they arrive in ``source_dir``."""
        return start_batches(tourism_stream(self.spark, source_dir, max_files_per_trigger),
                             lambda batch, _: self.merge_demand(batch), checkpoint, available_now)

    def current(self) -> DataFrame:
        """The panel as it is now."""
        return self._table("panel", PANEL).select(*schemas.PANEL.fieldNames())
