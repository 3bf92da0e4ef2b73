"""Writing tables: append, truncate-and-reload, Parquet snapshots and named stages.

Row counts are taken while a write runs (``DataFrame.observe``), never by reading the
target back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelspark.sources import versions


@dataclass
class WriteResult:
    """Rows a write produced and whether it changed the table."""

    rows: int
    written: bool


def append_table(df: DataFrame, path: str) -> WriteResult:
    """Appends ``df`` to the Parquet table at ``path``, creating it if absent.

    Earlier contents are never truncated. Empty input adds nothing.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return WriteResult(seen.get["rows"], seen.get["rows"] > 0)


def refresh_table(df: DataFrame, path: str) -> WriteResult:
    """Replaces the table at ``path`` (see :mod:`panelspark.sources.versions`) with ``df``.

    The old rows stay readable until all new ones are there. Empty input leaves them as they are.
    """
    rows = versions.replace_table(df, path, keep_if_empty=True)
    return WriteResult(rows, rows > 0)


def export_parquet(df: DataFrame, path: str) -> WriteResult:
    """Replaces the Parquet snapshot at ``path`` entirely (never appends)."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return WriteResult(int(obs.get["rows"]), True)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Publishes a stage under ``name`` for later stages and returns it as they will see it.

    ``kind='view'`` registers a view of this session (no data moves). ``kind='table'`` stores
    the rows as the table at ``path``, laid out by ``partition_by`` so filters on those columns
    prune files, and then names them in the catalog, where every session finds them. Who reads
    ``name`` sees all old rows or all new ones. The name is a lasting view of the table's current
    folder: sessions look views up anew each time, while they remember where a table was.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table" or path is None:
        raise ValueError("a table needs kind='table' and a path")
    versions.replace_table(df, path, partition_by)
    columns = ", ".join(f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in df.schema)
    names = ".".join(quoted(part) for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {names} AS SELECT {columns} FROM "
              f"parquet.{quoted(versions.current_folder(spark, path))}")
    return spark.table(names)


def quoted(name: str) -> str:
    """``name`` as an identifier in SQL."""
    return "`" + name.replace("`", "``") + "`"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table or snapshot."""
    return spark.read.parquet(path)


def union_batches(*frames: DataFrame) -> DataFrame:
    """UNION ALL of batches aligned by column name; a column missing from a batch is NULL
    there and repeated rows stay."""
    if not frames:
        raise ValueError("union_batches needs at least one DataFrame")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
