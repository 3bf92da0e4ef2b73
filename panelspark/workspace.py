"""Where jobs keep the tables, checkpoints and progress they write.

Everything a job writes lives under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder every executor can reach. Only a local session without
that setting gets a fresh private folder, so tests and single-machine runs work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set one only for local runs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # set as a runtime setting only: DataFrame.checkpoint() needs it on the context
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="panelspark-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/panelspark/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What is costly to compute is computed once, and a lost executor costs only a reread.
    """
    path = f"{new_job_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
