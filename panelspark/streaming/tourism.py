"""The curated demand table maintained from the raw demand table read as a stream.

Every micro-batch is staged and merged into the curated table. The merge is idempotent
and order-free, so a replayed batch, repeated rows, a load split over several batches
and late loads (older than ones already merged) all end in the same table. No row is
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelspark import schemas
from panelspark.operators import staging
from panelspark.plans.incremental import compact_demand, merge_tourism_loads
from panelspark.streaming.batches import start_batches


def tourism_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Raw demand rows as their files arrive in ``source_dir``."""
    return (spark.readStream.schema(schemas.RAW_TOURISM)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def start_tourism_curation(spark: SparkSession, source_dir: str, path: str, checkpoint: str,
                           max_files_per_trigger: int = 16, available_now: bool = True,
                           compact_every: int = 16) -> StreamingQuery:
    """Starts merging raw demand files from ``source_dir`` into the curated table at ``path``.

    Every ``compact_every`` batches, what was merged since is folded into the curated rows.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_tourism_loads(spark, path, staging.stage_tourism(batch))
        if (batch_id + 1) % compact_every == 0:
            compact_demand(spark, path)

    return start_batches(tourism_stream(spark, source_dir, max_files_per_trigger), merge, checkpoint, available_now)
