"""Starting a stream that hands its micro-batches to a function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    """Calls ``handle`` for every micro-batch, with progress kept in ``checkpoint``.

    ``available_now`` handles what has arrived and stops; otherwise the stream looks every minute.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
