"""Dealing documents into shards of nearly equal bytes, with equal texts kept together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import documents_text, numbered_within, saved
from panelspark.sources.tables import read_table

GROUP_BITS = 16  # texts are ordered by hash in 2**16 groups: some thousands for each shard
ROWS_PER_CELL = 1_000


def _reach(total: list[int], start: int, capacity: int) -> int:
    """The furthest end of a shard that begins at ``start`` and holds ``capacity`` at most."""
    return bisect_right(total, total[start] + capacity) - 1


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs cover ``sizes`` in order."""
    total = [0, *accumulate(sizes)]
    low, high = max(max(sizes, default=0), -(-total[-1] // shards)), total[-1]
    while low < high:
        middle, end = (low + high) // 2, 0
        for _ in range(shards):
            end = _reach(total, end, middle)
        low, high = (low, middle) if end == len(sizes) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first begins, with the largest shard as small as can be.

    Within that capacity each cut goes where what remains is shared out most evenly, so the
    last shards don't stay empty.
    """
    total = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # the first place from which the shards after a cut can still cover the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(total, total[earliest[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        even = total[start] + (total[-1] - total[start]) / left
        end = bisect_left(total, even)
        if end > start and even - total[end - 1] < total[min(end, len(sizes))] - even:
            end -= 1
        start = max(start, earliest[left - 1], min(end, _reach(total, start, capacity)))
        cuts.append(start)
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Each document's shard (0 to ``shards`` - 1) and its slot there (gapless from 0).

    A document's size is its text's UTF-8 bytes plus 8. Documents are ordered by a hash of
    their text, in groups of neighbouring hashes that are never cut, so equal texts share a
    shard. Only the sizes of the 2**16 groups reach the driver, whatever the table's size.
    A null text counts as empty, repeated rows each get a slot, and an empty table gives none.
    """
    text = documents_text(docs)
    sized = saved(text.select(
        "doc_id", (F.octet_length("text") + F.lit(8)).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("text"), 64 - GROUP_BITS).cast("int").alias("_texts")), "sharding")
    groups = [(r[0], r[1], r[2]) for r in sized.groupBy("_texts").agg(F.sum("size"), F.count(F.lit(1)))
              .orderBy("_texts").collect()]
    cuts = cut_points([size for _, size, _ in groups], shards) if groups else []
    begins = [groups[c][0] if c < len(groups) else 1 << GROUP_BITS for c in cuts]
    rows = [0] * shards
    for group, _, n in groups:
        rows[bisect_right(begins, group)] += n
    placed = sized.withColumn("shard", F.size(F.filter(F.array(*map(F.lit, begins)), lambda b: b <= F.col("_texts")))
                              if begins else F.lit(0))
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    numbered = numbered_within(placed, "shard", order, "slot", 1 + max(rows) // ROWS_PER_CELL)
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, folder, "documents"))
