"""Helpers shared by the text operators: input columns, intermediate tables, numbering."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.workspace import saved as saved


def documents_text(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (a null text as the empty one) and the columns named in ``more``.

    Other columns are left out here, so none of them can clash with a result's columns.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def numbered_within(df: DataFrame, group: str, order: list[Column], name: str, cells: int) -> DataFrame:
    """Adds ``name``: gapless numbers from 0 within each ``group``, however large a group is.

    Rows of a group are dealt into ``cells`` cells by a hash of ``order``; each cell is
    numbered on its own and starts where the cells before it end. ``df`` is read twice, so
    it should be a stored table.
    """
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_cell").alias("_of"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(inside))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_place") - 1)
            .drop("_cell", "_place", "_group", "_of", "_start"))


def slices(texts: list[str], limit: int = 2_000_000, rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` characters, and at most ``rows`` texts, to bound what
    a task holds at once."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= limit or i + 1 - start == rows:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
