"""A corpus prepared for training: known language, good quality, no near copies, packed.

Every stage reads what the stage before it wrote and works on all of it. Documents are told
apart by id and text together, so those without an id, or with one that others share, stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.language import UNKNOWN, identify_languages
from panelspark.llm.near_copies import near_copy_groups
from panelspark.llm.packing import pack_documents
from panelspark.llm.quality import document_key, without_common_lines
from panelspark.llm.tables import saved, tokenizer_file
from panelspark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, whatever language that is.

    Where no document is labelled, there is nothing to tell it by, and all texts with letters stay.
    """
    found = identify_languages(docs.withColumn("doc_id", document_key()), F.lit(True))
    known = found.where(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select(F.col("doc_id").alias("_key"))
    return docs.withColumn("_key", document_key()).join(known, "_key", "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines their source repeats."""
    return without_common_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without an id if none has any."""
    keyed = docs.withColumn("_key", document_key())
    groups = near_copy_groups(docs.withColumn("doc_id", document_key())).select(
        F.col("doc_id").alias("_key"), "component_id").distinct()
    first = (keyed.select("_key", "doc_id").distinct().join(groups, "_key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")))
    return (keyed.join(first.select("first._key"), "_key", "left_semi").dropDuplicates(["_key"])
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
