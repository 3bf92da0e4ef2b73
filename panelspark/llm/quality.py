"""Quality rules: counts on each text, and lines that a source repeats across its documents.

Banners, licence lines and navigation come back in document after document of one source.
Lines are hashed and counted per source in different documents; lines above the limit are
removed, and documents that consist mostly of them are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import documents_text, saved, slices
from panelspark.sources.tables import read_table

SPACES = " \t\n\v\f\r"  # words are what stands between these
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
LINE_SHARE = 0.05  # a line in more of a source's documents than this is not theirs
LINE_DOCUMENTS = 10  # nor is one counted as repeated in fewer documents than this
KEPT_SHARE = 0.5  # of a document's words that must remain
OWN_SHARE = 0.1  # of a document's words outside frequent lines; with less it is a copy of others

MEASURES = ("_key long, source string, doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, lines array<struct<line: long, words: int>>")


def line_hash(line: str) -> int:
    """A line's hash without regard to case and spacing."""
    return xxhash.xxh3_64_intdigest(" ".join(line.lower().split())) - (1 << 63)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three found twice or more in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words])
    _, pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)
    _, runs, times = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    starts = times[runs] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(starts)] |= starts
    return int(covered.sum())


def measure(text: str) -> tuple:
    """The counts on one whole text, and its lines."""
    words = text.encode("utf-8", "surrogatepass").split()  # splits at SPACES alone
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    sizes: Counter[int] = Counter()
    for line in lines:
        sizes[line_hash(line)] += len(line.encode("utf-8", "surrogatepass").split())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            [{"line": k, "words": n} for k, n in sizes.items()])


def measured_documents(docs: DataFrame) -> DataFrame:
    def measure_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]
        for batch in batches:
            texts = batch.pop("text").tolist()
            batch = batch.assign(doc_id=batch["doc_id"].astype("Int64"))
            for start, end in slices(texts):  # the lines of a text take more room than the text
                rows = batch.iloc[start:end]
                yield rows.join(pd.DataFrame([measure(t) for t in texts[start:end]], columns=names, index=rows.index))

    text = documents_text(docs, F.coalesce("source", F.lit("")).alias("source"))
    return text.select(document_key().alias("_key"), "source", "doc_id", "text").mapInPandas(measure_all, MEASURES)


def document_key() -> Column:
    """Tells documents apart even where an id is missing or repeated."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def common_lines(measured: DataFrame) -> DataFrame:
    """``source`` and ``line`` of the lines above the limit.

    Documents are counted once for all their near copies, so a line spread by copies of one
    text is no banner. Documents are told apart by the smallest line hash among the lines that
    are not frequent themselves, of which every further document brings new ones. Those with
    hardly any text besides frequent lines count as one.
    """
    lines = measured.select("_key", "source", F.explode("lines").alias("l")).select("_key", "source", "l.*")
    texts = (measured.groupBy("source")  # at most about the documents told apart below, as frequent lines count here
             .agg(F.approx_count_distinct(F.array_min("lines.line")).alias("texts")))
    frequent = saved(lines.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= LINE_DOCUMENTS).join(texts, "source")
                     .where(F.col("n") > LINE_SHARE / 2 * F.col("texts"))
                     .select("source", "line", F.lit(True).alias("frequent")), "frequent-lines")
    own = F.col("frequent").isNull()
    enough = F.sum(F.when(own, F.col("words")).otherwise(0)) >= OWN_SHARE * F.sum("words")
    told_apart = saved(lines.join(frequent, ["source", "line"], "left").groupBy("source", "_key")
                       .agg(F.when(enough, F.min(F.when(own, F.col("line")))).alias("mark"),
                            F.collect_set(F.when(~own, F.col("line"))).alias("lines")), "own-lines")
    often = (told_apart.select("source", "mark", F.explode("lines").alias("line")).distinct()
             .groupBy("source", "line").agg(F.count(F.lit(1)).alias("different")))
    sources = told_apart.select("source", "mark").distinct().groupBy("source").agg(F.count(F.lit(1)).alias("all"))
    return (often.where(F.col("different") >= LINE_DOCUMENTS).join(sources, "source")
            .where(F.col("different") > LINE_SHARE * F.col("all")).select("source", "line"))


def judge_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The verdict on every document, and the common lines it rests on.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three.
    ``kept``: passes that, and at least half of its words are outside its source's common
    lines. Null texts are empty and fail; a null source is a source of its own; repeated rows
    are each judged.
    """
    measured = saved(measured_documents(docs), "quality")
    common = saved(common_lines(measured), "common-lines")
    found = (measured.select("_key", "source", F.explode("lines").alias("l")).select("_key", "source", "l.*")
             .join(common, ["source", "line"]).groupBy("_key").agg(F.sum("words").alias("lost")))
    copies = measured.groupBy("_key").agg(F.count(F.lit(1)).alias("copies"))
    lost = found.join(copies, "_key").select("_key", (F.col("lost") / F.col("copies")).alias("lost"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    verdict = (measured.drop("lines").join(lost, "_key", "left")
               .withColumn("base_failed", failed)
               .withColumn("kept", ~failed & (left >= KEPT_SHARE * F.col("n_words"))))
    return verdict, common


def without_common_lines(docs: DataFrame) -> DataFrame:
    """The documents that are kept, in the columns of ``docs``, without their source's common lines.

    Where lines go, ``n_chars`` follows the text. Rows without text are not kept.
    """
    verdict, common = judge_documents(docs)
    kept = docs.withColumn("_key", document_key()).join(
        verdict.where("kept").select("_key").distinct(), "_key", "left_semi")
    listed = common.groupBy("source").agg(F.collect_list("line").alias("_common"))  # few: each is in many documents
    listed = listed.withColumnRenamed("source", "_source")
    kept = kept.join(listed, F.coalesce("source", F.lit("")) == F.col("_source"), "left")

    @F.pandas_udf("string")
    def rest(text: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(x for x in t.split("\n") if not x.strip(SPACES) or line_hash(x) not in lines)
                          for t, lines in zip(text, map(set, common))])

    changed = F.when(F.col("_common").isNotNull(), rest("text", F.coalesce("_common", F.array().cast("array<long>"))))
    kept = kept.withColumn("text", F.coalesce(changed, F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    verdict, _ = judge_documents(read_table(spark, folder, "documents"))
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept")
