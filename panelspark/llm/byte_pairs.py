"""Byte-level BPE over a whole corpus, with each distinct word encoded once.

A word's ids don't depend on the text around it. So the distinct words of all blocks of
documents are shuffled by word, each is encoded once, and its ids go back to the blocks,
which put their documents together by position.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import tokenizer_file
from panelspark.llm.word_blocks import WORDS, packed_places, unpacked_places, word_blocks
from panelspark.sources.tables import read_table
from panelspark.workspace import new_job_dir

GROUP_CHARS = 2_000_000_000  # of text whose words one group may hold; bounds what a task encodes at once


@functools.cache
def token_bytes(path: str) -> dict[bytes, int]:
    """The ids of a rank file by the bytes they stand for."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


@functools.cache
def bytes_of_tokens(path: str) -> dict[int, bytes]:
    """The table that decodes: what each id of a rank file stands for."""
    return {rank: word for word, rank in token_bytes(path).items()}


def encode_documents(docs: DataFrame, ranks: str, finish: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                     columns: str = "doc_id long, ids binary") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each whole text.

    A null text counts as empty and has no ids; repeated rows are all encoded. Words travel in
    packed groups, whose number grows with the texts. ``finish`` may turn these rows,
    a block at a time, into others with the given ``columns``, where they are made.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    groups = max(partitions, chars // GROUP_CHARS)

    def group_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            dealt = []
            for words in batch["words"]:
                order = np.array(sorted(range(len(words)), key=words.__getitem__), dtype=np.int64)
                words = words[order]
                group = np.array([zlib.crc32(w.encode()) % groups for w in words], dtype=np.int64)
                dealt.append([{"group": g, "words": zlib.compress("".join(words[at]).encode(), 1), "lengths": packed_places(
                    np.array([len(w) for w in words[at]])), "places": packed_places(order[at])}
                    for g in np.unique(group).tolist() for at in [np.flatnonzero(group == g)]])
            yield batch.assign(words=dealt)

    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        import tiktoken

        bpe = tiktoken.Encoding("ranks", pat_str=WORDS.pattern, mergeable_ranks=token_bytes(ranks), special_tokens={})
        known: dict[str, list[int]] = {}
        packed = []
        for listed, lengths in zip(rows.pop("words"), rows.pop("lengths")):
            text = zlib.decompress(listed).decode()
            ends = np.cumsum(unpacked_places(lengths)).tolist()
            words = [text[a:b] for a, b in zip([0, *ends], ends)]
            for new in set(words).difference(known):
                known[new] = bpe.encode_ordinary(new)
            ids = [known[w] for w in words]
            packed.append((packed_places(np.array([len(i) for i in ids])),
                           packed_places(np.fromiter(chain.from_iterable(ids), dtype=np.int64))))
        return rows[["block", "places"]].assign(lengths=[p[0] for p in packed], ids=[p[1] for p in packed])

    def reassemble(block: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        row, known = block.iloc[0], {}
        for w in words.itertuples():
            ids, ends = unpacked_places(w.ids).tobytes(), 4 * np.cumsum(unpacked_places(w.lengths), dtype=np.int64)
            known.update(zip(unpacked_places(w.places).tolist(),
                             [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]))
        places, ends = unpacked_places(row["places"]), np.cumsum(row["lengths"])
        encoded = pd.DataFrame({"doc_id": pd.array(row["doc_ids"], dtype="Int64"), "ids": [
            b"".join(map(known.__getitem__, places[end - n:end].tolist())) for n, end in zip(row["lengths"], ends)]})
        return finish(encoded) if finish else encoded

    grouped = word_blocks(docs).drop("times").mapInPandas(
        group_words, "block long, doc_ids array<long>, lengths array<int>, places binary, "
                     "words array<struct<group: int, words: binary, lengths: binary, places: binary>>")
    # stored by block, so that the texts stay where they are while the words go round
    table, folder = f"words_{uuid.uuid4().hex}", new_job_dir(spark, "words")
    (grouped.write.option("path", f"{folder}/rows").bucketBy(partitions, "block").saveAsTable(table))
    blocks = spark.table(table)
    encoded = (blocks.select("block", F.explode("words").alias("w")).select("block", "w.*")
               .groupBy("group").applyInPandas(encode, "block long, places binary, lengths binary, ids binary"))
    found = (blocks.drop("words").groupBy("block").cogroup(encoded.groupBy("block"))
             .applyInPandas(reassemble, columns))
    spark.sql(f"DROP TABLE {table}")  # only the name, which the rows no longer need; their files stay
    return found


def decoded_text(ids: bytes, ranks: str) -> bytes:
    """The bytes that packed ``ids`` stand for."""
    return b"".join(map(bytes_of_tokens(ranks).__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``decoded``: the bytes that ``ids`` stand for. The table of tokens is small and fixed."""
    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: decoded_text(i, ranks))

    return encoded.withColumn("decoded", decoded("ids"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def digests(encoded: pd.DataFrame) -> pd.DataFrame:
        def decimal(ids: bytes) -> bytes:
            return ",".join(map(str, np.frombuffer(ids, dtype="<u4").tolist())).encode()

        ids = encoded.pop("ids")
        return encoded.assign(
            n_tokens=[len(i) // 4 for i in ids], ids_sha256=[hashlib.sha256(decimal(i)).hexdigest() for i in ids],
            decoded_sha256=[hashlib.sha256(decoded_text(i, ranks)).hexdigest() for i in ids])

    return encode_documents(read_table(spark, folder, "documents"), ranks, digests,
                            "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
