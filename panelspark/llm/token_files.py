"""Compact token-id files: static range asymmetric numeral coding with random access.

A token folder holds two Parquet tables, so any store Spark can write to will do.
``frequencies`` gives each id's share of 2**18 slots, counted over the whole corpus.
``blocks`` holds the documents in ascending order, some 2**18 ids a row. A block is coded
on its own in segments of 2**13 ids; each segment keeps the states and the word position
from which its 32 interleaved coders can be restarted, so segments decode side by side, and
each block a checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.encoding import text_encoder
from panelspark.llm.tables import documents_text, saved, tokenizer_file
from panelspark.sources.tables import read_table
from panelspark.workspace import new_job_dir

END_ID = 1
BITS = 18  # the frequencies sum to 2**BITS
LOWEST = np.uint64(1 << 31)  # coder states stay from here up to 2**63
WORD, SLOT = np.uint64(32), np.uint64((1 << BITS) - 1)
LANES, STEPS = 32, 256
BLOCK_IDS = 1 << 18


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of 2**BITS slots in proportion to ``counts``, at least one for each id that occurs."""
    present = counts > 0
    if not present.any():
        return np.zeros(len(counts), dtype=np.uint64)
    spare = (1 << BITS) - int(present.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << BITS} different ids")
    shares = present + np.floor(counts * (spare / counts.sum())).astype(np.int64)
    shares[np.argmax(counts)] += (1 << BITS) - shares.sum()
    return shares.astype(np.uint64)


@dataclass
class BlockCoder:
    """Codes arrays of ids under one frequency table."""

    shares: np.ndarray

    def __post_init__(self) -> None:
        self.begins = np.concatenate([[0], np.cumsum(self.shares)[:-1]]).astype(np.uint64)
        self.id_at = np.repeat(np.arange(len(self.shares), dtype=np.uint32), self.shares.astype(np.int64))
        self.filler = int(np.argmax(self.shares))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
        """States and word positions of the segments, and the coded words."""
        segments = -(-len(ids) // (STEPS * LANES))
        padded = np.full(segments * STEPS * LANES, self.filler, dtype=np.int64)
        padded[:len(ids)] = ids
        padded = padded.reshape(segments, STEPS, LANES)
        state = np.full((segments, LANES), LOWEST)
        words = np.zeros(padded.shape, dtype="<u4")
        written = np.zeros(padded.shape, dtype=bool)
        for step in range(STEPS - 1, -1, -1):  # the last id coded is the first one decoded
            share, begin = self.shares[padded[:, step]], self.begins[padded[:, step]]
            full = state >= share << np.uint64(63 - BITS)
            words[:, step], written[:, step] = state, full  # the low 32 bits
            state = np.where(full, state >> WORD, state)
            quotient, rest = np.divmod(state, share)
            state = (quotient << np.uint64(BITS)) + rest + begin
        ends = np.cumsum(written.sum(axis=(1, 2)))
        positions = np.concatenate([[0], ends[:-1]]).astype("<i8")
        return state.astype("<u8").tobytes(), positions.tobytes(), words[written].tobytes()

    def decode(self, states: bytes, positions: bytes, coded: bytes, length: int) -> np.ndarray:
        """The first ``length`` ids, all segments at once."""
        state = np.frombuffer(states, dtype="<u8").reshape(-1, LANES)
        position = np.frombuffer(positions, dtype="<i8").copy()
        words = np.frombuffer(coded, dtype="<u4")
        ids = np.empty((len(position), STEPS, LANES), dtype="<u4")
        for step in range(STEPS):
            slot = state & SLOT
            ids[:, step] = found = self.id_at[slot]
            state = self.shares[found] * (state >> np.uint64(BITS)) + slot - self.begins[found]
            low = state < LOWEST
            taken = np.cumsum(low, axis=1)
            state[low] = (state[low] << WORD) | words[(position[:, None] + taken - 1)[low]]
            position += taken[:, -1]
        return ids.reshape(-1)[:length]


def id_type(vocabulary: str) -> str:
    """The smallest type that holds every id of a vocabulary file."""
    return "<u2" if text_encoder(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _tokenized_blocks(docs: DataFrame, vocabulary: str, kind: str) -> DataFrame:
    """Ids of the documents in ascending ``doc_id`` order, whole documents to a block."""
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        doc_ids, ids, before, held = [], [], 0, 0

        def block() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "first": [before], "doc_ids": [doc_ids],
                                 "lengths": [[len(i) for i in ids]], "ids": [np.concatenate(ids).tobytes()]})

        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].astype("Int64"), encoder.encode(batch["text"].tolist())):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(np.append(found, np.uint32(END_ID)).astype(kind))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    doc_ids, ids, before, held = [], [], before + held, 0
        if ids:
            yield block()

    ordered = documents_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInPandas(
        tokenize, "part int, first long, doc_ids array<long>, lengths array<int>, ids binary")


def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> None:
    """Writes the ids of all documents, each closed by its end id, as a token folder.

    A null text counts as empty; rows without ``doc_id`` come first; repeated rows are all
    written.
    """
    kind = id_type(vocabulary)
    blocks = saved(_tokenized_blocks(docs, vocabulary, kind), "token-ids")

    def count_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids, dtype=kind), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        present = np.flatnonzero(counts)
        yield pd.DataFrame({"id": present, "times": counts[present]})

    counted = blocks.select("ids").mapInPandas(count_ids, "id long, times long")
    counts = {r[0]: r[1] for r in counted.groupBy("id").agg(F.sum("times")).collect()}  # at most the vocabulary
    shares = scaled_frequencies(np.array([counts.get(i, 0) for i in range(max(counts, default=0) + 1)]))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = BlockCoder(shares)
        for batch in batches:
            coded = [coder.encode(np.frombuffer(ids, dtype=kind)) for ids in batch.pop("ids")]
            for i, name in enumerate(("states", "positions", "words")):
                batch[name] = [c[i] for c in coded]
            batch["checksum"] = [zlib.crc32(b"".join(c)) for c in coded]
            yield batch

    blocks.mapInPandas(code, "part int, first long, doc_ids array<long>, lengths array<int>, states binary, "
                             "positions binary, words binary, checksum long").write.parquet(f"{folder}/blocks")
    spark = docs.sparkSession
    spark.createDataFrame([(i, int(s)) for i, s in enumerate(shares)], "id int, share long").coalesce(1) \
        .write.parquet(f"{folder}/frequencies")


def read_token_files(spark: SparkSession, folder: str, finish: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                     columns: str = "doc_id long, start long, ids binary") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned
    32-bit integers) of each document of a token folder; a damaged block is an error.

    ``finish`` may turn these rows, a block at a time, into others with the given ``columns``,
    where they are read.
    """
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()  # at most 2**18 rows
    shares = np.array([r["share"] for r in table], dtype=np.uint64)
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = BlockCoder(shares)
        for batch in batches:
            for b in batch.itertuples():
                if zlib.crc32(b.states + b.positions + b.words) != b.checksum:
                    raise ValueError(f"damaged block at id {b.first} of part {b.part}")
                ends = np.cumsum(b.lengths)
                ids = coder.decode(b.states, b.positions, b.words, int(ends[-1]))
                found = pd.DataFrame({
                    "doc_id": pd.array(b.doc_ids, dtype="Int64"), "start": b.part_start + b.first + ends - b.lengths,
                    "ids": [i.tobytes() for i in np.split(ids, ends[:-1])]})
                yield finish(found) if finish else found

    return blocks.join(F.broadcast(starts), "part").mapInPandas(decode, columns)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of all documents and tells what reading them back gives."""
    written = new_job_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), written)

    def digests(found: pd.DataFrame) -> pd.DataFrame:
        ids = found.pop("ids")
        return found.assign(n_tokens=[len(i) // 4 for i in ids], ids_crc32=[zlib.crc32(i) for i in ids])

    return read_token_files(spark, written, digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
