"""Packing tokenized documents into as few fixed-length training sequences as possible.

Piece lengths are whole numbers up to the sequence length, so the packing problem is fully
described by how many pieces there are of each length. The search works on those counts
alone; each filling it chooses stands for many sequences, and Spark then deals the pieces
into the places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.encoding import text_encoder
from panelspark.llm.tables import documents_text, numbered_within, saved, tokenizer_file
from panelspark.sources.tables import read_table

END_ID = 0
ROWS_PER_CELL = 1_000
Filling = tuple[int, ...]
Plan = list[tuple[Filling, int]]  # what sequences hold, and how many hold just that


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: each size, largest first, goes where it leaves the least room."""
    room: dict[int, Plan] = defaultdict(list)
    room_left = np.zeros(capacity + 1, dtype=bool)
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            fits = np.flatnonzero(room_left[size:])
            space = size + int(fits[0]) if len(fits) else capacity
            filling, times = room[space].pop() if len(fits) else ((), left)
            copies = min(space // size, left)
            used = min(times, left // copies)
            if times > used and len(fits):
                room[space].append((filling, times - used))
            room_left[space] = bool(room[space])
            room[space - copies * size].append((filling + (size,) * copies, used))
            room_left[space - copies * size] = True
            left -= used * copies
    return [entry for entries in room.values() for entry in entries]


def sequences(plan: Plan) -> int:
    return sum(times for _, times in plan)


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences below which no packing can go (Martello and Toth's L2)."""
    sizes = np.array(sorted(counts), dtype=np.int64)
    if not len(sizes):
        return 0
    times = np.array([counts[s] for s in sizes.tolist()], dtype=np.int64)
    most = 0
    for small in [0, *sizes[sizes * 2 <= capacity].tolist()]:
        alone = int(times[sizes > capacity - small].sum())
        half = (sizes * 2 > capacity) & (sizes <= capacity - small)
        rest = (sizes * 2 <= capacity) & (sizes >= small)
        spare = int((times * (capacity - sizes))[half].sum())
        over = max(0, int((times * sizes)[rest].sum()) - spare)
        most = max(most, alone + int(times[half].sum()) + -(-over // capacity))
    return most


def _dominated(filling: Filling, by: Filling) -> bool:
    """Whether the pieces of ``filling`` fit into the places that the pieces of ``by`` take."""
    if not filling:
        return True
    return any(filling[0] <= place and _dominated(filling[1:], by[:i] + (place - filling[0],) + by[i + 1:])
               for i, place in enumerate(by))


def fillings(counts: dict[int, int], room: int, width: int) -> list[Filling]:
    """Undominated ways to fill ``room`` with remaining pieces, least waste first.

    The first two pieces are among the ``width`` largest that fit; after them the largest
    that fits is taken each time.
    """
    sizes = sorted(counts)

    def extend(left: int, end: int, chosen: Filling) -> Iterator[Filling]:
        i, tried = bisect_right(sizes, left, hi=end) - 1, 0
        while i >= 0 and tried < (width if len(chosen) < 2 else 1):
            if chosen.count(sizes[i]) < counts[sizes[i]]:
                tried += 1
                yield from extend(left - sizes[i], i + 1, chosen + (sizes[i],))
            i -= 1
        if not tried:
            yield chosen

    found = sorted(set(extend(room, len(sizes), ())), key=lambda f: (-sum(f), len(f), f))[:2 * width]
    return [f for i, f in enumerate(found)
            if len(f) > 5 or not any(_dominated(f, g) for g in found[:i] if len(g) <= len(f))]


def pack_counts(counts: dict[int, int], capacity: int, width: int = 6, nodes: int = 4_000) -> Plan:
    """The plan with the fewest sequences found by bin completion.

    Branch and bound: take the largest remaining piece, try the undominated fillings of the
    room beside it, for as many sequences at once as there are pieces for, or for one. A
    branch ends when its waste rules out beating the best plan. Best fit gives the first
    plan and finishes promising branches. The search stops at the lower bound, which it
    nearly always reaches where short pieces abound, or after ``nodes`` steps.
    """
    counts = {s: n for s, n in counts.items() if n}
    best, bound = best_fit(counts, capacity), fewest_possible(counts, capacity)
    pieces = sum(s * n for s, n in counts.items())

    def choices(left: dict[int, int]) -> Iterator[tuple[Filling, int]]:
        largest = max(left)
        others = {s: n - (s == largest) for s, n in left.items()}
        for filling in fillings({s: n for s, n in others.items() if n}, capacity - largest, width):
            chosen = (largest, *filling)
            most = min(left[s] // chosen.count(s) for s in set(chosen))
            yield chosen, most
            if most > 1:
                yield chosen, 1

    path: Plan = []
    frames = [(counts, choices(counts), 0)] if counts else []
    for step in range(nodes):
        if not frames or sequences(best) == bound:
            break
        left, options, waste = frames[-1]
        filling, times = next(options, (None, 0))
        if filling is None:
            frames.pop()
            path = path[:-1]
            continue
        waste += times * (capacity - sum(filling))
        if waste > (sequences(best) - 1) * capacity - pieces:
            continue
        rest = {s: n - times * filling.count(s) for s, n in left.items()}
        rest = {s: n for s, n in rest.items() if n}
        path = [*path[:len(frames) - 1], (filling, times)]
        if not rest or step % 500 == 499:
            finished = path + best_fit(rest, capacity)
            best = min(best, finished, key=sequences)
        if rest:
            frames.append((rest, choices(rest), waste))
    return best


def places(plan: Plan) -> pd.DataFrame:
    """For each length and run of equal places: the first number of the pieces that go there,
    the first sequence, how many places each sequence has, and where the first one begins."""
    rows, sequence, taken = [], 0, defaultdict(int)
    for filling, times in plan:
        offset = 0
        for size in sorted(set(filling), reverse=True):
            copies = filling.count(size)
            rows.append((size, taken[size], sequence, copies, offset))
            taken[size] += copies * times
            offset += copies * size
        sequence += times
    return (pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"], dtype="int64")
            .sort_values(["length", "first"], ignore_index=True))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Each document's ids and end id, cut into pieces only where it is longer than a sequence.

    The first piece takes what is left over, the others fill a sequence each.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents_text(docs).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document stands in training sequences of ``capacity`` ids.

    One row per piece: ``sequence_id`` and ``offset`` say where it goes, gapless from 0. A
    null or empty text is its end id alone; repeated rows are packed each on its own; an
    empty table needs no sequences.
    """
    pieces = saved(token_pieces(docs, vocabulary, capacity), "packing")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # one per length
    where = places(pack_counts(counts, capacity))
    wide = 1 + max(counts.values(), default=0)
    keys = (where["length"] * wide + where["first"]).to_numpy()
    table = where.to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = table[np.searchsorted(keys, length.to_numpy() * wide + number.to_numpy(), side="right") - 1]
        within = number.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + within // row[:, 3],
                             "offset": row[:, 4] + within % row[:, 3] * row[:, 0]})

    order = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    numbered = numbered_within(pieces, "length", order, "number", 1 + max(counts.values(), default=0) // ROWS_PER_CELL)
    return (numbered.withColumn("place", placed("length", "number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
