"""Exact Jaccard join of documents on word shingles, with PartEnum signatures.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / (1 + t) of
their summed sizes. PartEnum splits the hash domain into so many parts that some part holds
at most one of the differences, splits each part in three, and takes every two of the three
as a signature: one of them is untouched by the difference, so similar sets of one size band
share a signature, and no pair is ever missed.

Texts with equal sets are one class throughout. Documents with a common signature are first
compared with the smallest of them only; all other pairs matter only where that leaves them
in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.shingles import mixed, shingle_sets
from panelspark.llm.tables import documents_text, saved, slices
from panelspark.sources.tables import read_table

PERCENT = 75
PART_SIZE = 6  # elements to a part in the largest sets of a band
GROUP_SIGNATURES = 2_000_000
GROUP_PAIRS = 4_000
GROUP_MEMBERS = 100_000
PAIRS_AT_ONCE = 500_000  # crowds repeat pairs, which are dropped each time so many have come
FREQUENT = 0.01  # share of all documents
CELLS = 1 << 18  # of the hash domain, in which shingles are counted together
BLOCKS = 256  # in which the counts of cells travel
HASHED_AT_ONCE = 1 << 18  # characters; hashing takes some fifty bytes for each

# size bands, each a third wider than the last: a partner is in the same or the next one
BANDS = np.unique(np.ceil((100 / PERCENT) ** np.arange(100)).astype(np.int64))


def differences(a: int, b: int) -> int:
    """How many elements two sets of these sizes may not share and still be linked."""
    return (100 - PERCENT) * (a + b) // (100 + PERCENT)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets are similar enough, exactly."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def part_signatures(shingles: np.ndarray, largest: int, salt: int) -> tuple[np.ndarray, int]:
    """The signatures of a sorted set, and in how many parts one difference can't hide it."""
    parts = -(-largest // PART_SIZE)
    third = ((shingles >> np.uint64(32)) * np.uint64(3 * parts) >> np.uint64(32)).astype(np.int64)
    held = np.bincount(third, minlength=3 * parts)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    ends = np.cumsum(held)
    sums = (running[ends] - running[ends - held]).reshape(parts, 3)
    held = held.reshape(parts, 3)
    without = sums.sum(axis=1, keepdims=True) - sums  # the other two thirds
    label = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(salt << 32)
    filled = held.sum(axis=1, keepdims=True) > held
    return mixed(without + mixed(label))[filled], int(((held > 0).sum(axis=1) > 1).sum())


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """All signatures of a set, so that any two linked sets have one in common.

    Shingles found in many documents are left out first: that removes no guarantee as long
    as enough parts are filled, and keeps a passage that everybody quotes from bringing its
    readers together. Sets with too few filled parts add signatures of the full set, and, if
    these are too few as well, as many of their first shingles as may differ plus one. Of two
    linked sets, the one that stops earlier is found by what both have up to there.
    """
    size = len(shingles)
    rare = shingles[~np.isin(shingles, frequent, assume_unique=True)] if len(frequent) else shingles
    band = int(np.searchsorted(BANDS, size, side="right"))
    found = []
    for b in (band, band + 1):
        largest = int(BANDS[b]) - 1
        differ = differences(size, min(100 * size // PERCENT, largest))
        for level, kept in enumerate((rare, shingles)):
            some, safe = part_signatures(kept, largest, 4 * b + level)
            found.append(some)
            if 2 * safe > differ:
                break
        else:
            found.append(mixed(shingles[:differ + 1] + np.uint64(4 * b + 2)))
    return np.concatenate(found)


def sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of so many cells of the domain: whether it holds an odd number of elements.

    An element that only one of two sets has changes one bit, so sketches never differ by more
    than the sets do. There are two to four cells for each element.
    """
    cells = 1 << max(int(len(shingles)).bit_length() + 1, 6)
    held = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(bool), bitorder="little").tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of words, all brought to the number of cells of the smallest."""
    width = min(map(len, sketches)) // 8
    rows = np.empty((len(sketches), width), dtype=np.uint64)
    for row, packed in zip(rows, sketches):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(packed, dtype=np.uint64).reshape(-1, width), axis=0)
    return rows


def cells_of(shingles: np.ndarray) -> np.ndarray:
    """The cell of the hash domain that each shingle is in."""
    return (shingles // np.uint64((1 << 64) // CELLS)).astype(np.int64)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Batches without their texts, which are given as sets; ``node`` is a 64-bit hash of the set."""
    for batch in batches:
        texts = batch.pop("text").tolist()
        for start, end in slices(texts):
            some = texts[start:end]
            sets = [s for a, b in slices(some, HASHED_AT_ONCE) for s in shingle_sets(some[a:b])]
            nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)
            yield batch.iloc[start:end].assign(node=nodes), sets


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (equal for equal sets) and ``sketch`` of each document."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sets in _sets(batches):
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array, "n_shingles": [len(s) for s in sets],
                                "node": rows["node"].to_numpy(), "sketch": [sketch(s) for s in sets]})

    return documents_text(docs).mapInPandas(describe, "doc_id long, n_shingles long, node long, sketch binary")


def crowded_cells(texts: DataFrame, least: float) -> np.ndarray:
    """For each cell of the hash domain, whether its shingles occur more than ``least`` times in all.

    The counts of a task take the same room however many texts it reads.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(CELLS, dtype=np.int64)
        for _, sets in _sets(batches):
            held += np.bincount(cells_of(np.concatenate(sets)), minlength=CELLS)
        yield pd.DataFrame({"block": range(BLOCKS), "held": [h.tobytes() for h in held.reshape(BLOCKS, -1)]})

    def crowded(rows: pd.DataFrame) -> pd.DataFrame:
        held = sum(np.frombuffer(h, dtype=np.int64) for h in rows["held"])
        return pd.DataFrame({"cell": rows["block"].iloc[0] * len(held) + np.flatnonzero(held > least)})

    found = texts.mapInPandas(count, "block int, held binary").groupBy("block").applyInPandas(crowded, "cell int")
    return np.isin(np.arange(CELLS), [r[0] for r in found.collect()])


def frequent_shingles(texts: DataFrame, documents: int) -> np.ndarray:
    """Shingles in over one percent of the documents, counted exactly over all texts.

    A shingle can't be in more documents than its cell has entries, so only those in crowded
    cells are counted one by one.
    """
    least = max(FREQUENT * documents, 2)
    crowded = crowded_cells(texts, least)
    if not crowded.any():
        return np.zeros(0, dtype=np.uint64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sets in _sets(batches):
            every = np.concatenate(sets)
            found, held = np.unique(every[crowded[cells_of(every)]], return_counts=True)
            yield pd.DataFrame({"shingle": found.view(np.int64), "documents": held})

    counted = (texts.mapInPandas(count, "shingle long, documents long").groupBy("shingle")
               .agg(F.sum("documents").alias("documents")).where(F.col("documents") > least))
    return np.sort(np.array([r[0] for r in counted.collect()], dtype=np.int64).view(np.uint64))


def shared_signatures(texts: DataFrame, frequent: np.ndarray, groups: int) -> DataFrame:
    """``members``: each different group of nodes that have a signature in common, ascending.

    Signatures travel as packed columns of 5 bytes each, dealt into ``groups`` by value.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for rows, sets in _sets(batches):
            new = {n: s for n, s in zip(rows["node"].tolist(), sets) if len(s) and n not in seen}
            if not new:
                continue
            seen.update(new)  # copies of a text are signed once in a task
            each = [signatures(s, frequent) for s in new.values()]
            every = np.concatenate(each)
            owner = np.repeat(np.arange(len(each), dtype="<u4"), [len(e) for e in each])
            group = (every >> np.uint64(40)) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            packed = every[order].view(np.uint8).reshape(-1, 8)[:, :5]
            ids = np.array(list(new), dtype="<i8")
            yield pd.DataFrame([(g, ids.tobytes(), owner[order[a:b]].tobytes(), packed[a:b].tobytes())
                                for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a],
                               columns=["group", "ids", "owners", "signatures"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        ids, owners, packed = (np.frombuffer(b"".join(rows[c]), dtype=kind) for c, kind in (
            ("ids", "<i8"), ("owners", "<u4"), ("signatures", np.uint8)))
        values = np.zeros((len(owners), 8), dtype=np.uint8)
        values[:, :5] = packed.reshape(-1, 5)
        values = values.view("<u8").ravel()
        order = np.argsort(values, kind="stable")
        values = values[order]
        same = values[1:] == values[:-1]
        met = np.append(same, False) | np.insert(same, 0, False)  # signatures met more than once
        order, values = order[met], values[met]
        # owners are numbered within their row, so only those of the signatures left are looked up
        known, held = (np.cumsum([0, *(len(x) // size for x in rows[c])]) for c, size in (("ids", 8), ("owners", 4)))
        ids = ids[known[np.searchsorted(held, order, side="right") - 1] + owners[order]]
        order = np.lexsort((ids, values))
        values, ids = values[order], ids[order]
        new = np.append(True, (values[1:] != values[:-1]) | (ids[1:] != ids[:-1]))[:len(values)]
        values, ids = values[new], ids[new]
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
        if not len(starts):
            return pd.DataFrame({"members": []})
        alike = np.add.reduceat(mixed(ids.view(np.uint64)), starts)  # equal for equal members
        _, first = np.unique(alike, return_index=True)
        ends = np.append(starts[1:], len(ids))
        return pd.DataFrame({"members": [ids[starts[i]:ends[i]] for i in first if ends[i] - starts[i] > 1]})

    signed = texts.mapInPandas(sign, "group int, ids binary, owners binary, signatures binary")
    return signed.groupBy("group").applyInPandas(meet, "members array<long>")


def close_sketches(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sizes and sketches leave a link possible."""
    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        most = (100 - PERCENT) * (n + m).to_numpy() // (100 + PERCENT)
        apart = [int(np.bitwise_count(x ^ y).sum()) for x, y in (folded([s, t]) for s, t in zip(a, b))]
        return pd.Series(np.array(apart, dtype=np.int64) <= most)

    one, two = (classes.select("node", "n_shingles", "sketch").toDF(x, f"n_{x}", f"s_{x}") for x in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").where(possible("s_a", "s_b", "n_a", "n_b")).select(pairs.columns)


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose sets are linked, compared in full.

    Pairs are dealt into groups by their first node, and those of a node with many pairs into
    several; a group gets each set it needs once. Only texts in some pair are read again.
    """
    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sets in _sets(batches):
            yield pd.DataFrame({"node": rows["node"], "shingles": [s.tobytes() for s in sets]})

    def compare(found: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        by_node = {i: np.frombuffer(s, dtype=np.uint64) for i, s in zip(sets["node"], sets["shingles"])}
        return found.loc[[linked(by_node[a], by_node[b]) for a, b in zip(found["a"], found["b"])], ["a", "b"]]

    pairs = saved(pairs, "pairs")
    groups = 1 + pairs.count() // GROUP_PAIRS
    often = pairs.groupBy("a").agg((1 + F.count(F.lit(1)) / GROUP_PAIRS).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("b"), F.col("shares"))
    dealt = saved(pairs.join(often, "a").select("a", "b", F.pmod(F.xxhash64("a", share), F.lit(groups)).alias("group")),
                  "dealt-pairs")
    needed = dealt.select(F.col("group").alias("part"), F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = classes.join(needed.select("node").distinct(), "node", "left_semi").select("doc_id")
    sets = documents_text(docs).join(ids, "doc_id", "left_semi").mapInPandas(sets_of, "node long, shingles binary")
    return (dealt.groupBy("group").cogroup(needed.join(sets, "node").groupBy("part"))
            .applyInPandas(compare, "a long, b long"))


def unsettled_pairs(shared: DataFrame, components: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs with a common signature that are in different components and may be linked.

    Pairs with the smallest node of a crowd, its lead, have been compared before.
    """
    def across(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("crowd")
        crowd, lead, ids, part, size = (rows[c].to_numpy() for c in ("crowd", "lead", "node", "component", "n_shingles"))
        sketches = rows["sketch"].tolist()
        cuts = np.flatnonzero(np.concatenate([[True], crowd[1:] != crowd[:-1], [True]])).tolist()
        found, new = [np.zeros((2, 0), dtype=np.int64)], 0
        for start, end in zip(cuts[:-1], cuts[1:]):
            parts, times = np.unique(part[start:end], return_counts=True)
            main = parts[times.argmax()]  # pairs within it are settled, so only the others look around
            bits = folded(sketches[start:end])
            for i in start + np.flatnonzero((part[start:end] != main) & (ids[start:end] != lead[start])):
                rest = start + np.flatnonzero((part[start:end] != part[i]) & (ids[start:end] != lead[i]))
                near = rest[np.bitwise_count(bits[rest - start] ^ bits[i - start]).sum(axis=1) <= (
                    (100 - PERCENT) * (size[rest] + size[i]) // (100 + PERCENT))]
                if len(near):
                    found.append(np.sort([np.full(len(near), ids[i]), ids[near]], axis=0))
                    new += len(near)
                if new > PAIRS_AT_ONCE:
                    found, new = [np.unique(np.concatenate(found, axis=1), axis=1)], 0
        return pd.DataFrame(np.unique(np.concatenate(found, axis=1), axis=1).T, columns=["a", "b"])

    crowds = shared.where(F.size("members") > 2).select(
        F.xxhash64("members").alias("crowd"), F.element_at("members", 1).alias("lead"), "members").dropDuplicates(["crowd"])
    placed = (crowds.select("crowd", "lead", F.explode("members").alias("node")).join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    divided = placed.groupBy("crowd").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_crowds = saved(placed.join(divided.select("crowd"), "crowd", "left_semi"), "open-crowds")
    # crowds with the same smallest node are much alike: together they give each pair once
    groups = 1 + open_crowds.count() // GROUP_MEMBERS
    leads = open_crowds.groupBy("lead").agg((1 + F.count(F.lit(1)) / GROUP_MEMBERS).cast("int").alias("shares"))
    group = F.pmod(F.xxhash64("lead", F.pmod("crowd", F.col("shares"))), F.lit(groups)).alias("group")
    return (open_crowds.join(leads, "lead").join(classes.select("node", "n_shingles", "sketch"), "node")
            .groupBy(group).applyInPandas(across, "a long, b long").distinct())


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least 0.75; a component's id is its smallest ``doc_id``. Texts without words are linked
    with nothing, and rows without an id have no component.
    """
    described = saved(describe_sets(docs), "shingle-sets")
    classes = saved(described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("documents"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "set-classes")
    total = classes.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("documents", "n_shingles")]).first()
    texts = documents_text(docs.where(F.col("doc_id").isNotNull()))
    shared = saved(shared_signatures(texts, frequent_shingles(texts, total[0]), 1 + total[1] // GROUP_SIGNATURES),
                   "shared-signatures")
    # first the smallest node of each group with the others, then whatever that leaves apart
    stars = shared.select(F.element_at("members", 1).alias("a"),
                          F.explode(F.slice("members", F.lit(2), F.size("members"))).alias("b")).distinct()
    stars = close_sketches(stars, classes)
    links = saved(verified(stars, classes, docs), "links")
    components = saved(connected_components(links), "components")
    apart = saved(unsettled_pairs(shared, components, classes), "apart")
    if not apart.isEmpty():
        components = saved(connected_components(links.union(verified(apart, classes, docs))), "components")
    placed = classes.select("node", "doc_id").join(components, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return described.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read_table(spark, folder, "documents"))
