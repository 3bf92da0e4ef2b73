"""Texts as blocks of numbered words, so that work on a word is done once for a corpus.

Texts repeat their words. A block of documents lists its distinct words and keeps its texts
as places in that list; Spark brings equal words of all blocks together, and what is found
out about a word goes back to the blocks by place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelspark.llm.tables import documents_text

# how the vocabulary's texts are split into words
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLOCK_CHARS = 8_000_000
STOPS = (",", ".", ";", ":", "!", "?")


def packed_places(places: np.ndarray) -> bytes:
    """Word numbers, compressed byte by byte: high bytes are nearly all alike."""
    planes = places.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zlib.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpacked_places(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class WordList:
    """The distinct words of a block, numbered as they come."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.chunks: dict[str, bytes] = {}
        self.spaced: set[str] = set()

    def _places(self, text: str) -> bytes:
        number = self.number
        if text[text[:1] == " ":].isalpha():
            return number.setdefault(text, len(number)).to_bytes(4, "little")
        if text.endswith(STOPS) and text[text[:1] == " ":-1].isalpha():
            return self._places(text[:-1]) + number.setdefault(text[-1], len(number)).to_bytes(4, "little")
        return np.array([number.setdefault(w, len(number)) for w in WORDS.findall(text)], dtype="<u4").tobytes()

    def places(self, text: str) -> np.ndarray:
        """The numbers of the words of ``text`` in order.

        A space before a visible character always begins a word, so what lies between such
        spaces is split once and remembered; texts with other spaces are split as a whole.
        """
        if "  " in text or "\0" in text:
            return np.frombuffer(self._places(text), dtype="<u4")
        pieces = text.replace(" ", "\0 ").split("\0")
        different = set(pieces)
        self.spaced.update(p for p in different.difference(self.chunks) if p[:1] == " " and not p[1:2].strip())
        if not self.spaced.isdisjoint(different):
            return np.frombuffer(self._places(text), dtype="<u4")
        for new in different.difference(self.chunks):
            self.chunks[new] = self._places(new)
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, pieces)), dtype="<u4")


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of documents as word numbers, frequent words first, with the block's word list."""
    part, done = TaskContext.get().partitionId(), 0
    doc_ids, places, held, words = [], [], 0, WordList()

    def block() -> pd.DataFrame:
        every = np.concatenate(places)
        order = np.argsort(-np.bincount(every, minlength=len(words.number)), kind="stable")
        rank = np.empty(len(order), dtype="<u4")
        rank[order] = np.arange(len(order))
        listed = np.array(list(words.number), dtype=object)[order]
        return pd.DataFrame({"block": [(part << 24) + done], "doc_ids": [doc_ids], "words": [listed],
                             "times": [np.bincount(rank[every], minlength=len(order))],
                             "lengths": [[len(p) for p in places]], "places": [packed_places(rank[every])]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            doc_ids.append(None if doc_id is pd.NA else int(doc_id))
            places.append(words.places(text))
            held += len(text)
            if held >= BLOCK_CHARS:
                yield block()
                done, doc_ids, places, held, words = done + 1, [], [], 0, WordList()
    if doc_ids:
        yield block()


def word_blocks(docs: DataFrame) -> DataFrame:
    """The documents in blocks: their ids and numbers of words, the block's distinct ``words``
    with the ``times`` each occurs, and all texts as packed ``places`` in that list."""
    return documents_text(docs).mapInPandas(
        _blocks, "block long, doc_ids array<long>, lengths array<int>, words array<string>, times array<int>, "
                 "places binary")
