"""Token ids of whole texts by the ``tokenizers`` library, with repeated words encoded once."""

from __future__ import annotations

import functools
import os
from itertools import count

import numpy as np
import pyarrow as pa

from panelspark.llm.tables import slices

MARK = " \x01"  # stands between words that are encoded together
JOINED = 200

SPACES = b" \t\n\v\f\r"
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(SPACES))
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_LETTER = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 128)
_STOP = np.isin(_BYTES, list(b".,;:!?"))


def words_of(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in order, and how many each text has.

    A word begins where every vocabulary used here splits a text whatever else it holds: at
    white space after a visible character, and at a full stop, comma or the like after a letter.
    """
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    before, lead = (np.concatenate([np.zeros(n, np.uint8), data])[:len(data)] for n in (1, 2))
    accented = (lead == 0xC3) & (before != 0x97) & (before != 0xB7)  # Latin letters, not the signs × and ÷
    two_bytes = (lead >= 0xC3) & (lead <= 0xDF)  # no white space among these characters
    begins = _SPACE[data] & (_VISIBLE[before] | two_bytes) | _STOP[data] & (_LETTER[before] | accented)
    starts = np.cumsum(sizes) - sizes
    begins[starts[sizes > 0]] = True
    at = np.flatnonzero(begins)
    offsets = np.append(at, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words.dictionary_encode(), np.diff(np.searchsorted(at, np.append(starts, len(data))))


class TextEncoder:
    """Encodes texts with one tokenizer file and remembers the ids of the words it has met."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.mark = self._encode([MARK])[0]
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words, most of them many at a time with a mark after each."""
        texts = [w.decode() for w in words]
        joined = [w[0] in SPACES and not t[-1].isspace() and "\x01" not in t for w, t in zip(words, texts)]
        apart = [i for i, j in enumerate(joined) if not j]
        together = [i for i, j in enumerate(joined) if j]
        ids = self._encode([texts[i] for i in apart])
        lengths = [len(i) for i in ids]
        for i in range(0, len(together), JOINED):
            found = self._encode([MARK.join([*(texts[k] for k in together[i:i + JOINED]), ""])])[0]
            marks = np.flatnonzero(found == self.mark[-1])
            lengths.extend(np.diff(marks, prepend=-1) - len(self.mark))
            inside = np.ones(len(found), dtype=bool)
            for k in range(len(self.mark)):
                inside[marks - k] = False
            ids.append(found[inside])
        self.number.update(zip([words[i] for i in apart + together], count(len(self.number))))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[np.ndarray] = []
        for start, end in slices(texts):
            words, counts = words_of(texts[start:end])
            distinct = words.dictionary.to_pylist()
            new = [w for w in distinct if w not in self.number]
            if len(self.number) + len(new) > self.remembered:
                self.forget()
                new = distinct
            if new:
                self._learn(new)
            number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
            number = number[words.indices.to_numpy()]
            lengths = self.ends[number + 1] - self.ends[number]
            ends = np.append(0, np.cumsum(lengths))
            ids = self.ids[np.repeat(self.ends[number] - ends[:-1], lengths) + np.arange(ends[-1])]
            out.extend(np.split(ids, ends[np.cumsum(counts)[:-1]]))
        return out


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept as long as the Python worker lives."""
    return TextEncoder(path)
