"""Sets of word shingles as sorted 64-bit hashes, computed for whole batches of texts."""

from __future__ import annotations

import numpy as np

WORDS = 5
_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]  # letters A-Z count as lower case
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(1, 1 << 63, WORDS + 1, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Per text the distinct hashes of its runs of five words, ascending.

    Words are what stands between ASCII white space. A shorter text is one run; a text
    without words has none.
    """
    parts = [t.encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends_of_text = np.cumsum([len(p) for p in parts])
    space = _SPACE[data]
    inside = np.concatenate([[False], ~space])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    # a word's hash is a polynomial in its bytes, taken from running sums over the batch
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)))])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    words = mixed((running[ends] - running[begins]) * back[begins])
    first = np.searchsorted(begins, np.concatenate([[0], ends_of_text]))
    runs = np.zeros(max(len(words) - WORDS + 1, 0), dtype=np.uint64)
    for i in range(WORDS):
        runs += words[i:i + len(runs)] * _PLACE[i]
    runs = mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a:b - WORDS + 1]))
        else:
            whole = (words[a:b] * _PLACE[:b - a] + _PLACE[WORDS]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([whole][:b - a], dtype=np.uint64)))
    return sets
