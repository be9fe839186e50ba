"""Hash all words of an Arrow text column at once with NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scramble of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache
def letters(separators: bytes) -> np.ndarray:
    """A number for every byte: 0 for separators, the same for A-Z as for a-z, distinct otherwise."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * STEP) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache
def _powers(n: int) -> np.ndarray:
    factors = np.full(n, STEP, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its texts' bounds in them; a null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Runs of whole texts of about ``size`` bytes; a longer text is a run of its own."""
    out, first, n = [], 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        out.append((first, min(last, n)))
        first = out[-1][1]
    return out


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts, ignoring the case of A-Z, and the texts' bounds in the hashes."""
    values = letters(separators)[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = _powers(1 << int(lengths.max()).bit_length())
    return mixed(np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0])), np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` words, by its first word; runs may cross texts."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(k), dtype=np.uint64)
    for i in range(k):
        total = total * STEP + words[i : i + n]
    return mixed(total)
