"""Words of many texts at once: boundaries and 64-bit hashes computed with numpy over an Arrow string column.

A loop over words in Python would dominate every corpus job.  Here the bytes
of a whole batch are one array: a lookup table says which bytes belong to
words, differences give the boundaries, and prefix sums of a polynomial give
the hash of every word in a few passes, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: One random value per byte; the second table gives A-Z the values of a-z.
EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data``, and ``first[i]:first[i + 1]`` as the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and the offsets that cut them into texts."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    cut = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[cut[0] : cut[-1]] if data is not None and cut[-1] > cut[0] else np.zeros(0, np.uint8)
    return body, cut - cut[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string array of about ``limit`` bytes, each with whole texts, so working arrays stay small."""
    _, cut = raw_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(cut, cut[at] + limit, side="right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` in each text."""
    data, cut = raw_bytes(texts)
    inside = word_bytes[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[cut[:-1][cut[:-1] < len(data)]] = False
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cut[1:][cut[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, cut))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cached: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def word_hashes(words: Words, codes: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each word; ``codes`` gives the value of each byte (``LOWER`` ignores the case of A-Z)."""
    n = len(words.data) + 1
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _cached:
        _cached.clear()
        _cached[size] = _powers(_BASE, size), _powers(_INVERSE, size)
    up, down = _cached[size]
    total = np.zeros(n, np.uint64)
    np.cumsum(codes[words.data] * up[: n - 1], out=total[1:])
    h = (total[words.ends] - total[words.starts]) * down[words.starts]
    return mixed(h + (words.ends - words.starts).astype(np.uint64))


def gram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring items of ``h`` (len(h) - n + 1 of them, none if fewer items)."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    base = 0xC2B2AE3D27D4EB4F
    power, size, done, out, left = h, 1, 0, None, n
    while left:
        if left & 1:
            if out is None:
                out = power
            else:
                m = len(power) - done
                out = out[:m] * np.uint64(pow(base, size, 1 << 64)) + power[done:]
            done += size
        left >>= 1
        if left:
            power = power[:-size] * np.uint64(pow(base, size, 1 << 64)) + power[size:]
            size *= 2
    return mixed(out[: len(h) - n + 1] + np.uint64(n))
