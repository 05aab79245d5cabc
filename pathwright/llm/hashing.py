"""Vectorised 64-bit hashes of the words of many texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of about ``size`` bytes (a longer text is a part alone), each with the
    position of its first text."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + size, "right")) - 1)
        hi = min(hi, len(texts))
        yield lo, texts.slice(lo, hi - lo)
        lo = hi


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space) and, for each text, where its words
    begin; the last entry is the number of words. A NULL text must have been filled."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends -= ends[0]
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(BASE, len(data)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _power(INVERSE, len(data))[starts]), np.searchsorted(starts, ends)


def shingles(words: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and where each text's runs begin."""
    lengths = np.maximum(np.diff(begins) - width + 1, 0)
    if len(words) < width:
        return np.empty(0, np.uint64), np.zeros(len(begins), np.int64)
    n = len(words) - width + 1
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out ^ words[k:k + n]) if k else words[:n].copy()
    first = np.concatenate([[0], np.cumsum(lengths)])
    keep = np.repeat(begins[:-1] - first[:-1], lengths) + np.arange(first[-1])
    return out[keep], first
