"""Vectorised word hashing over Arrow string columns.

Words are maximal runs of bytes other than ASCII white space.  A batch of texts is hashed as one byte
array: a polynomial prefix sum modulo 2^64 gives the hash of every word as a difference of two sums,
so the cost is a few array passes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
# Texts hashed at a time; temporary arrays take about forty times as much memory.
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def at_least(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of texts of about CHUNK_BYTES; null texts are empty.

    ``bounds`` has one more entry than the run has texts.  A longer text forms a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair of bounds."""
    _POWERS.at_least(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _POWERS.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one entry more).

    ``outside`` marks the bytes between words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~outside[data]
    edge = inside[1:] != inside[:-1]
    starts = edge & inside[1:]
    ends = edge & inside[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word ends one text and another begins the next
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles, A-Z read as lower case.

    A text of fewer words than ``size`` has its whole word sequence as one shingle; a text without
    words has none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, bounds in text_chunks(texts):
        data = LOWER[data]
        starts, ends, firsts = words(data, bounds)
        hashes = run_hashes(data, starts, ends)
        n = max(len(hashes) - size + 1, 0)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            rolled += hashes[k : k + n] * weights[k]
        rolled = mix(rolled)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= size:
                found = np.sort(rolled[a : b - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                whole = (hashes[a:b] * weights[: b - a]).sum(keepdims=True, dtype=np.uint64)
                yield mix(whole + np.uint64(b - a))
            else:
                yield hashes[:0]
