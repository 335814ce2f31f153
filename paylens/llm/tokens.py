"""Hashed words and shingles of whole Arrow text batches, computed with numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 250_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(size, _BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of rows of about ``size`` bytes: (first row, rows)."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    group = np.cumsum(lengths) // size
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else []
    for start, stop in zip(edges[:-1], edges[1:]):
        yield int(start), texts.slice(int(start), int(stop - start))


def word_hashes(texts: pa.Array, mask_numbers: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each text's words begin (one more entry than texts).

    With ``mask_numbers`` all words that hold a digit have the hash 0.
    """
    binary = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = np.concatenate(([False], ~_SPACE[data], [False]))
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | first[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | first[1:])) + 1
    up, down = _powers(max(1 << 18, 1 << size.bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * up[:size])))
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    if mask_numbers:
        numbers = np.append(0, np.cumsum((data >= 48) & (data <= 57), dtype=np.int32))
        hashes[numbers[ends] > numbers[starts]] = 0
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k:len(hashes) - width + 1 + k]
    return mix(total + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For every text its distinct shingle hashes in ascending order, and its word hashes."""
    hashes, at = word_hashes(texts)
    words = [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
    return [np.unique(shingle_hashes(w, width)) for w in words], words
