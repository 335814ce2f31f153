"""Benchmark items inside documents, by SimHash of item-sized windows.

The words of a document are fingerprinted in overlapping windows as long as the benchmark items. A fingerprint
has 64 bits, cut into four blocks. Of two fingerprints that differ in at most RADIUS bits, one block
differs in at most three, so an index of every item's blocks with up to three bits flipped finds
all items within the radius. (The few items of a rare length are compared directly.) The words around each find then decide: an item is contained if its
shingles there hold at least ``similarity`` of its weight. Shingles that many items share weigh less.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm import tokens

WIDTH = 5
STEP = 1  # Words from one window to the next.
GROWTH = 1.08  # Ratio of neighbouring window lengths.
RADIUS = 15  # Items with a few edited words differ in up to so many bits.
BLOCKS, BLOCK_BITS, FLIPS = 4, 16, 3
FLIPPED = np.array([sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(BLOCK_BITS), n)])
FEW = 64  # Up to so many items of one length, comparing all fingerprints is faster than the index.
SLICE = 50_000  # Bytes of text at once; their bit sums then fit into a processor's cache.
ITEMS_AT_ONCE = 20_000


def _bit_sums(words: np.ndarray) -> np.ndarray:
    """Running counts, every STEP words, of the word pairs whose hash has each of 64 bits set (modulo 2**16)."""
    pairs = tokens.mix(words[:-1] * np.uint64(31) + words[1:]) if len(words) > 1 else words
    pairs = np.append(pairs, np.zeros(-len(pairs) % STEP, np.uint64))
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    steps = bits.reshape(-1, STEP, 64).sum(axis=1, dtype=np.uint16)
    return np.concatenate((np.zeros((1, 64), np.uint16), np.cumsum(steps, axis=0, dtype=np.uint16)))


def _fingerprints(sums: np.ndarray, steps: int) -> np.ndarray:
    """SimHash of every window of ``steps`` steps: bits that over half of its word pairs have set."""
    majority = (sums[steps:] - sums[:-steps]) > steps * STEP // 2
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).reshape(-1)


def _among(ascending: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which of the ``ascending`` distinct values are among ``found``."""
    place = np.minimum(np.searchsorted(ascending, found), len(ascending) - 1)
    held = np.zeros(len(ascending), bool)
    held[place[ascending[place] == found]] = True
    return held


def _direct(windows: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``windows`` and ``prints`` of all fingerprints within the radius of each other."""
    for i, one in enumerate(prints):
        window = np.flatnonzero(np.bitwise_count(windows ^ one) <= RADIUS)
        yield window, np.full(len(window), i)


def _indexed(windows: np.ndarray, prints: np.ndarray, blocks: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of ``_direct``, by the index; a pair comes once for each block that finds it."""
    for b, (used, starts, sizes, items) in enumerate(blocks):
        keys = windows.view(np.uint16)[b::BLOCKS]
        hit = np.flatnonzero(used[keys])
        begin, counts = starts[keys[hit]], sizes[keys[hit]]
        window = np.repeat(hit, counts)
        item = items[np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        close = np.bitwise_count(windows[window] ^ prints[item]) <= RADIUS
        yield window[close], item[close]


class Items:
    """Fingerprints, shingles and an index of a set of benchmark items, given as (id, text)."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.similarity = similarity
        found = sorted({(i, t) for i, t in items if i is not None and t and t.split()})
        sets, words = tokens.shingle_sets(pa.array([t for _, t in found], pa.string()), WIDTH)
        self.ids, self.shingles = [i for i, _ in found], [s for s in sets]
        self.lengths = [len(w) for w in words]
        holders = Counter(s for one in sets for s in one.tolist())
        self.weights = [np.array([math.log(1 + len(sets) / holders[x]) for x in s.tolist()]) for s in sets]
        rungs: dict[int, list[int]] = {}
        for k, n in enumerate(self.lengths):
            rungs.setdefault(round(math.log(max(n - 1, 1)) / math.log(GROWTH)), []).append(k)
        self.rungs = [(max(1, round(GROWTH ** r / STEP)), *self._index(members, words)) for r, members in sorted(rungs.items())]

    @staticmethod
    def _index(members: list[int], words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list | None]:
        """Places, fingerprints and, if there are many items, per block the items of each key."""
        prints = np.array([_fingerprints(s := _bit_sums(words[k]), len(s) - 1)[0] for k in members], np.uint64)
        if len(members) <= FEW:
            return np.array(members), prints, None
        blocks = []
        for b in range(BLOCKS):
            keys = (prints.view(np.uint16).reshape(-1, BLOCKS)[:, b, None] ^ FLIPPED).reshape(-1)
            order = np.argsort(keys, kind="stable")
            sizes = np.bincount(keys, minlength=1 << BLOCK_BITS)
            blocks.append((sizes > 0, (np.cumsum(sizes) - sizes).astype(np.int32), sizes.astype(np.int32),
                           (order // len(FLIPPED)).astype(np.int32)))
        return np.array(members), prints, blocks

    def near(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first word, length) of every window whose fingerprint lies within the radius of an item's."""
        sums, found = _bit_sums(words), []
        for steps, members, prints, blocks in self.rungs:
            steps = min(steps, len(sums) - 1)
            windows = _fingerprints(sums, steps)
            for window, item in _direct(windows, prints) if blocks is None else _indexed(windows, prints, blocks):
                found += [(int(members[i]), int(w) * STEP, steps * STEP) for w, i in zip(window, item)]
        return found

    def contained(self, texts: pa.Array) -> list[list[dict]]:
        """For every text the items it contains, with their similarity."""
        words, at = tokens.word_hashes(texts)
        best: list[dict[int, float]] = [{} for _ in range(len(texts))]
        checked = set()
        for item, first, length in self.near(words) if len(words) and self.ids else []:
            owner = int(np.searchsorted(at, min(first + length // 2, len(words) - 1), side="right")) - 1
            margin = length // 4 + STEP
            place = owner, item, first // max(1, length // 8)
            if place in checked:
                continue
            checked.add(place)
            around = words[max(at[owner], first - margin):min(at[owner + 1], first + length + margin)]
            held = _among(self.shingles[item], tokens.shingle_hashes(around, WIDTH))
            share = float(self.weights[item][held].sum() / self.weights[item].sum())
            if share >= self.similarity:
                best[owner][self.ids[item]] = max(share, best[owner].get(self.ids[item], 0.0))
        return [[{"item_id": i, "similarity": min(1.0, s)} for i, s in sorted(b.items())] for b in best]


def benchmark_items(benchmark: DataFrame, similarity: float = 0.8) -> Callable[[Column | str], Column]:
    """A function of a text column that gives the items of ``benchmark`` (item_id, text) it contains.

    The result is an array of (item_id, similarity). Items travel to the executors in blocks of at most
    ITEMS_AT_ONCE, each compared with all texts. Items without words match nothing; one of fewer than
    five words only matches a text that consists of it. Null and empty texts contain nothing.
    """
    kind = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("similarity", T.DoubleType())]))
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-rows.count() // ITEMS_AT_ONCE))

    def finder(block: int) -> Callable:
        own = rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        items = Items([tuple(r) for r in own.collect()], similarity)

        def find(texts: pa.Array) -> pa.Array:
            return pa.array([x for _, part in tokens.slices(texts, SLICE) for x in items.contained(part)], arrow)

        return F.arrow_udf(find, kind)

    finders = [finder(k) for k in range(blocks)]
    return lambda text: reduce(F.concat, [f(text) for f in finders])
