"""Phrases whose words occur together more often than apart, mined set-at-a-time from relations of occurrences.

A relation holds where each frequent phrase of one length occurs, sorted by piece of text and position. Joining it
with itself at adjacent positions gives the occurrences one word longer; they are grouped and counted, and only those of
frequent groups are kept and extended further, since no part of a frequent phrase is rare. Relations are
stored as blocks of sorted occurrences, so that the merge-join needs no shuffle; only counts travel.

A phrase is known by a 64-bit code, made from those of its first and its last words but one, and of its language.
Which codes are frequent travels as a bitmap of fixed size. A rare phrase that it lets through costs a row and
is found out by its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm import tokens
from paylens.operators.common import materialize

BITS = 1 << 25
FLUSH = 2_000_000
_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Codes of the phrases that overlapping or adjacent phrases form."""
    return tokens.mix(first * _STEP + tokens.mix(last))


class Words:
    """The words of a slice of texts: their codes, and positions that skip a number wherever a piece ends."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        binary = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
        raw = binary.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        self.data = _LOWER[data]
        breaks = _BREAK[data]
        solid = np.concatenate(([False], ~(breaks | _GAP[data]), [False]))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        names, self.languages = languages.to_pylist(), {}
        for name in set(names):
            code = int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")
            self.languages[name] = np.uint64(code)
        self.language = np.array([self.languages[name] for name in names], np.uint64)[self.text]
        self.names = names
        piece = np.cumsum(breaks, dtype=np.int64)[self.starts] if len(self.starts) else self.starts
        self.at = (np.arange(len(self.starts)) + piece + self.text).astype(np.int32)
        self.codes = self._hashes() if len(self.starts) else np.empty(0, np.uint64)

    def _hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        powers = np.cumprod(np.full(lengths.max(), _STEP))
        letters = self.data[np.repeat(self.starts, lengths) + place].astype(np.uint64) + np.uint64(1)
        return tokens.mix(np.add.reduceat(letters * powers[place], first) ^ self.language)

    def phrase(self, first: int, words: int) -> str:
        """The text of ``words`` words from the given one on, lower-cased and joined by blanks."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first:first + words], self.ends[first:first + words])).decode()


def _slices(batch: pa.RecordBatch) -> Iterator[Words]:
    for start, texts in tokens.slices(batch["text"]):
        yield Words(texts, batch["lang"].slice(start, len(texts)))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and codes, of the words of texts or of the occurrences in a stored relation."""
    if "text" in batch.schema.names:
        yield from ((words.at, words.codes) for words in _slices(batch))
    else:
        for at, codes in zip(batch["at"], batch["codes"]):
            yield np.asarray(at.values), np.asarray(codes.values).view(np.uint64)


def _in(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes & np.uint64(BITS - 1)
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _bitmap(codes: DataFrame) -> np.ndarray:
    """Which slots the codes fall into: at most BITS / 64 rows come to the driver, however many codes there are."""
    words = (codes.groupBy(F.expr(f"shiftright(code & {BITS - 1}, 6)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(BITS // 64, np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _counted(parts: Iterator[tuple[np.ndarray, np.ndarray]], names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Count pairs of codes before they leave the task, some millions at a time."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        first, last = (np.concatenate(side) for side in zip(*held))
        codes = _joined(first, last)
        order = np.argsort(codes)
        codes = codes[order]
        runs = np.flatnonzero(np.concatenate(([True] * bool(len(codes)), codes[1:] != codes[:-1])))
        at, n = order[runs], np.diff(runs, append=len(codes))
        return pa.record_batch([first[at].view(np.int64), last[at].view(np.int64), n], names=[*names, "n"])

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= FLUSH:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _word_counts(texts: DataFrame) -> DataFrame:
    """(language, code, n) of every word; a language's own code stands for all its words together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = lambda words: (np.tile(words.language, 2), np.concatenate((words.codes, words.language)))
        return _counted((both(words) for batch in batches for words in _slices(batch)), ("language", "code"))
    return (texts.mapInArrow(count, "language long, code long, n long")
            .groupBy("language", "code").agg(F.sum("n").alias("n")))


def _neighbours(at: np.ndarray, codes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge-join of sorted occurrences with themselves: (position, code, next code) of frequent neighbours."""
    keep = _in(frequent, codes)
    at, codes = at[keep], codes[keep]
    near = np.flatnonzero(np.diff(at) == 1)
    return at[near], codes[near], codes[near + 1]


def _pair_counts(relation: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(first, last, n) of all phrases one word longer than those of a relation."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted((_neighbours(*block, frequent)[1:] for batch in batches for block in _blocks(batch)), ("first", "last"))
    return relation.mapInArrow(count, "first long, last long, n long").groupBy("first", "last").agg(F.sum("n").alias("n"))


def _extended(relation: DataFrame, frequent: np.ndarray, longer: np.ndarray) -> DataFrame:
    """The relation of the frequent phrases one word longer."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                at, first, last = _neighbours(*block, frequent)
                codes = _joined(first, last)
                keep = _in(longer, codes)
                yield pa.record_batch([pa.array([at[keep]], pa.list_(pa.int32())),
                                       pa.array([codes[keep].view(np.int64)], pa.list_(pa.int64()))], names=["at", "codes"])
    return relation.mapInArrow(extend, "at array<int>, codes array<long>")


@F.arrow_udf(T.LongType())
def _code(first: pa.Array, last: pa.Array) -> pa.Array:
    return pa.array(_joined(*(np.asarray(x).view(np.uint64) for x in (first, last))).view(np.int64))


def _spelled(texts: DataFrame, chosen: DataFrame, longest: int) -> DataFrame:
    """(code, lang, phrase) of the chosen codes, read from the texts."""
    wanted = _bitmap(chosen)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            for words in _slices(batch):
                codes, near, found = words.codes, np.diff(words.at) == 1, []
                together = np.ones(len(codes), bool)
                for length in range(2, longest + 1):
                    if len(codes) < 2:
                        break
                    codes, together = _joined(codes[:-1], codes[1:]), together[:-1] & near[length - 2:]
                    hits = np.flatnonzero(together & _in(wanted, codes))
                    for code, at in zip(*np.unique(codes[hits], return_index=True)):
                        if code not in known:
                            known.add(code)
                            first = hits[at]
                            found.append((int(code.view(np.int64)), words.names[words.text[first]], words.phrase(first, length)))
                if found:
                    yield pa.record_batch([pa.array(x) for x in zip(*found)], names=["code", "lang", "phrase"])
                known = known if len(known) < FLUSH else set()
    found = texts.mapInArrow(spell, "code long, lang string, phrase string")
    return found.join(chosen.select("code"), "code", "left_semi").dropDuplicates(["code"])


def _score(a: Column, both: Column) -> Column:
    """Whole part of 2,000,000 a / both, in decimals as the product may pass 64 bits."""
    return F.floor(F.lit(2_000_000).cast("decimal(7,0)") * a.cast("decimal(19,0)") / both.cast("decimal(20,0)")).cast("long")


def collocations(texts: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    ``texts`` has the columns ``text`` (null: empty) and ``lang`` (null: ``und``); others are ignored. A-Z count as
    a-z. Pieces end at ``.,;:!?`` and line breaks, words at blanks and tabs. ``a`` is how often the phrase occurs and
    ``n`` the language's number of words. Cut in two, its parts occur ``l`` and ``r`` times; the score is that of
    the weakest cut. A phrase inside a longer one that has ``covered`` % of its occurrences is left out.
    Repeated rows count again; no texts give no rows.
    """
    texts = texts.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = materialize(_word_counts(texts).filter((F.col("n") >= min_count) | (F.col("code") == F.col("language"))), "words")
    totals = words.filter("code = language").select("language", F.col("n").alias("total"))
    none = F.array().cast("array<long>")
    known = words.filter("code != language").select("code", "language", "n", none.alias("heads"), none.alias("tails"))
    relation, frequent, found = texts, _bitmap(known), []
    for length in range(2, longest + 1):
        groups = materialize(_pair_counts(relation, frequent).filter(F.col("n") >= min_count)
                             .withColumn("code", _code("first", "last")), "groups")
        part = lambda side, count, *more: known.select(F.col("code").alias(side), F.col("n").alias(count), *more)
        known = materialize(groups.join(part("first", "n_first", "language", "heads"), "first").join(part("last", "n_last", "tails"), "last")
                            .withColumn("heads", F.concat("heads", F.array("n_first"))).withColumn("tails", F.concat("tails", F.array("n_last")))
                            .drop("n_first", "n_last"), "phrases")
        found.append(known)
        if length < longest:
            longer = _bitmap(known)
            relation, frequent = materialize(_extended(relation, frequent, longer), "occurrences"), longer
    # A phrase covered by one of any length is also covered by one a single word longer.
    inside = lambda side, counts: F.when(100 * F.col("n").cast("decimal(20,0)") >= covered * F.element_at(counts, -1), F.col(side))
    drop = [longer.select(F.explode(F.array(inside("first", "heads"), inside("last", "tails"))).alias("code")) for longer in found[1:]]
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    for codes in drop:
        phrases = phrases.join(codes.filter("code IS NOT NULL"), "code", "left_anti")
    cut = lambda k: F.struct(_score(F.col("n"), F.get("heads", k - 1) + F.get("tails", F.size("heads") - k)).alias("score"),
                             k.alias("k"), F.get("heads", k - 1).alias("l"), F.get("tails", F.size("heads") - k).alias("r"))
    scored = phrases.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads")), cut))).select(
        "language", "code", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a")]
    chosen = materialize(scored.withColumn("place", F.rank().over(Window.partitionBy("language").orderBy(*best)))
                         .filter(F.col("place") <= top), "chosen")
    return (chosen.join(_spelled(texts, chosen, longest), "code").join(totals, "language")
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
            .filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
