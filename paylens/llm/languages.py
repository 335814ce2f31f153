"""Language identification by cross-parsing entropy.

A text is cut, from left to right, into the longest phrases that occur in a sample of a language. The
fewer phrases it takes, the closer text and language: phrases times the logarithm of the sample's
length estimate the bits that the language needs for the text. A suffix automaton per language
accepts exactly the sample's substrings, so each phrase is a walk from its root.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm import tokens
from paylens.llm.samples import labelled_sample

UNKNOWN = "und"
STRETCH = 256  # Symbols that are parsed in one go; all stretches of a batch advance together.
LETTERS = 60
BLANK, RARE, FIRST, END = 0, 1, 2, 63
SLICE = 1_000_000


class Symbols:
    """Maps text to small numbers: frequent letters, other letters, and one blank for all between words."""

    def __init__(self, texts: list[str]):
        frequent = Counter(c for t in texts for c in t.lower() if c.isalpha()).most_common(LETTERS)
        self.table = np.fromiter((chr(c).isalpha() for c in range(0x10000)), np.uint8, 0x10000)
        for k, (c, _) in enumerate(sorted(frequent)):
            if ord(c) < 0x10000:
                self.table[ord(c)] = FIRST + k

    def of(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        found = self.table[codes & 0xFFFF]
        for k in np.flatnonzero(codes > 0xFFFF):
            found[k] = chr(codes[k]).isalpha()
        return found[(found != BLANK) | (np.append(1, found[:-1]) != BLANK)]


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Moves of the automaton of all substrings: next state by state and symbol, -1 where there is none."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text.tolist():
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    table = np.full((len(moves), END + 1), -1, np.int32)
    for state, row in enumerate(moves):
        table[state, [*row]] = [*row.values()]
    return table


class CrossParser:
    """Counts the phrases of texts in one language."""

    def __init__(self, sample: np.ndarray):
        self.cost = np.log(len(sample) + 1)
        table = suffix_automaton(sample)
        # Without a move the phrase ends and the next begins with this symbol; one that the sample lacks is a
        # phrase of its own. The two lowest bits hold how many phrases a move ends.
        root, missing = np.maximum(table[0], 0), (table[0] < 0).astype(np.int32)
        self.moves = np.where(table < 0, root * 4 + 1 + missing, table * 4).astype(np.int32)
        self.moves[0] = root * 4 + missing
        self.moves[:, END] = 0  # nothing but padding follows
        self.moves = self.moves.reshape(-1)

    def phrases(self, columns: np.ndarray) -> np.ndarray:
        """Phrases of every stretch; ``columns`` has the first symbols of all, then the second ones."""
        state, count = np.zeros(columns.shape[1], np.int32), np.zeros(columns.shape[1], np.int32)
        for symbols in columns:
            move = self.moves[state * (END + 1) + symbols]
            count += move & 3
            state = move >> 2
        return count


class Identifier:
    """Predicts the language of texts from labelled samples, each a (text, language) pair."""

    def __init__(self, samples: list[tuple[str, str]], characters: int):
        self.languages = sorted({language for _, language in samples})
        self.symbols = Symbols([text for text, _ in samples])
        joined = {k: np.concatenate([self.symbols.of(t + " ") for t, of in samples if of == k])[:characters]
                  for k in self.languages}
        self.parsers = [CrossParser(joined[k]) for k in self.languages]

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The languages of the texts, and how sure each is (0 to 1)."""
        symbols = [self.symbols.of(t or "") for t in texts]
        pieces = [-(-len(s) // STRETCH) for s in symbols]
        owner = np.repeat(np.arange(len(texts)), pieces)
        grid = np.full((len(owner), STRETCH), END, np.uint8)
        at = 0
        for s, n in zip(symbols, pieces):
            grid[at:at + n].reshape(-1)[:len(s)] = s
            at += n
        columns = np.ascontiguousarray(grid.T)
        bits = np.array([np.bincount(owner, p.phrases(columns), len(texts)) * p.cost for p in self.parsers])
        if not self.parsers:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        chances = np.exp(bits.min(axis=0) - bits)
        best, sure = bits.argmin(axis=0), 1 / chances.sum(axis=0)
        known = [bool((s != BLANK).any()) for s in symbols]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                [float(x) if k else 0.0 for x, k in zip(sure, known)])


_KEPT: dict[int, Identifier] = {}


def language_identifier(labelled: DataFrame, per_language: int = 60, longest: int = 4000,
                        characters: int = 40_000) -> Callable[[Column | str], Column]:
    """Learn from ``labelled`` (id, text, label) and return a function of a text column.

    It gives a struct of ``language`` (one of the labels, or ``und`` if a text is null or has no letter)
    and ``score`` (0 to 1). The model is fitted on at most ``per_language`` texts, or passages of ``longest``
    characters, per label, of which the first ``characters`` symbols are kept; without any labelled
    text every result is ``und``. Whole texts are parsed.
    """
    samples = labelled_sample(labelled, per_language, longest)
    key = hash((characters, *samples))

    def identify(texts: pa.Array) -> pa.Array:
        if key not in _KEPT:
            _KEPT.clear()
            _KEPT[key] = Identifier(samples, characters)
        found = [_KEPT[key].identify(part.to_pylist()) for _, part in tokens.slices(texts, SLICE)]
        return pa.StructArray.from_arrays([pa.array([x for f in found for x in f[0]], pa.string()),
                                           pa.array([x for f in found for x in f[1]], pa.float64())],
                                          ["language", "score"])

    return F.arrow_udf(identify, T.StructType([T.StructField("language", T.StringType()),
                                               T.StructField("score", T.DoubleType())]))
