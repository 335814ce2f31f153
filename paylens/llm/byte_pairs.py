"""Byte-level BPE: encode whole texts to token ids and decode ids to text.

The merges run on all distinct words of a batch at once, over an index from each mergeable pair to
all its positions. Pairs are taken in ascending rank; merging one updates only the
positions beside it. A pair made by a merge always ranks after that merge (tables come from
training, which can only pair tokens it already has), so one ascending pass is the usual
lowest-rank-first encoding of every word.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from paylens.llm import tokens

# The split into words that byte-level vocabularies are trained with.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
BEYOND_LATIN = regex.compile("[԰-\U0010ffff]")
GATHER = 200_000
ENCODE_BYTES = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE table: token bytes by id, merges in rank order as ids, and special tokens."""

    tokens: list[bytes]
    merges: np.ndarray  # one row (left, right, merged) per rank
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    if any(t[flag] for t in content["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has special tokens that take in text beside them")
    # The file writes printable Latin-1 bytes as themselves and all others, in order, from U+0100 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    to_byte = {chr(b if b in plain else next(others)): b for b in range(256)}
    ids, special = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for text, i in ids.items():
        tokens[i] = bytes(to_byte[c] for c in text)
    for text, i in special.items():
        tokens[i] = text.encode()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
    return Vocabulary(tokens, merges, special)


@lru_cache(maxsize=1)
def _recent_letters() -> regex.Pattern:
    """Recently assigned letters and numbers, which not every library's Unicode tables know yet.

    Texts with one of them are split by the tokenizers library itself.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    return regex.compile("[" + "".join(found) + "]") if found else regex.compile(r"(?!)")


def words(text: str) -> list[str]:
    """The words of a text; together they are the text."""
    if BEYOND_LATIN.search(text) and _recent_letters().search(text):
        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    return WORD.findall(text)


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(key, start, stop) of every run in sorted keys."""
    edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    return zip(keys[edges[:-1]].tolist(), edges[:-1].tolist(), edges[1:].tolist())


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Encoder:
    """Encodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges, self.special = vocabulary.merges.tolist(), vocabulary.special
        self.size = len(vocabulary.tokens)
        keys = vocabulary.merges[:, 0] * self.size + vocabulary.merges[:, 1]
        self.rank = np.argsort(keys)
        self.keys = np.append(keys[self.rank], np.iinfo(np.int64).max)
        self.rank = np.append(self.rank, 0).astype(np.int32)
        self.of_byte = np.zeros(256, np.int32)
        for i, token in reversed([*enumerate(vocabulary.tokens)]):
            if len(token) == 1:
                self.of_byte[token[0]] = i
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    def _pieces(self, text: str) -> list[str | int]:
        """The words of a text; a special token is its id."""
        found, at = [], 0
        for m in self.split.finditer(text):
            found += [*words(text[at:m.start()]), self.special[m[0]]]
            at = m.end()
        return found + words(text[at:]) if at else words(text)

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these pairs can merge, and their ranks."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        known = self.keys[at] == keys
        return known, self.rank[at[known]]

    def merge_words(self, pieces: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and how many each has."""
        binary = [b"." if isinstance(p, int) else p.encode() for p in pieces]
        lengths = np.fromiter(map(len, binary), np.int64, len(binary))
        n, ends = int(lengths.sum()), np.cumsum(lengths)
        symbol = np.append(self.of_byte[np.frombuffer(b"".join(binary), np.uint8)], -1).astype(np.int32)
        fixed = [k for k, p in enumerate(pieces) if isinstance(p, int)]
        symbol[ends[fixed] - 1] = [pieces[k] for k in fixed]
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1], before[ends - lengths], before[n] = n, n, n  # n stands for the end of a word

        index, active = defaultdict(list), []

        def add(at: np.ndarray) -> None:
            known, rank = self._ranked(symbol[at], symbol[after[at]])
            at = at[known]
            order = np.argsort(rank, kind="stable")
            at = at[order]
            for r, start, stop in _runs(rank[order]):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(at[start:stop])

        add(np.flatnonzero(after[:n] < n).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            at = np.concatenate(index.pop(rank))
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if len(at) > 1:
                at = np.unique(at)
                if left == right:  # of overlapping pairs every other one merges, from the left
                    fresh = np.append(True, after[at[:-1]] != at[1:])
                    order = np.arange(len(at))
                    at = at[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            gone = after[at]
            symbol[at], symbol[gone] = merged, -1
            after[at] = then = after[gone]
            before[then] = at
            first = before[at]
            add(np.concatenate((first[first < n], at[then < n])))
        alive = symbol[:n] >= 0
        counts = np.add.reduceat(alive, ends - lengths, dtype=np.int64) if len(ends) else lengths
        return symbol[:n][alive], counts

    def encode(self, texts: list[str | None]) -> pa.Array:
        """A list of ids for every text; a null text has none."""
        numbers: dict[str | int, int] = defaultdict(count().__next__)
        codes = [np.fromiter(map(numbers.__getitem__, self._pieces(t or "")), np.int32) for t in texts]
        ids, counts = self.merge_words([*numbers])
        starts = np.cumsum(counts) - counts
        sizes = [int(counts[c].sum()) for c in codes]
        flat = [ids[_ragged(starts[c], counts[c])] for c in codes]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32),
                                        np.concatenate([*flat, np.empty(0, np.int32)]).astype(np.int32))


class Decoder:
    """Decodes batches of id lists with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.lengths = np.array([*map(len, vocabulary.tokens)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> str:
        """The text of one list of ids; bytes that aren't UTF-8 become U+FFFD."""
        parts = [self.data[_ragged(self.starts[i], self.lengths[i])].tobytes()
                 for i in np.split(ids, range(GATHER, len(ids), GATHER))]
        return b"".join(parts).decode("utf-8", "replace")


_KEPT: dict[tuple, Encoder | Decoder] = {}


def _kept(kind: type, vocabulary: Vocabulary) -> Encoder | Decoder:
    """The worker's coder for a vocabulary, built once per process."""
    key = (kind.__name__, len(vocabulary.tokens), hash(vocabulary.merges.tobytes()), tuple(sorted(vocabulary.special.items())))
    if key not in _KEPT:
        _KEPT.clear() if len(_KEPT) > 3 else None
        _KEPT[key] = kind(vocabulary)
    return _KEPT[key]


def encoder(vocabulary: Vocabulary) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its token ids as array<int>.

    A null or empty text has no ids. Strings of special tokens in a text become those tokens.
    """
    def encode(texts: pa.Array) -> pa.Array:
        one = _kept(Encoder, vocabulary)
        parts = [one.encode(part.to_pylist()) for _, part in tokens.slices(texts, ENCODE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Declared nondeterministic so that a plan that reads the ids twice doesn't encode twice.
    return F.arrow_udf(encode, T.ArrayType(T.IntegerType())).asNondeterministic()


def decoder(vocabulary: Vocabulary) -> Callable[[Column | str], Column]:
    """A function of a column of token ids that gives their text; null and empty lists give ''."""
    def decode(lists: pa.Array) -> pa.Array:
        one = _kept(Decoder, vocabulary)
        return pa.array([one.decode(np.asarray(x.values, np.int64)) if x.is_valid else "" for x in lists], pa.string())

    return F.arrow_udf(decode, T.StringType())
