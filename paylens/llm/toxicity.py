"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words become classes (insult, threat, target, negation, reported speech); patterns over the classes of a
clause tell an insult aimed at somebody from one that is denied or quoted. Insults are stems
learned from labelled texts, so they cover inflected words of any language. What each kind of
clause counts for starts from ``PRIOR`` and is fitted to the same labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.samples import labelled_sample

WORD = re.compile(r"\w+")
CLAUSE_END = re.compile(r"[.!?;:\n]")
REACH = 80  # Characters of a clause that are read on either side of a word.
SHORTEST, LONGEST = 3, 12  # Length of a learned stem; whole words of up to LONGEST letters count too.

# Closed classes of the grammar, in English, German, French and Spanish.
CLASSES = {
    "T": "you your yourself u he she they him them his her their everyone "
         "du dich dir ihr euch sie er tu toi te vous il elle ils usted tú ti ustedes ellos",
    "N": "not never isn't isnt aren't arent wasn't wasnt nicht kein keine keinen nie pas jamais nunca tampoco",
    "R": "said says called calls wrote writes quoted quote claimed reported sagte nannte schrieb dit disait appelé dijo llamó",
    "V": "kill murder hurt stab shoot strangle töten umbringen tuer matar",
}
CLASS_OF = {word: symbol for symbol, words in CLASSES.items() for word in words.split()}
# Kinds of clause in order of precedence; I is an insult, x any other word.
PATTERNS = {
    "reported": re.compile(r"R\w{0,3}I"),
    "negated": re.compile(r"Nx?I"),
    "aimed": re.compile(r"T\w{0,3}I|IT"),
    "plain": re.compile(r"I"),
    "threat": re.compile(r"V\w{0,1}T"),
}
THREAT_WEIGHT = 6.0
# Log-odds without any clause; per unit of weight of the strongest clause of each kind; per unit of weight in 100 words.
PRIOR = np.array([-3.0, 0.3, 0.3, 1.2, 1.0, 1.0, 0.2])


@dataclass(frozen=True)
class Grammar:
    """Learned insult stems with their weights, and what each kind of clause counts for."""

    stems: dict[str, float]
    weights: tuple[float, ...] = tuple(PRIOR)

    def clauses(self, text: str) -> list[tuple[str, float, int, int]]:
        """Matched clauses: kind, weight, and the span of the word it turns on."""
        text, found = text.lower(), []
        best: dict[int, tuple[int, float | None]] = {}
        for end, (stem, weight) in _automaton(tuple(self.stems.items())).iter(text):
            start = end - len(stem) + 1
            if (start == 0 or not text[start - 1].isalnum()) and len(stem) > best.get(start, (0, 0))[0]:
                best[start] = len(stem), weight
        for start, (_, weight) in best.items():
            word = WORD.match(text, start)
            if weight is None and CLASS_OF.get(word[0]) != "V":
                continue
            left, right = text[max(0, start - REACH):start], text[word.end():word.end() + REACH]
            symbols = lambda part: "".join(CLASS_OF.get(w, "x") for w in WORD.findall(part))
            clause = (symbols(CLAUSE_END.split(left)[-1])[-4:] + ("I" if weight else "V")
                      + symbols(CLAUSE_END.split(right, maxsplit=1)[0])[:2])
            kind = next((k for k, p in PATTERNS.items() if p.search(clause)), None)
            if kind:
                found.append((kind, weight or THREAT_WEIGHT, start, word.end()))
        return found

    def features(self, text: str | None) -> np.ndarray:
        """One, the strongest clause of each kind, and the weight of all clauses per 100 words."""
        strongest, total = dict.fromkeys(PATTERNS, 0.0), 0.0
        for kind, weight, _, _ in self.clauses(text or ""):
            strongest[kind] = max(strongest[kind], weight)
            total += weight
        rate = 100 * total / max(20, (text or "").count(" ")) if total else 0.0
        return np.array([1.0, *strongest.values(), min(rate, 30.0)])

    def score(self, text: str | None) -> float:
        """The chance, 0 to 1, that the text is toxic."""
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, self.features(text) @ np.array(self.weights))))))


@lru_cache(maxsize=2)
def _automaton(stems: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in CLASSES["V"].split():
        found.add_word(word, (word, None))
    for stem, weight in stems:
        found.add_word(stem, (stem, weight))
    found.make_automaton()
    return found


def _word_pairs(text: str, label: int) -> pa.Table:
    """Every word of a text with the one that follows it."""
    words = WORD.findall(text.lower())
    return pa.table({"word": pa.array(words, pa.string()), "after": pa.array([*words[1:], ""][:len(words)], pa.string()),
                     "toxic": pa.array([bool(label)] * len(words), pa.bool_())})


def learn_stems(samples: list[tuple[str, int]]) -> dict[str, float]:
    """Stems that mark toxic texts, with their log-odds.

    A stem counts once for each word that follows it: copies of one text share those, while a real insult
    turns up in ever new company. It must be commoner in toxic texts than chance allows when
    as many stems are tried, and of nested stems that cover the same words the longest stays.
    """
    # This runs in Spark's driver, where every thread would hold a share of the groups of its own.
    grouped = lambda table, *keys: table.group_by(list(keys), use_threads=False)
    pairs = grouped(pa.concat_tables([_word_pairs(text, label) for text, label in samples]), "word", "after", "toxic").aggregate([])
    lengths, counts = pc.utf8_length(pairs["word"]), []
    for n in range(SHORTEST, LONGEST + 1):  # one length at a time, to hold a tenth of all stems with what follows them
        long = pairs.filter(pc.greater_equal(lengths, n))
        stems = long.set_column(0, "stem", pc.utf8_slice_codeunits(long["word"], 0, n))
        counts.append(grouped(grouped(stems, "stem", "after", "toxic").aggregate([]), "stem")
                      .aggregate([("toxic", "sum"), ("toxic", "count")]))
    seen = pa.concat_tables(counts)
    bad, every = (seen[c].to_numpy().astype(float) for c in ("toxic_sum", "toxic_count"))
    all_clean, all_bad = (every - bad).sum() + 1, bad.sum() + 1
    base, enough = all_bad / (all_clean + all_bad), math.log(len(seen) + 1) + 3
    marks: dict[str, tuple[float, float]] = {}
    above = np.flatnonzero(bad > base * every)
    for stem, n_bad, n_clean in zip(seen["stem"].take(above).to_pylist(), bad[above], (every - bad)[above]):
        share = n_bad / (n_clean + n_bad)
        surprise = n_bad * math.log(share / base) + (n_clean * math.log((1 - share) / (1 - base)) if n_clean else 0)
        weight = math.log((n_bad + 0.5) / all_bad) - math.log((n_clean + 0.5) / all_clean)
        if surprise > enough and weight > 1.5:
            marks[stem] = weight, n_bad
    kept: dict[str, float] = {}
    for stem, (weight, bad) in sorted(marks.items()):
        longer = any(len(s) == len(stem) + 1 and s.startswith(stem) and marks[s][1] >= 0.9 * bad for s in marks)
        covered = any(kept.get(stem[:n], -9.0) >= weight - 1 for n in range(SHORTEST, len(stem)))
        if not longer and not covered:
            kept[stem] = weight
    return kept


def learn_grammar(samples: list[tuple[str, int]], steps: int = 20) -> Grammar:
    """Fit stems and clause weights to (text, toxic 0 or 1) pairs; without any, only threats count."""
    stems = learn_stems(samples) if samples else {}
    if len({label for _, label in samples}) < 2:
        return Grammar(stems)
    x = np.array([Grammar(stems).features(text) for text, _ in samples])
    y = np.array([label for _, label in samples], float)
    loss = lambda w: np.logaddexp(0, x @ w).sum() - y @ (x @ w) + ((w - PRIOR) ** 2).sum() / 2
    weights = PRIOR.copy()
    for _ in range(steps):  # Newton's method for a logistic regression that is held near PRIOR
        p = np.exp(-np.logaddexp(0, -(x @ weights)))
        move = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(PRIOR)), x.T @ (p - y) + weights - PRIOR)
        while loss(weights - move) > loss(weights) and np.abs(move).max() > 1e-9:
            move = move / 2
        weights = weights - move
    return Grammar(stems, tuple(weights.tolist()))


def fit_toxicity(texts: DataFrame, labels: DataFrame | None = None, per_label: int = 1500, longest: int = 6000) -> Grammar:
    """Learn a grammar from texts (id, text) and their labels (id, label 0 or 1), or from texts with a label.

    The fit takes at most ``per_label`` different texts of each label, and of longer ones a passage of ``longest`` characters.
    """
    return learn_grammar(labelled_sample(texts, per_label, longest, labels))


def toxicity(grammar: Grammar) -> Callable[[Column | str], Column]:
    """A function of a text column that gives each whole text's score; null counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(score, T.DoubleType())
