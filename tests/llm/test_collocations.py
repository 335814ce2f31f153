"""Collocations against a count of every phrase in plain Python, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from paylens.llm.collocations import collocations


def brute_force(rows, min_count, longest, top, covered):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                inside |= {p[i:i + k] for i in range(len(p) - k + 1) if 100 * a >= covered * f[p[i:i + k]]}
        rows = []
        for p in frequent.keys() - inside:
            a = f[p]
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_equals_counting_every_phrase(spark):
    rng = random.Random(7)
    vocabulary = ["New", "York", "new", "é", "Straße", "to", "be", "or", "not", "x"]
    glue = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ; "]
    rows = [("".join(w + rng.choice(glue) for w in rng.choices(vocabulary, range(10, 0, -1), k=rng.randint(0, 60))), rng.choice(["en", "de", None]))
            for _ in range(400)]
    rows += [("to be or not to be", "en")] * 40 + [(None, "en"), ("", None), ("...", "fr"), ("word " * 5000, "es")]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for settings in [(30, 4, 2000, 80), (5, 4, 25, 60)]:
        got = sorted(tuple(r) for r in collocations(texts, *settings).collect())
        assert got == brute_force(rows, *settings)


def test_no_texts_give_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
