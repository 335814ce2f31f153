"""The similarity join and near-duplicate groups against a comparison of all pairs, on texts made up for the tests."""

import random
import re

import pytest

from paylens.llm import shingle_join
from paylens.llm.near_duplicates import near_duplicate_groups
from paylens.llm.shingle_join import similar_documents


def brute_force(rows, percent, width):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    smallest = {i: i for i in sets}

    def find(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                smallest[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.choice([0, 1, 1, 1, 2])] = [f"w{rng.randrange(40)}"]
    return " ".join(words)


@pytest.mark.parametrize("short_list", [2, 32])
def test_equals_comparing_all_pairs(spark, monkeypatch, short_list):
    monkeypatch.setattr(shingle_join, "SHORT_LIST", short_list)
    rng = random.Random(short_list)
    texts = [None, "", " \t", "one", "ONE", "one two three", "one two three four", "x " * 3000]
    for size, copies in [(150, 120), (60, 60), (12, 20), (400, 10)]:
        base = [f"b{rng.randrange(900)}" for _ in range(size)]
        texts += [edited(rng, base, rng.choice([0, 1, 1, 2, 3, 4, 6, 9])) for _ in range(copies)]
    passage = " ".join(f"p{k}" for k in range(50))
    texts += [passage + " " + " ".join(f"q{rng.randrange(5000)}" for _ in range(rng.choice([3, 6, 9, 40]))) for _ in range(60)]
    rows = list(enumerate(texts * 2 if short_list == 2 else texts))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, size int, hub int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents).collect()}
    assert got == brute_force(rows, 85, 4)


@pytest.mark.parametrize("percent, untouched", [(80, True), (85, False)])
def test_near_copies_equal_comparing_all_pairs(spark, percent, untouched):
    """Families with and without the text that all members come from."""
    rng = random.Random(percent)
    texts = []
    for size, copies in [(150, 150), (60, 60), (14, 30)]:
        base = [f"b{rng.randrange(900)}" for _ in range(size)]
        texts += [edited(rng, base, k) for k in [0] * untouched + [rng.choice([1, 1, 2, 3, 4, 6]) for _ in range(copies)]]
    rows = list(enumerate(texts))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents, percent).collect()}
    assert got == brute_force(rows, percent, 5)


def test_repeated_rows_stay_and_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([(7, "a b c d e"), (7, "a b c d e"), (3, "A b c d e")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(documents).collect())) == [(3, 2, 3), (7, 2, 3), (7, 2, 3)]
    assert similar_documents(documents.limit(0)).collect() == []
