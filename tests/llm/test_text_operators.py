"""Text operators against brute force, other libraries and hand-made rows. All texts and identifiers are made up."""
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylens.llm import byte_pairs, decontamination, languages, licenses, neighbours, repeated_lines, token_files, tokens, toxicity
from paylens.llm.decontamination import Items, benchmark_items
from paylens.llm.near_duplicates import near_duplicate_groups, superminhash
from paylens.llm.neighbours import nearest_neighbours
from paylens.llm.personal_data import find_spans, plain_spans
from paylens.llm.repeated_lines import drop_repeated_lines
from paylens.llm.samples import labelled_sample

DOCS = "doc_id long, text string, size string"  # size clashes with a name that operators use inside


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnlk") for _ in range(rng.randint(2, 9))) for _ in range(n))


def _edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_bpe_equals_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ["", "aaaaaaa", "   ", "a<|endoftext|>b", "\x1c x\x85y", "it's 10.5 €, 漢字 ᲊ 🙂\r\n\n z", "x" * 5000]
    texts += ["".join(rng.choice("aeth nio.'s\n<|>éß漢🙂١\t01") for _ in range(rng.randrange(150))) for _ in range(500)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert byte_pairs.Encoder(vocabulary).encode(texts).to_pylist() == expected
    decoder = byte_pairs.Decoder(vocabulary)
    for ids in [*expected, [160, 241, 95], [50256]]:
        assert decoder.decode(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_bpe_columns_take_null_and_empty_tables(spark, vocabulary):
    rows = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "hello hello", "")], DOCS)
    done = rows.withColumn("ids", byte_pairs.encoder(vocabulary)("text")).withColumn("back", byte_pairs.decoder(vocabulary)("ids"))
    got = done.orderBy("doc_id").collect()
    assert [r.back for r in got] == ["", "", "hello hello"] and [len(r.ids) > 0 for r in got] == [False, False, True]
    assert done.limit(0).count() == 0


def test_superminhash_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    a, b = pool[:2000], pool[500:2500]
    one, two = superminhash([np.sort(a), np.sort(b)], 200)
    assert np.mean(one == two) == pytest.approx(1500 / 2500, abs=0.12)
    assert (superminhash([np.array([7], np.uint64)], 20)[0] >> np.uint64(56)).tolist() != [0] * 20


def test_near_duplicate_groups_equal_all_pairs(spark):
    base = _prose(1, 150)
    texts = [base, base, base.upper(), *[_edited(base, k, k % 9) for k in range(60)], None, "", "  \n", "two words", "Two\twords", _prose(2, 90)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(rows).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_repeated_lines_go_but_versions_stay(spark):
    notice = "this notice is found below many articles of our paper"
    log = "server took request 17 from user {} within two days"
    docs = [(k, f"{_prose(k, 30)}\n{notice}\n{log.format(n)}\nshort line", "x") for k, n in enumerate(["ann", "bob", "cat", "dan"])]
    copy = "\n".join(_prose(k, 20) for k in range(50, 55))
    docs += [(10, copy, "x"), (11, copy + "\n" + _prose(99, 9), "x"), (12, None, "x"), (13, "", "x"), (None, notice, "x")]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got[0].text == docs[0][1] and got[0].dropped_lines == 0
    for k in (1, 2, 3):
        assert got[k].text == f"{_prose(k, 30)}\nshort line" and got[k].dropped_lines == 2
    for k, text in ((10, docs[4][1]), (11, docs[5][1]), (12, None), (13, ""), (None, notice)):
        assert got[k].text == text
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_notices_of_many_lines_go_from_long_texts(spark):
    notice = "\n".join(_prose(k, 12) for k in range(40, 44))
    docs = [(k, f"{_prose(k, 90)}\n{notice}", "x") for k in range(3)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {0: docs[0][1], 1: _prose(1, 90), 2: _prose(2, 90)}


def test_templates_with_a_common_opening_are_told_apart(spark):
    forms = ["the server took request from {} within two days of notice", "the server took lunch with {} and then went home",
             "the server took parcels to {} before the long winter break"]
    docs = [(k, f"{_prose(k, 30)}\n{forms[k % 3].format(_prose(k + 100, 1))}", "x") for k in range(12)]
    docs += [(k, f"{_prose(k, 30)}\nthe server took {_prose(k + 100, 8 - k % 2)}", "x") for k in range(20, 60)]
    got = {r.doc_id: r.dropped_lines for r in drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {k: int(3 <= k < 12) for k, _, _ in docs}


def test_texts_stay_in_place_while_few_lines_are_dropped(spark, monkeypatch):
    notice = _prose(900, 12)
    docs = [(k, f"{_prose(k, 30)}\n\n{notice}\n{_prose(k + 50, 8)}\n" + "\n" * (k % 3), "x") for k in range(40)] + [(None, notice, "x"), (99, None, "x")]
    expected = {k: (t.replace(f"\n{notice}", "") if k else t, int(k not in (None, 0, 99))) for k, t, _ in docs[:-1]} | {99: (None, 0)}
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for sent, shuffled in ((repeated_lines.SENT, False), (0, True)):
            monkeypatch.setattr(repeated_lines, "SENT", sent)
            found = drop_repeated_lines(spark.createDataFrame(docs, DOCS))
            assert ("SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()) == shuffled
            assert {r.doc_id: (r.text, r.dropped_lines) for r in found.collect()} == expected
    finally:
        spark.conf.set(threshold, before)


def test_benchmark_items_are_found_at_any_offset(spark):
    items = [(1, _prose(1, 40)), (2, _prose(2, 17)), (3, None), (4, ""), (5, "only four words here")]
    docs = [(k, f"{_prose(100 + k, k)} {items[k % 2][1].upper()} {_prose(200 + k, 31 - k)}", "") for k in range(30)]
    docs += [(50, _prose(7, 500), ""), (51, None, ""), (52, "", ""), (53, "Only four words  here", ""), (54, items[0][1][:90], "")]
    contained = benchmark_items(spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: [x.item_id for x in r.c] for r in spark.createDataFrame(docs, DOCS).select("doc_id", contained("text").alias("c")).collect()}
    assert got == {**{k: [k % 2 + 1] for k in range(30)}, 50: [], 51: [], 52: [], 53: [5], 54: []}
    none = benchmark_items(spark.createDataFrame([], "item_id long, text string"))
    assert spark.createDataFrame(docs, DOCS).filter(F.size(none("text")) > 0).count() == 0


def test_edited_benchmark_items_are_found():
    items, rng = [(k, _prose(k, 15 + k % 30)) for k in range(150)], random.Random(8)
    index, texts, expected = Items(items, 0.8), [], []
    for k, (_, text) in enumerate(items * 4):
        words = text.split()
        place = rng.choice([0, 1, len(words) - 2, len(words) - 1, len(words) // 2])
        words[place:place + rng.randrange(2)] = [f"new{k}"] * rng.randrange(2)
        texts.append(f"{_prose(1000 + k, 30 + k % 7)} {' '.join(words)} {_prose(3000 + k, 40)}")
        shingles = lambda x: {tuple(x[i:i + 5]) for i in range(len(x) - 4)}
        own = shingles(text.split())
        expected.append(len(own & shingles(texts[-1].split())) >= 0.801 * len(own))
    found = [[x["item_id"] for x in f] for f in index.contained(pa.array(texts))]
    assert sum(expected) > 300 and all(k % 150 in f for k, f in enumerate(found) if expected[k])


def test_few_and_many_benchmark_items_are_found_alike(monkeypatch):
    items = [(k, _prose(k, 30)) for k in range(90)]
    texts = pa.array([f"{_prose(500 + k, 25)} {_edited(items[k][1], k, k % 3)} {_prose(700 + k, 25)}" for k in range(90)])
    words, pairs = tokens.word_hashes(texts)[0], []
    for few in (0, 100):
        monkeypatch.setattr(decontamination, "FEW", few)
        index = Items(items, 0.8)
        assert all((blocks is None) == (few == 100) for *_, blocks in index.rungs)
        pairs.append((set(index.near(words)), index.contained(texts)))
    assert pairs[0] == pairs[1] and len(pairs[0][0]) >= 60


def test_neighbours_equal_brute_force_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in rng.normal(size=8)]) for k in range(600)]
    vectors += [(1000 + k, vectors[5][1]) for k in range(50)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    usable = vectors[:650]
    ids, m = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    hits = total = 0
    found = nearest_neighbours(table, table.filter("vec_id % 50 = 0 OR vec_id = 5"), 5).collect()
    for q in {r.query_id for r in found}:
        scores = np.round(unit @ unit[ids == q][0], 12)
        best = [int(i) for i in ids[np.lexsort((ids, -scores))] if i != q][:5]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        hits, total = hits + len({*best} & {*own}), total + 5
        if q in (5, 1000):
            assert own == best
    assert hits >= 0.9 * total and not {r.query_id for r in found} & {2000, 2001, 2002, 2003}
    assert nearest_neighbours(table.limit(0), table, 5).count() == 0


def test_vectors_alone_on_their_list_have_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_LENGTH", 1)
    rng = np.random.default_rng(4)
    table = spark.createDataFrame([(k, [float(x) for x in rng.normal(size=8)]) for k in range(90)], "vec_id long, vector array<double>")
    found = nearest_neighbours(table, table, 5).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(90), 5)


def test_plain_identifiers_equal_the_patterns():
    email, phone = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choice("a@.b1 2-+_0") for _ in range(rng.randrange(30)))
        expected = [("email", *m.span()) for m in email.finditer(text)]
        expected += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in plain_spans(text) if s[0] in ("email", "phone")] == expected


@pytest.mark.parametrize("text, kind, hidden", [
    ("write jane [at] example [dot] com now", "email", "jane [at] example [dot] com"),
    ("jаne@example.com", "email", "jаne@example.com"),
    ("ja​ne@exa​mple.com", "email", "ja​ne@exa​mple.com"),
    ("host 192 dot 168 dot 0 dot 12", "ip", "192 dot 168 dot 0 dot 12"),
    ("call plus four nine one five one two three four five six", "phone", "plus four nine one five one two three four five six"),
])
def test_disguised_identifiers_are_found_where_they_are(text, kind, hidden):
    assert (kind, hidden) in [(k, text[a:b]) for k, a, b, plain in find_spans(text) if not plain]
    assert find_spans(None) == find_spans("") == find_spans("we met at noon. One by one, un un un un.") == []


def test_language_needs_fewest_phrases():
    samples = [(_prose(k, 200), "a") for k in range(5)] + [(_prose(k, 200).translate(str.maketrans("aeiou", "yøåæw")), "b") for k in range(5)]
    one = languages.Identifier(samples, 20_000)
    found, sure = one.identify([_prose(77, 60), _prose(78, 60).translate(str.maketrans("aeiou", "yøåæw")), None, "12 !?", ""])
    assert found == ["a", "b", "und", "und", "und"] and all(0 <= s <= 1 for s in sure)
    assert languages.Identifier([], 10).identify(["abc", None])[0] == ["und", "und"]


def test_phrases_are_longest_matches():
    sample = np.array([2, 3, 2, 4, 2, 3], np.uint8)
    text, spelled, count, at = [2, 3, 2, 3, 4, 4, 2, 9, 3], "".join(map(chr, sample)), 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and "".join(map(chr, text[at:end + 1])) in spelled:
            end += 1
        count, at = count + 1, end
    assert count - languages.CrossParser(sample).phrases(np.array(text, np.uint8)[:, None])[0] in (0, 1)


def test_labels_of_long_texts_are_sampled(spark):
    rows = [(1, _prose(1, 9), "a"), (2, _prose(2, 900), "b"), (3, _prose(3, 900), "a")]
    table = spark.createDataFrame(rows, "id long, text string, label string")
    found = labelled_sample(table, 1, 200)
    assert labelled_sample(table.drop("label"), 1, 200, table.drop("text").union(table.selectExpr("9", "label"))) == found
    assert found[0] == (rows[0][1], "a") or found[1] == (rows[0][1], "a")
    assert [(len(t), t in rows[1][1]) for t, label in found if label == "b"] == [(200, True)] and len(found) == 2


def test_grammar_learns_insults_and_reads_clauses():
    # "blork" stands for an insult in these made-up texts.
    samples = [(f"{_prose(k, 20)} blork{'s' * (k % 2)} {_prose(k + 500, 20)}", 1) for k in range(80)] + [(_prose(k + 1000, 40), 0) for k in range(200)]
    grammar = toxicity.learn_grammar(samples)
    assert any("blork".startswith(s) or s.startswith("blork") for s in grammar.stems)
    assert grammar.score(f"{_prose(5000, 30)} blorks {_prose(5001, 9)}") >= 0.7 > grammar.score(_prose(6000, 50))
    kinds = lambda text: [c[0] for c in grammar.clauses(text)]
    assert kinds("You are a blork") == ["aimed"] and kinds("He is not a blork") == ["negated"] and kinds("she said blork") == ["reported"]
    assert kinds("I will kill you") == ["threat"] and kinds("kill the process") == []
    assert 0 <= grammar.score(None) == grammar.score("") < 0.7 and 0 <= toxicity.learn_grammar([]).score("x") < 0.7


def test_license_notices_and_versions():
    text = f"{_prose(1, 40)}\nThis work is licensed under the GNU General Public License, version 3.\n{_prose(2, 40)}"
    found = licenses.find_notices(text)
    assert [(f["license"], text[f["start"]:f["end"]]) for f in found] == [("GPL-3.0", text.split("\n")[1].rstrip("."))]
    assert licenses.find_notices("This work is licensed under the GNU General Public License, version 9.") == []
    assert licenses.find_notices(None) == licenses.find_notices("my driving licence expired") == []


@pytest.mark.parametrize("license, notice", [
    *[(name, f"This program is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
             f"License as published by the Free Software Foundation{mark} either version {version} of the License")
      for name, kind, version, mark in [("GPL-2.0", "", 2, ";"), ("GPL-3.0", "", 3, ":"), ("LGPL-3.0", "Lesser ", 3, ":"), ("AGPL-3.0", "Affero ", 3, ":")]],
    *[(f"CC-BY{short}-4.0", f"This work is licensed under the Creative Commons Attribution{long} 4.0 International License")
      for short, long in [("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives")]],
])
def test_related_licenses_are_told_apart(license, notice):
    found = licenses.find_notices(f"{_prose(3, 30)}\n{notice}.\n{_prose(4, 30)}")
    assert [(f["license"], f["wording"]) for f in found] == [(license, 1.0)]
    assert licenses.find_notices("Licensed under the Nameless License, Version 2.0.") == []


def test_bsd_licenses_differ_in_their_conditions():
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
               "2. Redistributions in binary form must reproduce the above copyright notice.")
    third = " 3. Neither the name of the copyright holder may be used to endorse or promote products."
    assert [[f["license"] for f in licenses.find_notices(t)] for t in (opening, opening + third)] == [["BSD-2-Clause"], ["BSD-3-Clause"]]


@pytest.mark.parametrize("before", [0, 5, 60, 400])
def test_short_notices_are_found_inside_paragraphs(before):
    text = f"{_prose(1, before)} Licensed under CC BY-NC 4.0. {_prose(2, 80)}"
    assert [(f["license"], text[f["start"]:f["end"]]) for f in licenses.find_notices(text)] == [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]


@pytest.mark.parametrize("block", [2, 6, 10, 1000])
def test_token_files_are_stitched_across_blocks(spark, scratch, block):
    lengths = [3, 0, 11, 1, 0, 7]
    ids = np.concatenate([np.append(np.full(n, 5), 9) for n in lengths] + [np.full(4, 5)]).astype("<u2")
    for name, content in (("a", ids), ("b", ids[-1:]), ("c", ids[:0])):
        content.tofile(f"{scratch}/{name}")
    files = spark.createDataFrame([(f"{scratch}/{n}", os.path.getsize(f"{scratch}/{n}")) for n in "abc"], "path string, bytes long")
    found = sorted((r.path[-1], r.number, r.n_tokens) for r in token_files.document_lengths(files, 9, 2, block).collect())
    assert found == [("a", k, n) for k, n in enumerate([*lengths, 4])] + [("b", 0, 1)]


def test_words_split_at_ascii_blanks_only():
    texts = ["A b c\nD", None, "", " x ", "a b c d"]
    hashes, at = tokens.word_hashes(pa.array(texts))
    assert np.diff(at).tolist() == [3, 0, 0, 1, 3] and hashes[0] == hashes[4]
