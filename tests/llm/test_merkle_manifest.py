"""The Merkle manifest against a tree built level by level in plain Python, on rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paylens.llm import merkle_manifest as mm


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, the lowest first."""
    found = [nodes]
    while len(found[-1]) > 1:
        last = found[-1]
        found.append([h("".join(last[i:i + 8])) for i in range(0, len(last), 8)])
    return found


def proof(found: list[list[str]], at: int) -> str:
    text = ""
    for level in found[:-1]:
        first = at // 8 * 8
        text += "".join(n for i, n in enumerate(level[first:first + 8], first) if i != at)
        at //= 8
    return text


@pytest.mark.parametrize("sizes, block_levels", [({"a": 1}, 4), ({None: 1, "a": 9, "b": 70}, 1), ({"a": 600, "z": 65, "é": 8}, 2)])
def test_equals_a_tree_built_by_levels(spark, sizes, block_levels):
    rows = [(g, k * 3, h(f"{g}{k}"), "extra") for g, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "group string, key long, leaf string, text string")
    got = {(r["group"], r["key"]): r for r in mm.merkle_manifest(leaves, block_levels).withColumn(
        "proof", mm.siblings("path")).withColumn("folded", mm.folded("leaf", "path")).collect()}
    trees = {g: levels([h(f"{g}{k}") for k in range(n)]) for g, n in sizes.items()}
    top = levels([trees[g][-1][0] for g in sizes])
    assert len(got) == len(rows)
    for at, (g, n) in enumerate(sizes.items()):
        for k in range(n):
            r = got[g, k * 3]
            assert (r["subroot"], r["root"], r["folded"]) == (trees[g][-1][0], top[-1][0], top[-1][0])
            assert r["proof"] == proof(trees[g], k) + proof(top, at)
            assert r["text"] == "extra"


def test_repeated_rows_are_leaves_of_their_own_and_no_rows_give_none(spark):
    leaves = spark.createDataFrame([("a", 1, h("x"))] * 3 + [("a", None, h("y"))], "group string, key long, leaf string")
    got = mm.merkle_manifest(leaves).collect()
    assert len(got) == 4 and {r["root"] for r in got} == {h("".join([h("y")] + [h("x")] * 3))}
    assert mm.merkle_manifest(leaves.limit(0)).collect() == []


def test_fields_state_bytes_and_nulls(spark):
    row = spark.range(1).select(mm.field(F.lit("né")), mm.field(F.lit(None)), mm.field(F.lit(-5)), mm.field(F.lit(""))).first()
    assert tuple(row) == ("3:né", "-", "2:-5", "0:")
