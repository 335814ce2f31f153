"""Exact similarity join of documents on their word shingles, as a search for enough common list entries.

Two documents are linked when their shingle sets have a Jaccard similarity of at least ``percent``. Each
shingle has an inverted list of the documents that hold it. A link needs a minimum number T of common entries, so
the lists are divided as DivideSkip does: T - 1 long ones, those of the commonest shingles, are set aside, the
short ones are merged, and what they yield is looked up in the long ones by binary probes. Nothing is lost:
a link always shows in at least one short list.

Most documents have no partner. They are left out first, by the same argument on lists in order of shingle hashes, of
which only a fifth of each document's is needed. Where a list is still long, a family of near copies shares it. Its
most typical member, the hub, is then compared with all others, and only pairs that aren't both linked to the hub go
on. They must have differences from the hub in common, so the join continues on lists of differences.
Equal sets are handled once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm import tokens
from paylens.llm.components import connected_components
from paylens.llm.selection import split_by_ids
from paylens.operators.common import materialize

SHORT_LIST = 32


def _needed(size, percent: int):
    """The least number of its elements that a set shares with a linked one."""
    return -(-percent * size // 100)


def _hits(size, percent: int):
    """How many of a set's first elements, in the order of hashes, must be shared."""
    return np.maximum(1, (size - _needed(size, percent)) // 2)


def _first_elements(width: int, percent: int):
    """Size and digest of a text's shingle set, its first elements, and how many of these must have a second holder.

    A linked set lacks at most ``size - needed`` elements, so the k-th common one, in any order that all sets
    keep, is among the first ``size - needed + k`` of both.
    """
    @F.arrow_udf(T.StructType([T.StructField("size", T.LongType()), T.StructField("digest", T.BinaryType()),
                               T.StructField("hits", T.LongType()), T.StructField("first", T.ArrayType(T.LongType()))]))
    def first(texts: pa.Array) -> pa.Array:
        sets = [s for _, part in tokens.slices(texts) for s in tokens.shingle_sets(part, width)[0]]
        sizes = np.array([len(s) for s in sets], np.int64)
        lengths = sizes - _needed(sizes, percent) + _hits(sizes, percent)
        hits = np.minimum(_hits(_needed(sizes, percent), percent), sizes)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array(hits), pa.array([s[:n].view(np.int64) for s, n in zip(sets, lengths)], pa.list_(pa.int64()))],
            ["size", "digest", "hits", "first"])
    return first


def _shingles(width: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for _, part in tokens.slices(texts) for s in tokens.shingle_sets(part, width)[0]],
                        pa.list_(pa.int64()))
    return shingles


@F.arrow_udf(T.LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of common elements: the shorter set's are probed in the longer, sorted one."""
    found = []
    for a, b in zip(left, right):
        a, b = sorted((np.asarray(a.values), np.asarray(b.values)), key=len)
        b = np.sort(b)
        found.append(int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(b) else 0)
    return pa.array(found, pa.int64())


def _with_partners(sketches: DataFrame) -> DataFrame:
    """Ids of the sets whose first elements have enough other holders."""
    first = sketches.select("id", F.explode("first").alias("element"))
    held = first.groupBy("element").agg(F.count("*").alias("holders")).filter("holders > 1").select("element")
    shared = first.join(held, "element").groupBy("id").agg(F.count("*").alias("n"))
    return shared.join(sketches.select("id", "hits"), "id").filter("n >= hits").select("id")


def _by_rarity(sets: DataFrame) -> DataFrame:
    """Add to sets (id, shingles) their ``size``, the number ``own`` of elements no other set has, and a ``weight``.

    ``shingles`` keeps the other elements, the rarest first. The weight is their mean number of holders.
    """
    elements = sets.select("id", F.explode("shingles").alias("element"))
    holders = elements.groupBy("element").agg(F.count("*").alias("holders")).filter("holders > 1")
    held = (elements.join(holders, "element").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("holders", "element"))).alias("held"), F.sum("holders").alias("weight")))
    return (sets.select("id", F.size("shingles").alias("size")).join(held, "id")
            .select("id", "size", (F.col("size") - F.size("held")).alias("own"), (F.col("weight") / F.col("size")).alias("weight"),
                    F.col("held.element").alias("shingles")))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be linked by their sizes and by how many elements each has alone."""
    alone = f"({a}.own + {b}.own + abs({a}.size - {a}.own - {b}.size + {b}.own))"
    return F.expr(f"{100 + percent} * {alone} <= {100 - percent} * ({a}.size + {b}.size)")


def _met(postings: DataFrame, percent: int, *conditions: Column) -> DataFrame:
    """Pairs (a, b) of sets that share a list (key, id, size, own) and may be linked."""
    x, y = postings.alias("x"), postings.alias("y")
    together = (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & _may_link("x", "y", percent)
    for condition in conditions:
        together &= condition
    return x.join(y, together).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add to pairs (a, b) both sets, the number of ``common`` elements and whether they are linked."""
    of = lambda side: sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "own")],
                                  F.col("shingles").alias(f"of_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("common", _common("of_a", "of_b"))
    return both.withColumn("linked", 100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common")))


def _differences(compared: DataFrame, percent: int) -> DataFrame:
    """Lists (key, id, size, own, linked, near) of what members of a hub's lists have different from it.

    For members x and y, not both linked to the hub, let dx and dy be the differences from it. A link needs
    |dx & dy| >= (|dx| + |dy| - most) / 2 where ``most`` is the largest difference of linked sets of these sizes. With
    y not linked, that is more than (|dx| - (100 - percent) / (100 + percent) * (|x| - |hub|)) / 2; else, with x not
    linked, at least the same with + instead of -. Lists from the first bound are ``near``; the second one
    only matters against linked members.
    """
    loose = compared.groupBy("b").agg(F.count("*").alias("members"), F.min("linked").alias("settled"))
    open_hubs = loose.filter("members > 1 AND NOT settled").select("b")
    sizes, total, less = (F.col("size_a"), F.col("size_b")), F.lit(100 + percent), F.lit(100 - percent)
    members = compared.join(open_hubs, "b", "left_semi").withColumn("n", sizes[0] + sizes[1] - 2 * F.col("common"))
    # Rare additions come first; of what is missing, the commonest elements are missing most rarely. Elements of one
    # set alone are no list's key, but they count: a member's own come before all others, the hub's own, which all
    # members miss, after them. Small numbers stand for these.
    order = F.concat(F.array_except("of_a", "of_b"), F.reverse(F.array_except("of_b", "of_a")),
                     F.when(F.col("own_b") > 0, F.sequence(F.lit(1), F.col("own_b")).cast("array<long>")).otherwise(F.array().cast("array<long>")))
    near = F.greatest(F.lit(1), F.floor((total * F.col("n") - less * (sizes[0] - sizes[1])) / (2 * total)) + 1)
    far = F.greatest(F.lit(1), F.ceil((total * F.col("n") - less * (sizes[0] + sizes[1])) / (2 * total)))
    overlap = F.when(F.col("linked"), near).otherwise(F.least(near, far))
    listed = members.select("a", "b", "linked", F.col("own_a").alias("own"), F.col("size_a").alias("size"), (F.col("n") - near + 1 - F.col("own_a")).alias("near"),
                            F.posexplode(F.slice(order, F.lit(1), F.greatest(F.lit(0), F.col("n") - overlap + 1 - F.col("own_a")).cast("int"))))
    return listed.select(F.struct(F.col("b").alias("hub"), F.col("col").alias("element")).alias("key"), F.col("a").alias("id"),
                         "size", "own", "linked", (F.col("pos") < F.col("near")).alias("near"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets which links connect."""
    short = F.slice("shingles", F.lit(1), F.greatest(F.lit(0), F.col("size") - F.ceil(percent * F.col("size") / 100) + 1 - F.col("own")).cast("int"))
    postings = sets.select("id", "size", "own", "weight", F.explode(short).alias("key"))
    lists = postings.groupBy("key").agg(F.count("*").alias("holders"), F.max(F.struct("weight", -F.col("id"))).alias("hub"))
    postings = materialize(postings.join(lists.filter("holders > 1"), "key")
                           .select("key", "id", "size", "own", "holders", (-F.col("hub.col2")).alias("hub")), "lists")
    to_hub = postings.filter((F.col("holders") > SHORT_LIST) & (F.col("id") != F.col("hub"))).select(
        F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    family = materialize(_compared(to_hub, sets, percent), "hubs")
    rest = materialize(_differences(family, percent), "differences")
    x, y = "x.linked", "y.linked"
    unsettled = ~(F.col(x) & F.col(y)) & F.when(F.col(x) | F.col(y), True).otherwise(F.col("x.near") & F.col("y.near"))
    pairs = _met(postings.filter(F.col("holders") <= SHORT_LIST), percent).union(_met(rest, percent, unsettled)).distinct()
    return family.filter("linked").select("a", "b").union(_compared(pairs, sets, percent).filter("linked").select("a", "b"))


def similar_documents(documents: DataFrame, percent: int = 85, width: int = 4, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Texts of fewer than ``width`` words form one shingle. Documents without words (null or blank) are linked with
    nothing. Ids are whole numbers, not null nor shared by different texts; a repeated row gives a repeated
    result. Other columns are ignored, and no documents give no rows.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = materialize(source.select("id", _first_elements(width, percent)("text").alias("s")).select("id", "s.*"), "first-shingles")
    unique = materialize(sketches.filter("size > 0").groupBy("digest").agg(F.min("id").alias("id")), "sets")
    partners = materialize(_with_partners(sketches.join(unique.select("id"), "id", "left_semi").dropDuplicates(["id"])), "partners")
    texts = split_by_ids(source, "id", partners)[0].join(partners, "id", "left_semi").dropDuplicates(["id"])
    sets = materialize(_by_rarity(texts.select("id", _shingles(width)("text").alias("shingles"))), "shingles")
    groups = connected_components(_links(sets, percent))
    component = unique.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (sketches.join(component, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))
