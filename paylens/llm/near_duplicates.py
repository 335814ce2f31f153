"""Near-duplicate documents by SuperMinHash, banding, verification and connected groups.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least ``percent``; a group is what links connect. Every link is confirmed on the full sets.

The work on a bucket of documents that share a band stays linear in the bucket. One member, the
pivot, is compared with all others. Two members that aren't both linked to it are linked with each other only
if they have much the same additions to it, or if one is smaller; so further candidates are looked up by their
rarest additions instead of comparing all pairs. Where two documents share several pivots, the most central one
does. Copies of one text are handled once.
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
from paylens.operators.common import materialize, materialize_only

WIDTH = 5
BANDS = 20
ROWS = 4


def superminhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per set.

    Each element visits the slots in a random order of its own and offers its j-th slot a value
    between j and j + 1 (here j in the top byte). All elements of the batch take their j-th step
    together; a set is done once all its slots hold a value of this step or an earlier one,
    because later steps only offer larger values. An empty set keeps the largest value everywhere.
    """
    signature = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner, state = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.empty(0, np.uint64)])
    order = None
    for step in range(slots):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        draw = tokens.mix(state)
        pick = step + ((draw >> np.uint64(40)) % np.uint64(slots - step)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(owner))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        value = (np.uint64(step) << np.uint64(56)) | (tokens.mix(draw) >> np.uint64(8))
        np.minimum.at(signature.reshape(-1), owner * slots + slot, value)
        open_sets = ((signature >> np.uint64(56)) > np.uint64(step)).any(axis=1)
        keep = open_sets[owner]
        if not keep.any():
            break
        owner, state = owner[keep], state[keep]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(owner), 1))
            order[np.arange(len(owner)), pick[keep]] = 0
        else:
            order = order[keep]
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring slots."""
    keys = np.zeros((len(signature), signature.shape[1] // rows), np.uint64)
    for k in range(rows):
        keys = tokens.mix(keys * np.uint64(31) + signature[:, k::rows])
    return tokens.mix(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)


@F.arrow_udf(T.StructType([T.StructField("size", T.LongType()), T.StructField("sequence", T.BinaryType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))]))
def _sketch(texts: pa.Array) -> pa.Array:
    sizes, sequences, bands = [], [], []
    for _, part in tokens.slices(texts):
        sets, words = tokens.shingle_sets(part, WIDTH)
        sizes += [len(s) for s in sets]
        sequences += [hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in words]
        bands += list(band_keys(superminhash(sets, BANDS * ROWS), ROWS))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(sequences, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        ["size", "sequence", "bands"])


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingles(texts: pa.Array) -> pa.Array:
    found = [s.view(np.int64) for _, part in tokens.slices(texts) for s in tokens.shingle_sets(part, WIDTH)[0]]
    return pa.array(found, pa.list_(pa.int64()))


def _largest_partner(size: Column, alone: Column, percent: int) -> Column:
    """The largest set that one of ``size`` can be linked with, if it has ``alone`` elements that the other lacks."""
    return F.floor((100 + percent) * (size - alone) / percent) - size


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add to pairs (a, b) the size of a, what it has ``added`` to b, and whether the two are linked.

    ``kept`` holds what a has in common with b, where another set may be linked with a through that alone.
    """
    of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("added", F.array_except("of_a", "of_b"))
    size, size_b, added = F.size("of_a"), F.size("of_b"), F.size("added")
    linked = 100 * (size - added) >= percent * (size_b + added)
    through_b = F.when(linked, size < size_b).otherwise(100 * _largest_partner(size, added, percent) >= percent * size)
    return both.select(*pairs.columns, size.alias("size"), linked.alias("linked"), "added",
                       F.when(through_b, F.array_intersect("of_a", "of_b")).otherwise(F.array().cast("array<long>")).alias("kept"))


def _pivot_pairs(unique: DataFrame) -> DataFrame:
    """Pairs (a, b) of every document and the pivots b of the bands it shares with others.

    A bucket's pivot is the member whose bands are shared most widely: the one closest to the
    text that a family of near copies has in common. ``fresh`` tells whether ``a`` has no pair with the
    pivot's own widest pivot; two members that both have one are looked after there, so a pivot
    without fresh members is left out.
    """
    rows = unique.select("id", F.explode("bands").alias("band"))
    shared = materialize(rows.join(rows.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1"),
                                   "band"), "bands")
    width = shared.groupBy("id").agg(F.sum("members").alias("width"))
    pivots = (shared.join(width, "id").groupBy("band")
              .agg(F.max(F.struct("width", (-F.col("id")).alias("id"))).alias("best")))
    pairs = materialize(shared.join(pivots, "band").select(F.col("id").alias("a"), (-F.col("best.id")).alias("b"), "best.width")
                        .filter("a != b").distinct(), "pivots")
    above = (pairs.groupBy("a").agg(F.max(F.struct("width", (-F.col("b")).alias("b"))).alias("best"))
             .select(F.col("a").alias("b"), (-F.col("best.b")).alias("above")))
    known = pairs.select("a", F.col("b").alias("above"), F.lit(True).alias("known"))
    marked = (pairs.select("a", "b").join(above, "b", "left").join(known, ["a", "above"], "left")
              .select("a", "b", (F.col("known").isNull() & ~F.coalesce(F.col("a") == F.col("above"), F.lit(False))).alias("fresh")))
    return marked.join(marked.filter("fresh").select("b").distinct(), "b", "left_semi")


def _candidates_by_difference(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one pivot that may be linked although one isn't linked to the pivot.

    All members put their elements in one order: first what they have added to the pivot, the rarest first, then
    what they share with it. A set lacks whatever comes before the first element that two have in common,
    which bounds the size of its partner. Members that aren't linked to the pivot have added so much that few of the
    elements they share with it can come first, so the long lists of a large family are hardly ever read.
    """
    loose = compared.groupBy("b").agg(F.count("*").alias("members"), F.min("linked").alias("all_linked"))
    members = compared.join(loose.filter("members > 1 AND NOT all_linked").select("b"), "b", "left_semi")
    of = lambda part, shared: members.select("b", "a", F.lit(shared).alias("shared"), F.explode(part).alias("element"))
    elements = of("added", False).union(of("kept", True))
    held = elements.groupBy("b", "element").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = (elements.join(held, ["b", "element"]).groupBy("b", "a")
              .agg(F.sort_array(F.collect_list(F.struct("shared", "holders", "element"))).alias("held"),
                   F.count_if(~F.col("shared")).alias("listed")))
    # Elements that no other member holds aren't listed, but count for the places of the others.
    alone, all_alone = F.col("n_added") - F.col("listed"), F.col("n_added") + F.col("n_kept") - F.size("held")
    largest = lambda e, n: _largest_partner(F.col("size"), n + F.when(e["shared"], all_alone).otherwise(alone), percent)
    placed = F.transform("held", lambda e, n: F.struct(e["element"].alias("element"), largest(e, n).alias("largest")))
    # Only the few places that matter are taken out of the arrays, which are long for long texts.
    lists = materialize(members.select("b", "a", "size", "linked", "fresh", F.size("added").alias("n_added"), F.size("kept").alias("n_kept"))
                        .join(ranked, ["b", "a"])
                        .select("b", "a", "size", "linked", "fresh", F.filter(placed, lambda e: 100 * e["largest"] >= percent * F.col("size")).alias("e"))
                        .select("b", "a", "size", "linked", "fresh", F.inline("e")), "differences")
    meet = F.expr("x.b = y.b AND x.element = y.element AND x.a != y.a AND (y.linked OR x.a < y.a) AND (x.fresh OR y.fresh)"
                  " AND x.size <= y.largest AND y.size <= x.largest")
    return (lists.filter("NOT linked").alias("x").join(lists.alias("y"), meet)
            .select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct())


def _links(source: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all texts which links connect, from the texts' pairs with their pivots."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = split_by_ids(source, "id", involved)[0].join(involved, "id", "left_semi").dropDuplicates(["id"])
    sets = materialize(texts.select("id", _shingles("text").alias("shingles")), "shingles")
    compared = materialize(_compare(pairs, sets, percent), "compared")
    more = _compare(_candidates_by_difference(compared, percent), sets, percent)
    return compared.filter("linked").select("a", "b").union(more.filter("linked").select("a", "b"))


def near_duplicate_groups(documents: DataFrame, percent: int = 85, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Texts of fewer than five words form one shingle. Documents without words (null or blank)
    are linked with nothing. Ids must not be null or shared by different texts; a repeated row gives
    a repeated result. Other columns of ``documents`` are ignored. Two texts at exactly the threshold
    share no band with a probability of about 4 in 10 million (20 bands of 4 slots at 85 %).
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = materialize(source.select("id", _sketch("text").alias("s")).select("id", "s.*"), "sketches")
    first = materialize(sketches.filter("size > 0").groupBy("sequence").agg(F.min("id").alias("id")), "sequences")
    unique = sketches.join(first.select("id"), "id", "left_semi")
    pairs = materialize_only(spark, lambda: _pivot_pairs(unique), "pairs")
    links = materialize_only(spark, lambda: _links(source, pairs, percent), "links")
    groups = materialize_only(spark, lambda: connected_components(links), "groups")
    of_text = first.join(groups, "id", "left").select("sequence", F.coalesce("component", "id").alias("component"))
    return (sketches.join(of_text, "sequence", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))
