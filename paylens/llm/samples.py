"""Bounded samples of labelled texts to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PARTS = 256


def labelled_sample(texts: DataFrame, per_label: int, longest: int,
                    labels: DataFrame | None = None) -> list[tuple[str, object]]:
    """Up to ``per_label`` different texts of every label, as sorted (text, label) pairs.

    ``texts`` has the columns id, text and label, or ``labels`` has the label of every id. Rows without a text or label are left out. Texts
    of over ``longest`` characters give a passage of that length, from a place that their hash picks, and only if a label
    has too few shorter ones. Texts are taken in the order of their hash, each once however often it
    is repeated, so the sample is the same on every run and no family of copies fills it.

    Only hashes of the texts meet the labels; the chosen texts are read in a second pass.
    """
    hashed = texts.filter(F.length("text") > 0).withColumn("hash", F.xxhash64("text"))
    long = F.length("text") > longest
    rows = hashed.withColumn("long", long).drop("text")
    rows = rows if labels is None else rows.join(labels.select("id", "label"), "id")
    different = (rows.filter("id IS NOT NULL AND label IS NOT NULL")
                 .groupBy("label", "long", "hash").agg(F.min("id").alias("id")))
    # Most rows may have one label, so parts of it are cut down before they meet.
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("long", "hash"))
    first = (different.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
             .withColumn("place", place("label", "part")).filter(F.col("place") <= per_label))
    chosen = first.withColumn("place", place("label")).filter(F.col("place") <= per_label).select("id", "hash", "label")
    start = F.pmod("hash", F.greatest(F.length("text") - longest, F.lit(0)) + 1).cast("int") + 1
    passage = F.when(long, F.substr("text", start, F.lit(longest))).otherwise(F.col("text"))
    found = hashed.select("id", "hash", "text").join(F.broadcast(chosen), ["id", "hash"]).select(passage.alias("text"), "label").collect()
    return sorted({(r["text"], r["label"]) for r in found})
