"""Connected groups of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every end of a link (a, b); component is the group's smallest id.

    Union-find on tables: in turn, every id hands its larger neighbours, then its smaller ones, to the
    smallest id it knows, until each group is a star around its smallest id. The number of rounds grows
    with the logarithm of the longest path; each round is written to the shared folder.
    """
    edges = materialize(links.filter("a != b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        # Large star: the larger neighbours of every id move to the smallest of it and its neighbours.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u != v").distinct())
        # Small star: every id and its smaller neighbours move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .filter("u != v").distinct())
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
