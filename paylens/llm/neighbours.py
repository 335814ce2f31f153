"""Approximate nearest neighbours by cosine, with balanced posting lists.

Vectors are listed under the centroids they are close to; one near a boundary is listed under several. A
query walks a graph of the centroids, held in memory, to its nearest ones and reads only the lists whose
distance is within a ratio of the nearest few, which always hold enough vectors for a full result. Equal vectors are searched once: each stands for the smallest
ids that share it, which is all a result of ``k`` neighbours can need. Long lists are cut into parts that
separate tasks read, so a crowded region is spread out and every part has a bounded length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators.common import materialize

SAMPLE = 20_000  # Vectors that centroids are fitted on.
LIST_LENGTH = 150  # Vectors per centroid that are aimed at.
MOST_CENTROIDS = 4096
PART = 2_000  # Longest part of a posting list that one group holds, about.
COPIES, COPY_RATIO = 4, 1.2  # Lists a vector is put on: at most COPIES, no further than this ratio of the nearest.
PROBES, PROBE_RATIO = 4, 1.6  # The same for the lists that a query reads; PROBES times the root of their number.
LEAST = 4  # Nearest lists that a query always reads; the ratio is to the last of them, as the first may be at distance 0.
NEIGHBOURS = 16  # Edges of each centroid in the graph.


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Centroids:
    """Cluster centres of a sample, and a graph of their neighbours to search them by."""

    def __init__(self, sample: np.ndarray, count: int, rounds: int = 8, seed: int = 7):
        sample = _unit(sample)
        rng = np.random.default_rng(seed)
        self.points = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
        for _ in range(rounds):
            closest = np.concatenate([(part @ self.points.T).argmax(axis=1) for part in np.array_split(sample, 1 + len(sample) // 4000)])
            sizes = np.bincount(closest, minlength=len(self.points))
            sums = np.zeros_like(self.points)
            np.add.at(sums, closest, sample)
            # An idle centre moves into the largest cluster, which balances the lists.
            idle = np.flatnonzero(sizes == 0)
            crowded = np.isin(closest, np.argsort(-sizes)[:max(1, len(idle))])
            if len(idle):
                sums[idle] = sample[rng.choice(np.flatnonzero(crowded), len(idle))]
            self.points = _unit(np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, sums, self.points))
        near = np.argsort(-(self.points @ self.points.T), axis=1, kind="stable")[:, :NEIGHBOURS + 1]
        self.edges = near[:, 1:] if near.shape[1] > 1 else near
        # Every search starts at centres that are far apart.
        starts = [0]
        while len(starts) < min(16, len(self.points)):
            starts.append(int((self.points @ self.points[starts].T).max(axis=1).argmin()))
        self.starts = np.array(sorted({*starts}))

    def search(self, vectors: np.ndarray, wanted: int, ratio: float, lengths: np.ndarray | None = None,
               needed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and centroids of each vector's nearest lists: a best-first walk of the graph by all vectors at once.

        With the ``lengths`` of all lists, every vector gets at least LEAST lists, and as many as hold ``needed`` entries.
        """
        n, beam = len(vectors), max(2 * wanted, 16)
        distance = lambda c: np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nkd->nk", vectors, self.points[c])))
        seen = np.zeros((n, len(self.points)), bool)
        rows = np.arange(n)[:, None]
        found = np.tile(self.starts, (n, 1))
        seen[rows, found] = True
        far, open_ones = distance(found), np.ones(found.shape, bool)
        while True:
            best = np.where(open_ones, far, np.inf).argmin(axis=1)
            active = np.flatnonzero(open_ones[np.arange(n), best])
            if not len(active):
                break
            open_ones[active, best[active]] = False
            near = self.edges[found[active, best[active]]]
            new = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            more = np.full((n, near.shape[1]), np.inf)
            at = np.zeros((n, near.shape[1]), found.dtype)
            at[active] = near
            more[active] = np.where(new, np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nkd->nk", vectors[active], self.points[near]))), np.inf)
            found, far = np.hstack((found, at)), np.hstack((far, more))
            open_ones = np.hstack((open_ones, np.isfinite(more)))
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            found, far, open_ones = found[rows, order], far[rows, order], open_ones[rows, order] & np.isfinite(far[rows, order])
        found, far = found[:, :wanted], far[:, :wanted]
        if lengths is None:
            row, place = np.nonzero(np.isfinite(far) & (far <= ratio * far[:, :1] + 1e-9))
            return row, found[row, place]
        held = np.cumsum(np.where(np.isfinite(far), lengths[found], 0), axis=1)
        last = np.minimum(np.maximum((held < needed).sum(axis=1), LEAST - 1), far.shape[1] - 1)
        near = np.isfinite(far) & (far <= ratio * far[rows, last[:, None]] + 1e-9)
        # Lists so short that the walk found too few entries: these vectors are compared with all centroids.
        short = np.flatnonzero(held[:, -1] < needed)
        near[short] = False
        row, place = np.nonzero(near)
        lists = found[row, place]
        if len(short):
            order = np.argsort(-(vectors[short] @ self.points.T), axis=1, kind="stable")
            before = np.cumsum(lengths[order], axis=1) - lengths[order]
            more, place = np.nonzero((before < needed) | (np.arange(order.shape[1]) < wanted))
            row, lists = np.append(row, short[more]), np.append(lists, order[more, place])
            by_row = np.argsort(row, kind="stable")
            row, lists = row[by_row], lists[by_row]
        return row, lists


def _lists(centroids: Centroids, wanted: int, ratio: float, lengths: np.ndarray | None = None, needed: int = 0) -> F.arrow_udf:
    """A function of a vector column that gives the lists to put a vector on or to read."""
    def find(vectors: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(vectors), 1000):
            part = _unit(np.stack(vectors.slice(at, 1000).to_numpy(zero_copy_only=False)))
            rows, lists = centroids.search(part, wanted, ratio, lengths, needed)
            out += np.split(lists.astype(np.int32), np.searchsorted(rows, np.arange(1, min(1000, len(vectors) - at))))
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(find, T.ArrayType(T.IntegerType()))


def _best_of_part(k: int):
    """Compare the queries of one part of a list with its vectors; each query keeps its best ids."""
    def compare(queries: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(listed):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        q, v = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (queries, listed))
        lengths = np.linalg.norm(v, axis=1)
        # Ids in ascending order, so that a stable sort breaks ties towards the smaller one.
        ids = np.concatenate([np.asarray(x, np.int64) for x in listed["ids"]])
        of = np.repeat(np.arange(len(v)), [len(x) for x in listed["ids"]])
        order = np.argsort(ids, kind="stable")
        ids, of, found = ids[order], of[order], []
        for at in range(0, len(q), 500):
            part = q[at:at + 500]
            scores = np.einsum("qd,vd->qv", part, v) / (np.linalg.norm(part, axis=1)[:, None] * lengths)
            top = np.argsort(-scores[:, of], axis=1, kind="stable")[:, :k + 1]
            found.append(pd.DataFrame({"query": np.repeat(queries["query"].to_numpy()[at:at + 500], top.shape[1]),
                                       "vec_id": ids[top].reshape(-1),
                                       "score": np.take_along_axis(scores, of[top], axis=1).reshape(-1)}))
        return pd.concat(found)

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for every query the ``k`` nearest other vectors that were found.

    Both tables have the columns vec_id and vector (an array of numbers); other columns are ignored. The score is
    the cosine of the original vectors in double precision; ties go to the smaller vec_id, and a query is no neighbour
    of its own id. Vectors that are null, zero or hold a null or non-finite number take no part. Centroids are fitted on
    a sample of SAMPLE vectors; every vector is listed. A query gets fewer than ``k`` rows only if there are fewer others.
    """
    def usable(frame: DataFrame) -> DataFrame:
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        vector = F.col("vector").cast("array<double>")
        return (frame.select("vec_id", vector.alias("vector")).filter("vec_id IS NOT NULL AND vector IS NOT NULL")
                .filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))

    place = Window.partitionBy("vector").orderBy("vec_id")
    copies = usable(vectors).distinct().withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k + 1)
    different = materialize(copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = usable(queries).distinct()
    searched = materialize(asked.groupBy("vector").agg(F.min("vec_id").alias("query")), "queries")
    count = different.count()
    sample = different.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = Centroids(np.array([r["vector"] for r in sample]), min(MOST_CENTROIDS, max(1, count // LIST_LENGTH)))

    probes = max(24, round(PROBES * len(centroids.points) ** 0.5))
    listed = materialize(different.withColumn("list", F.explode(_lists(centroids, COPIES, COPY_RATIO)("vector"))), "postings")
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))  # one row per centroid
    postings = (listed.join(F.broadcast(parts), "list")
                .withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int")).select("list", "part", "vector", "ids"))
    lengths = np.zeros(len(centroids.points), np.int64)
    for row in listed.groupBy("list").count().collect():
        lengths[row["list"]] = row["count"]
    # A vector is on at most COPIES lists, so these entries are at least k + 1 different vectors.
    to_read = _lists(centroids, probes, PROBE_RATIO, lengths, COPIES * (k + 1))
    reads = (searched.withColumn("list", F.explode(to_read("vector")))
             .join(F.broadcast(parts), "list")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("list", "part", "vector", "query"))
    found = (reads.groupBy("list", "part").cogroup(postings.groupBy("list", "part"))
             .applyInPandas(_best_of_part(k), "query long, vec_id long, score double"))
    of_vector = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (found.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(of_vector)).filter(F.col("place") <= k + 1))
    results = (asked.join(searched, "vector").select(F.col("vec_id").alias("query_id"), "query").join(best, "query")
               .filter("query_id != vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
