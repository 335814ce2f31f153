"""Token counts of the documents in flat token files.

A flat file holds nothing but token ids of a fixed width; documents end at a separator id. Files are cut into blocks
that tasks scan on their own. What a block has before its first and after its last separator belongs to
documents that reach into other blocks: a running count of separators numbers the documents, and
pieces with the same number add up.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 8 << 20


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def pieces(ids: np.ndarray, separator: int) -> np.ndarray:
    """Lengths of the pieces that separators cut a block into; one more than it has separators."""
    ends = np.flatnonzero(ids == separator)
    return np.diff(np.concatenate(([-1], ends, [len(ids)]))) - 1


def document_lengths(files: DataFrame, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (path, number, n_tokens) for every document of ``files``, numbered from 0 within its file.

    ``files`` has the columns path and bytes. Ids are little-endian and ``width`` bytes wide. Separators don't count;
    two in a row enclose an empty document. Tokens after a file's last separator are one more document. Files
    must be readable by every executor. Empty files have no documents; bytes beyond a whole id are ignored.
    """
    block_bytes -= block_bytes % width

    def scan(paths: pa.Array, blocks: pa.Array) -> pa.Array:
        found = []
        for path, block in zip(paths.to_pylist(), blocks.to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                data = file.read_at(block_bytes, block * block_bytes)
            found.append(pieces(np.frombuffer(data, f"<u{width}", len(data) // width), separator))
        return pa.array(found, pa.list_(pa.int64()))

    whole = files.select("path", F.floor(F.col("bytes") / width).alias("ids")).filter("ids > 0").distinct()
    blocks = whole.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("ids") * width - 1) / block_bytes))).alias("block"))
    scanned = (blocks.repartition(max(1, blocks.count()), "path", "block")
               .withColumn("pieces", F.arrow_udf(scan, T.ArrayType(T.LongType())).asNondeterministic()("path", "block")))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = scanned.withColumn("first", F.coalesce(F.sum(F.size("pieces") - 1).over(before), F.lit(0)))
    last = Window.partitionBy("path")
    return (numbered.withColumn("all", F.sum(F.size("pieces") - 1).over(last))
            .select("path", "first", "all", F.posexplode("pieces").alias("place", "n"))
            .groupBy("path", (F.col("first") + F.col("place")).alias("number")).agg(F.sum("n").alias("n_tokens"), F.max("all").alias("all"))
            .filter("number < all OR n_tokens > 0").select("path", "number", "n_tokens"))
