"""Select rows of a wide table by ids without shuffling the rows that are not concerned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``column`` may be among ``ids`` (one column), and those where it can't be.

    The test is a bitmap of hashed ids: a table of at most BITS / 64 rows however many ids there are, so it is
    always small enough to broadcast. The fuller it gets, the more rows the first part has beyond the ids;
    an exact join of that part must follow. Rows with a null id are in the second part.
    """
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS))
    mask = lambda c: F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{c}`), 64) as int))")
    name = ids.columns[0]
    bitmap = (ids.filter(F.col(name).isNotNull()).select(F.floor(bit(name) / 64).alias("_word"), mask(name).alias("_bit"))
              .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    marked = rows.join(F.broadcast(bitmap), F.floor(bit(column) / 64) == F.col("_word"), "left")
    hit = F.col(column).isNotNull() & F.coalesce(F.col("_bits").bitwiseAND(mask(column)) != 0, F.lit(False))
    return marked.filter(hit).drop("_word", "_bits"), marked.filter(~hit).drop("_word", "_bits")
