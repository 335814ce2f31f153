"""Distributed NTILE over a sort key.

``F.ntile`` over ``Window.partitionBy(group).orderBy(key)`` sorts a whole
group inside one task: with a group holding a third of all trips that task
is the job. Here rows are first reduced to (group, key value) counts and
sums, prefix counts are taken over that small table, and each value's rows
are assigned to tiles by arithmetic on rank ranges. A value whose rows
straddle a tile border is split between the tiles in proportion to the rows
each tile takes, which is how NTILE cuts ties too (which tied row lands on
which side is unspecified there).

Tile sizes follow NTILE: with n rows and k tiles, q = n div k, r = n mod k,
the first r tiles hold q + 1 rows and the rest q.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _tile_start(t: Column, q: Column, r: Column) -> Column:
    """0-based first rank of 1-based tile t."""
    return (t - 1) * q + F.least(t - 1, r)


def _tile_of_rank(rank: Column, q: Column, r: Column) -> Column:
    """1-based tile of 0-based rank."""
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big) / F.greatest(q, F.lit(1))) + 1)


def ntile_profile(df: DataFrame, keys: list[str], order_col: str, tiles: int,
                  sums: dict[str, Column]) -> DataFrame:
    """Per (keys, tile): n rows and the sums in ``sums`` over the rows of that tile.

    Rows with a NULL ``order_col`` sort first, as in an ascending window.
    """
    value_aggs = [F.count(F.lit(1)).alias("_vn")]
    value_aggs += [F.sum(expr).alias(f"_vs_{name}") for name, expr in sums.items()]
    per_value = df.groupBy(*keys, F.col(order_col).alias("_k")).agg(*value_aggs)

    w = Window.partitionBy(*keys).orderBy(F.col("_k").asc_nulls_first())
    ranged = per_value.select(
        "*",
        (F.sum("_vn").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_vn"))
        .alias("_c0"),
        F.sum("_vn").over(Window.partitionBy(*keys)).alias("_n"))
    q = F.floor(F.col("_n") / F.lit(tiles))
    r = F.col("_n") % F.lit(tiles)
    with_tiles = ranged.select(
        "*", q.alias("_q"), r.alias("_rm"))
    first_t = _tile_of_rank(F.col("_c0"), F.col("_q"), F.col("_rm"))
    last_t = _tile_of_rank(F.col("_c0") + F.col("_vn") - 1, F.col("_q"), F.col("_rm"))
    exploded = with_tiles.select(
        "*", F.explode(F.sequence(first_t.cast("int"), last_t.cast("int"))).alias("tile"))
    t = F.col("tile").cast("long")
    t_lo = _tile_start(t, F.col("_q"), F.col("_rm"))
    t_hi = _tile_start(t + 1, F.col("_q"), F.col("_rm"))
    overlap = (F.least(F.col("_c0") + F.col("_vn"), t_hi) - F.greatest(F.col("_c0"), t_lo))
    share = overlap.cast("double") / F.col("_vn").cast("double")
    parts = exploded.select(*keys, F.col("tile").cast("int").alias("tile"),
                            overlap.alias("_on"),
                            *[(F.col(f"_vs_{name}") * share).alias(f"_p_{name}")
                              for name in sums])
    return (parts.groupBy(*keys, "tile")
            .agg(F.sum("_on").cast("long").alias("n"),
                 *[F.sum(f"_p_{name}").alias(name) for name in sums]))
