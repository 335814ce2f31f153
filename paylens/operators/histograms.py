"""Histograms, densities and empirical distributions over all rows (no sampling).

Every operator is a grouped aggregate with map-side partial aggregation, so
a hot group costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.numeric import cent_bin
from paylens.operators.common import join_on_keys


def _as_col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _bin_index(v: Column, lo: Column, width: Column, n_bins: int) -> Column:
    """1-based equal-width bin: floor((v - lo) / width) + 1, the top edge in the last bin.

    A zero width (all values equal) puts every row in bin 1.
    """
    raw = F.floor((v - lo) / F.nullif(width, F.lit(0.0))) + F.lit(1)
    return F.when(width == 0.0, F.lit(1)).otherwise(F.least(raw, F.lit(n_bins))).cast("int")


def fixed_bin_density(df: DataFrame, keys: list[str], value: Column | str, n_bins: int,
                      lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width histogram with density per group.

    With ``lo``/``hi`` given, rows outside [lo, hi] are dropped first; without
    them each group uses its own observed min and max (one extra small
    aggregate joined back on the group keys). Output: keys, bin, bin_lo, n,
    density = n / (group rows * width), NULL when the width is 0.
    """
    v = _as_col(value).cast("double")
    vals = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    if lo is not None and hi is not None:
        vals = vals.where(F.col("_v").between(F.lit(float(lo)), F.lit(float(hi))))
        framed = vals.select("*", F.lit(float(lo)).alias("_lo"),
                             ((F.lit(float(hi)) - F.lit(float(lo))) / F.lit(float(n_bins)))
                             .alias("_w"))
        counts = framed.groupBy(*keys, _bin_index(F.col("_v"), F.col("_lo"), F.col("_w"),
                                                  n_bins).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy(*keys).agg(F.sum("n").alias("_total")) if keys else None
        width = (float(hi) - float(lo)) / float(n_bins)
        with_tot = (join_on_keys(counts, totals, keys) if keys
                    else counts.withColumn("_total", F.sum("n").over(Window.partitionBy())))
        return with_tot.select(
            *keys, "bin",
            (F.lit(float(lo)) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("bin_lo"),
            "n",
            (F.col("n") / (F.col("_total").cast("double") * F.lit(width))).alias("density"))

    key_cols = keys if keys else []
    grp = keys if keys else ["_all"]
    if not keys:
        vals = vals.withColumn("_all", F.lit(0))
    frame = vals.groupBy(*grp).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                   F.count(F.lit(1)).alias("_total"))
    frame = frame.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins)))
    # Without keys the frame is a single row, which every task can hold.
    joined = join_on_keys(vals, frame, grp) if keys else vals.drop("_all").join(F.broadcast(frame))
    binned = joined.select(
        *grp, "_lo", "_w", "_total",
        _bin_index(F.col("_v"), F.col("_lo"), F.col("_w"), n_bins).alias("bin"))
    counts = binned.groupBy(*grp, "bin", "_lo", "_w", "_total").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        *key_cols, "bin",
        (F.col("_lo") + (F.col("bin") - 1).cast("double") * F.col("_w")).alias("bin_lo"),
        "n",
        (F.col("n") / (F.col("_total").cast("double") * F.nullif(F.col("_w"), F.lit(0.0))))
        .alias("density"))


def cent_bin_counts(df: DataFrame, keys: list[str], ratio: Column | str,
                    lo: float, hi: float) -> DataFrame:
    """Counts of ratios in [lo, hi] (inclusive) per left-closed 0.01 bin and group."""
    r = _as_col(ratio)
    kept = df.where(r.between(F.lit(float(lo)), F.lit(float(hi))))
    return kept.groupBy(*keys, cent_bin(r).alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def with_share_of_group(counts: DataFrame, group_keys: list[str], n_col: str = "n",
                        out_col: str = "pct") -> DataFrame:
    """Add 100 * n / (sum of n over the group) to a small per-bin count table."""
    w = Window.partitionBy(*group_keys)
    return counts.withColumn(out_col, F.lit(100.0) * F.col(n_col) / F.sum(n_col).over(w))


def empirical_cdf(df: DataFrame, keys: list[str], value: Column | str,
                  bucket: Column) -> DataFrame:
    """Empirical distribution per group: one row per distinct value with n and cum_share.

    cum_share = share of the group's rows with value <= this value. Rows are
    first reduced to (group, value) counts; the running sum is then computed
    in two levels so no task holds a whole group: ``bucket`` (a coarse,
    monotone function of the value, e.g. whole seconds) gives per-bucket
    totals whose prefix sums are taken over the small bucket table, and the
    running sum inside each (group, bucket) partition adds that offset.
    """
    v = _as_col(value)
    cells = (df.select(*keys, v.alias("_v"), bucket.alias("_b"))
             .where(F.col("_v").isNotNull())
             .groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("n")))
    per_bucket = cells.groupBy(*keys, "_b").agg(F.sum("n").alias("_bn"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    offsets = per_bucket.select(
        *keys, "_b",
        (F.sum("_bn").over(wb.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*keys)).alias("_total"))
    wv = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    joined = join_on_keys(cells, offsets, keys + ["_b"])
    return joined.select(
        *keys, F.col("_v").alias("value"), "n",
        ((F.coalesce(F.col("_off"), F.lit(0)) + F.sum("n").over(wv)).cast("double")
         / F.col("_total").cast("double")).alias("cum_share"))
