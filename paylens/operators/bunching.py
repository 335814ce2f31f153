"""Bunching of pay at the minimum: band shares and modal-bin bunching.

Modal bunching finds, per group, the 0.01 ratio bin holding most trips among
ratios in a range (ties to the lower bin) and the share of all group trips
whose ratio lies in a window of whole hundredths around that bin.

It runs as one scan: trips are reduced to a table of cells (group, ratio)
with a count and any extra sums. Ratios stored at four decimals make that
table a sufficient statistic: the mode, every window count, and group totals
and means all derive from it exactly. The reduction is a plain two-phase
aggregate, so a group holding a third of all rows costs only its share of
the map-side work, and everything after it runs on the small cell table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.numeric import from_cents, lit


def band_share(ratio: Column | str, lo: float, hi: float) -> Column:
    """Aggregate: 100 * rows with ratio in [lo, hi] / all rows (NULL ratios count in the base)."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    return (F.lit(100.0) * F.sum(F.when(r.between(lit(lo), lit(hi)), 1).otherwise(0))
            / F.count(F.lit(1)))


def ratio_cells(df: DataFrame, keys: list[str], ratio: str,
                sums: dict[str, Column] | None = None) -> DataFrame:
    """Reduce trips to (keys, ratio) cells with ``n`` and the requested sums."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, expr in (sums or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return df.groupBy(*keys, F.col(ratio).alias("_r")).agg(*aggs)


def modal_bins(cells: DataFrame, keys: list[str], lo: float, hi: float) -> DataFrame:
    """Per group: the 0.01 bin with most rows among ratios in [lo, hi], ties to the lower bin.

    Output: keys, mode_cents (int hundredths), mode_bin (double), mode_n.
    Groups without a ratio in range are absent.
    """
    in_range = cells.where(F.col("_r").between(lit(lo), lit(hi)))
    per_bin = (in_range.groupBy(*keys, F.floor(F.col("_r") * F.lit(100.0)).alias("_bc"))
               .agg(F.sum("n").alias("_bn")))
    # max over (count, -bin) picks the largest count and, among equal counts, the lowest bin.
    best = per_bin.groupBy(*keys).agg(F.max(F.struct(F.col("_bn"), (-F.col("_bc")).alias("_nb")))
                                      .alias("_best"))
    return best.select(*keys, (-F.col("_best._nb")).alias("mode_cents"),
                       from_cents(-F.col("_best._nb")).alias("mode_bin"),
                       F.col("_best._bn").alias("mode_n"))


def summarize_modal(cells: DataFrame, keys: list[str], mode_range: tuple[float, float],
                    windows: dict[str, tuple[int, int, bool]]) -> DataFrame:
    """Mode and window sums of a cell table in one pass over the cells.

    ``cells`` holds keys, ``_r`` and numeric cell columns (``n`` and any sums).
    ``windows`` maps a name to (low hundredths, high hundredths, high end
    inclusive) relative to the modal bin; bounds are the two-decimal numbers
    themselves. Output per group: mode_cents, mode_bin, mode_n, ``tot_<col>``
    for every cell column and ``<window>_<col>`` summed over the window's cells
    (NULL when no cell falls in it).

    The cells are hash-partitioned by the group keys once; the per-bin and
    per-group windows and the final aggregate all reuse that partitioning, so
    after the cell reduction there is exactly one more shuffle, of the small
    cell table.
    """
    lo, hi = mode_range
    value_cols = [c for c in cells.columns if c not in keys and c != "_r"]
    r = F.col("_r")
    step = cells.repartition(*[F.col(k) for k in keys])
    step = step.withColumn("_bc", F.when(r.between(lit(lo), lit(hi)), F.floor(r * F.lit(100.0))))
    step = step.withColumn("_bn", F.sum("n").over(Window.partitionBy(*keys, "_bc")))
    best = F.max(F.when(F.col("_bc").isNotNull(),
                        F.struct(F.col("_bn"), (-F.col("_bc")).alias("_nb"))))
    step = step.withColumn("_best", best.over(Window.partitionBy(*keys)))
    mode = -F.col("_best._nb")
    aggs = [F.max(mode).alias("mode_cents"), F.max("_best._bn").alias("mode_n")]
    aggs += [F.sum(c).alias(f"tot_{c}") for c in value_cols]
    for name, (below, above, upper_inclusive) in windows.items():
        w_lo, w_hi = from_cents(mode + F.lit(below)), from_cents(mode + F.lit(above))
        inside = (r >= w_lo) & ((r <= w_hi) if upper_inclusive else (r < w_hi))
        aggs += [F.sum(F.when(inside, F.col(c))).alias(f"{name}_{c}") for c in value_cols]
    out = step.groupBy(*keys).agg(*aggs)
    return out.withColumn("mode_bin", from_cents(F.col("mode_cents")))


def modal_bunching(df: DataFrame, keys: list[str], ratio: str = "pay_ratio_2024b",
                   mode_range: tuple[float, float] = (0.90, 1.30),
                   window_cents: tuple[int, int] = (-2, 2),
                   means: dict[str, Column] | None = None,
                   keep_groups_without_mode: bool = False) -> DataFrame:
    """Modal-bin bunching per group, from one scan of ``df``.

    Output: keys, n_trips (all rows, NULL ratios included), mode_bin, mode_n,
    n_window, bunching_pct = 100 * n_window / n_trips, mean_ratio of non-NULL
    ratios, and for each entry of ``means`` (name -> expression) the mean over
    the group's non-NULL values.
    """
    means = dict(means or {})
    sums = {}
    for name, expr in means.items():
        sums[f"_s_{name}"] = expr
        sums[f"_c_{name}"] = F.when(expr.isNotNull(), 1).otherwise(0)
    cells = ratio_cells(df, keys, ratio, sums)
    cells = cells.select("*", (F.col("_r") * F.col("n")).alias("_rn"),
                         F.when(F.col("_r").isNotNull(), F.col("n")).alias("_rc"))
    summary = summarize_modal(cells, keys, mode_range, {"win": (*window_cents, True)})
    if not keep_groups_without_mode:
        summary = summary.where(F.col("mode_cents").isNotNull())
    n_window = F.when(F.col("mode_cents").isNotNull(), F.coalesce(F.col("win_n"), F.lit(0)))
    return summary.select(
        *keys, F.col("tot_n").cast("long").alias("n_trips"), "mode_bin", "mode_n",
        n_window.cast("long").alias("n_window"),
        (F.lit(100.0) * n_window / F.col("tot_n")).alias("bunching_pct"),
        (F.col("tot__rn") / F.col("tot__rc")).alias("mean_ratio"),
        *[(F.col(f"tot__s_{name}") / F.col(f"tot__c_{name}")).alias(name) for name in means])
