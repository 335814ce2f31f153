"""Exact and approximate grouped quantiles.

Exact quantiles are continuous with linear interpolation between order
statistics: with the n non-NULL values sorted, h = q*(n-1),
value = v[floor(h)] + (h - floor(h)) * (v[floor(h)+1] - v[floor(h)]).

Two exact strategies:

* ``"map"`` uses Spark's ``percentile`` aggregate. Its buffer is a map from
  distinct value to count, so it suits values of bounded cardinality such
  as whole-second latencies.
* ``"bracket"`` scales to continuous values in huge groups, in two passes.
  Pass 1 computes the group size and a mergeable sketch
  (``percentile_approx``) per group, together with any other aggregates the
  caller needs, and takes from the sketch a value bracket [a, b] around every
  target rank (3/accuracy of the group on each side). Pass 2 reduces the
  rows to cells: rows outside every bracket collapse into one cell per group
  that only counts, per target, the rows below a; rows inside a bracket keep
  their value. The exact order statistics are then read off the small cell
  table with a running count. In a small group a target rank may lie right
  beside its bracket, so the nearest values outside are kept as well. Should a bracket
  still not hold its target ranks, the query fails instead of returning an
  inexact value. The per-group statistics and the cells are each computed
  once (written to the shared folder), so the input is scanned exactly twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.common import join_on_keys, materialize


def _as_col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quantiles_map(df: DataFrame, keys: list[str], value: Column | str,
                  probs: dict[str, float]) -> DataFrame:
    """Exact quantiles via ``percentile`` (NULLs skipped; NULL when a group has no value)."""
    v = _as_col(value)
    # One aggregate for all of them counts the values once.
    return (df.groupBy(*keys).agg(F.percentile(v, F.array(*[F.lit(p) for p in probs.values()])).alias("_qs"))
            .select(*keys, *[F.col("_qs")[i].alias(name) for i, name in enumerate(probs)]))


def _within(x: Column, a: Column, b: Column) -> Column:
    """``a <= x <= b`` where a NULL bound is no bound."""
    return (a.isNull() | (x >= a)) & (b.isNull() | (x <= b))


def grouped_quantiles(df: DataFrame, keys: list[str], value: Column | str,
                      probs: dict[str, float], aggs: list[Column] | None = None,
                      accuracy: int = 100_000) -> DataFrame:
    """Exact quantiles of ``value`` per group plus the aggregates ``aggs``, in two passes.

    One row per group of ``df`` (every group, also those whose values are all
    NULL, which get NULL quantiles). Without keys the whole input is one group.
    """
    whole = not keys
    v = _as_col(value).cast("double")
    if whole:
        # One group under a constant key; pass 1 stays a global aggregate (one row, also
        # for an empty input).
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
    names = list(probs)
    eps = 1.0 / accuracy
    lo_p = [max(0.0, probs[n] - 3 * eps) for n in names]
    hi_p = [min(1.0, probs[n] + 3 * eps) for n in names]

    # Pass 1: caller aggregates, non-NULL count and sketch brackets per group.
    pass1 = [*(aggs or []), F.count(v).alias("_nv"),
             F.percentile_approx(v, F.array(*[F.lit(p) for p in lo_p + hi_p]), accuracy).alias("_ab")]
    if whole:
        stats = df.agg(*pass1).withColumn("_all", F.lit(0))
    else:
        stats = df.groupBy(*keys).agg(*pass1)
    # One row per group, read three times below: computed once, so the input is scanned once here.
    stats = materialize(stats.select("*", F.slice("_ab", 1, len(names)).alias("_a"),
                                     F.slice("_ab", len(names) + 1, len(names)).alias("_b")).drop("_ab"),
                        "quantile-stats")
    bounds = stats.where(F.col("_nv") > 0).select(
        *keys, *[F.col("_a")[i].alias(f"_a{i}") for i in range(len(names))],
        *[F.col("_b")[i].alias(f"_b{i}") for i in range(len(names))])

    # Pass 2: rows inside some bracket keep their value; the rest only count.
    vals = join_on_keys(df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull()),
                        bounds, keys)
    in_any = None
    for i in range(len(names)):
        inside = _within(F.col("_v"), F.col(f"_a{i}"), F.col(f"_b{i}"))
        in_any = inside if in_any is None else (in_any | inside)
    cells = vals.groupBy(*keys, F.when(in_any, F.col("_v")).alias("_cell")).agg(
        F.count(F.lit(1)).alias("_cn"),
        *[F.sum(F.when(F.col("_v") < F.col(f"_a{i}"), 1).otherwise(0)).alias(f"_lt{i}")
          for i in range(len(names))],
        *[F.max(F.when(F.col("_v") < F.col(f"_a{i}"), F.col("_v"))).alias(f"_pv{i}")
          for i in range(len(names))],
        *[F.min(F.when(F.col("_v") > F.col(f"_b{i}"), F.col("_v"))).alias(f"_nx{i}")
          for i in range(len(names))])
    # The cells are the second and last pass over the input; they are read twice below.
    cells = materialize(cells, "quantile-cells")

    # Small-table work: per target, offsets, validity and the picked order statistics.
    targets = stats.where(F.col("_nv") > 0).select(*keys, "_nv", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(probs[n]).alias("q"), F.col("_a")[i].alias("a"),
                 F.col("_b")[i].alias("b")) for i, n in enumerate(names)])).alias("_t"))
    targets = (targets.select(*keys, "_nv", "_t.*")
               .withColumn("h", F.col("q") * (F.col("_nv") - 1).cast("double"))
               .withColumn("k_lo", F.floor("h")).withColumn("k_hi", F.ceil("h")))
    below = cells.groupBy(*keys).agg(*[
        f(f"{c}{i}").alias(f"{c}{i}") for i in range(len(names))
        for c, f in (("_lt", F.sum), ("_pv", F.max), ("_nx", F.min))])
    below_long = below.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"_lt{i}").alias("c_lt"),
                 F.col(f"_pv{i}").alias("prev"), F.col(f"_nx{i}").alias("next"))
        for i in range(len(names))])).alias("_c")).select(*keys, "_c.*")
    per_target = join_on_keys(targets, below_long, keys + ["i"])
    in_bracket = join_on_keys(cells.where(F.col("_cell").isNotNull()).select(*keys, "_cell", "_cn"),
                              per_target.select(*keys, "i", "a", "b"), keys)
    in_bracket = in_bracket.where(_within(F.col("_cell"), F.col("a"), F.col("b")))
    w = (Window.partitionBy(*keys, "i").orderBy("_cell")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = in_bracket.select(*keys, "i", "_cell", "_cn",
                               F.sum("_cn").over(w).alias("_cum"))
    picked = join_on_keys(ranked, per_target.select(*keys, "i", "h", "k_lo", "k_hi", "c_lt", "prev", "next"),
                          keys + ["i"])
    first_rank = F.col("c_lt") + F.col("_cum") - F.col("_cn")
    last_rank = F.col("c_lt") + F.col("_cum") - 1

    def holds(k: str) -> Column:
        return (first_rank <= F.col(k)) & (last_rank >= F.col(k))

    def beside(k: str) -> Column:
        """The value of a rank right below or right above the bracket."""
        return (F.when(F.col(k) == F.col("c_lt") - 1, F.col("prev"))
                .when(F.col(k) == F.col("top") + 1, F.col("next")))

    chosen = picked.groupBy(*keys, "i", "h", "k_lo", "k_hi", "c_lt", "prev", "next").agg(
        F.min(F.when(holds("k_lo"), F.col("_cell"))).alias("v_lo"),
        F.min(F.when(holds("k_hi"), F.col("_cell"))).alias("v_hi"), F.max(last_rank).alias("top"))
    chosen = chosen.select(*keys, "i", "h", "k_lo", F.coalesce("v_lo", beside("k_lo")).alias("v_lo"),
                           F.coalesce("v_hi", beside("k_hi")).alias("v_hi"))
    checked = join_on_keys(per_target.select(*keys, "i"), chosen, keys + ["i"], "left")
    miss = F.col("v_lo").isNull() | F.col("v_hi").isNull()
    frac = F.col("h") - F.col("k_lo").cast("double")
    value_q = F.when(miss, F.raise_error(F.lit(
        "quantile bracket did not hold its rank; rerun with a higher accuracy")).cast("double")
    ).otherwise(F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")))
    long_q = checked.select(*keys, "i", value_q.alias("_q"))
    wide = pivot_targets(long_q, keys, names)
    out = join_on_keys(stats.drop("_nv", "_a", "_b"), wide, keys, "left")
    return out.drop("_all") if whole else out


def pivot_targets(long_q: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """(keys, i, _q) rows to one column per target name (fixed pivot values, no extra job)."""
    return long_q.groupBy(*keys).agg(*[F.max(F.when(F.col("i") == i, F.col("_q"))).alias(n)
                                       for i, n in enumerate(names)])


def exact_quantiles(df: DataFrame, keys: list[str], value: Column | str,
                    probs: dict[str, float], method: str = "bracket",
                    accuracy: int = 100_000) -> DataFrame:
    """Exact continuous quantiles per group; see the module text for ``method``."""
    if method == "map":
        return quantiles_map(df, keys, value, probs)
    if method != "bracket":
        raise ValueError(f"unknown quantile method {method!r}")
    return grouped_quantiles(df, keys, value, probs, accuracy=accuracy)


def quantiles_bracket(df: DataFrame, keys: list[str], value: Column | str,
                      probs: dict[str, float], accuracy: int = 100_000) -> DataFrame:
    """Exact quantiles by the bracket method, for groups with at least one value."""
    v = _as_col(value)
    out = grouped_quantiles(df.where(v.isNotNull()), keys, v, probs, accuracy=accuracy)
    return out


def with_quantiles(agg: DataFrame, df: DataFrame, keys: list[str], value: Column | str,
                   probs: dict[str, float], method: str = "bracket",
                   accuracy: int = 100_000) -> DataFrame:
    """Left-join exact quantiles of ``value`` onto a per-group aggregate ``agg``.

    Prefer ``grouped_quantiles`` with ``aggs``, which saves the separate pass.
    """
    if not keys:
        q = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, method,
                            accuracy)
        return agg.withColumn("_all", F.lit(0)).join(q, ["_all"], "left").drop("_all")
    q = exact_quantiles(df, keys, value, probs, method, accuracy)
    return join_on_keys(agg, q, keys, "left")


def approx_quantiles(df: DataFrame, keys: list[str], value: Column | str,
                     probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from Spark's mergeable sketch (rank error <= 1/accuracy).

    Every returned value is an observed value.
    """
    v = _as_col(value)
    names = list(probs)
    arr = F.percentile_approx(v, F.array(*[F.lit(probs[n]) for n in names]), accuracy)
    return (df.groupBy(*keys).agg(arr.alias("_qs"))
            .select(*keys, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)]))
