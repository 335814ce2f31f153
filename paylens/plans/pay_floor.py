"""Closer looks at pay near the legal floor: what was missing, who bunches there, and when pay moved.

Every report first reduces trips to counts and sums by day, ratio bin or second, so only those small
tables are ranked, accumulated or fitted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.functions import numeric as N
from paylens.operators.bunching import modal_bunching
from paylens.plans import panels as P
from paylens.rules import STUDY
from paylens.sources import tables as S

FIT_BINS = range(85, 135)  # Hundredths of the pay ratio that the smooth distribution is fitted over.
EXCESS_WINDOW = range(-2, 2)  # Bins around the modal one that are left out of the fit.


def minimum_pay_shortfall_from(main: DataFrame) -> DataFrame:
    """What trips were paid below each of the two minimums; pay above it never offsets another trip."""
    minimums = {"contemporaneous": "min_pay_contemp", "retrospective": "min_pay_retro"}
    sums = []
    for regime, minimum in minimums.items():
        gap = F.col(minimum) - F.col("driver_pay")
        sums += [N.count_if(gap > 0).alias(f"short_{regime}"), F.sum(F.when(gap > 0, gap).otherwise(0.0)).alias(f"gap_{regime}"),
                 F.sum(minimum).alias(f"min_{regime}")]
    months = main.groupBy(N.year_month("request_datetime").alias("month"), "platform").agg(F.count(F.lit(1)).alias("n_trips"), *sums)
    regimes = F.array(*[F.struct(F.lit(r).alias("regime"), F.col(f"short_{r}").alias("n_short"), F.col(f"gap_{r}").alias("shortfall_usd"),
                                 F.col(f"min_{r}").alias("min_pay_usd")) for r in minimums])
    out = months.select("month", "platform", "n_trips", F.inline(regimes))
    return out.select("month", "platform", "regime", "n_trips", "n_short", "shortfall_usd", "min_pay_usd",
                      (100.0 * N.safe_div("shortfall_usd", "min_pay_usd")).alias("shortfall_pct"))


def minimum_pay_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars that 2024 trips were paid below the legal minimum, per month, platform and utilisation regime."""
    return minimum_pay_shortfall_from(P.welfare_main_sample(spark, tables_dir))


def airport_trip_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modal-bin bunching per month and platform of trips that touch an airport zone and of all others."""
    zones = S.read_table(spark, tables_dir, "rule_zones")
    trips = P.unify(P.welfare_enrich_2024(spark, tables_dir), P.enrich_counterfactual(spark, tables_dir), zones,
                    columns=[*P.UNIFIED_COLUMNS, "DOLocationID"])
    trips = C.with_zone_class(trips, "DOLocationID", zones, STUDY, "dropoff_zone")
    keyed = trips.select(F.col("source_month").alias("month"), "platform", "pay_ratio_2024b",
                         ((F.col("service_zone") == "Airport") | (F.col("dropoff_zone") == "Airport")).alias("airport_trip"))
    out = modal_bunching(keyed, ["month", "platform", "airport_trip"], "pay_ratio_2024b", STUDY.modal_range,
                         STUDY.modal_window_cents, keep_groups_without_mode=True)
    return out.select("month", "platform", "airport_trip", "n_trips", "mode_bin", "bunching_pct")


def _window_weights(degree: int) -> list[tuple[int, int, float]]:
    """(mode, bin, weight): the fitted polynomial's sum over a mode's window is the weighted sum of bin counts."""
    bins, rows = np.array(FIT_BINS), []
    powers = np.polynomial.legendre.legvander(2 * (bins - bins[0]) / (bins[-1] - bins[0]) - 1, degree)
    lo, hi = (round(100 * edge) for edge in STUDY.modal_range)
    for mode in range(lo, hi + 1):
        inside = np.isin(bins, [mode + k for k in EXCESS_WINDOW])
        weights = powers[inside].sum(axis=0) @ np.linalg.pinv(powers[~inside])
        rows += [(mode, int(b), float(w)) for b, w in zip(bins[~inside], weights)]
    return rows


def bunching_excess_mass_from(unified: DataFrame, degree: int = 7) -> DataFrame:
    """Trips around the modal bin over what a polynomial through all other bins puts there.

    The fit is linear in the bin counts and its bins are fixed, so it comes down to one weighted sum per group.
    """
    ratio, keys = F.col("pay_ratio_2024b"), ["month", "platform"]
    lo, hi = STUDY.modal_range
    bins = unified.groupBy(F.col("source_month").alias("month"), "platform", F.floor(ratio * 100.0).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), N.count_if(ratio.between(N.lit(lo), N.lit(hi))).alias("n_mode"))
    fullest = F.max(F.when(F.col("n_mode") > 0, F.struct("n_mode", (-F.col("bin")).alias("low")))).over(Window.partitionBy(*keys))
    moded = bins.withColumn("mode", -fullest["low"]).filter("mode IS NOT NULL")
    weights = unified.sparkSession.createDataFrame(_window_weights(degree), "mode int, bin int, weight double")
    inside = F.col("bin").between(F.col("mode") + EXCESS_WINDOW[0], F.col("mode") + EXCESS_WINDOW[-1])
    out = moded.join(F.broadcast(weights), ["mode", "bin"], "left").groupBy(*keys, "mode").agg(
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias("window_n"),
        F.coalesce(F.sum(F.col("n") * F.col("weight")), F.lit(0.0)).alias("smooth"))
    excess = F.col("window_n") - F.col("smooth")
    return out.select(*keys, N.from_cents("mode").alias("mode_bin"), "window_n", excess.alias("excess_n"),
                      F.when(F.col("smooth") >= 1, excess / (F.col("smooth") / len(EXCESS_WINDOW))).alias("excess_mass"))


def bunching_excess_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excess trips at the pay floor per month and platform, over a smooth pay-ratio distribution."""
    return bunching_excess_mass_from(P.unify_panels(spark, tables_dir))


def pay_break_search_from(main: DataFrame) -> DataFrame:
    """How much variation of the pay ratio one shift in level leaves, for every day that it could fall on.

    Only daily sums are accumulated. Ratios that are NULL count as rows and are in no mean.
    """
    r = F.col("pay_ratio_2024b")
    days = main.filter("pickup_datetime IS NOT NULL").groupBy("platform", F.to_date("pickup_datetime").alias("break_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count(r).alias("c"), F.coalesce(F.sum(r), F.lit(0.0)).alias("s"),
        F.coalesce(F.var_pop(r), F.lit(0.0)).alias("var"), F.min(r).alias("lo"), F.max(r).alias("hi"))
    every = Window.partitionBy("platform")
    past = every.orderBy("break_date").rowsBetween(Window.unboundedPreceding, -1)
    sides = days.select("*", F.sum("n").over(past).alias("n_before"), F.sum("c").over(past).alias("c1"), F.sum("s").over(past).alias("s1"),
                        F.sum("n").over(every).alias("all_n"), F.sum("c").over(every).alias("all_c"), F.sum("s").over(every).alias("all_s"),
                        (F.min("lo").over(every) < F.max("hi").over(every)).alias("varies"))
    mean = N.safe_div("all_s", "all_c")
    spread = F.sum(F.col("c") * F.col("var") + F.when(F.col("c") > 0, F.col("c") * F.pow(F.col("s") / F.nullif("c", F.lit(0)) - F.col("mean"), F.lit(2))).otherwise(0.0))
    sides = (sides.withColumn("mean", mean).withColumn("total", spread.over(every)).filter("n_before IS NOT NULL")
             .withColumn("c2", F.col("all_c") - F.col("c1"))
             .withColumn("mean_before", N.safe_div("s1", "c1"))
             .withColumn("mean_after", N.safe_div(F.col("all_s") - F.col("s1"), "c2")))
    between = F.coalesce(F.col("c1") * F.col("c2") / F.col("all_c") * F.pow(F.col("mean_after") - F.col("mean_before"), F.lit(2)), F.lit(0.0))
    left = F.when(F.col("varies"), F.greatest(F.lit(0.0), 1 - between / F.col("total")))
    ranked = sides.withColumn("residual_share", left).withColumn(
        "place", F.row_number().over(every.orderBy(F.col("residual_share").asc_nulls_last(), "break_date")))
    return ranked.select("platform", "break_date", "n_before", (F.col("all_n") - F.col("n_before")).alias("n_after"), "mean_before",
                         "mean_after", "residual_share", ((F.col("place") == 1) & F.col("residual_share").isNotNull()).alias("is_best"))


def pay_break_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day of 2025-26, how well one shift in pay level on that day fits each platform's trips."""
    return pay_break_search_from(P.enriched_main_sample(spark, tables_dir))


def concurrent_trips_from(trips: DataFrame) -> DataFrame:
    """Trips under way at once, pickups and busy minutes per platform and clock hour.

    A trip is cut at full hours. Starts and ends are summed by moment before they are accumulated, so an
    hour's window holds no more rows than the hour has moments, however many trips there are.
    """
    def hour_of(ts):
        return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))

    hour, start, end = F.expr("INTERVAL '1' HOUR"), F.col("pickup_datetime"), F.col("dropoff_datetime")
    once = trips.filter(F.col("hvfhs_license_num").isin(STUDY.licences) & (end > start)).distinct()
    parts = once.select(C.platform_of("hvfhs_license_num", STUDY).alias("platform"), start.alias("start"), end.alias("end"),
                        F.explode(F.sequence(hour_of(start), hour_of(end - F.expr("INTERVAL '0.000001' SECOND")), hour)).alias("hour_start"))
    begins, ends = F.greatest("start", "hour_start"), F.least(F.col("end"), F.col("hour_start") + hour)
    moves = parts.select("platform", "hour_start", F.inline(F.array(
        F.struct(begins.alias("moment"), F.lit(1).alias("step"), (F.col("start") >= F.col("hour_start")).cast("int").alias("pickup"),
                 N.micros_between(begins, ends).alias("busy")),
        F.struct(ends.alias("moment"), F.lit(-1).alias("step"), F.lit(0).alias("pickup"), F.lit(0).cast("long").alias("busy")))))
    keys = ["platform", "hour_start"]
    moments = moves.groupBy(*keys, "moment").agg(*[F.sum(c).alias(c) for c in ("step", "pickup", "busy")])
    under_way = F.sum("step").over(Window.partitionBy(*keys).orderBy("moment"))
    return moments.withColumn("under_way", under_way).groupBy(*keys).agg(
        F.sum("pickup").alias("n_pickups"), (F.sum("busy") / 6e7).alias("busy_minutes"), F.max("under_way").alias("peak_trips"))


def concurrent_trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way at once and passenger-carrying minutes per platform and clock hour, over all files."""
    return concurrent_trips_from(S.read_trips(spark, tables_dir))
