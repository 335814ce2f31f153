"""Analyses of the 2024 base and welfare panels.

Each analysis is a function of a panel DataFrame (so it runs unchanged on a
stored panel) plus a query function of ``(spark, tables_dir)`` that builds
the panel from the raw tables. Every analysis is a single grouped pass;
quantiles of whole-second latencies use Spark's exact ``percentile`` (bounded
distinct values), quantiles of continuous ratios the scalable bracket method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.functions import numeric as N
from paylens.operators.bunching import band_share
from paylens.operators.histograms import cent_bin_counts, fixed_bin_density
from paylens.operators.pivots import pivot_wide
from paylens.operators.quantiles import grouped_quantiles
from paylens.operators.ranks import ntile_profile
from paylens.plans import panels as P
from paylens.rules import RULE_2024, STUDY, UNPAID_SAMPLE
from paylens.sources import tables as S
from paylens.sources.dims import broadcast_if_small

BAND_LO, BAND_HI = STUDY.band
PLATFORM_COLUMNS = {"Rook": "rook", "Vela": "vela"}


def _mean(col: str | Column, name: str) -> Column:
    return F.avg(col).alias(name)


def _n(name: str = "n") -> Column:
    return F.count(F.lit(1)).alias(name)


def ratio_contemp() -> Column:
    return C.pay_ratio("driver_pay", "min_pay_contemp")


def ratio_retro() -> Column:
    return C.pay_ratio("driver_pay", "min_pay_retro")


def minutes() -> Column:
    return F.col("trip_time") / F.lit(60.0)


# ------------------------------------------------------- base-panel aggregates ---

def _dispatch_summary(base: DataFrame, keys: list[str], percents: list[int], means: dict[str, str]) -> DataFrame:
    """Per group the trips, percentiles of the dispatch time and ``means`` (name -> column).

    All percentiles come from one aggregate, so that the times of a group are counted and shuffled once.
    """
    quantiles = F.percentile("dispatch_lat_s", F.array(*[F.lit(p / 100) for p in percents])).alias("_qs")
    found = base.groupBy(*keys).agg(_n("n_trips"), quantiles, *[_mean(c, name) for name, c in means.items()])
    return found.select(*keys, "n_trips", *[F.col("_qs")[i].alias(f"p{p}_dispatch_s") for i, p in enumerate(percents)], *means)


def zone_hour_platform_from(base: DataFrame) -> DataFrame:
    return _dispatch_summary(base, ["pu_zone", "hr", "dow", "platform"], [50, 90, 95], {
        "mean_dispatch_s": "dispatch_lat_s", "mean_miles": "trip_miles", "mean_trip_time_s": "trip_time",
        "mean_fare": "base_passenger_fare", "mean_driver_pay": "driver_pay", "mean_tips": "tips"})


def zone_hour_platform_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch-time percentiles and trip means per pickup zone, hour, weekday and platform."""
    return zone_hour_platform_from(P.build_base_panel_2024(spark, tables_dir))


def zone_summary_from(base: DataFrame) -> DataFrame:
    return _dispatch_summary(base, ["pu_zone", "platform"], [50, 90], {
        "mean_dispatch_s": "dispatch_lat_s", "mean_miles": "trip_miles", "mean_driver_pay": "driver_pay"})


def zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch-time percentiles, mean miles and pay per pickup zone and platform."""
    return zone_summary_from(P.build_base_panel_2024(spark, tables_dir))


def daily_summary_from(base: DataFrame) -> DataFrame:
    return _dispatch_summary(base, ["dt", "platform"], [50, 90], {
        "mean_dispatch_s": "dispatch_lat_s", "mean_driver_pay": "driver_pay"})


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch-time percentiles and mean pay per request date and platform."""
    return daily_summary_from(P.build_base_panel_2024(spark, tables_dir))


def approx_zone_hour_latency_from(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trip count and sketch quantiles per group in one aggregate (one scan, one shuffle)."""
    keys = ["pu_zone", "hr", "dow", "platform"]
    names, probs = ["p50", "p90", "p95"], [0.5, 0.9, 0.95]
    qs = F.percentile_approx("dispatch_lat_s", F.array(*[F.lit(p) for p in probs]), accuracy)
    out = base.groupBy(*keys).agg(_n("n_trips"), qs.alias("_qs"))
    return out.select(*keys, "n_trips", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])


def approx_zone_hour_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based dispatch-time quantiles per zone, hour, weekday and platform (rank error 1e-4)."""
    return approx_zone_hour_latency_from(P.build_base_panel_2024(spark, tables_dir))


# ----------------------------------------------------- welfare distributions ---

def _distribution(df: DataFrame, keys: list[str], value: Column, mean_name: str,
                  extra: list[Column] | None = None) -> DataFrame:
    """n, mean and exact p10/p50/p90 of a continuous value per group."""
    aggs = [_n(), F.avg(value).alias(mean_name), *(extra or [])]
    return grouped_quantiles(df, keys, value, {"p10": 0.1, "p50": 0.5, "p90": 0.9}, aggs)


def pay_ratio_stats_from(welfare: DataFrame, regime: str) -> DataFrame:
    r = ratio_contemp() if regime == "contemp" else ratio_retro()
    main = P.main_sample(welfare)
    out = _distribution(main, ["platform"], r, "mean_ratio",
                        [band_share(r, BAND_LO, BAND_HI).alias("pct_at_min")])
    return out.select("platform", "n", "mean_ratio", "p10", "p50", "p90", "pct_at_min")


def pay_ratio_stats_contemp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay over the contemporaneous minimum: mean, p10/p50/p90 and share within 2 %, per platform."""
    return pay_ratio_stats_from(P.welfare_enrich_2024(spark, tables_dir), "contemp")


def pay_ratio_stats_retro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay over the retrospective-utilisation minimum, same statistics, per platform."""
    return pay_ratio_stats_from(P.welfare_enrich_2024(spark, tables_dir), "retro")


def take_rate_stats_from(welfare: DataFrame) -> DataFrame:
    kept = P.main_sample(welfare).where(F.col("take_rate").between(-0.5, 1.0))
    out = _distribution(kept, ["platform"], F.col("take_rate"), "mean_take")
    return out.select("platform", "n", "mean_take", "p10", "p50", "p90")


def take_rate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the platform take rate on main-sample trips, per platform."""
    return take_rate_stats_from(P.welfare_enrich_2024(spark, tables_dir))


def _net_pay_sample(welfare: DataFrame) -> DataFrame:
    return P.main_sample(welfare).where(
        (F.col("trip_time") > 60) & F.col("net_per_min").between(-5.0, 5.0))


def below_wage(col: str = "net_per_min") -> Column:
    return F.col(col) < N.lit(RULE_2024.min_wage_per_minute)


def net_pay_stats_from(welfare: DataFrame) -> DataFrame:
    kept = _net_pay_sample(welfare)
    out = _distribution(kept, ["platform"], F.col("net_per_min"), "mean_npm",
                        [N.share_pct(below_wage()).alias("pct_below_min_wage")])
    return out.select("platform", "n", "mean_npm", "p10", "p50", "p90", "pct_below_min_wage")


def net_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net pay per minute after vehicle expenses and share below the minimum wage, per platform."""
    return net_pay_stats_from(P.welfare_enrich_2024(spark, tables_dir))


def below_wage_by_hour_from(welfare: DataFrame) -> DataFrame:
    return _net_pay_sample(welfare).groupBy("platform", "hr").agg(
        _n(), N.share_pct(below_wage()).alias("pct_below"))


def below_wage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips netting under the minimum-wage equivalent, by platform and request hour."""
    return below_wage_by_hour_from(P.welfare_enrich_2024(spark, tables_dir))


# ------------------------------------------------------------ zone welfare ---

def zone_welfare_from(welfare: DataFrame) -> DataFrame:
    kept = P.main_sample(welfare).where(F.col("trip_time") > 60)
    r = ratio_contemp()
    return kept.groupBy("pu_zone", "platform").agg(
        _n("n_trips"), F.avg(r).alias("mean_ratio_contemp"),
        F.avg(ratio_retro()).alias("mean_ratio_retro"),
        _mean("take_rate", "mean_take_rate"), _mean("net_per_min", "mean_net_per_min"),
        _mean("driver_pay", "mean_driver_pay"), _mean("trip_miles", "mean_miles"),
        F.avg(minutes()).alias("mean_minutes"),
        band_share(r, BAND_LO, BAND_HI).alias("pct_at_min_contemp"),
        N.share_pct(below_wage()).alias("pct_below_min_wage"))


def zone_welfare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay ratios, take rate, net pay and bunching per pickup zone and platform."""
    return zone_welfare_from(P.welfare_enrich_2024(spark, tables_dir))


# ------------------------------------------------------------- densities ---

def ratio_density_from(welfare: DataFrame, lo: float, hi: float, n_bins: int) -> DataFrame:
    kept = P.main_sample(welfare).where(F.col("min_pay_contemp") > 0)
    out = fixed_bin_density(kept, ["platform"], ratio_contemp(), n_bins, lo, hi)
    return out.select("platform", "bin", "bin_lo", "n", "density")


def ratio_density_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of pay over the contemporaneous minimum, 0.5 to 3.0 in 99 bins, per platform."""
    return ratio_density_from(P.welfare_enrich_2024(spark, tables_dir), 0.5, 3.0, 99)


def ratio_density_zoom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density near the minimum, 0.85 to 1.25 in 79 bins, per platform."""
    return ratio_density_from(P.welfare_enrich_2024(spark, tables_dir), 0.85, 1.25, 79)


def ratio_histogram_2024_from(welfare: DataFrame) -> DataFrame:
    kept = welfare.where((F.col("non_shared") == 1) & (F.col("in_city") == 1))
    counts = cent_bin_counts(kept, ["platform"], ratio_contemp(), 0.90, 1.10)
    return pivot_wide(counts, ["bin"], "platform", PLATFORM_COLUMNS, {"n": "_n"},
                      fill={"rook_n": 0, "vela_n": 0}).select("bin", "rook_n", "vela_n")


def ratio_histogram_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of pay over the contemporaneous minimum in 0.01 bins 0.90-1.10, platforms side by side."""
    return ratio_histogram_2024_from(P.welfare_enrich_2024(spark, tables_dir))


# ---------------------------------------------------------------- deciles ---

def take_rate_by_miles_decile_from(welfare: DataFrame) -> DataFrame:
    kept = P.main_sample(welfare).where(F.col("take_rate").between(0.0, 0.8)
                                        & F.col("trip_miles").between(0.1, 40.0))
    prof = ntile_profile(kept, ["platform"], "trip_miles", 10,
                         {"_sm": F.col("trip_miles"), "_st": F.col("take_rate")})
    return prof.select("platform", F.col("tile").alias("miles_decile"), "n",
                       (F.col("_sm") / F.col("n")).alias("mean_miles"),
                       (F.col("_st") / F.col("n")).alias("mean_take"))


def take_rate_by_miles_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean take rate and distance per trip-distance decile, per platform (distributed ntile)."""
    return take_rate_by_miles_decile_from(P.welfare_enrich_2024(spark, tables_dir))


# ------------------------------------------------------- bunching by groups ---

def bunching_by_zone_group_from(welfare: DataFrame, rule_zones: DataFrame) -> DataFrame:
    kept = P.main_sample(welfare).where(F.col("min_pay_contemp") > 0)
    classed = C.with_zone_class(kept, "pu_zone", rule_zones, STUDY, "_class")
    r = ratio_contemp()
    grouped = classed.withColumn(
        "zone_group", F.when(F.col("_class") == "Yellow Zone", F.lit("Manhattan"))
        .otherwise(F.lit("Outer")))
    return grouped.groupBy("platform", "zone_group").agg(
        _n("n_trips"), F.avg(r).alias("mean_ratio"),
        band_share(r, BAND_LO, BAND_HI).alias("pct_at_min"))


def bunching_by_zone_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pay ratio and share at the minimum for core versus outer pickup zones, per platform."""
    return bunching_by_zone_group_from(P.welfare_enrich_2024(spark, tables_dir),
                                       S.read_table(spark, tables_dir, "rule_zones"))


def _with_lookup(df: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Inner join to the zone lookup on pickup zone (size-checked broadcast of the lookup)."""
    zones = zone_lookup.select(F.col("LocationID").cast("long").alias("_zl_id"),
                               "Borough", "service_zone")
    return (df.join(broadcast_if_small(zones), F.col("pu_zone") == F.col("_zl_id"), "inner")
            .drop("_zl_id"))


def borough_bunching_from(welfare: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    kept = _with_lookup(P.main_sample(welfare), zone_lookup).where(
        ~F.col("Borough").isin("Unknown", "N/A", "Outport"))
    r, rr = ratio_contemp(), ratio_retro()
    return kept.groupBy("Borough", "platform").agg(
        _n("n_trips"), F.avg(r).alias("mean_ratio_contemp"), F.avg(rr).alias("mean_ratio_retro"),
        band_share(r, BAND_LO, BAND_HI).alias("pct_at_min_contemp"),
        band_share(rr, BAND_LO, BAND_HI).alias("pct_at_min_retro"),
        _mean("driver_pay", "mean_driver_pay"), _mean("trip_miles", "mean_miles"))


def borough_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay ratios and share at the minimum by pickup borough and platform."""
    return borough_bunching_from(P.welfare_enrich_2024(spark, tables_dir),
                                 S.read_table(spark, tables_dir, "zone_lookup"))


def service_zone_bunching_from(welfare: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    kept = _with_lookup(P.main_sample(welfare), zone_lookup).where(
        F.col("service_zone").isin("Yellow Zone", "Boro Zone", "Airports"))
    r = ratio_contemp()
    return kept.groupBy("service_zone", "platform").agg(
        _n("n_trips"), F.avg(r).alias("mean_ratio"),
        band_share(r, BAND_LO, BAND_HI).alias("pct_at_min"),
        _mean("driver_pay", "mean_driver_pay"), _mean("trip_miles", "mean_miles"),
        F.avg(minutes()).alias("mean_minutes"))


def service_zone_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay ratio, share at the minimum and trip means by the lookup's service zone and platform."""
    return service_zone_bunching_from(P.welfare_enrich_2024(spark, tables_dir),
                                      S.read_table(spark, tables_dir, "zone_lookup"))


def rate_regime_robustness_from(welfare: DataFrame) -> DataFrame:
    regime = F.when(F.col("request_datetime") < N.ntz(STUDY.rate_change_2024),
                    F.lit("Jan-Feb (old rates)")).otherwise(F.lit("Mar-Dec (new rates)"))
    r = ratio_contemp()
    return P.main_sample(welfare).groupBy(regime.alias("regime"), "platform").agg(
        _n("n_trips"), F.avg(r).alias("mean_ratio"),
        band_share(r, BAND_LO, BAND_HI).alias("pct_at_min"))


def rate_regime_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pay ratio and share at the minimum under the old and new 2024 rates, per platform."""
    return rate_regime_robustness_from(P.welfare_enrich_2024(spark, tables_dir))


def headline_summary_from(welfare: DataFrame) -> DataFrame:
    r, rr = ratio_contemp(), ratio_retro()
    return P.main_sample(welfare).groupBy("platform").agg(
        _n("n_trips"), F.avg(r).alias("mean_ratio_contemp"),
        band_share(r, BAND_LO, BAND_HI).alias("pct_at_min_contemp"),
        band_share(rr, BAND_LO, BAND_HI).alias("pct_at_min_retro"),
        _mean("take_rate", "mean_take_rate"), _mean("driver_pay", "mean_driver_pay_usd"),
        _mean("base_passenger_fare", "mean_passenger_fare_usd"))


def headline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-platform headline table: trips, ratio, share at the minimum, take rate, pay, fare."""
    return headline_summary_from(P.welfare_enrich_2024(spark, tables_dir))


def sample_descriptives_from(welfare: DataFrame) -> DataFrame:
    return P.main_sample(welfare).groupBy("platform").agg(
        _n(), _mean("trip_miles", "mean_miles"), F.avg(minutes()).alias("mean_min"),
        _mean("driver_pay", "mean_pay"), _mean("base_passenger_fare", "mean_fare"))


def sample_descriptives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-platform trip count and mean miles, minutes, pay and fare of the main sample."""
    return sample_descriptives_from(P.welfare_enrich_2024(spark, tables_dir))


def bandwidth_robustness_from(welfare: DataFrame) -> DataFrame:
    kept = P.main_sample(welfare).where(F.col("min_pay_contemp") > 0)
    r = ratio_contemp()
    return kept.groupBy("platform").agg(
        _n(), band_share(r, 0.99, 1.01).alias("pct_pm1"), band_share(r, 0.98, 1.02).alias("pct_pm2"),
        band_share(r, 0.97, 1.03).alias("pct_pm3"), band_share(r, 0.95, 1.05).alias("pct_pm5"))


def bandwidth_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of main-sample trips within 1, 2, 3 and 5 % of the contemporaneous minimum."""
    return bandwidth_robustness_from(P.welfare_enrich_2024(spark, tables_dir))


# -------------------------------------------------------- excluded trips ---

def excluded_categories_from(welfare: DataFrame) -> DataFrame:
    kept = welfare.where((F.col("driver_pay") > 0) & (F.col("base_passenger_fare") > 0))
    cat = (F.when((F.col("non_shared") == 1) & (F.col("in_city") == 1), F.lit("Included (main)"))
           .when(F.col("non_shared") == 0, F.lit("Excluded: shared"))
           .when(F.col("in_city") == 0, F.lit("Excluded: out-of-city"))
           .otherwise(F.lit("Excluded: other")))
    return kept.groupBy(cat.alias("category"), "platform").agg(
        _n("n_trips"), _mean("trip_miles", "mean_miles"), F.avg(minutes()).alias("mean_minutes"),
        _mean("driver_pay", "mean_driver_pay"), _mean("base_passenger_fare", "mean_passenger_fare"))


def excluded_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips kept in the main sample versus those excluded as shared or out-of-city: counts, means."""
    return excluded_categories_from(P.welfare_enrich_2024(spark, tables_dir))


def excluded_bunching_from(welfare: DataFrame) -> DataFrame:
    kept = welfare.where((F.col("driver_pay") > 0) & (F.col("base_passenger_fare") > 0)
                         & (F.col("min_pay_contemp") > 0))
    ns, ic = F.col("non_shared") == 1, F.col("in_city") == 1
    cat = (F.when(ns & ic, F.lit("Included (main)"))
           .when(~ns & ic, F.lit("Shared, in-city"))
           .when(ns & ~ic, F.lit("Non-shared, out-of-city"))
           .otherwise(F.lit("Shared, out-of-city")))
    r = ratio_contemp()
    return kept.groupBy(cat.alias("category"), "platform").agg(
        _n("n_trips"), F.avg(r).alias("mean_ratio"),
        band_share(r, BAND_LO, BAND_HI).alias("pct_at_min"))


def excluded_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pay ratio and share at the minimum for included versus excluded trip categories."""
    return excluded_bunching_from(P.welfare_enrich_2024(spark, tables_dir))


# ------------------------------------------------------------ unpaid time ---

def unpaid_sample(welfare: DataFrame) -> DataFrame:
    """Main-sample trips of the operator reporting driver arrival, with plausible latencies."""
    s_lo, s_hi = UNPAID_SAMPLE["search_lat_s"]
    b_lo, b_hi = UNPAID_SAMPLE["board_lat_s"]
    t_lo, t_hi = UNPAID_SAMPLE["trip_time"]
    return P.main_sample(welfare).where(
        (F.col("platform") == UNPAID_SAMPLE["platform"])
        & F.col("search_lat_s").between(s_lo, s_hi) & F.col("board_lat_s").between(b_lo, b_hi)
        & F.col("trip_time").between(t_lo, t_hi))


def unpaid_share() -> Column:
    """(search + board) / (search + board + trip time) as a double."""
    unpaid = F.col("search_lat_s") + F.col("board_lat_s")
    return unpaid.cast("double") / (unpaid + F.col("trip_time")).cast("double")


def _mins(col: str) -> Column:
    return F.col(col) / F.lit(60.0)


def unpaid_time_decomposition_from(welfare: DataFrame) -> DataFrame:
    s = unpaid_sample(welfare)
    # Minute values are whole seconds over 60: bounded distinct values, exact percentile.
    return s.agg(
        _n("n_trips"),
        F.avg(_mins("trip_time")).alias("mean_paid_min"),
        F.percentile(_mins("trip_time"), F.lit(0.5)).alias("p50_paid_min"),
        F.avg(_mins("search_lat_s")).alias("mean_search_min"),
        F.percentile(_mins("search_lat_s"), F.lit(0.5)).alias("p50_search_min"),
        F.avg(_mins("board_lat_s")).alias("mean_board_min"),
        F.percentile(_mins("board_lat_s"), F.lit(0.5)).alias("p50_board_min"),
        F.avg(unpaid_share()).alias("mean_unpaid_share"))


def unpaid_time_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid trip minutes versus unpaid search and boarding minutes (unpaid-time sample)."""
    return unpaid_time_decomposition_from(P.welfare_enrich_2024(spark, tables_dir))


def unpaid_time_by_hour_from(welfare: DataFrame) -> DataFrame:
    return unpaid_sample(welfare).groupBy("hr").agg(
        _n("n_trips"), F.avg(_mins("search_lat_s")).alias("mean_search_min"),
        F.avg(_mins("board_lat_s")).alias("mean_board_min"),
        F.avg(_mins("trip_time")).alias("mean_paid_min"))


def unpaid_time_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean search, boarding and paid minutes by request hour (unpaid-time sample)."""
    return unpaid_time_by_hour_from(P.welfare_enrich_2024(spark, tables_dir))


def unpaid_share_histogram_from(welfare: DataFrame) -> DataFrame:
    out = fixed_bin_density(unpaid_sample(welfare), [], unpaid_share(), 60)
    return out.select("bin", "bin_lo", "n", "density")


def unpaid_share_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the per-trip unpaid-time share, 60 bins over its observed range, all rows."""
    return unpaid_share_histogram_from(P.welfare_enrich_2024(spark, tables_dir))


def unpaid_share_summary_from(welfare: DataFrame) -> DataFrame:
    s = unpaid_sample(welfare)
    aggs = [_n(), F.avg(unpaid_share()).alias("mean_share")]
    return grouped_quantiles(s, [], unpaid_share(), {"median_share": 0.5}, aggs)


def unpaid_share_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median unpaid-time share per trip (unpaid-time sample)."""
    return unpaid_share_summary_from(P.welfare_enrich_2024(spark, tables_dir))


def unpaid_ratio_measures_from(welfare: DataFrame) -> DataFrame:
    s = unpaid_sample(welfare)
    unpaid = F.col("search_lat_s") + F.col("board_lat_s")
    aggs = [
        _n(), F.avg(_mins("trip_time")).alias("mean_paid_min"),
        F.avg(_mins("search_lat_s")).alias("mean_search_min"),
        F.avg(_mins("board_lat_s")).alias("mean_board_min"),
        F.avg(unpaid_share()).alias("mean_of_ratios"),
        (F.sum(unpaid).cast("double") / F.sum(unpaid + F.col("trip_time")).cast("double"))
        .alias("ratio_of_means")]
    return grouped_quantiles(s, [], unpaid_share(), {"p50_ratio": 0.5}, aggs)


def unpaid_mean_of_ratios_vs_ratio_of_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid share as mean of per-trip ratios and as ratio of summed times, with mean minutes."""
    return unpaid_ratio_measures_from(P.welfare_enrich_2024(spark, tables_dir))


# ----------------------------------------------------------------- SQL ---
# DuckDB SQL stating each result over the raw tables; the tests compare the
# DataFrame code against it. The distance-decile profile and the sketch-based
# quantiles have no exact SQL statement and therefore no entry here.

_BASE, _WELFARE, _MAIN = P.BASE_2024_CTE, P.WELFARE_2024_CTE, P.MAIN_2024_CTE
_R = "driver_pay / NULLIF(min_pay_contemp, 0)"
_RR = "driver_pay / NULLIF(min_pay_retro, 0)"


def _band_sql(x: str, lo: float = 0.98, hi: float = 1.02) -> str:
    return (f"100.0::DOUBLE * sum(CASE WHEN {x} BETWEEN {lo}::DOUBLE AND {hi}::DOUBLE "
            f"THEN 1 ELSE 0 END) / count(*)")


_BELOW_SQL = ("100.0::DOUBLE * sum(CASE WHEN net_per_min < 16.0::DOUBLE / 60.0::DOUBLE "
              "THEN 1 ELSE 0 END) / count(*)")

ZONE_HOUR_PLATFORM_PANEL_SQL = f"""WITH {_BASE}
SELECT pu_zone, hr, dow, platform, count(*) AS n_trips,
       quantile_cont(dispatch_lat_s, 0.5) AS p50_dispatch_s,
       quantile_cont(dispatch_lat_s, 0.9) AS p90_dispatch_s,
       quantile_cont(dispatch_lat_s, 0.95) AS p95_dispatch_s,
       avg(dispatch_lat_s) AS mean_dispatch_s, avg(trip_miles) AS mean_miles,
       avg(trip_time) AS mean_trip_time_s, avg(base_passenger_fare) AS mean_fare,
       avg(driver_pay) AS mean_driver_pay, avg(tips) AS mean_tips
FROM base_2024 GROUP BY pu_zone, hr, dow, platform"""

ZONE_SUMMARY_SQL = f"""WITH {_BASE}
SELECT pu_zone, platform, count(*) AS n_trips,
       quantile_cont(dispatch_lat_s, 0.5) AS p50_dispatch_s,
       quantile_cont(dispatch_lat_s, 0.9) AS p90_dispatch_s,
       avg(dispatch_lat_s) AS mean_dispatch_s, avg(trip_miles) AS mean_miles,
       avg(driver_pay) AS mean_driver_pay
FROM base_2024 GROUP BY pu_zone, platform"""

DAILY_SUMMARY_SQL = f"""WITH {_BASE}
SELECT dt, platform, count(*) AS n_trips,
       quantile_cont(dispatch_lat_s, 0.5) AS p50_dispatch_s,
       quantile_cont(dispatch_lat_s, 0.9) AS p90_dispatch_s,
       avg(dispatch_lat_s) AS mean_dispatch_s, avg(driver_pay) AS mean_driver_pay
FROM base_2024 GROUP BY dt, platform"""


def _ratio_stats_sql(ratio: str) -> str:
    return f"""WITH {_MAIN}, r AS (SELECT platform, {ratio} AS r FROM main_2024)
SELECT platform, count(*) AS n, avg(r) AS mean_ratio, quantile_cont(r, 0.1) AS p10,
       quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.9) AS p90, {_band_sql('r')} AS pct_at_min
FROM r GROUP BY platform"""


PAY_RATIO_STATS_CONTEMP_SQL = _ratio_stats_sql(_R)
PAY_RATIO_STATS_RETRO_SQL = _ratio_stats_sql(_RR)

TAKE_RATE_STATS_SQL = f"""WITH {_MAIN}
SELECT platform, count(*) AS n, avg(take_rate) AS mean_take,
       quantile_cont(take_rate, 0.1) AS p10, quantile_cont(take_rate, 0.5) AS p50,
       quantile_cont(take_rate, 0.9) AS p90
FROM main_2024 WHERE take_rate BETWEEN -0.5::DOUBLE AND 1.0::DOUBLE GROUP BY platform"""

_NET_SAMPLE = "trip_time > 60 AND net_per_min BETWEEN -5.0::DOUBLE AND 5.0::DOUBLE"

NET_PAY_STATS_SQL = f"""WITH {_MAIN}
SELECT platform, count(*) AS n, avg(net_per_min) AS mean_npm,
       quantile_cont(net_per_min, 0.1) AS p10, quantile_cont(net_per_min, 0.5) AS p50,
       quantile_cont(net_per_min, 0.9) AS p90, {_BELOW_SQL} AS pct_below_min_wage
FROM main_2024 WHERE {_NET_SAMPLE} GROUP BY platform"""

BELOW_WAGE_BY_HOUR_SQL = f"""WITH {_MAIN}
SELECT platform, hr, count(*) AS n, {_BELOW_SQL} AS pct_below
FROM main_2024 WHERE {_NET_SAMPLE} GROUP BY platform, hr"""

ZONE_WELFARE_SQL = f"""WITH {_MAIN}
SELECT pu_zone, platform, count(*) AS n_trips, avg({_R}) AS mean_ratio_contemp,
       avg({_RR}) AS mean_ratio_retro, avg(take_rate) AS mean_take_rate,
       avg(net_per_min) AS mean_net_per_min, avg(driver_pay) AS mean_driver_pay,
       avg(trip_miles) AS mean_miles, avg(trip_time / 60.0::DOUBLE) AS mean_minutes,
       {_band_sql(_R)} AS pct_at_min_contemp, {_BELOW_SQL} AS pct_below_min_wage
FROM main_2024 WHERE trip_time > 60 GROUP BY pu_zone, platform"""


def _density_sql(lo: float, hi: float, n_bins: int) -> str:
    w = f"(({hi}::DOUBLE - {lo}::DOUBLE) / {float(n_bins)}::DOUBLE)"
    return f"""WITH {_MAIN},
kept AS (SELECT platform, {_R} AS r FROM main_2024 WHERE min_pay_contemp > 0),
binned AS (
  SELECT platform,
         CAST(least(floor((r - {lo}::DOUBLE) / {w}) + 1, {n_bins}) AS INTEGER) AS bin
  FROM kept WHERE r BETWEEN {lo}::DOUBLE AND {hi}::DOUBLE),
counts AS (SELECT platform, bin, count(*) AS n FROM binned GROUP BY platform, bin),
totals AS (SELECT platform, sum(n) AS total FROM counts GROUP BY platform)
SELECT platform, bin, {lo}::DOUBLE + CAST(bin - 1 AS DOUBLE) * {w} AS bin_lo, n,
       n / (CAST(total AS DOUBLE) * {w}) AS density
FROM counts JOIN totals USING (platform)"""


RATIO_DENSITY_WIDE_SQL = _density_sql(0.5, 3.0, 99)
RATIO_DENSITY_ZOOM_SQL = _density_sql(0.85, 1.25, 79)

RATIO_HISTOGRAM_2024_SQL = f"""WITH {_WELFARE},
kept AS (SELECT platform, {_R} AS r FROM welfare_2024 WHERE non_shared = 1 AND in_city = 1)
SELECT floor(r * 100.0::DOUBLE) / 100.0::DOUBLE AS bin,
       CAST(sum(CASE WHEN platform = 'Rook' THEN 1 ELSE 0 END) AS BIGINT) AS rook_n,
       CAST(sum(CASE WHEN platform = 'Vela' THEN 1 ELSE 0 END) AS BIGINT) AS vela_n
FROM kept WHERE r BETWEEN 0.90::DOUBLE AND 1.10::DOUBLE GROUP BY 1"""

BUNCHING_BY_ZONE_GROUP_SQL = f"""WITH {_MAIN}
SELECT platform, CASE WHEN rz.zone_class = 'Yellow Zone' THEN 'Manhattan' ELSE 'Outer' END
         AS zone_group,
       count(*) AS n_trips, avg({_R}) AS mean_ratio, {_band_sql(_R)} AS pct_at_min
FROM main_2024 LEFT JOIN rule_zones rz ON main_2024.pu_zone = rz.LocationID
WHERE min_pay_contemp > 0 GROUP BY 1, 2"""

BOROUGH_BUNCHING_SQL = f"""WITH {_MAIN}
SELECT z.Borough, platform, count(*) AS n_trips, avg({_R}) AS mean_ratio_contemp,
       avg({_RR}) AS mean_ratio_retro, {_band_sql(_R)} AS pct_at_min_contemp,
       {_band_sql(_RR)} AS pct_at_min_retro, avg(driver_pay) AS mean_driver_pay,
       avg(trip_miles) AS mean_miles
FROM main_2024 JOIN zone_lookup z ON main_2024.pu_zone = z.LocationID
WHERE z.Borough NOT IN ('Unknown', 'N/A', 'Outport') GROUP BY z.Borough, platform"""

SERVICE_ZONE_BUNCHING_SQL = f"""WITH {_MAIN}
SELECT z.service_zone, platform, count(*) AS n_trips, avg({_R}) AS mean_ratio,
       {_band_sql(_R)} AS pct_at_min, avg(driver_pay) AS mean_driver_pay,
       avg(trip_miles) AS mean_miles, avg(trip_time / 60.0::DOUBLE) AS mean_minutes
FROM main_2024 JOIN zone_lookup z ON main_2024.pu_zone = z.LocationID
WHERE z.service_zone IN ('Yellow Zone', 'Boro Zone', 'Airports')
GROUP BY z.service_zone, platform"""

RATE_REGIME_ROBUSTNESS_SQL = f"""WITH {_MAIN}
SELECT CASE WHEN request_datetime < TIMESTAMP '2024-03-01 00:00:00'
            THEN 'Jan-Feb (old rates)' ELSE 'Mar-Dec (new rates)' END AS regime,
       platform, count(*) AS n_trips, avg({_R}) AS mean_ratio, {_band_sql(_R)} AS pct_at_min
FROM main_2024 GROUP BY 1, 2"""

HEADLINE_SUMMARY_SQL = f"""WITH {_MAIN}
SELECT platform, count(*) AS n_trips, avg({_R}) AS mean_ratio_contemp,
       {_band_sql(_R)} AS pct_at_min_contemp, {_band_sql(_RR)} AS pct_at_min_retro,
       avg(take_rate) AS mean_take_rate, avg(driver_pay) AS mean_driver_pay_usd,
       avg(base_passenger_fare) AS mean_passenger_fare_usd
FROM main_2024 GROUP BY platform"""

SAMPLE_DESCRIPTIVES_SQL = f"""WITH {_MAIN}
SELECT platform, count(*) AS n, avg(trip_miles) AS mean_miles,
       avg(trip_time / 60.0::DOUBLE) AS mean_min, avg(driver_pay) AS mean_pay,
       avg(base_passenger_fare) AS mean_fare
FROM main_2024 GROUP BY platform"""

BANDWIDTH_ROBUSTNESS_SQL = f"""WITH {_MAIN}
SELECT platform, count(*) AS n, {_band_sql(_R, 0.99, 1.01)} AS pct_pm1,
       {_band_sql(_R, 0.98, 1.02)} AS pct_pm2, {_band_sql(_R, 0.97, 1.03)} AS pct_pm3,
       {_band_sql(_R, 0.95, 1.05)} AS pct_pm5
FROM main_2024 WHERE min_pay_contemp > 0 GROUP BY platform"""

EXCLUDED_CATEGORIES_SQL = f"""WITH {_WELFARE}
SELECT CASE WHEN non_shared = 1 AND in_city = 1 THEN 'Included (main)'
            WHEN non_shared = 0 THEN 'Excluded: shared'
            WHEN in_city = 0 THEN 'Excluded: out-of-city'
            ELSE 'Excluded: other' END AS category,
       platform, count(*) AS n_trips, avg(trip_miles) AS mean_miles,
       avg(trip_time / 60.0::DOUBLE) AS mean_minutes, avg(driver_pay) AS mean_driver_pay,
       avg(base_passenger_fare) AS mean_passenger_fare
FROM welfare_2024 WHERE driver_pay > 0 AND base_passenger_fare > 0 GROUP BY 1, 2"""

EXCLUDED_BUNCHING_SQL = f"""WITH {_WELFARE}
SELECT CASE WHEN non_shared = 1 AND in_city = 1 THEN 'Included (main)'
            WHEN non_shared = 0 AND in_city = 1 THEN 'Shared, in-city'
            WHEN non_shared = 1 AND in_city = 0 THEN 'Non-shared, out-of-city'
            ELSE 'Shared, out-of-city' END AS category,
       platform, count(*) AS n_trips, avg({_R}) AS mean_ratio, {_band_sql(_R)} AS pct_at_min
FROM welfare_2024
WHERE driver_pay > 0 AND base_passenger_fare > 0 AND min_pay_contemp > 0 GROUP BY 1, 2"""

_UNPAID = _MAIN + """,
unpaid AS (
  SELECT *, CAST(search_lat_s + board_lat_s AS DOUBLE)
            / CAST(search_lat_s + board_lat_s + trip_time AS DOUBLE) AS u
  FROM main_2024
  WHERE platform = 'Vela' AND search_lat_s BETWEEN 30 AND 3600
    AND board_lat_s BETWEEN 0 AND 1800 AND trip_time BETWEEN 60 AND 7200)
"""

UNPAID_TIME_DECOMPOSITION_SQL = f"""WITH {_UNPAID}
SELECT count(*) AS n_trips, avg(trip_time / 60.0::DOUBLE) AS mean_paid_min,
       quantile_cont(trip_time / 60.0::DOUBLE, 0.5) AS p50_paid_min,
       avg(search_lat_s / 60.0::DOUBLE) AS mean_search_min,
       quantile_cont(search_lat_s / 60.0::DOUBLE, 0.5) AS p50_search_min,
       avg(board_lat_s / 60.0::DOUBLE) AS mean_board_min,
       quantile_cont(board_lat_s / 60.0::DOUBLE, 0.5) AS p50_board_min,
       avg(u) AS mean_unpaid_share
FROM unpaid"""

UNPAID_TIME_BY_HOUR_SQL = f"""WITH {_UNPAID}
SELECT hr, count(*) AS n_trips, avg(search_lat_s / 60.0::DOUBLE) AS mean_search_min,
       avg(board_lat_s / 60.0::DOUBLE) AS mean_board_min,
       avg(trip_time / 60.0::DOUBLE) AS mean_paid_min
FROM unpaid GROUP BY hr"""

UNPAID_SHARE_HISTOGRAM_SQL = f"""WITH {_UNPAID},
frame AS (SELECT min(u) AS lo, (max(u) - min(u)) / 60.0::DOUBLE AS w, count(*) AS total
          FROM unpaid),
binned AS (
  SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((u - lo) / w) + 1, 60) END AS INTEGER)
           AS bin, lo, w, total
  FROM unpaid, frame)
SELECT bin, lo + CAST(bin - 1 AS DOUBLE) * w AS bin_lo, count(*) AS n,
       count(*) / (CAST(total AS DOUBLE) * NULLIF(w, 0)) AS density
FROM binned GROUP BY bin, lo, w, total"""

UNPAID_SHARE_SUMMARY_SQL = f"""WITH {_UNPAID}
SELECT count(*) AS n, avg(u) AS mean_share, quantile_cont(u, 0.5) AS median_share FROM unpaid"""

UNPAID_MEAN_OF_RATIOS_VS_RATIO_OF_MEANS_SQL = f"""WITH {_UNPAID}
SELECT count(*) AS n, avg(trip_time / 60.0::DOUBLE) AS mean_paid_min,
       avg(search_lat_s / 60.0::DOUBLE) AS mean_search_min,
       avg(board_lat_s / 60.0::DOUBLE) AS mean_board_min, avg(u) AS mean_of_ratios,
       CAST(sum(search_lat_s + board_lat_s) AS DOUBLE)
         / CAST(sum(search_lat_s + board_lat_s + trip_time) AS DOUBLE) AS ratio_of_means,
       quantile_cont(u, 0.5) AS p50_ratio
FROM unpaid"""
