"""Analyses of the enriched 2025-26 panel and the unified 26-month panel.

The modal-bunching family (monthly, by zone class, by pickup zone, shifted
window, implied rates) runs on the (group, 4-decimal ratio) cell table of
``paylens.operators.bunching``: one scan of the panel per analysis instead of
one scan per month, platform and zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import numeric as N
from paylens.operators.bunching import band_share, modal_bunching, ratio_cells, summarize_modal
from paylens.operators.histograms import cent_bin_counts, with_share_of_group
from paylens.operators.pivots import pivot_wide
from paylens.operators.regression import solve_two_regressors
from paylens.plans import panels as P
from paylens.rules import REPORT_PERIODS, STUDY
from paylens.session import new_work_folder
from paylens.sources import sinks
from paylens.sources import tables as S
from paylens.sources.dims import broadcast_if_small

BAND_LO, BAND_HI = STUDY.band
PLATFORM_COLUMNS = {"Rook": "rook", "Vela": "vela"}
MONTHLY_SERIES_COLUMNS = ["month", "platform", "n_trips", "mode_bin", "bunching_pct",
                          "mean_pay", "mean_ratio", "mean_miles", "mean_min"]


def _n(name: str = "n") -> Column:
    return F.count(F.lit(1)).alias(name)


def _minutes() -> Column:
    return F.col("trip_time") / F.lit(60.0)


# ------------------------------------------------- enriched-panel summaries ---

def period_summary_from(enriched: DataFrame) -> DataFrame:
    return P.recent_main_sample(enriched).groupBy("period").agg(
        _n(), F.avg("driver_pay").alias("mean_pay"),
        F.avg("min_pay_2024b").alias("mean_min_2024b"),
        F.avg("min_pay_retro").alias("mean_min_retro"),
        F.avg("pay_ratio_2024b").alias("mean_ratio_2024b"),
        F.avg("pay_ratio_retro").alias("mean_ratio_retro"),
        F.min("pickup_datetime").alias("first_pickup"))


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pay, minimum pay and pay ratios by rule period (main sample)."""
    return period_summary_from(P.enrich_counterfactual(spark, tables_dir))


def service_zone_composition_from(enriched: DataFrame) -> DataFrame:
    return P.recent_main_sample(enriched).groupBy("service_zone").agg(_n())


def service_zone_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-sample trips per rule zone class."""
    return service_zone_composition_from(P.enrich_counterfactual(spark, tables_dir))


def period_bunching_from(enriched: DataFrame) -> DataFrame:
    r = F.col("pay_ratio_2024b")
    return P.recent_main_sample(enriched).groupBy("period", "platform").agg(
        _n(), band_share(r, BAND_LO, BAND_HI).alias("bunching_pct"), F.avg(r).alias("mean_ratio"))


def period_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of main-sample trips within 2 % of the counterfactual minimum, by period and platform."""
    return period_bunching_from(P.enrich_counterfactual(spark, tables_dir))


def bunching_by_days_from_rule_from(enriched: DataFrame) -> DataFrame:
    r = F.col("pay_ratio_2024b")
    return P.recent_main_sample(enriched).groupBy("days_from_rule", "platform").agg(
        _n(), band_share(r, BAND_LO, BAND_HI).alias("bunching_pct"), F.avg(r).alias("mean_ratio"),
        F.avg("driver_pay").alias("mean_pay"))


def bunching_by_days_from_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share within 2 % of the counterfactual minimum by days from the rule date, per platform."""
    return bunching_by_days_from_rule_from(P.enrich_counterfactual(spark, tables_dir))


def wav_split_from(enriched: DataFrame, month: str = "2025-08") -> DataFrame:
    kept = P.recent_main_sample(enriched).where(F.col("source_month") == month)
    return kept.groupBy("platform", "wav_match_flag").agg(
        _n(), F.avg("driver_pay").alias("mean_pay"), F.avg("pay_ratio_2024b").alias("mean_ratio"))


def wav_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean pay and mean ratio by platform and raw wheelchair-match flag, August 2025."""
    return wav_split_from(P.enrich_counterfactual(spark, tables_dir))


def ratio_histogram_pre_post_from(enriched: DataFrame) -> DataFrame:
    kept = P.recent_main_sample(enriched).where(F.col("period").isin("pre", "post"))
    counts = cent_bin_counts(kept, ["period", "platform"], "pay_ratio_2024b", 0.90, 1.10)
    return pivot_wide(counts, ["period", "bin"], "platform", PLATFORM_COLUMNS, {"n": "_n"},
                      fill={"rook_n": 0, "vela_n": 0}).select("period", "bin", "rook_n", "vela_n")


def ratio_histogram_pre_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterfactual ratio counts in 0.01 bins 0.90-1.10 before and after the rule, side by side."""
    return ratio_histogram_pre_post_from(P.enrich_counterfactual(spark, tables_dir))


def fine_histogram_two_months_from(enriched: DataFrame,
                                   months: tuple[str, str] = ("2025-07", "2025-08")) -> DataFrame:
    kept = P.recent_main_sample(enriched).where(F.col("source_month").isin(*months))
    counts = cent_bin_counts(kept.withColumnRenamed("source_month", "month"),
                             ["month", "platform"], "pay_ratio_2024b", 0.95, 1.20)
    shares = with_share_of_group(counts, ["month", "platform"])
    wide = pivot_wide(shares, ["month", "bin"], "platform", PLATFORM_COLUMNS,
                      {"n": "_n", "pct": "_pct"},
                      fill={"rook_n": 0, "vela_n": 0, "rook_pct": 0.0, "vela_pct": 0.0})
    return wide.select("month", "bin", "rook_n", "vela_n", "rook_pct", "vela_pct")


def fine_histogram_two_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and within-platform shares in 0.01 bins 0.95-1.20, July and August 2025."""
    return fine_histogram_two_months_from(P.enrich_counterfactual(spark, tables_dir))


def modal_window_shifted_from(enriched: DataFrame, first: str = "2025-03",
                              last: str = "2026-02") -> DataFrame:
    kept = (P.recent_main_sample(enriched)
            .where(F.col("source_month").between(first, last))
            .withColumnRenamed("source_month", "month"))
    out = modal_bunching(kept, ["month", "platform"], "pay_ratio_2024b",
                         mode_range=(0.95, 1.20), window_cents=(-1, 3))
    return out.select("month", "platform", "mode_bin", F.col("n_trips").alias("n_total"),
                      "n_window", F.col("bunching_pct").alias("window_pct"))


def modal_window_shifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share in the asymmetric window [mode - 0.01, mode + 0.03], March 2025 - February 2026."""
    return modal_window_shifted_from(P.enrich_counterfactual(spark, tables_dir))


def implied_rates_from(enriched: DataFrame, extra_keys: dict[str, str] | None = None) -> DataFrame:
    """Modal bin and least-squares rates from one scan of the main sample.

    Each (month, platform, ratio) cell carries the fit-row sums of products,
    so the fit over the modal bin [mode, mode + 0.01) is a window sum over cells.
    ``extra_keys`` (output name -> panel column) splits every month and platform
    further, e.g. by rule zone class.
    """
    extra = extra_keys or {}
    keys = ["month", "platform", *extra]
    kept = (P.recent_main_sample(enriched)
            .select(F.col("source_month").alias("month"), "platform",
                    *[F.col(src).alias(name) for name, src in extra.items()],
                    "pay_ratio_2024b", "driver_pay", "trip_miles", "trip_time"))
    fit_row = F.col("trip_miles").between(0.5, 25.0) & F.col("trip_time").between(60, 5400)
    p, m, t = F.col("driver_pay"), F.col("trip_miles"), _minutes()

    def on_fit(expr: Column) -> Column:
        return F.when(fit_row, expr).otherwise(F.lit(0.0))

    cells = ratio_cells(kept, keys, "pay_ratio_2024b", {
        "f_n": F.when(fit_row, 1).otherwise(0), "f_mm": on_fit(m * m), "f_tt": on_fit(t * t),
        "f_mt": on_fit(m * t), "f_pm": on_fit(p * m), "f_pt": on_fit(p * t)})
    summary = summarize_modal(cells, keys, (0.95, 1.20), {"fit": (0, 1, False)})
    summary = summary.where(F.col("mode_cents").isNotNull())
    per_mile, per_min = solve_two_regressors(
        *[F.col(f"fit_f_{c}") for c in ("mm", "tt", "mt", "pm", "pt")])
    return summary.select(
        *keys, "mode_bin", F.col("mode_n").cast("long").alias("mode_n"),
        F.coalesce(F.col("fit_f_n"), F.lit(0)).cast("long").alias("n_fit"),
        per_mile.alias("rate_per_mile"), per_min.alias("rate_per_min"))


def implied_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and platform, per-mile and per-minute rates fitted on trips in the modal bin."""
    return implied_rates_from(P.enrich_counterfactual(spark, tables_dir))


# ------------------------------------------------------------ unified panel ---

def monthly_modal_bunching_from(unified: DataFrame) -> DataFrame:
    keyed = unified.withColumnRenamed("source_month", "month")
    out = modal_bunching(
        keyed, ["month", "platform"], "pay_ratio_2024b",
        mode_range=STUDY.modal_range, window_cents=STUDY.modal_window_cents,
        means={"mean_pay": F.col("driver_pay"), "mean_miles": F.col("trip_miles"),
               "mean_min": _minutes()},
        keep_groups_without_mode=True)
    return out.select(*MONTHLY_SERIES_COLUMNS)


def monthly_modal_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly modal 0.01 ratio bin and share within two points of it, with means, per platform."""
    return monthly_modal_bunching_from(P.unify_panels(spark, tables_dir))


def monthly_wide_from(series: DataFrame) -> DataFrame:
    wide = pivot_wide(series, ["month"], "platform", {"Vela": "vela", "Rook": "rook"},
                      {"bunching_pct": "_bunching_pct", "mean_pay": "_mean_pay",
                       "mode_bin": "_mode_bin"})
    return wide.select("month", "vela_bunching_pct", "rook_bunching_pct", "vela_mean_pay",
                       "rook_mean_pay", "vela_mode_bin", "rook_mode_bin")


def monthly_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bunching share, mean pay and modal bin of the two platforms side by side."""
    return monthly_wide_from(monthly_modal_bunching(spark, tables_dir))


def ratio_distribution_two_months_from(unified: DataFrame,
                                       months: tuple[str, str] = ("2025-07", "2025-08")
                                       ) -> DataFrame:
    kept = (unified.where(F.col("source_month").isin(*months))
            .withColumnRenamed("source_month", "month"))
    counts = cent_bin_counts(kept, ["month", "platform"], "pay_ratio_2024b", 0.85, 1.35)
    shares = with_share_of_group(counts, ["month", "platform"])
    return shares.select("month", "platform", "bin", "n",
                         N.round_half_away("pct", 4).alias("pct"))


def ratio_distribution_two_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio distribution over 0.01 bins 0.85-1.35 for July and August 2025, per platform."""
    return ratio_distribution_two_months_from(P.unify_panels(spark, tables_dir))


def zone_modal_bunching_from(unified: DataFrame,
                             months: tuple[str, str] = ("2025-07", "2025-08")) -> DataFrame:
    kept = (unified.where(F.col("source_month").isin(*months)
                          & F.col("service_zone").isin("Yellow Zone", "Boro Zone"))
            .select(F.col("source_month").alias("month"), "platform",
                    F.col("service_zone").alias("zone"), "pay_ratio_2024b"))
    out = modal_bunching(kept, ["month", "platform", "zone"], "pay_ratio_2024b",
                         STUDY.modal_range, STUDY.modal_window_cents)
    return out.select("month", "platform", "zone", "n_trips", "mode_bin", "bunching_pct")


def zone_modal_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modal-bin bunching for July and August 2025 per platform in core and outer rule zones."""
    return zone_modal_bunching_from(P.unify_panels(spark, tables_dir))


def zone_month_drop_from(zone_modal: DataFrame, before: str = "2025-07",
                         after: str = "2025-08") -> DataFrame:
    wide = pivot_wide(zone_modal, ["platform", "zone"], "month",
                      {before: "jul", after: "aug"}, {"bunching_pct": "_pct"})
    both = wide.where(F.col("jul_pct").isNotNull() & F.col("aug_pct").isNotNull())
    return both.select("platform", "zone", "jul_pct", "aug_pct",
                       (F.col("jul_pct") - F.col("aug_pct")).alias("drop_pp"))


def zone_month_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """July-to-August 2025 change in modal-bin bunching per platform and rule zone."""
    return zone_month_drop_from(zone_modal_bunching(spark, tables_dir))


def report_period_of(month: Column) -> Column:
    expr = None
    for period in REPORT_PERIODS:
        cond = month.between(*period.months)
        expr = (F.when(cond, F.lit(period.name)) if expr is None
                else expr.when(cond, F.lit(period.name)))
    return expr


def report_period_summary_from(unified: DataFrame) -> DataFrame:
    tagged = unified.withColumn("period", report_period_of(F.col("source_month")))
    return tagged.where(F.col("period").isNotNull()).groupBy("period", "platform").agg(
        _n("n_trips"), F.avg("trip_miles").alias("mean_miles"), F.avg(_minutes()).alias("mean_min"),
        F.avg("driver_pay").alias("mean_pay"), F.avg("base_passenger_fare").alias("mean_fare"),
        F.avg("pay_ratio_2024b").alias("mean_ratio"))


def report_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip means for 2024, Jan-Jul 2025 and Aug 2025-Feb 2026, per platform."""
    return report_period_summary_from(P.unify_panels(spark, tables_dir))


def zone_class_monthly_bunching_from(unified: DataFrame) -> DataFrame:
    keyed = unified.select(F.col("source_month").alias("month"), "platform",
                           F.col("service_zone").alias("zone"), "pay_ratio_2024b")
    out = modal_bunching(keyed, ["month", "platform", "zone"], "pay_ratio_2024b",
                         STUDY.modal_range, STUDY.modal_window_cents)
    return out.select("month", "platform", "zone", "n_trips", "mode_bin", "bunching_pct")


def zone_class_monthly_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modal-bin bunching for every month, platform and rule zone class."""
    return zone_class_monthly_bunching_from(P.unify_panels(spark, tables_dir))


def pickup_zone_monthly_bunching_from(unified: DataFrame) -> DataFrame:
    keyed = unified.select(F.col("source_month").alias("month"), "platform", "PULocationID",
                           "pay_ratio_2024b")
    out = modal_bunching(keyed, ["month", "platform", "PULocationID"], "pay_ratio_2024b",
                         STUDY.modal_range, STUDY.modal_window_cents)
    return out.select("month", "platform", "PULocationID", "n_trips", "mode_bin", "bunching_pct")


def pickup_zone_monthly_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modal-bin bunching for every month, platform and pickup zone."""
    return pickup_zone_monthly_bunching_from(P.unify_panels(spark, tables_dir))


def zone_class_implied_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares per-mile and per-minute rates of the modal bin per month, platform and zone class."""
    return implied_rates_from(P.enrich_counterfactual(spark, tables_dir), {"zone": "service_zone"})


def hour_modal_bunching_from(unified: DataFrame) -> DataFrame:
    keyed = unified.select(F.col("source_month").alias("month"), "platform",
                           F.hour("pickup_datetime").alias("hour"), "pay_ratio_2024b")
    out = modal_bunching(keyed, ["month", "platform", "hour"], "pay_ratio_2024b",
                         STUDY.modal_range, STUDY.modal_window_cents)
    return out.select("month", "platform", "hour", "n_trips", "mode_bin", "bunching_pct")


def hour_modal_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modal-bin bunching for every month, platform and hour of pickup over the unified panel."""
    return hour_modal_bunching_from(P.unify_panels(spark, tables_dir))


def borough_monthly_bunching_from(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Modal-bin bunching per month, platform and pickup borough of the zone lookup.

    The lookup (one row per zone) is joined to the unified panel through a
    size-checked broadcast, so the panel is never shuffled for the join.
    """
    boroughs = zones.select(F.col("LocationID").cast("long").alias("_zl_id"),
                            F.col("Borough").alias("borough"))
    keyed = (unified.join(broadcast_if_small(boroughs),
                          F.col("PULocationID") == F.col("_zl_id"), "left")
             .select(F.col("source_month").alias("month"), "platform", "borough",
                     "pay_ratio_2024b"))
    out = modal_bunching(keyed, ["month", "platform", "borough"], "pay_ratio_2024b",
                         STUDY.modal_range, STUDY.modal_window_cents)
    return out.select("month", "platform", "borough", "n_trips", "mode_bin", "bunching_pct")


def borough_monthly_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modal-bin bunching for every month, platform and pickup borough over the unified panel."""
    return borough_monthly_bunching_from(P.unify_panels(spark, tables_dir),
                                         S.read_table(spark, tables_dir, "zone_lookup"))


def approx_ratio_quantiles_from(unified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count and sketch deciles per month and platform in one aggregate (one scan, one shuffle)."""
    keyed = (unified.where(F.col("pay_ratio_2024b").isNotNull())
             .withColumnRenamed("source_month", "month"))
    probs = [0.1, 0.5, 0.9]
    qs = F.percentile_approx("pay_ratio_2024b", F.array(*[F.lit(p) for p in probs]), accuracy)
    out = keyed.groupBy("month", "platform").agg(_n(), qs.alias("_qs"))
    return out.select("month", "platform", "n",
                      *[F.col("_qs")[i].alias(name) for i, name in enumerate(["q10", "q50", "q90"])])


def approx_ratio_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based deciles of the counterfactual ratio per month and platform (rank error 1e-4)."""
    return approx_ratio_quantiles_from(P.unify_panels(spark, tables_dir))


# ------------------------------------------------------ stored series (CSV) ---

SERIES_CSV_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("n_trips", T.LongType()),
    T.StructField("mode_bin", T.DoubleType()),
    T.StructField("bunching_pct", T.DoubleType()),
    T.StructField("mean_pay", T.DoubleType()),
    T.StructField("mean_ratio", T.DoubleType()),
    T.StructField("mean_miles", T.DoubleType()),
    T.StructField("mean_min", T.DoubleType()),
])


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored monthly series; the month stays text (never inferred as a date)."""
    return spark.read.schema(SERIES_CSV_SCHEMA).option("header", True).csv(path)


def monthly_series_from(series: DataFrame) -> DataFrame:
    """Date each stored month at its 15th for plotting."""
    return series.select(
        F.to_date(F.concat(F.col("month"), F.lit("-15"))).alias("month_date"), "platform",
        F.col("mode_bin").cast("double").alias("mode_bin"),
        F.col("bunching_pct").cast("double").alias("bunching_pct"),
        F.col("mean_pay").cast("double").alias("mean_pay"))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly series as one CSV file with header, read it back and date each month."""
    path = new_work_folder(spark, "monthly-series")
    sinks.write_single_csv(monthly_modal_bunching(spark, tables_dir), path)
    return monthly_series_from(read_series_csv(spark, path))


# ----------------------------------------------------------------- SQL ---
# DuckDB SQL stating each result over the raw tables; the tests compare the
# DataFrame code against it. The sketch-based quantiles have no exact SQL
# statement and no entry here.

_RECENT, _UNIFIED = P.RECENT_MAIN_CTE, P.UNIFIED_CTE


def _band_sql(x: str, lo: float = 0.98, hi: float = 1.02) -> str:
    return (f"100.0::DOUBLE * sum(CASE WHEN {x} BETWEEN {lo}::DOUBLE AND {hi}::DOUBLE "
            f"THEN 1 ELSE 0 END) / count(*)")


def _cents_sql(offset: int) -> str:
    return f"CAST(m.mode_cents + ({offset}) AS DOUBLE) / 100.0::DOUBLE"


def modal_bunching_sql(ctes: str, source: str, keys: dict[str, str], where: str,
                       lo: float, hi: float, below: int, above: int,
                       keep_groups_without_mode: bool, means: bool = False) -> str:
    """SQL for modal-bin bunching: mode by count (ties to the lower bin) and window share."""
    key_sel = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    names = ", ".join(keys)
    on = " AND ".join(f"s.{k} = m.{k}" for k in keys)
    extra_src = ", driver_pay, trip_miles, trip_time" if means else ""
    extra_grp = (", avg(driver_pay) AS mean_pay, avg(r) AS mean_ratio, avg(trip_miles) AS mean_miles,"
                 " avg(trip_time / 60.0::DOUBLE) AS mean_min") if means else ""
    extra_out = ", mean_pay, mean_ratio, mean_miles, mean_min" if means else ""
    join = "LEFT JOIN" if keep_groups_without_mode else "JOIN"
    return f"""WITH {ctes},
src AS (SELECT {key_sel}, pay_ratio_2024b AS r{extra_src} FROM {source} WHERE {where}),
bins AS (SELECT {names}, CAST(floor(r * 100.0::DOUBLE) AS BIGINT) AS bc, count(*) AS n
         FROM src WHERE r BETWEEN {lo}::DOUBLE AND {hi}::DOUBLE GROUP BY {names}, bc),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {names} ORDER BY n DESC, bc ASC) AS rk
           FROM bins),
modes AS (SELECT {names}, bc AS mode_cents, n AS mode_n FROM ranked WHERE rk = 1),
grp AS (SELECT {names}, count(*) AS n_trips{extra_grp} FROM src GROUP BY {names}),
win AS (SELECT {", ".join(f"s.{k}" for k in keys)}, count(*) AS n_window
        FROM src s JOIN modes m ON {on}
        WHERE s.r BETWEEN {_cents_sql(below)} AND {_cents_sql(above)}
        GROUP BY {", ".join(f"s.{k}" for k in keys)})
SELECT {names}, n_trips, CAST(mode_cents AS DOUBLE) / 100.0::DOUBLE AS mode_bin, mode_n,
       CASE WHEN mode_cents IS NULL THEN NULL ELSE coalesce(n_window, 0) END AS n_window,
       CASE WHEN mode_cents IS NULL THEN NULL
            ELSE 100.0::DOUBLE * coalesce(n_window, 0) / n_trips END AS bunching_pct{extra_out}
FROM grp {join} modes USING ({names}) LEFT JOIN win USING ({names})"""


MONTHLY_MODAL_BUNCHING_SQL = modal_bunching_sql(
    _UNIFIED, "unified", {"month": "source_month", "platform": "platform"}, "TRUE",
    0.90, 1.30, -2, 2, True, means=True)

ZONE_MODAL_BUNCHING_SQL = modal_bunching_sql(
    _UNIFIED, "unified", {"month": "source_month", "platform": "platform", "zone": "service_zone"},
    "source_month IN ('2025-07', '2025-08') AND service_zone IN ('Yellow Zone', 'Boro Zone')",
    0.90, 1.30, -2, 2, False)

ZONE_CLASS_MONTHLY_BUNCHING_SQL = modal_bunching_sql(
    _UNIFIED, "unified", {"month": "source_month", "platform": "platform", "zone": "service_zone"},
    "TRUE", 0.90, 1.30, -2, 2, False)

PICKUP_ZONE_MONTHLY_BUNCHING_SQL = modal_bunching_sql(
    _UNIFIED, "unified",
    {"month": "source_month", "platform": "platform", "PULocationID": "PULocationID"},
    "TRUE", 0.90, 1.30, -2, 2, False)

MODAL_WINDOW_SHIFTED_SQL = f"""WITH shifted AS ({modal_bunching_sql(
    _RECENT, "recent_main", {"month": "source_month", "platform": "platform"},
    "source_month BETWEEN '2025-03' AND '2026-02'", 0.95, 1.20, -1, 3, False)})
SELECT month, platform, mode_bin, n_trips AS n_total, n_window, bunching_pct AS window_pct
FROM shifted"""

MONTHLY_WIDE_SQL = f"""WITH series AS ({MONTHLY_MODAL_BUNCHING_SQL})
SELECT month,
       max(CASE WHEN platform = 'Vela' THEN bunching_pct END) AS vela_bunching_pct,
       max(CASE WHEN platform = 'Rook' THEN bunching_pct END) AS rook_bunching_pct,
       max(CASE WHEN platform = 'Vela' THEN mean_pay END) AS vela_mean_pay,
       max(CASE WHEN platform = 'Rook' THEN mean_pay END) AS rook_mean_pay,
       max(CASE WHEN platform = 'Vela' THEN mode_bin END) AS vela_mode_bin,
       max(CASE WHEN platform = 'Rook' THEN mode_bin END) AS rook_mode_bin
FROM series GROUP BY month"""

ZONE_MONTH_DROP_SQL = f"""WITH zm AS ({ZONE_MODAL_BUNCHING_SQL}),
jul AS (SELECT platform, zone, bunching_pct AS jul_pct FROM zm WHERE month = '2025-07'),
aug AS (SELECT platform, zone, bunching_pct AS aug_pct FROM zm WHERE month = '2025-08')
SELECT platform, zone, jul_pct, aug_pct, jul_pct - aug_pct AS drop_pp
FROM jul JOIN aug USING (platform, zone)"""

MONTHLY_SERIES_SQL = f"""WITH series AS ({MONTHLY_MODAL_BUNCHING_SQL})
SELECT CAST(month || '-15' AS DATE) AS month_date, platform, mode_bin, bunching_pct, mean_pay
FROM series"""

def implied_rates_sql(extra_keys: dict[str, str] | None = None) -> str:
    """SQL for the modal-bin least-squares rates, optionally split by more keys."""
    extra = extra_keys or {}
    names = ", ".join(["month", "platform", *extra])
    extra_sel = "".join(f", {src} AS {name}" for name, src in extra.items())
    on = " AND ".join(f"s.{k} = md.{k}" for k in ["month", "platform", *extra])
    s_names = ", ".join(f"s.{k}" for k in ["month", "platform", *extra])
    return f"""WITH {_RECENT},
src AS (SELECT source_month AS month, platform{extra_sel}, pay_ratio_2024b AS r, driver_pay AS p,
               trip_miles AS m, trip_time / 60.0::DOUBLE AS t, trip_time
        FROM recent_main),
bins AS (SELECT {names}, CAST(floor(r * 100.0::DOUBLE) AS BIGINT) AS bc, count(*) AS n
         FROM src WHERE r BETWEEN 0.95::DOUBLE AND 1.20::DOUBLE GROUP BY {names}, bc),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {names} ORDER BY n DESC, bc ASC)
             AS rk FROM bins),
modes AS (SELECT {names}, bc AS mode_cents, n AS mode_n FROM ranked WHERE rk = 1),
sums AS (
  SELECT {s_names}, count(*) AS n_fit, sum(m * m) AS smm, sum(t * t) AS stt,
         sum(m * t) AS smt, sum(p * m) AS spm, sum(p * t) AS spt
  FROM src s JOIN modes md ON {on}
  WHERE s.r >= CAST(md.mode_cents AS DOUBLE) / 100.0::DOUBLE
    AND s.r < CAST(md.mode_cents + 1 AS DOUBLE) / 100.0::DOUBLE
    AND s.m BETWEEN 0.5::DOUBLE AND 25.0::DOUBLE AND s.trip_time BETWEEN 60 AND 5400
  GROUP BY {s_names})
SELECT {names}, CAST(mode_cents AS DOUBLE) / 100.0::DOUBLE AS mode_bin, mode_n,
       coalesce(n_fit, 0) AS n_fit,
       (spm * stt - spt * smt) / (CASE WHEN smm * stt - smt * smt > 1e-10 * smm * stt THEN smm * stt - smt * smt END) AS rate_per_mile,
       (smm * spt - smt * spm) / (CASE WHEN smm * stt - smt * smt > 1e-10 * smm * stt THEN smm * stt - smt * smt END) AS rate_per_min
FROM modes LEFT JOIN sums USING ({names})"""


IMPLIED_RATES_SQL = implied_rates_sql()
ZONE_CLASS_IMPLIED_RATES_SQL = implied_rates_sql({"zone": "service_zone"})

BOROUGH_MONTHLY_BUNCHING_SQL = modal_bunching_sql(
    _UNIFIED + """,
unified_b AS (SELECT u.*, z.Borough AS borough
              FROM unified u LEFT JOIN zone_lookup z ON u.PULocationID = z.LocationID)""",
    "unified_b", {"month": "source_month", "platform": "platform", "borough": "borough"},
    "TRUE", 0.90, 1.30, -2, 2, False)

HOUR_MODAL_BUNCHING_SQL = modal_bunching_sql(
    _UNIFIED, "unified",
    {"month": "source_month", "platform": "platform", "hour": "hour(pickup_datetime)"},
    "TRUE", 0.90, 1.30, -2, 2, False)

PERIOD_SUMMARY_SQL = f"""WITH {_RECENT}
SELECT period, count(*) AS n, avg(driver_pay) AS mean_pay, avg(min_pay_2024b) AS mean_min_2024b,
       avg(min_pay_retro) AS mean_min_retro, avg(pay_ratio_2024b) AS mean_ratio_2024b,
       avg(pay_ratio_retro) AS mean_ratio_retro, min(pickup_datetime) AS first_pickup
FROM recent_main GROUP BY period"""

SERVICE_ZONE_COMPOSITION_SQL = (f"WITH {_RECENT} SELECT service_zone, count(*) AS n "
                                "FROM recent_main GROUP BY service_zone")

PERIOD_BUNCHING_SQL = f"""WITH {_RECENT}
SELECT period, platform, count(*) AS n, {_band_sql('pay_ratio_2024b')} AS bunching_pct,
       avg(pay_ratio_2024b) AS mean_ratio
FROM recent_main GROUP BY period, platform"""

BUNCHING_BY_DAYS_FROM_RULE_SQL = f"""WITH {_RECENT}
SELECT days_from_rule, platform, count(*) AS n, {_band_sql('pay_ratio_2024b')} AS bunching_pct,
       avg(pay_ratio_2024b) AS mean_ratio, avg(driver_pay) AS mean_pay
FROM recent_main GROUP BY days_from_rule, platform"""

WAV_SPLIT_SQL = f"""WITH {_RECENT}
SELECT platform, wav_match_flag, count(*) AS n, avg(driver_pay) AS mean_pay,
       avg(pay_ratio_2024b) AS mean_ratio
FROM recent_main WHERE source_month = '2025-08' GROUP BY platform, wav_match_flag"""

_BIN = "floor(pay_ratio_2024b * 100.0::DOUBLE) / 100.0::DOUBLE"

RATIO_HISTOGRAM_PRE_POST_SQL = f"""WITH {_RECENT}
SELECT period, {_BIN} AS bin,
       CAST(sum(CASE WHEN platform = 'Rook' THEN 1 ELSE 0 END) AS BIGINT) AS rook_n,
       CAST(sum(CASE WHEN platform = 'Vela' THEN 1 ELSE 0 END) AS BIGINT) AS vela_n
FROM recent_main
WHERE period IN ('pre', 'post') AND pay_ratio_2024b BETWEEN 0.90::DOUBLE AND 1.10::DOUBLE
GROUP BY period, bin"""

FINE_HISTOGRAM_TWO_MONTHS_SQL = f"""WITH {_RECENT},
kept AS (SELECT source_month AS month, platform, {_BIN} AS bin FROM recent_main
         WHERE source_month IN ('2025-07', '2025-08')
           AND pay_ratio_2024b BETWEEN 0.95::DOUBLE AND 1.20::DOUBLE),
counts AS (SELECT month, platform, bin, count(*) AS n FROM kept GROUP BY month, platform, bin),
shares AS (SELECT *, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY month, platform) AS pct
           FROM counts)
SELECT month, bin,
       CAST(coalesce(max(CASE WHEN platform = 'Rook' THEN n END), 0) AS BIGINT) AS rook_n,
       CAST(coalesce(max(CASE WHEN platform = 'Vela' THEN n END), 0) AS BIGINT) AS vela_n,
       coalesce(max(CASE WHEN platform = 'Rook' THEN pct END), 0.0) AS rook_pct,
       coalesce(max(CASE WHEN platform = 'Vela' THEN pct END), 0.0) AS vela_pct
FROM shares GROUP BY month, bin"""

RATIO_DISTRIBUTION_TWO_MONTHS_SQL = f"""WITH {_UNIFIED},
counts AS (SELECT source_month AS month, platform, {_BIN} AS bin, count(*) AS n FROM unified
           WHERE source_month IN ('2025-07', '2025-08')
             AND pay_ratio_2024b BETWEEN 0.85::DOUBLE AND 1.35::DOUBLE
           GROUP BY 1, 2, 3)
SELECT month, platform, bin, n,
       round(100.0::DOUBLE * n / sum(n) OVER (PARTITION BY month, platform) * 10000.0::DOUBLE)
         / 10000.0::DOUBLE AS pct
FROM counts"""

REPORT_PERIOD_SUMMARY_SQL = f"""WITH {_UNIFIED},
tagged AS (
  SELECT *, CASE WHEN source_month BETWEEN '2024-01' AND '2024-12' THEN '2024 (paper 1 baseline)'
                 WHEN source_month BETWEEN '2025-01' AND '2025-07' THEN 'Pre (Jan-Jul 2025)'
                 WHEN source_month BETWEEN '2025-08' AND '2026-12' THEN 'Post (Aug 2025-Feb 2026)'
            END AS period
  FROM unified)
SELECT period, platform, count(*) AS n_trips, avg(trip_miles) AS mean_miles,
       avg(trip_time / 60.0::DOUBLE) AS mean_min, avg(driver_pay) AS mean_pay,
       avg(base_passenger_fare) AS mean_fare, avg(pay_ratio_2024b) AS mean_ratio
FROM tagged WHERE period IS NOT NULL GROUP BY period, platform"""
