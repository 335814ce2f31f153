"""The whole chain, stage by stage, with restart.

Order: schema and presence checks, 2024 base panel and its aggregate panels,
welfare panel and zone welfare, 2025-26 ingest and enrichment, unified
panel, monthly series (CSV) and the reports. Every stage reads the stored
output of the stage before it, so each raw file is scanned once per panel
rather than once per report, and a rerun after a stop skips every output
whose write committed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import audit, panels as P, reports_2024 as R24, reports_recent as RR
from paylens.session import new_work_folder, output_complete
from paylens.sources import sinks
from paylens.sources import tables as S


def _reports_2024(welfare: DataFrame, base: DataFrame, spark: SparkSession,
                  tables_dir: str) -> dict[str, Callable[[], DataFrame]]:
    zones = S.read_table(spark, tables_dir, "zone_lookup")
    rule_zones = S.read_table(spark, tables_dir, "rule_zones")
    return {
        "pay_ratio_stats_contemp": lambda: R24.pay_ratio_stats_from(welfare, "contemp"),
        "pay_ratio_stats_retro": lambda: R24.pay_ratio_stats_from(welfare, "retro"),
        "take_rate_stats": lambda: R24.take_rate_stats_from(welfare),
        "net_pay_stats": lambda: R24.net_pay_stats_from(welfare),
        "ratio_density_wide": lambda: R24.ratio_density_from(welfare, 0.5, 3.0, 99),
        "ratio_density_zoom": lambda: R24.ratio_density_from(welfare, 0.85, 1.25, 79),
        "take_rate_by_miles_decile": lambda: R24.take_rate_by_miles_decile_from(welfare),
        "below_wage_by_hour": lambda: R24.below_wage_by_hour_from(welfare),
        "bunching_by_zone_group": lambda: R24.bunching_by_zone_group_from(welfare, rule_zones),
        "borough_bunching": lambda: R24.borough_bunching_from(welfare, zones),
        "service_zone_bunching": lambda: R24.service_zone_bunching_from(welfare, zones),
        "rate_regime_robustness": lambda: R24.rate_regime_robustness_from(welfare),
        "unpaid_time_decomposition": lambda: R24.unpaid_time_decomposition_from(welfare),
        "unpaid_time_by_hour": lambda: R24.unpaid_time_by_hour_from(welfare),
        "unpaid_share_histogram": lambda: R24.unpaid_share_histogram_from(welfare),
        "unpaid_share_summary": lambda: R24.unpaid_share_summary_from(welfare),
        "unpaid_mean_of_ratios_vs_ratio_of_means":
            lambda: R24.unpaid_ratio_measures_from(welfare),
        "headline_summary": lambda: R24.headline_summary_from(welfare),
        "excluded_categories": lambda: R24.excluded_categories_from(welfare),
        "excluded_bunching": lambda: R24.excluded_bunching_from(welfare),
        "main_sample_share": lambda: P.main_sample_share_from(welfare),
        "sample_descriptives": lambda: R24.sample_descriptives_from(welfare),
        "bandwidth_robustness": lambda: R24.bandwidth_robustness_from(welfare),
        "ratio_histogram_2024": lambda: R24.ratio_histogram_2024_from(welfare),
    }


def _reports_recent(ingest: DataFrame, enriched: DataFrame,
                    unified: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "trips_by_month": lambda: P.trips_by_month_from(ingest),
        "trips_by_platform": lambda: P.trips_by_platform_from(ingest),
        "congestion_fee_summary": lambda: P.congestion_fee_summary_from(ingest),
        "distinct_pickup_zones": lambda: P.distinct_pickup_zones_from(ingest),
        "period_summary": lambda: RR.period_summary_from(enriched),
        "service_zone_composition": lambda: RR.service_zone_composition_from(enriched),
        "period_bunching": lambda: RR.period_bunching_from(enriched),
        "bunching_by_days_from_rule": lambda: RR.bunching_by_days_from_rule_from(enriched),
        "wav_split": lambda: RR.wav_split_from(enriched),
        "ratio_histogram_pre_post": lambda: RR.ratio_histogram_pre_post_from(enriched),
        "fine_histogram_two_months": lambda: RR.fine_histogram_two_months_from(enriched),
        "modal_window_shifted": lambda: RR.modal_window_shifted_from(enriched),
        "implied_rates": lambda: RR.implied_rates_from(enriched),
        "zone_class_monthly_bunching": lambda: RR.zone_class_monthly_bunching_from(unified),
        "pickup_zone_monthly_bunching": lambda: RR.pickup_zone_monthly_bunching_from(unified),
    }


def run_all_stages(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                   concurrent_reports: int = 4) -> DataFrame:
    """Run the whole chain into ``out_root`` (a fresh shared folder by default).

    ``concurrent_reports`` jobs run at a time beside the panel chain: the
    aggregate panels and reports, which no later stage reads.
    Returns one row per stage output: stage, path and its row count (read
    back from the stored output).
    """
    root = (out_root or new_work_folder(spark, "stages")).rstrip("/")
    outputs: list[tuple[str, str]] = []

    def parquet(name: str, df_fn: Callable[[], DataFrame], **kw) -> DataFrame:
        path = f"{root}/{name}"
        # Built only when the output is not committed yet: some builders run jobs.
        if not output_complete(spark, path):
            sinks.write_parquet(df_fn(), path, **kw)
        outputs.append((name, path))
        return spark.read.parquet(path)

    def csv(name: str, df_fn: Callable[[], DataFrame]) -> None:
        path = f"{root}/{name}.csv"
        if not output_complete(spark, path):
            sinks.write_single_csv(df_fn(), path)
        outputs.append((name, path))

    # Checks: conflicting column types and missing monthly deliveries stop the run.
    audit.assert_no_schema_conflicts(spark, tables_dir)
    P.check_expected_files(spark, tables_dir)

    order: list[str] = []
    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        pending = []

        def side(name: str, write: Callable[[], object]) -> None:
            """A stage output no later stage reads: runs beside the panel builds."""
            order.append(name)
            pending.append(pool.submit(write))

        def chain(name: str, df_fn: Callable[[], DataFrame], **kw) -> DataFrame:
            order.append(name)
            return parquet(name, df_fn, **kw)

        base = chain("base_panel_2024", lambda: P.build_base_panel_2024(spark, tables_dir))
        side("zone_hour_platform_panel",
             lambda: parquet("zone_hour_platform_panel", lambda: R24.zone_hour_platform_from(base)))
        side("zone_summary", lambda: parquet("zone_summary", lambda: R24.zone_summary_from(base)))
        side("daily_summary", lambda: parquet("daily_summary", lambda: R24.daily_summary_from(base)))

        welfare = chain("welfare_panel_2024", lambda: P.welfare_from_base(base))
        side("zone_welfare", lambda: parquet("zone_welfare", lambda: R24.zone_welfare_from(welfare)))

        rule_zones = S.read_table(spark, tables_dir, "rule_zones")
        ingest = chain("panel_2025_2026", lambda: P.ingest_trip_months(spark, tables_dir),
                       partition_by=["source_month"])
        enriched = chain("enriched_2025_2026", lambda: P.enrich_from_ingest(ingest, rule_zones),
                         partition_by=["source_month"])
        unified = chain("unified_panel", lambda: P.unify(welfare, enriched, rule_zones),
                        partition_by=["source_month"])

        # The reports only read the stored panels and are independent of each other, so
        # they run as concurrent Spark jobs: each is a small aggregate that alone would
        # leave most of a large cluster idle.
        side("bunching_monthly",
             lambda: csv("bunching_monthly", lambda: RR.monthly_modal_bunching_from(unified)))
        side("ratio_dist_jul_aug",
             lambda: csv("ratio_dist_jul_aug",
                         lambda: RR.ratio_distribution_two_months_from(unified)))
        side("bunching_by_zone",
             lambda: csv("bunching_by_zone", lambda: RR.zone_modal_bunching_from(unified)))
        side("summary_stats",
             lambda: csv("summary_stats", lambda: RR.report_period_summary_from(unified)))
        reports = {**_reports_2024(welfare, base, spark, tables_dir),
                   **_reports_recent(ingest, enriched, unified)}
        for name, build in reports.items():
            side(name, lambda name=name, build=build: parquet(name, build))
        for done in pending:
            done.result()
        # These two rearrange series that are stored by now.
        series = spark.read.schema(RR.SERIES_CSV_SCHEMA).option("header", True).csv(f"{root}/bunching_monthly.csv")
        chain("monthly_wide", lambda: RR.monthly_wide_from(series))
        by_zone = (spark.read.option("header", True).csv(f"{root}/bunching_by_zone.csv")
                   .withColumn("bunching_pct", F.col("bunching_pct").cast("double")))
        chain("zone_month_drop", lambda: RR.zone_month_drop_from(by_zone))
    # Stage rows are listed in chain order whatever order the concurrent writes finish in.
    outputs.sort(key=lambda item: order.index(item[0]))

    counts = []
    for name, path in outputs:
        reader = (spark.read.schema(RR.SERIES_CSV_SCHEMA).option("header", True).csv(path)
                  if path.endswith(".csv") and name == "bunching_monthly"
                  else spark.read.option("header", True).csv(path) if path.endswith(".csv")
                  else spark.read.parquet(path))
        counts.append(reader.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("stage"), F.lit(path).alias("path"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
