"""Trip panels: the 2024 base and welfare panels, the 2025-26 ingest and
counterfactual enrichment, and the unified 26-month panel.

Every builder is a pure DataFrame transformation (row-wise projections and
filters only, no shuffle) plus a query function of ``(spark, tables_dir)``
that starts from the raw tables. Catalyst prunes each analysis down to the raw
columns it needs and pushes the file and licence filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.functions import numeric as N
from paylens.plans.audit import assert_no_schema_conflicts
from paylens.rules import COUNTERFACTUAL_2024B, RULE_2024, STUDY, PayRule, Study
from paylens.sources import tables as S

BASE_2024_COLUMNS = [
    "lic", "platform", "request_datetime", "on_scene_datetime", "pickup_datetime",
    "dropoff_datetime", "pu_zone", "do_zone", "trip_miles", "trip_time",
    "base_passenger_fare", "driver_pay", "tips", "shared_request_flag", "shared_match_flag",
    "dispatch_lat_s", "search_lat_s", "board_lat_s", "hr", "dow", "dt",
]
WELFARE_EXTRA_COLUMNS = [
    "rate_per_min", "rate_per_mile", "min_pay_contemp", "min_pay_retro",
    "net_after_expenses", "net_per_min", "take_rate", "in_city", "non_shared",
]
INGEST_COLUMNS = S.RAW_TRIP_COLUMNS + ["source_month", "month_int"]
ENRICHED_COLUMNS = [
    "hvfhs_license_num", "platform", "request_datetime", "on_scene_datetime",
    "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles",
    "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee", "tips", "driver_pay", "shared_request_flag",
    "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag",
    "source_month", "month_int", "period", "days_from_rule", "congestion_pricing_era",
    "cbd_trip", "non_shared", "in_city", "service_zone", "min_pay_2024b", "min_pay_retro",
    "pay_ratio_2024b", "pay_ratio_retro", "take_rate", "search_lat_s", "board_lat_s",
]
UNIFIED_COLUMNS = [
    "platform", "source_month", "pickup_datetime", "PULocationID", "trip_miles", "trip_time",
    "driver_pay", "base_passenger_fare", "service_zone", "pay_ratio_2024b",
]


class MissingMonthlyFiles(RuntimeError):
    """Raised when expected monthly deliveries are absent."""


# ---------------------------------------------------------------- 2024 ---

def base_panel_from_trips(trips: DataFrame, study: Study = STUDY) -> DataFrame:
    """2024 base panel from trip rows of the 2024 files.

    Keeps studied licences with request and pickup present, pickup after
    request and an exact dispatch gap inside ``study.dispatch_gap_s``
    (inclusive, fractions kept). Latencies are rounded half to even.
    """
    lo_s, hi_s = study.dispatch_gap_s
    gap_us = N.micros_between("request_datetime", "pickup_datetime")
    kept = trips.where(
        F.col("hvfhs_license_num").isin(study.licences)
        & F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull()
        & (F.col("pickup_datetime") > F.col("request_datetime"))
        & gap_us.between(int(lo_s * 1e6), int(hi_s * 1e6)))
    return kept.select(
        F.col("hvfhs_license_num").alias("lic"),
        C.platform_of("hvfhs_license_num", study).alias("platform"),
        "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime",
        F.col("PULocationID").alias("pu_zone"), F.col("DOLocationID").alias("do_zone"),
        "trip_miles", "trip_time", "base_passenger_fare", "driver_pay", "tips",
        "shared_request_flag", "shared_match_flag",
        N.seconds_half_even("request_datetime", "pickup_datetime").alias("dispatch_lat_s"),
        N.seconds_half_even("request_datetime", "on_scene_datetime").alias("search_lat_s"),
        N.seconds_half_even("on_scene_datetime", "pickup_datetime").alias("board_lat_s"),
        F.hour("request_datetime").cast("tinyint").alias("hr"),
        N.weekday_sunday0("request_datetime").alias("dow"),
        F.to_date("request_datetime").alias("dt"),
    )


def welfare_from_base(base: DataFrame, rule: PayRule = RULE_2024,
                      study: Study = STUDY) -> DataFrame:
    """Add time-varying minimum pay (two utilisation regimes), net pay, take rate, flags."""
    minutes = F.col("trip_time") / F.lit(60.0)
    out = base.select(
        "*",
        C.rate_at("request_datetime", rule, "minute").alias("rate_per_min"),
        C.rate_at("request_datetime", rule, "mile").alias("rate_per_mile"),
    )
    net = F.col("driver_pay") - N.lit(rule.expense_per_mile) * F.col("trip_miles")
    return out.select(
        *BASE_2024_COLUMNS, "rate_per_min", "rate_per_mile",
        C.min_pay_contemporaneous("trip_miles", minutes, "rate_per_mile", "rate_per_min",
                                  rule).alias("min_pay_contemp"),
        C.min_pay_retrospective("trip_miles", minutes, "rate_per_mile", "rate_per_min",
                                rule).alias("min_pay_retro"),
        net.alias("net_after_expenses"),
        N.safe_div(net, minutes).alias("net_per_min"),
        C.take_rate("base_passenger_fare", "driver_pay").alias("take_rate"),
        C.in_city("pu_zone", "do_zone", study).cast("int").alias("in_city"),
        C.non_shared_tolerant("shared_request_flag", "shared_match_flag").cast("int")
        .alias("non_shared"),
    )


def trips_2024(spark: SparkSession, tables_dir: str, study: Study = STUDY) -> DataFrame:
    files = S.files_for_months(spark, tables_dir, study.first_2024_month, study.last_2024_month)
    return S.trips_of_files(spark, tables_dir, files)


def build_base_panel_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2024 trip panel: studied licences, valid dispatch gap, latencies and calendar fields."""
    return base_panel_from_trips(trips_2024(spark, tables_dir))


def welfare_enrich_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2024 panel trip with minimum pay under both regimes, net pay, take rate and flags."""
    return welfare_from_base(build_base_panel_2024(spark, tables_dir))


def main_sample(welfare: DataFrame) -> DataFrame:
    """Welfare rows in the 2024 main analysis sample."""
    return welfare.where(C.main_sample_2024())


def welfare_main_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_sample(welfare_enrich_2024(spark, tables_dir))


def base_panel_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trips in the 2024 base panel."""
    return build_base_panel_2024(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_trips"))


def main_sample_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the 2024 welfare panel and of its main sample, one pass."""
    return main_sample_share_from(welfare_enrich_2024(spark, tables_dir))


def main_sample_share_from(welfare: DataFrame) -> DataFrame:
    return (welfare.agg(F.count(F.lit(1)).alias("n_all"),
                        N.count_if(C.main_sample_2024()).alias("n_main"))
            .select("n_all", "n_main",
                    (F.lit(100.0) * F.col("n_main") / F.col("n_all")).alias("main_pct")))


# ------------------------------------------------------------- 2025-26 ---

def check_expected_files(spark: SparkSession, tables_dir: str, study: Study = STUDY) -> list[str]:
    """Names of the expected 2025-26 monthly files; raise listing the months that are missing."""
    expected = S.month_list(study.first_recent_month, study.last_recent_month)
    delivered = S.delivered_files(spark, tables_dir)
    by_month = {month: name for name, month in delivered}
    missing = [m for m in expected if m not in by_month]
    if missing:
        raise MissingMonthlyFiles("missing monthly files for: " + ", ".join(missing))
    return sorted(name for name, month in delivered if month in set(expected))


def ingest_from_trips(trips: DataFrame, study: Study = STUDY) -> DataFrame:
    """Recent-panel rows: studied licences, pickup inside the study window, month fields added.

    A late row takes its pickup month, not its file's month. Repeated rows stay.
    """
    start, end = study.recent_window
    kept = trips.where(
        F.col("hvfhs_license_num").isin(study.licences)
        & (F.col("pickup_datetime") >= N.ntz(start)) & (F.col("pickup_datetime") < N.ntz(end)))
    return kept.select(
        *S.RAW_TRIP_COLUMNS,
        N.year_month("pickup_datetime").alias("source_month"),
        N.year_month_int("pickup_datetime").alias("month_int"),
    )


def ingest_trip_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2025-26 panel of the studied licences, once every expected file is there and readable.

    Raises when a monthly file is missing or stores a column in a conflicting type.
    """
    files = check_expected_files(spark, tables_dir)
    assert_no_schema_conflicts(spark, tables_dir)
    return ingest_from_trips(S.trips_of_files(spark, tables_dir, files))


def enrich_from_ingest(panel: DataFrame, rule_zones: DataFrame,
                       rule: PayRule = COUNTERFACTUAL_2024B, study: Study = STUDY) -> DataFrame:
    """Counterfactual enrichment of the recent panel (positive miles, time, pay and fare only)."""
    cut1, cut2 = study.period_cuts
    kept = panel.where((F.col("trip_miles") > 0) & (F.col("trip_time") > 0)
                       & (F.col("driver_pay") > 0) & (F.col("base_passenger_fare") > 0))
    m = C.counterfactual_min_pay("trip_miles", "trip_time", rule)
    r = C.counterfactual_retro_min_pay("trip_miles", "trip_time", rule)
    pickup = F.col("pickup_datetime")
    enriched = kept.select(
        *[c for c in S.RAW_TRIP_COLUMNS if c not in ("dispatching_base_num", "originating_base_num")],
        "source_month", "month_int",
        C.platform_of("hvfhs_license_num", study).alias("platform"),
        F.when(pickup < N.ntz(cut1), F.lit("pre")).when(pickup < N.ntz(cut2), F.lit("transition"))
        .otherwise(F.lit("post")).alias("period"),
        N.midnights_between(study.rule_date, pickup).cast("int").alias("days_from_rule"),
        (pickup >= N.ntz(study.congestion_start)).alias("congestion_pricing_era"),
        F.coalesce(F.col("cbd_congestion_fee") > 0, F.lit(False)).alias("cbd_trip"),
        C.non_shared_strict("shared_request_flag", "shared_match_flag").alias("non_shared"),
        C.in_city("PULocationID", "DOLocationID", study).alias("in_city"),
        C.rounded4(m).alias("min_pay_2024b"),
        C.rounded4(r).alias("min_pay_retro"),
        C.rounded4(C.pay_ratio("driver_pay", m)).alias("pay_ratio_2024b"),
        C.rounded4(C.pay_ratio("driver_pay", r)).alias("pay_ratio_retro"),
        C.rounded4(C.take_rate("base_passenger_fare", "driver_pay")).alias("take_rate"),
        N.second_boundaries("request_datetime", "on_scene_datetime").cast("int")
        .alias("search_lat_s"),
        N.second_boundaries("on_scene_datetime", "pickup_datetime").cast("int")
        .alias("board_lat_s"),
    )
    return C.with_zone_class(enriched, "PULocationID", rule_zones, study).select(*ENRICHED_COLUMNS)


def enrich_counterfactual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2025-26 panel with periods, sample flags, zone class, counterfactual minimum and ratios."""
    return enrich_from_ingest(ingest_trip_months(spark, tables_dir),
                              S.read_table(spark, tables_dir, "rule_zones"))


def recent_main_sample(enriched: DataFrame) -> DataFrame:
    """Enriched 2025-26 rows with non_shared and in_city true."""
    return enriched.where(F.col("non_shared") & F.col("in_city"))


def enriched_main_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_main_sample(enrich_counterfactual(spark, tables_dir))


def trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per source month in the 2025-26 panel."""
    return trips_by_month_from(ingest_trip_months(spark, tables_dir))


def trips_by_month_from(panel: DataFrame) -> DataFrame:
    return panel.groupBy("source_month").agg(F.count(F.lit(1)).alias("n"))


def trips_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per platform in the 2025-26 panel."""
    return trips_by_platform_from(ingest_trip_months(spark, tables_dir))


def trips_by_platform_from(panel: DataFrame) -> DataFrame:
    return (panel.groupBy(C.platform_of("hvfhs_license_num", STUDY).alias("platform"))
            .agg(F.count(F.lit(1)).alias("n")))


def congestion_fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and size of the zone-charge fee in the 2025-26 panel."""
    return congestion_fee_summary_from(ingest_trip_months(spark, tables_dir))


def congestion_fee_summary_from(panel: DataFrame) -> DataFrame:
    fee = F.col("cbd_congestion_fee")
    return panel.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(fee).alias("n_non_null"),
        N.count_if(fee > 0).alias("n_positive"),
        N.round_half_away(F.avg(fee), 4).alias("mean_fee"),
        N.round_half_away(F.max(fee), 2).alias("max_fee"),
    )


def distinct_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct non-NULL pickup zones in the 2025-26 panel (exact)."""
    return distinct_pickup_zones_from(ingest_trip_months(spark, tables_dir))


def distinct_pickup_zones_from(panel: DataFrame) -> DataFrame:
    return panel.agg(F.countDistinct("PULocationID").alias("n_zones"))


# ------------------------------------------------------------- unified ---

def _unified_part_2024(welfare: DataFrame, rule: PayRule = COUNTERFACTUAL_2024B) -> DataFrame:
    """The 2024 half: non-shared in-city welfare trips, ratio under the fixed yardstick."""
    m = C.counterfactual_min_pay("trip_miles", "trip_time", rule)
    return (welfare.where((F.col("non_shared") == 1) & (F.col("in_city") == 1))
            .select("platform", N.year_month("pickup_datetime").alias("source_month"),
                    "pickup_datetime", F.col("pu_zone").alias("PULocationID"),
                    F.col("do_zone").alias("DOLocationID"), "trip_miles", "trip_time", "driver_pay", "base_passenger_fare",
                    C.rounded4(C.pay_ratio("driver_pay", m)).alias("pay_ratio_2024b")))


def _unified_part_recent(enriched: DataFrame) -> DataFrame:
    """The 2025-26 half: the enriched main sample with its stored yardstick ratio."""
    return (recent_main_sample(enriched)
            .select("platform", "source_month", "pickup_datetime", "PULocationID", "DOLocationID",
                    "trip_miles", "trip_time", "driver_pay", "base_passenger_fare",
                    "pay_ratio_2024b"))


def unify(welfare: DataFrame, enriched: DataFrame, rule_zones: DataFrame,
          rule: PayRule = COUNTERFACTUAL_2024B, study: Study = STUDY,
          columns: list[str] = UNIFIED_COLUMNS) -> DataFrame:
    """Union of the 2024 welfare panel and the enriched recent panel under the fixed yardstick.

    Both parts keep only non-shared in-city trips; the zone class is attached
    once, after the union, with one broadcast join.
    """
    both = _unified_part_2024(welfare, rule).unionByName(_unified_part_recent(enriched))
    return C.with_zone_class(both, "PULocationID", rule_zones, study).select(*columns)


def unified_from_trips(trips: DataFrame, rule_zones: DataFrame, study: Study = STUDY,
                       part: str | None = None) -> DataFrame:
    """Unified-panel rows of a set of trip rows.

    ``part='2024'`` treats the rows as 2024 deliveries, ``part='recent'`` as
    2025-26 deliveries; the default returns the layout only (no rows). Only
    the chosen half is planned, which keeps the per-delivery plan small.
    """
    if part == "2024":
        rows = _unified_part_2024(welfare_from_base(base_panel_from_trips(trips, study)))
    elif part == "recent":
        rows = _unified_part_recent(
            enrich_from_ingest(ingest_from_trips(trips, study), rule_zones, study=study))
    else:
        rows = _unified_part_2024(welfare_from_base(base_panel_from_trips(trips.limit(0), study)))
    return C.with_zone_class(rows, "PULocationID", rule_zones, study).select(*UNIFIED_COLUMNS)


def unify_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified 26-month panel of ten columns."""
    return unify(welfare_enrich_2024(spark, tables_dir), enrich_counterfactual(spark, tables_dir),
                 S.read_table(spark, tables_dir, "rule_zones"))


def distinct_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source months of the unified panel."""
    return unify_panels(spark, tables_dir).select("source_month").distinct()


# ----------------------------------------------------------------- SQL ---
# The same panels written as DuckDB SQL over the raw tables (views named as
# the tables). The tests run each analysis against its SQL to check the
# DataFrame code with an independent engine. Literals are cast to DOUBLE so
# both engines do the same IEEE arithmetic.

BASE_2024_CTE = """
files_2024 AS (
  SELECT file_name FROM trip_files WHERE data_month BETWEEN '2024-01' AND '2024-12'),
base_2024 AS (
  SELECT hvfhs_license_num AS lic,
         CASE hvfhs_license_num WHEN 'HV0103' THEN 'Vela' WHEN 'HV0105' THEN 'Rook' END AS platform,
         request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
         PULocationID AS pu_zone, DOLocationID AS do_zone, trip_miles, trip_time,
         base_passenger_fare, driver_pay, tips, shared_request_flag, shared_match_flag,
         CAST(round_even(date_diff('microsecond', request_datetime, pickup_datetime) / 1e6, 0)
              AS BIGINT) AS dispatch_lat_s,
         CAST(round_even(date_diff('microsecond', request_datetime, on_scene_datetime) / 1e6, 0)
              AS BIGINT) AS search_lat_s,
         CAST(round_even(date_diff('microsecond', on_scene_datetime, pickup_datetime) / 1e6, 0)
              AS BIGINT) AS board_lat_s,
         CAST(hour(request_datetime) AS TINYINT) AS hr,
         CAST(dayofweek(request_datetime) AS TINYINT) AS dow,
         CAST(request_datetime AS DATE) AS dt
  FROM trip_records
  WHERE source_file IN (SELECT file_name FROM files_2024)
    AND hvfhs_license_num IN ('HV0103', 'HV0105')
    AND request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
    AND pickup_datetime > request_datetime
    AND date_diff('microsecond', request_datetime, pickup_datetime) BETWEEN 30000000 AND 3600000000)
"""

WELFARE_2024_CTE = BASE_2024_CTE + """,
rated_2024 AS (
  SELECT *,
         CASE WHEN request_datetime < TIMESTAMP '2024-03-01 00:00:00'
              THEN 0.326::DOUBLE ELSE 0.338::DOUBLE END AS rate_per_min,
         CASE WHEN request_datetime < TIMESTAMP '2024-03-01 00:00:00'
              THEN 0.759::DOUBLE ELSE 0.789::DOUBLE END AS rate_per_mile,
         trip_time / 60.0::DOUBLE AS minutes_
  FROM base_2024),
welfare_2024 AS (
  SELECT lic, platform, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
         pu_zone, do_zone, trip_miles, trip_time, base_passenger_fare, driver_pay, tips,
         shared_request_flag, shared_match_flag, dispatch_lat_s, search_lat_s, board_lat_s,
         hr, dow, dt, rate_per_min, rate_per_mile,
         (trip_miles * rate_per_mile + minutes_ * rate_per_min) / 0.58::DOUBLE AS min_pay_contemp,
         trip_miles * rate_per_mile / 0.685::DOUBLE + minutes_ * rate_per_min / 0.533::DOUBLE
           AS min_pay_retro,
         driver_pay - 0.789::DOUBLE * trip_miles AS net_after_expenses,
         (driver_pay - 0.789::DOUBLE * trip_miles) / NULLIF(minutes_, 0) AS net_per_min,
         (base_passenger_fare - driver_pay) / NULLIF(base_passenger_fare, 0) AS take_rate,
         CASE WHEN pu_zone BETWEEN 1 AND 263 AND do_zone BETWEEN 1 AND 263 THEN 1 ELSE 0 END
           AS in_city,
         CASE WHEN (shared_request_flag IS NULL OR shared_request_flag IN ('N', 'n'))
               AND (shared_match_flag IS NULL OR shared_match_flag IN ('N', 'n')) THEN 1 ELSE 0 END
           AS non_shared
  FROM rated_2024)
"""

MAIN_2024_CTE = WELFARE_2024_CTE + """,
main_2024 AS (
  SELECT * FROM welfare_2024
  WHERE non_shared = 1 AND in_city = 1 AND base_passenger_fare > 0 AND driver_pay > 0)
"""

INGEST_CTE = """
files_recent AS (
  SELECT file_name FROM trip_files WHERE data_month BETWEEN '2025-01' AND '2026-02'),
ingest AS (
  SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime,
         on_scene_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
         trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
         airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag,
         access_a_ride_flag, wav_request_flag, wav_match_flag, cbd_congestion_fee,
         strftime(pickup_datetime, '%Y-%m') AS source_month,
         CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS month_int
  FROM trip_records
  WHERE source_file IN (SELECT file_name FROM files_recent)
    AND hvfhs_license_num IN ('HV0103', 'HV0105')
    AND pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
    AND pickup_datetime < TIMESTAMP '2026-03-01 00:00:00')
"""

_M_SQL = "((0.789::DOUBLE * trip_miles + 0.338::DOUBLE * trip_time / 60.0::DOUBLE) / 0.58::DOUBLE)"
_R_SQL = ("(0.789::DOUBLE * trip_miles / 0.685::DOUBLE"
          " + 0.338::DOUBLE * (trip_time / 60.0::DOUBLE) / 0.533::DOUBLE)")


def _r4_sql(x: str) -> str:
    return f"(round(({x}) * 10000.0::DOUBLE) / 10000.0::DOUBLE)"


ENRICHED_CTE = INGEST_CTE + f""",
enriched AS (
  SELECT hvfhs_license_num,
         CASE hvfhs_license_num WHEN 'HV0103' THEN 'Vela' WHEN 'HV0105' THEN 'Rook' END AS platform,
         request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
         PULocationID, DOLocationID, trip_miles, trip_time, base_passenger_fare, tolls, bcf,
         sales_tax, congestion_surcharge, airport_fee, cbd_congestion_fee, tips, driver_pay,
         shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag,
         wav_match_flag, source_month, month_int,
         CASE WHEN pickup_datetime < TIMESTAMP '2025-06-01 00:00:00' THEN 'pre'
              WHEN pickup_datetime < TIMESTAMP '2025-07-01 00:00:00' THEN 'transition'
              ELSE 'post' END AS period,
         CAST(date_diff('day', DATE '2025-06-06', CAST(pickup_datetime AS DATE)) AS INTEGER)
           AS days_from_rule,
         pickup_datetime >= TIMESTAMP '2025-01-05 00:00:00' AS congestion_pricing_era,
         coalesce(cbd_congestion_fee > 0, false) AS cbd_trip,
         coalesce(shared_request_flag = 'N' AND shared_match_flag = 'N', false) AS non_shared,
         coalesce(PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263, false)
           AS in_city,
         coalesce(rz.zone_class, 'Boro Zone') AS service_zone,
         {_r4_sql(_M_SQL)} AS min_pay_2024b,
         {_r4_sql(_R_SQL)} AS min_pay_retro,
         {_r4_sql(f"driver_pay / NULLIF({_M_SQL}, 0)")} AS pay_ratio_2024b,
         {_r4_sql(f"driver_pay / NULLIF({_R_SQL}, 0)")} AS pay_ratio_retro,
         {_r4_sql("(base_passenger_fare - driver_pay) / NULLIF(base_passenger_fare, 0)")}
           AS take_rate,
         CAST(date_diff('second', request_datetime, on_scene_datetime) AS INTEGER) AS search_lat_s,
         CAST(date_diff('second', on_scene_datetime, pickup_datetime) AS INTEGER) AS board_lat_s
  FROM ingest LEFT JOIN rule_zones rz ON ingest.PULocationID = rz.LocationID
  WHERE trip_miles > 0 AND trip_time > 0 AND driver_pay > 0 AND base_passenger_fare > 0)
"""

RECENT_MAIN_CTE = ENRICHED_CTE + """,
recent_main AS (SELECT * FROM enriched WHERE non_shared AND in_city)
"""

UNIFIED_CTE = WELFARE_2024_CTE + "," + RECENT_MAIN_CTE + f""",
unified_parts AS (
  SELECT platform, strftime(pickup_datetime, '%Y-%m') AS source_month, pickup_datetime,
         pu_zone AS PULocationID, trip_miles, trip_time, driver_pay, base_passenger_fare,
         {_r4_sql(f"driver_pay / NULLIF({_M_SQL}, 0)")} AS pay_ratio_2024b
  FROM welfare_2024 WHERE non_shared = 1 AND in_city = 1
  UNION ALL
  SELECT platform, source_month, pickup_datetime, PULocationID, trip_miles, trip_time,
         driver_pay, base_passenger_fare, pay_ratio_2024b
  FROM recent_main),
unified AS (
  SELECT platform, source_month, pickup_datetime, u.PULocationID, trip_miles, trip_time,
         driver_pay, base_passenger_fare, coalesce(rz.zone_class, 'Boro Zone') AS service_zone,
         pay_ratio_2024b
  FROM unified_parts u LEFT JOIN rule_zones rz ON u.PULocationID = rz.LocationID)
"""

BUILD_BASE_PANEL_2024_SQL = f"WITH {BASE_2024_CTE} SELECT * FROM base_2024"
WELFARE_ENRICH_2024_SQL = f"WITH {WELFARE_2024_CTE} SELECT * FROM welfare_2024"
INGEST_TRIP_MONTHS_SQL = f"WITH {INGEST_CTE} SELECT * FROM ingest"
ENRICH_COUNTERFACTUAL_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"
UNIFY_PANELS_SQL = f"WITH {UNIFIED_CTE} SELECT * FROM unified"
BASE_PANEL_COUNT_SQL = f"WITH {BASE_2024_CTE} SELECT count(*) AS n_trips FROM base_2024"
MAIN_SAMPLE_SHARE_SQL = f"""WITH {WELFARE_2024_CTE}
SELECT count(*) AS n_all,
       CAST(sum(CASE WHEN non_shared = 1 AND in_city = 1 AND base_passenger_fare > 0
                      AND driver_pay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_main,
       100.0::DOUBLE * sum(CASE WHEN non_shared = 1 AND in_city = 1 AND base_passenger_fare > 0
                               AND driver_pay > 0 THEN 1 ELSE 0 END) / count(*) AS main_pct
FROM welfare_2024"""
TRIPS_BY_MONTH_SQL = f"WITH {INGEST_CTE} SELECT source_month, count(*) AS n FROM ingest GROUP BY 1"
TRIPS_BY_PLATFORM_SQL = f"""WITH {INGEST_CTE}
SELECT CASE hvfhs_license_num WHEN 'HV0103' THEN 'Vela' WHEN 'HV0105' THEN 'Rook' END AS platform,
       count(*) AS n
FROM ingest GROUP BY 1"""
CONGESTION_FEE_SUMMARY_SQL = f"""WITH {INGEST_CTE}
SELECT count(*) AS n, count(cbd_congestion_fee) AS n_non_null,
       CAST(sum(CASE WHEN cbd_congestion_fee > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       round(avg(cbd_congestion_fee) * 10000.0::DOUBLE) / 10000.0::DOUBLE AS mean_fee,
       round(max(cbd_congestion_fee) * 100.0::DOUBLE) / 100.0::DOUBLE AS max_fee
FROM ingest"""
DISTINCT_PICKUP_ZONES_SQL = (f"WITH {INGEST_CTE} "
                             "SELECT count(DISTINCT PULocationID) AS n_zones FROM ingest")
DISTINCT_MONTHS_SQL = f"WITH {UNIFIED_CTE} SELECT DISTINCT source_month FROM unified"
