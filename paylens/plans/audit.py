"""Audits of delivered monthly files: one-file profiles and cross-file schema checks.

One-file audits filter ``trip_records`` on ``source_file`` (pushed into the
parquet scan) and never sample: percentiles are exact over all kept rows,
distributions are counted over every row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import numeric as N
from paylens.operators.common import join_on_keys
from paylens.operators.histograms import empirical_cdf, fixed_bin_density
from paylens.operators.quantiles import grouped_quantiles
from paylens.rules import STUDY
from paylens.sources import tables as S
from paylens.sources.dims import broadcast_if_small

DEFAULT_AUDIT_FILE = "hvfhv_trips_2024-01.parquet"
DEFAULT_VOLUME_FILE = "hvfhv_trips_2025-06.parquet"
DEFAULT_VOLUME_RANGE = ("2025-06-01 00:00:00", "2025-06-30 00:00:00")

# Fields whose NULL share the null profile reports, in report order.
NULL_PROFILE_FIELDS = [
    "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime",
    "PULocationID", "DOLocationID", "trip_miles", "trip_time", "base_passenger_fare",
    "driver_pay", "tips", "originating_base_num", "dispatching_base_num",
]
LATENCY_PERCENTILES = [5, 25, 50, 75, 90, 95, 99]


def _n(name: str = "n") -> Column:
    return F.count(F.lit(1)).alias(name)


def _long_percentiles(kept: DataFrame, value: Column) -> DataFrame:
    """One row per p in LATENCY_PERCENTILES with the exact continuous quantile p/100."""
    probs = {f"p{p}": p / 100.0 for p in LATENCY_PERCENTILES}
    wide = grouped_quantiles(kept, [], value, probs, [_n("_kept")])
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"p{p}").alias("value"))
                      for p in LATENCY_PERCENTILES])
    return wide.select(F.explode(pairs).alias("_pv")).select(
        F.col("_pv.p").cast("int").alias("p"), F.col("_pv.value").cast("double").alias("value"))


# ------------------------------------------------------------ one file ---

def schema_describe(spark: SparkSession, tables_dir: str,
                    file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Physical columns of one delivered file with their stored types."""
    return (S.read_table(spark, tables_dir, "file_columns")
            .where(F.col("file_name") == file_name)
            .select("ordinal", "column_name", "column_type"))


def row_count(spark: SparkSession, tables_dir: str,
              file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Rows of one delivered file, repeats and late rows included (0 for an unknown file)."""
    return S.trips_of_file(spark, tables_dir, file_name).agg(_n("n_rows"))


def license_share_from(trips: DataFrame, licensees: DataFrame) -> DataFrame:
    per_lic = trips.groupBy("hvfhs_license_num").agg(_n("trips"))
    brands = licensees.select(F.col("license_num").alias("hvfhs_license_num"), "brand")
    joined = per_lic.join(broadcast_if_small(brands), "hvfhs_license_num", "left")
    # One row per licence code: the total is a window over that small table.
    total = F.sum("trips").over(Window.partitionBy())
    return joined.select(
        "hvfhs_license_num", F.coalesce("brand", "hvfhs_license_num").alias("brand"), "trips",
        N.round_half_away(F.lit(100.0) * F.col("trips") / total, 2).alias("pct"))


def license_share(spark: SparkSession, tables_dir: str,
                  file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Trips per licence in one file with operator brand and share of the file's rows."""
    return license_share_from(S.trips_of_file(spark, tables_dir, file_name),
                              S.read_table(spark, tables_dir, "licensees"))


def null_profile_from(trips: DataFrame, fields: list[str] = NULL_PROFILE_FIELDS) -> DataFrame:
    """Percentage of NULLs per field, all fields counted in one pass."""
    counts = trips.agg(_n("_total"), *[N.count_if(F.col(f).isNull()).alias(f"_n{i}")
                                       for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_n{i}").alias("nulls"))
                      for i, f in enumerate(fields)])
    return counts.select("_total", F.explode(pairs).alias("_f")).select(
        F.col("_f.field").alias("field"),
        N.round_half_away(F.lit(100.0) * N.safe_div(F.col("_f.nulls"), F.col("_total")), 3)
        .alias("null_pct"))


def null_profile(spark: SparkSession, tables_dir: str,
                 file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Percentage of NULL values in thirteen key fields of one file."""
    return null_profile_from(S.trips_of_file(spark, tables_dir, file_name))


def dispatch_latency_from(trips: DataFrame) -> DataFrame:
    lat = N.seconds_between("request_datetime", "pickup_datetime")
    kept = trips.where(F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull()
                       & (F.col("pickup_datetime") > F.col("request_datetime")) & (lat < 7200.0))
    return _long_percentiles(kept, lat)


def dispatch_latency_percentiles(spark: SparkSession, tables_dir: str,
                                 file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Seven exact percentiles of request-to-pickup seconds in one file."""
    return dispatch_latency_from(S.trips_of_file(spark, tables_dir, file_name))


def search_latency_from(trips: DataFrame) -> DataFrame:
    x = N.seconds_between("request_datetime", "on_scene_datetime")
    kept = trips.where(F.col("request_datetime").isNotNull()
                       & F.col("on_scene_datetime").isNotNull()
                       & (F.col("on_scene_datetime") > F.col("request_datetime")) & (x < 7200.0))
    return _long_percentiles(kept, x)


def search_latency_percentiles(spark: SparkSession, tables_dir: str,
                               file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Seven exact percentiles of request-to-arrival seconds in one file."""
    return search_latency_from(S.trips_of_file(spark, tables_dir, file_name))


def _dispatch_kept(trips: DataFrame, upper: float) -> tuple[DataFrame, Column]:
    lat = N.seconds_between("request_datetime", "pickup_datetime")
    kept = trips.where(F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull()
                       & (F.col("pickup_datetime") > F.col("request_datetime"))
                       & lat.between(0.0, upper))
    return kept, lat


def latency_cdf_from(trips: DataFrame) -> DataFrame:
    kept, lat = _dispatch_kept(trips.where(F.col("hvfhs_license_num").isin(STUDY.licences)),
                               1800.0)
    cdf = empirical_cdf(kept, ["hvfhs_license_num"], lat, F.floor(lat))
    return cdf.select("hvfhs_license_num", F.col("value").alias("lat_s"), "n", "cum_share")


def latency_cdf(spark: SparkSession, tables_dir: str,
                file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Empirical distribution of request-to-pickup seconds per studied licence, all rows."""
    return latency_cdf_from(S.trips_of_file(spark, tables_dir, file_name))


def latency_by_hour_from(trips: DataFrame) -> DataFrame:
    kept, lat = _dispatch_kept(trips, 3600.0)
    hr = F.hour("request_datetime").cast("int")
    keyed = kept.select(hr.alias("hr"), lat.alias("_lat"))
    out = grouped_quantiles(keyed, ["hr"], "_lat", {"p50": 0.5, "p90": 0.9}, [_n()])
    return out.select("hr", "n", "p50", "p90")


def latency_by_hour(spark: SparkSession, tables_dir: str,
                    file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Exact median and 90th percentile request-to-pickup seconds by request hour."""
    return latency_by_hour_from(S.trips_of_file(spark, tables_dir, file_name))


def demand_by_hour_from(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("request_datetime").isNotNull())
            .groupBy(F.hour("request_datetime").cast("int").alias("hr")).agg(_n("trips")))


def demand_by_hour(spark: SparkSession, tables_dir: str,
                   file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Trip requests by hour of day in one file."""
    return demand_by_hour_from(S.trips_of_file(spark, tables_dir, file_name))


def driver_pay_histogram_from(trips: DataFrame) -> DataFrame:
    kept = trips.where(F.col("driver_pay").between(0.0, 100.0))
    return fixed_bin_density(kept, [], F.col("driver_pay"), 80).select(
        "bin", "bin_lo", "n", "density")


def driver_pay_histogram(spark: SparkSession, tables_dir: str,
                         file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """Driver pay between 0 and 100 dollars, 80 equal bins over the observed range, all rows."""
    return driver_pay_histogram_from(S.trips_of_file(spark, tables_dir, file_name))


def monthly_trip_audit(spark: SparkSession, tables_dir: str,
                       file_name: str = DEFAULT_AUDIT_FILE) -> DataFrame:
    """The whole one-file audit as one long table (section, item, value).

    Sections: schema, rows, licence share, null profile, dispatch and search
    percentiles, the latency distribution per studied licence, hourly latency, hourly demand and the
    pay histogram (rows and lower edge of every bin).
    """
    def long(df: DataFrame, section: str, item: Column, value: Column) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"))

    # Builders of the percentile sections run their two quantile passes while building, so
    # the sections are built concurrently; each is still a separate set of Spark jobs.
    builders = [
        lambda: long(schema_describe(spark, tables_dir, file_name), "schema",
                     F.concat_ws(":", "column_name", "column_type"), F.col("ordinal")),
        lambda: long(row_count(spark, tables_dir, file_name), "rows", F.lit("n_rows"),
                     F.col("n_rows")),
        lambda: long(license_share(spark, tables_dir, file_name), "license_pct",
                     F.concat_ws(":", "hvfhs_license_num", "brand"), F.col("pct")),
        lambda: long(null_profile(spark, tables_dir, file_name), "null_pct", F.col("field"),
                     F.col("null_pct")),
        lambda: long(dispatch_latency_percentiles(spark, tables_dir, file_name), "dispatch_s",
                     F.concat(F.lit("p"), F.col("p")), F.col("value")),
        lambda: long(search_latency_percentiles(spark, tables_dir, file_name), "search_s",
                     F.concat(F.lit("p"), F.col("p")), F.col("value")),
        lambda: long(latency_cdf(spark, tables_dir, file_name), "dispatch_cum_share",
                     F.concat_ws(":", "hvfhs_license_num", "lat_s"), F.col("cum_share")),
        lambda: long(latency_by_hour(spark, tables_dir, file_name), "dispatch_p50_by_hour",
                     F.col("hr"), F.col("p50")),
        lambda: long(demand_by_hour(spark, tables_dir, file_name), "requests_by_hour",
                     F.col("hr"), F.col("trips")),
        lambda: driver_pay_histogram(spark, tables_dir, file_name).select(F.inline(F.array(*[
            F.struct(F.lit(f"pay_histogram_{part}").alias("section"), F.col("bin").cast("string").alias("item"),
                     F.col(column).cast("double").alias("value"))
            for part, column in (("n", "n"), ("from", "bin_lo"))]))),
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(lambda build: build(), builders))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_lookup_profile_from(zones: DataFrame) -> DataFrame:
    by_borough = zones.groupBy(F.col("Borough").alias("value")).agg(_n()).select(
        F.lit("Borough").alias("dimension"), "value", "n")
    by_service = zones.groupBy(F.col("service_zone").alias("value")).agg(_n()).select(
        F.lit("service_zone").alias("dimension"), "value", "n")
    return by_borough.unionByName(by_service)


def zone_lookup_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones per borough and per service zone in the zone lookup."""
    return zone_lookup_profile_from(S.read_table(spark, tables_dir, "zone_lookup"))


# ------------------------------------------------------------ all files ---

def _file_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (S.read_table(spark, tables_dir, "file_columns")
            .dropDuplicates(["file_name", "column_name"]))


def schema_presence_matrix_from(file_columns: DataFrame, files: list[str]) -> DataFrame:
    """(column_name, file_name, present) for every name and file, via a pivot (no cross join)."""
    wide = (file_columns.groupBy("column_name").pivot("file_name", files)
            .agg(F.count(F.lit(1))))
    pairs = F.array(*[F.struct(F.lit(f).alias("file_name"),
                               F.coalesce(F.col(f"`{f}`") > 0, F.lit(False)).alias("present"))
                      for f in files])
    return wide.select("column_name", F.explode(pairs).alias("_p")).select(
        "column_name", "_p.file_name", "_p.present")


def schema_presence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every column name seen in any delivered file, whether each file has it."""
    fc = _file_columns(spark, tables_dir)
    # The set of delivered file names is small (one per month) and fixes the pivot columns.
    files = sorted(r.file_name for r in fc.select("file_name").distinct().collect())
    return schema_presence_matrix_from(fc, files)


def schema_type_differences_from(file_columns: DataFrame) -> DataFrame:
    varying = (file_columns.groupBy("column_name")
               .agg(F.countDistinct("column_type").alias("_types"))
               .where(F.col("_types") > 1).select("column_name"))
    return (file_columns.join(varying, "column_name", "left_semi")
            .select("column_name", "file_name", "column_type"))


def schema_type_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose stored type differs between delivered files, with each file's type."""
    return schema_type_differences_from(_file_columns(spark, tables_dir))


def canonical_schema_check_from(file_columns: DataFrame, files: DataFrame) -> DataFrame:
    """Differences of each file's physical schema from the canonical trip schema.

    status: 'missing' (read as NULL), 'widened' (INTEGER read as BIGINT),
    'extra' (ignored) or 'conflict' (any other type difference).
    """
    canon_map = F.create_map(*[x for name, typ in S.CANONICAL_PHYSICAL
                               for x in (F.lit(name), F.lit(typ))])
    canon_type = canon_map[F.col("column_name")]
    present = file_columns.select(
        "file_name", "column_name", F.col("column_type").alias("file_type"),
        F.when(canon_type.isNull(), F.lit("extra"))
        .when(F.col("column_type") == canon_type, F.lit(None).cast("string"))
        .when((F.col("column_type") == "INTEGER") & (canon_type == "BIGINT"), F.lit("widened"))
        .otherwise(F.lit("conflict")).alias("status"))
    differs = present.where(F.col("status").isNotNull())
    # Per file the column list is one schema (a few dozen names), so the set difference is
    # computed on an array per file.
    canon_names = F.array(*[F.lit(n) for n, _ in S.CANONICAL_PHYSICAL])
    listed = file_columns.groupBy("file_name").agg(F.collect_set("column_name").alias("_names"))
    every_file = files.select("file_name").distinct().join(listed, "file_name", "left")
    missing = every_file.select(
        "file_name",
        F.explode(F.array_except(canon_names, F.coalesce(
            F.col("_names"), F.array().cast("array<string>")))).alias("column_name")
    ).select("file_name", "column_name", F.lit("missing").alias("status"),
             F.lit(None).cast("string").alias("file_type"))
    return (differs.select("file_name", "column_name", "status", "file_type")
            .unionByName(missing))


def canonical_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file's physical schema checked against the canonical read schema."""
    return canonical_schema_check_from(_file_columns(spark, tables_dir),
                                       S.read_table(spark, tables_dir, "trip_files"))


class SchemaConflict(RuntimeError):
    """A delivered file stores a column in a type the canonical schema cannot read."""


def assert_no_schema_conflicts(spark: SparkSession, tables_dir: str) -> None:
    """Fail before ingesting when any delivered file has a conflicting column type."""
    conflicts = (canonical_schema_check(spark, tables_dir)
                 .where(F.col("status") == "conflict").collect())
    if conflicts:
        listed = ", ".join(f"{r.file_name}:{r.column_name} {r.file_type}" for r in sorted(conflicts))
        raise SchemaConflict("conflicting column types: " + listed)


def file_row_counts_from(trips: DataFrame, files: DataFrame) -> DataFrame:
    counts = trips.groupBy(F.col("source_file").alias("file_name")).agg(_n("n_rows"))
    return (files.select("file_name", "data_month", "file_bytes")
            .join(counts, "file_name", "left")
            .select("file_name", "data_month", "file_bytes",
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and size per delivered monthly file, with its data month."""
    return file_row_counts_from(S.read_trips(spark, tables_dir),
                                S.read_table(spark, tables_dir, "trip_files"))


def late_row_audit_from(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per delivered file and month of request, flagging rows outside the file's month.

    Files carry late rows of the previous month (and rows without a request
    time); month-window panels and file-month panels disagree by exactly these
    rows. Trips are counted per (file, month) first, so only that small table
    meets the delivery inventory.
    """
    per = trips.groupBy("source_file",
                        N.year_month("request_datetime").alias("request_month")).agg(_n())
    months = files.select(F.col("file_name").alias("source_file"), "data_month")
    joined = per.join(broadcast_if_small(months), "source_file", "left")
    file_total = F.sum("n").over(Window.partitionBy("source_file"))
    return joined.select(
        F.col("source_file").alias("file_name"), "data_month", "request_month", "n",
        (F.lit(100.0) * F.col("n") / file_total).alias("pct_of_file"),
        F.coalesce(F.col("request_month") != F.col("data_month"), F.lit(True))
        .alias("outside_month"))


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, rows by month of request with the share outside the file's data month."""
    return late_row_audit_from(S.read_trips(spark, tables_dir),
                               S.read_table(spark, tables_dir, "trip_files"))


def licence_month_mix_from(trips: DataFrame, files: DataFrame, licensees: DataFrame) -> DataFrame:
    """Trips and share per licence for every data month of the delivered files."""
    per = trips.groupBy("source_file", "hvfhs_license_num").agg(_n())
    months = files.select(F.col("file_name").alias("source_file"), "data_month")
    brands = licensees.select(F.col("license_num").alias("hvfhs_license_num"), "brand")
    by_month = (per.join(broadcast_if_small(months), "source_file", "left")
                .groupBy("data_month", "hvfhs_license_num")
                .agg(F.sum("n").cast("long").alias("trips")))
    month_total = F.sum("trips").over(Window.partitionBy("data_month"))
    return (by_month.join(broadcast_if_small(brands), "hvfhs_license_num", "left")
            .select("data_month", "hvfhs_license_num",
                    F.coalesce("brand", "hvfhs_license_num").alias("brand"), "trips",
                    (F.lit(100.0) * F.col("trips") / month_total).alias("pct_of_month")))


def licence_month_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and share per operator licence in every data month, over all delivered files."""
    return licence_month_mix_from(S.read_trips(spark, tables_dir),
                                  S.read_table(spark, tables_dir, "trip_files"),
                                  S.read_table(spark, tables_dir, "licensees"))


def daily_volume_month(spark: SparkSession, tables_dir: str,
                       file_name: str = DEFAULT_VOLUME_FILE,
                       between: tuple[str, str] = DEFAULT_VOLUME_RANGE) -> DataFrame:
    """Trips per pickup date of one file within a closed pickup range."""
    trips = S.trips_of_file(spark, tables_dir, file_name)
    kept = trips.where(F.col("pickup_datetime").between(N.ntz(between[0]), N.ntz(between[1])))
    return kept.groupBy(F.to_date("pickup_datetime").alias("dt")).agg(_n())


def trip_quality_report_from(trips: DataFrame, study=STUDY) -> DataFrame:
    req, pick = F.col("request_datetime"), F.col("pickup_datetime")
    gap = N.micros_between(req, pick)
    lo_us, hi_us = (int(s * 1e6) for s in study.dispatch_gap_s)
    top = study.in_city_max

    def clean(flag: str) -> Column:
        return F.coalesce(F.col(flag).isin("N", "Y"), F.lit(False))

    return trips.groupBy("source_file").agg(
        _n("n_rows"),
        N.count_if(req.isNull() | pick.isNull()).alias("n_null_times"),
        N.count_if(req.isNotNull() & pick.isNotNull() & (pick <= req)).alias("n_bad_order"),
        N.count_if((pick > req) & ~gap.between(lo_us, hi_us)).alias("n_gap_out"),
        N.count_if((F.col("trip_miles") == 0) | (F.col("trip_time") == 0)).alias("n_zero_trip"),
        N.count_if(F.col("driver_pay") <= 0).alias("n_nonpos_pay"),
        N.count_if(F.col("base_passenger_fare") <= 0).alias("n_nonpos_fare"),
        N.count_if(~F.col("PULocationID").between(1, top)
                   | ~F.col("DOLocationID").between(1, top)).alias("n_out_city"),
        N.count_if(~clean("shared_request_flag") | ~clean("shared_match_flag"))
        .alias("n_unclean_flags"))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, rows failing each validity check the analyses rely on."""
    return trip_quality_report_from(S.read_trips(spark, tables_dir))


def duplicate_trip_rows_from(trips: DataFrame) -> DataFrame:
    """Exact repeats per file: rows are grouped on every column (NULL equals NULL).

    Map-side partial aggregation collapses repeats before the shuffle, so a
    row repeated millions of times costs one cell.
    """
    groups = trips.groupBy(*trips.columns).agg(_n("_copies"))
    return groups.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("n_rows"), _n("n_distinct"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        N.count_if(F.col("_copies") > 1).alias("n_groups"))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, rows that exactly repeat another row of the same file (nothing removed)."""
    return duplicate_trip_rows_from(S.read_trips(spark, tables_dir))


def schema_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema drift across delivered files as one long table (section, file, item, value).

    Sections: absent columns per file, type differences, canonical-schema
    differences, rows per file, and daily pickup volume in the drift month.
    """
    fc = _file_columns(spark, tables_dir)
    presence = schema_presence_matrix(spark, tables_dir).where(~F.col("present")).select(
        F.lit("absent_column").alias("section"), "file_name", F.col("column_name").alias("item"),
        F.lit(None).cast("string").alias("value"))
    types = schema_type_differences_from(fc).select(
        F.lit("type_difference").alias("section"), "file_name",
        F.col("column_name").alias("item"), F.col("column_type").alias("value"))
    canon = canonical_schema_check(spark, tables_dir).select(
        F.concat(F.lit("canonical_"), F.col("status")).alias("section"), "file_name",
        F.col("column_name").alias("item"), F.col("file_type").alias("value"))
    rows = file_row_counts(spark, tables_dir).select(
        F.lit("rows").alias("section"), "file_name", F.col("data_month").alias("item"),
        F.col("n_rows").cast("string").alias("value"))
    daily = daily_volume_month(spark, tables_dir).select(
        F.lit("daily_volume").alias("section"), F.lit(DEFAULT_VOLUME_FILE).alias("file_name"),
        F.col("dt").cast("string").alias("item"), F.col("n").cast("string").alias("value"))
    return (presence.unionByName(types).unionByName(canon).unionByName(rows)
            .unionByName(daily))


# ----------------------------------------------------------------- SQL ---
# DuckDB SQL stating each audit result over the raw tables (default
# parameters); the tests compare the DataFrame code against it. The combined
# one-file and drift audits have no fixed output and no entry here.

_FILE = f"source_file = '{DEFAULT_AUDIT_FILE}'"
_LAT = "date_diff('microsecond', request_datetime, pickup_datetime) / 1e6"
_SEARCH = "date_diff('microsecond', request_datetime, on_scene_datetime) / 1e6"

SCHEMA_DESCRIBE_SQL = f"""SELECT ordinal, column_name, column_type FROM file_columns
WHERE file_name = '{DEFAULT_AUDIT_FILE}'"""

ROW_COUNT_SQL = f"SELECT count(*) AS n_rows FROM trip_records WHERE {_FILE}"

LICENSE_SHARE_SQL = f"""WITH per AS (
  SELECT hvfhs_license_num, count(*) AS trips FROM trip_records WHERE {_FILE} GROUP BY 1)
SELECT hvfhs_license_num, coalesce(l.brand, hvfhs_license_num) AS brand, trips,
       round(100.0::DOUBLE * trips / sum(trips) OVER () * 100.0::DOUBLE) / 100.0::DOUBLE AS pct
FROM per LEFT JOIN licensees l ON per.hvfhs_license_num = l.license_num"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, round(100.0::DOUBLE * sum(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END)"
    f" / NULLIF(count(*), 0) * 1000.0::DOUBLE) / 1000.0::DOUBLE AS null_pct "
    f"FROM trip_records WHERE {_FILE}"
    for f in NULL_PROFILE_FIELDS)


def _percentiles_sql(x: str, cond: str) -> str:
    kept = f"SELECT {x} AS x FROM trip_records WHERE {_FILE} AND {cond}"
    return "\nUNION ALL\n".join(
        f"SELECT {p} AS p, quantile_cont(x, {p / 100.0}) AS value FROM ({kept})"
        for p in LATENCY_PERCENTILES)


DISPATCH_LATENCY_PERCENTILES_SQL = _percentiles_sql(
    _LAT, f"request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL "
          f"AND pickup_datetime > request_datetime AND {_LAT} < 7200")

SEARCH_LATENCY_PERCENTILES_SQL = _percentiles_sql(
    _SEARCH, f"request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL "
             f"AND on_scene_datetime > request_datetime AND {_SEARCH} < 7200")

LATENCY_CDF_SQL = f"""WITH kept AS (
  SELECT hvfhs_license_num, {_LAT} AS lat FROM trip_records
  WHERE {_FILE} AND hvfhs_license_num IN ('HV0103', 'HV0105')
    AND request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
    AND pickup_datetime > request_datetime AND {_LAT} BETWEEN 0 AND 1800),
counts AS (SELECT hvfhs_license_num, lat AS lat_s, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT hvfhs_license_num, lat_s, n,
       CAST(sum(n) OVER (PARTITION BY hvfhs_license_num ORDER BY lat_s
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
       / CAST(sum(n) OVER (PARTITION BY hvfhs_license_num) AS DOUBLE) AS cum_share
FROM counts"""

LATENCY_BY_HOUR_SQL = f"""WITH kept AS (
  SELECT CAST(hour(request_datetime) AS INTEGER) AS hr, {_LAT} AS lat FROM trip_records
  WHERE {_FILE} AND request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
    AND pickup_datetime > request_datetime AND {_LAT} BETWEEN 0 AND 3600)
SELECT hr, count(*) AS n, quantile_cont(lat, 0.5) AS p50, quantile_cont(lat, 0.9) AS p90
FROM kept GROUP BY hr"""

DEMAND_BY_HOUR_SQL = f"""SELECT CAST(hour(request_datetime) AS INTEGER) AS hr, count(*) AS trips
FROM trip_records WHERE {_FILE} AND request_datetime IS NOT NULL GROUP BY 1"""

DRIVER_PAY_HISTOGRAM_SQL = f"""WITH kept AS (
  SELECT driver_pay AS x FROM trip_records
  WHERE {_FILE} AND driver_pay BETWEEN 0.0::DOUBLE AND 100.0::DOUBLE),
frame AS (SELECT min(x) AS lo, (max(x) - min(x)) / 80.0::DOUBLE AS w, count(*) AS total FROM kept),
binned AS (
  SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((x - lo) / w) + 1, 80) END AS INTEGER)
           AS bin, lo, w, total
  FROM kept, frame)
SELECT bin, lo + CAST(bin - 1 AS DOUBLE) * w AS bin_lo, count(*) AS n,
       count(*) / (CAST(total AS DOUBLE) * NULLIF(w, 0)) AS density
FROM binned GROUP BY bin, lo, w, total"""

ZONE_LOOKUP_PROFILE_SQL = """SELECT 'Borough' AS dimension, Borough AS value, count(*) AS n
FROM zone_lookup GROUP BY Borough
UNION ALL
SELECT 'service_zone' AS dimension, service_zone AS value, count(*) AS n
FROM zone_lookup GROUP BY service_zone"""

SCHEMA_PRESENCE_MATRIX_SQL = """WITH names AS (SELECT DISTINCT column_name FROM file_columns),
files AS (SELECT DISTINCT file_name FROM file_columns),
have AS (SELECT DISTINCT column_name, file_name FROM file_columns)
SELECT n.column_name, f.file_name, h.file_name IS NOT NULL AS present
FROM names n CROSS JOIN files f
LEFT JOIN have h ON h.column_name = n.column_name AND h.file_name = f.file_name"""

SCHEMA_TYPE_DIFFERENCES_SQL = """WITH fc AS (SELECT DISTINCT file_name, column_name, column_type
                                  FROM file_columns),
varying AS (SELECT column_name FROM fc GROUP BY column_name
            HAVING count(DISTINCT column_type) > 1)
SELECT column_name, file_name, column_type FROM fc WHERE column_name IN (SELECT * FROM varying)"""

FILE_ROW_COUNTS_SQL = """WITH counts AS (
  SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file)
SELECT file_name, data_month, file_bytes, coalesce(n, 0) AS n_rows
FROM trip_files LEFT JOIN counts ON trip_files.file_name = counts.source_file"""

LATE_ROW_AUDIT_SQL = """WITH per AS (
  SELECT source_file, strftime(request_datetime, '%Y-%m') AS request_month, count(*) AS n
  FROM trip_records GROUP BY 1, 2)
SELECT source_file AS file_name, data_month, request_month, n,
       100.0::DOUBLE * n / sum(n) OVER (PARTITION BY source_file) AS pct_of_file,
       coalesce(request_month <> data_month, TRUE) AS outside_month
FROM per LEFT JOIN trip_files ON per.source_file = trip_files.file_name"""

LICENCE_MONTH_MIX_SQL = """WITH by_month AS (
  SELECT f.data_month, t.hvfhs_license_num, count(*) AS trips
  FROM trip_records t LEFT JOIN trip_files f ON t.source_file = f.file_name
  GROUP BY 1, 2)
SELECT data_month, hvfhs_license_num, coalesce(l.brand, hvfhs_license_num) AS brand, trips,
       100.0::DOUBLE * trips / sum(trips) OVER (PARTITION BY data_month) AS pct_of_month
FROM by_month LEFT JOIN licensees l ON by_month.hvfhs_license_num = l.license_num"""

DAILY_VOLUME_MONTH_SQL = f"""SELECT CAST(pickup_datetime AS DATE) AS dt, count(*) AS n
FROM trip_records
WHERE source_file = '{DEFAULT_VOLUME_FILE}'
  AND pickup_datetime BETWEEN TIMESTAMP '{DEFAULT_VOLUME_RANGE[0]}'
                          AND TIMESTAMP '{DEFAULT_VOLUME_RANGE[1]}'
GROUP BY 1"""

TRIP_QUALITY_REPORT_SQL = """SELECT source_file, count(*) AS n_rows,
  CAST(sum(CASE WHEN request_datetime IS NULL OR pickup_datetime IS NULL THEN 1 ELSE 0 END)
       AS BIGINT) AS n_null_times,
  CAST(sum(CASE WHEN pickup_datetime <= request_datetime THEN 1 ELSE 0 END) AS BIGINT)
    AS n_bad_order,
  CAST(sum(CASE WHEN pickup_datetime > request_datetime
                 AND date_diff('microsecond', request_datetime, pickup_datetime)
                     NOT BETWEEN 30000000 AND 3600000000 THEN 1 ELSE 0 END) AS BIGINT)
    AS n_gap_out,
  CAST(sum(CASE WHEN trip_miles = 0 OR trip_time = 0 THEN 1 ELSE 0 END) AS BIGINT)
    AS n_zero_trip,
  CAST(sum(CASE WHEN driver_pay <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_nonpos_pay,
  CAST(sum(CASE WHEN base_passenger_fare <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_nonpos_fare,
  CAST(sum(CASE WHEN PULocationID NOT BETWEEN 1 AND 263 OR DOLocationID NOT BETWEEN 1 AND 263
           THEN 1 ELSE 0 END) AS BIGINT) AS n_out_city,
  CAST(sum(CASE WHEN coalesce(shared_request_flag IN ('N', 'Y'), false)
                 AND coalesce(shared_match_flag IN ('N', 'Y'), false) THEN 0 ELSE 1 END)
       AS BIGINT) AS n_unclean_flags
FROM trip_records GROUP BY source_file"""

_ALL_TRIP_COLUMNS = ", ".join(S.RAW_TRIP_COLUMNS + ["source_file"])

DUPLICATE_TRIP_ROWS_SQL = f"""WITH groups AS (
  SELECT source_file, count(*) AS copies FROM trip_records GROUP BY {_ALL_TRIP_COLUMNS})
SELECT source_file, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN copies > 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_groups
FROM groups GROUP BY source_file"""

_CANON_VALUES = ", ".join(f"('{n}', '{t}')" for n, t in S.CANONICAL_PHYSICAL)

CANONICAL_SCHEMA_CHECK_SQL = f"""WITH canon(column_name, canon_type) AS (VALUES {_CANON_VALUES}),
fc AS (SELECT DISTINCT file_name, column_name, column_type FROM file_columns),
present AS (
  SELECT fc.file_name, fc.column_name,
         CASE WHEN c.canon_type IS NULL THEN 'extra'
              WHEN fc.column_type = c.canon_type THEN NULL
              WHEN fc.column_type = 'INTEGER' AND c.canon_type = 'BIGINT' THEN 'widened'
              ELSE 'conflict' END AS status,
         fc.column_type AS file_type
  FROM fc LEFT JOIN canon c ON fc.column_name = c.column_name),
missing AS (
  SELECT f.file_name, c.column_name, 'missing' AS status, CAST(NULL AS VARCHAR) AS file_type
  FROM (SELECT DISTINCT file_name FROM trip_files) f CROSS JOIN canon c
  WHERE NOT EXISTS (SELECT 1 FROM fc WHERE fc.file_name = f.file_name
                                         AND fc.column_name = c.column_name))
SELECT file_name, column_name, status, file_type FROM present WHERE status IS NOT NULL
UNION ALL
SELECT file_name, column_name, status, file_type FROM missing"""
