"""Canonical schemas and readers for the trip tables.

Every monthly delivery is read under one explicit schema: columns a file
lacks come back NULL, narrower integer zone ids are widened to BIGINT, and no
schema is inferred or merged at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 25 raw trip columns in delivery order, with the widest type any file uses.
RAW_TRIP_FIELDS = [
    ("hvfhs_license_num", T.StringType()),
    ("dispatching_base_num", T.StringType()),
    ("originating_base_num", T.StringType()),
    ("request_datetime", T.TimestampNTZType()),
    ("on_scene_datetime", T.TimestampNTZType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("trip_miles", T.DoubleType()),
    ("trip_time", T.LongType()),
    ("base_passenger_fare", T.DoubleType()),
    ("tolls", T.DoubleType()),
    ("bcf", T.DoubleType()),
    ("sales_tax", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("tips", T.DoubleType()),
    ("driver_pay", T.DoubleType()),
    ("shared_request_flag", T.StringType()),
    ("shared_match_flag", T.StringType()),
    ("access_a_ride_flag", T.StringType()),
    ("wav_request_flag", T.StringType()),
    ("wav_match_flag", T.StringType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]

TRIP_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in RAW_TRIP_FIELDS]
    + [T.StructField("source_file", T.StringType(), True)]
)

# Physical type names the delivered files use, per Spark type of the canonical schema.
PHYSICAL_TYPE_NAMES = {
    T.StringType(): "VARCHAR",
    T.TimestampNTZType(): "TIMESTAMP",
    T.LongType(): "BIGINT",
    T.DoubleType(): "DOUBLE",
}
CANONICAL_PHYSICAL = [(name, PHYSICAL_TYPE_NAMES[dtype]) for name, dtype in RAW_TRIP_FIELDS]

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])
RULE_ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("zone_class", T.StringType()),
])
LICENSEES_SCHEMA = T.StructType([
    T.StructField("license_num", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("studied", T.BooleanType()),
])
TRIP_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("data_month", T.StringType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("row_groups", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
FILE_COLUMNS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_type", T.StringType()),
])

SCHEMAS = {
    "trip_records": TRIP_SCHEMA,
    "zone_lookup": ZONE_LOOKUP_SCHEMA,
    "rule_zones": RULE_ZONES_SCHEMA,
    "licensees": LICENSEES_SCHEMA,
    "trip_files": TRIP_FILES_SCHEMA,
    "file_columns": FILE_COLUMNS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered trip rows, one canonical schema, ``source_file`` kept."""
    return read_table(spark, tables_dir, "trip_records")


def trips_of_file(spark: SparkSession, tables_dir: str, file_name: str) -> DataFrame:
    """Rows of one delivered monthly file (late and repeated rows included).

    The equality on ``source_file`` is pushed to the parquet scan.
    """
    return read_trips(spark, tables_dir).where(F.col("source_file") == F.lit(file_name))


def month_list(first: str, last: str) -> list[str]:
    """Months 'YYYY-MM' from ``first`` to ``last`` inclusive."""
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def delivered_files(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    """(file_name, data_month) of every delivered monthly file.

    The delivery inventory has one row per monthly file, so bringing it to
    the driver is bounded by the number of files, not by the data.
    """
    rows = (read_table(spark, tables_dir, "trip_files")
            .select("file_name", "data_month").collect())
    return [(r.file_name, r.data_month) for r in rows]


def files_for_months(spark: SparkSession, tables_dir: str, first: str, last: str) -> list[str]:
    """Names of delivered files whose data month lies in [first, last]."""
    wanted = set(month_list(first, last))
    return sorted(name for name, month in delivered_files(spark, tables_dir) if month in wanted)


def trips_of_files(spark: SparkSession, tables_dir: str, files: list[str]) -> DataFrame:
    """Trip rows whose ``source_file`` is one of ``files`` (an IN filter pushed to the scan)."""
    return read_trips(spark, tables_dir).where(F.col("source_file").isin(list(files)))
