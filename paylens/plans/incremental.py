"""Incremental upkeep as monthly files land: the recent panel and the bunching series.

Storage is append-only. Applying a delivered file writes its rows into a new
batch directory ``source_month=M/source_file=F/batch=B`` and then appends
one row to a delivery log naming batch B as the current content of F.
Readers take, per file, the batch of its latest log row, so

* a re-delivered file replaces its earlier rows (the old batch is no longer
  current) and is never counted twice;
* a run stopped before its log row is written simply redoes that file on
  restart; the half-written batch is never current;
* nothing is deleted: superseded batches stay as history.

The log holds one row per applied delivery (a few dozen a year), so reading
it to the driver is bounded by the number of deliveries, not by the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.plans import panels as P
from paylens.plans.reports_recent import (MONTHLY_MODAL_BUNCHING_SQL, MONTHLY_SERIES_COLUMNS,
                                          monthly_modal_bunching_from)
from paylens.plans.audit import canonical_schema_check, SchemaConflict
from paylens.rules import STUDY, Study
from paylens.session import list_matching, new_work_folder, output_complete, path_exists
from paylens.sources import tables as S

LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("batch", T.StringType()),
    T.StructField("months", T.ArrayType(T.StringType())),
    T.StructField("series_version", T.StringType()),
    T.StructField("applied_at", T.TimestampNTZType()),
    T.StructField("sequence", T.LongType()),
])


LogRow = Row(*LOG_SCHEMA.fieldNames())


class DeliveryStore:
    """An append-only, month-partitioned store of per-file batches plus its delivery log.

    ``schema`` is the row layout (including ``source_month``); the store is
    always read with it, so partition values are never type-inferred.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.log_path = f"{self.root}/log"
        self.read_schema = T.StructType(
            list(schema.fields) + [T.StructField("source_file", T.StringType()),
                                   T.StructField("batch", T.StringType())])
        self._log: list | None = None

    def data(self, months: list[str] | None = None) -> DataFrame:
        """Stored rows of every batch; with ``months``, only those month directories are listed."""
        reader = self.spark.read.schema(self.read_schema)
        if months is None:
            return reader.parquet(self.data_path)
        dirs = [f"{self.data_path}/source_month={m}" for m in months]
        dirs = [d for d in dirs if path_exists(self.spark, d)]
        if not dirs:
            return self.spark.createDataFrame([], self.read_schema)
        return reader.option("basePath", self.data_path).parquet(*dirs)

    def log(self) -> list:
        """All log rows in application order (empty before the first delivery).

        The log is append-only and this store is its only writer, so it is read
        from storage once per store and then kept current by ``append_log``. Rows are
        numbered, as clocks may be set back or differ between machines.
        """
        if self._log is None:
            if output_complete(self.spark, self.log_path):
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
                self._log = sorted(rows, key=lambda r: r.sequence)
            else:
                self._log = []
        return list(self._log)

    def current(self) -> dict[str, object]:
        """file_name -> its latest log row."""
        latest = {}
        for row in self.log():
            latest[row.file_name] = row
        return latest

    def write_batch(self, rows: DataFrame, file_name: str) -> tuple[str, list[str]]:
        """Write one file's rows as a new batch; return the batch id and the months it holds."""
        batch = "b" + uuid.uuid4().hex[:16]
        tagged = rows.withColumn("source_file", F.lit(file_name)).withColumn("batch", F.lit(batch))
        (tagged.write.mode("append").option("compression", "zstd")
         .partitionBy("source_month", "source_file", "batch").parquet(self.data_path))
        # The batch id is unique, so its partition directories name exactly its months.
        found = list_matching(self.spark,
                              f"{self.data_path}/source_month=*/source_file=*/batch={batch}")
        months = {unquote(p.split("/source_month=")[1].split("/")[0]) for p in found}
        return batch, sorted(months)

    def append_log(self, file_name: str, landed_at, batch: str, months: list[str],
                   series_version: str | None = None) -> None:
        row = (file_name, landed_at, batch, months, series_version, dt.datetime.now(), len(self.log()))
        logged = self.spark.createDataFrame([row], LOG_SCHEMA)
        logged.coalesce(1).write.mode("append").parquet(self.log_path)
        if self._log is not None:
            self._log.append(LogRow(*row))

    def rows(self, months: list[str] | None = None) -> DataFrame | None:
        """Rows of the current batch of every file, optionally of some months only.

        Batches are partition directories, so superseded ones are not read at all.
        """
        current = self.current()
        if not current:
            return None
        return self.batches([r.batch for r in current.values()], months)

    def batches(self, batches: list[str], months: list[str] | None = None) -> DataFrame:
        """Rows of these batches only; batch ids are unique across files."""
        return self.data(None if months is None else list(months)).where(F.col("batch").isin(batches))


def _landed_files(spark: SparkSession, tables_dir: str, first: str, last: str) -> list:
    """Delivered files with data month in [first, last], in landing order (one row per file)."""
    wanted = set(S.month_list(first, last))
    rows = (S.read_table(spark, tables_dir, "trip_files")
            .select("file_name", "data_month", "landed_at").collect())
    return sorted((r for r in rows if r.data_month in wanted),
                  key=lambda r: (r.landed_at, r.file_name))


def schema_conflicts(spark: SparkSession, tables_dir: str) -> dict[str, tuple[str, str]]:
    """file name -> (column, stored type) of its first conflict with the canonical schema.

    Read from the delivery metadata (a few dozen columns per file), so one
    small job serves every file of a run.
    """
    rows = (canonical_schema_check(spark, tables_dir).where(F.col("status") == "conflict")
            .select("file_name", "column_name", "file_type").collect())
    found: dict[str, tuple[str, str]] = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.column_name)):
        found.setdefault(r.file_name, (r.column_name, r.file_type))
    return found


def _check_file_schema(spark: SparkSession, tables_dir: str, file_name: str,
                       conflicts: dict[str, tuple[str, str]] | None = None) -> None:
    if conflicts is None:
        conflicts = schema_conflicts(spark, tables_dir)
    if file_name in conflicts:
        column, stored = conflicts[file_name]
        raise SchemaConflict(f"{file_name}: column {column} stored as {stored}")


def _no_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.TRIP_SCHEMA)


def recent_panel_schema(spark: SparkSession) -> T.StructType:
    """Row layout of the recent panel (the ingest columns)."""
    return P.ingest_from_trips(_no_trips(spark)).schema


def unified_schema(spark: SparkSession) -> T.StructType:
    """Row layout of the unified panel."""
    return P.unified_from_trips(_no_trips(spark), _no_zones(spark)).schema


def _no_zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.RULE_ZONES_SCHEMA)


# ------------------------------------------------------- recent panel ---

def apply_recent_file(spark: SparkSession, tables_dir: str, store: DeliveryStore,
                      file_name: str, landed_at, study: Study = STUDY,
                      conflicts: dict[str, tuple[str, str]] | None = None) -> bool:
    """Add (or replace) one delivered 2025-26 file in the panel store. False if already applied.

    ``conflicts`` is the run's ``schema_conflicts``; without it the file's schema is checked
    on its own.
    """
    done = store.current().get(file_name)
    if done is not None and done.landed_at == landed_at:
        return False
    _check_file_schema(spark, tables_dir, file_name, conflicts)
    rows = P.ingest_from_trips(S.trips_of_file(spark, tables_dir, file_name), study)
    batch, months = store.write_batch(rows, file_name)
    store.append_log(file_name, landed_at, batch, months)
    return True


def read_recent_panel(store: DeliveryStore) -> DataFrame:
    """The panel as the store holds it now, in the ingest column layout."""
    return store.rows().select(*P.INGEST_COLUMNS)


def append_month_partition(spark: SparkSession, tables_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Apply every delivered 2025-26 file in landing order and return the resulting panel.

    Each application checks the file's schema, writes the file's rows as a
    new batch and makes it current; re-applying a file replaces its rows.
    """
    store = DeliveryStore(spark, store_root or new_work_folder(spark, "recent-panel"),
                          recent_panel_schema(spark))
    conflicts = schema_conflicts(spark, tables_dir)
    for f in _landed_files(spark, tables_dir, STUDY.first_recent_month, STUDY.last_recent_month):
        apply_recent_file(spark, tables_dir, store, f.file_name, f.landed_at, conflicts=conflicts)
    return read_recent_panel(store)


# ------------------------------------------------------ bunching series ---

def unified_rows_of_file(spark: SparkSession, tables_dir: str, file_name: str, data_month: str,
                         rule_zones: DataFrame, study: Study = STUDY) -> DataFrame:
    """Unified-panel rows contributed by one delivered file (2024 or 2025-26)."""
    trips = S.trips_of_file(spark, tables_dir, file_name)
    is_2024 = study.first_2024_month <= data_month <= study.last_2024_month
    return P.unified_from_trips(trips, rule_zones, study, part="2024" if is_2024 else "recent")


SERIES_SCHEMA = T.StructType([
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


class BunchingSeries:
    """The stored monthly bunching series kept current as files land."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = DeliveryStore(spark, f"{self.root}/unified", unified_schema(spark))
        self.series_root = f"{self.root}/series"

    def series(self) -> DataFrame:
        """The current series (empty before the first file)."""
        versions = [r.series_version for r in self.store.log() if r.series_version]
        if not versions:
            return self.spark.createDataFrame([], SERIES_SCHEMA)
        return self.spark.read.schema(SERIES_SCHEMA).parquet(
            f"{self.series_root}/v={versions[-1]}")

    def apply(self, tables_dir: str, file_name: str, data_month: str, landed_at,
              rule_zones: DataFrame, conflicts: dict[str, tuple[str, str]] | None = None) -> bool:
        """Fold one landed file into the series; False when it was already applied.

        A file whose schema conflicts with the canonical one stops the run before anything is
        written; ``conflicts`` is the run's ``schema_conflicts``.
        """
        before = self.store.current().get(file_name)
        if before is not None and before.landed_at == landed_at:
            return False
        _check_file_schema(self.spark, tables_dir, file_name, conflicts)
        rows = unified_rows_of_file(self.spark, tables_dir, file_name, data_month, rule_zones)
        batch, months = self.store.write_batch(rows, file_name)
        touched = sorted(set(months) | set(before.months if before is not None else []))
        # The new batch becomes visible to the recomputation before the log makes it current.
        pairs = {f: r.batch for f, r in self.store.current().items()}
        pairs[file_name] = batch
        recomputed = self._recompute(touched, pairs)
        kept = self.series().where(~F.col("month").isin(touched)) if touched else self.series()
        version = uuid.uuid4().hex[:16]
        (kept.unionByName(recomputed).repartition(1).write.mode("errorifexists")
         .parquet(f"{self.series_root}/v={version}"))
        self.store.append_log(file_name, landed_at, batch, months, version)
        return True

    def _recompute(self, months: list[str], pairs: dict[str, str]) -> DataFrame:
        if not months:
            return self.spark.createDataFrame([], SERIES_SCHEMA)
        data = self.store.batches([*pairs.values()], months)
        out = monthly_modal_bunching_from(data.select(*P.UNIFIED_COLUMNS))
        return out.select(*[F.col(f.name).cast(f.dataType) for f in SERIES_SCHEMA.fields])


def bunching_series_upsert(spark: SparkSession, tables_dir: str,
                           root: str | None = None) -> DataFrame:
    """Land every delivered file in order, upserting the touched months of the series each time.

    Returns the stored series after the last file; it equals the monthly
    modal-bunching series computed over all files at once.
    """
    series = BunchingSeries(spark, root or new_work_folder(spark, "bunching-series"))
    rule_zones = S.read_table(spark, tables_dir, "rule_zones")
    files = _landed_files(spark, tables_dir, STUDY.first_2024_month, STUDY.last_recent_month)
    conflicts = schema_conflicts(spark, tables_dir)
    for f in files:
        series.apply(tables_dir, f.file_name, f.data_month, f.landed_at, rule_zones, conflicts)
    return series.series().select(*MONTHLY_SERIES_COLUMNS)


# ----------------------------------------------------------------- SQL ---
# After every delivery has been applied, both stores hold exactly what the
# one-shot queries compute, so the one-shot SQL states their final result.

APPEND_MONTH_PARTITION_SQL = P.INGEST_TRIP_MONTHS_SQL
BUNCHING_SERIES_UPSERT_SQL = (
    f"SELECT {', '.join(MONTHLY_SERIES_COLUMNS)} FROM ({MONTHLY_MODAL_BUNCHING_SQL})")
