"""Re-delivery, restart and drift behaviour of the incremental, streaming and stage jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from paylens.plans import incremental as I
from paylens.plans import panels as P
from paylens.plans import stages
from paylens.sources import tables as S
from paylens.streaming import month_totals as M


def _sorted_rows(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def test_redelivery_replaces_and_restart_does_not_double(spark, scratch):
    tables = tables_dir("sf0.001")
    store = I.DeliveryStore(spark, scratch, I.recent_panel_schema(spark))
    files = I._landed_files(spark, tables, "2025-01", "2026-02")
    for f in files:
        I.apply_recent_file(spark, tables, store, f.file_name, f.landed_at)
    expected = _sorted_rows(P.ingest_trip_months(spark, tables))
    assert _sorted_rows(I.read_recent_panel(store)) == expected

    # Applying the same delivery again is a no-op.
    first = files[0]
    assert not I.apply_recent_file(spark, tables, store, first.file_name, first.landed_at)
    # A re-delivery (later landing time) replaces the file's rows instead of adding them.
    later = first.landed_at + dt.timedelta(days=30)
    assert I.apply_recent_file(spark, tables, store, first.file_name, later)
    assert _sorted_rows(I.read_recent_panel(store)) == expected

    # A stop after the batch write but before the log row leaves an orphan batch that is
    # never read; redoing the file does not double it.
    rows = P.ingest_from_trips(S.trips_of_file(spark, tables, files[1].file_name))
    store.write_batch(rows, files[1].file_name)
    assert _sorted_rows(I.read_recent_panel(store)) == expected
    redo = files[1].landed_at + dt.timedelta(days=1)
    I.apply_recent_file(spark, tables, store, files[1].file_name, redo)
    assert _sorted_rows(I.read_recent_panel(store)) == expected


def test_series_upsert_touches_only_months_a_file_feeds(spark, scratch):
    tables = tables_dir("sf0.001")
    series = I.BunchingSeries(spark, scratch)
    rule_zones = S.read_table(spark, tables, "rule_zones")
    files = I._landed_files(spark, tables, "2024-01", "2026-02")
    for f in files[:3]:
        series.apply(tables, f.file_name, f.data_month, f.landed_at, rule_zones)
    before = {(r.month, r.platform): tuple(r) for r in series.series().collect()}
    f = files[3]
    series.apply(tables, f.file_name, f.data_month, f.landed_at, rule_zones)
    touched = set(series.store.current()[f.file_name].months)
    after = {(r.month, r.platform): tuple(r) for r in series.series().collect()}
    for key, row in before.items():
        if key[0] not in touched:
            assert after[key] == row
    assert touched <= {k[0] for k in after}


def test_stream_restart_neither_loses_nor_doubles(spark, scratch):
    tables = tables_dir("sf0.001")
    q = M.start_month_totals(spark, tables, "trip_records*.parquet", scratch)
    q.awaitTermination()
    first = _sorted_rows(M.latest_totals(spark, scratch))
    # Restarting on the same checkpoint finds no new file and keeps the totals.
    q = M.start_month_totals(spark, tables, "trip_records*.parquet", scratch)
    q.awaitTermination()
    assert _sorted_rows(M.latest_totals(spark, scratch)) == first
    batch = M.month_totals(S.read_trips(spark, tables))
    assert _sorted_rows(batch.select(*[f.name for f in M.TOTALS_SCHEMA.fields])) == first


def test_canonical_read_of_drifted_files(spark, scratch):
    # Two small files made up for the test: one without the fee column and with
    # 32-bit zone ids, one with every canonical column.
    old = spark.createDataFrame([("HV0103", 5, 7)], "hvfhs_license_num string, "
                                "PULocationID int, DOLocationID int")
    new = spark.createDataFrame([("HV0105", 2**40, 3, 1.5)], "hvfhs_license_num string, "
                                "PULocationID long, DOLocationID long, cbd_congestion_fee double")
    old.write.parquet(os.path.join(scratch, "a"))
    new.write.parquet(os.path.join(scratch, "b"))
    df = spark.read.schema(S.TRIP_SCHEMA).parquet(os.path.join(scratch, "a"),
                                                   os.path.join(scratch, "b"))
    rows = {r.hvfhs_license_num: r for r in df.collect()}
    assert rows["HV0103"].PULocationID == 5 and rows["HV0103"].cbd_congestion_fee is None
    assert rows["HV0105"].PULocationID == 2**40 and rows["HV0105"].cbd_congestion_fee == 1.5
    assert dict(df.dtypes)["PULocationID"] == "bigint"


def test_missing_expected_month_stops_ingest(spark, scratch):
    tables = tables_dir("sf0.001")
    for name in ("trip_records", "rule_zones"):
        os.symlink(S.table_path(tables, name), S.table_path(scratch, name))
    files = S.read_table(spark, tables, "trip_files").where(F.col("data_month") != "2025-07")
    files.write.parquet(S.table_path(scratch, "trip_files"))
    with pytest.raises(P.MissingMonthlyFiles, match="2025-07"):
        P.ingest_trip_months(spark, scratch)


def test_conflicting_file_schema_stops_before_writing(spark, scratch):
    tables = tables_dir("sf0.001")
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for name in ("trip_records", "rule_zones", "trip_files"):
        os.symlink(S.table_path(tables, name), S.table_path(root, name))
    files = I._landed_files(spark, tables, "2025-01", "2026-02")
    bad = files[2].file_name
    # Made-up drift for the test: one file declares driver_pay as text.
    cols = S.read_table(spark, tables, "file_columns").withColumn(
        "column_type", F.when((F.col("file_name") == bad) & (F.col("column_name") == "driver_pay"),
                              F.lit("VARCHAR")).otherwise(F.col("column_type")))
    cols.write.parquet(S.table_path(root, "file_columns"))
    assert I.schema_conflicts(spark, root) == {bad: ("driver_pay", "VARCHAR")}

    store = I.DeliveryStore(spark, os.path.join(scratch, "store"), I.recent_panel_schema(spark))
    I.apply_recent_file(spark, root, store, files[0].file_name, files[0].landed_at)
    with pytest.raises(I.SchemaConflict, match="driver_pay"):
        I.apply_recent_file(spark, root, store, bad, files[2].landed_at)
    assert set(store.current()) == {files[0].file_name}
    with pytest.raises(I.SchemaConflict, match=bad):
        I.append_month_partition(spark, root, os.path.join(scratch, "store2"))


def test_stages_run_then_rerun_skips_committed_outputs(spark, scratch):
    tables = tables_dir("sf0.001")
    first = {r.stage: r.rows for r in stages.run_all_stages(spark, tables, scratch).collect()}
    marker = os.path.join(scratch, "base_panel_2024", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = {r.stage: r.rows for r in stages.run_all_stages(spark, tables, scratch).collect()}
    assert again == first
    assert os.path.getmtime(marker) == stamp
    assert first["base_panel_2024"] == P.build_base_panel_2024(spark, tables).count()
