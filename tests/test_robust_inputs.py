"""Large tables, conflicting files, undetermined fits and clocks that are set back."""
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from paylens.operators.histograms import fixed_bin_density
from paylens.operators.quantiles import grouped_quantiles
from paylens.operators.regression import ols_two_regressors
from paylens.plans import audit, incremental as I, panels as P
from paylens.sources import sinks, tables as S
from paylens.streaming import month_totals as M


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _copy_tables(spark, scratch, names, change=lambda name, df: df):
    for name in names:
        change(name, S.read_table(spark, tables_dir("sf0.001"), name)).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_stream_reads_a_table_of_part_files_and_resumes_between_them(spark, scratch):
    trips = S.read_trips(spark, tables_dir("sf0.001")).limit(900).repartition(3)
    trips.write.parquet(f"{scratch}/in/trip_records.parquet")
    expected = _rows(M.month_totals(trips).select(*M.TOTALS_SCHEMA.fieldNames()))
    query = M.start_month_totals(spark, f"{scratch}/in", "trip_records*.parquet", f"{scratch}/out", 1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    once = _rows(spark.read.parquet(f"{scratch}/in/trip_records.parquet").groupBy().count())
    assert once == [(900,)]
    more = trips.limit(50)
    more.write.mode("append").parquet(f"{scratch}/in/trip_records.parquet")
    M.start_month_totals(spark, f"{scratch}/in", "trip_records*.parquet", f"{scratch}/out", 1).awaitTermination()
    after = M.latest_totals(spark, f"{scratch}/out").agg(F.sum("n_trips")).first()[0]
    assert after == sum(r[2] for r in expected) + more.filter("pickup_datetime IS NOT NULL").count()


def test_every_ingest_stops_at_a_conflicting_column(spark, scratch):
    def conflict(name, df):
        if name != "file_columns":
            return df
        wrong = (F.col("column_name") == "driver_pay") & F.col("file_name").contains("2025-03")
        return df.withColumn("column_type", F.when(wrong, "VARCHAR").otherwise(F.col("column_type")))

    tables = _copy_tables(spark, scratch, ["file_columns", "trip_files", "trip_records", "rule_zones"], conflict)
    with pytest.raises(audit.SchemaConflict, match="2025-03.*driver_pay"):
        P.ingest_trip_months(spark, tables)
    series = I.BunchingSeries(spark, f"{scratch}/series")
    name = next(f.file_name for f in S.read_table(spark, tables, "trip_files").collect() if "2025-03" in f.file_name)
    with pytest.raises(audit.SchemaConflict, match="driver_pay"):
        series.apply(tables, name, "2025-03", None, S.read_table(spark, tables, "rule_zones"))
    assert not os.path.exists(f"{scratch}/series")


def test_rates_that_the_rows_do_not_fix_are_null(spark):
    rows = [("one", 17.3, 3.1, 14.7), ("line", 1.1, 0.1, 0.3), ("line", 7.7, 0.7, 2.1), ("line", 3.3, 0.3, 0.9),
            ("plane", 1.5, 1.0, 1.0), ("plane", 2.5, 2.0, 1.0), ("plane", 2.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, p double, m double, t double")
    got = {r.g: (r.b1, r.b2) for r in ols_two_regressors(df, ["g"], F.col("p"), F.col("m"), F.col("t")).collect()}
    assert got["one"] == got["line"] == (None, None)
    assert got["plane"] == pytest.approx((1.0, 0.5))


def test_histogram_without_keys_has_no_cartesian_product(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        out = fixed_bin_density(spark.range(100).select(F.col("id").cast("double").alias("v")), [], "v", 10)
        assert "CartesianProduct" not in out._jdf.queryExecution().toString()
        assert [r.n for r in out.orderBy("bin").collect()] == [10] * 10
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40, 400])
def test_quantiles_of_any_group_size(spark, size):
    values = [float((37 * k) % 101) for k in range(size)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    probs = {"a": 0.0, "b": 0.05, "c": 0.5, "d": 0.9, "e": 1.0}
    got = grouped_quantiles(df, ["g"], "v", probs, accuracy=100).first()
    ranked = sorted(values)
    for name, q in probs.items():
        h = q * (size - 1)
        low = int(h)
        high = min(low + 1, size - 1)
        assert got[name] == pytest.approx(ranked[low] + (h - low) * (ranked[high] - ranked[low]))


def test_delivery_order_survives_a_clock_that_is_set_back(spark, scratch, monkeypatch):
    import datetime as dt

    schema = I.recent_panel_schema(spark)
    clock = iter([dt.datetime(2025, 11, 2, 1, 59), dt.datetime(2025, 11, 2, 1, 1)])
    monkeypatch.setattr(I, "dt", SimpleNamespace(datetime=SimpleNamespace(now=lambda: next(clock))))
    store = I.DeliveryStore(spark, scratch, schema)
    store.append_log("f", None, "old", ["2025-10"])
    store.append_log("f", None, "new", ["2025-10"])
    assert I.DeliveryStore(spark, scratch, schema).current()["f"].batch == "new"


def test_superseded_batches_are_not_read(spark, scratch):
    trips = S.read_trips(spark, tables_dir("sf0.001")).filter("source_file LIKE '%2025-03%'")
    store = I.DeliveryStore(spark, scratch, I.recent_panel_schema(spark))
    for _ in range(2):
        batch, months = store.write_batch(P.ingest_from_trips(trips), "f")
        store.append_log("f", None, batch, months)
    files = {r[0] for r in store.rows().select(F.input_file_name()).distinct().collect()}
    assert files and all(f"batch={batch}" in f for f in files)


def test_report_files_are_sorted(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 9), ("b", 1)], "k string, n int").repartition(3)
    sinks.write_single_csv(df, f"{scratch}/r.csv")
    assert [tuple(r) for r in spark.read.option("header", True).csv(f"{scratch}/r.csv").collect()] == [("a", "9"), ("b", "1"), ("b", "2")]
