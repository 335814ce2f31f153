"""Edge cases of the numeric and pay-rule column builders, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.functions import numeric as N
from paylens.rules import COUNTERFACTUAL_2024B, RULE_2024, STUDY


def _one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_half_away_from_zero(spark):
    got = _one_col(spark, [1.005, 2.675, -2.5, None], "double",
                   lambda x: N.round_half_away(x, 2))
    assert got[:2] == [1.0, 2.68]
    assert _one_col(spark, [-2.5, 2.5, 0.5], "double", lambda x: N.round_half_away(x, 0)) == \
        [-3.0, 3.0, 1.0]
    assert got[3] is None


def test_cent_bin_edges(spark):
    values = [1.13, 1.14, 1.15, 1.16, 0.90, 1.30, -0.001]
    got = _one_col(spark, values, "double", N.cent_bin)
    assert got == [1.12, 1.13, 1.14, 1.15, 0.90, 1.30, -0.01]


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_latency_rounding_half_even(spark):
    base = _ts("2024-01-01 00:00:00")
    rows = [(base, base + dt.timedelta(seconds=s)) for s in (59.5, 2.5, 3.5, 30.0)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(N.seconds_half_even("a", "b")).collect()]
    assert got == [60, 2, 4, 30]


def test_second_boundaries_versus_elapsed(spark):
    df = spark.createDataFrame([(_ts("2024-01-01 00:00:00.900000"),
                                 _ts("2024-01-01 00:01:00.400000"))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(N.second_boundaries("a", "b").alias("k"),
                    N.seconds_between("a", "b").alias("s")).first()
    assert row.k == 60
    assert row.s == pytest.approx(59.5)


def test_midnights_and_weekday(spark):
    df = spark.createDataFrame([(_ts("2025-06-05 23:00:00"),), (_ts("2025-06-07 01:00:00"),),
                                (_ts("2025-06-06 00:00:00"),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(N.midnights_between("2025-06-06", "t")).collect()] == \
        [-1, 1, 0]
    sunday = spark.createDataFrame([(_ts("2024-01-07 12:00:00"),)], "t timestamp_ntz")
    assert sunday.select(N.weekday_sunday0("t")).first()[0] == 0


def test_zero_denominators_give_null(spark):
    df = spark.createDataFrame([(10.0, 0.0, 0, 0.0)],
                               "pay double, miles double, trip_time long, fare double")
    m = C.counterfactual_min_pay("miles", "trip_time", COUNTERFACTUAL_2024B)
    row = df.select(C.pay_ratio("pay", m).alias("r"),
                    C.take_rate("fare", "pay").alias("t")).first()
    assert row.r is None and row.t is None


def test_band_edges(spark):
    got = _one_col(spark, [0.98, 1.02, 0.9799, 1.0201, None], "double",
                   lambda x: C.in_band(x, 0.98, 1.02))
    assert got == [True, True, False, False, False]


def test_rate_change_boundary(spark):
    df = spark.createDataFrame([(_ts("2024-02-29 23:59:59"),), (_ts("2024-03-01 00:00:00"),)],
                               "t timestamp_ntz")
    got = df.select(C.rate_at("t", RULE_2024, "mile"), C.rate_at("t", RULE_2024, "minute")).collect()
    assert [tuple(r) for r in got] == [(0.759, 0.326), (0.789, 0.338)]


def test_shared_flags_tolerant_and_strict(spark):
    rows = [(None, "N"), ("n", "N"), ("Y", "N"), ("N", "Y"), ("N ", "N"), ("N", "N")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(C.non_shared_tolerant("a", "b"), C.non_shared_strict("a", "b")).collect()
    assert [tuple(r) for r in got] == [(True, False), (True, False), (False, False),
                                       (False, False), (False, False), (True, True)]


def test_in_city(spark):
    rows = [(1, 263), (0, 5), (264, 5), (5, 265), (None, 5)]
    df = spark.createDataFrame(rows, "pu long, do long")
    assert [r[0] for r in df.select(C.in_city("pu", "do", STUDY)).collect()] == \
        [True, False, False, False, False]


def test_zone_classes_from_rule_table(spark):
    # Zone ids and classes made up for the test.
    rule_zones = spark.createDataFrame([(1, "Airport"), (132, "Airport"), (41, "Yellow Zone")],
                                       "LocationID int, zone_class string")
    trips = spark.createDataFrame([(1,), (132,), (41,), (2,)], "PULocationID long")
    out = C.with_zone_class(trips, "PULocationID", rule_zones, STUDY)
    got = dict((r.PULocationID, r.service_zone) for r in out.collect())
    assert got == {1: "Airport", 132: "Airport", 41: "Yellow Zone", 2: "Boro Zone"}
