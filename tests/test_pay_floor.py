"""Reports on pay near the legal floor against plain Python over rows made up for the tests."""
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from compare import tables_dir
from paylens.plans import audit, pay_floor, reports_recent


def test_shortfall_is_not_offset_by_generous_trips(spark):
    rows = [(datetime(2024, 3, 1), "Vela", 8.0, 10.0, 12.0), (datetime(2024, 3, 2), "Vela", 50.0, 10.0, 12.0),
            (datetime(2024, 3, 2), "Vela", 10.0, 10.0, 16.0), (datetime(2024, 4, 2), "Rook", 5.0, 0.0, 0.0)]
    main = spark.createDataFrame(rows, "request_datetime timestamp_ntz, platform string, driver_pay double, min_pay_contemp double, min_pay_retro double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in pay_floor.minimum_pay_shortfall_from(main).collect()}
    assert got["2024-03", "Vela", "contemporaneous"] == (3, 1, 2.0, 30.0, pytest.approx(100 * 2 / 30))
    assert got["2024-03", "Vela", "retrospective"] == (3, 2, 10.0, 40.0, 25.0)
    assert got["2024-04", "Rook", "retrospective"] == (1, 0, 0.0, 0.0, None)


def test_airport_and_other_trips_add_up_to_all(spark):
    totals = defaultdict(int)
    for r in pay_floor.airport_trip_bunching(spark, tables_dir("sf0.001")).collect():
        totals[r.month, r.platform] += r.n_trips
    months = reports_recent.monthly_modal_bunching(spark, tables_dir("sf0.001")).collect()
    assert totals == {(r.month, r.platform): r.n_trips for r in months}


def test_excess_mass_equals_a_direct_polynomial_fit(spark):
    draw = random.Random(5)
    ratios = [round(draw.gauss(1.1, 0.15), 4) for _ in range(4000)] + [1.0] * 300 + [None] * 5
    rows = [("2025-01", "Vela", r) for r in ratios] + [("2025-01", "Rook", 2.0), ("2025-02", "Rook", None)]
    got = pay_floor.bunching_excess_mass_from(spark.createDataFrame(rows, "source_month string, platform string, pay_ratio_2024b double")).collect()
    counts = np.bincount([int(np.floor(r * 100.0)) for r in ratios if r is not None], minlength=200)
    bins = np.arange(85, 135)
    inside = (bins >= 98) & (bins <= 101)
    fit = np.polynomial.Polynomial.fit(bins[~inside], counts[bins[~inside]], 7)(bins[inside])
    assert [(r.platform, r.mode_bin, r.window_n) for r in got] == [("Vela", 1.0, counts[98:102].sum())]
    assert got[0].excess_n == pytest.approx(counts[98:102].sum() - fit.sum(), rel=1e-8)
    assert got[0].excess_mass == pytest.approx(got[0].excess_n / fit.mean(), rel=1e-8)


def test_break_search_equals_sums_over_all_rows(spark):
    draw = random.Random(3)
    rows = [("Vela", datetime(2025, 7, 1) + timedelta(days=d, hours=3), draw.gauss(1.0 + 0.2 * (d > 5), 0.05))
            for d in range(12) if d != 7 for _ in range(draw.randint(1, 9))]
    rows += [("Vela", datetime(2025, 7, 3), None)] + [("Rook", datetime(2025, 7, d), 1.1) for d in (1, 1, 2, 3)]
    main = spark.createDataFrame(rows, "platform string, pickup_datetime timestamp_ntz, pay_ratio_2024b double")
    got = {(r.platform, r.break_date): r for r in pay_floor.pay_break_search_from(main).collect()}
    assert len(got) == 10 + 2
    left = {}
    squares = lambda values: sum((v - np.mean(values)) ** 2 for v in values)
    for (platform, day), r in got.items():
        sides = [[v for p, t, v in rows if p == platform and (t.date() < day) == early] for early in (True, False)]
        assert (r.n_before, r.n_after) == tuple(map(len, sides))
        before, after = ([v for v in side if v is not None] for side in sides)
        assert (r.mean_before, r.mean_after) == (pytest.approx(np.mean(before)), pytest.approx(np.mean(after)))
        if platform == "Vela":
            left[platform, day] = (squares(before) + squares(after)) / squares(before + after)
            assert r.residual_share == pytest.approx(left[platform, day])
    assert [k for k, r in got.items() if r.is_best] == [min(left, key=left.get)]
    assert {r.residual_share for (p, _), r in got.items() if p == "Rook"} == {None}


def test_concurrent_trips_equal_a_count_at_every_moment(spark):
    draw, noon = random.Random(8), datetime(2025, 3, 9, 0, 0)
    trips = []
    for _ in range(120):
        start = noon + timedelta(minutes=draw.randint(0, 400))
        trips.append(("HV0103", start, start + timedelta(minutes=draw.choice([-5, 0, 7, 20, 60, 150])), draw.randint(1, 2)))
    trips += trips[:30] + [("HV0103", None, noon, 1), ("HV0199", noon, noon + timedelta(hours=1), 1)]
    df = spark.createDataFrame(trips, "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, zone int")
    got = {r.hour_start: (r.n_pickups, r.busy_minutes, r.peak_trips) for r in pay_floor.concurrent_trips_from(df).collect()}
    real = [t for t in set(trips) if t[0] == "HV0103" and t[1] and t[2] > t[1]]
    expected = {}
    for h in range(12):
        minutes = [noon + timedelta(hours=h, minutes=m) for m in range(60)]
        under_way = [sum(t[1] <= m < t[2] for t in real) for m in minutes]
        if any(under_way):
            expected[minutes[0]] = sum(minutes[0] <= t[1] <= minutes[-1] for t in real), sum(under_way), max(under_way)
    assert got == expected


def test_one_file_audit_has_the_latency_distribution(spark):
    folder = tables_dir("sf0.001")
    rows = audit.monthly_trip_audit(spark, folder).filter("section = 'dispatch_cum_share'").collect()
    expected = {f"{r.hvfhs_license_num}:{r.lat_s}": r.cum_share for r in audit.latency_cdf(spark, folder).collect()}
    assert rows and {r.item: r.value for r in rows} == pytest.approx(expected)
