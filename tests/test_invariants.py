"""Invariants that tie the monthly series to the other reports built from the same panel."""

from collections import defaultdict

import pytest

from compare import tables_dir
from paylens.plans import panels, reports_recent as RR
from paylens.rules import REPORT_PERIODS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark):
    folder = tables_dir(request.param)
    unified = panels.unify_panels(spark, folder)
    series = {(r.month, r.platform): r.n_trips
              for r in RR.monthly_modal_bunching_from(unified).collect()}
    return folder, unified, series


def test_series_counts_every_unified_trip(built):
    _, unified, series = built
    assert sum(series.values()) == unified.count()


def test_period_summary_counts_are_sums_of_months(built):
    _, unified, series = built
    want = defaultdict(int)
    for (month, platform), n in series.items():
        for period in REPORT_PERIODS:
            if period.months[0] <= month <= period.months[1]:
                want[(period.name, platform)] += n
    got = {(r.period, r.platform): r.n_trips
           for r in RR.report_period_summary_from(unified).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("split", ["zone_class", "hour", "borough"])
def test_splits_never_exceed_the_month(spark, built, split):
    folder, unified, series = built
    if split == "zone_class":
        rows = RR.zone_class_monthly_bunching_from(unified).collect()
    elif split == "hour":
        rows = RR.hour_modal_bunching_from(unified).collect()
    else:
        rows = RR.borough_monthly_bunching(spark, folder).collect()
    total = defaultdict(int)
    for r in rows:
        total[(r.month, r.platform)] += r.n_trips
        assert 0.0 <= r.bunching_pct <= 100.0
    for key, n in total.items():
        assert n <= series[key], (split, key)


def test_core_and_outer_zones_fit_inside_the_month(built):
    _, unified, series = built
    for r in RR.zone_modal_bunching_from(unified).collect():
        assert r.n_trips <= series[(r.month, r.platform)]


def test_ratio_distribution_shares_sum_to_100(built):
    _, unified, _ = built
    sums = defaultdict(float)
    for r in RR.ratio_distribution_two_months_from(unified).collect():
        sums[(r.month, r.platform)] += r.pct
    for key, total in sums.items():
        assert total == pytest.approx(100.0, abs=0.01), key
