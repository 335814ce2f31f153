"""Sketch-quantile reports checked against brute force on the whole panels.

Spark's sketch returns, per group, the smallest observed value v such that at
least a share p of the group's values are <= v, up to a rank error of
n / accuracy. The test groups are far smaller than the accuracy, so the rank
condition must hold exactly.
"""

import math
from collections import defaultdict

import pytest

from compare import tables_dir
from paylens.plans import panels, reports_2024, reports_recent


def _check_rank(groups, results, probs):
    """``results``: (key, n, {name: value}) per group; ``groups``: key -> non-NULL values."""
    for key, n, got_values in results:
        values = sorted(groups[key])
        assert n == len(values)
        for name, p in probs.items():
            got = got_values[name]
            assert got in values, (key, name, got)
            need = math.ceil(p * n)
            at_most = sum(1 for v in values if v <= got)
            below = sum(1 for v in values if v < got)
            assert at_most >= need and below < max(need, 1), (key, name, got, need)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_monthly_ratio_deciles_match_brute_force(spark, sf):
    folder = tables_dir(sf)
    groups = defaultdict(list)
    for r in panels.unify_panels(spark, folder).select(
            "source_month", "platform", "pay_ratio_2024b").collect():
        if r.pay_ratio_2024b is not None:
            groups[(r.source_month, r.platform)].append(r.pay_ratio_2024b)
    probs = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
    rows = reports_recent.approx_ratio_quantiles_monthly(spark, folder).collect()
    assert {(r.month, r.platform) for r in rows} == set(groups)
    _check_rank(groups, [((r.month, r.platform), r.n, {k: r[k] for k in probs}) for r in rows],
                probs)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_zone_hour_latency_sketch_matches_brute_force(spark, sf):
    folder = tables_dir(sf)
    groups = defaultdict(list)
    counts = defaultdict(int)
    for r in panels.build_base_panel_2024(spark, folder).select(
            "pu_zone", "hr", "dow", "platform", "dispatch_lat_s").collect():
        key = (r.pu_zone, r.hr, r.dow, r.platform)
        counts[key] += 1
        if r.dispatch_lat_s is not None:
            groups[key].append(r.dispatch_lat_s)
    probs = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    rows = reports_2024.approx_zone_hour_latency_quantiles(spark, folder).collect()
    assert {(r.pu_zone, r.hr, r.dow, r.platform): r.n_trips for r in rows} == dict(counts)
    results = [((r.pu_zone, r.hr, r.dow, r.platform), None, {k: r[k] for k in probs})
               for r in rows if (r.pu_zone, r.hr, r.dow, r.platform) in groups]
    _check_rank(groups, [(key, len(groups[key]), vals) for key, _, vals in results], probs)
