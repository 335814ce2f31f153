"""Subtotals against plain Python over rows made up for the tests."""
import random
import statistics
from collections import defaultdict
from datetime import datetime

import pytest

from paylens.plans.subtotals import pay_subtotals_from


def test_every_level_equals_grouping_single_rows(spark):
    draw = random.Random(6)
    boroughs = {1: "N/A", 2: "Mid ", 3: "Mid "}  # zone 4 is missing from the lookup
    rows = [(draw.choice([1, 2, 3, 4]), draw.choice([None, datetime(2024, 1, 1, 0, 5), datetime(2025, 1, 1, 9)]), draw.choice([5.0, 7.25, 9.5, 30.0]), draw.choice([0.0, 12.5]))
            for _ in range(300)]
    trips = spark.createDataFrame(rows, "PULocationID long, pickup_datetime timestamp_ntz, driver_pay double, base_passenger_fare double")
    zones = spark.createDataFrame(list(boroughs.items()), "LocationID int, Borough string")
    groups = defaultdict(list)
    for zone, at, pay, fare in rows:
        keys = {"borough": boroughs.get(zone), "zone": zone, "hour": at.hour if at else None}
        for level in ("borough,zone,hour", "borough,zone", "borough,hour", "borough", "hour", "all"):
            groups[(level, *[keys[k] if k in level.split(",") else None for k in ("borough", "zone", "hour")])].append((pay, fare))
    got = [tuple(r) for r in pay_subtotals_from(trips, zones).collect()]
    assert {r[:4]: r[4:] for r in got} == {k: (len(v), pytest.approx(sum(p for p, _ in v)), pytest.approx(sum(f for _, f in v)), statistics.median(p for p, _ in v))
                                           for k, v in groups.items()}
    assert len(got) == len(groups)
