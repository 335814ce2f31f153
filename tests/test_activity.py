"""Waits, demand peaks and spells of work against plain Python over trips made up for the tests."""
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from paylens.plans import activity

HOUR = timedelta(hours=1)


def test_waits_equal_one_queue_per_zone(spark):
    draw, rows = random.Random(11), []
    for platform in ("Vela", "Rook"):
        for _ in range(1500):
            start = datetime(2024, 2, 27, 20) + timedelta(minutes=draw.randrange(60 * 24 * 4))
            zones = draw.choices([1, 2, 3, 263, 264], [60, 20, 1, 5, 5], k=2)
            rows.append((platform, *zones, start, start + timedelta(minutes=draw.choice([1, 20, 45]))))
    rows += [("Vela", 9, 7, datetime(2024, 3, 5), datetime(2024, 3, 5, 23, 30)), ("Vela", 7, 8, datetime(2024, 3, 6, 0, 30), datetime(2024, 3, 6, 1)),
             ("Vela", 8, 5, datetime(2024, 3, 6, 2, 0, 1), datetime(2024, 3, 6, 3))]
    trips = spark.createDataFrame(rows, "platform string, PULocationID long, DOLocationID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {(r.platform, r.zone_id): tuple(r)[2:] for r in activity.next_fare_waits(trips).collect()}
    expected = {}
    for platform, zone in {(r[0], r[2]) for r in rows if r[2] < 264}:
        cars = sorted(r[4] for r in rows if r[0] == platform and r[2] == zone)
        waiting, waits = list(cars), []
        for pickup in sorted(r[3] for r in rows if r[0] == platform and r[1] == zone):
            while waiting and waiting[0] < pickup - HOUR:
                waiting.pop(0)
            if waiting and waiting[0] <= pickup:
                waits.append((pickup - waiting.pop(0)).total_seconds() / 60)
        expected[platform, zone] = (len(cars), len(waits), pytest.approx(100 * len(waits) / len(cars)),
                                    pytest.approx(sum(waits) / len(waits)) if waits else None)
    assert got == expected
    assert got["Vela", 7] == (1, 1, 100.0, 60.0) and got["Vela", 8] == (1, 0, 0.0, None)


def test_days_chain_where_cars_are_always_waiting(spark):
    """More cars than fares around midnight, so that each day depends on how many of the last hour's cars are left."""
    draw = random.Random(4)
    rows = []
    for minute in range(0, 60 * 24 * 3, 2):
        now = datetime(2024, 5, 1) + timedelta(minutes=minute)
        rows.append(("Vela", 200, 5, now - HOUR, now))
        if draw.random() < 0.95:
            rows.append(("Vela", 5, 201, now, now + HOUR))
    trips = spark.createDataFrame(rows, "platform string, PULocationID long, DOLocationID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {r.zone_id: r for r in activity.next_fare_waits(trips).collect()}[5]
    waiting, waits = [], []
    events = sorted([(r[4], 0) for r in rows if r[2] == 5] + [(r[3], 1) for r in rows if r[1] == 5])
    for at, pickup in events:
        waiting = [w for w in waiting if at - w <= HOUR]
        if pickup and waiting:
            waits.append((at - waiting.pop(0)).total_seconds() / 60)
        elif not pickup:
            waiting.append(at)
    assert (got.n_taken, got.mean_wait_min) == (len(waits), pytest.approx(sum(waits) / len(waits)))


def test_peaks_equal_a_check_of_every_trip(spark):
    draw, rows = random.Random(2), []
    for _ in range(1200):
        request = datetime(2024, 3, 1, draw.choice([3, 7, 8, 8, 9, 9, 9, 20])) + timedelta(days=draw.randrange(3), minutes=draw.randrange(60))
        pickup = None if draw.random() < 0.02 else request + timedelta(minutes=draw.randrange(30))
        drop = (pickup or request) + timedelta(minutes=draw.choice([-5, 0, 10, 60, 500]))
        rows.append((draw.choice([1, 1, 2, 264]), draw.choice([1, 2, 3]), None if draw.random() < 0.02 else request, pickup, drop, draw.choice([0.0, 10.0, 20.5]), 8.0))
    trips = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
                                        "dropoff_datetime timestamp_ntz, base_passenger_fare double, driver_pay double")
    got = {(r.zone_id, r.peak_start): tuple(r)[2:] for r in activity.trips_in_peaks(trips, activity.peak_periods(trips)).collect()}
    demand = defaultdict(Counter)
    for r in rows:
        if r[2]:
            demand[r[0]][r[2].replace(minute=0)] += 1
    expected = {}
    for zone, hours in demand.items():
        high = {h for h, n in hours.items() if n > 1.5 * sum(hours.values()) / len(hours)}
        for start in (h for h in high if h - HOUR not in high):
            end = start
            while end in high:
                end += HOUR
            inside = [r for r in rows if zone in r[:2] and r[3] and r[3] < end and r[4] > start]
            fare, pay = sum(r[5] for r in inside), sum(r[6] for r in inside)
            expected[zone, start] = (end, sum(n for h, n in hours.items() if start <= h < end), len(inside), pytest.approx(fare), pytest.approx(pay),
                                     pytest.approx((fare - pay) / fare) if fare else None)
    assert got == expected and len(got) > 3


def test_spells_equal_a_sorted_pass(spark):
    draw, rows = random.Random(8), []
    for base, trips in (("B1", 900), ("b1", 40), (None, 5)):
        for _ in range(trips):
            start = datetime(2024, 2, 28) + timedelta(seconds=30 * draw.randrange(2880 * 4))
            rows.append((base, start, start + timedelta(minutes=draw.choice([-1, 0, 5, 10, 30] + [2000] * (draw.random() < 0.01)))))
    trips = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = sorted(tuple(r) for r in activity.activity_spells(trips).collect())
    expected = []
    for base in ("B1", "b1"):
        spells = []
        for start, end in sorted(r[1:] for r in rows if r[0] == base and r[2] >= r[1]):
            if spells and (start == spells[-1][2] or start - spells[-1][1] < timedelta(minutes=10)):
                spells[-1][1:] = [max(end, spells[-1][1]), start, spells[-1][3] + 1]
            else:
                spells.append([start, end, start, 1])
        for k, (start, end, _, n) in enumerate(spells):
            expected.append((base, start, end, n, (start - spells[k - 1][1]).total_seconds() / 60 if k else None))
    assert got == sorted(expected) and len(got) > 20
