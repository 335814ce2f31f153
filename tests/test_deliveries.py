"""Comparing and streaming deliveries as multisets of records, with rows made up for the tests."""
from collections import Counter
from datetime import datetime

from paylens.plans.redelivery import changed_months, delivery_changes
from paylens.sources.tables import TRIP_SCHEMA
from paylens.streaming.unique_trips import start_unique_trips, unique_trips

COLUMNS = TRIP_SCHEMA.fieldNames()


def trip(**values):
    return tuple({"source_file": "a", "driver_pay": 1.0, "pickup_datetime": datetime(2024, 5, 1), **values}.get(c) for c in COLUMNS)


def test_changes_count_repeats_and_nulls(spark):
    old = [trip()] * 3 + [trip(driver_pay=0.0), trip(tips=2.0), trip(tolls=2.0), trip(shared_request_flag="N")]
    new = [trip()] * 2 + [trip(driver_pay=-0.0), trip(tips=2.0), trip(tips=2.0), trip(shared_request_flag="N "), trip(pickup_datetime=None)]
    frames = [spark.createDataFrame(rows, TRIP_SCHEMA) for rows in (old, new)]
    counts = Counter(old), Counter(new)
    expected = {r: (counts[0][r], counts[1][r]) for r in {*old, *new} if counts[0][r] != counts[1][r]}
    changes = delivery_changes(*frames)
    assert {tuple(r)[:-2]: tuple(r)[-2:] for r in changes.collect()} == expected and len(expected) == 6
    assert {tuple(r)[:-2]: tuple(r)[:-3:-1] for r in delivery_changes(*frames[::-1]).collect()} == expected
    assert {r.month for r in changed_months(changes).collect()} == {"2024-05", None}


def test_stream_keeps_each_record_once_across_batches_and_restarts(spark, scratch):
    first = [trip()] * 2 + [trip(source_file="b"), trip(hvfhs_license_num="x"), trip(pickup_datetime=None), trip(source_file=None)]
    later = [trip(), trip(hvfhs_license_num="X"), trip(source_file=None), trip(pickup_datetime=datetime(1999, 1, 1))]
    for k, rows in enumerate((first, later, first)):
        spark.createDataFrame(rows, TRIP_SCHEMA).repartition(2).write.parquet(f"{scratch}/landing/{k}")
        start_unique_trips(spark, f"{scratch}/landing/*", f"{scratch}/out", files_per_trigger=1).awaitTermination()
        assert Counter(map(tuple, unique_trips(spark, f"{scratch}/out").collect())) == Counter({*first, *(later if k else [])})


def test_nothing_taken_in_yet_gives_no_rows(spark, scratch):
    assert unique_trips(spark, f"{scratch}/none").collect() == []
