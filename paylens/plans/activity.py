"""When and where vehicles are busy: waits for the next fare, demand peaks per zone, and spells of work per base.

All reports look at trips in order of time within a zone or base. A few zones and one base hold a large part of all
trips, so their time is cut into hours or days. Each part is worked on alone and hands on only what the next one needs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.functions import numeric as N
from paylens.operators.common import materialize
from paylens.rules import STUDY
from paylens.sources import tables as S

MINUTE = 60_000_000  # Times are counted in microseconds.
DAY = 24 * 60 * MINUTE
ZONES_OF_THE_CITY = (1, 263)
EPOCH = "1970-01-01 00:00:00"


def _micros(time: str) -> Column:
    return N.micros_between(N.ntz(EPOCH), time)


def _hour_of(time: Column) -> Column:
    return F.date_trunc("hour", time).cast("timestamp_ntz")


# ---------------------------------------------------------------- waiting for the next fare


def served(cars: list[int], pickups: list[int], gone: int, patience: int) -> tuple[int, int, int]:
    """Let each pickup take the car that has waited longest; (cars gone at the end, cars taken, time they waited).

    ``cars`` holds the moments from which cars wait and ``pickups`` those of the pickups, both sorted. The first
    ``gone`` cars were taken before. Cars leave in the order they came, as they all wait at most ``patience``.
    """
    taken = waited = 0
    for pickup in pickups:
        gone = max(gone, bisect_left(cars, pickup - patience))
        if gone < len(cars) and cars[gone] <= pickup:
            waited += pickup - cars[gone]
            taken, gone = taken + 1, gone + 1
    return gone, taken, waited


def _by_group(rows: DataFrame, keys: int, work: Callable[[tuple, list[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the sorted rows of each group of the first ``keys`` columns, one group after another.

    Sorted partitions are read as a stream, which costs far less than a call per group where most groups are tiny.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (row for key, group in groupby(stream, lambda row: row[:keys]) for row in work(key, list(group)))
        while chunk := list(islice(found, 10_000)):
            yield pa.record_batch([pa.array(column) for column in zip(*chunk)], names=names)

    return rows.repartition(*rows.columns[:keys]).sortWithinPartitions(*rows.columns).mapInArrow(run, schema)


def _day(events: list[tuple]) -> tuple[list[int], list[int], int]:
    """A day's waiting cars and pickups in order, and how many of the cars came the day before."""
    cars, pickups = ([row[3] for row in events if (row[4] == "pickup") == pickup] for pickup in (False, True))
    return cars, pickups, sum(row[4] == "earlier" for row in events)


def next_fare_waits(trips: DataFrame, patience_minutes: int = 60) -> DataFrame:
    """Per platform and zone: dropoffs, cars that found a fare there within the patience, and their mean wait.

    ``trips`` has the columns platform, PULocationID, DOLocationID, pickup_datetime and dropoff_datetime. Every day of a
    zone is worked on alone, with the cars that still wait from the day before. All it must know is how many of these are
    taken: x. At its end min(max(x + shift, low), high) of the cars that can wait on are gone, where low and high
    are the ends for none and for all taken. These three numbers per day chain the days of a zone.
    """
    patience, zone, keys = patience_minutes * MINUTE, ["platform", "zone_id"], ["platform", "zone_id", "day"]
    events = lambda place, time, kind: trips.filter(F.col(place).between(*ZONES_OF_THE_CITY)).select(
        "platform", F.col(place).alias("zone_id"), F.floor(_micros(time) / DAY).alias("day"), _micros(time).alias("at"), F.lit(kind).alias("kind"))
    cars = events("DOLocationID", "dropoff_datetime", "car")
    earlier = cars.withColumns({"kind": F.lit("earlier"), "day": F.col("day") + 1}).filter(F.col("at") >= F.col("day") * DAY - patience)
    days = materialize(cars.union(events("PULocationID", "pickup_datetime", "pickup")).union(earlier), "zone-days")

    def ends(key: tuple, events: list[tuple]) -> Iterator[tuple]:
        cars, pickups, earlier = _day(events)
        leaving = bisect_left(cars, (key[2] + 1) * DAY - patience)
        low, high = (max(0, served(cars, pickups, gone, patience)[0] - leaving) for gone in (0, earlier))
        yield *key, len(pickups) - leaving, low, high

    def chain(key: tuple, days: list[tuple]) -> Iterator[tuple]:
        last = gone = 0
        for _, _, day, shift, low, high in days:
            start = gone if last == day - 1 else 0
            yield *key, day, start
            last, gone = day, min(max(start + shift, low), high)

    def waits(key: tuple, events: list[tuple]) -> Iterator[tuple]:
        cars, pickups, earlier = _day(events)
        yield *key[:2], len(cars) - earlier, *served(cars, pickups, events[0][5], patience)[1:]

    ended = _by_group(days, 3, ends, "platform string, zone_id long, day long, shift long, low long, high long")
    starts = _by_group(ended, 2, chain, "platform string, zone_id long, day long, gone long")
    found = (_by_group(days.join(starts, keys), 3, waits, "platform string, zone_id long, cars long, taken long, waited long")
             .groupBy(*zone).agg(*[F.sum(c).alias(c) for c in ("cars", "taken", "waited")]).filter("cars > 0"))
    return found.select(*zone, F.col("cars").alias("n_dropoffs"), F.col("taken").alias("n_taken"),
                        (100.0 * F.col("taken") / F.col("cars")).alias("taken_pct"),
                        (N.safe_div("waited", "taken") / F.lit(float(MINUTE))).alias("mean_wait_min"))


def next_fare_wait_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and how soon, a car finds its next passenger in the zone of its last dropoff, per platform."""
    trips = (S.read_trips(spark, tables_dir).filter(F.col("hvfhs_license_num").isin(STUDY.licences))
             .filter("dropoff_datetime > pickup_datetime").distinct())
    return next_fare_waits(trips.withColumn("platform", C.platform_of("hvfhs_license_num", STUDY)))


# ---------------------------------------------------------------- demand peaks


def peak_periods(trips: DataFrame, factor: float = 1.5) -> DataFrame:
    """Runs of clock hours in which a zone has more than ``factor`` times its mean demand.

    The mean is over the hours in which the zone has any requests. Rows (zone_id, peak_start, peak_end, n_requests).
    """
    hours = (trips.filter("request_datetime IS NOT NULL")
             .groupBy(F.col("PULocationID").alias("zone_id"), _hour_of(F.col("request_datetime")).alias("hour")).agg(F.count("*").alias("n")))
    zone = Window.partitionBy("zone_id")
    high = (hours.withColumn("total", F.sum("n").over(zone)).withColumn("hours", F.count("*").over(zone))
            .filter(F.col("n") * F.col("hours") > factor * F.col("total")))
    # In an unbroken run, the hour less its place in the zone's list is the same.
    hour = F.expr("INTERVAL '1' HOUR")
    run = F.floor(_micros("hour") / (60 * MINUTE)) - F.row_number().over(zone.orderBy("hour"))
    return (high.withColumn("run", run).groupBy("zone_id", "run")
            .agg(F.min("hour").alias("peak_start"), (F.max("hour") + hour).alias("peak_end"), F.sum("n").alias("n_requests")).drop("run"))


def trips_in_peaks(trips: DataFrame, peaks: DataFrame) -> DataFrame:
    """Add to peaks the trips under way that start or end in the zone: their number, fares, pay and take rate.

    Trips and peaks meet in clock hours, so the join is on equal zone and hour. A trip counts in the first hour
    that it shares with a peak, hence once.
    """
    hour, first = F.expr("INTERVAL '1' HOUR"), _hour_of(F.col("pickup_datetime"))
    hourly = peaks.withColumn("hour", F.explode(F.sequence("peak_start", F.col("peak_end") - hour, hour)))
    under_way = (trips.filter("pickup_datetime IS NOT NULL")
                 .select("pickup_datetime", "dropoff_datetime", "base_passenger_fare", "driver_pay", first.alias("first"),
                         F.explode(F.array_distinct(F.array("PULocationID", "DOLocationID"))).alias("zone_id"))
                 .withColumn("hour", F.explode(F.sequence("first", F.greatest("first", _hour_of(F.col("dropoff_datetime"))), hour))))
    inside = under_way.join(hourly, ["zone_id", "hour"]).filter(
        (F.col("pickup_datetime") < F.col("peak_end")) & (F.col("dropoff_datetime") > F.col("peak_start"))
        & (F.col("hour") == F.greatest("first", "peak_start")))
    sums = inside.groupBy("zone_id", "peak_start").agg(
        F.count("*").alias("n_trips"), F.sum("base_passenger_fare").alias("sum_fare"), F.sum("driver_pay").alias("sum_pay"))
    found = peaks.join(sums, ["zone_id", "peak_start"], "left").fillna(0, ["n_trips", "sum_fare", "sum_pay"])
    return found.select("zone_id", "peak_start", "peak_end", "n_requests", "n_trips", "sum_fare", "sum_pay",
                        N.safe_div(F.col("sum_fare") - F.col("sum_pay"), "sum_fare").alias("take_rate"))


def zone_peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's peaks in demand, with what riders paid and drivers got on the trips under way there."""
    trips = materialize(S.read_trips(spark, tables_dir).distinct().select(
        "PULocationID", "DOLocationID", "request_datetime", "pickup_datetime", "dropoff_datetime", "base_passenger_fare", "driver_pay"), "trips")
    return trips_in_peaks(trips, materialize(peak_periods(trips), "peaks"))


# ---------------------------------------------------------------- spells of work


def _runs(rows: DataFrame, keys: list[str], pause_minutes: int) -> DataFrame:
    """Merge rows (keys, start, end, n) that begin less than the pause after all earlier ones have ended."""
    order = Window.partitionBy(*keys).orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(N.micros_between(before, "start") < pause_minutes * MINUTE, 0).otherwise(1)
    return (rows.withColumn("new", new).withColumn("run", F.sum("new").over(order))
            .groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")).drop("run"))


def activity_spells(trips: DataFrame, pause_minutes: int = 10) -> DataFrame:
    """Unbroken spells of work per base: spell_start, spell_end, n_trips and the silence before, ``gap_before_min``.

    Trips are merged within each day first. A spell of a day that begins after a pause may still belong to a long trip of an
    earlier day, so the days' spells are merged again. Of these a base has no more than pauses fit into its
    days, however many trips it has.
    """
    moments = (trips.filter("dispatching_base_num IS NOT NULL AND dropoff_datetime >= pickup_datetime")
               .groupBy(F.col("dispatching_base_num").alias("base"), F.col("pickup_datetime").alias("start"))
               .agg(F.max("dropoff_datetime").alias("end"), F.count("*").alias("n")))
    daily = _runs(moments.withColumn("day", F.to_date("start")), ["base", "day"], pause_minutes)
    spells = _runs(daily.drop("day"), ["base"], pause_minutes)
    last = F.lag("end").over(Window.partitionBy("base").orderBy("start"))
    return spells.select("base", F.col("start").alias("spell_start"), F.col("end").alias("spell_end"), F.col("n").alias("n_trips"),
                         (N.micros_between(last, "start") / F.lit(float(MINUTE))).alias("gap_before_min"))


def base_activity_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of work per dispatching base over all files, to spot outages and records missing from a delivery."""
    return activity_spells(S.read_trips(spark, tables_dir).distinct())
