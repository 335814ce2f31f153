"""Totals of pay and fares with all their subtotals in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.rules import STUDY
from paylens.sources import tables as S
from paylens.sources.dims import broadcast_if_small

LEVELS = [("borough", "zone_id", "hour"), ("borough", "zone_id"), ("borough", "hour"), ("borough",), ("hour",), ()]


def pay_subtotals_from(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips, pay, fares and median pay per borough, zone and hour, and for each level above.

    ``level`` names the keys in use, so a group whose borough or hour is unknown (NULL) stays apart from the
    subtotals, which have NULL there too. Trips are read once and first counted per zone, hour and amount of pay;
    all levels, exact medians included, come from these counts.
    """
    amounts = trips.groupBy("PULocationID", F.hour("pickup_datetime").alias("hour"), "driver_pay").agg(
        F.count(F.lit(1)).alias("n"), F.sum("base_passenger_fare").alias("fare"))
    boroughs = broadcast_if_small(zone_lookup.select(F.col("LocationID").cast("long").alias("PULocationID"), F.col("Borough").alias("borough")))
    cells = amounts.join(boroughs, "PULocationID", "left").withColumnRenamed("PULocationID", "zone_id")
    keys = ["borough", "zone_id", "hour"]
    totals = cells.groupingSets([[F.col(k) for k in level] for level in LEVELS], *keys).agg(
        F.grouping_id(*keys).alias("unused"), F.sum("n").alias("n_trips"), F.sum(F.col("driver_pay") * F.col("n")).alias("sum_pay"),
        F.sum("fare").alias("sum_fare"), F.percentile("driver_pay", F.lit(0.5), F.col("n")).alias("median_pay"))
    name = F.coalesce(*[F.when(F.col("unused") == sum(4 >> i for i, k in enumerate(keys) if k not in level),
                               ",".join(level).replace("zone_id", "zone") or "all") for level in LEVELS])
    return totals.select(name.alias("level"), *keys, "n_trips", "sum_pay", "sum_fare", "median_pay")


def pay_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, pay and fares of the studied platforms by borough, pickup zone and hour with every subtotal."""
    trips = S.read_trips(spark, tables_dir).filter(F.col("hvfhs_license_num").isin(STUDY.licences))
    return pay_subtotals_from(trips, S.read_table(spark, tables_dir, "zone_lookup"))
