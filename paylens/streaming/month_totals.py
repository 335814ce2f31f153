"""Running trip, pay and fare totals per pickup month and licence as files stream in.

A file stream over the delivery folder feeds a stateful aggregation keyed
by (pickup month, licence). There is no watermark on purpose: a late row
adds to its own pickup month however late it arrives, and the state is
bounded by months x licences. Each micro-batch emits the complete (small)
result table through ``foreachBatch`` into a directory named by the batch
id, written only if that batch's output is not committed yet, so a replayed
batch after a restart is neither lost nor counted twice; offsets and state
live in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.numeric import year_month
from paylens.session import new_work_folder, output_complete
from paylens.sources.tables import TRIP_SCHEMA

TOTALS_SCHEMA = T.StructType([
    T.StructField("pickup_month", T.StringType()),
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("n_trips", T.LongType()),
    T.StructField("sum_pay", T.DoubleType()),
    T.StructField("sum_fare", T.DoubleType()),
    T.StructField("last_pickup", T.TimestampNTZType()),
])


def month_totals(trips: DataFrame) -> DataFrame:
    """The aggregation itself; works on a batch or a streaming DataFrame."""
    return (trips.where(F.col("pickup_datetime").isNotNull())
            .groupBy(year_month("pickup_datetime").alias("pickup_month"), "hvfhs_license_num")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("driver_pay").alias("sum_pay"),
                 F.sum("base_passenger_fare").alias("sum_fare"),
                 F.max("pickup_datetime").alias("last_pickup")))


def start_month_totals(spark: SparkSession, landing_dir: str, file_glob: str, out_root: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming query; returns the StreamingQuery.

    ``landing_dir`` is the folder where delivered trips appear and ``file_glob`` selects
    them: single files, or folders of part files as large tables are stored. Results go
    to ``out_root/batches/batch=<id>`` and progress to ``out_root/checkpoint``. Without
    ``files_per_trigger`` one batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob}")
    batches = f"{out_root}/batches"

    def write_batch(result: DataFrame, batch_id: int) -> None:
        path = f"{batches}/batch={batch_id:012d}"
        if output_complete(result.sparkSession, path):
            return
        result.coalesce(1).write.mode("overwrite").parquet(path)

    writer = (month_totals(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", f"{out_root}/checkpoint")
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The result table of the most recent committed micro-batch."""
    all_batches = spark.read.schema(
        T.StructType(TOTALS_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    ).parquet(f"{out_root}/batches")
    last = all_batches.agg(F.max("batch").alias("batch"))
    return all_batches.join(last, "batch", "left_semi").select(
        *[f.name for f in TOTALS_SCHEMA.fields])


def streaming_month_totals(spark: SparkSession, tables_dir: str,
                           out_root: str | None = None) -> DataFrame:
    """Stream the delivered trip records and return the final running totals."""
    root = out_root or new_work_folder(spark, "month-totals")
    query = start_month_totals(spark, tables_dir, "trip_records*.parquet", root)
    query.awaitTermination()
    return latest_totals(spark, root)


# DuckDB SQL stating the final totals over all delivered rows; the tests
# compare the streamed result against it.
STREAMING_MONTH_TOTALS_SQL = """SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month,
       hvfhs_license_num, count(*) AS n_trips, sum(driver_pay) AS sum_pay,
       sum(base_passenger_fare) AS sum_fare, max(pickup_datetime) AS last_pickup
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""
