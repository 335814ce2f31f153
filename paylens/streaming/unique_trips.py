"""Keep each trip record once as monthly files stream in.

A record names its file, so only rows of one file can repeat each other. Each micro-batch is therefore compared with what is
stored of its own files, and nothing is kept in memory between batches. No row is ever too late.

The rows of a batch go to a folder of its own, in a directory per file. A batch that is repeated after a stop replaces
its folder and compares itself with the other batches only, so no record is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paylens.session import list_matching
from paylens.sources.tables import TRIP_SCHEMA

STORED = T.StructType([*TRIP_SCHEMA.fields, T.StructField("file", T.StringType()), T.StructField("batch", T.LongType())])


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    """All stored rows, or None while there are none."""
    return spark.read.schema(STORED).parquet(table) if list_matching(spark, f"{table}/batch=*/file=*") else None


def add_unique(rows: DataFrame, batch: int, table: str) -> None:
    """Store the records of a batch that its files haven't delivered before."""
    spark, columns = rows.sparkSession, TRIP_SCHEMA.fieldNames()
    marked = rows.select(*columns, F.lit(False).alias("known"))
    stored = _stored(spark, table)
    if stored is not None:
        # One row per monthly file comes to the driver; it limits the comparison to their directories.
        files = [r[0] for r in rows.select("source_file").distinct().collect()]
        same = F.col("file").isin([f for f in files if f is not None])
        same = same | F.col("file").isNull() if None in files else same
        marked = marked.union(stored.filter(same & (F.col("batch") != batch)).select(*columns, F.lit(True)))
    fresh = marked.groupBy(*columns).agg(F.max("known").alias("known")).filter("NOT known")
    (fresh.select(*columns, F.col("source_file").alias("file")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("file").parquet(f"{table}/batch={batch}"))


def start_unique_trips(spark: SparkSession, landing: str, out_root: str, files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start taking in the Parquet files that match ``landing``; the records go to ``out_root/trips``.

    A query started again with the same ``out_root`` goes on where the last one stopped.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (reader.parquet(landing).writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
              .foreachBatch(lambda rows, batch: add_unique(rows, batch, f"{out_root}/trips")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def unique_trips(spark: SparkSession, out_root: str) -> DataFrame:
    """Every trip record taken in so far, once."""
    stored = _stored(spark, f"{out_root}/trips")
    return (spark.createDataFrame([], STORED) if stored is None else stored).select(*TRIP_SCHEMA.fieldNames())
