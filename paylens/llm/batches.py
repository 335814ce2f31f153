"""How texts travel between Spark and Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Cut Arrow batches by bytes, as rows of whole texts can be very long.

    By default only the number of rows bounds a batch. A session that sets its own limit keeps it.
    """
    if spark.conf.get(BATCH_BYTES, None) in (None, "-1", str(2 ** 31 - 1), str(2 ** 63 - 1)):
        spark.conf.set(BATCH_BYTES, size)
