"""The zone lookup as it is published: a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.tables import ZONE_LOOKUP_SCHEMA


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zones of a CSV file with the header LocationID, Borough, Zone, service_zone, named for the zone joins.

    Text comes back unchanged: blanks at either end, doubled quotes as one, backslashes, and commas and line breaks
    inside quotes. Empty text and 'N/A' are text, never NULL. A row that doesn't fit the columns stops the job.
    """
    rows = spark.read.schema(ZONE_LOOKUP_SCHEMA).csv(
        path, header=True, enforceSchema=False, encoding="UTF-8", multiLine=True, quote='"', escape='"', mode="FAILFAST",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    text = lambda name: F.coalesce(name, F.lit(""))
    return rows.select(F.col("LocationID").alias("zone_id"), text("Borough").alias("Borough"), text("Zone").alias("zone_name"),
                       text("service_zone").alias("service_zone"))
