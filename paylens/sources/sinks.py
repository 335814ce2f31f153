"""Parquet and CSV sinks with restart semantics.

A stage output counts as done once Spark's job commit wrote its ``_SUCCESS``
marker; a restarted run skips done outputs and rewrites unfinished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylens.session import output_complete


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "zstd", skip_if_done: bool = True,
                  sort_within: list[str] | None = None) -> bool:
    """Write ``df`` as parquet; return False when a committed output was already there.

    ``partition_by`` lays the output out in directories (e.g. by month) so
    later month filters prune whole directories; ``sort_within`` orders rows
    inside each task so parquet row-group statistics can skip data too.
    """
    spark = df.sparkSession
    if skip_if_done and output_complete(spark, path):
        return False
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def write_single_csv(df: DataFrame, path: str, skip_if_done: bool = False) -> bool:
    """Write a small result as one CSV file with a header row.

    Only for aggregated outputs (one row per month and platform and the like):
    they are gathered after the last aggregation, which itself stays parallel, and sorted
    by their columns from left to right.
    """
    spark = df.sparkSession
    if skip_if_done and output_complete(spark, path):
        return False
    df.repartition(1).sortWithinPartitions(*df.columns).write.mode("overwrite").option("header", True).csv(path)
    return True
