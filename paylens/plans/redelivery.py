"""What a corrected delivery changed, compared record by record as often as each occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import year_month


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records that two deliveries don't hold equally often, with ``n_old`` and ``n_new``.

    Records are equal if all columns are; NULL equals NULL. First only two 64-bit hashes per record are counted. The
    few records whose hashes don't balance are then grouped by all their columns, so whole rows that didn't change are
    never shuffled.
    """
    columns = new.columns
    both = old.select(*columns, F.lit(1).alias("_old")).union(new.select(*columns, F.lit(0).alias("_old")))
    # Zero and minus zero are equal, so they must hash alike.
    values = [F.when(F.col(name) == 0, F.lit(0.0)).otherwise(F.col(name)) if kind == "double" else F.col(name) for name, kind in new.dtypes]
    # A hash skips NULLs; stating where they are keeps (NULL, x) apart from (x, NULL).
    nulls = F.concat(*[F.col(name).isNull().cast("int").cast("string") for name in columns])
    hashed = both.withColumns({"_h1": F.xxhash64(nulls, *values), "_h2": F.xxhash64(*reversed(values), nulls)})
    counts = lambda: (F.sum("_old").alias("n_old"), F.sum(1 - F.col("_old")).alias("n_new"))
    unequal = hashed.groupBy("_h1", "_h2").agg(*counts()).filter("n_old != n_new").select("_h1", "_h2")
    return hashed.join(unequal, ["_h1", "_h2"], "left_semi").groupBy(*columns).agg(*counts()).filter("n_old != n_new")


def changed_months(changes: DataFrame) -> DataFrame:
    """The pickup months of changed records, which are all that must be recomputed; NULL for those without a pickup."""
    return changes.select(year_month("pickup_datetime").alias("month")).distinct()
