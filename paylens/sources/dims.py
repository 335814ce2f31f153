"""Dimension tables and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension the library broadcasts without a shuffle join: zone and
# licence tables hold a few hundred rows; anything larger is joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``dim`` when a row count proves it small; otherwise leave the join to the planner.

    The count is one tiny job over the dimension, repeated for every join because a
    table may grow between two reads of the same path; above the bound the join falls
    back to a shuffle join (and AQE may still broadcast at runtime).
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim
