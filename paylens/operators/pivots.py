"""Long-to-wide pivots with a fixed list of pivot values (no extra job to find them)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_wide(df: DataFrame, index: list[str], pivot_col: str, pivot_values: dict[str, str],
               values: dict[str, str], fill: dict[str, object] | None = None) -> DataFrame:
    """One row per index value; one column per (pivot value, value column).

    ``pivot_values`` maps a pivot value to its column prefix, ``values`` maps a
    value column to its suffix; output columns are ``prefix + suffix``.
    Missing cells are NULL unless ``fill`` names a default per output column.
    """
    aggs: list[Column] = []
    for pv, prefix in pivot_values.items():
        for col, suffix in values.items():
            aggs.append(F.max(F.when(F.col(pivot_col) == F.lit(pv), F.col(col)))
                        .alias(f"{prefix}{suffix}"))
    wide = df.groupBy(*index).agg(*aggs)
    if fill:
        wide = wide.select(*index, *[
            F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c)
            for c in wide.columns if c not in index])
    return wide
