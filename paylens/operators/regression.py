"""Grouped least squares without intercept for two regressors.

p = b1 * x1 + b2 * x2 is fitted per group from five sums of products
(one grouped aggregate, map-side combined) and the closed-form solution of
the 2x2 normal equations, computed as Columns. Rows that cannot fix two
coefficients (a single row, or x1 and x2 in one proportion throughout) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The determinant of such rows is zero up to rounding, so it is compared with its own terms.
SINGULAR = 1e-10


def solve_two_regressors(s11: Column, s22: Column, s12: Column, sy1: Column,
                         sy2: Column) -> tuple[Column, Column]:
    """Both coefficients from the sums of products; NULL where they are not determined."""
    det = s11 * s22 - s12 * s12
    safe = F.when(det > F.lit(SINGULAR) * s11 * s22, det)
    return (sy1 * s22 - sy2 * s12) / safe, (s11 * sy2 - s12 * sy1) / safe


def ols_two_regressors(df: DataFrame, keys: list[str], y: Column, x1: Column, x2: Column,
                       names: tuple[str, str] = ("b1", "b2")) -> DataFrame:
    """Per group: n_fit and the two coefficients."""
    sums = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_fit"),
        F.sum(x1 * x1).alias("_s11"), F.sum(x2 * x2).alias("_s22"),
        F.sum(x1 * x2).alias("_s12"), F.sum(y * x1).alias("_sy1"), F.sum(y * x2).alias("_sy2"))
    b1, b2 = solve_two_regressors(*[F.col(c) for c in ("_s11", "_s22", "_s12", "_sy1", "_sy2")])
    return sums.select(*keys, "n_fit", b1.alias(names[0]), b2.alias(names[1]))
