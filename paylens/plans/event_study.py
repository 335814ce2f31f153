"""Monthly effects on the pay ratio with pickup zone and hour of day held constant.

A plain monthly mean also moves when trips shift between zones or hours. Least squares with an effect per month, zone
and hour takes that out. It needs no single trips: counts and sums per (month, zone, hour) give the same
estimates and, as zones are the clusters, the same standard errors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import panels as P

BASE_MONTH = "2025-07"  # The last month before the new pay rates took effect.
UNDETERMINED = 1e-11  # Eigenvalues of the scaled normal equations below this are zero up to rounding.


def monthly_effects(cells: pd.DataFrame, base_month: str) -> pd.DataFrame:
    """Effects of one platform's months against the base month, from its cells (month, zone, hour, n, total)."""
    codes, width, months = [], 0, None
    for factor in ("month", "zone", "hour"):
        code, levels = pd.factorize(cells[factor], use_na_sentinel=False, sort=factor == "month")
        months = levels if factor == "month" else months
        codes.append(code + width)
        width += len(levels)
    n, total = cells["n"].to_numpy(float), cells["total"].to_numpy(float)
    total = total - n * (total.sum() / n.sum())  # Small numbers keep their digits; a constant changes no effect.
    normal, right = np.zeros((width, width)), np.zeros(width)
    for a in codes:
        np.add.at(right, a, total)
        for b in codes:
            np.add.at(normal, (a, b), n)
    scale = 1 / np.sqrt(np.diag(normal))
    values, vectors = np.linalg.eigh(normal * scale[:, None] * scale)
    known = values > UNDETERMINED
    inverse = (vectors[:, known] / values[known]) @ vectors[:, known].T * scale[:, None] * scale
    effects = inverse @ right
    left_over = total - n * sum(effects[code] for code in codes)
    zones = codes[1] - codes[1].min()
    scores = np.zeros((zones.max() + 1, width))
    for code in codes:
        np.add.at(scores, (zones, code), left_over)
    rows = []
    base = np.flatnonzero(months == base_month)
    free = vectors[:, ~known] * scale[:, None]  # Directions in which the effects can move without changing the fit.
    for k, month in enumerate(months):
        effect = error = None
        if len(base):
            contrast = np.zeros(width)
            contrast[k] += 1
            contrast[base[0]] -= 1
            if np.abs(contrast @ free).max(initial=0) <= 1e-6 * scale[[k, base[0]]].max():
                effect, error = contrast @ effects, np.sqrt(((scores @ (inverse @ contrast)) ** 2).sum())
        rows.append((month, int(n[codes[0] == k].sum()), effect, error))
    return pd.DataFrame(rows, columns=["month", "n", "effect", "std_error"]).astype({"effect": float, "std_error": float})


def pay_ratio_event_study_from(unified: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Per platform and month: ``n`` rows, the month's effect on the ratio, and its error clustered by pickup zone.

    Effects are relative to the base month, which has 0. They are NULL where the data can't tell them, as for a
    platform without trips in the base month. A platform is fitted in one task on at most
    months x zones x 24 cells.
    """
    cells = (unified.filter("pay_ratio_2024b IS NOT NULL")
             .groupBy("platform", F.col("source_month").alias("month"), F.col("PULocationID").alias("zone"),
                      F.hour("pickup_datetime").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("pay_ratio_2024b").alias("total")))

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        return monthly_effects(cells, base_month).assign(platform=key[0])[["platform", "month", "n", "effect", "std_error"]]

    found = cells.groupBy("platform").applyInPandas(fit, "platform string, month string, n long, effect double, std_error double")
    return found.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("effect", "std_error")})


def pay_ratio_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month pay ratio per platform over 2024-26, apart from changes of zones and hours."""
    return pay_ratio_event_study_from(P.unify_panels(spark, tables_dir))
