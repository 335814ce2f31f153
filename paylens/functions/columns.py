"""Pay-rule and sample-definition columns.

Each builder returns a Column so the analyses stay declarative: Catalyst
folds the constants, prunes unused inputs and keeps everything inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import ColumnOrName, _c, lit, ntz, round_half_away, safe_div
from paylens.rules import PayRule, Study
from paylens.sources.dims import broadcast_if_small


def platform_of(licence: ColumnOrName, study: Study) -> Column:
    """Platform name of a licence code; NULL for licences outside the study."""
    expr = None
    for lic, name in study.platforms:
        cond = _c(licence) == F.lit(lic)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def in_city(pu: ColumnOrName, do: ColumnOrName, study: Study) -> Column:
    """Both zones are city zones (1..in_city_max); FALSE when a zone is NULL."""
    top = study.in_city_max
    return F.coalesce(_c(pu).between(1, top) & _c(do).between(1, top), F.lit(False))


def flag_not_shared_tolerant(flag: ColumnOrName) -> Column:
    """A shared flag counts as 'not shared' when NULL, 'N' or 'n' (exact text)."""
    return _c(flag).isNull() | _c(flag).isin("N", "n")


def non_shared_tolerant(request_flag: ColumnOrName, match_flag: ColumnOrName) -> Column:
    """Both shared flags are NULL, 'N' or 'n' (the 2024 sample definition)."""
    return flag_not_shared_tolerant(request_flag) & flag_not_shared_tolerant(match_flag)


def non_shared_strict(request_flag: ColumnOrName, match_flag: ColumnOrName) -> Column:
    """Both shared flags are exactly 'N' (the 2025-26 sample definition); NULL fails."""
    return F.coalesce((_c(request_flag) == F.lit("N")) & (_c(match_flag) == F.lit("N")),
                      F.lit(False))


def rate_at(request: ColumnOrName, rule: PayRule, which: str) -> Column:
    """Per-mile (``which='mile'``) or per-minute rate in force at ``request``."""
    steps = sorted(rule.steps, key=lambda s: s.effective_from)

    def value(step):
        return step.per_mile if which == "mile" else step.per_minute

    expr = lit(value(steps[0]))
    for step in steps[1:]:
        expr = F.when(_c(request) >= ntz(step.effective_from), lit(value(step))).otherwise(expr)
    return expr


def min_pay_contemporaneous(miles: ColumnOrName, minutes: ColumnOrName,
                            rate_mile: ColumnOrName, rate_min: ColumnOrName,
                            rule: PayRule) -> Column:
    """(miles * rate_mile + minutes * rate_min) / utilisation."""
    return (_c(miles) * _c(rate_mile) + _c(minutes) * _c(rate_min)) / lit(rule.utilisation)


def min_pay_retrospective(miles: ColumnOrName, minutes: ColumnOrName,
                          rate_mile: ColumnOrName, rate_min: ColumnOrName,
                          rule: PayRule) -> Column:
    """miles * rate_mile / u_distance + minutes * rate_min / u_time."""
    return (_c(miles) * _c(rate_mile) / lit(rule.retro_distance_utilisation)
            + _c(minutes) * _c(rate_min) / lit(rule.retro_time_utilisation))


def counterfactual_min_pay(miles: ColumnOrName, trip_time: ColumnOrName, rule: PayRule) -> Column:
    """Fixed-rate minimum: (rate_mile * miles + rate_min * trip_time / 60) / utilisation."""
    step = rule.steps[-1]
    return ((lit(step.per_mile) * _c(miles) + lit(step.per_minute) * _c(trip_time) / lit(60.0))
            / lit(rule.utilisation))


def counterfactual_retro_min_pay(miles: ColumnOrName, trip_time: ColumnOrName,
                                 rule: PayRule) -> Column:
    """Fixed-rate retrospective minimum: rate_mile*miles/u_d + rate_min*(trip_time/60)/u_t."""
    step = rule.steps[-1]
    return (lit(step.per_mile) * _c(miles) / lit(rule.retro_distance_utilisation)
            + lit(step.per_minute) * (_c(trip_time) / lit(60.0))
            / lit(rule.retro_time_utilisation))


def pay_ratio(pay: ColumnOrName, minimum: ColumnOrName) -> Column:
    """driver pay over the minimum; NULL when the minimum is 0."""
    return safe_div(pay, minimum)


def rounded4(col: ColumnOrName) -> Column:
    """The 4-decimal rounding the recent panel stores its money and ratio columns with."""
    return round_half_away(col, 4)


def take_rate(fare: ColumnOrName, pay: ColumnOrName) -> Column:
    """(fare - pay) / fare; NULL when the fare is 0."""
    return safe_div(_c(fare) - _c(pay), fare)


def with_zone_class(df: DataFrame, zone_col: str, rule_zones: DataFrame, study: Study,
                    out_col: str = "service_zone") -> DataFrame:
    """Attach the rule zone class of ``zone_col`` ('Airport', 'Yellow Zone', else the default).

    The rule-zone table holds one row per zone id; after a row-count check it
    is broadcast, so the fact side is never shuffled for this join.
    """
    classes = (rule_zones.select(F.col("LocationID").cast("long").alias("_zc_id"),
                                 F.col("zone_class").alias("_zc_class")))
    joined = df.join(broadcast_if_small(classes), F.col(zone_col) == F.col("_zc_id"), "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_zc_class"),
                                                  F.lit(study.default_zone_class)))
            .drop("_zc_id", "_zc_class"))


def main_sample_2024() -> Column:
    """The 2024 main analysis sample: non-shared, in-city, positive fare and pay."""
    return ((F.col("non_shared") == 1) & (F.col("in_city") == 1)
            & (F.col("base_passenger_fare") > 0) & (F.col("driver_pay") > 0))


def in_band(ratio: ColumnOrName, lo: float, hi: float) -> Column:
    """Ratio within [lo, hi], both ends inclusive; NULL ratio is outside."""
    return F.coalesce(_c(ratio).between(lit(lo), lit(hi)), F.lit(False))
