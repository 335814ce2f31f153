"""Numeric and temporal semantics shared by every analysis.

All arithmetic is double arithmetic with Python float literals (never SQL
decimals), divisions by a possibly-zero denominator yield NULL, and rounding
is half away from zero of the scaled double, so results are reproducible by
any engine that follows the same IEEE steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lit(x: float) -> Column:
    """A double literal."""
    return F.lit(float(x))


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` that is NULL when ``den`` is 0 (never raises under ANSI)."""
    return _c(num) / F.nullif(_c(den), F.lit(0))


def round_half_away(col: ColumnOrName, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals: scale, round, unscale.

    ``x * 10**digits`` is an IEEE product; rounding that double to an integer
    is exact, so 1.005 rounds to 1.0 at two decimals (its double is below
    1.005) while 2.675 rounds to 2.68 (the scaled product is exactly 267.5).
    """
    scale = float(10 ** digits)
    return F.round(_c(col) * F.lit(scale), 0) / F.lit(scale)


def cent_bin(col: ColumnOrName) -> Column:
    """Left-closed 0.01 bin of a ratio: ``floor(r * 100) / 100`` in doubles.

    A ratio stored as exactly 1.13 falls in bin 1.12 because 1.13 * 100 is
    112.99999999999999 in binary floating point; that is intended.
    """
    return F.floor(_c(col) * F.lit(100.0)) / F.lit(100.0)


def cents(col: ColumnOrName) -> Column:
    """The integer number of hundredths of a two-decimal bin value."""
    return F.round(_c(col) * F.lit(100.0), 0).cast("long")


def from_cents(col: ColumnOrName) -> Column:
    """The double nearest to ``col / 100`` for an integer ``col``."""
    return _c(col).cast("double") / F.lit(100.0)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact microseconds from ``start`` to ``end`` (BIGINT)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from ``start`` to ``end`` with fractions kept (double)."""
    return micros_between(start, end) / F.lit(1e6)


def seconds_half_even(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from ``start`` to ``end`` rounded half to even (2.5 -> 2, 59.5 -> 60), BIGINT."""
    return F.rint(seconds_between(start, end)).cast("long")


def second_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of whole-second boundaries crossed from ``start`` to ``end``.

    00:00:00.9 -> 00:01:00.4 crosses 60 boundaries although only 59.5
    seconds elapse.
    """
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", _c(start)), F.date_trunc("second", _c(end)))


def midnights_between(day0: str, ts: ColumnOrName) -> Column:
    """Number of midnights from date ``day0`` ('YYYY-MM-DD') to ``ts``; negative before."""
    return F.datediff(F.to_date(_c(ts)), F.to_date(F.lit(day0)))


def weekday_sunday0(ts: ColumnOrName) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_c(ts)) - F.lit(1)).cast("tinyint")


def ntz(text: str) -> Column:
    """A zone-less timestamp literal, e.g. ``ntz('2024-03-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def year_month(ts: ColumnOrName) -> Column:
    """'YYYY-MM' text of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def year_month_int(ts: ColumnOrName) -> Column:
    """year * 100 + month as INT."""
    return (F.year(_c(ts)) * F.lit(100) + F.month(_c(ts))).cast("int")


def share_pct(condition: Column) -> Column:
    """Aggregate: 100 * rows meeting ``condition`` / all rows (NULL condition counts as not met)."""
    return F.lit(100.0) * F.sum(F.when(condition, 1).otherwise(0)) / F.count(F.lit(1))


def count_if(condition: Column) -> Column:
    """Aggregate: rows where ``condition`` is true, as BIGINT."""
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")
