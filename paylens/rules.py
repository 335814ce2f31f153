"""Pay-rule and study parameters.

The minimum-pay rule pays a per-mile and a per-minute rate, grossed up by
utilisation factors. Everything the analyses treat as a constant of the rule
or the study design lives here so a user can re-run any analysis under other
rates, dates or licences.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RateStep:
    """Per-mile and per-minute rates in force from ``effective_from`` (request time)."""
    effective_from: str
    per_mile: float
    per_minute: float


@dataclass(frozen=True)
class PayRule:
    """A minimum-pay rule: dated rate steps plus utilisation and cost parameters.

    ``utilisation`` grosses up both rates (contemporaneous regime);
    ``retro_distance_utilisation`` and ``retro_time_utilisation`` gross up the
    mile and minute parts separately (retrospective regime).
    """
    steps: tuple[RateStep, ...]
    utilisation: float = 0.58
    retro_distance_utilisation: float = 0.685
    retro_time_utilisation: float = 0.533
    expense_per_mile: float = 0.789
    min_wage_per_minute: float = 16.0 / 60.0


# 2024 rule: rates before and from the March 2024 adjustment (dollars per mile, per minute).
RULE_2024 = PayRule(steps=(
    RateStep("1900-01-01 00:00:00", 0.759, 0.326),
    RateStep("2024-03-01 00:00:00", 0.789, 0.338),
))

# Fixed counterfactual yardstick: the March 2024 rates held constant.
COUNTERFACTUAL_2024B = PayRule(steps=(RateStep("1900-01-01 00:00:00", 0.789, 0.338),))


@dataclass(frozen=True)
class Study:
    """Study design: licences, windows, cut dates and zone classes."""
    # Operator licences the pay analyses cover, with the platform name reported for each.
    platforms: tuple[tuple[str, str], ...] = (("HV0103", "Vela"), ("HV0105", "Rook"))
    first_2024_month: str = "2024-01"
    last_2024_month: str = "2024-12"
    first_recent_month: str = "2025-01"
    last_recent_month: str = "2026-02"
    recent_window: tuple[str, str] = ("2025-01-01 00:00:00", "2026-03-01 00:00:00")
    # Dispatch gap (pickup - request, exact seconds) a 2024 panel trip must fall in.
    dispatch_gap_s: tuple[float, float] = (30.0, 3600.0)
    # Rule periods of the recent panel: 'pre' before the first cut, 'transition' before the second.
    period_cuts: tuple[str, str] = ("2025-06-01 00:00:00", "2025-07-01 00:00:00")
    rule_date: str = "2025-06-06"
    congestion_start: str = "2025-01-05 00:00:00"
    rate_change_2024: str = "2024-03-01 00:00:00"
    # Zone ids 1..in_city_max are city zones; higher ids are unknown or outside.
    in_city_max: int = 263
    default_zone_class: str = "Boro Zone"
    band: tuple[float, float] = (0.98, 1.02)
    modal_range: tuple[float, float] = (0.90, 1.30)
    # Modal window in hundredths around the modal bin (inclusive).
    modal_window_cents: tuple[int, int] = (-2, 2)

    @property
    def licences(self) -> list[str]:
        return [lic for lic, _ in self.platforms]


STUDY = Study()

# Unpaid-time sample bounds (seconds, inclusive) for the operator that reports driver arrival.
UNPAID_SAMPLE = {
    "platform": "Vela",
    "search_lat_s": (30, 3600),
    "board_lat_s": (0, 1800),
    "trip_time": (60, 7200),
}


@dataclass(frozen=True)
class ReportPeriod:
    name: str
    months: tuple[str, str]  # inclusive 'YYYY-MM' range


# Reporting periods of the unified panel; months outside every range belong to none.
REPORT_PERIODS: tuple[ReportPeriod, ...] = (
    ReportPeriod("2024 (paper 1 baseline)", ("2024-01", "2024-12")),
    ReportPeriod("Pre (Jan-Jul 2025)", ("2025-01", "2025-07")),
    ReportPeriod("Post (Aug 2025-Feb 2026)", ("2025-08", "2026-12")),
)
