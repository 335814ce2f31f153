"""Every query that SQL can state, compared with its DuckDB SQL on the given tables."""

import pytest

from compare import diff, duckdb_for, tables_dir
from paylens.plans import audit, incremental, panels, reports_2024, reports_recent
from paylens.streaming import month_totals

STATED = {
    "build_base_panel_2024": (panels.build_base_panel_2024, panels.BUILD_BASE_PANEL_2024_SQL),
    "welfare_enrich_2024": (panels.welfare_enrich_2024, panels.WELFARE_ENRICH_2024_SQL),
    "ingest_trip_months": (panels.ingest_trip_months, panels.INGEST_TRIP_MONTHS_SQL),
    "enrich_counterfactual": (panels.enrich_counterfactual, panels.ENRICH_COUNTERFACTUAL_SQL),
    "unify_panels": (panels.unify_panels, panels.UNIFY_PANELS_SQL),
    "base_panel_count": (panels.base_panel_count, panels.BASE_PANEL_COUNT_SQL),
    "main_sample_share": (panels.main_sample_share, panels.MAIN_SAMPLE_SHARE_SQL),
    "trips_by_month": (panels.trips_by_month, panels.TRIPS_BY_MONTH_SQL),
    "trips_by_platform": (panels.trips_by_platform, panels.TRIPS_BY_PLATFORM_SQL),
    "congestion_fee_summary": (panels.congestion_fee_summary, panels.CONGESTION_FEE_SUMMARY_SQL),
    "distinct_pickup_zones": (panels.distinct_pickup_zones, panels.DISTINCT_PICKUP_ZONES_SQL),
    "distinct_months": (panels.distinct_months, panels.DISTINCT_MONTHS_SQL),
}
for _mod in (reports_2024, reports_recent, audit):
    for _name in dir(_mod):
        if _name.endswith("_SQL") and not _name.startswith("_"):
            _query = _name[: -len("_SQL")].lower()
            if hasattr(_mod, _query):
                STATED[_query] = (getattr(_mod, _query), getattr(_mod, _name))

SLOW = {
    "append_month_partition": (incremental.append_month_partition,
                               incremental.APPEND_MONTH_PARTITION_SQL),
    "bunching_series_upsert": (incremental.bunching_series_upsert,
                               incremental.BUNCHING_SERIES_UPSERT_SQL),
    "streaming_month_totals": (month_totals.streaming_month_totals,
                               month_totals.STREAMING_MONTH_TOTALS_SQL),
}
HEADLINE = ["unify_panels", "monthly_modal_bunching", "pay_ratio_stats_contemp",
            "zone_hour_platform_panel", "implied_rates", "latency_cdf",
            "dispatch_latency_percentiles", "duplicate_trip_rows"]

_cons = {}


def _con(sf):
    if sf not in _cons:
        _cons[sf] = duckdb_for(tables_dir(sf))
    return _cons[sf]


def _check(spark, sf, fn, sql):
    problems = diff(fn(spark, tables_dir(sf)), _con(sf), sql)
    assert not problems, "\n".join(problems)


def test_every_named_query_with_sql_is_covered():
    assert len(STATED) >= 60


@pytest.mark.parametrize("name", sorted(STATED))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_matches_sql(spark, sf, name):
    fn, sql = STATED[name]
    _check(spark, sf, fn, sql)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_incremental_and_streaming_final_state_matches_sql(spark, name):
    fn, sql = SLOW[name]
    _check(spark, "sf0.001", fn, sql)


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_queries_at_larger_scale(spark, name):
    fn, sql = STATED[name]
    _check(spark, "sf0.01", fn, sql)
