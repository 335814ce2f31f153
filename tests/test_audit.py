"""The one-file audit table holds exactly the rows of the single-purpose audits it combines."""

import pytest

from compare import tables_dir
from paylens.plans import audit


def _section(rows, name):
    return sorted((r.item, r.value) for r in rows if r.section == name)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_audit_sections_equal_their_queries(spark, sf):
    folder = tables_dir(sf)
    rows = audit.monthly_trip_audit(spark, folder).collect()
    assert {r.section for r in rows} <= {
        "schema", "rows", "license_pct", "null_pct", "dispatch_s", "search_s",
        "dispatch_cum_share", "dispatch_p50_by_hour", "requests_by_hour", "pay_histogram_n",
        "pay_histogram_from"}

    def want(df, item, value):
        return sorted((None if r[item] is None else str(r[item]),
                       None if r[value] is None else float(r[value])) for r in df.collect())

    n_rows = audit.row_count(spark, folder).first().n_rows
    assert _section(rows, "rows") == [("n_rows", float(n_rows))]
    assert _section(rows, "null_pct") == want(
        audit.null_profile(spark, folder), "field", "null_pct")
    dispatch = audit.dispatch_latency_percentiles(spark, folder)
    assert _section(rows, "dispatch_s") == sorted(
        (f"p{r.p}", r.value) for r in dispatch.collect())
    search = audit.search_latency_percentiles(spark, folder)
    assert _section(rows, "search_s") == sorted((f"p{r.p}", r.value) for r in search.collect())
    assert _section(rows, "dispatch_p50_by_hour") == want(
        audit.latency_by_hour(spark, folder), "hr", "p50")
    assert _section(rows, "requests_by_hour") == want(
        audit.demand_by_hour(spark, folder), "hr", "trips")
    assert _section(rows, "pay_histogram_n") == want(
        audit.driver_pay_histogram(spark, folder), "bin", "n")
    assert _section(rows, "pay_histogram_from") == want(
        audit.driver_pay_histogram(spark, folder), "bin", "bin_lo")
    assert len(_section(rows, "schema")) == audit.schema_describe(spark, folder).count()
