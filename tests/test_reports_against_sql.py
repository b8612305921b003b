"""Every report with a plain-SQL statement returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from dabba.operators.sql_definitions import BY_QUERY
from dabba.plans import jobs, maintenance, reporting
from dabba.streaming import jobs as streaming

from .conftest import duck_for, rows_equal


def _job(name: str):
    for module in (jobs, maintenance, streaming, reporting):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_report_matches_sql(spark, sf001, name):
    df = _job(name)(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    con = duck_for(sf001)
    rel = con.sql(BY_QUERY[name])
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    rows_equal(got, want)


@pytest.mark.parametrize("name", ["city_performance", "order_ledger", "meal_pairings", "customer_rfm",
                                  "membership_comparison", "restaurant_shares", "session_summary", "busiest_hours",
                                  "raw_table_profile", "orphan_reference_report", "order_integrity_check",
                                  "dedupe_raw_tables", "streaming_daily_revenue", "payment_mode_cancellations",
                                  "rating_band_performance", "hourly_delivery_performance", "funnel_dropoff",
                                  "rider_city_load", "page_transitions", "channel_attribution", "cross_restaurant_combos",
                                  "order_status_history", "streaming_cart_reminders", "weekly_top_cuisine",
                                  "gold_trial_candidates", "ledger_rate_scenarios"])
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    df = _job(name)(spark, odd)
    got = [tuple(r) for r in df.collect()]
    want = duck_for(odd).sql(BY_QUERY[name]).fetchall()
    rows_equal(got, want)
