"""Label cleaning, the hourly demand forecast and the churn model on made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest

from dabba.operators import churn, forecasts, labels
from dabba.plans import jobs, maintenance
from dabba.sources.tables import ROW_IDS, read_table, table_path

from .test_hand_cases import order, table, ts


@pytest.mark.parametrize("most_broadcast", [labels.MOST_BROADCAST, 0])
def test_labels_take_their_most_frequent_spelling(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(labels, "MOST_BROADCAST", most_broadcast)
    at = ts("2025-01-01 00:00:00")
    folder = tempfile.mkdtemp(prefix="dabba-labels-test-")
    cities = ["Goa", "goa", " GOA\t", None, "São  Paulo", "são  paulo", "São Paulo", ""]
    rows = {
        "app_users": [(i, "A", c, "No", at) for i, c in enumerate(cities)],
        "restaurants": [(1, "Thai ", D("1"), "goa", "LIC1", None, None), (2, "thai", D("1"), "goa", "LIC2", None, None)],
        "delivery_agents": [(1, "R", "GOA", "Bike\n", at), (2, "R", "goa ", "bike", at), (3, "R", None, "Bike", at)],
        # The repeated row counts once, so the two spellings tie and the first in binary order stays.
        "app_sessions": [(1, 1, at, "google", "Mobile")] * 3 + [(2, 1, at, "Google", "mobile"), (3, 1, at, None, "mobile")],
        "food_orders": [order(1, 1, 10, 0, mode="UPI"), order(2, 2, 10, 0, mode=None)],
        "menu": [(1, 1, "Dosa, plain ", D("1")), (2, 1, "dosa, plain", D("1")), (3, 1, "Dosa plain", D("1")), (4, 1, "dosa, plain", D("1"))],
    }
    for name, own in rows.items():
        table(spark, name, own).write.parquet(table_path(folder, name))
    found = {tuple(r) for r in maintenance.standardise_labels(spark, folder, f"{folder}/clean").collect()}
    assert found == {
        ("app_users", "city", "Goa", "goa", 1), ("app_users", "city", " GOA\t", "goa", 1), ("app_users", "city", "são  paulo", "São  Paulo", 1),
        ("delivery_agents", "city", "GOA", "goa", 1), ("delivery_agents", "city", "goa ", "goa", 1),
        ("restaurants", "cuisine", "Thai ", "Thai", 1), ("restaurants", "cuisine", "thai", "Thai", 1),
        ("delivery_agents", "vehicle_type", "Bike\n", "Bike", 1), ("delivery_agents", "vehicle_type", "bike", "Bike", 1),
        ("app_sessions", "utm_source", "google", "Google", 1), ("app_sessions", "device_type", "Mobile", "mobile", 1),
        ("menu", "fooditem_name", "Dosa, plain ", "dosa, plain", 1)}
    clean = f"{folder}/clean/tables"
    for name, own in rows.items():
        stored = read_table(spark, clean, name)
        assert stored.count() == len(own) and stored.columns == table(spark, name, own).columns
        changed = {column for columns in labels.LABEL_GROUPS.values() for t, column in columns if t == name}
        kept = [c for c in stored.columns if c not in changed]
        assert Counter(map(tuple, stored.select(*kept).collect())) == Counter(map(tuple, table(spark, name, own).select(*kept).collect()))
        assert ROW_IDS[name] in kept
    assert maintenance.standardise_labels(spark, clean, f"{folder}/again").count() == 0


def test_demand_has_every_hour_and_learns_only_from_earlier_weeks(spark):
    restaurants = table(spark, "restaurants", [(i, None, D("1"), c, f"LIC{i}", None, None) for i, c in enumerate(["Goa", "Goa", "Pune"])])
    start = ts(forecasts.WEEK_START)
    # Two orders at every noon in Goa, one more on the first day of each week; none in Pune.
    times = [(start + dt.timedelta(days=d, hours=12, minutes=m), r) for d in range(-100, 7) for m, r in ((0, 0), (59, 1), *([(5, 1)] * (d % 7 == 0)))]
    orders = table(spark, "food_orders", [order(i, i, 10, 0, when=str(t), rest=r) for i, (t, r) in enumerate(times)] + [order(9999, 1, 10, 0, rest=None)])
    demand = forecasts.hourly_demand(orders, restaurants).cache()
    assert demand.count() == 2 * forecasts.WEEK * (forecasts.HISTORY + 1)
    assert {(r.city, r.slot, r.orders) for r in demand.where("orders > 0 and week = 0").collect()} == {
        ("Goa", 12 + 24 * d, 3.0 if d == 0 else 2.0) for d in range(7)}
    run = forecasts.demand_forecast(forecasts.demand_features(demand))
    found = {(r.city, r.hour_start): r.expected_orders for r in run.predictions.collect()}
    assert set(found) == {(c, start + dt.timedelta(hours=h)) for c in ("Goa", "Pune") for h in range(forecasts.WEEK)}
    assert abs(found["Goa", start + dt.timedelta(hours=12)] - 3) < 0.2 and found["Pune", start] < 0.1 and min(found.values()) >= 0
    # What happens in the forecast week changes nothing.
    later = forecasts.hourly_demand(orders.where(f"order_time < timestamp_ntz'{forecasts.WEEK_START}'"), restaurants)
    again = {(r.city, r.hour_start): r.expected_orders for r in forecasts.demand_forecast(forecasts.demand_features(later)).predictions.collect()}
    assert again == pytest.approx(found)


def test_buyers_are_described_by_what_was_known(spark):
    assert churn.two_months_on(dt.date(2025, 5, 1)) == dt.date(2025, 7, 1) and churn.two_months_on(dt.date(2024, 11, 1)) == dt.date(2025, 1, 1)
    rows = [(1, "2025-04-30 23:59:59"), (1, "2025-06-30 23:59:59"), (2, "2025-04-01 00:00:00"), (2, "2025-07-01 00:00:00"), (3, "2025-05-01 00:00:00")]
    orders = spark.createDataFrame([(u, ts(t), D("5")) for u, t in rows], "user_id long, order_time timestamp_ntz, revenue decimal(16,4)")
    sessions = table(spark, "app_sessions", [(1, 1, ts("2025-04-30 23:00:00"), None, None), (2, 1, ts("2025-05-01 00:00:00"), None, None)])
    found = {r.user_id: r for r in churn.buyers_at(orders, sessions, dt.date(2025, 5, 1)).collect()}
    assert {u: r.churned for u, r in found.items()} == {1: 0.0, 2: 1.0}
    assert [round(2.718281828 ** found[1][c] - 1, 3) for c in ("recency", "orders", "visits", "last_visit")] == [1, 1, 1, 1]
    assert [round(2.718281828 ** found[2][c] - 1, 3) for c in ("recency", "orders_30", "visits", "last_visit")] == [30, 1, 0, 30]


def test_learned_reports_keep_up_with_simple_ones(spark, sf001):
    risk = jobs.churn_risk_model(spark, sf001).toPandas()
    assert risk.churn_probability.between(0, 1).all() and risk.user_id.is_unique and len(risk)
    assert dict(jobs.city_hour_demand_forecast(spark, sf001).dtypes)["hour_start"] == "timestamp_ntz"
