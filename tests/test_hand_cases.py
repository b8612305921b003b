"""Hand-computed cases for the ledger, the rounding rules and each report's traps.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dabba.functions.expressions import pct, ratio
from dabba.operators import customers, growth, ledger, operations, partners
from dabba.sources.tables import SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def order(oid, session, price, fee, when="2025-01-10 12:00:00", qty=1, mode="UPI", rest=1, product=10, rider=5,
          delivered=None):
    t = ts(when)
    return (oid, session, t, delivered if delivered is not None else t + dt.timedelta(minutes=30), qty, mode, rest,
            product, rider, None if price is None else D(str(price)), None if fee is None else D(str(fee)))


def cancel(cid, oid, flag, when="2025-01-10 13:00:00"):
    return (cid, ts(when), oid, 10, D("1.00"), flag)


def test_ratio_and_pct_round_half_away_from_zero(spark):
    row = spark.range(1).select(
        ratio(F.lit(201), F.lit(200)).alias("a"), pct(F.lit(23), F.lit(160)).alias("b"),
        ratio(F.lit(1), F.lit(0)).alias("c"), pct(F.lit(-23), F.lit(160)).alias("d"),
        ratio(F.lit(None).cast("int"), F.lit(3)).alias("e"), ratio(F.lit(2), F.lit(None).cast("int")).alias("f"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == (1.01, 14.38, None, -14.38, None, None)


@pytest.fixture()
def city_case(spark):
    users = table(spark, "app_users", [
        (1, "A", "North", "Yes", ts("2024-01-01 00:00:00")),
        (2, "B", "North", "No", ts("2024-01-01 00:00:00")),
        (3, "C", "South", None, ts("2024-01-01 00:00:00")),
        (4, "D", "West", "No", ts("2024-01-01 00:00:00")),
    ])
    sessions = table(spark, "app_sessions", [
        (10, 1, ts("2025-01-10 11:50:00"), "google", "mobile"),
        (11, 1, ts("2025-01-11 11:50:00"), "email", "mobile"),
        (12, 2, ts("2025-01-12 11:50:00"), None, "tablet"),
        (12, 2, ts("2025-01-12 11:50:00"), None, "tablet"),   # an exact repeated row
        (13, 2, ts("2025-01-13 11:50:00"), "direct", "desktop"),
        (14, 3, ts("2025-01-14 11:50:00"), "Google", None),
        (15, None, ts("2025-01-15 11:50:00"), "facebook", "mobile"),  # a guest session
    ])
    orders = table(spark, "food_orders", [
        order(100, 10, 400, 20), order(101, 11, 201, 0), order(102, 12, 600, 30), order(102, 12, 600, 30),
        order(103, 14, 250, 10), order(104, 15, 100, 5),
    ])
    cancelled = table(spark, "order_items_cancelled", [
        cancel(1, 102, "No"), cancel(2, 102, "Yes"), cancel(3, 103, None), cancel(4, 999, "Yes"),
    ])
    return users, sessions.dropDuplicates(["app_session_id"]), orders.dropDuplicates(["order_id"]), cancelled


def test_ledger_rates_are_parameters(spark, city_case):
    _, _, orders, cancelled = city_case
    led = ledger.net_orders(orders, cancelled, commission="0.10", rescue_loss="0.20")
    rows = {r.order_id: r for r in led.collect()}
    assert rows[100].gross_platform_revenue_per_order == D("60") and rows[102].loss_per_order == D("126")
    impact = growth.rescue_impact(led).where("time_frame like 'Post%'").first()
    assert (impact.total_loss, impact.total_loss_avoided, impact.pct_loss_avoided) == (386.0, 504.0, 56.63)


def test_ledger_statuses_revenue_and_loss(spark, city_case):
    _, _, orders, cancelled = city_case
    rows = {r.order_id: r for r in ledger.net_orders(orders, cancelled).collect()}
    assert set(rows) == {100, 101, 102, 103, 104}
    assert (rows[100].order_status, rows[100].gross_platform_revenue_per_order, rows[100].loss_per_order) == \
        ("Completed", D("120.0000"), D("0.0000"))
    assert rows[101].gross_platform_revenue_per_order == D("50.2500")
    assert (rows[102].order_status, rows[102].loss_per_order) == ("Food Rescue Availed", D("315.0000"))
    assert (rows[103].order_status, rows[103].loss_per_order) == ("Cancelled", D("260.0000"))


def test_cancellation_rollup_flag_order(spark):
    c = table(spark, "order_items_cancelled", [
        cancel(1, 1, "No"), cancel(2, 1, "Yes"), cancel(2, 1, "Yes"), cancel(3, 2, "yes"), cancel(4, 2, "No"),
        cancel(5, 3, None), cancel(6, 4, "yes"),
    ])
    got = {r.order_id: (r.food_rescue_availed, r.cancelled_lines) for r in ledger.cancellation_rollup(c).collect()}
    assert got == {1: ("Yes", 2), 2: ("No", 2), 3: (None, 1), 4: (None, 1)}


def test_city_performance_hand_computed(spark, city_case):
    users, sessions, orders, cancelled = city_case
    led = ledger.net_orders(orders, cancelled)
    got = {r.city: tuple(r)[1:] for r in growth.city_performance(users, sessions, led).collect()}
    assert got["North"] == (170.25, 2, 85.13, 50.0, 315.0)
    assert got["South"] == (0.0, 0, None, 0.0, 260.0)
    assert got["West"] == (None, 0, None, None, None)


def test_traffic_source_counts_guests_and_maps_casing(spark, city_case):
    _, sessions, orders, cancelled = city_case
    led = ledger.net_orders(orders, cancelled)
    got = {r.traffic_source: (r.total_sessions, r.total_orders) for r in
           growth.traffic_source_performance(sessions, led).collect()}
    assert got == {"paid_traffic": (2, 2), "brand_driven": (1, 1), "organic": (3, 0)}


def test_rescue_impact_boundaries(spark):
    orders = table(spark, "food_orders", [
        order(1, 1, 100, 0, when="2024-10-31 23:59:59"), order(2, 2, 100, 0, when="2024-11-01 00:00:00"),
        order(3, 3, 100, 0, when="2024-11-02 00:00:00"),
    ]).union(table(spark, "food_orders", [(4, 4, None, None, 1, "UPI", 1, 1, 1, D("50.00"), D("0.00"))]))
    cancelled = table(spark, "order_items_cancelled", [cancel(1, 1, "No"), cancel(2, 2, "Yes"), cancel(3, 4, "No")])
    got = {r.time_frame: tuple(r)[1:] for r in growth.rescue_impact(ledger.net_orders(orders, cancelled)).collect()}
    assert got["Pre Food Rescue Feature"] == (100.0, 0.0, None)
    assert got["Post Food Rescue Feature"] == (50.0, 50.0, 50.0)
    assert got["error"] == (50.0, 0.0, None)


def test_monthly_trend_skips_empty_months(spark):
    orders = table(spark, "food_orders", [
        order(1, 1, 100, 0, when="2025-01-05 10:00:00"), order(2, 2, 100, 0, when="2025-01-06 10:00:00"),
        order(3, 3, 100, 0, when="2025-03-05 10:00:00"), order(4, 4, 100, 0, when="2025-03-06 10:00:00"),
        order(5, 5, 100, 0, when="2025-03-07 10:00:00"), order(6, 6, 100, 0, when="2025-07-07 10:00:00"),
    ])
    empty = table(spark, "order_items_cancelled", [])
    rows = growth.monthly_trend(ledger.net_orders(orders, empty)).collect()
    assert [(r.month, r.order_count, r.mom_order_pct, r.rolling_3m_orders) for r in rows] == \
        [(1, 2, None, 2), (3, 3, 50.0, 5)]


def test_forecast_compounds_from_base_month(spark):
    growth_row = spark.createDataFrame(
        [(1074, 1064, -0.93, 1150, 8.08, 1168, 1.57)],
        "mar_2025_users bigint, apr_2025_users bigint, apr_mom_change_rate double, may_2025_users bigint, "
        "may_mom_change_rate double, jun_2025_users bigint, jun_mom_change_rate double",
    )
    r = growth.active_user_forecast(growth_row).first()
    assert tuple(r) == (1202, 1207, 1237, 1247)
    avg = growth.growth_averages(growth_row).first()
    assert (avg.simple_average_mom, avg.weighted_average_mom, avg.base_month_users) == (2.9067, 3.3233, 1168)


def test_cart_size_minutes_truncate_and_error_band(spark):
    orders = table(spark, "food_orders", [
        order(1, 1, 100, 10, when="2025-01-01 10:00:50", qty=0, delivered=ts("2025-01-01 10:02:10")),
        order(2, 2, 100, None, qty=None),
    ])
    rows = {r.order_cart_size: r for r in operations.cart_size_delivery(
        ledger.net_orders(orders, table(spark, "order_items_cancelled", []))).collect()}
    assert rows["Error"].average_delivery_time == 16  # minutes 1 and 30, mean 15.5 rounds half up
    assert rows["Error"].average_delivery_fee == 10.0
    assert rows["Error"].delivery_fee_pct_of_gmv == pct_value(10, 110)


def pct_value(a, b):
    from decimal import ROUND_HALF_UP
    return float((D(100) * D(a) / D(b)).quantize(D("0.01"), rounding=ROUND_HALF_UP))


def test_busiest_hours_ties_and_null_cells(spark):
    sunday = "2025-01-05"
    sessions = table(spark, "app_sessions", [
        (1, None, ts(f"{sunday} 08:10:00"), None, None), (2, None, ts(f"{sunday} 09:10:00"), None, None),
    ])
    rows = operations.busiest_hours(sessions).collect()
    assert [(r.hour, r.busiest_hour_ranking, r.total_sessions, r.monday, r.sunday) for r in rows] == \
        [(8, 1, 1, None, 1), (9, 1, 1, None, 1)]


def test_rider_underutilisation_example(spark):
    counts = [1, 1, 1, 2, 3, 9]
    rows, oid = [], 0
    for rider, n in enumerate(counts, start=1):
        for _ in range(n):
            oid += 1
            rows.append(order(oid, oid, 100, 0, rider=rider))
    rows.append(order(999, 999, 100, 0, rider=None))
    agents = table(spark, "delivery_agents", [(r, f"R{r}", "X", "bike", ts("2024-01-01 00:00:00")) for r in range(1, 9)])
    led = ledger.net_orders(table(spark, "food_orders", rows), table(spark, "order_items_cancelled", []))
    ranks = {r.delivery_agent_id: r.count_rank for r in operations.rider_delivery_ranks(agents, led).collect()}
    assert ranks == {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 4}
    r = operations.rider_underutilisation(agents, led).first()
    assert (r.riders_below_p25_count, r.under_utilisation_rate) == (3, 50.0)


def test_customer_rfm_rank_gaps(spark):
    users = table(spark, "app_users", [(u, f"U{u}", "C", "No", ts("2024-01-01 00:00:00")) for u in (1, 2, 3, 4)])
    sessions = table(spark, "app_sessions", [(u, u, ts("2025-01-01 00:00:00"), None, None) for u in (1, 2, 3)])
    orders = table(spark, "food_orders", [order(1, 1, 400, 0), order(2, 2, 400, 0), order(3, 3, 200, 0)])
    led = ledger.net_orders(orders, table(spark, "order_items_cancelled", []))
    got = [(r.ranking, r.user_id) for r in customers.customer_rfm(users, sessions, led).collect()]
    assert got == [(1, 1), (1, 2), (3, 3)]


def test_order_value_bands_have_gaps(spark):
    grosses = ["300", "300.50", "301", "600.50", "900", "900.01"]
    orders = table(spark, "food_orders", [order(i, i, g, 0) for i, g in enumerate(grosses, start=1)])
    led = ledger.net_orders(orders, table(spark, "order_items_cancelled", []))
    band = customers.value_band(F.col("total_price") + F.col("delivery_fee_paid"))
    got = [r.b for r in led.orderBy("order_id").select(band.alias("b")).collect()]
    assert got == ["Low Value Order", None, "Standard Value Order", None, "High Value Order", "Mega Value Order"]


def test_top_restaurants_tie_break_and_unknown_restaurant(spark):
    restaurants = table(spark, "restaurants", [
        (1, "X", D("100"), "C", "LIC0000001", D("4.0"), 10), (2, "X", D("100"), "C", "LIC0000002", D("4.0"), 10),
    ])
    orders = table(spark, "food_orders", [order(1, 1, 100, 0, rest=2), order(2, 2, 100, 0, rest=1),
                                          order(3, 3, 100, 0, rest=77)])
    led = ledger.net_orders(orders, table(spark, "order_items_cancelled", []))
    rows = partners.top_restaurants_by_city(led, restaurants).collect()
    known = [(r.city, r.city_wise_rank, r.restaurant_id) for r in rows if r.city is not None]
    assert known == [("C", 1, 1), ("C", 2, 2)]
    unknown = [r for r in rows if r.city is None]
    assert len(unknown) == 1 and unknown[0].restaurant_id is None and unknown[0].city_commission_share_pct is None
    assert unknown[0].national_commission_share_pct == 33.33


def test_top_rated_filters_reviews_only(spark):
    restaurants = table(spark, "restaurants", [
        (1, "X", D("100"), "C", "L", D("5.0"), 10), (2, "X", D("100"), "C", "L", D("2.5"), 30),
        (3, "X", D("100"), "C", "L", D("4.0"), 20),
    ])
    assert [r.restaurant_id for r in partners.top_rated_restaurants(restaurants).collect()] == [2]


def test_meal_pairings_primary_with_other_lines(spark):
    menu = table(spark, "menu", [(10, 1, "A", D("1")), (11, 1, "B", D("1")), (12, 1, "A", D("1"))])
    orders = table(spark, "food_orders", [order(1, 1, 100, 0, product=10), order(2, 2, 100, 0, product=10)])
    items = table(spark, "order_items", [
        (1, 1, 10, 1, D("1"), "Yes"), (2, 1, 11, 1, D("1"), "No"), (3, 1, 11, 1, D("1"), "No"),
        (4, 1, 10, 1, D("1"), "No"),
        (5, 2, 10, 1, D("1"), "Yes"), (6, 2, 12, 1, D("1"), "No"), (7, 2, 99, 1, D("1"), "No"),
    ])
    led = ledger.net_orders(orders, table(spark, "order_items_cancelled", []))
    got = {(r.combo_item_1, r.combo_item_2): r.combo_order_count for r in
           partners.meal_pairings(led, items, menu).collect()}
    assert got == {("A", "B"): 1, ("A", "A"): 1, (None, None): 1}


def test_membership_counts_orders_without_lines(spark):
    users = table(spark, "app_users", [(1, "A", "C", "Yes", ts("2024-01-01 00:00:00")),
                                       (2, "B", "C", None, ts("2024-01-01 00:00:00"))])
    sessions = table(spark, "app_sessions", [(1, 1, ts("2025-01-01 00:00:00"), None, None),
                                             (2, 1, ts("2025-01-02 00:00:00"), None, None)])
    orders = table(spark, "food_orders", [order(1, 1, 100, 0), order(2, 2, 100, 0)])
    items = table(spark, "order_items", [(1, 1, 10, 3, D("1"), "Yes")])
    led = ledger.net_orders(orders, table(spark, "order_items_cancelled", []))
    got = {r.membership_status: tuple(r)[1:] for r in customers.membership_comparison(users, sessions, led, items).collect()}
    assert got["Gold Members"] == (2, 1.5, 0.0, None)
    assert got["Non-Gold Members"] == (0, None, None, None)


def test_repeat_order_gaps_cross_days(spark):
    users = table(spark, "app_users", [(1, "A", "C", "Yes", ts("2024-01-01 00:00:00"))])
    sessions = table(spark, "app_sessions", [(s, 1, ts("2025-01-01 00:00:00"), None, None) for s in (1, 2, 3, 4)])
    orders = table(spark, "food_orders", [
        order(1, 1, 100, 0, when="2025-01-01 10:00:00"), order(2, 2, 100, 0, when="2025-01-01 22:00:00"),
        order(3, 3, 100, 0, when="2025-01-04 10:00:00"), order(4, 4, 100, 0, when="2025-01-04 10:00:00"),
    ])
    led = ledger.net_orders(orders, table(spark, "order_items_cancelled", []))
    r = customers.repeat_order_gaps(users, sessions, led).first()
    assert (r.completed_orders, r.mean_gap_days, r.max_gap_days) == (4, 1.0, 2.5)


def test_dish_cancellations_count_every_dish_of_an_order(spark, city_case):
    _, _, orders, _ = city_case
    items = spark.createDataFrame(
        [(100, 10), (101, 10), (102, 10), (102, 10), (103, 10), (104, 10), (104, 11), (999, 10)], "order_id long, food_item_id long")
    cancelled = spark.createDataFrame([(102, 10), (100, 11), (103, 12), (999, 11)], "order_id long, food_item_id long")
    menu = table(spark, "menu", [(10, 1, "Curry ", D("1")), (11, 1, "Rice", D("1")), (12, 1, "Naan", D("1")), (13, 1, "Tea", D("1"))])
    restaurants = table(spark, "restaurants", [(1, "Thai", D("100"), "Goa", "LIC0000001", D("4.0"), 5)])
    # Dishes 11 and 12 are only sold as sides; dish 10 is the primary dish of every order.
    assert sorted(map(tuple, partners.dish_cancellations(orders, items, cancelled, menu, restaurants).collect())) == [
        (10, "Goa", 5, 1, 20.0, False, 30), (11, "Goa", 2, 1, 50.0, True, 30), (12, "Goa", 1, 1, 100.0, True, 30)]


def test_weekly_top_cuisine_goes_by_commission(spark):
    orders = table(spark, "food_orders", [
        order(1, 1, 100, 0), order(2, 2, 100, 0), order(3, 3, 900, 50, rest=2), order(4, 4, 5000, 0, rest=3), order(5, 5, 5000, 0, rest=9),
        order(6, 6, 40, 0, when="2025-01-13 00:00:00"), order(7, 7, 40, 0, when="2025-01-13 00:00:00", rest=2)])
    restaurants = table(spark, "restaurants", [
        (i, cuisine, D("100"), "Goa", f"LIC000000{i}", D("4.0"), 5) for i, cuisine in ((1, "Thai"), (2, "Dosa"), (3, None))])
    led = ledger.net_orders(orders, table(spark, "order_items_cancelled", []))
    # Thai has more orders in the first week, Dosa earns more; in the second they are equal.
    assert sorted(map(tuple, partners.weekly_top_cuisine(led, restaurants).collect())) == [
        (dt.date(2025, 1, 6), "Dosa", 225.0, 1, 81.82), (dt.date(2025, 1, 13), "Dosa", 10.0, 1, 50.0)]


def test_gold_prospects_are_above_the_average_buyer(spark, city_case):
    users, sessions, _, cancelled = city_case
    orders = table(spark, "food_orders", [order(100, 10, 400, 20), order(105, 13, 800, 0), order(106, 14, 40, 0)])
    found = customers.gold_prospects(users, sessions, ledger.net_orders(orders, cancelled)).collect()
    assert [tuple(r) for r in found] == [(2, "B", 1, 200.0, 800.0)]
