"""Page and visit journeys, dish combos, status periods, cart reminders and recommendations on made-up rows.

Every test has one key (session, account or customer) that is far busier than the others.
"""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from collections import Counter
from decimal import Decimal as D

import numpy as np
import pandas as pd

from dabba.operators import combos, history, journeys, ledger, recommendations
from dabba.streaming import jobs as streaming

from .test_hand_cases import cancel, order, table, ts


def test_page_transitions_of_a_session_that_spans_days(spark):
    random = np.random.default_rng(1)
    urls = ["/cart", "/Cart/", "/menu?x=/cart", "/search//", None, "/", "/search?q=a?b"]
    pages = ["/cart", "/cart", "/menu", "/search", None, "", "/search"]
    views, by_session = [], {}
    for i in range(900):
        session = 1 if i < 700 else int(random.integers(2, 40))
        at = ts("2025-01-01 00:00:00") + dt.timedelta(minutes=int(random.integers(0, 3000)))  # many share a minute
        k = int(random.integers(len(urls)))
        views += [(i, session, at, urls[k])] * (1 + i % 2)
        if urls[k] is not None:
            by_session.setdefault(session, []).append((at, i, pages[k]))
    moves = Counter()
    sessions = {}
    for session, seen in by_session.items():
        path = [p for _, _, p in sorted(seen)] + [None]
        for move in itertools.pairwise(path):
            moves[move] += 1
            sessions.setdefault(move, set()).add(session)
    found = journeys.page_transitions(table(spark, "app_pageviews", views)).collect()
    assert {(r.from_page, r.to_page): (r.transitions, r.sessions) for r in found} == {m: (n, len(sessions[m])) for m, n in moves.items()}
    assert abs(sum(r.share_pct for r in found if r.from_page == "/cart") - 100) < 0.05


def test_attribution_cuts_an_accounts_visits_at_each_purchase(spark):
    # User 1 visits every 20 minutes and orders in every fifth visit; the last three lead nowhere.
    start = ts("2025-01-01 00:00:00")
    sessions = [(i, 1, start + dt.timedelta(minutes=20 * i), "google" if i % 5 == 0 else "email", None) for i in range(103)]
    sessions += [(500, 2, start, "google", None), (501, 2, start, None, None), (502, None, start, "google", None)]
    orders = [order(i, i, 100, 0) for i in range(4, 103, 5)] + [order(501, 501, None, 10), order(502, 502, 100, 0), order(503, 500, 100, 0)]
    led = ledger.net_orders(table(spark, "food_orders", orders), table(spark, "order_items_cancelled", [cancel(1, 503, "No")]))
    found = {r.traffic_source: tuple(r)[1:] for r in journeys.channel_attribution(table(spark, "app_sessions", sessions), led).collect()}
    assert found == {"paid_traffic": (0, 21, 0.0, 100.0), "brand_driven": (20, 60, 500.0, 400.0), "organic": (1, 0, 0.0, 0.0)}


def test_common_buyers_equal_brute_force_for_busy_customers():
    random = np.random.default_rng(2)
    bought = {u: set(random.choice(3000, n, replace=False).tolist()) for u, n in enumerate([2500, 1200, 65, 64, 1, *random.integers(1, 9, 300)])}
    rows = pd.DataFrame([(u, d * 7) for u, own in bought.items() for d in own], columns=["user_id", "food_item_id"]).sample(frac=1, random_state=1)
    found = combos.common_buyers(rows)
    want = Counter(pair for own in bought.values() for pair in itertools.combinations(sorted(own), 2))
    assert dict(zip(zip(found.a // 7, found.b // 7), found.customers)) != {} and found.customers.sum() == want.total()
    added = found.groupby(["a", "b"]).customers.sum()
    assert {(a // 7, b // 7): n for (a, b), n in added.items()} == want
    assert combos.common_buyers(rows[:0]).empty


def test_status_periods_follow_the_cancelled_lines(spark):
    orders = table(spark, "food_orders", [order(i, i, 100, 20) for i in range(1, 7)])
    lines = [cancel(1, 2, "No"), cancel(2, 2, None, "2025-01-12 00:00:00"),   # the second line changes nothing
             cancel(3, 3, "No"), cancel(4, 3, "Yes", "2025-01-12 00:00:00"), cancel(5, 3, "No", "2025-01-13 00:00:00"),
             cancel(6, 4, "Yes", "2025-01-09 00:00:00"),                      # dated before the order
             cancel(7, 5, "Yes"), cancel(8, 5, "No"), cancel(9, 99, "No")]
    cancelled = table(spark, "order_items_cancelled", lines + lines[:3])
    found = history.order_status_history(orders, cancelled)
    placed, lost, later = ts("2025-01-10 12:00:00"), ts("2025-01-10 13:00:00"), ts("2025-01-12 00:00:00")
    done, gone, saved = ("Completed", D("45"), D("0")), ("Cancelled", D("0"), D("120")), ("Food Rescue Availed", D("0"), D("60"))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == [
        (1, placed, None, *done), (2, placed, lost, *done), (2, lost, None, *gone),
        (3, placed, lost, *done), (3, lost, later, *gone), (3, later, None, *saved),
        (4, placed, None, *saved), (5, placed, lost, *done), (5, lost, None, *saved), (6, placed, None, *done)]
    at = {r.order_id: r.order_status for r in history.statuses_at(found, ts("2025-01-11 00:00:00")).collect()}
    assert at == {1: "Completed", 2: "Cancelled", 3: "Cancelled", 4: "Food Rescue Availed", 5: "Food Rescue Availed", 6: "Completed"}
    assert history.statuses_at(found, ts("2025-01-10 11:59:59")).count() == 0


def test_reminders_are_revised_by_late_events_after_a_stop(spark):
    folder = tempfile.mkdtemp(prefix="dabba-reminders-test-")
    start = ts("2025-01-10 12:00:00")

    def arrive(sessions, views, orders):
        for name, rows in (("app_sessions", sessions), ("app_pageviews", views), ("food_orders", orders)):
            table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        run = streaming.streaming_cart_reminders(spark, folder, files_per_trigger=1)
        return {r.app_session_id: r.reminder_at for r in run.collect()}

    half = dt.timedelta(minutes=30)
    views = [(i, i, start, "/cart") for i in range(1, 6)] + [(6, 6, start, "/Cart"), (7, 1, start + half, "/cart")] * 2
    first = arrive([(i, None if i == 2 else i, start, None, None) for i in range(1, 8) if i != 5], views,
                   [order(3, 3, 10, 0, when="2025-01-10 12:30:00"), order(4, 4, 10, 0, when="2025-01-10 12:30:01")])
    assert first == {1: start + half, 4: start + half}
    # A late order withdraws a reminder, a late cart view moves one, and a late session row adds one.
    second = arrive([(5, 5, start, None, None)], [(8, 4, start - half, "/cart")], [order(1, 1, 10, 0, when="2025-01-10 11:00:00")])
    assert second == {4: start, 5: start + half}
    assert {r[0] for r in streaming.streaming_cart_reminders(spark, folder, now=start).collect()} == {4}


def test_recommendations_are_new_and_complete(spark):
    restaurants = table(spark, "restaurants", [(i, "Thai", D("100"), "Goa" if i % 3 else "Pune", f"LIC{i:07}", D("4.0"), 5) for i in range(60)])
    before, after = ts("2025-03-01 12:00:00"), ts("2025-06-02 12:00:00")
    random = np.random.default_rng(4)
    visits = [(1, r, before) for r in range(55)]  # knows all but five
    visits += [(u, int(r), before) for u in range(2, 40) for r in random.integers(0, 60, 4)]
    visits += [(u, int(r), after) for u in range(2, 50) for r in random.integers(0, 60, 3)]
    cities = ["Pune", "Goa", "Goa"]
    orders = spark.createDataFrame([(u, r, cities[r % 3], at) for u, r, at in visits],
                                   "user_id long, restaurant_id long, city string, order_time timestamp_ntz")
    run = recommendations.recommend(orders, restaurants)
    shown = run.predictions.toPandas()
    known = {(u, r) for u, r, at in visits if at == before}
    assert not known & set(zip(shown.user_id, shown.restaurant_id))
    assert not shown.duplicated(["user_id", "restaurant_id"]).any()
    sizes = {u: sorted(own) for u, own in shown.groupby("user_id").position}
    assert sizes == {u: list(range(1, (5 if u == 1 else 10) + 1)) for u in range(1, 40)}
    recommended = set(zip(shown.user_id, shown.restaurant_id))
    later = {(u, r) for u, r, at in visits if at == after and u < 40} - known
    hit = {u for u, r in later if (u, r) in recommended}
    assert abs(run.metrics["hit_share"] - len(hit) / len({u for u, _ in later})) < 1e-9
