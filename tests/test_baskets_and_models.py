"""Basket mining against brute-force counting; models against their quality bars on held-out data."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import PipelineModel

from dabba.operators import baskets, models
from dabba.plans import jobs
from dabba.sources.tables import Marketplace


def _brute_force(item_sets: list[frozenset[str]], min_support: float) -> dict[tuple[str, ...], int]:
    n = len(item_sets)
    counts: dict[tuple[str, ...], int] = {}
    for basket in item_sets:
        for k in range(1, len(basket) + 1):
            for combo in combinations(sorted(basket), k):
                counts[combo] = counts.get(combo, 0) + 1
    return {s: c for s, c in counts.items() if c / n >= min_support}


def test_frequent_itemsets_equal_brute_force(spark, sf001):
    m = Marketplace(spark, sf001)
    b = baskets.baskets(jobs._ledger(m), m.raw("order_items"), m.menu)
    sets = [frozenset(r.items) for r in b.collect()]
    want = _brute_force(sets, 0.005)
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(b).collect()}
    assert got == want
    n = len(sets)
    rules = baskets.association_rules(b).collect()
    assert rules
    for r in rules:
        x = tuple(r.antecedent)
        xy = tuple(sorted(x + (r.consequent,)))
        assert r.consequent not in x
        assert abs(r.support - want[xy] / n) < 1e-12
        assert abs(r.confidence - want[xy] / want[x]) < 1e-12
        assert r.confidence >= 0.2
        assert abs(r.lift - r.confidence / (want[(r.consequent,)] / n)) < 1e-9
    # Every rule the frequent sets allow is reported: X -> y for each frequent set X + y with enough confidence.
    expected = set()
    for items, freq in want.items():
        for y in items if len(items) > 1 else ():
            x = tuple(i for i in items if i != y)
            if freq / want[x] >= 0.2:
                expected.add((x, y))
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == expected


def test_baskets_hold_distinct_names_of_completed_orders(spark):
    # Made-up rows: one completed order with a repeated dish name, one cancelled order.
    from tests.test_hand_cases import cancel, order, table
    from decimal import Decimal as D
    from dabba.operators.ledger import net_orders

    orders = table(spark, "food_orders", [order(1, 1, 100, 0), order(2, 2, 100, 0)])
    cancelled = table(spark, "order_items_cancelled", [cancel(1, 2, "No")])
    menu = table(spark, "menu", [(10, 1, "A", D("1")), (11, 1, "A", D("1")), (12, 1, None, D("1"))])
    items = table(spark, "order_items", [(1, 1, 10, 1, D("1"), "Yes"), (2, 1, 11, 1, D("1"), "No"),
                                         (3, 1, 12, 1, D("1"), "No"), (4, 2, 10, 1, D("1"), "Yes")])
    got = [(r.order_id, sorted(r["items"])) for r in baskets.baskets(net_orders(orders, cancelled), items, menu).collect()]
    assert got == [(1, ["A"])]


def test_models_beat_their_baselines(spark, sf001):
    m = Marketplace(spark, sf001)
    led = jobs._ledger(m)
    risk = models.cancellation_risk(models.order_features(led, m.sessions, m.users, m.restaurants, m.order_items))
    assert risk.metrics["log_loss"] <= risk.metrics["baseline_log_loss"] + 0.01
    probs = risk.predictions.agg({"cancel_probability": "min"}).first()[0], \
        risk.predictions.agg({"cancel_probability": "max"}).first()[0]
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    conv = models.session_conversion(models.session_features(m.sessions, m.pageviews, led))
    assert conv.metrics["log_loss"] <= conv.metrics["baseline_log_loss"]
    delivery = models.delivery_time(models.delivery_features(led, m.restaurants))
    assert delivery.metrics["mae"] <= delivery.metrics["baseline_mae"] + 1e-9
    assert delivery.predictions.where("predicted_minutes < 0").count() == 0


def test_stored_delivery_model_makes_the_predictions(spark, sf001, tmp_path):
    m = Marketplace(spark, sf001)
    features = models.delivery_features(jobs._ledger(m), m.restaurants)
    run = models.delivery_time(features, model_path=str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model")).transform(features).select("order_id", "predicted_minutes")
    assert run.predictions.count() > 0 and run.predictions.exceptAll(again).count() == 0


def test_scored_rows_are_the_held_out_period(spark, sf001):
    scored = jobs.cancellation_risk_model(spark, sf001)
    m = Marketplace(spark, sf001)
    held_out = m.orders.where("order_time >= timestamp_ntz'2025-06-01 00:00:00'").select("order_id")
    assert scored.select("order_id").exceptAll(held_out).count() == 0
    assert held_out.exceptAll(scored.select("order_id")).count() == 0


def test_segments_and_forecast_shapes(spark, sf0001):
    seg = jobs.customer_kmeans_segments(spark, sf0001)
    assert set(r.segment for r in seg.select("segment").distinct().collect()) <= {1, 2, 3, 4}
    fc = jobs.monthly_order_forecast(spark, sf0001).collect()
    future = [r for r in fc if r.is_forecast]
    assert len(future) == 3 and all(r.actual_orders is None and r.predicted_orders >= 0 for r in future)
