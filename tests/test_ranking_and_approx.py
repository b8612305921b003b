"""The range-partitioned rank against plain window ranks; approximate reports against exact counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dabba.functions.ranking import rank_values
from dabba.operators.sql_definitions import APPROX_DAILY_VISITORS_EXACT, APPROX_MONTHLY_BUYERS_EXACT
from dabba.plans import jobs

from .conftest import duck_for


@pytest.mark.parametrize("ascending,nulls_first,method,ranges", [
    (False, False, "rank", 5), (True, True, "rank", 7), (True, False, "dense_rank", 4), (False, True, "rank", 1),
])
def test_rank_values_matches_window_rank(spark, ascending, nulls_first, method, ranges):
    rnd = random.Random(7)
    # Heavy ties, a dominant value and NULLs.
    values = [rnd.choice([None, 0.0, 0.0, 0.0, 1.5, 2.25, 3.0, rnd.randint(0, 40) / 4]) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.rank for r in rank_values(df, "v", ascending=ascending, nulls_first=nulls_first,
                                             method=method, ranges=ranges).collect()}
    col = F.col("v").asc() if ascending else F.col("v").desc()
    col = {(True, True): F.col("v").asc_nulls_first(), (True, False): F.col("v").asc_nulls_last(),
           (False, True): F.col("v").desc_nulls_first(), (False, False): F.col("v").desc_nulls_last()}[(ascending, nulls_first)]
    fn = F.rank() if method == "rank" else F.dense_rank()
    want = {r.id: r.rank for r in df.select("id", fn.over(Window.orderBy(col)).alias("rank")).collect()}
    assert got == want


def test_approx_monthly_buyers_within_five_percent(spark, sf001):
    got = {(r.year, r.month): r.approx_buyers for r in jobs.approx_monthly_buyers(spark, sf001).collect()}
    want = {(y, m): n for y, m, n in duck_for(sf001).sql(APPROX_MONTHLY_BUYERS_EXACT).fetchall()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_daily_visitors_within_five_percent(spark, sf001):
    got = {r.visit_date: (r.sessions, r.approx_visitors) for r in jobs.approx_daily_visitors(spark, sf001).collect()}
    want = {d: (s, v) for d, s, v in duck_for(sf001).sql(APPROX_DAILY_VISITORS_EXACT).fetchall()}
    assert set(got) == set(want)
    for d, (s, v) in want.items():
        assert got[d][0] == s
        assert (got[d][1] == 0) == (v == 0)
        assert abs(got[d][1] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    exact = {r.city: r for r in jobs.delivery_time_percentiles(spark, sf001).collect()}
    approx = {r.city: r for r in jobs.approx_delivery_quantiles(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for city, e in exact.items():
        assert approx[city].orders == e.orders
        # Same data, accuracy 1/10000: the approximate values equal the nearest-rank ones here.
        assert (approx[city].p50_minutes, approx[city].p90_minutes, approx[city].p99_minutes) == \
            (e.p50_minutes, e.p90_minutes, e.p99_minutes)


def test_approx_top_dishes_meets_share_bounds(spark, sf001):
    con = duck_for(sf001)
    units = dict(con.sql("""
        WITH c AS (SELECT order_id FROM food_orders WHERE order_id NOT IN (SELECT order_id FROM order_items_cancelled))
        SELECT m.fooditem_name, sum(i.quantity) FROM (SELECT DISTINCT * FROM order_items) i
        JOIN menu m ON m.food_item_id = i.food_item_id JOIN (SELECT DISTINCT order_id FROM c) c ON c.order_id = i.order_id
        WHERE m.fooditem_name IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(units.values())
    got = {r.fooditem_name: r.approx_units for r in jobs.approx_top_dishes(spark, sf001).collect()}
    for name, u in units.items():
        if u >= 0.011 * total:
            assert name in got
        if u < 0.009 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - units[name]) <= 0.001 * total
