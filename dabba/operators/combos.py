"""Best-selling dishes of different restaurants that the same customers buy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.operators.ledger import COMPLETED

# A customer with more dishes than this is counted in a matrix instead of pair by pair.
BUSY = 64
BLOCK = 1024


def best_sellers(sold: DataFrame, menu: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``city`` and ``food_item_id`` of each restaurant's dish with the most units in ``sold`` (food_item_id, quantity)."""
    units = sold.groupBy("food_item_id").agg(F.sum("quantity").alias("units"))
    dishes = units.join(menu.select("food_item_id", "restaurant_id"), "food_item_id")
    best = dishes.groupBy("restaurant_id").agg(
        F.max_by("food_item_id", F.struct("units", -F.col("food_item_id"))).alias("food_item_id"))
    return best.join(restaurants.select("restaurant_id", "city"), "restaurant_id").select("city", "food_item_id")


def _busy_pairs(owner: np.ndarray, item: np.ndarray, items: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of items with the number of common owners, by products of blocks of the owner-item matrix."""
    has = np.zeros((owner.max() + 1 if len(owner) else 0, items), np.float32)
    has[owner, item] = 1
    for i in range(0, items, BLOCK):
        for j in range(i, items, BLOCK):
            common = has[:, i:i + BLOCK].T @ has[:, j:j + BLOCK]
            x, y = np.nonzero(np.triu(common, 1) if i == j else common)
            yield i + x, j + y, common[x, y]


def common_buyers(rows: pd.DataFrame) -> pd.DataFrame:
    """``a``, ``b`` (a < b) and ``customers`` for all pairs of dishes that one of the customers bought.

    ``rows`` has one row per ``user_id`` and ``food_item_id``.  Customers with
    equally many dishes are paired up together.  The pairs of a busy customer
    are never listed: they are added up in a matrix of the dishes.
    """
    dishes, item = np.unique(rows["food_item_id"].to_numpy(), return_inverse=True)
    order = np.lexsort((item, rows["user_id"].to_numpy()))
    item = item[order]
    _, starts, sizes = np.unique(rows["user_id"].to_numpy()[order], return_index=True, return_counts=True)
    found = []
    for size in np.unique(sizes[(sizes > 1) & (sizes <= BUSY)]):
        own = item[starts[sizes == size][:, None] + np.arange(size)]
        x, y = np.triu_indices(size, 1)
        code, n = np.unique(own[:, x].astype(np.int64) * len(dishes) + own[:, y], return_counts=True)
        found.append((code // len(dishes), code % len(dishes), n))
    busy = np.flatnonzero(np.repeat(sizes > BUSY, sizes))
    owner = np.unique(np.repeat(np.arange(len(sizes)), sizes)[busy], return_inverse=True)[1]
    found += _busy_pairs(owner, item[busy], len(dishes)) if len(busy) else []
    a, b, n = (np.concatenate(c) if found else np.zeros(0) for c in (list(zip(*found)) or [(), (), ()]))
    return pd.DataFrame({"a": dishes[a.astype(int)], "b": dishes[b.astype(int)], "customers": n.astype(np.int64)})


def cross_restaurant_combos(ledger: DataFrame, order_items: DataFrame, sessions: DataFrame, menu: DataFrame,
                            restaurants: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` pairs of best-sellers per city with the most common customers.

    Customers are dealt into groups by hash.  Each group counts its common
    customers per pair, and Spark adds the groups up.
    """
    done = ledger.where(F.col("order_status") == COMPLETED).select("order_id", "app_session_id")
    lines = order_items.join(done, "order_id").select("food_item_id", "quantity", "app_session_id")
    best = best_sellers(lines, menu, restaurants)
    known = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    bought = lines.join(best, "food_item_id").join(known, "app_session_id").select("city", "user_id", "food_item_id").distinct()
    groups = F.pmod(F.xxhash64("user_id"), F.lit(int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return common_buyers(rows).assign(city=key[0])

    counted = bought.groupBy("city", groups.alias("part")).applyInPandas(pairs, "a bigint, b bigint, customers bigint, city string")
    total = counted.groupBy("city", "a", "b").agg(F.sum("customers").alias("customers"))
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("customers"), "a", "b"))
    return total.withColumn("combo_rank", rank).where(F.col("combo_rank") <= most).select(
        "city", "combo_rank", F.col("a").alias("food_item_id_1"), F.col("b").alias("food_item_id_2"), "customers")
