"""Approximate reports for fast dashboards.

Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``): each
partition builds a sketch per group, the sketches are merged after the
shuffle, and repeated rows cannot change them.  Small groups are held as exact
lists of hashes, so a day with a handful of visitors is counted exactly; large
ones have a relative standard error of about ``1.04 / sqrt(2 ** lg_k)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.operators.ledger import COMPLETED, of_users

# Sketch size 2 ** 14 buckets: about 0.8% relative standard error.
DEFAULT_LG_K = 14


def approx_distinct(col: str, lg_k: int = DEFAULT_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col`` (0 when there are none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))


def approx_monthly_buyers(users: DataFrame, sessions: DataFrame, orders: DataFrame,
                          lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct registered buyers (any order status) per calendar month; the set of months is exact.

    Raw tables are enough: repeated rows cannot change a sketch.
    """
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id").distinct()
    ts = F.col("order_time")
    o = orders.select("app_session_id", "order_time")
    joined = of_users(o.join(s, "app_session_id", "inner"), users)
    return joined.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        approx_distinct("user_id", lg_k).cast("bigint").alias("approx_buyers")
    ).orderBy("year", "month")


def approx_daily_visitors(sessions: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per day: exact distinct sessions and estimated distinct signed-in visitors (guests excluded)."""
    day = F.to_date("created_at")
    return sessions.groupBy(day.alias("visit_date")).agg(
        F.count("*").cast("bigint").alias("sessions"),
        approx_distinct("user_id", lg_k).cast("bigint").alias("approx_visitors"),
    ).orderBy("visit_date")


def approx_top_dishes(ledger: DataFrame, order_items: DataFrame, menu: DataFrame, share: float = 0.01) -> DataFrame:
    """Dish names that make up at least ``share`` of units sold in completed orders, with their units.

    Units per name are summed with partial aggregation (one running total per
    name and partition, never a list of lines), and the cut compares them with
    the total from a one-row aggregate.  The totals are exact, which is within
    any error an estimate may have.
    """
    completed = ledger.where(F.col("order_status") == COMPLETED).select("order_id")
    names = menu.where(F.col("fooditem_name").isNotNull()).select("food_item_id", "fooditem_name")
    lines = order_items.join(completed, "order_id", "left_semi").join(names, "food_item_id", "inner")
    per_name = lines.groupBy("fooditem_name").agg(F.sum("quantity").alias("units"))
    total = per_name.select(F.sum("units")).scalar()
    return per_name.where(F.col("units") >= F.lit(share) * total).select(
        "fooditem_name", F.col("units").cast("bigint").alias("approx_units")
    ).orderBy(F.col("approx_units").desc(), "fooditem_name")
