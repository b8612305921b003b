"""Per-session facts: one row per app session with its order outcome.

Most reports count sessions and orders together.  Rolling the ledger up to one
row per session first means every later count is a plain count over distinct
sessions (no distinct aggregation), and every later grouping sees one row per
session instead of one per order.  Both sides are hash-partitioned on
``app_session_id``, so the join adds no extra exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.functions.expressions import count_if, is_exactly
from dabba.operators.ledger import CANCELLED, COMPLETED, RESCUED

DEFAULT_STAGES: dict[str, str] = {
    # Funnel stage flags and the exact page URL that sets each one.
    "viewed_home": "/home-page",
    "viewed_search": "/search",
    "viewed_restaurants": "/restaurants",
    "viewed_menu": "/menu",
    "viewed_cart": "/cart",
}


def orders_per_session(ledger: DataFrame) -> DataFrame:
    """Ledger rolled up per ``app_session_id``: order counts by status, revenue and loss sums."""
    status = F.col("order_status")
    return ledger.groupBy("app_session_id").agg(
        F.count("order_id").alias("orders"),
        count_if(status == COMPLETED).alias("completed_orders"),
        count_if(status.isin(CANCELLED, RESCUED)).alias("lost_orders"),
        F.sum("gross_platform_revenue_per_order").alias("revenue"),
        F.sum("loss_per_order").alias("loss"),
    )


def session_facts(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per session (guests included) with its order outcome; zero counts without an order."""
    per_session = orders_per_session(ledger)
    joined = sessions.join(per_session, "app_session_id", "left")
    return joined.select(
        "app_session_id", "user_id", "created_at", "utm_source", "device_type",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("completed_orders", F.lit(0)).alias("completed_orders"),
        F.coalesce("lost_orders", F.lit(0)).alias("lost_orders"),
        "revenue", "loss",
    )


def session_stage_flags(pageviews: DataFrame, stages: dict[str, str] | None = None) -> DataFrame:
    """Per session seen in pageviews, a 0/1 flag for each funnel stage (exact, case-sensitive URL).

    Repeated and late rows do not matter (the flag is a maximum), so the raw
    table is aggregated directly; partial aggregation collapses a very busy
    session before the shuffle.
    """
    stages = stages or DEFAULT_STAGES
    url = F.col("pageview_url")
    return pageviews.groupBy("app_session_id").agg(
        *[F.max(F.when(is_exactly(url, u), 1).otherwise(0)).cast("int").alias(name) for name, u in stages.items()]
    )


def cart_sessions(pageviews: DataFrame, url: str = "/cart") -> DataFrame:
    """Distinct sessions with at least one pageview of exactly ``url``."""
    return pageviews.where(F.col("pageview_url") == url).select("app_session_id").distinct()
