"""The status periods of orders: what the ledger said at any time, although cancellations arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.operators.ledger import status_columns


def order_status_history(orders: DataFrame, cancelled: DataFrame) -> DataFrame:
    """One row per order and period of unchanged status, with the status's revenue and loss.

    An order is completed from its time on, cancelled from its first cancelled
    line, and rescued from the first line that availed food rescue.  So two
    minima per order say everything, and repeated or unordered lines change
    nothing.  Lines dated before the order count from the order's time.
    ``valid_to`` is NULL for the period that still holds.
    """
    marks = cancelled.groupBy("order_id").agg(
        F.min("created_at").alias("lost"),
        F.min(F.when(F.col("food_rescue_availed") == "Yes", F.col("created_at"))).alias("rescued"))
    placed = F.col("order_time")
    timed = orders.join(marks, "order_id", "left").select(
        "order_id", "total_price", "delivery_fee_paid", placed.alias("placed"),
        F.when(F.col("lost").isNotNull(), F.greatest("lost", placed)).alias("lost"),
        F.when(F.col("rescued").isNotNull(), F.greatest("rescued", placed)).alias("rescued"))

    def period(start: str, end: str | None, seen: bool, saved: bool):
        to = F.col(end) if end else F.lit(None).cast("timestamp_ntz")
        return F.struct(F.col(start).alias("valid_from"), to.alias("valid_to"), F.lit(seen).alias("seen"), F.lit(saved).alias("saved"))

    periods = F.array(period("placed", "lost", False, False), period("lost", "rescued", True, False), period("rescued", None, True, True))
    rows = timed.select("order_id", "total_price", "delivery_fee_paid", F.inline(periods)).where(
        F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    return rows.select("order_id", "valid_from", "valid_to", *status_columns(F.col("seen"), F.col("saved")))


def statuses_at(history: DataFrame, when: dt.datetime) -> DataFrame:
    """Each order's status, revenue and loss as they stood at ``when``; later orders are missing."""
    at = F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "order_id", "order_status", "gross_platform_revenue_per_order", "loss_per_order")
