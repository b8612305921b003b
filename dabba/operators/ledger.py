"""The order ledger: order status, platform revenue and loss per order.

Business rules (first match wins):

* no cancelled line for the order -> ``Completed``; revenue is the 25% commission
  on ``total_price`` plus the delivery fee, loss 0;
* any cancelled line flagged exactly ``Yes`` (food rescue) -> ``Food Rescue Availed``;
  revenue 0, loss is half of price plus fee;
* otherwise (``No``, NULL or anything else) -> ``Cancelled``; revenue 0, loss is
  price plus fee.

The commission and the share of a rescued order that is still lost are
parameters of :func:`net_orders`.

A single cancelled line cancels the whole order.  Cancelled lines are rolled up
to one row per order before they meet the orders, so the join never multiplies
order rows; both sides are hash-partitioned on ``order_id`` and the join reuses
the exchange that removed repeated order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.functions.expressions import dec

COMPLETED = "Completed"
RESCUED = "Food Rescue Availed"
CANCELLED = "Cancelled"

ORDER_COLUMNS = [
    "order_id", "app_session_id", "order_time", "delivery_time", "sales_quantity",
    "payment_mode", "restaurant_id", "primary_product_id", "delivery_agent_id",
    "total_price", "delivery_fee_paid",
]
LEDGER_COLUMNS = ORDER_COLUMNS + ["order_status", "gross_platform_revenue_per_order", "loss_per_order"]


def cancellation_rollup(cancelled: DataFrame) -> DataFrame:
    """One row per order with cancelled lines: ``order_id``, ``food_rescue_availed``, ``cancelled_lines``.

    The flag is ``Yes`` if any line says exactly ``Yes``, else ``No`` if any line
    says exactly ``No``, else NULL.  ``cancelled_lines`` counts distinct line ids,
    so repeated rows count once.
    """
    flag = F.col("food_rescue_availed")
    rolled = cancelled.groupBy("order_id").agg(
        F.bool_or(flag == "Yes").alias("_any_yes"),
        F.bool_or(flag == "No").alias("_any_no"),
        F.count_distinct("order_item_cancelled_id").alias("cancelled_lines"),
    )
    return rolled.select(
        "order_id",
        F.when(F.col("_any_yes"), F.lit("Yes")).when(F.col("_any_no"), F.lit("No")).alias("food_rescue_availed"),
        F.col("cancelled_lines").cast("bigint"),
    )


def rescue_marks(cancelled: DataFrame) -> DataFrame:
    """Per cancelled order, whether any of its lines availed food rescue (exactly ``Yes``).

    The light form of :func:`cancellation_rollup` that the ledger needs: one
    boolean, aggregated map-side before the shuffle on ``order_id``.
    """
    return cancelled.groupBy("order_id").agg(
        F.coalesce(F.bool_or(F.col("food_rescue_availed") == "Yes"), F.lit(False)).alias("_rescued")
    )


def status_columns(cancel_seen: F.Column, rescued: F.Column, commission: str = "0.25",
                   rescue_loss: str = "0.50") -> list[F.Column]:
    """``order_status``, revenue and loss from whether the order has cancelled lines and a rescue."""
    price, fee = F.col("total_price"), F.col("delivery_fee_paid")
    gross = price + fee
    status = F.when(~cancel_seen, F.lit(COMPLETED)).when(rescued, F.lit(RESCUED)).otherwise(F.lit(CANCELLED))
    revenue = F.when(~cancel_seen, dec(commission) * price + fee).otherwise(dec("0"))
    loss = (
        F.when(~cancel_seen, dec("0"))
        .when(rescued, dec(rescue_loss) * gross)
        .otherwise(gross)
    )
    return [
        status.alias("order_status"),
        revenue.cast("decimal(16,4)").alias("gross_platform_revenue_per_order"),
        loss.cast("decimal(16,4)").alias("loss_per_order"),
    ]


def net_orders(orders: DataFrame, cancelled: DataFrame, commission: str = "0.25", rescue_loss: str = "0.50") -> DataFrame:
    """The order ledger: the eleven order columns plus status, revenue and loss.

    ``commission`` is the platform's share of a completed order's price, and
    ``rescue_loss`` the share of a rescued order's gross that is lost.

    ``orders`` must hold one row per ``order_id`` (see ``Marketplace.orders``).
    ``cancelled`` may hold repeated rows: it only sets per-order marks.
    Cancelled lines of unknown orders are ignored by the left join.
    """
    marks = rescue_marks(cancelled)
    joined = orders.join(marks, "order_id", "left")
    cancel_seen = F.col("_rescued").isNotNull()
    return joined.select(*[F.col(c) for c in ORDER_COLUMNS],
                         *status_columns(cancel_seen, F.col("_rescued"), commission, rescue_loss))


def rate_scenarios(orders: DataFrame, cancelled: DataFrame, commissions: tuple[str, ...] = ("0.20", "0.25", "0.30"),
                   rescue_losses: tuple[str, ...] = ("0.40", "0.50", "0.60")) -> DataFrame:
    """Revenue, loss and avoided loss of the whole ledger for every pair of a commission and a rescue loss rate.

    A ledger under other rates differs only by factors on three sums, so the
    orders are read and summed once for all pairs.
    """
    led = net_orders(orders, cancelled)
    gross, done = F.col("total_price") + F.col("delivery_fee_paid"), F.col("order_status") == COMPLETED
    known = gross.isNotNull()

    def total(test: F.Column, value: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(test & known, value)), dec(0))

    sums = led.agg(
        total(done, F.col("total_price")).alias("price"), total(done, F.col("delivery_fee_paid")).alias("fees"),
        total(F.col("order_status") == RESCUED, gross).alias("rescued"), total(F.col("order_status") == CANCELLED, gross).alias("cancelled"))
    rates = F.array(*[F.struct(dec(c).cast("decimal(3,2)").alias("commission_rate"), dec(r).cast("decimal(3,2)").alias("rescue_loss_rate"))
                      for c in commissions for r in rescue_losses])
    commission, kept = F.col("commission_rate"), F.col("rescue_loss_rate")
    return sums.select("*", F.inline(rates)).select(
        "commission_rate", "rescue_loss_rate", (commission * F.col("price") + F.col("fees")).cast("double").alias("gross_platform_revenue"),
        (F.col("cancelled") + kept * F.col("rescued")).cast("double").alias("total_loss"),
        ((1 - kept) * F.col("rescued")).cast("double").alias("loss_avoided"))


def user_session_orders(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Users with their sessions and each session's orders, keeping users without sessions.

    Built as (sessions of known users) union (users without sessions) rather than
    one outer join from users: an inner join lets adaptive execution split a
    user with a very large number of sessions, and the anti join only sees one
    row per session user.  Orders are joined first, on the key that the sessions
    are already partitioned by.
    """
    u = users.select("user_id", "city", "gold_member")
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    l = ledger.select("app_session_id", "order_id", "order_status",
                      "gross_platform_revenue_per_order", "loss_per_order")
    with_sessions = s.join(l, "app_session_id", "left").join(u, "user_id", "inner")
    without = (
        u.join(s.select("user_id").distinct(), "user_id", "left_anti")
        .select(
            "user_id", "city", "gold_member",
            F.lit(None).cast("bigint").alias("app_session_id"),
            F.lit(None).cast("bigint").alias("order_id"),
            F.lit(None).cast("string").alias("order_status"),
            F.lit(None).cast("decimal(16,4)").alias("gross_platform_revenue_per_order"),
            F.lit(None).cast("decimal(16,4)").alias("loss_per_order"),
        )
    )
    cols = ["user_id", "city", "gold_member", "app_session_id", "order_id", "order_status",
            "gross_platform_revenue_per_order", "loss_per_order"]
    return with_sessions.select(*cols).unionByName(without.select(*cols))


def session_orders(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per session of known users: ``user_id`` and its orders' status, revenue and loss (NULL without)."""
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    l = ledger.select("app_session_id", "order_id", "order_status",
                      "gross_platform_revenue_per_order", "loss_per_order")
    return s.join(l, "app_session_id", "left")


def of_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` whose ``user_id`` is one of ``users``.

    An inner join, as Spark moves a semi-join down to the raw sessions and then
    shuffles all of them by user.
    """
    return rows.join(users.select("user_id").distinct(), "user_id")
