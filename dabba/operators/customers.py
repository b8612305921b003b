"""Customer analytics: activity, segments, value, membership, retention and remarketing.

Per-user work is always aggregated per user (or per user and month) before the
user's attributes are attached, so a corporate account with sessions all over
the data is a few rows by the time it meets ``app_users``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import count_if, dec, is_exactly, pct, ratio
from dabba.functions.ranking import rank_values
from dabba.operators.growth import _per_user_activity, channel_of
from dabba.operators.ledger import CANCELLED, COMPLETED, RESCUED, of_users
from dabba.operators.sessions import cart_sessions, orders_per_session
from dabba.session import work_root

DEFAULT_ORDER_BANDS: tuple[tuple[str, int, int | None], ...] = (
    # Purchase-frequency bands on completed orders: name, lowest, highest (None = open).
    ("No Orders", 0, 0),
    ("Single Order", 1, 1),
    ("Occasional", 2, 4),
    ("Regular", 5, None),
)
DEFAULT_SESSION_BANDS: tuple[tuple[str, int, int | None], ...] = (
    # Engagement bands on sessions: name, lowest, highest (None = open).
    ("Inactive", 0, 0),
    ("Low Engagement", 1, 3),
    ("Medium Engagement", 4, 6),
    ("High Engagement", 7, None),
)
DEFAULT_VALUE_BANDS: tuple[tuple[str, float | None, float | None], ...] = (
    # Order-value bands on gross (price plus fee): name, lowest, highest; gaps fall in NULL.
    ("Low Value Order", None, 300),
    ("Standard Value Order", 301, 600),
    ("High Value Order", 601, 900),
    ("Mega Value Order", 900, None),
)


def user_activity_counts(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Completed orders and sessions per registered user, zeros included."""
    per_user = _per_user_activity(sessions, ledger)
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("session_count"),
    )


def user_segments(users: DataFrame, sessions: DataFrame, ledger: DataFrame,
                  order_bands=DEFAULT_ORDER_BANDS, session_bands=DEFAULT_SESSION_BANDS) -> DataFrame:
    """Users per (purchase-frequency band, engagement band) combination that occurs."""
    counts = user_activity_counts(users, sessions, ledger)
    freq = _count_band(F.col("order_count"), order_bands)
    eng = _count_band(F.col("session_count"), session_bands)
    return counts.groupBy(freq.alias("user_purchase_frequency"), eng.alias("user_engagement_behaviour")).agg(
        F.count("*").cast("bigint").alias("no_of_users")
    ).orderBy("user_purchase_frequency", "user_engagement_behaviour")


def _count_band(value: F.Column, bands) -> F.Column:
    expr = None
    for name, lo, hi in bands:
        test = value >= lo if hi is None else value.between(lo, hi)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit("Error"))


def _completed_per_user(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Completed orders of sessions with a user id, one row per order with ``user_id``."""
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    return ledger.where(F.col("order_status") == COMPLETED).join(s, "app_session_id", "inner")


def buyer_values(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per registered buyer (at least one completed order): last order date, frequency, value and spend."""
    per_user = _completed_per_user(sessions, ledger).groupBy("user_id").agg(
        F.max(F.to_date("order_time")).alias("last_order_placed"),
        F.count("*").alias("frequency"),
        F.sum("gross_platform_revenue_per_order").alias("platform_clv"),
        F.sum(F.col("total_price") + F.col("delivery_fee_paid")).alias("total_spent"),
    )
    return per_user.join(users.select("user_id", "name", "gold_member"), "user_id", "inner")


def customer_rfm(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every buyer, ranked by platform revenue (ties share a rank)."""
    buyers = buyer_values(users, sessions, ledger)
    # The rank reads the buyers three times (cut points, ranked values, rows to
    # rank); materialise them once in the shared checkpoint folder so the ledger
    # and session joins run once.
    work_root(buyers.sparkSession)
    buyers = buyers.checkpoint()
    ranked = rank_values(buyers, "platform_clv", ascending=False, nulls_first=False, method="rank", out="ranking")
    return ranked.select(
        "ranking", "user_id", "name", "gold_member", "last_order_placed",
        F.col("frequency").cast("bigint"),
        F.col("platform_clv").cast("double"),
        F.col("total_spent").cast("double"),
    ).orderBy("ranking", "user_id")


def customer_rfm_scores(users: DataFrame, sessions: DataFrame, ledger: DataFrame, scores: int = 5) -> DataFrame:
    """Score buyers 1 to ``scores`` on recency, frequency and value, and combine them into a code like ``545``.

    For each measure buyers are ordered worst first (older last order, fewer
    orders, lower value; NULL first); ``r`` is the rank in that order with ties
    sharing the lowest rank, and the score is ``1 + floor(scores * (r - 1) / n)``.
    """
    buyers = buyer_values(users, sessions, ledger)
    # Materialise the buyers once in the shared checkpoint folder: the as-of day,
    # the buyer count and three ranks all read them, and it cuts the lineage of
    # the ledger joins.
    work_root(buyers.sparkSession)
    buyers = buyers.checkpoint()
    as_of = buyers.select(F.date_add(F.max("last_order_placed"), 1)).scalar()
    n = buyers.select(F.count("*")).scalar()
    b = buyers.select(
        "user_id", F.datediff(as_of, "last_order_placed").cast("int").alias("recency_days"),
        "frequency", "platform_clv",
    )
    # Recency is bounded by the days in the data and frequency by sqrt(2 * orders),
    # so their distinct values are ranked in one task; value needs the range pass.
    b = rank_values(b, "recency_days", ascending=False, nulls_first=True, out="_r_rank", ranges=1)
    b = rank_values(b, "frequency", ascending=True, nulls_first=True, out="_f_rank", ranges=1)
    b = rank_values(b, "platform_clv", ascending=True, nulls_first=True, out="_m_rank")

    def score(rank: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(scores) * (F.col(rank) - 1) / n)).cast("int")

    out = b.select(
        "user_id", "recency_days", F.col("frequency").cast("bigint"), F.col("platform_clv").cast("double"),
        score("_r_rank").alias("r_score"), score("_f_rank").alias("f_score"), score("_m_rank").alias("m_score"),
    )
    return out.withColumn(
        "rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def items_per_order(order_items: DataFrame) -> DataFrame:
    """Units per order: the sum of ``quantity`` over the order's distinct lines."""
    return order_items.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("items_count"))


def membership_comparison(users: DataFrame, sessions: DataFrame, ledger: DataFrame, order_items: DataFrame) -> DataFrame:
    """Completed orders, items per completed and per cancelled order, and cancellation rate by membership.

    Gold members are users whose ``gold_member`` is exactly ``Yes``; everyone else
    (NULL included) is a non-member.  Orders without lines add no units but count
    in the denominators.
    """
    units = items_per_order(order_items)
    status = F.col("order_status")
    lost = status.isin(CANCELLED, RESCUED)
    per_order = ledger.select("order_id", "app_session_id", "order_status").join(units, "order_id", "left")
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    per_user = per_order.join(s, "app_session_id", "inner").groupBy("user_id").agg(
        F.count("*").alias("orders"),
        count_if(status == COMPLETED).alias("completed"),
        count_if(lost).alias("lost"),
        F.sum(F.when(status == COMPLETED, F.col("items_count"))).alias("completed_units"),
        F.sum(F.when(lost, F.col("items_count"))).alias("lost_units"),
    )
    membership = F.when(is_exactly(F.col("gold_member"), "Yes"), F.lit("Gold Members")).otherwise(F.lit("Non-Gold Members"))
    joined = users.select("user_id", "gold_member").join(per_user, "user_id", "left")
    agg = joined.groupBy(membership.alias("membership_status")).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("completed"), F.lit(0)).alias("completed"),
        F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"),
        F.sum("completed_units").alias("completed_units"),
        F.sum("lost_units").alias("lost_units"),
    )
    return agg.select(
        "membership_status",
        F.col("completed").cast("bigint").alias("completed_orders"),
        ratio(F.coalesce("completed_units", F.lit(0)), "completed").alias("items_per_completed_order"),
        pct("lost", "orders").alias("cancellation_rate"),
        ratio(F.coalesce("lost_units", F.lit(0)), "lost").alias("items_per_cancelled_order"),
    ).orderBy("membership_status")


def value_band(gross: F.Column, bands=DEFAULT_VALUE_BANDS) -> F.Column:
    """Order-value band of ``gross``: at most 300, 301-600, 601-900, over 900; values in the gaps are NULL."""
    expr = None
    for name, lo, hi in bands:
        if lo is None:
            test = gross <= F.lit(hi)
        elif hi is None:
            test = gross > F.lit(lo)
        else:
            test = gross.between(F.lit(lo), F.lit(hi))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def order_value_wallet(ledger: DataFrame, bands=DEFAULT_VALUE_BANDS, mode: str = "Wallet") -> DataFrame:
    """Completed orders by order-value band with the number and share paid with ``mode`` (exact match)."""
    completed = ledger.where(F.col("order_status") == COMPLETED)
    gross = F.col("total_price") + F.col("delivery_fee_paid")
    agg = completed.groupBy(value_band(gross, bands).alias("order_value_type")).agg(
        F.count("*").alias("completed_orders"),
        count_if(F.col("payment_mode") == mode).alias("wallet"),
    )
    return agg.select(
        "order_value_type",
        F.col("completed_orders").cast("bigint"),
        F.col("wallet").cast("bigint").alias("orders_paid_using_wallet"),
        pct("wallet", "completed_orders").alias("pct_paid_using_wallet"),
    ).orderBy(F.col("completed_orders").desc(), F.col("order_value_type").asc_nulls_last())


def _buyer_months(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (registered user, month start) pairs with a completed order; at most one row per user and month."""
    orders = of_users(_completed_per_user(sessions, ledger), users)
    return orders.select("user_id", F.trunc(F.to_date("order_time"), "month").alias("month")).distinct()


def new_vs_repeat_buyers(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month: buyers, those whose first completed order falls in the month, and returning buyers."""
    pairs = _buyer_months(users, sessions, ledger)
    first = pairs.groupBy("user_id").agg(F.min("month").alias("_first"))
    agg = pairs.join(first, "user_id").groupBy("month").agg(
        F.count("*").alias("buyers"), count_if(F.col("month") == F.col("_first")).alias("new_buyers"),
    )
    return agg.select(
        F.year("month").alias("year"), F.month("month").alias("month"),
        F.col("buyers").cast("bigint"), F.col("new_buyers").cast("bigint"),
        (F.col("buyers") - F.col("new_buyers")).cast("bigint").alias("returning_buyers"),
    ).orderBy("year", "month")


def user_cohort_retention(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Buyer retention by cohort (month of first completed order) and months since."""
    pairs = _buyer_months(users, sessions, ledger)
    first = pairs.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active = pairs.join(first, "user_id").groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset")
    ).agg(F.count("*").alias("active_users"))
    return active.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "month_offset",
        F.col("cohort_size").cast("bigint"),
        F.col("active_users").cast("bigint"),
        pct("active_users", "cohort_size").alias("retention_pct"),
    ).orderBy("cohort_month", "month_offset")


def first_order_channel(users: DataFrame, sessions: DataFrame, ledger: DataFrame, channels=None) -> DataFrame:
    """New buyers per month by the channel of the session of their first completed order.

    The first order is the earliest ``order_time``, ties to the lower ``order_id``,
    found with a per-user minimum of (time, id, source) aggregated map-side.
    """
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id", "utm_source")
    orders = of_users(ledger.where(F.col("order_status") == COMPLETED).join(s, "app_session_id", "inner"), users)
    first = orders.groupBy("user_id").agg(
        F.min(F.struct("order_time", "order_id", "utm_source")).alias("_first")
    )
    ts = F.col("_first.order_time")
    agg = first.groupBy(
        F.year(ts).alias("year"), F.month(ts).alias("month"),
        channel_of(F.col("_first.utm_source"), channels).alias("traffic_source"),
    ).agg(F.count("*").cast("bigint").alias("new_buyers"))
    return agg.orderBy("year", "month", "traffic_source")


def abandoned_cart_users(users: DataFrame, sessions: DataFrame, pageviews: DataFrame, ledger: DataFrame,
                         cart_url: str = "/cart") -> DataFrame:
    """Registered users with sessions that reached the cart but have no completed order, for remarketing."""
    carts = cart_sessions(pageviews, cart_url)
    completed = orders_per_session(ledger).where(F.col("completed_orders") > 0).select("app_session_id")
    abandoned = (
        sessions.where(F.col("user_id").isNotNull())
        .join(carts, "app_session_id", "left_semi")
        .join(completed, "app_session_id", "left_anti")
    )
    per_user = abandoned.groupBy("user_id").agg(
        F.count("*").cast("bigint").alias("abandoned_sessions"),
        F.max("created_at").alias("last_abandoned_at"),
    )
    return per_user.join(users.select("user_id"), "user_id", "left_semi").orderBy("user_id")


def repeat_order_gaps(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Mean and longest gap in days between consecutive completed orders of each repeat buyer.

    Gaps are found inside (user, day) slices first and then across consecutive
    active days of the user, so no user's whole history has to sit in one window
    partition: the cross-day step sees at most one row per user and day.
    """
    orders = of_users(_completed_per_user(sessions, ledger), users).select(
        "user_id", "order_time", F.to_date("order_time").alias("_day"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = F.timestamp_diff("MICROSECOND", epoch, F.col("order_time")) / F.lit(1_000_000.0)
    orders = orders.withColumn("_t", secs)
    w_in = Window.partitionBy("user_id", "_day").orderBy("_t")
    inside = orders.withColumn("_gap", F.col("_t") - F.lag("_t").over(w_in))
    per_day = inside.groupBy("user_id", "_day").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_gap").alias("_max_in"), F.count("*").alias("_n"),
    )
    w_days = Window.partitionBy("user_id").orderBy("_day")
    per_day = per_day.withColumn("_cross", F.col("_first") - F.lag("_last").over(w_days))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("_n").alias("completed_orders"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.greatest(F.max("_max_in"), F.max("_cross")).alias("_max_gap"),
    ).where(F.col("completed_orders") >= 2)
    day = F.lit(86400.0)
    return per_user.select(
        "user_id",
        F.col("completed_orders").cast("bigint"),
        ((F.col("_last") - F.col("_first")) / (F.col("completed_orders") - 1) / day).alias("mean_gap_days"),
        (F.col("_max_gap") / day).alias("max_gap_days"),
    ).orderBy("user_id")


def gold_fee_audit(users: DataFrame, sessions: DataFrame, ledger: DataFrame, free_above: str = "199") -> DataFrame:
    """Completed orders of gold members over ``free_above`` that were charged a delivery fee (or a NULL fee)."""
    gold = users.where(is_exactly(F.col("gold_member"), "Yes")).select("user_id")
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    fee = F.col("delivery_fee_paid")
    orders = ledger.where(
        (F.col("order_status") == COMPLETED) & (F.col("total_price") > dec(free_above)) & (fee.isNull() | (fee > dec(0)))
    )
    return (
        of_users(orders.join(s, "app_session_id", "inner"), gold)
        .select("order_id", "user_id", "order_time", "total_price", "delivery_fee_paid")
        .orderBy("order_id")
    )


def payment_mode_monthly(ledger: DataFrame) -> DataFrame:
    """Completed orders per month and payment mode as stored, with each mode's share of the month."""
    ts = F.col("order_time")
    completed = ledger.where(F.col("order_status") == COMPLETED)
    per_mode = completed.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "payment_mode").agg(
        F.count("*").alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("year", "month"))
    return per_mode.select(
        "year", "month", "payment_mode", F.col("orders").cast("bigint"),
        pct(F.col("orders"), month_total).alias("share_pct"),
    ).orderBy("year", "month", F.col("payment_mode").asc_nulls_first())


def gold_prospects(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Buyers who bring more platform revenue than the average buyer and are not gold members."""
    buyers = buyer_values(users, sessions, ledger)
    mean = buyers.select(F.avg("platform_clv")).scalar()
    return buyers.where(~is_exactly("gold_member", "Yes") & (F.col("platform_clv") > mean)).select(
        "user_id", "name", "frequency", F.col("platform_clv").cast("double"), F.col("total_spent").cast("double"))


def gold_trial_candidates(users: DataFrame, sessions: DataFrame, ledger: DataFrame, free_above: int = 199) -> DataFrame:
    """Repeat buyers without gold membership, ranked by platform revenue, with the fees that a membership would have saved.

    Members pay no fee on orders above ``free_above``.  Orders are summed per
    user before the users are joined.
    """
    done = ledger.where(F.col("order_status") == COMPLETED)
    signed_in = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    waived = F.when(F.col("total_price") > free_above, F.col("delivery_fee_paid"))
    buyers = done.join(signed_in, "app_session_id").groupBy("user_id").agg(
        F.count("*").alias("completed_orders"), F.sum("gross_platform_revenue_per_order").alias("platform_clv"),
        F.coalesce(F.sum(waived), dec(0)).cast("double").alias("waivable_fees")).where("completed_orders > 1")
    others = users.where(~is_exactly("gold_member", "Yes")).select("user_id")
    work_root(users.sparkSession)
    found = buyers.join(others, "user_id").checkpoint()  # ranking reads the buyers several times
    ranked = rank_values(found, "platform_clv", ascending=False, nulls_first=False, out="ranking")
    return ranked.select("ranking", "user_id", "completed_orders", F.col("platform_clv").cast("double").alias("platform_clv"), "waivable_fees")
