"""Business performance, growth and market trends.

City performance, the food-rescue impact, monthly trends, buyer growth with a
compounding forecast, and acquisition-channel performance.  Each function
takes DataFrames (the order ledger from :func:`dabba.operators.ledger.net_orders`
and cleaned tables) and returns a DataFrame.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import change_pct, count_if, dec, half_open, pct, ratio
from dabba.operators.ledger import CANCELLED, COMPLETED, RESCUED, of_users
from dabba.operators.sessions import session_facts

DEFAULT_CHANNELS: dict[str, tuple[str, ...]] = {
    # Channel groups and the exact utm_source values in each; anything else is organic.
    "paid_traffic": ("facebook", "instagram", "google"),
    "brand_driven": ("email", "notification"),
}
ORGANIC = "organic"


def _per_user_activity(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sessions, completed orders, revenue and loss per user, aggregated before meeting ``app_users``.

    Pre-aggregating per user keeps a user with a huge number of sessions from
    landing in one join task.
    """
    facts = session_facts(sessions.where(F.col("user_id").isNotNull()), ledger)
    return facts.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.sum("orders").alias("orders"),
        F.sum("completed_orders").alias("completed_orders"),
        F.sum("lost_orders").alias("lost_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("loss").alias("loss"),
    )


def city_performance(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Platform revenue, completed orders, average order value, conversion and loss per customer city.

    Cities are grouped exactly as stored (case and blanks matter, NULL is one
    group).  Average order value is platform revenue per completed order;
    conversion is completed orders per session.  Cities whose users have no
    orders keep a row with NULL sums.
    """
    per_user = _per_user_activity(sessions, ledger)
    joined = users.select("user_id", "city").join(per_user, "user_id", "left")
    agg = joined.groupBy("city").agg(
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("completed_orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
        F.sum("loss").alias("loss"),
    )
    return agg.select(
        "city",
        F.col("revenue").cast("double").alias("gross_platform_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        ratio("revenue", "total_orders").alias("average_order_value"),
        pct("total_orders", "sessions").alias("conversion_rate"),
        F.col("loss").cast("double").alias("total_loss"),
    ).orderBy(F.col("gross_platform_revenue").desc_nulls_last(), F.col("city").asc_nulls_last())


def rescue_impact(ledger: DataFrame, launch: str = "2024-11-01 00:00:00") -> DataFrame:
    """Cancellation loss and loss avoided by food rescue, before and after the feature launch.

    The avoided loss is what the ledger does not count as lost of a rescued
    order's gross.  ``pct_loss_avoided`` is NULL, not 0, for a
    period without rescued orders.
    """
    ts = F.col("order_time")
    frame = (
        F.when(ts.isNull(), F.lit("error"))
        .when(ts < F.lit(launch).cast("timestamp_ntz"), F.lit("Pre Food Rescue Feature"))
        .otherwise(F.lit("Post Food Rescue Feature"))
    )
    status = F.col("order_status")
    gross = F.col("total_price") + F.col("delivery_fee_paid")
    avoided = gross - F.col("loss_per_order")
    agg = ledger.groupBy(frame.alias("time_frame")).agg(
        F.sum("loss_per_order").alias("loss"),
        F.sum(F.when(status == RESCUED, avoided)).alias("avoided"),
        F.sum(F.when(status.isin(CANCELLED, RESCUED), gross)).alias("lost_gross"),
    )
    return agg.select(
        "time_frame",
        F.col("loss").cast("double").alias("total_loss"),
        F.coalesce(F.col("avoided"), dec(0)).cast("double").alias("total_loss_avoided"),
        pct("avoided", "lost_gross").alias("pct_loss_avoided"),
    ).orderBy("time_frame")


def _exclude_months(ts: F.Column, months: tuple[str, ...]) -> F.Column:
    keep = ts.isNotNull()
    for m in months:
        y, mo = (int(p) for p in m.split("-"))
        start = date(y, mo, 1)
        end = date(y + (mo == 12), mo % 12 + 1, 1)
        keep = keep & ~half_open(ts, f"{start} 00:00:00", f"{end} 00:00:00")
    return keep


def monthly_trend(ledger: DataFrame, window: int = 3, exclude: tuple[str, ...] = ("2025-07",)) -> DataFrame:
    """Monthly completed orders and revenue with month-on-month change and rolling totals.

    Months listed in ``exclude`` (``YYYY-MM``, e.g. an incomplete month) are
    left out.  "Previous" is the previous row, so a month without orders is
    skipped rather than counted as zero.  The window runs over the monthly
    aggregate, which has one row per month.
    """
    ts = F.col("order_time")
    monthly = (
        ledger.where((F.col("order_status") == COMPLETED) & _exclude_months(ts, exclude))
        .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
        .agg(F.count("*").alias("order_count"), F.sum("gross_platform_revenue_per_order").alias("revenue"))
    )
    w = Window.orderBy("year", "month")
    rolling = w.rowsBetween(-(window - 1), 0)
    return monthly.select(
        "year", "month",
        F.col("order_count").cast("bigint"),
        change_pct("order_count", F.lag("order_count").over(w)).alias("mom_order_pct"),
        F.sum("order_count").over(rolling).cast("bigint").alias("rolling_3m_orders"),
        F.col("revenue").cast("double").alias("monthly_revenue"),
        change_pct("revenue", F.lag("revenue").over(w)).alias("mom_revenue_pct"),
        F.sum("revenue").over(rolling).cast("double").alias("rolling_3m_revenue"),
    ).orderBy("year", "month")


def _month_bounds(first: str, months: int) -> tuple[list[tuple[int, int]], str, str]:
    y, m = (int(p) for p in first.split("-"))
    seq = []
    for _ in range(months):
        seq.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    start = f"{seq[0][0]:04d}-{seq[0][1]:02d}-01 00:00:00"
    end = f"{y:04d}-{m:02d}-01 00:00:00"
    return seq, start, end


def monthly_buyers(users: DataFrame, sessions: DataFrame, orders: DataFrame,
                   first: str = "2025-03", months: int = 4) -> DataFrame:
    """Each order of any status in the period with its registered buyer and calendar month.

    Cancellation plays no part: a user whose only order was cancelled is a buyer.
    ``orders`` may hold repeated rows: they are removed after the period's
    filter, a half-open timestamp range that so reaches the Parquet scan.
    Registered users are joined last, so sessions are not shuffled by user.
    """
    _, start, end = _month_bounds(first, months)
    o = orders.where(half_open("order_time", start, end)).select("order_id", "app_session_id", "order_time").dropDuplicates(["order_id"])
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    return of_users(o.join(s, "app_session_id", "inner"), users).select(
        "user_id", "order_id",
        F.year("order_time").alias("order_year"),
        F.month("order_time").alias("order_month"),
    )


def _growth_names(seq: list[tuple[int, int]]) -> list[str]:
    return [f"{calendar.month_abbr[m].lower()}_{y}" for y, m in seq]


def active_user_growth(users: DataFrame, sessions: DataFrame, orders: DataFrame,
                       first: str = "2025-03", months: int = 4) -> DataFrame:
    """One row: distinct buyers in each month of the period and month-on-month change rates.

    Buyer-month pairs are made distinct first (aggregated map-side, so one very
    active buyer is collapsed before the shuffle); the months are then counted in
    one global aggregate, so an empty month counts 0.
    """
    seq, _, _ = _month_bounds(first, months)
    names = _growth_names(seq)
    pairs = monthly_buyers(users, sessions, orders, first, months).select("user_id", "order_year", "order_month").distinct()
    counts = pairs.agg(*[
        count_if((F.col("order_year") == y) & (F.col("order_month") == m)).alias(f"{n}_users")
        for (y, m), n in zip(seq, names)
    ])
    cols = [F.col(f"{names[0]}_users").cast("bigint")]
    for i in range(1, len(names)):
        cur, prev = f"{names[i]}_users", f"{names[i - 1]}_users"
        cols.append(F.col(cur).cast("bigint"))
        month_word = names[i].split("_")[0]
        cols.append(change_pct(cur, prev).alias(f"{month_word}_mom_change_rate"))
    return counts.select(*cols)


def _rate_columns(growth: DataFrame) -> list[str]:
    return [c for c in growth.columns if c.endswith("_mom_change_rate")]


def growth_averages(growth: DataFrame, weights: tuple[int, ...] = (1, 2, 3), places: int | None = 4) -> DataFrame:
    """Simple and weighted mean of the monthly growth rates, plus the base (last) month's buyers.

    The rates are taken as rounded in ``growth``; the latest month weighs most.
    ``places`` rounds the averages for display only; pass ``None`` to keep them
    exact for forecasting.
    """
    # A decimal quotient keeps few places; for forecasting the means are doubles.
    kind = "double" if places is None else "decimal(20,2)"
    rates = [F.col(c).cast(kind) for c in _rate_columns(growth)]
    users = [c for c in growth.columns if c.endswith("_users")]
    if len(weights) != len(rates):
        raise ValueError(f"{len(rates)} growth rates need as many weights, got {len(weights)}")
    simple = sum(rates[1:], rates[0]) / F.lit(len(rates))
    weighted = sum((r * F.lit(w) for r, w in zip(rates[1:], weights[1:])), rates[0] * F.lit(weights[0])) / F.lit(sum(weights))
    if places is not None:
        simple, weighted = F.round(simple, places), F.round(weighted, places)
    return growth.select(
        simple.cast("double").alias("simple_average_mom"),
        weighted.cast("double").alias("weighted_average_mom"),
        F.col(users[-1]).cast("bigint").alias("base_month_users"),
    )


def active_user_forecast(growth: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                         horizon: int = 2, first_forecast: str = "2025-07") -> DataFrame:
    """Forecast buyers for the next ``horizon`` months by compounding mean growth from the base month.

    Each month is ``base * (1 + g/100) ** h`` rounded once to a whole number
    (halves away from zero), so a later month compounds from the base month, not
    from the rounded earlier forecast.
    """
    avgs = growth_averages(growth, weights, places=None)
    seq, _, _ = _month_bounds(first_forecast, horizon)
    cols = []
    for h, (y, m) in enumerate(seq, start=1):
        label = f"{calendar.month_name[m].lower()}_{y}"
        for kind in ("simple", "weighted"):
            g = F.col(f"{kind}_average_mom")
            value = F.col("base_month_users") * F.pow(F.lit(1.0) + g / F.lit(100.0), F.lit(float(h)))
            cols.append(F.round(value, 0).cast("bigint").alias(f"{label}_{kind}_forecast"))
    return avgs.select(*cols)


def channel_of(utm_source: F.Column, channels: dict[str, tuple[str, ...]] | None = None) -> F.Column:
    """Channel group of an exact, case-sensitive ``utm_source``; anything else (NULL too) is organic."""
    channels = channels or DEFAULT_CHANNELS
    expr = None
    for name, sources in channels.items():
        test = utm_source.isin(*sources)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(ORGANIC)) if expr is not None else F.lit(ORGANIC)


def traffic_source_performance(sessions: DataFrame, ledger: DataFrame,
                               channels: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Sessions, revenue, completed orders, revenue per session and conversion per channel group.

    All sessions count, guests included; orders of unknown sessions do not.
    """
    facts = session_facts(sessions, ledger)
    agg = facts.groupBy(channel_of(F.col("utm_source"), channels).alias("traffic_source")).agg(
        F.count("*").alias("total_sessions"),
        F.sum("revenue").alias("revenue"),
        F.sum("completed_orders").alias("total_orders"),
    )
    return agg.select(
        "traffic_source",
        F.col("total_sessions").cast("bigint"),
        F.col("revenue").cast("double").alias("gross_platform_revenue"),
        F.col("total_orders").cast("bigint"),
        ratio("revenue", "total_sessions").alias("revenue_per_session"),
        pct("total_orders", "total_sessions").alias("conversion_rate"),
    ).orderBy(F.col("gross_platform_revenue").desc_nulls_last(), "traffic_source")


def city_monthly_revenue(users: DataFrame, sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Platform revenue, completed orders and loss by customer city and calendar month.

    Orders are first summed per user and month, so one very active user is a
    handful of rows by the time the user's city is attached.
    """
    s = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    ts = F.col("order_time")
    per_user_month = (
        ledger.join(s, "app_session_id", "inner")
        .groupBy("user_id", F.year(ts).alias("year"), F.month(ts).alias("month"))
        .agg(
            F.sum("gross_platform_revenue_per_order").alias("revenue"),
            count_if(F.col("order_status") == COMPLETED).alias("completed"),
            F.sum("loss_per_order").alias("loss"),
        )
    )
    agg = per_user_month.join(users.select("user_id", "city"), "user_id", "inner").groupBy("city", "year", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("completed").alias("completed"), F.sum("loss").alias("loss"),
    )
    return agg.select(
        "city", "year", "month",
        F.col("revenue").cast("double").alias("gross_platform_revenue"),
        F.col("completed").cast("bigint").alias("completed_orders"),
        F.col("loss").cast("double").alias("total_loss"),
    ).orderBy(F.col("city").asc_nulls_first(), "year", "month")


def rescue_monthly_savings(ledger: DataFrame) -> DataFrame:
    """Monthly cancelled and rescued orders, cancellation loss and loss avoided through food rescue."""
    ts = F.col("order_time")
    status = F.col("order_status")
    gross = F.col("total_price") + F.col("delivery_fee_paid")
    avoided = gross - F.col("loss_per_order")
    agg = ledger.where(ts.isNotNull()).groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        count_if(status == CANCELLED).alias("cancelled_orders"),
        count_if(status == RESCUED).alias("rescued_orders"),
        F.sum(F.when(status.isin(CANCELLED, RESCUED), F.col("loss_per_order"))).alias("loss"),
        F.sum(F.when(status == RESCUED, avoided)).alias("avoided"),
        F.sum(F.when(status.isin(CANCELLED, RESCUED), gross)).alias("lost_gross"),
    )
    return agg.select(
        "year", "month",
        F.col("cancelled_orders").cast("bigint"),
        F.col("rescued_orders").cast("bigint"),
        F.coalesce("loss", dec(0)).cast("double").alias("total_loss"),
        F.coalesce("avoided", dec(0)).cast("double").alias("loss_avoided"),
        pct("avoided", "lost_gross").alias("pct_loss_avoided"),
    ).orderBy("year", "month")


def payment_mode_cancellations(ledger: DataFrame) -> DataFrame:
    """Orders, cancellations, rescues, cancellation rate and loss per payment mode as stored (NULL is one group).

    Shows which ways of paying carry the cancellation risk, for instance cash
    on delivery against prepaid modes.  The few payment modes make this a
    map-side aggregate with a handful of rows per partition in the shuffle.
    """
    status = F.col("order_status")
    agg = ledger.groupBy("payment_mode").agg(
        F.count("*").alias("orders"),
        count_if(status.isin(CANCELLED, RESCUED)).alias("cancelled"),
        count_if(status == RESCUED).alias("rescued"),
        F.sum("loss_per_order").alias("loss"),
    )
    return agg.select(
        "payment_mode",
        F.col("orders").cast("bigint").alias("total_orders"),
        F.col("cancelled").cast("bigint").alias("cancelled_orders"),
        F.col("rescued").cast("bigint").alias("rescued_orders"),
        pct("cancelled", "orders").alias("cancellation_rate"),
        F.col("loss").cast("double").alias("total_loss"),
    ).orderBy(F.col("payment_mode").asc_nulls_first())
