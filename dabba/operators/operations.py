"""Operational efficiency: the app funnel, devices, delivery times, peak hours and riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import count_if, pct, ratio, whole_minutes
from dabba.operators.ledger import COMPLETED, RESCUED
from dabba.operators.sessions import DEFAULT_STAGES, cart_sessions, orders_per_session, session_facts, session_stage_flags

DEFAULT_CART_BANDS: tuple[tuple[str, int, int | None], ...] = (
    # Basket-size bands on sales_quantity: name, lowest and highest units (None = no upper end).
    ("Single Item", 1, 1),
    ("Medium Size Cart", 2, 4),
    ("Big Cart", 5, None),
)

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
# Day numbers as dayofweek() returns them (Sunday = 1 ... Saturday = 7), Monday first.
WEEKDAY_NUMBERS = (2, 3, 4, 5, 6, 7, 1)


def pageview_funnel(pageviews: DataFrame, ledger: DataFrame, stages: dict[str, str] | None = None) -> DataFrame:
    """One row: sessions at each funnel stage, completed orders, and each step's conversion.

    Stages are independent flags (a session can reach the cart without the home
    page), so a step rate can exceed 100.  Orders count once per completed order
    of a session that has pageviews.
    """
    stages = stages or DEFAULT_STAGES
    flags = session_stage_flags(pageviews, stages)
    completed = orders_per_session(ledger).select("app_session_id", "completed_orders")
    joined = flags.join(completed, "app_session_id", "left")
    names = list(stages)
    labels = ["homepage_sessions"] + [f"to_{n.removeprefix('viewed_')}" for n in names[1:]]
    totals = joined.agg(
        *[F.sum(n).cast("bigint").alias(lbl) for n, lbl in zip(names, labels)],
        F.coalesce(F.sum("completed_orders"), F.lit(0)).cast("bigint").alias("placed_orders"),
    )
    cols = [F.col(labels[0])]
    chain = labels + ["placed_orders"]
    for prev, cur in zip(chain, chain[1:]):
        cols += [F.col(cur), pct(cur, prev).alias(f"pct_{cur}")]
    return totals.select(*cols)


def device_performance(sessions: DataFrame, pageviews: DataFrame, ledger: DataFrame, cart_url: str = "/cart") -> DataFrame:
    """Sessions, completed orders, conversion, cart abandonment and revenue per session by device.

    Cart abandonment is ``pct(cart sessions - completed orders, cart sessions)``:
    cancelled orders count as abandoned and the rate can be negative.
    """
    carts = cart_sessions(pageviews, cart_url).withColumn("_cart", F.lit(1))
    facts = session_facts(sessions, ledger).join(carts, "app_session_id", "left")
    agg = facts.groupBy("device_type").agg(
        F.count("*").alias("total_sessions"),
        F.sum("completed_orders").alias("total_orders"),
        F.coalesce(F.sum("_cart"), F.lit(0)).alias("cart_sessions"),
        F.sum("revenue").alias("revenue"),
    )
    return agg.select(
        "device_type",
        F.col("total_sessions").cast("bigint"),
        F.col("total_orders").cast("bigint"),
        pct("total_orders", "total_sessions").alias("conversion_rate"),
        pct(F.col("cart_sessions") - F.col("total_orders"), "cart_sessions").alias("cart_abandonment_rate"),
        ratio("revenue", "total_sessions").alias("revenue_per_session"),
    ).orderBy(F.col("device_type").asc_nulls_first())


def device_source_conversion(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sessions, completed orders and conversion for every stored device type and traffic source pair."""
    facts = session_facts(sessions, ledger)
    agg = facts.groupBy("device_type", "utm_source").agg(
        F.count("*").alias("total_sessions"), F.sum("completed_orders").alias("total_orders"),
    )
    return agg.select(
        "device_type", "utm_source",
        F.col("total_sessions").cast("bigint"),
        F.col("total_orders").cast("bigint"),
        pct("total_orders", "total_sessions").alias("conversion_rate"),
    ).orderBy(F.col("device_type").asc_nulls_first(), F.col("utm_source").asc_nulls_first())


def cart_band(quantity: F.Column, bands=DEFAULT_CART_BANDS, fallback: str = "Error") -> F.Column:
    expr = None
    for name, lo, hi in bands:
        test = quantity >= lo if hi is None else quantity.between(lo, hi)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(fallback))


def cart_size_delivery(ledger: DataFrame, bands=DEFAULT_CART_BANDS) -> DataFrame:
    """Average delivery minutes, average fee and fee share of order value by basket-size band.

    Completed orders only.  Delivery minutes are whole minutes per order
    (truncated), averaged, then rounded half-up; ``sales_quantity`` outside the
    bands (0, negative, NULL) falls in ``Error``.
    """
    completed = ledger.where(F.col("order_status") == COMPLETED)
    minutes = whole_minutes("order_time", "delivery_time")
    fee = F.col("delivery_fee_paid")
    agg = completed.groupBy(cart_band(F.col("sales_quantity"), bands).alias("order_cart_size")).agg(
        F.sum(minutes).alias("minutes"),
        F.count(minutes).alias("timed"),
        F.sum(fee).alias("fees"),
        F.count(fee).alias("fee_rows"),
        F.sum(F.col("total_price") + fee).alias("gross"),
    )
    return agg.select(
        "order_cart_size",
        ratio("minutes", "timed", 0).cast("bigint").alias("average_delivery_time"),
        ratio("fees", "fee_rows").alias("average_delivery_fee"),
        pct("fees", "gross").alias("delivery_fee_pct_of_gmv"),
    ).orderBy("order_cart_size")


def weekday_hour_sessions(sessions: DataFrame) -> DataFrame:
    """Distinct sessions started in each (weekday, hour) cell; Sunday = 1, stored clock."""
    ts = F.col("created_at")
    return sessions.groupBy(F.dayofweek(ts).alias("weekday"), F.hour(ts).alias("hour")).agg(
        F.count("*").cast("bigint").alias("no_of_sessions")
    ).orderBy("weekday", "hour")


def busiest_hours(sessions: DataFrame) -> DataFrame:
    """Hour-by-weekday session table with a dense rank of hours by total sessions (busiest first).

    An empty cell is NULL and does not null the total.  The rank runs over at
    most 24 rows.
    """
    cells = weekday_hour_sessions(sessions)
    table = cells.groupBy("hour").agg(
        F.sum("no_of_sessions").alias("total_sessions"),
        *[F.max(F.when(F.col("weekday") == n, F.col("no_of_sessions"))).alias(d) for d, n in zip(WEEKDAYS, WEEKDAY_NUMBERS)],
    )
    return table.select(
        F.dense_rank().over(Window.orderBy(F.col("total_sessions").desc())).cast("int").alias("busiest_hour_ranking"),
        F.col("total_sessions").cast("bigint"),
        "hour", *WEEKDAYS,
    ).orderBy("hour")


def rider_delivery_ranks(agents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries per known rider with a dense rank, fewest deliveries first.

    A delivery is a completed or rescued order.  The rank runs over the distinct
    delivery counts only: k distinct positive counts need at least k(k+1)/2
    deliveries, so there are at most sqrt(2 * deliveries) of them.
    """
    delivered = ledger.where(F.col("order_status").isin(COMPLETED, RESCUED) & F.col("delivery_agent_id").isNotNull())
    per_rider = (
        delivered.groupBy("delivery_agent_id").agg(F.count("*").alias("deliveries_done"))
        .join(agents.select("delivery_agent_id"), "delivery_agent_id", "left_semi")
    )
    counts = per_rider.select("deliveries_done").distinct()
    ranked = counts.select(
        "deliveries_done", F.dense_rank().over(Window.orderBy("deliveries_done")).cast("int").alias("count_rank")
    )
    return per_rider.join(F.broadcast(ranked), "deliveries_done").select(
        "count_rank", "delivery_agent_id", F.col("deliveries_done").cast("bigint")
    ).orderBy("count_rank", "delivery_agent_id")


def rider_underutilisation(agents: DataFrame, ledger: DataFrame, fraction: float = 0.25) -> DataFrame:
    """One row: riders whose delivery-count rank is within the lowest ``fraction`` of ranks, and their share.

    The fraction applies to distinct delivery counts, not to riders, so the
    share is usually well under it.
    """
    ranks = rider_delivery_ranks(agents, ledger)
    threshold = F.lit(fraction) * ranks.select(F.max("count_rank")).scalar()
    agg = ranks.agg(
        count_if(F.col("count_rank") <= threshold).alias("below"),
        F.count("*").alias("ranked"),
    )
    return agg.select(
        F.col("below").cast("bigint").alias("riders_below_p25_count"),
        pct("below", "ranked").alias("under_utilisation_rate"),
    )


def rider_monthly_deliveries(ledger: DataFrame) -> DataFrame:
    """Deliveries and mean delivery minutes per rider and month (riders unknown to the roster kept)."""
    ts = F.col("order_time")
    status = F.col("order_status")
    minutes = whole_minutes("order_time", "delivery_time")
    delivered = ledger.where(status.isin(COMPLETED, RESCUED) & F.col("delivery_agent_id").isNotNull())
    agg = delivered.groupBy("delivery_agent_id", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count("*").cast("bigint").alias("deliveries"),
        F.avg(F.when(status == COMPLETED, minutes)).alias("avg_delivery_minutes"),
    )
    return agg.orderBy("delivery_agent_id", "year", "month")


def _city_minutes(ledger: DataFrame, restaurants: DataFrame) -> DataFrame:
    completed = ledger.where(
        (F.col("order_status") == COMPLETED) & F.col("order_time").isNotNull() & F.col("delivery_time").isNotNull()
    )
    return completed.join(restaurants.select("restaurant_id", "city"), "restaurant_id", "inner").select(
        "city", whole_minutes("order_time", "delivery_time").alias("minutes")
    )


def hourly_delivery_performance(ledger: DataFrame, late_minutes: int = 45) -> DataFrame:
    """Per hour of day of ``order_time``: completed orders, mean delivery minutes and the share delivered late.

    For rider staffing by hour.  Minutes are whole minutes from order to
    delivery; an order is late when it took more than ``late_minutes``.
    Completed orders without a delivery time, or delivered before they were
    placed (a data error that the order integrity check reports), are left out.
    """
    minutes = whole_minutes("order_time", "delivery_time")
    timed = ledger.where(
        (F.col("order_status") == COMPLETED) & F.col("delivery_time").isNotNull()
        & (F.col("delivery_time") >= F.col("order_time"))
    ).select(F.hour("order_time").alias("hour"), minutes.alias("minutes"))
    agg = timed.groupBy("hour").agg(
        F.count("*").alias("orders"),
        F.sum("minutes").alias("total_minutes"),
        count_if(F.col("minutes") > late_minutes).alias("late"),
    )
    return agg.select(
        F.col("hour").cast("int"),
        F.col("orders").cast("bigint").alias("completed_orders"),
        ratio("total_minutes", "orders").alias("average_delivery_minutes"),
        F.col("late").cast("bigint").alias("late_orders"),
        pct("late", "orders").alias("pct_late"),
    ).orderBy("hour")


def delivery_time_percentiles(ledger: DataFrame, restaurants: DataFrame,
                              quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of delivery minutes of completed orders per restaurant city.

    ``percentile_disc`` keeps one counter per distinct minute value per city, so
    its memory is bounded by the range of delivery times, not by the orders.
    """
    mins = _city_minutes(ledger, restaurants)
    names = [f"p{round(q * 100)}_minutes" for q in quantiles]
    agg = mins.groupBy("city").agg(
        F.count("*").cast("bigint").alias("orders"),
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY minutes)").cast("bigint").alias(n)
          for q, n in zip(quantiles, names)],
    )
    return agg.orderBy("city")


def approx_delivery_quantiles(ledger: DataFrame, restaurants: DataFrame,
                              quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of delivery minutes per restaurant city (rank error about 1/accuracy)."""
    mins = _city_minutes(ledger, restaurants)
    names = [f"p{round(q * 100)}_minutes" for q in quantiles]
    agg = mins.groupBy("city").agg(
        F.count("*").cast("bigint").alias("orders"),
        F.percentile_approx("minutes", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select("city", "orders", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]).orderBy("city")


def session_summary(sessions: DataFrame, pageviews: DataFrame, ledger: DataFrame, cart_url: str = "/cart") -> DataFrame:
    """One row per session: views, distinct pages, first and last view, duration, cart reached, completed order.

    ``pageviews`` may hold repeated rows.  Views are counted by their ids, two
    integers a row; everything else comes from one row per session and page.  So
    no step sorts pageviews with their URLs, and the busiest session is spread
    over all tasks until only its totals are left.
    """
    url = F.col("pageview_url")
    counts = pageviews.select("app_session_id", "app_pageview_id").distinct().groupBy("app_session_id").agg(
        F.count("*").alias("pageviews"))
    pages = pageviews.groupBy("app_session_id", url).agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    views = pages.groupBy("app_session_id").agg(
        F.count(url).alias("distinct_pages"),
        F.min("_first").alias("first_view_at"),
        F.max("_last").alias("last_view_at"),
        F.bool_or(F.coalesce(url == cart_url, F.lit(False))).alias("reached_cart"),
    ).join(counts, "app_session_id")
    completed = orders_per_session(ledger).select("app_session_id", "completed_orders")
    s = sessions.select("app_session_id")
    joined = s.join(views, "app_session_id", "left").join(completed, "app_session_id", "left")
    return joined.select(
        "app_session_id",
        F.coalesce("pageviews", F.lit(0)).cast("bigint").alias("pageviews"),
        F.coalesce("distinct_pages", F.lit(0)).cast("bigint").alias("distinct_pages"),
        "first_view_at", "last_view_at",
        F.timestamp_diff("SECOND", F.col("first_view_at"), F.col("last_view_at")).cast("bigint").alias("duration_seconds"),
        F.coalesce("reached_cart", F.lit(False)).alias("reached_cart"),
        (F.coalesce("completed_orders", F.lit(0)) > 0).alias("has_completed_order"),
    )


# Funnel stages from the first page to the deepest, for the drop-off report.
FUNNEL_DEPTH: tuple[tuple[str, str], ...] = (
    ("viewed_cart", "cart"),
    ("viewed_menu", "menu"),
    ("viewed_restaurants", "restaurants"),
    ("viewed_search", "search"),
    ("viewed_home", "home"),
)


def funnel_dropoff(sessions: DataFrame, pageviews: DataFrame, ledger: DataFrame, other: str = "other pages") -> DataFrame:
    """Sessions that left without a completed order, per device type and the deepest funnel stage they reached.

    ``pct_of_device`` is the stage's share of the device's lost sessions, which
    shows where each app surface loses its visitors.  Stage flags are exact page
    matches (see :func:`session_stage_flags`); a session that saw none of the
    stage pages falls in ``other``.  Flags and orders are rolled up per session
    before the joins, so the busiest session is one row.
    """
    flags = session_stage_flags(pageviews)
    completed = orders_per_session(ledger).where(F.col("completed_orders") > 0).select("app_session_id")
    lost = (
        sessions.select("app_session_id", "device_type")
        .join(flags, "app_session_id", "inner")
        .join(completed, "app_session_id", "left_anti")
    )
    deepest = None
    for flag, name in FUNNEL_DEPTH:
        test = F.col(flag) == 1
        deepest = F.when(test, F.lit(name)) if deepest is None else deepest.when(test, F.lit(name))
    per_stage = lost.groupBy("device_type", deepest.otherwise(F.lit(other)).alias("deepest_stage")).agg(
        F.count("*").alias("sessions"))
    device_total = F.sum("sessions").over(Window.partitionBy("device_type"))
    return per_stage.select(
        "device_type", "deepest_stage", F.col("sessions").cast("bigint"),
        pct(F.col("sessions"), device_total).alias("pct_of_device"),
    ).orderBy(F.col("device_type").asc_nulls_first(), "deepest_stage")


def rider_city_load(ledger: DataFrame, agents: DataFrame) -> DataFrame:
    """Riders, riders with a delivery, deliveries and deliveries per active rider per rider city.

    A delivery is a completed order carried by a known rider.  Cities with many
    idle riders or a high load per active rider show where to move or hire
    riders.  Deliveries are counted per rider before the join to the riders.
    """
    per_rider = ledger.where(
        (F.col("order_status") == COMPLETED) & F.col("delivery_agent_id").isNotNull()
    ).groupBy("delivery_agent_id").agg(F.count("*").alias("_deliveries"))
    joined = agents.select("delivery_agent_id", "city").join(per_rider, "delivery_agent_id", "left")
    agg = joined.groupBy("city").agg(
        F.count("*").alias("riders"),
        F.count("_deliveries").alias("active_riders"),
        F.coalesce(F.sum("_deliveries"), F.lit(0)).alias("deliveries"),
    )
    return agg.select(
        "city", F.col("riders").cast("bigint"), F.col("active_riders").cast("bigint"),
        F.col("deliveries").cast("bigint"),
        ratio("deliveries", "active_riders").alias("deliveries_per_active_rider"),
        pct(F.col("riders") - F.col("active_riders"), F.col("riders")).alias("idle_rider_pct"),
    ).orderBy(F.col("city").asc_nulls_first())
