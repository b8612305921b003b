"""Single steps of the reports, each runnable on its own over the tables.

A report is a chain of projections, filters, joins and aggregations.  These
jobs return the relation one such step produces, over the whole tables, so a
step can be inspected, profiled (``explain``) or checked on its own when a
report's number looks wrong.  Every job takes a Spark session and the folder
of the tables, like the jobs in :mod:`dabba.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.expressions import dec
from dabba.operators.customers import items_per_order
from dabba.operators.growth import DEFAULT_CHANNELS
from dabba.operators.ledger import COMPLETED, net_orders
from dabba.operators.operations import cart_band
from dabba.operators.partners import primary_products
from dabba.operators.sessions import cart_sessions
from dabba.sources.tables import Marketplace, distinct_rows, read_table

RESCUE_LAUNCH = "2024-11-01 00:00:00"


def _ledger(m: Marketplace) -> DataFrame:
    return net_orders(m.orders, m.raw("order_items_cancelled"))


def _filtered(m: Marketplace, name: str, test: Column) -> DataFrame:
    """Distinct rows of a table that pass ``test``, which runs first so that it reaches the Parquet scan."""
    return distinct_rows(m.raw(name).where(test), name)


def _completed(m: Marketplace) -> DataFrame:
    return _ledger(m).where(F.col("order_status") == COMPLETED)


def table_scan(spark: SparkSession, folder: str, name: str = "food_orders") -> DataFrame:
    """One table as stored, read with its declared schema (repeated rows kept)."""
    return read_table(spark, folder, name)


def shared_view(spark: SparkSession, folder: str, view: str = "order_ledger") -> DataFrame:
    """The order ledger published as a session view for later SQL, read back through the catalog."""
    _ledger(Marketplace(spark, folder)).createOrReplaceTempView(view)
    return spark.table(view)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows projected to id, status, calendar year and month, and gross value (price plus fee)."""
    ts = F.col("order_time")
    return _ledger(Marketplace(spark, folder)).select(
        "order_id", "order_status",
        F.year(ts).alias("order_year"), F.month(ts).alias("order_month"),
        (F.col("total_price") + F.col("delivery_fee_paid")).alias("gross_order_value"),
    )


def filter_compare(spark: SparkSession, folder: str, launch: str = RESCUE_LAUNCH) -> DataFrame:
    """Orders placed before the food-rescue launch (a comparison that reaches the Parquet scan)."""
    m = Marketplace(spark, folder)
    early = _filtered(m, "food_orders", F.col("order_time") < F.lit(launch).cast("timestamp_ntz"))
    return net_orders(early, m.raw("order_items_cancelled")).select("order_id", "order_time", "order_status")


def filter_boolean(spark: SparkSession, folder: str, year: int = 2025, month: int = 7) -> DataFrame:
    """Completed orders outside one calendar month; ``NOT`` on a NULL time drops the row."""
    ts = F.col("order_time")
    outside = ~((F.year(ts) == year) & (F.month(ts) == month))
    return _completed(Marketplace(spark, folder)).where(outside).select("order_id", "order_time")


def filter_in_list(spark: SparkSession, folder: str, sources: tuple[str, ...] = DEFAULT_CHANNELS["paid_traffic"]) -> DataFrame:
    """Sessions whose traffic source is one of ``sources`` (exact, case-sensitive)."""
    paid = _filtered(Marketplace(spark, folder), "app_sessions", F.col("utm_source").isin(*sources))
    return paid.select("app_session_id", "utm_source")


def filter_between(spark: SparkSession, folder: str, low: int = 2, high: int = 4) -> DataFrame:
    """Completed orders with ``low`` to ``high`` units in the basket, both ends included."""
    completed = _completed(Marketplace(spark, folder))
    return completed.where(F.col("sales_quantity").between(low, high)).select("order_id", "sales_quantity")


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    """Guest sessions: sessions without a user id."""
    guests = _filtered(Marketplace(spark, folder), "app_sessions", F.col("user_id").isNull())
    return guests.select("app_session_id", "created_at", "utm_source", "device_type")


def case_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders with their basket-size band (first matching band wins, ``Error`` otherwise)."""
    completed = _completed(Marketplace(spark, folder))
    return completed.select("order_id", "sales_quantity", cart_band(F.col("sales_quantity")).alias("order_cart_size"))


def scalar_subquery_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants with more reviews than the average restaurant (an uncorrelated scalar subquery)."""
    restaurants = Marketplace(spark, folder).restaurants
    mean = restaurants.select(F.avg("number_of_reviews")).scalar()
    return restaurants.where(F.col("number_of_reviews") > mean).select("restaurant_id", "number_of_reviews")


def join_preaggregated(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its units, the lines summed per order before the join so orders never multiply."""
    m = Marketplace(spark, folder)
    units = items_per_order(m.order_items)
    return _ledger(m).select("order_id", "order_status").join(units, "order_id", "left")


def join_existence_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every session with a flag for having reached the cart; no session is dropped."""
    m = Marketplace(spark, folder)
    carts = cart_sessions(m.raw("app_pageviews")).withColumn("_cart", F.lit(True))
    return m.sessions.select("app_session_id", "device_type").join(carts, "app_session_id", "left").select(
        "app_session_id", "device_type", F.col("_cart").isNotNull().alias("reached_cart"))


def _side_lines(m: Marketplace) -> DataFrame:
    return _filtered(m, "order_items", F.col("is_primary_item") == "No").select(
        "order_id", F.col("food_item_id").alias("side_food_item_id"))


def join_left_on_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders with each of their non-primary lines; an order without one keeps a NULL line."""
    m = Marketplace(spark, folder)
    primaries = primary_products(_ledger(m), m.menu).select("order_id", "primary_product_id")
    return primaries.join(_side_lines(m), "order_id", "left")


def join_inequality_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders paired with their non-primary lines of a different dish (equi-join plus ``<>``)."""
    m = Marketplace(spark, folder)
    primaries = primary_products(_ledger(m), m.menu).select("order_id", "primary_product_id")
    sides = _side_lines(m)
    return primaries.join(
        sides, (primaries["order_id"] == sides["order_id"])
        & (sides["side_food_item_id"] != primaries["primary_product_id"]), "inner",
    ).select(primaries["order_id"], "primary_product_id", "side_food_item_id")


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders per calendar month, counted with ``COUNT(order_id)``."""
    ts = F.col("order_time")
    completed = _completed(Marketplace(spark, folder))
    return completed.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count("order_id").cast("bigint").alias("order_count"))


def math_arithmetic(spark: SparkSession, folder: str, commission: str = "0.25") -> DataFrame:
    """Per order: gross value, commission on the price and the commission plus fee, in exact decimals."""
    orders = Marketplace(spark, folder).orders
    price, fee = F.col("total_price"), F.col("delivery_fee_paid")
    return orders.select(
        "order_id", (price + fee).alias("gross_order_value"),
        (dec(commission) * price).alias("commission"), (dec(commission) * price + fee).alias("commission_and_fee"),
    )
