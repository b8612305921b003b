"""Partner and product analytics: restaurant shares and rankings, dishes and pairings.

Order-level facts are aggregated per ``restaurant_id`` (or dish) before any
restaurant attribute is attached.  A restaurant that takes a large share of all
orders is then one row, and the join to ``restaurants`` (a dimension that grows
with the number of partners, not with order volume) is planned by Spark from
its measured size: a broadcast while it is small, a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import count_if, dec, one_row, pct, whole_minutes
from dabba.operators.ledger import CANCELLED, COMPLETED, RESCUED

SHARE_COLUMNS = ["city_commission_share_pct", "national_commission_share_pct",
                 "city_order_share_pct", "national_order_share_pct"]


def restaurant_shares(ledger: DataFrame, restaurants: DataFrame, commission: str = "0.25") -> DataFrame:
    """Each restaurant's percentage of its city's and the nation's commission and completed orders.

    Commission is ``commission * total_price`` (fee excluded) of completed orders.
    Orders whose restaurant is NULL or unknown form one group with NULL city and
    id; its city shares are NULL because a NULL city has no city total.
    """
    completed = ledger.where(F.col("order_status") == COMPLETED)
    per_id = completed.groupBy("restaurant_id").agg(
        F.sum(dec(commission) * F.col("total_price")).alias("commission"),
        F.count("*").alias("orders"),
    )
    r = restaurants.select(F.col("restaurant_id").alias("_rid"), "city")
    groups = (
        per_id.join(r, per_id["restaurant_id"] == r["_rid"], "left")
        .groupBy("city", F.col("_rid").alias("restaurant_id"))
        .agg(F.sum("commission").alias("commission"), F.sum("orders").alias("orders"))
    )
    city_totals = groups.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.sum("commission").alias("_city_commission"), F.sum("orders").alias("_city_orders")
    )
    nation = groups.agg(F.sum("commission").alias("_nation_commission"), F.sum("orders").alias("_nation_orders"))
    totals = one_row(nation)
    joined = groups.join(city_totals, "city", "left").withColumns(
        {"_nation_commission": totals["_nation_commission"], "_nation_orders": totals["_nation_orders"]})
    return joined.select(
        "city", "restaurant_id",
        pct("commission", "_city_commission").alias("city_commission_share_pct"),
        pct("commission", "_nation_commission").alias("national_commission_share_pct"),
        pct("orders", "_city_orders").alias("city_order_share_pct"),
        pct("orders", "_nation_orders").alias("national_order_share_pct"),
    )


def top_restaurants_by_city(ledger: DataFrame, restaurants: DataFrame, n: int = 3, commission: str = "0.25") -> DataFrame:
    """The top ``n`` restaurants of each city by rounded city, then national, commission share.

    Ties go to the lower restaurant id; the NULL city of unknown restaurants is
    its own partition.  Order volume plays no part.  Spark applies the row-number
    limit inside each partition before the final shuffle.
    """
    shares = restaurant_shares(ledger, restaurants, commission)
    w = Window.partitionBy("city").orderBy(
        F.col("city_commission_share_pct").desc_nulls_last(),
        F.col("national_commission_share_pct").desc_nulls_last(),
        F.col("restaurant_id").asc_nulls_last(),
    )
    ranked = shares.withColumn("city_wise_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("city_wise_rank") <= n).select(
        "city", "city_wise_rank", "restaurant_id", *SHARE_COLUMNS
    ).orderBy(F.col("city").asc_nulls_last(), "city_wise_rank")


def top_rated_restaurants(restaurants: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated restaurants among those with more reviews than the average restaurant.

    Only the review count is filtered.  Ordered by rating (NULL last), then
    reviews, both descending, then id; a top-k sort, not a global window.
    """
    mean = restaurants.select(F.avg("number_of_reviews")).scalar()
    popular = restaurants.where(F.col("number_of_reviews") > mean)
    order = [F.col("rating").desc_nulls_last(), F.col("number_of_reviews").desc(), F.col("restaurant_id").asc()]
    top = popular.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("ranking"),
        "restaurant_id", "cuisine", "city", "rating", "number_of_reviews",
    ).orderBy("ranking")


def primary_products(ledger: DataFrame, menu: DataFrame) -> DataFrame:
    """Completed orders with their primary dish id and the dish's name as stored (NULL if unknown)."""
    completed = ledger.where(F.col("order_status") == COMPLETED).select("order_id", "primary_product_id")
    names = menu.select(F.col("food_item_id").alias("primary_product_id"), F.col("fooditem_name").alias("primary_product"))
    return completed.join(names, "primary_product_id", "left").select("order_id", "primary_product_id", "primary_product")


def meal_pairings(ledger: DataFrame, order_items: DataFrame, menu: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dish-name pairs most often bought together.

    Each completed order's primary dish is paired with each of its non-primary
    lines (``is_primary_item`` exactly ``No``) of a different dish id, so the work
    is linear in order lines.  Pairs are (lesser, greater) name by binary
    comparison, both NULL when either name is unknown; two ids with one name
    give (X, X).  Counted as distinct orders; ties broken by names, NULL last.
    """
    primaries = primary_products(ledger, menu)
    sides = order_items.where(F.col("is_primary_item") == "No").select("order_id", "food_item_id")
    names = menu.select("food_item_id", F.col("fooditem_name").alias("_side"))
    pairs = (
        primaries.join(sides, "order_id", "inner")
        .where(F.col("food_item_id") != F.col("primary_product_id"))
        .join(names, "food_item_id", "left")
    )
    a, b = F.col("primary_product"), F.col("_side")
    both = a.isNotNull() & b.isNotNull()
    counted = pairs.groupBy(
        F.when(both, F.least(a, b)).alias("combo_item_1"), F.when(both, F.greatest(a, b)).alias("combo_item_2")
    ).agg(F.count_distinct("order_id").cast("bigint").alias("combo_order_count"))
    return counted.orderBy(
        F.col("combo_order_count").desc(), F.col("combo_item_1").asc_nulls_last(), F.col("combo_item_2").asc_nulls_last()
    ).limit(n)


def _completed_lines(ledger: DataFrame, order_items: DataFrame) -> DataFrame:
    completed = ledger.where(F.col("order_status") == COMPLETED).select("order_id", "restaurant_id")
    return order_items.join(completed, "order_id", "inner")


def top_dishes_by_city(ledger: DataFrame, order_items: DataFrame, menu: DataFrame, restaurants: DataFrame,
                       n: int = 5) -> DataFrame:
    """The ``n`` best-selling dish names per restaurant city by units sold in completed orders.

    Distinct lines are named by the menu and placed in their restaurant's city;
    names are compared as stored.  The distinct order count per (city, name) is
    planned as a two-step aggregate, so a popular dish is combined map-side.
    """
    lines = _completed_lines(ledger, order_items)
    names = menu.where(F.col("fooditem_name").isNotNull()).select("food_item_id", "fooditem_name")
    cities = restaurants.select("restaurant_id", "city")
    named = lines.join(names, "food_item_id", "inner").join(cities, "restaurant_id", "inner")
    per_name = named.groupBy("city", "fooditem_name").agg(
        F.sum("quantity").alias("units"), F.count_distinct("order_id").alias("orders")
    )
    w = Window.partitionBy("city").orderBy(F.col("units").desc(), F.col("orders").desc(), F.col("fooditem_name").asc())
    ranked = per_name.withColumn("dish_rank", F.row_number().over(w).cast("int")).where(F.col("dish_rank") <= n)
    return ranked.select(
        "city", "dish_rank", "fooditem_name", F.col("units").cast("bigint"), F.col("orders").cast("bigint")
    ).orderBy("city", "dish_rank")


def cuisine_performance(ledger: DataFrame, restaurants: DataFrame, commission: str = "0.25") -> DataFrame:
    """Completed orders, commission and cancellation rate per restaurant city and cuisine (known restaurants)."""
    status = F.col("order_status")
    per_id = ledger.groupBy("restaurant_id").agg(
        F.count("*").alias("orders"),
        count_if(status == COMPLETED).alias("completed"),
        count_if(status.isin(CANCELLED, RESCUED)).alias("lost"),
        F.sum(F.when(status == COMPLETED, dec(commission) * F.col("total_price"))).alias("commission"),
    )
    joined = per_id.join(restaurants.select("restaurant_id", "city", "cuisine"), "restaurant_id", "inner")
    agg = joined.groupBy("city", "cuisine").agg(
        F.sum("orders").alias("orders"), F.sum("completed").alias("completed"),
        F.sum("lost").alias("lost"), F.sum("commission").alias("commission"),
    )
    return agg.select(
        "city", "cuisine",
        F.col("completed").cast("bigint").alias("completed_orders"),
        F.coalesce("commission", dec(0)).cast("double").alias("commission"),
        pct("lost", "orders").alias("cancellation_rate"),
    ).orderBy("city", F.col("cuisine").asc_nulls_first())


def restaurant_monthly_performance(ledger: DataFrame, commission: str = "0.25") -> DataFrame:
    """Per restaurant id as stored on the order and month: completed, commission, cancelled, rescued, loss."""
    status = F.col("order_status")
    ts = F.col("order_time")
    agg = ledger.groupBy("restaurant_id", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        count_if(status == COMPLETED).cast("bigint").alias("completed_orders"),
        F.coalesce(F.sum(F.when(status == COMPLETED, dec(commission) * F.col("total_price"))), dec(0)).cast("double").alias("commission"),
        count_if(status == CANCELLED).cast("bigint").alias("cancelled_orders"),
        count_if(status == RESCUED).cast("bigint").alias("rescued_orders"),
        F.sum("loss_per_order").cast("double").alias("total_loss"),
    )
    return agg.orderBy(F.col("restaurant_id").asc_nulls_first(), "year", "month")


DEFAULT_RATING_BANDS: tuple[tuple[str, float | None, float | None], ...] = (
    # Restaurant rating bands: name, lowest (inclusive), highest (exclusive); None = open.
    ("Below 3.5", None, 3.5),
    ("3.5 to 3.9", 3.5, 4.0),
    ("4.0 to 4.4", 4.0, 4.5),
    ("4.5 and above", 4.5, None),
)


def rating_band_performance(ledger: DataFrame, restaurants: DataFrame, commission: str = "0.25",
                            bands=DEFAULT_RATING_BANDS, unrated: str = "Unrated") -> DataFrame:
    """Restaurants with orders, completed orders, commission and cancellation rate per rating band.

    Answers whether better-rated partners sell more and lose fewer orders.  Only
    orders of known restaurants count; a restaurant without a rating falls in
    ``unrated``.  Orders are aggregated per restaurant before the join, so the
    busiest restaurant meets the restaurant table as one row.
    """
    status = F.col("order_status")
    per_id = ledger.groupBy("restaurant_id").agg(
        F.count("*").alias("orders"),
        count_if(status == COMPLETED).alias("completed"),
        count_if(status.isin(CANCELLED, RESCUED)).alias("lost"),
        F.sum(F.when(status == COMPLETED, dec(commission) * F.col("total_price"))).alias("commission"),
    )
    rating = F.col("rating")
    band = F.when(rating.isNull(), F.lit(unrated))
    for name, lo, hi in bands:
        test = F.lit(True)
        if lo is not None:
            test = test & (rating >= dec(lo))
        if hi is not None:
            test = test & (rating < dec(hi))
        band = band.when(test, F.lit(name))
    joined = per_id.join(restaurants.select("restaurant_id", band.alias("rating_band")), "restaurant_id", "inner")
    agg = joined.groupBy("rating_band").agg(
        F.count("*").alias("restaurants"), F.sum("orders").alias("orders"), F.sum("completed").alias("completed"),
        F.sum("lost").alias("lost"), F.sum("commission").alias("commission"),
    )
    return agg.select(
        "rating_band",
        F.col("restaurants").cast("bigint"),
        F.col("completed").cast("bigint").alias("completed_orders"),
        F.coalesce("commission", dec(0)).cast("double").alias("commission"),
        pct("lost", "orders").alias("cancellation_rate"),
    ).orderBy("rating_band")


def dish_cancellations(orders: DataFrame, order_items: DataFrame, order_items_cancelled: DataFrame, menu: DataFrame,
                       restaurants: DataFrame) -> DataFrame:
    """Orders and cancellation rate of every dish, set against its city, with the city's median minutes to cancellation.

    An order counts for each dish on its lines, and as cancelled only for the
    dishes on its cancelled lines.  ``likely_cancelled`` marks dishes whose
    unrounded rate exceeds that of all the city's dishes together.  The median
    is exact, over the cancelled orders of the city's restaurants.
    """
    lines = order_items.select("order_id", "food_item_id", F.lit(False).alias("lost")).unionAll(
        order_items_cancelled.select("order_id", "food_item_id", F.lit(True)))
    per_order = lines.join(orders.select("order_id"), "order_id", "left_semi").groupBy("food_item_id", "order_id").agg(
        F.max("lost").alias("lost"))
    per_dish = per_order.groupBy("food_item_id").agg(
        F.count("*").alias("orders"), count_if(F.col("lost")).cast("bigint").alias("cancelled_orders"))
    cities = restaurants.select("restaurant_id", "city")
    dishes = per_dish.join(menu.select("food_item_id", "restaurant_id"), "food_item_id").join(cities, "restaurant_id")
    per_city = dishes.groupBy(F.col("city").alias("_city")).agg(
        F.sum("orders").alias("_orders"), F.sum("cancelled_orders").alias("_cancelled"))
    timed = orders.join(order_items_cancelled.select("order_id"), "order_id", "left_semi").join(cities, "restaurant_id")
    waits = timed.select(F.col("city").alias("_wait_city"), whole_minutes("order_time", "delivery_time").alias("_wait"))
    medians = waits.groupBy("_wait_city").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _wait)").cast("bigint").alias("city_cancel_minutes"))
    joined = dishes.join(per_city, F.col("city").eqNullSafe(F.col("_city"))).join(
        medians, F.col("city").eqNullSafe(F.col("_wait_city")), "left")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("orders", "cancelled_orders", "_orders", "_cancelled")}
    return joined.select(
        "food_item_id", "city", "orders", "cancelled_orders", pct("cancelled_orders", "orders").alias("cancellation_rate"),
        (exact["cancelled_orders"] * exact["_orders"] > exact["_cancelled"] * exact["orders"]).alias("likely_cancelled"),
        "city_cancel_minutes")


def weekly_top_cuisine(ledger: DataFrame, restaurants: DataFrame, commission: str = "0.25") -> DataFrame:
    """The cuisine that earned the most commission in each week (from Monday), and its share of the week's commission.

    Equal commissions go to the cuisine with more orders, then to the first name.
    """
    per_partner = ledger.where(F.col("order_status") == COMPLETED).groupBy(
        "restaurant_id", F.trunc(F.to_date("order_time"), "week").alias("week_start")).agg(
        F.count("*").alias("orders"), F.sum(dec(commission) * F.col("total_price")).alias("commission"))
    cuisines = restaurants.where(F.col("cuisine").isNotNull()).select("restaurant_id", "cuisine")
    weekly = per_partner.join(cuisines, "restaurant_id").groupBy("week_start", "cuisine").agg(
        F.sum("orders").alias("orders"), F.sum("commission").alias("commission"))
    best = weekly.groupBy("week_start").agg(
        F.min_by(F.struct("cuisine", "orders", "commission"), F.struct(-F.col("commission"), -F.col("orders"), "cuisine")).alias("best"),
        F.sum("commission").alias("total"))
    return best.select("week_start", "best.cuisine", F.col("best.commission").cast("double").alias("commission"),
                       F.col("best.orders").alias("completed_orders"), pct("best.commission", "total").alias("commission_share_pct"))
