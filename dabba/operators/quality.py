"""Data-quality jobs: profile raw tables, remove repeated rows, find dangling references,
check orders against the data model and reconcile refunds.

These run before reporting and must not trust the data, so they work on the
raw tables.  Every check is one aggregation pass per table (plus joins against
distinct key sets); heavy values are pre-aggregated before any join, so a key
that holds a large share of the rows costs one row in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.sources.tables import ROW_IDS, distinct_rows

# Reference checks: child table and column -> parent table and column.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("app_sessions", "user_id", "app_users", "user_id"),
    ("app_pageviews", "app_session_id", "app_sessions", "app_session_id"),
    ("food_orders", "app_session_id", "app_sessions", "app_session_id"),
    ("food_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("food_orders", "primary_product_id", "menu", "food_item_id"),
    ("food_orders", "delivery_agent_id", "delivery_agents", "delivery_agent_id"),
    ("order_items", "order_id", "food_orders", "order_id"),
    ("order_items", "food_item_id", "menu", "food_item_id"),
    ("order_items_cancelled", "order_id", "food_orders", "order_id"),
    ("order_items_cancelled", "food_item_id", "menu", "food_item_id"),
    ("menu", "restaurant_id", "restaurants", "restaurant_id"),
)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: rows, NULLs, exact distinct non-NULL values, and repeated whole rows.

    Columns are unpivoted to (column, value) pairs and counted per distinct pair,
    so the shuffle carries each distinct value once per partition; values are
    compared as their text form, which is exact for every column type here.
    """
    cols = df.columns
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_p")).select("_p.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count("*").alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    repeats = df.groupBy(*cols).agg(F.count("*").alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_rows")
    )
    order = {c: i for i, c in enumerate(cols)}
    position = F.element_at(F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))]), F.col("column_name"))
    return per_column.select(
        F.lit(name).alias("table_name"), "column_name",
        F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        repeats.select("repeated_rows").scalar().cast("bigint").alias("repeated_rows"),
        position.alias("_pos"),
    )


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every table and column: rows, NULLs, distinct values and repeated rows."""
    parts = [table_profile(name, df) for name, df in tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    table_order = F.element_at(
        F.create_map(*[x for i, n in enumerate(tables) for x in (F.lit(n), F.lit(i))]), F.col("table_name"))
    return out.orderBy(table_order, "_pos").drop("_pos")


def key_conflicts(distinct_rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur in more than one distinct row."""
    return distinct_rows.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1).select(key)


def reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference: child rows, NULL references, orphan rows and distinct orphan values.

    Child rows are distinct whole rows.  Rows equal in their row id are copies,
    so they are made distinct on the row id alone, once per table: the shuffle
    carries the id and the references, not whole rows (long page URLs stay in
    the scan).  The references are then reduced to (reference, value, rows)
    before they meet the parents' distinct keys, so a value shared by a large
    part of the table is one row in the join.
    """
    values, keys = [], []
    for child in dict.fromkeys(r[0] for r in REFERENCES):
        own = [(i, r[1]) for i, r in enumerate(REFERENCES) if r[0] == child]
        rows = distinct_rows(tables[child].select(ROW_IDS[child], *[c for _, c in own if c != ROW_IDS[child]]), child)
        values.append(rows.select(F.explode(F.array(*[_numbered_value(i, c) for i, c in own])).alias("_r")).select("_r.*"))
    for parent, key in dict.fromkeys(r[2:] for r in REFERENCES):
        own = [i for i, r in enumerate(REFERENCES) if r[2:] == (parent, key)]
        known = tables[parent].select(key).where(F.col(key).isNotNull()).distinct()
        keys.append(known.select(F.explode(F.array(*[_numbered_value(i, key) for i in own])).alias("_r")).select("_r.*"))
    counted = reduce(DataFrame.unionByName, values).groupBy("_ref", "_v").agg(F.count("*").alias("_n"))
    joined = counted.join(reduce(DataFrame.unionByName, keys).withColumn("_known", F.lit(True)), ["_ref", "_v"], "left")
    orphan = F.col("_v").isNotNull() & F.col("_known").isNull()
    found = joined.groupBy("_ref").agg(
        F.sum("_n").alias("child_rows"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_n"))).alias("null_refs"),
        F.sum(F.when(orphan, F.col("_n"))).alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_values"),
    )
    names = F.array(*[F.lit(f"{child}.{col}->{parent}.{key}") for child, col, parent, key in REFERENCES])
    every = joined.sparkSession.range(1).select(F.posexplode(names).alias("_ref", "reference"))
    return every.join(found, "_ref", "left").select(
        "reference", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("child_rows", "null_refs", "orphan_rows", "orphan_values")])


def _numbered_value(reference: int, column: str) -> Column:
    return F.struct(F.lit(reference).alias("_ref"), F.col(column).cast("bigint").alias("_v"))


def order_issues(orders: DataFrame, order_items: DataFrame, sessions: DataFrame,
                 restaurants: DataFrame, agents: DataFrame) -> DataFrame:
    """Orders that break the data model, with the sorted list of issue codes.

    Codes: ``no_lines``, ``primary_not_one``, ``primary_mismatch``,
    ``quantity_mismatch``, ``delivery_missing``, ``delivery_before_order``,
    ``shared_session``, ``unknown_session``, ``unknown_restaurant``, ``unknown_rider``.
    """
    o = orders.distinct()
    lines = order_items.distinct()
    primary = F.col("is_primary_item") == "Yes"
    line_stats = lines.groupBy("order_id").agg(
        F.count("*").alias("_lines"),
        F.count(F.when(primary, F.lit(1))).alias("_primaries"),
        F.max(F.when(primary, F.col("food_item_id"))).alias("_primary_food"),
        F.sum("quantity").alias("_units"),
    )
    shared = (
        o.select("app_session_id", "order_id").distinct().groupBy("app_session_id")
        .agg(F.count("*").alias("_orders_in_session")).where(F.col("_orders_in_session") > 1)
        .select("app_session_id", F.lit(True).alias("_shared"))
    )
    known_sessions = sessions.select("app_session_id").distinct().withColumn("_session_known", F.lit(True))
    known_restaurants = restaurants.select("restaurant_id").distinct().withColumn("_restaurant_known", F.lit(True))
    known_riders = agents.select("delivery_agent_id").distinct().withColumn("_rider_known", F.lit(True))
    j = (
        o.join(line_stats, "order_id", "left")
        .join(shared, "app_session_id", "left")
        .join(known_sessions, "app_session_id", "left")
        .join(known_restaurants, "restaurant_id", "left")
        .join(known_riders, "delivery_agent_id", "left")
    )
    has_lines = F.col("_lines").isNotNull()

    def code(test: F.Column, name: str) -> F.Column:
        return F.when(F.coalesce(test, F.lit(False)), F.lit(name))

    issues = F.array_compact(F.array(
        code(~has_lines, "no_lines"),
        code(has_lines & (F.col("_primaries") != 1), "primary_not_one"),
        code(has_lines & (F.col("_primaries") == 1) & (F.col("_primary_food") != F.col("primary_product_id")),
             "primary_mismatch"),
        code(has_lines & (F.col("sales_quantity").isNull() | (F.col("sales_quantity") != F.col("_units"))),
             "quantity_mismatch"),
        code(F.col("delivery_time").isNull(), "delivery_missing"),
        code(F.col("delivery_time") < F.col("order_time"), "delivery_before_order"),
        code(F.col("_shared"), "shared_session"),
        code(F.col("_session_known").isNull(), "unknown_session"),
        code(F.col("_restaurant_known").isNull(), "unknown_restaurant"),
        code(F.col("_rider_known").isNull(), "unknown_rider"),
    ))
    flagged = j.select("order_id", F.array_sort(issues).alias("issues")).where(F.size("issues") > 0)
    # An order id whose copies disagree gets the union of its rows' issues.
    return flagged.groupBy("order_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("issues")))).alias("issues")
    )


def refund_reconciliation(orders: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per cancelled order: its price, summed refunds over distinct lines, the difference, and whether it matches.

    Refunds never include the delivery fee, so they are compared with ``total_price``.
    """
    refunds = cancelled.groupBy("order_id").agg(F.sum("amount_of_refund").alias("refund_total"))
    o = orders.select("order_id", "total_price")
    return o.join(refunds, "order_id", "inner").select(
        "order_id", "total_price",
        F.col("refund_total").cast("decimal(22,2)"),
        (F.col("total_price") - F.col("refund_total")).cast("decimal(23,2)").alias("difference"),
        ((F.col("total_price") - F.col("refund_total")) == 0).alias("matches"),
    )
