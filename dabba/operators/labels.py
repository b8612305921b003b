"""One spelling for labels that are written in different ways.

Values that are equal without outer white space and letter case are one label.
It is written as most rows write it, white space stripped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.sources.tables import DIMENSIONS, ROW_IDS

# Columns that share their labels, as (table, column).
LABEL_GROUPS: dict[str, list[tuple[str, str]]] = {
    "city": [("app_users", "city"), ("restaurants", "city"), ("delivery_agents", "city")],
    "source": [("app_sessions", "utm_source")],
    "device": [("app_sessions", "device_type")],
    "payment": [("food_orders", "payment_mode")],
    "cuisine": [("restaurants", "cuisine")],
    "dish": [("menu", "fooditem_name")],
    "vehicle": [("delivery_agents", "vehicle_type")],
}
MOST_BROADCAST = 100_000  # replacements; longer lists are joined by a shuffle


def stripped(value: Column) -> Column:
    return F.btrim(value, F.lit(" \t\r\n"))


def label_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``group``, ``table_name``, ``column_name``, ``raw_value`` and ``n``, the distinct rows that hold the value."""
    parts = []
    for group, columns in LABEL_GROUPS.items():
        for table, column in columns:
            values = tables[table].where(F.col(column).isNotNull()).select(ROW_IDS[table], F.col(column).alias("raw_value"))
            values = values if table in DIMENSIONS else values.dropDuplicates([ROW_IDS[table]])
            parts.append(values.groupBy("raw_value").agg(F.count("*").alias("n")).select(
                F.lit(group).alias("group"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "n"))
    return reduce(DataFrame.unionByName, parts)


def replacements(counts: DataFrame) -> DataFrame:
    """Every stored value that differs from its label's spelling, from :func:`label_counts`."""
    spellings = counts.groupBy("group", stripped(F.col("raw_value")).alias("spelling")).agg(F.sum("n").alias("n"))
    labels = spellings.groupBy("group", F.lower("spelling").alias("label")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("clean_value"))
    found = counts.withColumn("label", F.lower(stripped(F.col("raw_value")))).join(labels, ["group", "label"])
    return found.where(F.col("raw_value") != F.col("clean_value")).select(
        "table_name", "column_name", "raw_value", "clean_value", F.col("n").alias("rows_changed"))


def with_clean_labels(df: DataFrame, table: str, changes: DataFrame, sizes: dict[tuple[str, str], int]) -> DataFrame:
    """``df`` with the replaced values of ``table``; every row and all other columns stay.

    ``sizes`` has the number of replacements per table and column.  A column
    without any is left alone, and a short list is sent to all tasks.
    """
    out = df
    for name, column in (c for columns in LABEL_GROUPS.values() for c in columns):
        if name != table or not sizes.get((table, column)):
            continue
        own = changes.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(
            F.col("raw_value").alias("_raw"), F.col("clean_value").alias("_clean"))
        own = F.broadcast(own) if sizes[table, column] <= MOST_BROADCAST else own
        out = out.join(own, F.col(column) == F.col("_raw"), "left").withColumn(column, F.coalesce("_clean", column)).select(*df.columns)
    return out
