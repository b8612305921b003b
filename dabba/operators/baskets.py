"""Market-basket analysis of completed orders: frequent dish-name sets and cross-sell rules.

Baskets are the distinct menu names of one completed order.  Mining uses
Spark ML's FP-growth, which runs the parallel FP-growth algorithm: items are
counted in one pass, each basket is split into group-dependent conditional
transactions, and each group's FP-tree is mined on its own executor.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.operators.ledger import COMPLETED


def baskets(ledger: DataFrame, order_items: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per completed order with at least one named line: ``order_id``, ``items`` (distinct names)."""
    completed = ledger.where(F.col("order_status") == COMPLETED).select("order_id")
    names = menu.where(F.col("fooditem_name").isNotNull()).select("food_item_id", "fooditem_name")
    lines = order_items.select("order_id", "food_item_id").join(completed, "order_id", "left_semi") \
        .join(names, "food_item_id", "inner").select("order_id", "fooditem_name").distinct()
    return lines.groupBy("order_id").agg(F.collect_list("fooditem_name").alias("items"))


def _model(b: DataFrame, min_support: float, min_confidence: float):
    partitions = int(b.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence,
                    numPartitions=partitions).fit(b)


def frequent_itemsets(b: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every name set in at least ``min_support`` of the baskets: ``items`` (sorted), ``freq``, ``support``."""
    n = b.select(F.count("*")).scalar()
    sets = _model(b, min_support, 1.0).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint"),
        (F.col("freq") / n).alias("support"),
    ).orderBy(F.col("freq").desc(), F.col("items"))


def association_rules(b: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Rules ``antecedent -> consequent`` (one name) with confidence, lift and the rule's support."""
    rules = _model(b, min_support, min_confidence).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    ).orderBy(F.col("confidence").desc(), "antecedent", "consequent")
