"""Score every buyer's probability of not ordering again in the next two months."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.operators.models import ModelRun, log_loss

SCORED_AT = dt.date(2025, 5, 1)
# Buyers at these dates are learned from: what they did next is known at SCORED_AT.
LEARNED_AT = (dt.date(2025, 1, 1), dt.date(2025, 3, 1))
FEATURES = ["recency", "orders", "orders_30", "orders_90", "spent", "age", "pace", "visits", "visits_30", "last_visit"]


def _at(date: dt.date) -> Column:
    return F.lit(date.isoformat()).cast("timestamp_ntz")


def two_months_on(date: dt.date) -> dt.date:
    months = date.month + 1
    return date.replace(year=date.year + months // 12, month=months % 12 + 1)


def buyers_at(orders: DataFrame, sessions: DataFrame, date: dt.date) -> DataFrame:
    """Every user with an order before ``date``: what was known of them then, and ``churned`` by what followed.

    ``orders`` has ``user_id``, ``order_time`` and ``revenue`` of completed
    orders.  Everything is one aggregation per user of each table.
    """
    when, days = F.col("order_time"), F.datediff(F.lit(date), F.to_date("order_time"))
    known = when < _at(date)

    def number(test: Column) -> Column:
        return F.count(F.when(test, 1)).cast("double")

    bought = orders.where(when < _at(two_months_on(date))).groupBy("user_id").agg(
        F.min(F.when(known, days)).cast("double").alias("recency"), F.max(F.when(known, days)).cast("double").alias("age"),
        number(known).alias("orders"), number(known & (days <= 30)).alias("orders_30"), number(known & (days <= 90)).alias("orders_90"),
        F.coalesce(F.sum(F.when(known, F.col("revenue"))).cast("double"), F.lit(0.0)).alias("spent"), number(~known).alias("later"))
    ago = F.datediff(F.lit(date), F.to_date("created_at"))
    visits = sessions.where(F.col("user_id").isNotNull() & (F.col("created_at") < _at(date))).groupBy("user_id").agg(
        F.count("*").cast("double").alias("visits"), number(ago <= 30).alias("visits_30"), F.min(ago).cast("double").alias("last_visit"))
    rows = bought.where("orders > 0").join(visits, "user_id", "left").fillna(0.0, ["visits", "visits_30"])
    rows = rows.withColumn("last_visit", F.coalesce("last_visit", "recency")).withColumn("pace", F.col("age") / F.col("orders"))
    return rows.select("user_id", *[F.log1p(F.greatest(c, F.lit(0.0))).alias(c) for c in FEATURES],
                       (F.col("later") == 0).cast("double").alias("churned"))


def churn_risk(orders: DataFrame, sessions: DataFrame, model_path: str | None = None) -> ModelRun:
    """``churn_probability`` of every buyer at ``SCORED_AT``, with its log loss and that of the last known churn share."""
    known = [buyers_at(orders, sessions, date) for date in LEARNED_AT]
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              LogisticRegression(labelCol="churned", regParam=0.01, maxIter=100)]
    model = Pipeline(stages=stages).fit(reduce(DataFrame.unionByName, known))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(buyers_at(orders, sessions, SCORED_AT)).select(
        "user_id", "churned", vector_to_array("probability")[1].alias("churn_probability")).checkpoint()
    share = known[-1].select(F.avg("churned")).scalar()
    metrics = scored.agg(log_loss("churned", F.col("churn_probability")).alias("log_loss"), log_loss("churned", share).alias("share_log_loss"))
    return ModelRun(scored.select("user_id", "churn_probability"), metrics.first().asDict())
