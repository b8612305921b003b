"""Forecast the orders of each city for every hour of the coming week."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.long_groups import clock_hour
from dabba.operators.models import ModelRun

WEEK_START = "2025-07-11 00:00:00"
WEEK = 168  # hours
HISTORY = 12  # weeks that the model looks at; the first LOOK_BACK of them only serve as input
LOOK_BACK = 6


def hourly_demand(orders: DataFrame, restaurants: DataFrame, start: str = WEEK_START) -> DataFrame:
    """``city``, ``week`` (0 begins at ``start``), ``slot`` (hour of that week) and ``orders``, hours without orders included.

    ``orders`` has one row per order.  Orders are counted per restaurant first,
    so a busy restaurant meets its city as few rows.
    """
    hours = clock_hour("order_time") - clock_hour("start")
    counted = orders.withColumn("start", F.lit(start).cast("timestamp_ntz")).select("restaurant_id", hours.alias("hour")).where(
        (F.col("hour") >= -HISTORY * WEEK) & (F.col("hour") < WEEK)).groupBy("restaurant_id", "hour").agg(F.count("*").alias("n"))
    cities = restaurants.select("restaurant_id", "city")
    seen = counted.join(cities, "restaurant_id").groupBy("city", "hour").agg(F.sum("n").alias("n"))
    calendar = cities.select("city").distinct().withColumn("hour", F.explode(F.sequence(F.lit(-HISTORY * WEEK), F.lit(WEEK - 1))))
    return calendar.join(seen, ["city", "hour"], "left").select(
        "city", F.floor(F.col("hour") / WEEK).cast("int").alias("week"), F.pmod("hour", F.lit(WEEK)).alias("slot"),
        F.coalesce("n", F.lit(0)).cast("double").alias("orders"))


def demand_features(demand: DataFrame) -> DataFrame:
    """What the weeks before say about each hour: the same hour of the week, of the day, and the city's level."""
    before = Window.partitionBy("city", "slot").orderBy("week")
    rows = demand.withColumns({
        "last_week": F.lag("orders").over(before),
        "same_slot": F.avg("orders").over(before.rowsBetween(-LOOK_BACK, -1)),
    })
    for name, hours in (("same_hour", F.pmod("slot", F.lit(24))), ("same_day", F.floor(F.col("slot") / 24)), ("level", F.lit(0))):
        past = Window.partitionBy("city", "part").orderBy("week").rowsBetween(-LOOK_BACK, -1)
        rows = rows.withColumn("part", hours.cast("int"))
        means = rows.groupBy("city", "part", "week").agg(F.avg("orders").alias("mean"))
        rows = rows.join(means.select("city", "part", "week", F.avg("mean").over(past).alias(name)), ["city", "part", "week"]).drop("part")
    # The day's share of the city's level, spread over the hours as usual.
    profile = F.when(F.col("level") > 0, F.col("same_hour") * F.col("same_day") / F.col("level")).otherwise(F.lit(0.0))
    return rows.withColumn("profile", profile).where(F.col("week") >= LOOK_BACK - HISTORY)


def demand_forecast(features: DataFrame, start: str = WEEK_START, model_path: str | None = None) -> ModelRun:
    """Expected orders per city and hour of week 0, with its error and that of repeating the week before."""
    inputs = VectorAssembler(inputCols=["last_week", "same_slot", "same_hour", "profile", "level"], outputCol="features")
    learner = LinearRegression(labelCol="orders", regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[inputs, learner]).fit(features.where("week < 0"))
    if model_path:
        model.write().overwrite().save(model_path)
    expected = F.greatest("prediction", F.lit(0.0))
    week = model.transform(features.where("week = 0")).withColumn("expected_orders", expected)

    def error(column: str) -> F.Column:
        return F.sqrt(F.avg((F.col(column) - F.col("orders")) ** 2))

    metrics = week.agg(error("expected_orders").alias("rmse"), error("last_week").alias("last_week_rmse")).first().asDict()
    hour = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot").cast("int"))
    return ModelRun(week.select("city", hour.alias("hour_start"), "expected_orders"), metrics)
