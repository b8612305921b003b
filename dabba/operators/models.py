"""Predictive models trained with Spark ML on features built from the marketplace tables.

Every model uses only what is known when the scored event happens, trains on
events before a cut-off date and scores the events from that date on.  Feature
tables are one row per order or session, built with joins and aggregations;
training and scoring run as distributed Spark ML jobs (tree aggregation for the
linear models, per-partition statistics for trees and k-means).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.functions.expressions import whole_minutes
from dabba.operators.ledger import COMPLETED

CUTOFF = "2025-06-01 00:00:00"

# Page paths counted as session features; other paths fall into "other".
FUNNEL_PAGES = ("/home-page", "/search", "/restaurants", "/menu", "/cart", "/offers", "/profile")


@dataclass
class ModelRun:
    """A trained model's held-out predictions and its quality figures."""

    predictions: DataFrame
    metrics: dict[str, float]


def _categorical_stages(cols: list[str]):
    idx = StringIndexer(inputCols=cols, outputCols=[f"{c}__i" for c in cols], handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}__i" for c in cols], outputCols=[f"{c}__v" for c in cols], handleInvalid="keep")
    return [idx, ohe], [f"{c}__v" for c in cols]


def _split(df: DataFrame, ts: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return df.where(F.col(ts) < cut), df.where(F.col(ts) >= cut)


def log_loss(label: str, prob: Column) -> Column:
    """Mean log loss of probabilities ``prob`` against 0/1 ``label`` (an aggregate expression)."""
    p = F.least(F.greatest(prob, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.avg(-(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p)))


def _log_losses(scored: DataFrame, label: str, prob: str, base_rate: Column) -> DataFrame:
    """One row: the model's log loss and that of always predicting the training base rate."""
    return scored.agg(log_loss(label, F.col(prob)).alias("log_loss"),
                      log_loss(label, base_rate).alias("baseline_log_loss"))


def order_features(ledger: DataFrame, sessions: DataFrame, users: DataFrame, restaurants: DataFrame,
                   order_items: DataFrame) -> DataFrame:
    """Order-time features: basket, price, payment, time, session channel and device, user and restaurant."""
    lines = order_items.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.countDistinct("food_item_id").alias("dishes"),
    )
    s = sessions.select("app_session_id", "user_id", "utm_source", "device_type")
    u = users.select("user_id", F.col("gold_member"), F.col("created_at").alias("signed_up"))
    r = restaurants.select("restaurant_id", F.col("city").alias("restaurant_city"), "cuisine",
                           F.col("rating").cast("double").alias("rating"),
                           F.log1p(F.col("number_of_reviews").cast("double")).alias("log_reviews"))
    ts = F.col("order_time")
    return (
        ledger.join(lines, "order_id", "left").join(s, "app_session_id", "left").join(u, "user_id", "left")
        .join(r, "restaurant_id", "left")
        .select(
            "order_id", "order_time", "order_status",
            F.coalesce("payment_mode", F.lit("(missing)")).alias("payment_mode"),
            F.coalesce("utm_source", F.lit("(missing)")).alias("utm_source"),
            F.coalesce("device_type", F.lit("(missing)")).alias("device_type"),
            F.coalesce("gold_member", F.lit("(missing)")).alias("gold_member"),
            F.coalesce("restaurant_city", F.lit("(missing)")).alias("restaurant_city"),
            F.coalesce("cuisine", F.lit("(missing)")).alias("cuisine"),
            F.hour(ts).cast("string").alias("hour"),
            F.dayofweek(ts).cast("string").alias("weekday"),
            F.coalesce(F.col("sales_quantity").cast("double"), F.lit(0.0)).alias("sales_quantity"),
            F.log1p(F.coalesce(F.col("total_price").cast("double"), F.lit(0.0))).alias("log_price"),
            F.coalesce(F.col("delivery_fee_paid").cast("double"), F.lit(-1.0)).alias("fee"),
            F.coalesce(F.col("lines").cast("double"), F.lit(0.0)).alias("lines"),
            F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units"),
            F.coalesce(F.col("dishes").cast("double"), F.lit(0.0)).alias("dishes"),
            F.coalesce("rating", F.lit(0.0)).alias("rating"),
            F.coalesce("log_reviews", F.lit(0.0)).alias("log_reviews"),
            F.coalesce(F.datediff(F.to_date(ts), F.to_date("signed_up")).cast("double"), F.lit(-1.0)).alias("tenure_days"),
        )
    )


def cancellation_risk(features: DataFrame, cutoff: str = CUTOFF, model_path: str | None = None) -> ModelRun:
    """Logistic regression of cancelled-or-rescued orders; scores every order from ``cutoff`` on."""
    data = features.withColumn("label", (F.col("order_status") != COMPLETED).cast("double"))
    cats = ["payment_mode", "utm_source", "device_type", "gold_member", "restaurant_city", "cuisine", "hour", "weekday"]
    nums = ["sales_quantity", "log_price", "fee", "lines", "units", "dishes", "rating", "log_reviews", "tenure_days"]
    stages, vecs = _categorical_stages(cats)
    assembler = VectorAssembler(inputCols=vecs + nums, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    train, test = _split(data, "order_time", cutoff)
    model = Pipeline(stages=stages + [assembler, scaler, lr]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "order_id", "label", vector_to_array("probability")[1].alias("cancel_probability")
    )
    base_rate = train.select(F.avg("label")).scalar()
    metrics_row = _log_losses(scored, "label", "cancel_probability", base_rate).first()
    metrics = {"log_loss": metrics_row["log_loss"], "baseline_log_loss": metrics_row["baseline_log_loss"]}
    return ModelRun(scored.select("order_id", "cancel_probability"), metrics)


def session_features(sessions: DataFrame, pageviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per session: source, device, weekday, hour, pageview counts per page (excluding the thank-you page), label."""
    path = F.lower(F.regexp_replace(F.regexp_extract(F.col("pageview_url"), r"^([^?#]*)", 1), r"/+$", ""))
    views = pageviews.where(F.coalesce(path != "/thankyou", F.lit(True))).groupBy("app_session_id").agg(
        *[F.count(F.when(path == p, 1)).cast("double").alias(f"views_{p.strip('/').replace('-', '_')}") for p in FUNNEL_PAGES],
        F.count(F.when(~path.isin(*FUNNEL_PAGES) | path.isNull(), 1)).cast("double").alias("views_other"),
    )
    done = ledger.where(F.col("order_status") == COMPLETED).select("app_session_id").distinct() \
        .withColumn("label", F.lit(1.0))
    ts = F.col("created_at")
    view_cols = [f"views_{p.strip('/').replace('-', '_')}" for p in FUNNEL_PAGES] + ["views_other"]
    return (
        sessions.join(views, "app_session_id", "left").join(done, "app_session_id", "left")
        .select(
            "app_session_id", "created_at",
            F.coalesce("utm_source", F.lit("(missing)")).alias("utm_source"),
            F.coalesce("device_type", F.lit("(missing)")).alias("device_type"),
            F.dayofweek(ts).cast("string").alias("weekday"),
            F.hour(ts).cast("string").alias("hour"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in view_cols],
            F.coalesce("label", F.lit(0.0)).alias("label"),
        )
    )


def session_conversion(features: DataFrame, cutoff: str = CUTOFF, model_path: str | None = None) -> ModelRun:
    """Logistic regression of sessions ending in a completed order; scores sessions from ``cutoff`` on."""
    cats = ["utm_source", "device_type", "weekday", "hour"]
    nums = [c for c in features.columns if c.startswith("views_")]
    stages, vecs = _categorical_stages(cats)
    assembler = VectorAssembler(inputCols=vecs + nums, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    train, test = _split(features, "created_at", cutoff)
    model = Pipeline(stages=stages + [assembler, scaler, lr]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "app_session_id", "label", vector_to_array("probability")[1].alias("conversion_probability")
    )
    base_rate = train.select(F.avg("label")).scalar()
    row = _log_losses(scored, "label", "conversion_probability", base_rate).first()
    return ModelRun(scored.select("app_session_id", "conversion_probability"),
                    {"log_loss": row["log_loss"], "baseline_log_loss": row["baseline_log_loss"]})


def delivery_features(ledger: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Completed orders with both times: order-time features and the whole delivery minutes."""
    r = restaurants.select("restaurant_id", F.col("city").alias("restaurant_city"), "cuisine")
    ts = F.col("order_time")
    done = ledger.where((F.col("order_status") == COMPLETED) & ts.isNotNull() & F.col("delivery_time").isNotNull())
    return done.join(r, "restaurant_id", "left").select(
        "order_id", "order_time",
        F.coalesce(F.col("restaurant_id").cast("string"), F.lit("(missing)")).alias("restaurant"),
        F.coalesce("restaurant_city", F.lit("(missing)")).alias("restaurant_city"),
        F.coalesce("cuisine", F.lit("(missing)")).alias("cuisine"),
        F.coalesce(F.col("delivery_agent_id").cast("string"), F.lit("(missing)")).alias("rider"),
        F.hour(ts).cast("double").alias("hour"),
        F.dayofweek(ts).cast("double").alias("weekday"),
        F.coalesce(F.col("sales_quantity").cast("double"), F.lit(0.0)).alias("sales_quantity"),
        F.coalesce(F.col("total_price").cast("double"), F.lit(0.0)).alias("total_price"),
        whole_minutes("order_time", "delivery_time").cast("double").alias("minutes"),
    )


def delivery_time(features: DataFrame, cutoff: str = CUTOFF, model_path: str | None = None,
                  validation_days: int = 31) -> ModelRun:
    """Delivery minutes for orders from ``cutoff`` on, never below 0.

    Gradient-boosted trees are fitted on log minutes (a median-like fit) of the
    orders before the last ``validation_days`` of the training period and
    compared on those days with the constant training median.  When the trees do
    not beat the median there (the features carry no signal), the median is the
    model: a learned model that only fits noise would be worse than the constant.
    The winner is fitted again on the whole training period, stored in
    ``model_path`` and used for the predictions.
    """
    data = features.withColumn("label", F.log1p(F.greatest(F.col("minutes"), F.lit(0.0))))
    cats = ["restaurant_city", "cuisine"]
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}__i" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}__i" for c in cats] + ["hour", "weekday", "sales_quantity", "total_price"],
        outputCol="features",
    )
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.1, seed=7,
                       maxBins=64)
    train, test = _split(data, "order_time", cutoff)
    valid_from = F.date_sub(F.lit(cutoff).cast("date"), validation_days).cast("timestamp_ntz")
    fit_part, valid_part = train.where(F.col("order_time") < valid_from), train.where(F.col("order_time") >= valid_from)
    minutes = SQLTransformer(statement="SELECT *, GREATEST(EXPM1(prediction), 0D) AS predicted_minutes FROM __THIS__")
    trees = Pipeline(stages=[idx, assembler, gbt, minutes])

    def median_of(df: DataFrame) -> float | None:
        return df.select(F.percentile_approx("minutes", 0.5, 10000).cast("double")).first()[0]

    check = trees.fit(fit_part).transform(valid_part).agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("minutes"))).alias("tree"),
        F.avg(F.abs(F.lit(median_of(fit_part)) - F.col("minutes"))).alias("median"),
    ).first()
    use_trees = check["tree"] is not None and check["median"] is not None and check["tree"] < check["median"]
    median = median_of(train)
    constant = SQLTransformer(statement=f"SELECT *, CAST({'NULL' if median is None else median} AS DOUBLE) AS predicted_minutes FROM __THIS__")
    model = (trees if use_trees else Pipeline(stages=[constant])).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select("order_id", "minutes", "predicted_minutes", F.lit(median).alias("_median"))
    row = scored.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("minutes"))).alias("mae"),
        F.avg(F.abs(F.col("_median") - F.col("minutes"))).alias("baseline_mae"),
    ).first()
    metrics = {"mae": row["mae"], "baseline_mae": row["baseline_mae"], "uses_trees": float(use_trees),
               "validation_tree_mae": check["tree"], "validation_median_mae": check["median"]}
    return ModelRun(scored.select("order_id", "predicted_minutes"), metrics)


def kmeans_segments(buyers: DataFrame, k: int = 4, seed: int = 11, model_path: str | None = None) -> DataFrame:
    """Segments of buyers by recency, frequency and value (log-scaled, standardised), from k-means.

    ``buyers`` holds ``user_id``, ``recency_days``, ``frequency``, ``platform_clv``.
    Segments are numbered 1..k by their centre's value, lowest first.
    """
    data = buyers.select(
        "user_id", "recency_days", "frequency", "platform_clv",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.coalesce(F.col("platform_clv").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="_cluster", k=k, seed=seed, maxIter=50),
    ])
    model: PipelineModel = pipeline.fit(data)
    if model_path:
        model.write().overwrite().save(model_path)
    centers = model.stages[-1].clusterCenters()
    # Order clusters by the centre's value coordinate (small list of k centres).
    order = sorted(range(len(centers)), key=lambda i: float(centers[i][2]))
    label = F.create_map(*[x for rank, i in enumerate(order, start=1) for x in (F.lit(i), F.lit(rank))])
    return model.transform(data).select(
        "user_id", F.element_at(label, F.col("_cluster")).cast("int").alias("segment"),
        "recency_days", F.col("frequency").cast("bigint"), F.col("platform_clv").cast("double"),
    )


def monthly_order_forecast(ledger: DataFrame, horizon: int = 3, exclude: tuple[str, ...] = ("2025-07",)) -> DataFrame:
    """Completed orders per month with a linear-trend forecast for the ``horizon`` months after the data.

    The monthly history is aggregated by Spark; the regression is fitted on that
    history (one row per month) with Spark ML.  Months in ``exclude`` (an
    incomplete month) are left out of the fit and shown as history only.
    """
    from dabba.operators.growth import _exclude_months

    ts = F.col("order_time")
    done = ledger.where((F.col("order_status") == COMPLETED) & ts.isNotNull())
    monthly = done.groupBy(F.trunc(F.to_date(ts), "month").alias("month_start")).agg(F.count("*").alias("orders"))
    first = monthly.select(F.min("month_start")).scalar()
    indexed = monthly.withColumn("t", F.months_between("month_start", first).cast("double"))
    keep = _exclude_months(F.col("month_start").cast("timestamp_ntz"), exclude)
    train = indexed.where(keep)
    vec = VectorAssembler(inputCols=["t"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="orders", regParam=0.0).fit(vec.transform(
        train.withColumn("orders", F.col("orders").cast("double"))))
    last = indexed.agg(F.max("t").alias("_last"), F.max("month_start").alias("_last_month"))
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last", "_last_month").select(
        F.add_months("_last_month", F.col("_h")).alias("month_start"),
        (F.col("_last") + F.col("_h")).cast("double").alias("t"),
        F.lit(None).cast("bigint").alias("orders"),
    )
    hist = indexed.select("month_start", "t", F.col("orders").cast("bigint"))
    both = model.transform(vec.transform(hist.unionByName(future)))
    return both.select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        F.col("orders").alias("actual_orders"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_orders"),
        F.col("orders").isNull().alias("is_forecast"),
    ).orderBy("year", "month")
