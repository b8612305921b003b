"""Recommend to every buyer restaurants that they have not tried yet.

Alternating least squares learns tastes from who ordered where.  Scoring every
buyer against every restaurant would grow with the product of both, so a buyer
is only scored against candidates: the most popular restaurants of the city
they order from most, and of all cities.  A buyer who knows k restaurants gets
k more positions of both lists, so enough new ones always remain.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.ranking import rank_values
from dabba.operators.ledger import COMPLETED
from dabba.operators.models import CUTOFF, ModelRun

MORE = 20  # candidates from the buyer's own city beyond those that are recommended
TASTE = 1.0  # weight of the learned taste against popularity


def buyer_orders(ledger: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id``, ``restaurant_id``, ``order_time`` and ``revenue`` of the completed orders of registered users."""
    done = ledger.where(F.col("order_status") == COMPLETED).select(
        "app_session_id", "restaurant_id", "order_time", F.col("gross_platform_revenue_per_order").alias("revenue"))
    signed_in = sessions.where(F.col("user_id").isNotNull()).select("app_session_id", "user_id")
    return done.join(signed_in, "app_session_id").join(users.select("user_id"), "user_id").drop("app_session_id")


def popular_restaurants(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every restaurant with its earlier orders and its position by them, overall and in its city."""
    counts = visits.groupBy("restaurant_id").agg(F.sum("orders").alias("orders"))
    rows = restaurants.select("restaurant_id", "city").join(counts, "restaurant_id", "left").fillna(0, ["orders"])
    ranked = rank_values(rows, "orders", ascending=False, nulls_first=False, out="first")
    equal = F.row_number().over(Window.partitionBy("orders").orderBy("restaurant_id"))
    in_city = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("orders"), "restaurant_id"))
    return ranked.select("restaurant_id", "city", "orders", (F.col("first") + equal - 1).alias("position"), in_city.alias("city_position"))


def candidates(visits: DataFrame, popular: DataFrame, wanted: int) -> DataFrame:
    """Restaurants new to each user of ``visits``: ``home`` says whether they are in the user's main city."""
    per_city = visits.groupBy("user_id", "city").agg(F.sum("orders").alias("orders"), F.count("*").alias("known"))
    buyers = per_city.groupBy("user_id").agg(
        F.min_by(F.struct("city", "known"), F.struct(-F.col("orders"), "city")).alias("main"), F.sum("known").alias("known"))

    def positions(last: Column) -> Column:
        return F.explode(F.sequence(F.lit(1), last.cast("int")))

    near = buyers.select("user_id", F.col("main.city").alias("city"), positions(F.col("main.known") + wanted + MORE).alias("city_position"))
    far = buyers.select("user_id", positions(F.col("known") + wanted).alias("position"))
    found = (near.join(popular, ["city", "city_position"]).select("user_id", "restaurant_id", F.lit(True).alias("home"))
             .unionByName(far.join(popular, "position").select("user_id", "restaurant_id", F.lit(False).alias("home"))))
    return (found.groupBy("user_id", "restaurant_id").agg(F.max("home").alias("home"))
            .join(visits.select("user_id", "restaurant_id"), ["user_id", "restaurant_id"], "left_anti"))


def hit_share(shown: DataFrame, later: DataFrame) -> Column:
    """The share of the users in ``later`` (user_id, restaurant_id) who went to a restaurant shown to them."""
    hits = later.join(shown.select("user_id", "restaurant_id", F.lit(1).alias("hit")), ["user_id", "restaurant_id"], "left")
    return hits.groupBy("user_id").agg(F.coalesce(F.max("hit"), F.lit(0)).alias("hit")).select(F.avg("hit")).scalar()


def recommend(orders: DataFrame, restaurants: DataFrame, wanted: int = 10, cutoff: str = CUTOFF,
              model_path: str | None = None) -> ModelRun:
    """``wanted`` new restaurants for every buyer before ``cutoff``, best first, with the share of buyers who later went to one.

    ``orders`` comes from :func:`buyer_orders`, with each restaurant's ``city``, and is read several times.  The
    comparison recommends each buyer's most popular new restaurants, those of
    their main city first.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    visits = orders.where(F.col("order_time") < cut).groupBy("user_id", "restaurant_id", "city").agg(F.count("*").alias("orders")).checkpoint()
    popular = popular_restaurants(visits, restaurants).checkpoint()
    # The learner wants 32-bit ids: users are numbered, and a restaurant's position is unique.
    users = rank_values(visits.select("user_id").distinct(), "user_id", ascending=True, nulls_first=False, out="user").checkpoint()
    items = popular.select("restaurant_id", "position", F.col("orders").alias("popularity"))
    known = visits.join(users, "user_id").join(items, "restaurant_id").select("user", "position", F.log1p("orders").cast("float").alias("rating"))
    learner = ALS(userCol="user", itemCol="position", ratingCol="rating", implicitPrefs=True, rank=12, regParam=0.1, alpha=5.0,
                  maxIter=8, seed=7, coldStartStrategy="nan")
    model = learner.fit(known)
    if model_path:
        model.write().overwrite().save(model_path)
    found = candidates(visits, popular, wanted).join(users, "user_id").join(items, "restaurant_id")
    taste = F.greatest(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    scored = model.transform(found).withColumn("score", F.log1p("popularity") + TASTE * taste)
    own, plain = (Window.partitionBy("user_id").orderBy(F.desc("home"), F.desc(by), "restaurant_id") for by in ("score", "popularity"))
    ranked = scored.select("user_id", "restaurant_id", F.row_number().over(own).alias("position"), F.row_number().over(plain).alias("plain"))
    ranked = ranked.where((F.col("position") <= wanted) | (F.col("plain") <= wanted)).checkpoint()
    shown = ranked.where(F.col("position") <= wanted).select("user_id", "position", "restaurant_id")
    later = (orders.where(F.col("order_time") >= cut).select("user_id", "restaurant_id").distinct()
             .join(users.select("user_id"), "user_id").join(visits.select("user_id", "restaurant_id"), ["user_id", "restaurant_id"], "left_anti"))
    shares = orders.sparkSession.range(1).select(
        hit_share(shown, later).alias("hit_share"), hit_share(ranked.where(F.col("plain") <= wanted), later).alias("popular_hit_share"))
    return ModelRun(shown, shares.first().asDict())
