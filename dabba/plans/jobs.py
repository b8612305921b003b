"""Runnable jobs: each takes a Spark session and the folder of the nine tables.

A job reads the Parquet tables it needs, builds the order ledger where the
report needs order status, and returns the report as a DataFrame.  Nothing is
collected; the caller decides what to do with the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dabba.operators import (approximate, baskets, churn, combos, customers, forecasts, growth, journeys, ledger, models,
                             operations, partners, recommendations)
from dabba.operators import sessions as sessions_ops
from dabba.plans.maintenance import new_run_folder
from dabba.session import work_root
from dabba.sources.tables import Marketplace


def _ledger(m: Marketplace, **rates: str) -> DataFrame:
    # Cancelled lines only set per-order marks (logical ORs), which repeated
    # rows cannot change, so they are rolled up as stored.
    return ledger.net_orders(m.orders, m.raw("order_items_cancelled"), **rates)


# -- ledger -----------------------------------------------------------------

def cancellation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ledger.cancellation_rollup(m.raw("order_items_cancelled"))


def order_ledger(spark: SparkSession, folder: str, **rates: str) -> DataFrame:
    """The ledger computed on the fly (:func:`dabba.plans.reporting.store_ledger` writes the stored table).

    ``rates`` may set ``commission`` and ``rescue_loss``.
    """
    return _ledger(Marketplace(spark, folder), **rates)


def user_session_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ledger.user_session_orders(m.users, m.sessions, _ledger(m))


# -- growth -----------------------------------------------------------------

def city_performance(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return growth.city_performance(m.users, m.sessions, _ledger(m))


def rescue_impact(spark: SparkSession, folder: str, **rates: str) -> DataFrame:
    return growth.rescue_impact(_ledger(Marketplace(spark, folder), **rates))


def payment_mode_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return growth.payment_mode_cancellations(_ledger(Marketplace(spark, folder)))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return growth.monthly_trend(_ledger(Marketplace(spark, folder)))


def monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return growth.monthly_buyers(m.users, m.sessions, m.raw("food_orders"))


def active_user_growth(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return growth.active_user_growth(m.users, m.sessions, m.raw("food_orders"))


def growth_averages(spark: SparkSession, folder: str) -> DataFrame:
    return growth.growth_averages(active_user_growth(spark, folder))


def active_user_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return growth.active_user_forecast(active_user_growth(spark, folder))


def traffic_source_performance(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return growth.traffic_source_performance(m.sessions, _ledger(m))


def city_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return growth.city_monthly_revenue(m.users, m.sessions, _ledger(m))


def rescue_monthly_savings(spark: SparkSession, folder: str) -> DataFrame:
    return growth.rescue_monthly_savings(_ledger(Marketplace(spark, folder)))


# -- operations -------------------------------------------------------------

def session_stage_flags(spark: SparkSession, folder: str) -> DataFrame:
    return sessions_ops.session_stage_flags(Marketplace(spark, folder).raw("app_pageviews"))


def cart_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions_ops.cart_sessions(Marketplace(spark, folder).raw("app_pageviews"))


def pageview_funnel(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.pageview_funnel(m.raw("app_pageviews"), _ledger(m))


def device_performance(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.device_performance(m.sessions, m.raw("app_pageviews"), _ledger(m))


def device_source_conversion(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.device_source_conversion(m.sessions, _ledger(m))


def cart_size_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return operations.cart_size_delivery(_ledger(Marketplace(spark, folder)))


def weekday_hour_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return operations.weekday_hour_sessions(Marketplace(spark, folder).sessions)


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    return operations.busiest_hours(Marketplace(spark, folder).sessions)


def rider_delivery_ranks(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.rider_delivery_ranks(m.agents, _ledger(m))


def rider_underutilisation(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.rider_underutilisation(m.agents, _ledger(m))


def rider_monthly_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return operations.rider_monthly_deliveries(_ledger(Marketplace(spark, folder)))


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.funnel_dropoff(m.sessions, m.raw("app_pageviews"), _ledger(m))


def rider_city_load(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.rider_city_load(_ledger(m), m.agents)


def hourly_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return operations.hourly_delivery_performance(_ledger(Marketplace(spark, folder)))


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.delivery_time_percentiles(_ledger(m), m.restaurants)


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.approx_delivery_quantiles(_ledger(m), m.restaurants)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return operations.session_summary(m.sessions, m.raw("app_pageviews"), _ledger(m))


# -- customers --------------------------------------------------------------

def user_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.user_activity_counts(m.users, m.sessions, _ledger(m))


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.user_segments(m.users, m.sessions, _ledger(m))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.customer_rfm(m.users, m.sessions, _ledger(m))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.customer_rfm_scores(m.users, m.sessions, _ledger(m))


def items_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return customers.items_per_order(Marketplace(spark, folder).order_items)


def membership_comparison(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.membership_comparison(m.users, m.sessions, _ledger(m), m.order_items)


def order_value_wallet(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_value_wallet(_ledger(Marketplace(spark, folder)))


def new_vs_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.new_vs_repeat_buyers(m.users, m.sessions, _ledger(m))


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.user_cohort_retention(m.users, m.sessions, _ledger(m))


def first_order_channel(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.first_order_channel(m.users, m.sessions, _ledger(m))


def abandoned_cart_users(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.abandoned_cart_users(m.users, m.sessions, m.raw("app_pageviews"), _ledger(m))


def repeat_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.repeat_order_gaps(m.users, m.sessions, _ledger(m))


def gold_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.gold_fee_audit(m.users, m.sessions, _ledger(m))


# -- partners ---------------------------------------------------------------

def restaurant_shares(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.restaurant_shares(_ledger(m), m.restaurants)


def top_restaurants_by_city(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.top_restaurants_by_city(_ledger(m), m.restaurants)


def top_rated_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return partners.top_rated_restaurants(Marketplace(spark, folder).restaurants)


def primary_products(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.primary_products(_ledger(m), m.menu)


def meal_pairings(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.meal_pairings(_ledger(m), m.raw("order_items"), m.menu)


def top_dishes_by_city(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.top_dishes_by_city(_ledger(m), m.order_items, m.menu, m.restaurants)


def cuisine_performance(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.cuisine_performance(_ledger(m), m.restaurants)


def rating_band_performance(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.rating_band_performance(_ledger(m), m.restaurants)


def restaurant_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return partners.restaurant_monthly_performance(_ledger(Marketplace(spark, folder)))


def payment_mode_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.payment_mode_monthly(_ledger(Marketplace(spark, folder)))


def dish_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    # Lines only name the dishes of an order, so repeated ones change nothing.
    return partners.dish_cancellations(m.orders, m.raw("order_items"), m.raw("order_items_cancelled"), m.menu, m.restaurants)


def weekly_top_cuisine(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return partners.weekly_top_cuisine(_ledger(m), m.restaurants)


def gold_prospects(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.gold_prospects(m.users, m.sessions, _ledger(m))


def cross_restaurant_combos(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return combos.cross_restaurant_combos(_ledger(m), m.order_items, m.sessions, m.menu, m.restaurants)


def gold_trial_candidates(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return customers.gold_trial_candidates(m.users, m.sessions, _ledger(m))


def ledger_rate_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return ledger.rate_scenarios(m.orders, m.raw("order_items_cancelled"))


# -- journeys ---------------------------------------------------------------

def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.page_transitions(Marketplace(spark, folder).raw("app_pageviews"))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return journeys.channel_attribution(m.sessions, _ledger(m))


# -- approximate reports, baskets and models --------------------------------

def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return approximate.approx_monthly_buyers(m.users, m.raw("app_sessions"), m.raw("food_orders"))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_daily_visitors(Marketplace(spark, folder).sessions)


def approx_top_dishes(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return approximate.approx_top_dishes(_ledger(m), m.order_items, m.menu)


def dish_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return baskets.frequent_itemsets(baskets.baskets(_ledger(m), m.raw("order_items"), m.menu))


def dish_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return baskets.association_rules(baskets.baskets(_ledger(m), m.raw("order_items"), m.menu))


def _kept(features: DataFrame) -> DataFrame:
    """Features stored once in the shared checkpoint folder; training and scoring read them many times."""
    work_root(features.sparkSession)
    return features.checkpoint()


def _model_folder(spark: SparkSession, name: str, folder: str) -> str:
    return new_run_folder(spark, f"models/{name}", folder)


def _save_metrics(spark: SparkSession, run: models.ModelRun, path: str) -> None:
    spark.createDataFrame([run.metrics]).coalesce(1).write.mode("errorifexists").json(path)


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on orders before the cut-off, store the model and its held-out log loss, return the scores."""
    m = Marketplace(spark, folder)
    feats = _kept(models.order_features(_ledger(m), m.sessions, m.users, m.restaurants, m.order_items))
    out = _model_folder(spark, "cancellation_risk", folder)
    run = models.cancellation_risk(feats, model_path=f"{out}/model")
    _save_metrics(spark, run, f"{out}/metrics")
    return run.predictions


def session_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    feats = _kept(models.session_features(m.sessions, m.pageviews, _ledger(m)))
    out = _model_folder(spark, "session_conversion", folder)
    run = models.session_conversion(feats, model_path=f"{out}/model")
    _save_metrics(spark, run, f"{out}/metrics")
    return run.predictions


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    feats = _kept(models.delivery_features(_ledger(m), m.restaurants))
    out = _model_folder(spark, "delivery_time", folder)
    run = models.delivery_time(feats, model_path=f"{out}/model")
    _save_metrics(spark, run, f"{out}/metrics")
    return run.predictions


def restaurant_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new restaurants for every buyer; the model and its held-out share of hits are stored."""
    m = Marketplace(spark, folder)
    cities = m.restaurants.select("restaurant_id", "city")
    orders = _kept(recommendations.buyer_orders(_ledger(m), m.sessions, m.users).join(cities, "restaurant_id"))
    out = _model_folder(spark, "restaurant_recommendations", folder)
    run = recommendations.recommend(orders, m.restaurants, model_path=f"{out}/model")
    _save_metrics(spark, run, f"{out}/metrics")
    return run.predictions


def city_hour_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected orders per city and hour of the coming week; the model and its held-out error are stored."""
    m = Marketplace(spark, folder)
    features = _kept(forecasts.demand_features(forecasts.hourly_demand(m.orders, m.restaurants)))
    out = _model_folder(spark, "city_hour_demand", folder)
    run = forecasts.demand_forecast(features, model_path=f"{out}/model")
    _save_metrics(spark, run, f"{out}/metrics")
    return run.predictions


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer's probability of not ordering again for two months; the model and its held-out log loss are stored."""
    m = Marketplace(spark, folder)
    orders = _kept(recommendations.buyer_orders(_ledger(m), m.sessions, m.users))
    out = _model_folder(spark, "churn_risk", folder)
    run = churn.churn_risk(orders, m.sessions, model_path=f"{out}/model")
    _save_metrics(spark, run, f"{out}/metrics")
    return run.predictions


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    rfm = customer_rfm_scores(spark, folder).select("user_id", "recency_days", "frequency", "platform_clv")
    out = _model_folder(spark, "customer_segments", folder)
    return models.kmeans_segments(rfm, model_path=f"{out}/model")


def monthly_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.monthly_order_forecast(_ledger(Marketplace(spark, folder)))
