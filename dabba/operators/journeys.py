"""How visitors move: from page to page within a session, and from visit to visit until they order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.expressions import pct
from dabba.functions.long_groups import with_count_before, with_next
from dabba.operators.growth import channel_of
from dabba.operators.ledger import COMPLETED


def page_of(url: Column) -> Column:
    """The page of a URL: what stands before ``?``, in lower case, without slashes at its end."""
    return F.regexp_replace(F.lower(F.substring_index(url, "?", 1)), "/+$", "")


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """How often each page follows another in a session, in how many sessions, and its share of the page's exits and moves.

    ``to_page`` is NULL for the last view of a session.  A session with a large
    part of all views is ordered hour by hour, in many tasks.
    """
    views = pageviews.where(F.col("pageview_url").isNotNull()).select(
        "app_pageview_id", "app_session_id", "created_at", page_of(F.col("pageview_url")).alias("from_page"))
    views = views.dropDuplicates(["app_pageview_id"])
    moves = with_next(views, "app_session_id", "created_at", "app_pageview_id", "from_page", "to_page")
    per_session = moves.groupBy("app_session_id", "from_page", "to_page").agg(F.count("*").alias("n"))
    pairs = per_session.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_page"))
    return pairs.select("from_page", "to_page", "transitions", "sessions", pct("transitions", leaving).alias("share_pct"))


def channel_attribution(sessions: DataFrame, ledger: DataFrame, channels: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Revenue per channel, credited to the visit that ordered and shared among all visits that led to it.

    A path is a session with a completed order and the user's sessions since
    the one before it.  Paths are numbered by the orders before them, and each
    path is summed per channel before its revenue is split.
    """
    done = ledger.where(F.col("order_status") == COMPLETED).groupBy("app_session_id").agg(
        F.coalesce(F.sum("gross_platform_revenue_per_order"), F.lit(0)).alias("revenue"))
    visits = sessions.where(F.col("user_id").isNotNull()).select(
        "app_session_id", "user_id", "created_at", channel_of(F.col("utm_source"), channels).alias("traffic_source"))
    visits = visits.join(done, "app_session_id", "left").withColumn("closes", F.col("revenue").isNotNull())
    numbered = with_count_before(visits, "user_id", "created_at", "app_session_id", "closes", "path")
    parts = numbered.groupBy("user_id", "path", "traffic_source").agg(
        F.count("*").alias("sessions"), F.sum(F.col("closes").cast("long")).alias("closing"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    path = Window.partitionBy("user_id", "path")  # a row per channel
    whole = parts.withColumns({f"path_{c}": F.sum(c).over(path) for c in ("sessions", "closing", "revenue")})
    share = F.col("path_revenue").cast("double") * F.col("sessions") / F.col("path_sessions")
    return whole.where("path_closing > 0").groupBy("traffic_source").agg(
        F.sum("closing").alias("closing_sessions"), F.sum(F.col("sessions") - F.col("closing")).alias("assisting_sessions"),
        F.sum("revenue").cast("double").alias("closing_revenue"), F.sum(share).alias("shared_revenue"))
