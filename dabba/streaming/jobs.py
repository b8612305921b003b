"""Structured Streaming jobs over the marketplace tables.

Each job reads its tables as file streams, keeps exact state in Spark's state
store (no watermark: every row counts however late it arrives, so state holds
one entry per key), and writes changed keys to an :class:`UpsertLog` through
``foreachBatch``.  Progress lives in the query's checkpoint; after a stop the
query resumes from it, and a replayed micro-batch only rewrites the same rows.

``run`` drains everything available (``availableNow``) and returns the sink's
current content; a long-running deployment uses a processing-time trigger
with the same query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dabba.operators.ledger import CANCELLED, COMPLETED, LEDGER_COLUMNS, ORDER_COLUMNS, RESCUED, status_columns
from dabba.operators.sessions import DEFAULT_STAGES
from dabba.session import state_dir
from dabba.sources import storage
from dabba.sources.tables import SCHEMAS, table_path
from dabba.streaming.upsert_log import UpsertLog

_ORDER_FIELDS = [c for c in ORDER_COLUMNS if c != "order_id"]
# Folder name Spark gives the partition of a NULL value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

LEDGER_SCHEMA = ("order_id bigint, app_session_id bigint, order_time timestamp_ntz, delivery_time timestamp_ntz, "
                 "sales_quantity int, payment_mode string, restaurant_id bigint, primary_product_id bigint, "
                 "delivery_agent_id bigint, total_price decimal(12,2), delivery_fee_paid decimal(12,2), "
                 "order_status string, gross_platform_revenue_per_order decimal(16,4), loss_per_order decimal(16,4)")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``folder`` as a file stream with its declared schema.

    A table stored as a folder of files is streamed file by file; a table stored
    as a single file is picked out of ``folder`` by name.
    """
    reader: DataStreamReader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(folder, name)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(stream: DataFrame, checkpoint: str, sink) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    base = state_dir(spark, f"streaming/{job}", source)
    return f"{base}/checkpoint", f"{base}/sink"


# -- hourly sessions ---------------------------------------------------------

def hourly_sessions_stream(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per clock hour of ``created_at`` (a repeated row counts once)."""
    return (
        sessions.dropDuplicates(["app_session_id"])
        .groupBy(F.window("created_at", "1 hour").alias("w"))
        .agg(F.count("*").alias("sessions"))
        .select(F.col("w.start").alias("window_start"), "sessions")
    )


def streaming_hourly_sessions(spark: SparkSession, folder: str, checkpoint: str | None = None,
                              sink: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    default_ck, default_sink = _folders(spark, "hourly_sessions", folder)
    log = UpsertLog(sink or default_sink, ["window_start"])
    _run(hourly_sessions_stream(stream_table(spark, folder, "app_sessions", files_per_trigger)), checkpoint or default_ck,
         log.write_batch)
    return log.current(spark, "window_start timestamp_ntz, sessions bigint").select(
        "window_start", F.col("sessions").cast("bigint")).orderBy("window_start")


# -- funnel flags ------------------------------------------------------------

def funnel_state_stream(pageviews: DataFrame, stages: dict[str, str] | None = None) -> DataFrame:
    """Per session, stage flags that only ever go from 0 to 1 (a running maximum)."""
    stages = stages or DEFAULT_STAGES
    url = F.col("pageview_url")
    return pageviews.groupBy("app_session_id").agg(
        *[F.max(F.when(url == u, 1).otherwise(0)).cast("int").alias(name) for name, u in stages.items()]
    )


def streaming_funnel_state(spark: SparkSession, folder: str, checkpoint: str | None = None,
                           sink: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    default_ck, default_sink = _folders(spark, "funnel_state", folder)
    log = UpsertLog(sink or default_sink, ["app_session_id"])
    _run(funnel_state_stream(stream_table(spark, folder, "app_pageviews", files_per_trigger)), checkpoint or default_ck, log.write_batch)
    cols = list(DEFAULT_STAGES)
    return log.current(spark, "app_session_id bigint, " + ", ".join(f"{c} int" for c in cols)).select(
        "app_session_id", *cols)


# -- order ledger ------------------------------------------------------------

def order_state_stream(orders: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per order id: its order row (once it arrived) and whether cancelled or rescued lines arrived.

    Both streams are unioned into one keyed aggregation, so a cancelled line
    may arrive before or after its order; every state change is emitted.
    """
    o = orders.select(
        "order_id", F.struct(*_ORDER_FIELDS).alias("_order"),
        F.lit(False).alias("_cancel"), F.lit(None).cast("boolean").alias("_yes"),
    )
    c = cancelled.select(
        "order_id", F.lit(None).cast(o.schema["_order"].dataType).alias("_order"),
        F.lit(True).alias("_cancel"), (F.col("food_rescue_availed") == "Yes").alias("_yes"),
    )
    return o.unionByName(c).groupBy("order_id").agg(
        F.max("_order").alias("_order"),
        F.max("_cancel").alias("_cancel_seen"),
        F.coalesce(F.bool_or("_yes"), F.lit(False)).alias("_rescued"),
    )


def ledger_rows(state: DataFrame) -> DataFrame:
    """Ledger rows (plus ``order_date``) for state entries whose order has arrived."""
    arrived = state.where(F.col("_order").isNotNull()).select(
        "order_id", *[F.col(f"_order.{c}").alias(c) for c in _ORDER_FIELDS], "_cancel_seen", "_rescued"
    )
    return arrived.select(
        *ORDER_COLUMNS, *status_columns(F.col("_cancel_seen"), F.col("_rescued")),
        F.to_date("order_time").alias("order_date"),
    )


def streaming_order_ledger(spark: SparkSession, folder: str, checkpoint: str | None = None,
                           sink: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    default_ck, default_sink = _folders(spark, "order_ledger", folder)
    log = UpsertLog(sink or default_sink, ["order_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(ledger_rows(batch), batch_id)

    stream = order_state_stream(stream_table(spark, folder, "food_orders", files_per_trigger),
                                stream_table(spark, folder, "order_items_cancelled", files_per_trigger))
    _run(stream, checkpoint or default_ck, write)
    return log.current(spark, LEDGER_SCHEMA + ", order_date date").select(*LEDGER_COLUMNS)


# -- daily revenue -----------------------------------------------------------

def daily_totals(ledger: DataFrame) -> DataFrame:
    status = F.col("order_status")
    return ledger.groupBy("order_date").agg(
        F.count(F.when(status == COMPLETED, 1)).cast("bigint").alias("completed_orders"),
        F.sum("gross_platform_revenue_per_order").cast("double").alias("revenue"),
        F.count(F.when(status.isin(CANCELLED, RESCUED), 1)).cast("bigint").alias("cancelled_orders"),
        F.sum("loss_per_order").cast("double").alias("loss"),
    )


def streaming_daily_revenue(spark: SparkSession, folder: str, checkpoint: str | None = None,
                            sink: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Daily completed orders, revenue, cancellations and loss, revised as late cancellations arrive.

    Each micro-batch upserts the orders it changed into a ledger log, then
    recomputes the totals of only the days those orders belong to (an order's
    day never changes) from the current ledger rows of those days.  The log is
    partitioned by day, the touched days are read off the partition folders the
    batch just wrote, and only those days' partitions of the history are read,
    so a batch costs its days' orders, not everything received so far.
    """
    default_ck, default_sink = _folders(spark, "daily_revenue", folder)
    base = sink or default_sink
    orders_log = UpsertLog(f"{base}/ledger", ["order_id"], partition_by=["order_date"])
    days_log = UpsertLog(f"{base}/days", ["order_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        written = orders_log.write_batch(ledger_rows(batch), batch_id)
        parts = [n.split("=", 1)[1] for n in storage.child_names(spark, written) if n.startswith("order_date=")]
        if not parts:
            return
        days = [dt.date.fromisoformat(p) for p in parts if p != _NULL_PARTITION]
        touched_days = F.col("order_date").isin(days)
        if _NULL_PARTITION in parts:
            touched_days = touched_days | F.col("order_date").isNull()
        hist = orders_log.history(spark).where(touched_days)
        touched = orders_log.current(spark, LEDGER_SCHEMA + ", order_date date", hist)
        days_log.write_batch(daily_totals(touched), batch_id)

    stream = order_state_stream(stream_table(spark, folder, "food_orders", files_per_trigger),
                                stream_table(spark, folder, "order_items_cancelled", files_per_trigger))
    _run(stream, checkpoint or default_ck, write)
    schema = "order_date date, completed_orders bigint, revenue double, cancelled_orders bigint, loss double"
    return days_log.current(spark, schema).select(
        "order_date", "completed_orders", "revenue", "cancelled_orders", "loss").orderBy("order_date")


# -- cart reminders ----------------------------------------------------------

def cart_state_stream(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per session: its user, its first view of the cart and its first order, as far as they have arrived.

    Minima don't depend on the order of arrival, and repeated rows don't change
    them.  Only cart views enter the state, not all pageviews.
    """
    none = F.lit(None)
    s = sessions.where(F.col("user_id").isNotNull()).select(
        "app_session_id", "user_id", none.cast("timestamp_ntz").alias("cart"), none.cast("timestamp_ntz").alias("ordered"))
    v = pageviews.where(F.col("pageview_url") == DEFAULT_STAGES["viewed_cart"]).select(
        "app_session_id", none.cast("bigint").alias("user_id"), F.col("created_at").alias("cart"), none.cast("timestamp_ntz").alias("ordered"))
    o = orders.select("app_session_id", none.cast("bigint").alias("user_id"), none.cast("timestamp_ntz").alias("cart"),
                      F.col("order_time").alias("ordered"))
    return s.unionByName(v).unionByName(o).groupBy("app_session_id").agg(
        F.max("user_id").alias("user_id"), F.min("cart").alias("cart_viewed_at"), F.min("ordered").alias("first_order_at"))


def due_reminders(state: DataFrame, now: dt.datetime | None = None, wait: str = "30 minutes") -> DataFrame:
    """Sessions whose cart has not led to an order within ``wait``; with ``now``, only those whose wait is over."""
    due = state.withColumn("reminder_at", F.col("cart_viewed_at") + F.expr(f"interval {wait}")).where(
        F.col("user_id").isNotNull() & F.col("cart_viewed_at").isNotNull()
        & (F.col("first_order_at").isNull() | (F.col("first_order_at") > F.col("reminder_at"))))
    if now:
        due = due.where(F.col("reminder_at") <= F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))
    return due.select("app_session_id", "user_id", "cart_viewed_at", "reminder_at")


def streaming_cart_reminders(spark: SparkSession, folder: str, checkpoint: str | None = None, sink: str | None = None,
                             files_per_trigger: int | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Signed-in sessions that deserve a reminder of their cart, from the three event streams.

    A late order withdraws its session's reminder, and a late cart view moves it.
    """
    default_ck, default_sink = _folders(spark, "cart_reminders", folder)
    log = UpsertLog(sink or default_sink, ["app_session_id"])
    stream = cart_state_stream(*(stream_table(spark, folder, t, files_per_trigger) for t in ("app_sessions", "app_pageviews", "food_orders")))
    _run(stream, checkpoint or default_ck, log.write_batch)
    state = "app_session_id bigint, user_id bigint, cart_viewed_at timestamp_ntz, first_order_at timestamp_ntz"
    return due_reminders(log.current(spark, state), now)
