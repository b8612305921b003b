"""Keep a stored order ledger current from daily batches of orders and cancelled lines.

A batch is one day's data: the orders whose ``order_time`` and the cancelled
lines whose ``created_at`` fall on that day.  Batches are numbered as they are
applied, in date order.  A day whose rows have changed since, because some
arrived late, is merged again as a new batch.  A cancelled line may arrive days after its order (the order's
status, revenue and loss change) or before it (the mark waits for the order).

Storage is an append-only state log keyed by ``order_id``::

    state/chunk=<last batch>/attempt-<id>/batch=<n>/   orders batch n touched, as of batch n
    state/snapshot=<n>/attempt-<id>/                    the full state as of batch n

A state row holds the order's eleven columns (NULL until the order arrives)
and two marks: "has a cancelled line" and "has a rescued line".  An order's
current state is its row from the highest batch.

Pending batches are merged in one pass: their events are grouped per
(order, batch), the order's previous state is attached, and a running window
per order (ordered by batch; an order has a handful of events) gives the state
after every batch.  Each batch's rows land in their own ``batch=<n>``
partition; Spark's commit marker on the chunk folder records those batches as
applied.  A rerun skips committed batches and redoes the rest in a new
attempt folder, so repeated rows and reapplied batches change nothing (the
marks are logical ORs, and order rows equal in ``order_id`` are copies).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.operators.ledger import LEDGER_COLUMNS, ORDER_COLUMNS, status_columns
from dabba.session import state_dir
from dabba.sources import storage
from dabba.sources.tables import Marketplace

_ORDER_FIELDS = [c for c in ORDER_COLUMNS if c != "order_id"]
_STATE_COLUMNS = ORDER_COLUMNS + ["_has_order", "_cancel_seen", "_rescued"]


def batch_days(orders: DataFrame, cancelled: DataFrame) -> dict[dt.date, str]:
    """Each day that has orders or cancelled lines, in order, with a digest of its rows (one small row per day)."""
    rows = [t.select(F.to_date(c).alias("d"), F.xxhash64(*t.columns).cast("decimal(38,0)").alias("h"))
            for t, c in ((orders, "order_time"), (cancelled, "created_at"))]
    days = rows[0].unionByName(rows[1]).where(F.col("d").isNotNull()).groupBy("d").agg(F.count("*").alias("n"), F.sum("h").alias("h"))
    return {r["d"]: f"{r['n']}:{r['h']}" for r in sorted(days.collect(), key=lambda r: r["d"])}


def _applied_days(spark: SparkSession, state: str) -> dict[dt.date, str]:
    """The digest each day had when it was last merged."""
    names = [n for n in storage.child_names(spark, state) if n.startswith("days-") and storage.is_complete(spark, f"{state}/{n}")]
    if not names:
        return {}
    rows = spark.read.parquet(*[f"{state}/{n}" for n in names]).groupBy("d").agg(F.max_by("digest", "batch").alias("digest"))
    return {r["d"]: r["digest"] for r in rows.collect()}


def _committed(spark: SparkSession, state: str, kind: str) -> dict[int, str]:
    """Number -> committed attempt folder, for ``kind`` ``chunk`` or ``snapshot``."""
    done: dict[int, str] = {}
    for name in storage.child_names(spark, state):
        if not name.startswith(f"{kind}="):
            continue
        n = int(name.split("=", 1)[1])
        for attempt in storage.child_names(spark, f"{state}/{name}"):
            if storage.is_complete(spark, f"{state}/{name}/{attempt}"):
                done[n] = f"{state}/{name}/{attempt}"
    return done


def _state_frame(spark: SparkSession, snapshot: tuple[int, str] | None, chunks: dict[int, str]) -> DataFrame | None:
    """Rows of the latest snapshot and of every committed chunk after it, with their batch as ``_batch``."""
    parts = []
    if snapshot:
        parts.append(spark.read.parquet(snapshot[1]).select(*_STATE_COLUMNS, F.lit(snapshot[0]).alias("_batch")))
    since = snapshot[0] if snapshot else 0
    # Each chunk folder is its own partitioned table (batch=<n> inside); there are
    # fewer than ``compact_after`` of them after the last snapshot.
    for n, path in sorted(chunks.items()):
        if n > since:
            rows = spark.read.parquet(path).withColumnRenamed("batch", "_batch").where(F.col("_batch") > since)
            parts.append(rows.select(*_STATE_COLUMNS, F.col("_batch").cast("int")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _latest(state: DataFrame) -> DataFrame:
    """Current state per order: the row of its highest batch."""
    rest = [c for c in _STATE_COLUMNS if c != "order_id"]
    latest = state.groupBy("order_id").agg(F.max_by(F.struct(*rest), "_batch").alias("_s"))
    return latest.select("order_id", "_s.*")


def merge_batches(previous: DataFrame | None, orders: DataFrame, cancelled: DataFrame,
                  day_numbers: DataFrame) -> DataFrame:
    """State rows after each pending batch for the orders it touched, with ``batch``.

    ``orders`` and ``cancelled`` hold the pending batches' rows; ``day_numbers``
    maps each pending day (``d``) to its batch number (``batch``); it has one
    row per day.
    """
    days = F.broadcast(day_numbers)
    order_events = (
        orders.withColumn("d", F.to_date("order_time")).join(days, "d")
        .groupBy("order_id", "batch").agg(F.max(F.struct(*_ORDER_FIELDS)).alias("_order"))
    )
    cancel_events = (
        cancelled.withColumn("d", F.to_date("created_at")).join(days, "d")
        .groupBy("order_id", "batch").agg(
            F.coalesce(F.bool_or(F.col("food_rescue_availed") == "Yes"), F.lit(False)).alias("_rescued_now"))
        .withColumn("_cancel_now", F.lit(True))
    )
    events = order_events.join(cancel_events, ["order_id", "batch"], "full")
    if previous is not None:
        prior = _latest(previous.join(events.select("order_id").distinct(), "order_id", "left_semi")).select(
            "order_id", F.lit(0).alias("batch"),
            F.when(F.col("_has_order"), F.struct(*_ORDER_FIELDS)).alias("_order"),
            F.col("_rescued").alias("_rescued_now"), F.col("_cancel_seen").alias("_cancel_now"),
        )
        events = events.unionByName(prior)
    w = Window.partitionBy("order_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    running = events.select(
        "order_id", "batch",
        F.last("_order", ignorenulls=True).over(w).alias("_order"),
        F.max(F.coalesce("_cancel_now", F.lit(False))).over(w).alias("_cancel_seen"),
        F.max(F.coalesce("_rescued_now", F.lit(False))).over(w).alias("_rescued"),
    ).where(F.col("batch") > 0)
    return running.select(
        "order_id", *[F.col(f"_order.{c}").alias(c) for c in _ORDER_FIELDS],
        F.col("_order").isNotNull().alias("_has_order"), "_cancel_seen", "_rescued", "batch",
    )


def ledger_from_state(state: DataFrame) -> DataFrame:
    """The order ledger from the state log: latest row per order, orders that arrived only."""
    current = _latest(state).where(F.col("_has_order"))
    return current.select(*ORDER_COLUMNS, *status_columns(F.col("_cancel_seen"), F.col("_rescued")))


def upsert_daily(spark: SparkSession, folder: str, store: str | None = None,
                 stop_after: int | None = None, compact_after: int = 8) -> DataFrame:
    """Apply the pending daily batches of ``folder``'s orders and cancelled lines to the stored ledger.

    Resumes after the last committed batch of an earlier run over the same
    store.  ``stop_after`` applies at most that many batches in this call (a
    planned stop).  Once ``compact_after`` chunks follow the last snapshot, the
    current state is written as a new snapshot.  Returns the stored ledger
    after the last applied batch.
    """
    store = store or state_dir(spark, "incremental_ledger_upsert", folder)
    state = f"{store}/state"
    m = Marketplace(spark, folder)
    orders, cancelled = m.raw("food_orders"), m.raw("order_items_cancelled")
    days = batch_days(orders, cancelled)
    chunks = _committed(spark, state, "chunk")
    snaps = _committed(spark, state, "snapshot")
    snapshot = (max(snaps), snaps[max(snaps)]) if snaps else None
    applied = max(chunks) if chunks else 0
    merged_days = _applied_days(spark, state)
    changed = [d for d, digest in days.items() if merged_days.get(d) != digest]
    pending = list(enumerate(changed, start=applied + 1))
    if stop_after is not None:
        pending = pending[:stop_after]
    if pending:
        first_day, last_day = pending[0][1], pending[-1][1]
        lo = F.lit(f"{first_day} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{last_day + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
        numbers = spark.createDataFrame([(d, n) for n, d in pending], "d date, batch int")
        merged = merge_batches(
            _state_frame(spark, snapshot, chunks),
            orders.where((F.col("order_time") >= lo) & (F.col("order_time") < hi)),
            cancelled.where((F.col("created_at") >= lo) & (F.col("created_at") < hi)),
            numbers,
        )
        last = pending[-1][0]
        out = f"{state}/chunk={last}/attempt-{uuid.uuid4().hex[:8]}"
        # Rows of one batch go to few tasks, so a backlog writes a few files per day; a large day is still split.
        merged.hint("rebalance", "batch").write.partitionBy("batch").mode("errorifexists").parquet(out)
        chunks[last] = out
        # Written after the chunk: a stop in between merges these days again, which changes nothing.
        spark.createDataFrame([(d, days[d], n) for n, d in pending], "d date, digest string, batch int").coalesce(1).write.parquet(
            f"{state}/days-{last}-{uuid.uuid4().hex[:8]}")
        since = snapshot[0] if snapshot else 0
        if sum(1 for n in chunks if n > since) >= compact_after:
            snap_out = f"{state}/snapshot={last}/attempt-{uuid.uuid4().hex[:8]}"
            _latest(_state_frame(spark, snapshot, chunks)).write.mode("errorifexists").parquet(snap_out)
            snapshot = (last, snap_out)
    full = _state_frame(spark, snapshot, chunks)
    if full is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in LEDGER_COLUMNS)).select(*LEDGER_COLUMNS)
    return ledger_from_state(full)
