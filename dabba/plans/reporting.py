"""Build the order ledger once and write every business report to its own folder.

Layout under the run folder::

    ledger/                 the stored order ledger every report reads
    reports/<name>/         one published folder per report
    progress/<name>/        a one-row record (name, rows written) per finished report
    staging/<name>-<id>/    attempts being written; published by a rename

A report is written to a fresh staging folder and renamed into ``reports/``
only after Spark committed it, so a report folder holds its complete result or
does not exist.  After a stop, a rerun over the same input folder finds the
same run folder, reuses the stored ledger, skips reports that have a progress
record and redoes the others in new staging folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators import customers, growth, history, ledger, operations, partners
from dabba.session import work_dir
from dabba.sources import storage
from dabba.sources.tables import TABLE_NAMES, Marketplace, table_path


def tables_version(spark: SparkSession, folder: str) -> str:
    """Changes whenever a file of the tables in ``folder`` does, so stored results are rebuilt for new data."""
    return "\n".join(storage.version(spark, table_path(folder, name)) for name in TABLE_NAMES)


def store_ledger(spark: SparkSession, m: Marketplace, path: str) -> DataFrame:
    """Write the ledger to ``path`` (unless already stored) and return the stored table.

    Rows are sorted by ``order_time`` inside each file so that time-range
    filters of later reports skip row groups by their statistics.
    """
    if not storage.is_complete(spark, path):
        staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
        table = ledger.net_orders(m.orders, m.raw("order_items_cancelled")).sortWithinPartitions("order_time")
        table.write.mode("errorifexists").parquet(staging)
        storage.publish(spark, staging, path)
    return spark.read.parquet(path)


def order_ledger_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the order ledger; returns the stored table."""
    out = out or f"{work_dir(spark, 'order_ledger_build', folder, tables_version(spark, folder))}/ledger"
    return store_ledger(spark, Marketplace(spark, folder), out)


def order_status_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store every order's status periods; returns the stored table.

    :func:`dabba.operators.history.statuses_at` reads it as of a date.  The
    table is partitioned by the month a period begins, so later months are
    not read for that.
    """
    out = out or f"{work_dir(spark, 'order_status_history', folder, tables_version(spark, folder))}/history"
    if not storage.is_complete(spark, out):
        m = Marketplace(spark, folder)
        periods = history.order_status_history(m.orders, m.raw("order_items_cancelled"))
        month = F.trunc(F.to_date("valid_from"), "month")
        staging = f"{out}.staging-{uuid.uuid4().hex[:8]}"
        # Each month is split by order, so that its files are few and no month is one task.
        dealt = periods.withColumn("valid_month", month).repartition("valid_month", F.pmod("order_id", F.lit(8)))
        dealt.sortWithinPartitions("valid_from").write.partitionBy("valid_month").mode("errorifexists").parquet(staging)
        storage.publish(spark, staging, out)
    return spark.read.parquet(out).drop("valid_month")


def report_plan(m: Marketplace, stored: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every report of the standard run, each reading the stored ledger."""
    pv = m.raw("app_pageviews")
    return {
        "order_ledger_build": lambda: stored,
        "city_performance": lambda: growth.city_performance(m.users, m.sessions, stored),
        "rescue_impact": lambda: growth.rescue_impact(stored),
        "monthly_trend": lambda: growth.monthly_trend(stored),
        "active_user_growth": lambda: growth.active_user_growth(m.users, m.sessions, m.orders),
        "active_user_forecast": lambda: growth.active_user_forecast(growth.active_user_growth(m.users, m.sessions, m.orders)),
        "traffic_source_performance": lambda: growth.traffic_source_performance(m.sessions, stored),
        "pageview_funnel": lambda: operations.pageview_funnel(pv, stored),
        "cart_size_delivery": lambda: operations.cart_size_delivery(stored),
        "device_performance": lambda: operations.device_performance(m.sessions, pv, stored),
        "busiest_hours": lambda: operations.busiest_hours(m.sessions),
        "rider_underutilisation": lambda: operations.rider_underutilisation(m.agents, stored),
        "user_segments": lambda: customers.user_segments(m.users, m.sessions, stored),
        "customer_rfm": lambda: customers.customer_rfm(m.users, m.sessions, stored),
        "membership_comparison": lambda: customers.membership_comparison(m.users, m.sessions, stored, m.order_items),
        "order_value_wallet": lambda: customers.order_value_wallet(stored),
        "top_restaurants_by_city": lambda: partners.top_restaurants_by_city(stored, m.restaurants),
        "top_rated_restaurants": lambda: partners.top_rated_restaurants(m.restaurants),
        "meal_pairings": lambda: partners.meal_pairings(stored, m.raw("order_items"), m.menu),
    }


def run_reports(spark: SparkSession, folder: str, run_folder: str | None = None,
                only: list[str] | None = None) -> DataFrame:
    """Run the standard reports over the tables in ``folder``, resuming an earlier run of the same input.

    Returns one row per report: ``report_name`` and ``rows_written`` (rows of
    the published result).  ``only`` limits this call to some reports, which
    is how a run is split or interrupted on purpose.
    """
    run = run_folder or work_dir(spark, "marketplace_report_run", folder, tables_version(spark, folder))
    m = Marketplace(spark, folder)
    stored = store_ledger(spark, m, f"{run}/ledger")
    plan = report_plan(m, stored)
    for name, build in plan.items():
        if only is not None and name not in only:
            continue
        progress = f"{run}/progress/{name}"
        if storage.is_complete(spark, progress):
            continue
        final = f"{run}/reports/{name}"
        if not storage.is_complete(spark, final):
            staging = f"{run}/staging/{name}-{uuid.uuid4().hex[:8]}"
            build().write.mode("errorifexists").parquet(staging)
            storage.publish(spark, staging, final)
        written = spark.read.parquet(final).agg(F.count("*").cast("bigint").alias("rows_written"))
        staged = f"{progress}.staging-{uuid.uuid4().hex[:8]}"
        written.select(F.lit(name).alias("report_name"), "rows_written").coalesce(1) \
            .write.mode("errorifexists").parquet(staged)
        storage.publish(spark, staged, progress)
    finished = [n for n in plan if storage.is_complete(spark, f"{run}/progress/{n}")]
    if not finished:
        return spark.createDataFrame([], "report_name string, rows_written bigint")
    parts = [spark.read.parquet(f"{run}/progress/{n}") for n in finished]
    order = F.create_map(*[x for i, n in enumerate(plan) for x in (F.lit(n), F.lit(i))])
    return reduce(DataFrame.unionByName, parts).orderBy(F.element_at(order, F.col("report_name")))
