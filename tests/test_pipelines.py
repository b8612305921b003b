"""Pipelines that store data: CSV ingest with quarantine, the resumable report run, the incremental
ledger merge and the streaming ledger, each stopped part-way and resumed.

Every run writes into a new temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from dabba.plans import incremental, jobs, reporting
from dabba.sources.csv_ingest import read_csv_table
from dabba.sources.tables import read_table
from dabba.streaming import jobs as streaming

from .conftest import rows_equal


def _new_folder() -> str:
    return tempfile.mkdtemp(prefix="dabba-pipeline-test-")


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_csv_records_are_typed_or_quarantined(spark):
    folder = _new_folder()
    path = os.path.join(folder, "menu.csv")
    # Made-up menu rows: a quoted comma, an unquoted empty field (NULL), a quoted empty string,
    # an id that is not a number, an empty id and a value spanning two lines.
    with open(path, "w", encoding="utf-8") as f:
        f.write("food_item_id,restaurant_id,fooditem_name,price\n")
        f.write('1,10,"Paneer, Tikka",120.50\n')
        f.write("2,10,,99.00\n")
        f.write('3,11,"",50.00\n')
        f.write("x,12,Bad id,10.00\n")
        f.write(",13,No id,10.00\n")
        f.write('5,14,"Two\nlines",20.00\n')
        f.write("y,15,Bad id,10.00\n")
    loaded, rejected, headers = read_csv_table(spark, path, "menu")
    assert sorted(_rows(loaded)) == [
        (1, 10, "Paneer, Tikka", D("120.50")),
        (2, 10, None, D("99.00")),
        (3, 11, "", D("50.00")),
        (5, 14, "Two\nlines", D("20.00")),
    ]
    bad = sorted((r["line"], r["reason"]) for r in rejected.collect())
    assert bad == [(5, "wrong field count or unparsable value"), (6, "food_item_id is empty"),
                   (9, "wrong field count or unparsable value")]
    assert [r["header_ok"] for r in headers.collect()] == [True]


def test_csv_without_line_breaks_is_read_in_splits(spark):
    folder = _new_folder()
    for part in range(2):
        with open(os.path.join(folder, f"{part}.csv"), "w", encoding="utf-8") as f:
            f.write("food_item_id,restaurant_id,fooditem_name,price\n")
            # Made-up dishes; every 500th line of the first file has a bad price.
            f.writelines(f'{i},10,"Dosa, no. {i}",{"x" if part == 0 and i % 500 == 0 else 1}\n' for i in range(2, 3000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        loaded, rejected, _ = read_csv_table(spark, folder, "menu")
        assert loaded.rdd.getNumPartitions() > 4
        assert loaded.count() == 2 * 2998 - 5
        assert sorted(r["line"] for r in rejected.collect()) == [500, 1000, 1500, 2000, 2500]
        assert loaded.where("food_item_id = 2999").first()["fooditem_name"] == "Dosa, no. 2999"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_file_with_wrong_header_loads_nothing(spark):
    folder = _new_folder()
    path = os.path.join(folder, "menu.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("food_item_id,price,restaurant_id,fooditem_name\n")
        f.write("1,120.50,10,Dosa\n")
        f.write("2,99.00,10,Idli\n")
    loaded, rejected, _ = read_csv_table(spark, path, "menu")
    assert loaded.count() == 0
    assert {r["reason"] for r in rejected.collect()} == {"header does not match the schema"}
    assert rejected.count() == 2


def test_one_wrong_header_stops_the_whole_table(spark):
    path = os.path.join(_new_folder(), "menu.csv")
    os.mkdir(path)
    for name, header in (("a.csv", "food_item_id,restaurant_id,fooditem_name,price"), ("b.csv", "id,restaurant_id,fooditem_name,price")):
        with open(os.path.join(path, name), "w", encoding="utf-8") as f:
            f.write(f"{header}\n1,10,Dosa,99.00\n")
    loaded, rejected, _ = read_csv_table(spark, path, "menu")
    assert loaded.count() == 0 and rejected.count() == 2


def _success_mtime(folder: str) -> float:
    return os.path.getmtime(os.path.join(folder, "_SUCCESS"))


def test_report_run_skips_finished_reports_on_rerun(spark, sf0001):
    run = _new_folder()
    first = reporting.run_reports(spark, sf0001, run_folder=run, only=["city_performance", "rescue_impact"])
    assert [r["report_name"] for r in first.collect()] == ["city_performance", "rescue_impact"]
    before = _success_mtime(os.path.join(run, "reports", "city_performance"))
    # A crashed attempt leaves an unpublished staging folder behind; the rerun ignores it.
    os.makedirs(os.path.join(run, "staging", "monthly_trend-crashed"))
    full = reporting.run_reports(spark, sf0001, run_folder=run)
    done = {r["report_name"]: r["rows_written"] for r in full.collect()}
    assert {"city_performance", "rescue_impact", "monthly_trend"} <= set(done)
    assert _success_mtime(os.path.join(run, "reports", "city_performance")) == before
    assert done["city_performance"] == jobs.city_performance(spark, sf0001).count()
    assert done["monthly_trend"] == jobs.monthly_trend(spark, sf0001).count()


def test_incremental_ledger_resumes_after_a_stop(spark, sf0001):
    store = _new_folder()
    partial = incremental.upsert_daily(spark, sf0001, store=store, stop_after=20)
    assert 0 < partial.count() < jobs.order_ledger(spark, sf0001).count()
    resumed = incremental.upsert_daily(spark, sf0001, store=store)
    want = _rows(jobs.order_ledger(spark, sf0001))
    rows_equal(_rows(resumed), want)
    # A rerun with nothing pending changes nothing.
    rows_equal(_rows(incremental.upsert_daily(spark, sf0001, store=store)), want)


def test_a_backlog_writes_few_files_per_day(spark, sf0001, tmp_path):
    incremental.upsert_daily(spark, sf0001, store=str(tmp_path))
    days = list(tmp_path.glob("state/chunk=*/attempt-*/batch=*"))
    files = list(tmp_path.glob("state/chunk=*/attempt-*/batch=*/*.parquet"))
    assert len(days) > 300 and len(files) < 1.5 * len(days)


def test_streaming_ledger_resumes_from_its_checkpoint(spark, sf0001):
    source, work = _new_folder(), _new_folder()
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    orders = read_table(spark, sf0001, "food_orders")
    cancelled = read_table(spark, sf0001, "order_items_cancelled")
    orders_path = os.path.join(source, "food_orders.parquet")
    cancelled_path = os.path.join(source, "order_items_cancelled.parquet")
    orders.where(F.col("order_time") < cut).write.parquet(orders_path)
    cancelled.where(F.col("created_at") < cut).write.parquet(cancelled_path)
    checkpoint, sink = os.path.join(work, "checkpoint"), os.path.join(work, "sink")
    first = streaming.streaming_order_ledger(spark, source, checkpoint=checkpoint, sink=sink)
    assert first.count() == orders.where(F.col("order_time") < cut).select("order_id").distinct().count()
    # The rest of the data arrives after the stop, late cancellations of earlier orders included.
    orders.where(F.col("order_time") >= cut).write.mode("append").parquet(orders_path)
    cancelled.where(F.col("created_at") >= cut).write.mode("append").parquet(cancelled_path)
    resumed = streaming.streaming_order_ledger(spark, source, checkpoint=checkpoint, sink=sink)
    rows_equal(_rows(resumed), _rows(jobs.order_ledger(spark, sf0001)))


def _split_table(spark, source: str, folder: str, name: str, ts: str, before: bool) -> None:
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    part = read_table(spark, folder, name).where((F.col(ts) < cut) if before else (F.col(ts) >= cut))
    part.write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))


def test_streaming_aggregates_resume_from_their_checkpoints(spark, sf0001):
    source, work = _new_folder(), _new_folder()
    tables = [("app_sessions", "created_at"), ("app_pageviews", "created_at"),
              ("food_orders", "order_time"), ("order_items_cancelled", "created_at")]
    runs = {
        "hourly": streaming.streaming_hourly_sessions,
        "funnel": streaming.streaming_funnel_state,
        "daily": streaming.streaming_daily_revenue,
    }

    def run_all() -> dict[str, list[tuple]]:
        return {key: _rows(job(spark, source, checkpoint=os.path.join(work, key, "checkpoint"),
                               sink=os.path.join(work, key, "sink")))
                for key, job in runs.items()}

    for name, ts in tables:
        _split_table(spark, source, sf0001, name, ts, before=True)
    run_all()
    for name, ts in tables:
        _split_table(spark, source, sf0001, name, ts, before=False)
    resumed = run_all()
    sessions = read_table(spark, sf0001, "app_sessions").dropDuplicates(["app_session_id"])
    hourly = sessions.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("w")).count()
    rows_equal(resumed["hourly"], _rows(hourly))
    rows_equal(resumed["funnel"], _rows(jobs.session_stage_flags(spark, sf0001)))
    ledger = jobs.order_ledger(spark, sf0001)
    daily = ledger.groupBy(F.to_date("order_time").alias("d")).agg(
        F.count(F.when(F.col("order_status") == "Completed", 1)),
        F.sum("gross_platform_revenue_per_order").cast("double"),
        F.count(F.when(F.col("order_status") != "Completed", 1)),
        F.sum("loss_per_order").cast("double"),
    )
    rows_equal(resumed["daily"], _rows(daily))


def test_shuffle_partitions_follow_the_input_size(spark, sf0001):
    from dabba.session import size_shuffle_partitions
    from dabba.sources.storage import total_bytes
    from dabba.sources.tables import TABLE_NAMES, table_path

    before = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    stored = sum(total_bytes(spark, table_path(sf0001, name)) for name in TABLE_NAMES)
    try:
        assert size_shuffle_partitions(spark, sf0001) == 2 * cores
        assert size_shuffle_partitions(spark, sf0001, bytes_per_partition=1) == 20 * cores
        per = max(stored // (5 * cores), 1)
        got = size_shuffle_partitions(spark, sf0001, bytes_per_partition=per)
        assert got == -(-stored // per) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
