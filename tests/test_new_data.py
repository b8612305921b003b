"""Stored results follow their input: rows that arrive late, and new files."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dabba.functions.ranking import rank_values
from dabba.plans.incremental import upsert_daily
from dabba.plans.jobs import order_ledger
from dabba.plans.reporting import order_ledger_build
from dabba.sources.tables import TABLE_NAMES, table_path


def _copy(spark, source: str, target: str, share: int) -> None:
    """The tables of ``source`` with the orders and cancelled lines of ids below ``share`` tenths."""
    for name in TABLE_NAMES:
        rows = spark.read.parquet(table_path(source, name))
        if name in ("food_orders", "order_items_cancelled"):
            rows = rows.where(F.pmod(F.xxhash64("order_id"), F.lit(10)) < share)
        rows.write.mode("overwrite").parquet(table_path(target, name))


def test_late_rows_of_applied_days_reach_both_ledgers(spark, sf0001, tmp_path):
    folder, store = str(tmp_path / "tables"), str(tmp_path / "store")
    for share in (5, 10):
        _copy(spark, sf0001, folder, share)
        want = sorted(map(str, order_ledger(spark, folder).collect()))
        assert sorted(map(str, upsert_daily(spark, folder, store).collect())) == want
        assert sorted(map(str, order_ledger_build(spark, folder).collect())) == want


def test_ranks_with_many_ranges(spark):
    values = spark.range(20_000).select((F.pmod(F.xxhash64("id"), F.lit(9_000)) / 7).alias("v"))
    got = rank_values(values, "v", ascending=True, nulls_first=False, ranges=1000)
    want = values.withColumn("rank", F.rank().over(Window.orderBy("v")))
    assert got.exceptAll(want.select("v", F.col("rank").cast("int"))).count() == 0
