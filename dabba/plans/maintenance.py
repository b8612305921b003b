"""Data-quality jobs over the raw tables; those that store results write under the shared work folder.

Each storing run takes a new folder of its own (``run-<time>-<id>``), so a run
never overwrites or removes anything an earlier run left behind.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators import labels, quality
from dabba.session import work_dir
from dabba.sources.tables import ROW_IDS, TABLE_NAMES, Marketplace


def new_run_folder(spark: SparkSession, job: str, folder: str) -> str:
    """A fresh folder for one run of ``job`` over the tables in ``folder``."""
    return f"{work_dir(spark, job, folder)}/run-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return quality.raw_table_profile({name: m.raw(name) for name in TABLE_NAMES})


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return quality.reference_report({name: m.raw(name) for name in TABLE_NAMES})


def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return quality.refund_reconciliation(m.orders, m.cancelled)


def order_integrity_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Orders that break the data model; the failing orders are written to a quarantine table."""
    m = Marketplace(spark, folder)
    issues = quality.order_issues(m.raw("food_orders"), m.raw("order_items"), m.raw("app_sessions"),
                                  m.restaurants, m.agents)
    out = out or f"{new_run_folder(spark, 'order_integrity_check', folder)}/quarantine"
    issues.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def standardise_labels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the tables with one spelling per label, and report every replaced value.

    The replacements are stored first, so the report and all tables follow the
    same list.  A run over the stored tables finds nothing to replace.
    """
    m = Marketplace(spark, folder)
    out = out or new_run_folder(spark, "standardise_labels", folder)
    names = list(dict.fromkeys(table for columns in labels.LABEL_GROUPS.values() for table, _ in columns))
    labels.replacements(labels.label_counts({name: m.raw(name) for name in names})).write.parquet(f"{out}/replacements")
    changes = spark.read.parquet(f"{out}/replacements")
    sizes = {(r["table_name"], r["column_name"]): r["count"] for r in changes.groupBy("table_name", "column_name").count().collect()}
    for name in names:
        labels.with_clean_labels(m.raw(name), name, changes, sizes).write.parquet(f"{out}/tables/{name}.parquet")
    return changes


def dedupe_raw_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a copy of each table with every distinct row once, quarantine rows of conflicting keys,
    and report rows in, rows out, rows dropped and key conflicts per table.

    Counts are taken from the written copies, so the report describes exactly
    what was stored.
    """
    m = Marketplace(spark, folder)
    out = out or new_run_folder(spark, "dedupe_raw_tables", folder)
    parts = []
    for name in TABLE_NAMES:
        raw = m.raw(name)
        clean_path = f"{out}/clean/{name}.parquet"
        raw.distinct().write.mode("errorifexists").parquet(clean_path)
        clean = spark.read.schema(raw.schema).parquet(clean_path)
        key = ROW_IDS[name]
        conflicts = quality.key_conflicts(clean, key)
        clean.join(conflicts, key, "left_semi").write.mode("errorifexists").parquet(f"{out}/quarantine/{name}.parquet")
        rows_in = raw.select(F.count("*")).scalar()
        rows_out = clean.select(F.count("*")).scalar()
        n_conflicts = conflicts.select(F.count("*")).scalar()
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                rows_in.cast("bigint").alias("rows_in"), rows_out.cast("bigint").alias("rows_out"),
                (rows_in - rows_out).cast("bigint").alias("rows_dropped"),
                n_conflicts.cast("bigint").alias("key_conflicts"),
            )
        )
    summary = reduce(DataFrame.unionByName, parts)
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
