"""Columns that depend on row order within a key, for keys with any number of rows.

A window over a key moves all its rows into one task.  One account or one
session can hold a tenth of a table, so these helpers cut a key's rows into
clock hours first: one window works within an hour, and a second one, over one
row per key and hour, carries over what the other hours hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clock_hour(time: str) -> Column:
    """Hours from 1970 to the stored clock time."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def with_next(df: DataFrame, key: str, time: str, row_id: str, value: str, out: str) -> DataFrame:
    """Add ``value`` of the key's next row by ``time`` and ``row_id``; NULL after the last row."""
    rows = df.withColumn("_hour", clock_hour(time))
    following = F.lead(F.struct(value)).over(Window.partitionBy(key, "_hour").orderBy(time, row_id))
    hours = rows.groupBy(key, "_hour").agg(F.min_by(F.struct(value), F.struct(time, row_id)).alias("_first"))
    later = hours.select(key, "_hour", F.lead("_first").over(Window.partitionBy(key).orderBy("_hour")).alias("_later"))
    joined = rows.withColumn("_next", following).join(later, [key, "_hour"])
    return joined.withColumn(out, F.coalesce("_next", "_later")[value]).drop("_hour", "_next", "_later")


def with_count_before(df: DataFrame, key: str, time: str, row_id: str, flag: str, out: str) -> DataFrame:
    """Add how many of the key's earlier rows by ``time`` and ``row_id`` have ``flag`` set."""
    rows = df.withColumn("_hour", clock_hour(time))
    flagged = F.col(flag).cast("long")

    def before(window: Window, value: Column) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    hours = rows.groupBy(key, "_hour").agg(F.sum(flagged).alias("_n"))
    earlier = hours.select(key, "_hour", before(Window.partitionBy(key).orderBy("_hour"), F.col("_n")).alias("_earlier"))
    within = before(Window.partitionBy(key, "_hour").orderBy(time, row_id), flagged)
    joined = rows.withColumn("_within", within).join(earlier, [key, "_hour"])
    return joined.withColumn(out, F.col("_earlier") + F.col("_within")).drop("_hour", "_earlier", "_within")
