"""Global ranks that do not funnel every row through one task.

A window without ``partitionBy`` moves the whole relation into a single task.
These helpers rank the *distinct values* of a column instead:

1. count rows per distinct value (aggregated map-side, so a value shared by
   a third of the rows costs nothing extra);
2. cut the distinct values into ranges at approximate quantiles (a short list of
   cut points), rank within each range in parallel, and add the number of rows
   (or values) in all earlier ranges from a per-range table with one row per range;
3. attach the rank back to the rows with a null-safe equi-join on the value.

Equal values always fall in the same range, so ties are handled exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.ranges import range_cuts, range_number


def _range_ids(values: DataFrame, value: str, ranges: int) -> Column:
    """A range number that is a monotone function of ``value`` (NULL values get their own number)."""
    cuts = range_cuts(values, value, ranges)
    return F.when(F.col(value).isNull(), F.lit(len(cuts) + 1)).otherwise(range_number(value, cuts))


def rank_values(df: DataFrame, value: str, *, ascending: bool, nulls_first: bool,
                method: str = "rank", out: str = "rank", ranges: int | None = None) -> DataFrame:
    """Attach to every row of ``df`` the ``rank`` or ``dense_rank`` of ``value``.

    ``rank``: 1 + number of rows strictly before the row's value (ties share,
    gaps follow).  ``dense_rank``: 1 + number of distinct values before it.
    Order is ``value`` ascending or descending with NULL first or last.

    ``ranges=1`` skips the quantile pass and ranks all distinct values in one
    task; use it only when the number of distinct values has a known small bound
    (days in a period, or counts: k distinct positive counts need k(k+1)/2 rows).
    """
    if method not in ("rank", "dense_rank"):
        raise ValueError(f"unknown rank method {method!r}")
    spark = df.sparkSession
    ranges = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    counts = df.groupBy(value).agg(F.count("*").alias("_n"))
    if ranges > 1:
        counts = counts.withColumn("_range", _range_ids(counts, value, ranges))
    else:
        counts = counts.withColumn("_range", F.when(F.col(value).isNull(), F.lit(1)).otherwise(F.lit(0)))
    # Ranges ordered the same way as the values, NULL range placed per nulls_first.
    rid = F.col("_range")
    range_order = F.when(F.col(value).isNull(), F.lit(-(10**9) if nulls_first else 10**9)).otherwise(
        rid if ascending else -rid)
    counts = counts.withColumn("_range_order", range_order)
    weight = F.col("_n") if method == "rank" else F.lit(1)
    per_range = counts.groupBy("_range_order").agg(F.sum(weight).alias("_w"))
    # One row per range: a window over it is small by construction.
    offsets = per_range.select(
        "_range_order",
        (F.sum("_w").over(Window.orderBy("_range_order").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_range_order", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy("_range_order").orderBy(order)
    within = counts.withColumn(
        "_before", F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    ranked_values = within.join(F.broadcast(offsets), "_range_order").select(
        F.col(value).alias("_v"), (F.col("_offset") + F.col("_before") + 1).cast("int").alias(out)
    )
    return df.join(ranked_values, df[value].eqNullSafe(ranked_values["_v"]), "inner").drop("_v")
