"""Connected components of a link table, by alternating star operations.

``large star`` links every larger neighbour of a row to the row's smallest
neighbour, and ``small star`` does the same with its smaller neighbours.  The
components stay as they are while their depth shrinks, until every row points
at the smallest id of its component.  All steps are joins and aggregations
over link rows, so no component has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.stored import stored


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (a, b) but the smallest ones.

    Links may repeat, point either way, or join a row with itself.
    """
    now = stored(_small_star(links.where(F.col("a") != F.col("b"))), "links")
    summary = _summary(now)
    while summary[0]:
        now = stored(_small_star(_large_star(now)), "links")
        before, summary = summary, _summary(now)
        if summary == before:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
