"""An updatable keyed table for streaming sinks, kept as an append-only log of micro-batches.

Each micro-batch writes the new values of the keys it changed into its own
folder, ``batch=<batch id, 12 digits>-<attempt>``; the table's current content is
the row of the highest batch for each key.  The committed folders are read with
the log as ``basePath``, so the batch and any ``partition_by`` columns are
partition columns and filters on the latter skip the other partitions.  A micro-batch that Spark replays after a
failure writes the same rows again under a new attempt folder, which changes
nothing, so the sink is idempotent.  Folders without Spark's commit marker
(a write that died) are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.sources import storage

BATCH_PREFIX = "batch="


def is_batch_folder(name: str) -> bool:
    """True for a micro-batch folder name, ``batch=`` and a 12-digit batch id."""
    return name.startswith(BATCH_PREFIX) and name[len(BATCH_PREFIX):len(BATCH_PREFIX) + 12].isdigit()


class UpsertLog:
    """``partition_by`` splits each micro-batch folder by those columns, so a reader that needs only
    some of their values (the days a batch touched) reads only those partitions of the history."""

    def __init__(self, path: str, keys: list[str], partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.partition_by = partition_by or []

    def write_batch(self, df: DataFrame, batch_id: int) -> str:
        """Append the rows of one micro-batch (one row per key); returns the batch's folder."""
        out = f"{self.path}/{BATCH_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if self.partition_by:  # few files per partition; a large one is still split
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).mode("errorifexists").parquet(out)
        return out

    def committed(self, spark: SparkSession) -> list[str]:
        names = [n for n in storage.child_names(spark, self.path) if is_batch_folder(n)]
        return [f"{self.path}/{n}" for n in names if storage.is_complete(spark, f"{self.path}/{n}")]

    def history(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        """Every committed row with its batch number as ``_seq``; None when nothing is committed."""
        paths = self.committed(spark)
        if not paths:
            return None
        reader = spark.read.option("basePath", self.path)
        if schema:
            reader = reader.schema(schema)
        rows = reader.parquet(*paths)
        return rows.withColumn("_seq", F.substring("batch", 1, 12).cast("bigint")).drop("batch")

    def current(self, spark: SparkSession, empty_schema: str, rows: DataFrame | None = None) -> DataFrame:
        """The table now: the latest row of every key (``rows`` may pre-filter the history)."""
        hist = rows if rows is not None else self.history(spark)
        if hist is None:
            return spark.createDataFrame([], empty_schema)
        values = [c for c in hist.columns if c not in self.keys and c != "_seq"]
        latest = hist.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_seq").alias("_v"))
        return latest.select(*self.keys, "_v.*")
