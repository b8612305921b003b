"""Bounded samples of labelled documents to train models on.

Ids are sampled by hash, so every run draws the same rows.  A sample's size is
a parameter and does not grow with the data, which is why its ids may be
broadcast and its features collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each label's ids are dealt into so many lists by hash, so a label that most rows share is not one task.
LISTS = 32


def crc_remainder(id_col: str, parts: int) -> Column:
    """The CRC-32 of the id as text, modulo ``parts``: which part of a split a document is in."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, *, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` with their ``label``, for at most ``per_label`` rows of each label value.

    ``labels`` has the id and ``label``; NULL labels are left out.  Every list of
    a label gives an equal part of its rows, and Spark keeps only each task's
    first rows per list before it shuffles them.
    """
    lists = min(LISTS, per_label)
    order = Window.partitionBy("label", "_list").orderBy(F.xxhash64(id_col), id_col)
    chosen = (labels.where(F.col("label").isNotNull()).select(id_col, "label")
              .withColumn("_list", F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(lists)))
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label // lists).drop("_n", "_list"))
    return docs.join(F.broadcast(chosen), id_col)
