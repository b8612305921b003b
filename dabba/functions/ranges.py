"""Ranges of an ordered column, with an expression that finds a value's range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_cuts(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Increasing cut points that split the non-null values of ``column`` into about equal shares."""
    probabilities = [i / ranges for i in range(1, ranges)]
    rows = df.where(F.col(column).isNotNull())
    return sorted(set(rows.approxQuantile(column, probabilities, 0.25 / ranges))) if probabilities else []


def range_number(column: str, cuts: list[float]) -> Column:
    """How many of ``cuts`` are at or below the value (0 for NULL).

    The comparisons form a binary search, so both their number per row and the
    depth of the expression follow the logarithm of the number of cuts.
    """
    value = F.col(column).cast("double")

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= F.lit(cuts[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return F.coalesce(search(0, len(cuts)), F.lit(0))
