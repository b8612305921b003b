"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact operands for rates: wide enough for any count or money sum we divide,
# and a quotient keeps at least 10 decimal places before the final rounding.
_RATE_OPERAND = "decimal(24,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str | int | float) -> Column:
    """An exact decimal literal (a Python float would turn the expression into a double)."""
    return F.lit(Decimal(str(value)))


def ratio(a: Column | str, b: Column | str, places: int = 2) -> Column:
    """``a / b`` in exact decimals, rounded half away from zero, as double; NULL when b is 0 or NULL."""
    q = F.try_divide(_col(a).cast(_RATE_OPERAND), _col(b).cast(_RATE_OPERAND))
    return F.round(q, places).cast("double")


def pct(a: Column | str, b: Column | str, places: int = 2) -> Column:
    """``100 * a / b`` in exact decimals, rounded half away from zero, as double; NULL when b is 0 or NULL."""
    q = F.try_divide(_col(a).cast(_RATE_OPERAND) * F.lit(100), _col(b).cast(_RATE_OPERAND))
    return F.round(q, places).cast("double")


def change_pct(current: Column | str, previous: Column | str) -> Column:
    """Relative change ``pct(current - previous, previous)``."""
    cur, prev = _col(current), _col(previous)
    return pct(cur.cast(_RATE_OPERAND) - prev.cast(_RATE_OPERAND), prev)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``; partial minutes drop toward zero, negatives kept."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))



def is_exactly(c: Column | str, value: str) -> Column:
    """True only for an exact, case-sensitive match; NULL compares as false."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def count_if(test: Column) -> Column:
    """Number of rows passing ``test`` (NULL counts as failing)."""
    return F.count(F.when(test, F.lit(1)))



def one_row(df: DataFrame) -> Column:
    """The only row of the global aggregate ``df`` as a struct value, read with ``one_row(df)["name"]``.

    It is a scalar subquery: Spark computes it once and uses the value in every
    row, so attaching totals to rows needs no join.
    """
    return df.select(F.struct(*df.columns)).scalar()


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def half_open(ts: Column | str, start: str, end: str) -> Column:
    """``start <= ts < end`` against typed literals, so the test reaches the Parquet scan."""
    c = _col(ts)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
