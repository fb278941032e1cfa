"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def line_amount(price: str | Column = "sales_price", qty: str | Column = "quantity") -> Column:
    """Unit price times quantity, exact: decimal(7,2) x bigint gives decimal(28,2).

    NULL when either input is NULL."""
    return F.col(price) * F.col(qty) if isinstance(price, str) else price * qty


def zero_fill(col: str | Column) -> Column:
    """Read a NULL count or stock figure as 0."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(0))


def ratio6(num: str | Column, den: str | Column) -> Column:
    """num / den as decimal(38,6), rounded half-up; NULL when den is 0 or NULL.

    Dividing two decimal(38,0) values makes Spark keep six decimals with half-up rounding,
    so the result is exact rather than a rounded double.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast(EXACT), d.cast(EXACT))


def money_to_double(col: str | Column) -> Column:
    """Store an exact money sum as double at the table boundary."""
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def money_from_double(col: str | Column) -> Column:
    """Read a stored money total back as exact cents before summing it again, so totals
    do not depend on summation order."""
    return (F.col(col) if isinstance(col, str) else col).cast("decimal(38,2)")


def ntz(value) -> Column:
    """A date or naive datetime as a zone-less timestamp literal. Going through its ISO text
    keeps the wall-clock value whatever the session or Python time zone is."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
