"""Column names that keep clear of those a table already has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def columns_but(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` other than ``names``, which results bring anew, quoted."""
    left_out = {n.lower() for n in names}
    return [f"`{c}`" for c in df.columns if c.lower() not in left_out]
