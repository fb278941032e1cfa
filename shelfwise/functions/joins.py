"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The proof is a count over at most ``max_rows + 1`` rows of a lookup table. Beyond the
    bound the DataFrame is returned unhinted, so Spark plans a shuffle join (and adaptive
    execution may still broadcast it once real sizes are known).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
