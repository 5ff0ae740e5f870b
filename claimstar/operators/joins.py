"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task. Code tables and plans stay far
# below it at any volume; member and provider dimensions grow with the data and
# fall back to a shuffled join once they pass it (adaptive execution still
# splits skewed partitions of that join).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    A plain count is combined in every task; for a stored table it reads only
    the file footers.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
