"""Join helpers: broadcasting only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension side is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a count proves it holds at most ``max_rows`` rows.

    Otherwise the frame is returned unchanged and the planner shuffles it
    (adaptive execution may still broadcast it from runtime statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
