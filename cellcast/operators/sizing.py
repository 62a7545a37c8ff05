"""Size checks before broadcasting a side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup side that is broadcast to every task. Lookups here have a few
# short columns, so this keeps a broadcast under roughly 100 MB.
BROADCAST_MAX_ROWS = 500_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               small_rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Joins ``big`` with ``small``; broadcasts ``small`` only when its row count is known to be
    at most ``max_rows`` (counted here when not given). Otherwise Spark plans a shuffle join and
    AQE may still switch it to a broadcast or split skewed partitions at run time."""
    rows = small.count() if small_rows is None else small_rows
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on=on, how=how)
