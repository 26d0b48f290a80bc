"""Join helpers: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import hold

# Rows a broadcast side may hold. Lookup tables (campaign ads, lexicon,
# cursors, per-block summaries) stay far below this; beyond it the join is
# left to the planner (sort-merge, with AQE skew splitting).
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows``
    rows, else ``df`` unchanged. The side is cached so the count and the
    join read it once."""
    cached = df.persist()
    hold(cached)
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    return cached
