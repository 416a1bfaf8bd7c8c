"""Size checks in front of broadcast joins.

A side is broadcast only after its row count is known to be under a bound;
beyond it the join stays a shuffle join (which adaptive execution may still
turn into a broadcast from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest manifest (one row per file or per run) that is broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when df has at most max_rows rows, else df unchanged.

    ``rows`` is a known upper bound of df's row count (for instance the size
    of the manifest df was filtered from); without it df is counted, which
    runs its plan once, so use this on small derived tables (manifests), not
    on fact tables.
    """
    if rows is None:
        df = df.cache()
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
