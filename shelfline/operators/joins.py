"""Joins against small tables, broadcast only behind a size check.

A side is broadcast when a cheap probe proves it has at most ``max_rows``
rows; otherwise the join is left to a shuffle (with adaptive execution
splitting skewed keys).  The probe is usually a small table that bounds the
side's row count (for example the file listing bounds a per-file plan), so the
check never re-reads the large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 200 bytes per row of a per-file plan: 200k rows stays near 40 MB.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting early."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(small: DataFrame, probe: DataFrame | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if ``probe`` (default: ``small`` itself)
    has at most ``max_rows`` rows."""
    return F.broadcast(small) if has_at_most(probe if probe is not None else small, max_rows) else small
