"""Broadcast only what has a checked size.

``broadcast_if_small`` counts the rows of a side table (one small job) and
adds a broadcast hint only when the count is within the bound; otherwise the
join is left to the planner, which shuffles both sides and lets adaptive
execution split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       bound: DataFrame | None = None) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``bound`` is an optional cheaper table with at least as many rows as
    ``df`` (for example the raw table before a grouping); it is counted instead.
    """
    return F.broadcast(df) if is_small(bound if bound is not None else df, max_rows) else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small configuration table, refusing one over ``max_rows``.

    Used for word lists and taxonomies that become literal expressions.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is meant to be a small list")
    return rows
