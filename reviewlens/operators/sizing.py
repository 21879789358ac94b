"""Joins to lookup tables whose real size is known before Spark picks the kind of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewlens.sources.workspace import stored

# Rows a lookup side may have and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, which is worked out once and stored.

    From the stored size Spark broadcasts it below the session's ``spark.sql.autoBroadcastJoinThreshold``. Beyond
    it takes a shuffle join, which adaptive execution can split when a key is skewed.
    """
    return big.join(stored(small, "lookup"), on, how)


def require_small(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Return ``df`` after checking that it is a small lookup table; raise otherwise."""
    if not fits_broadcast(df, max_rows):
        raise ValueError(f"{what} has more than {max_rows} rows; it must be a small lookup table")
    return df
