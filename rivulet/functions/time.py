"""Event-time helpers for epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """TimestampType from epoch milliseconds (UTC)."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def floor_to_multiple(ms: Column | str, size_ms: int) -> Column:
    """Largest multiple of ``size_ms`` not above ``ms``; floors correctly before 1970."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size_ms).cast("long"))
