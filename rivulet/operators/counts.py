"""Final grouped aggregates: one row per key over the whole input.

These plan as a partial hash aggregate before the shuffle and a final one after it, so a
key holding a large share of the rows is reduced map-side and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, *, out: str = "count") -> DataFrame:
    """One row per distinct ``key`` (null is a group) with its row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def total_by(df: DataFrame, keys: list[str], value: str, *, total: str = "total",
             rows: str = "row_count") -> DataFrame:
    """64-bit sum of non-null ``value`` (null if none) and row count, per key."""
    return df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("long")).alias(total),
        F.count(F.lit(1)).alias(rows),
    )
