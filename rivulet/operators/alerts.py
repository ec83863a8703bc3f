"""Threshold alerts and timer follow-ups.

``threshold_alerts`` keeps rows whose value is strictly above a limit. NaN and null never
alert (Spark orders NaN above every number, so the NaN test is explicit). It is a plain
filter: Catalyst pushes ``value > limit`` into the parquet scan.

``delayed_followups`` is the bounded form of a processing-time timer job: every arrival
emits a registration at its arrival time and sets a timer ``delay`` later; timers are never
cancelled, and one key's timers due at the same instant fire once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def over_limit(value: Column | str, limit: float) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return (v > F.lit(limit)) & ~F.isnan(v)


def threshold_alerts(df: DataFrame, value: str, limit: float = 100.0) -> DataFrame:
    """Rows of ``df`` whose ``value`` is strictly above ``limit`` (never NaN or null)."""
    return df.where(over_limit(value, limit))


def key_text(key: Column | str) -> Column:
    """A key as message text: the string itself, or 'null'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.coalesce(k.cast("string"), F.lit("null"))


REGISTERED_PREFIX = "Registered Timer for: "
TRIGGERED_PREFIX = "Timer triggered for key: "


def delayed_followups(arrivals: DataFrame, *, key: str = "key", arrival_ts: str = "arrival_ts",
                      delay_seconds: int = 5) -> DataFrame:
    """Rows (kind, key, event_ts, message) for registrations and fired timers."""
    registered = arrivals.select(
        F.lit("registered").alias("kind"), F.col(key).alias("key"),
        F.col(arrival_ts).alias("event_ts"),
        F.concat(F.lit(REGISTERED_PREFIX), key_text(key)).alias("message"))
    due = F.col(arrival_ts) + F.make_dt_interval(secs=F.lit(delay_seconds))
    triggered = (arrivals.select(F.col(key).alias("key"), due.alias("event_ts"))
                 .where(F.col("event_ts").isNotNull())
                 .dropDuplicates(["key", "event_ts"])
                 .select(F.lit("triggered").alias("kind"), "key", "event_ts",
                         F.concat(F.lit(TRIGGERED_PREFIX), key_text("key")).alias("message")))
    return registered.unionByName(triggered)
