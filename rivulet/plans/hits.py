"""Activity jobs over ``user_hits`` (seq, user, ts_ms, n), plus windows evaluated by a
caller's function over ``user_hits`` and ``speed_events``.

Users are exact strings with null one group. Event time is ``ts_ms`` (epoch ms, UTC);
rows with a null time are in no window or session.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from rivulet.functions.time import epoch_ms_to_ts
from rivulet.operators.reduce import session_windows, tumbling_windows, window_reduce
from rivulet.operators.windows import session_aggregate, tumbling_aggregate
from rivulet.sources.tables import read_table

WINDOW_MS = 3_000
SESSION_GAP_MS = 5_000

TUMBLING_WINDOW_SUM_SQL = """
WITH w AS (SELECT "user", ts_ms - (((ts_ms % 3000) + 3000) % 3000) AS ws, n
           FROM user_hits WHERE ts_ms IS NOT NULL)
SELECT "user", epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end,
       sum(n)::BIGINT AS total, count(*)::BIGINT AS events
FROM w GROUP BY "user", ws
"""

SESSION_TOTALS_SQL = """
WITH o AS (
  SELECT "user", ts_ms, n,
         CASE WHEN lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) IS NULL
                OR ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) > 5000
              THEN 1 ELSE 0 END AS new_session
  FROM user_hits WHERE ts_ms IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY "user" ORDER BY ts_ms
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT "user", epoch_ms(min(ts_ms)) AS session_start,
       epoch_ms(max(ts_ms) + 5000) AS session_end, sum(n)::BIGINT AS total,
       count(*)::BIGINT AS events
FROM s GROUP BY "user", sid
"""


def hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_hits")


def window_sums(df: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    return tumbling_aggregate(
        df, keys=["user"], time_ms="ts_ms", size_ms=window_ms,
        aggs=[F.sum(F.col("n").cast("long")).alias("total"),
              F.count(F.lit(1)).alias("events")])


def tumbling_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """(user, window_start, window_end, total, events) per 3 s window."""
    return window_sums(hits(spark, folder))


def session_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(user, session_start, session_end, total, events) per 5 s-gap session."""
    return session_aggregate(
        hits(spark, folder).withColumn("n", F.col("n").cast("long")), keys=["user"],
        time_ms="ts_ms", gap_ms=SESSION_GAP_MS,
        measures=[("total", "sum", "n"), ("events", "count", None)])


def _nan_max(a: float, b: float) -> float:
    """Largest speed, NaN never winning."""
    if a != a:
        return b
    if b != b:
        return a
    return a if a >= b else b


def window_custom_reduce(spark: SparkSession, folder: str,
                         hits_fn: Callable[[Any, Any], Any] = lambda a, b: a + b,
                         speed_fn: Callable[[Any, Any], Any] = _nan_max) -> DataFrame:
    """Windows evaluated by a caller's associative function, with their bounds.

    * ``user_hits``: per user and 3 s tumbling window, ``hits_fn`` folded over ``n``
      (default: sum), kind 'hits_tumbling'.
    * ``speed_events``: per vehicle and 5 s-gap trip, ``speed_fn`` folded over speeds
      (default: the largest non-NaN speed), kind 'speed_session'.

    Output: kind, key, window_start, window_end, value (double).
    """
    h = tumbling_windows(hits(spark, folder).select(
        "user", "ts_ms", F.col("n").cast("long").alias("n")), time_ms="ts_ms", size_ms=WINDOW_MS)
    h = window_reduce(h, keys=["user"], time_ms="ts_ms", value="n", fn=hits_fn,
                      value_type=LongType(), piece_ms=WINDOW_MS)
    h = h.select(F.lit("hits_tumbling").alias("kind"), F.col("user").alias("key"),
                 epoch_ms_to_ts("window_start_ms").alias("window_start"),
                 epoch_ms_to_ts(F.col("window_start_ms") + F.lit(WINDOW_MS)).alias("window_end"),
                 F.col("reduced").cast("double").alias("value"))
    s = session_windows(read_table(spark, folder, "speed_events").select(
        "vehicle_id", "ts_ms", "speed"), keys=["vehicle_id"], time_ms="ts_ms",
        gap_ms=SESSION_GAP_MS)
    s = window_reduce(s, keys=["vehicle_id"], time_ms="ts_ms", value="speed", fn=speed_fn,
                      value_type=DoubleType(), piece_ms=SESSION_GAP_MS)
    s = s.select(F.lit("speed_session").alias("kind"), F.col("vehicle_id").alias("key"),
                 epoch_ms_to_ts("window_start_ms").alias("window_start"),
                 epoch_ms_to_ts(F.col("last_ms") + F.lit(SESSION_GAP_MS)).alias("window_end"),
                 F.col("reduced").alias("value"))
    return h.unionByName(s)
