"""Speed jobs over ``speed_events`` (seq, vehicle_id, ts_ms, speed).

Vehicles are exact strings with null one group. Event time is ``ts_ms`` (epoch ms, UTC).
NaN speeds never alert and never count as a maximum; in averages NaN propagates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.alerts import over_limit, threshold_alerts
from rivulet.functions.time import epoch_ms_to_ts
from rivulet.operators.reduce import tumbling_windows, window_apply
from rivulet.operators.scan import running_aggregate
from rivulet.operators.windows import session_aggregate, tumbling_aggregate
from rivulet.sources.tables import read_table

SPEED_LIMIT = 100.0
WINDOW_MS = 10_000
TRIP_GAP_MS = 5_000

SPEED_WINDOW_AVERAGE_SQL = """
WITH w AS (SELECT vehicle_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws, speed
           FROM speed_events WHERE ts_ms IS NOT NULL)
SELECT vehicle_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       avg(speed) AS avg_speed
FROM w GROUP BY vehicle_id, ws
"""

SPEED_ALERTS_SQL = """
SELECT seq, vehicle_id, ts_ms, speed FROM speed_events
WHERE speed > 100.0 AND NOT isnan(speed)
"""

SPEED_RUNNING_MAX_SQL = """
SELECT seq, vehicle_id,
       max(CASE WHEN NOT isnan(speed) THEN speed END)
         OVER (PARTITION BY vehicle_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_speed
FROM speed_events
"""

VEHICLE_MAX_SPEED_SQL = """
SELECT vehicle_id, max(CASE WHEN NOT isnan(speed) THEN speed END) AS max_speed,
       count(*)::BIGINT AS readings
FROM speed_events GROUP BY vehicle_id
"""

SPEED_SESSION_AVERAGE_SQL = """
WITH o AS (
  SELECT vehicle_id, ts_ms, speed,
         CASE WHEN lag(ts_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms) IS NULL
                OR ts_ms - lag(ts_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms) > 5000
              THEN 1 ELSE 0 END AS new_session
  FROM speed_events WHERE ts_ms IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY vehicle_id ORDER BY ts_ms
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT vehicle_id, epoch_ms(min(ts_ms)) AS session_start,
       epoch_ms(max(ts_ms) + 5000) AS session_end, count(*)::BIGINT AS readings,
       avg(speed) AS avg_speed
FROM s GROUP BY vehicle_id, sid
"""

SPEED_ALERT_WINDOW_COUNTS_SQL = """
WITH w AS (SELECT vehicle_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws
           FROM speed_events
           WHERE ts_ms IS NOT NULL AND speed > 100.0 AND NOT isnan(speed))
SELECT vehicle_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*)::BIGINT AS alerts
FROM w GROUP BY vehicle_id, ws
"""

SPEED_WINDOW_BRAKING_SQL = """
WITH w AS (SELECT seq, vehicle_id, ts_ms, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws, speed
           FROM speed_events WHERE ts_ms IS NOT NULL AND speed >= 0 AND NOT isnan(speed)),
d AS (SELECT *, lag(speed) OVER (PARTITION BY vehicle_id, ws ORDER BY ts_ms, seq) - speed AS fall FROM w)
SELECT vehicle_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*)::BIGINT AS readings, median(speed) AS median_speed,
       CASE WHEN count(*) > 1 THEN greatest(max(fall), 0.0) END AS sharpest_drop
FROM d GROUP BY vehicle_id, ws
"""


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "speed_events")


def clean_speed(col: str = "speed"):
    """The speed, with NaN treated as missing (for maxima)."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def window_averages(df: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    return tumbling_aggregate(df, keys=["vehicle_id"], time_ms="ts_ms", size_ms=window_ms,
                              aggs=[F.avg("speed").alias("avg_speed")])


def speed_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_id, window_start, window_end, avg_speed) per 10 s window."""
    return window_averages(events(spark, folder))


def alerts(df: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Readings strictly above ``limit``; works on streams too."""
    return threshold_alerts(df, "speed", limit).select("seq", "vehicle_id", "ts_ms", "speed")


def speed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, vehicle_id, ts_ms, speed) of readings strictly above 100 km/h."""
    return alerts(events(spark, folder))


def with_running_max(df: DataFrame, *, segments: int | None = None) -> DataFrame:
    """(seq, vehicle_id, max_speed): the vehicle's largest speed so far."""
    maxed = running_aggregate(df.select("seq", "vehicle_id", "speed"), keys=["vehicle_id"],
                              order=["seq"], value=clean_speed(), how="max",
                              out="max_speed", segments=segments)
    return maxed.select("seq", "vehicle_id", "max_speed")


def speed_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, vehicle_id, max_speed) with each vehicle's running maximum speed."""
    return with_running_max(events(spark, folder))


def vehicle_max_speed(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_id, max_speed, readings) per vehicle."""
    return events(spark, folder).groupBy("vehicle_id").agg(
        F.max(clean_speed()).alias("max_speed"), F.count(F.lit(1)).alias("readings"))


def speed_session_average(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_id, session_start, session_end, readings, avg_speed) per trip."""
    return session_aggregate(
        events(spark, folder), keys=["vehicle_id"], time_ms="ts_ms", gap_ms=TRIP_GAP_MS,
        measures=[("readings", "count", None), ("avg_speed", "avg", "speed")])


def speed_alert_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_id, window_start, window_end, alerts) for windows with any alert."""
    over = events(spark, folder).where(over_limit("speed", SPEED_LIMIT))
    return tumbling_aggregate(over, keys=["vehicle_id"], time_ms="ts_ms", size_ms=WINDOW_MS,
                              aggs=[F.count(F.lit(1)).alias("alerts")])


def braking(key: tuple, bounds: tuple, rows: Iterator[tuple]) -> tuple[int, float, float | None]:
    """Readings, median speed and sharpest fall from one reading to the next in a window."""
    speeds = [speed for speed, in rows]
    falls = [a - b for a, b in zip(speeds, speeds[1:])]
    return len(speeds), median(speeds), max(0.0, *falls) if falls else None


BRAKING = "readings long, median_speed double, sharpest_drop double"


def trip(key: tuple, bounds: tuple, rows: Iterator[tuple]) -> tuple[int, int, int, float]:
    """First and last time, number of readings and kilometres of a trip, from (ms, km/h) in order.
    Each speed holds until the next reading; of readings at one time the fastest, the last, counts."""
    start, speed = next(rows)
    end, readings = start, 1

    def stretches() -> Iterator[float]:
        nonlocal end, speed, readings
        for ms, faster in rows:
            if ms > end:
                yield speed * (ms - end)
                end, readings = ms, readings + 1
            speed = faster

    distance = sum(stretches())
    return start, end, readings, distance / 3_600_000


TRIP = "start_ms long, end_ms long, readings long, distance_km double"


def speed_window_braking(spark: SparkSession, folder: str,
                         fn: Callable[[tuple, tuple, Iterator[tuple]], tuple] = braking,
                         result: str = BRAKING) -> DataFrame:
    """(vehicle_id, window_start, window_end) and the columns of ``result`` per 10 s window,
    by a function that sees all valid speeds of the window in order of time."""
    valid = events(spark, folder).where("speed >= 0 and not isnan(speed)")
    windowed = tumbling_windows(valid, time_ms="ts_ms", size_ms=WINDOW_MS).withColumn(
        "window_end_ms", F.col("window_start_ms") + WINDOW_MS)
    found = window_apply(windowed, keys=["vehicle_id"], order=["ts_ms", "seq"], values=["speed"], fn=fn,
                         result=result, bounds=("window_start_ms", "window_end_ms"))
    return found.select("vehicle_id", epoch_ms_to_ts("window_start_ms").alias("window_start"),
                        epoch_ms_to_ts("window_end_ms").alias("window_end"), *found.columns[3:])
