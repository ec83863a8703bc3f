"""Reports for people who read them daily: cleaned speeds, speeding incidents, activity of
real users, and the words that topics talk about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8
from rivulet.functions.time import epoch_ms_to_ts
from rivulet.operators.scan import running_aggregate
from rivulet.operators.tokens import word_tokens
from rivulet.operators.windows import session_aggregate
from rivulet.plans.results import persist_result
from rivulet.plans.speed import SPEED_LIMIT, TRIP_GAP_MS
from rivulet.plans.topics import RECORD_ID
from rivulet.sources.tables import read_table

DAY_MS, HOUR_MS = 86_400_000, 3_600_000
TOP_WORDS = 10

FLEET_DAILY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT vehicle_id, ts_ms, speed FROM speed_events
           WHERE vehicle_id IS NOT NULL AND ts_ms IS NOT NULL AND speed >= 0 AND NOT isnan(speed))
SELECT vehicle_id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*)::BIGINT AS readings,
       avg(speed) AS avg_speed, max(speed) AS max_speed,
       count(*) FILTER (speed > 100.0)::BIGINT AS over_limit
FROM r GROUP BY ALL
"""

SPEEDING_INCIDENTS_SQL = """
WITH r AS (SELECT vehicle_id, ts_ms, max(speed) AS speed FROM speed_events
           WHERE vehicle_id IS NOT NULL AND ts_ms IS NOT NULL AND speed >= 0 AND NOT isnan(speed)
           GROUP BY ALL),
f AS (SELECT *, CASE WHEN lag(speed) OVER w > 100.0 AND ts_ms - lag(ts_ms) OVER w <= 5000
                     THEN 0 ELSE 1 END AS first
      FROM r WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts_ms)),
i AS (SELECT *, sum(first) OVER (PARTITION BY vehicle_id ORDER BY ts_ms) AS incident
      FROM f WHERE speed > 100.0)
SELECT vehicle_id, epoch_ms(min(ts_ms)) AS incident_start, epoch_ms(max(ts_ms)) AS incident_end,
       count(*)::BIGINT AS readings, max(speed) AS max_speed
FROM i GROUP BY vehicle_id, incident
"""

TOPIC_TRENDING_WORDS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts, value FROM topic_records),
t AS (SELECT topic, epoch_ms(epoch_ms(timezone('UTC', ts)) // 3600000 * 3600000) AS hour,
             unnest(regexp_extract_all(regexp_replace(CAST(value AS VARCHAR),
               '\\x[0-9A-Fa-f]{2}', ' ', 'g'), '[A-Za-z0-9_]+')) AS word
      FROM r WHERE value IS NOT NULL),
c AS (SELECT topic, hour, word, count(*)::BIGINT AS count FROM t GROUP BY ALL)
SELECT topic, hour AS window_start, hour + INTERVAL 1 HOUR AS window_end,
       (row_number() OVER (PARTITION BY topic, hour ORDER BY count DESC, word))::INT AS rank,
       word, count
FROM c QUALIFY rank <= 10
"""

USER_ACTIVITY_REPORT_SQL = """
WITH h AS (SELECT lower(trim("user", ' ')) AS id, ts_ms, n FROM user_hits WHERE "user" IS NOT NULL),
s AS (SELECT id, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) <= 5000
                      THEN 0 ELSE 1 END AS sessions FROM h WHERE ts_ms IS NOT NULL),
u AS (SELECT id, sessions, 0 AS hits, 0 AS amount FROM s
      UNION ALL SELECT id, 0, n, 0 FROM h
      UNION ALL SELECT lower(trim("user", ' ')), 0, 0, amount FROM user_amounts
      WHERE "user" IS NOT NULL)
SELECT id AS "user", coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(hits), 0)::BIGINT AS hits, coalesce(sum(amount), 0)::BIGINT AS amount
FROM u GROUP BY id
"""

FLEET_PEAK_TRAFFIC_SQL = """
WITH r AS (SELECT DISTINCT vehicle_id, ts_ms FROM speed_events WHERE vehicle_id IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms) <= 5000 THEN 0 ELSE 1 END AS first FROM r),
g AS (SELECT *, sum(first) OVER (PARTITION BY vehicle_id ORDER BY ts_ms) AS span FROM f),
s AS (SELECT min(ts_ms) AS a, max(ts_ms) + 5000 AS b FROM g GROUP BY vehicle_id, span),
h AS (SELECT a, b, unnest(range(a // 3600000, (b - 1) // 3600000 + 1)) * 3600000 AS hour FROM s),
c AS (SELECT hour, greatest(a, hour) AS t, 1 AS change FROM h
      UNION ALL SELECT hour, b, -1 FROM h WHERE b < hour + 3600000),
m AS (SELECT hour, t, sum(change) AS change FROM c GROUP BY ALL),
n AS (SELECT hour, t, sum(change) OVER (PARTITION BY hour ORDER BY t) AS vehicles FROM m)
SELECT epoch_ms(hour) AS window_start, epoch_ms(hour + 3600000) AS window_end, vehicles::BIGINT AS peak_vehicles, epoch_ms(t) AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY hour ORDER BY vehicles DESC, t) = 1
"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT lower(trim("user", ' ')) AS id, CAST(epoch_ms(ts_ms) AS DATE) AS day FROM user_hits
           WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT id, day, min(day) OVER (PARTITION BY id) AS first_day FROM d)
SELECT first_day, (day - first_day)::INT AS days_later, count(*)::BIGINT AS users,
       (sum(count(*) FILTER (day = first_day)) OVER (PARTITION BY first_day))::BIGINT AS new_users
FROM f GROUP BY first_day, day
"""


def unusable_reason() -> Column:
    """Why a reading can't be used, or null where it can."""
    return (F.when(F.col("vehicle_id").isNull(), "no vehicle").when(F.col("ts_ms").isNull(), "no time")
            .when(F.col("speed").isNull() | F.isnan("speed"), "no speed")
            .when(F.col("speed") < 0, "sensor error"))


def fleet_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_id, day, readings, avg_speed, max_speed, over_limit) per vehicle and UTC day.

    Copies of a reading count once. Readings without vehicle, time or valid speed go to the
    table ``speed_quarantine`` under the shared folder, each with its ``reason``.
    """
    events = read_table(spark, folder, "speed_events").withColumn("reason", unusable_reason())
    persist_result(events.where("reason is not null"), "speed_quarantine")
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / DAY_MS).cast("int"))
    readings = events.where("reason is null").select("vehicle_id", "ts_ms", "speed").distinct()
    report = readings.groupBy("vehicle_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"), F.count_if(F.col("speed") > SPEED_LIMIT).alias("over_limit"))
    return persist_result(report, "fleet_daily_report")


def speeding_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_id, incident_start, incident_end, readings, max_speed) per incident.

    An incident is a run of successive readings above the limit, at most 5 s apart. Fast
    readings between the same slow ones share their number of slow readings so far, so
    incidents are the sessions of each such stretch.
    """
    readings = read_table(spark, folder, "speed_events").where(unusable_reason().isNull()).groupBy(
        "vehicle_id", "ts_ms").agg(F.max("speed").alias("speed")).checkpoint()
    stretches = running_aggregate(readings, keys=["vehicle_id"], order=["ts_ms"], how="sum",
                                  value=(F.col("speed") <= SPEED_LIMIT).cast("long"), out="stretch")
    found = session_aggregate(
        stretches.where(F.col("speed") > SPEED_LIMIT), keys=["vehicle_id", "stretch"], time_ms="ts_ms",
        gap_ms=TRIP_GAP_MS, measures=[("last_ms", "max", "ts_ms"), ("readings", "count", None),
                                      ("max_speed", "max", "speed")])
    return found.select("vehicle_id", F.col("session_start").alias("incident_start"),
                        epoch_ms_to_ts("last_ms").alias("incident_end"), "readings", "max_speed")


def topic_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, window_start, window_end, rank, word, count): each topic's ten most frequent
    words in every hour; equal counts rank by word. Copies of a record count once."""
    records = read_table(spark, folder, "topic_records").select(*RECORD_ID, "ts", "value").distinct()
    texts = records.select("topic", F.window("ts", "1 hour").alias("hour"), decode_utf8("value").alias("text"))
    counts = word_tokens(texts, value="text", keep=["topic", "hour"]).groupBy("topic", "hour", "word").agg(
        F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("topic", "hour").orderBy(F.desc("count"), "word")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_WORDS).select(
        "topic", F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"),
        "rank", "word", "count")


def user_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """(user, sessions, hits, amount) per real user: ids that differ only by case or outer
    spaces are one user. Sessions are separated by more than 5 s without a hit."""
    user = F.lower(F.trim("user")).alias("user")
    none = F.lit(0).cast("long")
    hits = read_table(spark, folder, "user_hits").where("user is not null").select(user, "ts_ms", "n")
    amounts = read_table(spark, folder, "user_amounts").where("user is not null")
    sessions = session_aggregate(hits, keys=["user"], time_ms="ts_ms", gap_ms=TRIP_GAP_MS, measures=[])
    parts = sessions.select("user", F.lit(1).cast("long").alias("sessions"), none.alias("hits"), none.alias("amount"))
    parts = parts.union(hits.select("user", none, F.col("n").cast("long"), none))
    parts = parts.union(amounts.select(user, none, none, F.col("amount").cast("long")))
    return parts.groupBy("user").agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("sessions", "hits", "amount")])


def fleet_peak_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """(window_start, window_end, peak_vehicles, peak_at): for every hour, the largest number of
    vehicles on the road at once. A vehicle is on the road until 5 s after each reading.

    Each stretch on the road is one step up and one step down in every hour that it touches. Steps
    are added up by millisecond before they are put in order, so an hour has a bounded number.
    """
    readings = read_table(spark, folder, "speed_events").where("vehicle_id is not null")
    spans = session_aggregate(readings, keys=["vehicle_id"], time_ms="ts_ms", gap_ms=TRIP_GAP_MS, measures=[]).select(
        F.unix_millis("session_start").alias("start"), F.unix_millis("session_end").alias("end"))
    hour = F.explode(F.sequence(F.floor(F.col("start") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS)))
    hours = spans.select("start", "end", hour.alias("hour")).withColumn("hour", F.col("hour") * HOUR_MS)
    steps = hours.select("hour", F.explode(F.array(
        F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("step")).select("hour", "step.*")
    steps = steps.where(F.col("at") < F.col("hour") + HOUR_MS).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    vehicles = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = steps.withColumn("vehicles", vehicles).groupBy("hour").agg(F.max(F.struct("vehicles", (-F.col("at")).alias("back"))).alias("peak"))
    return peaks.select(epoch_ms_to_ts("hour").alias("window_start"), epoch_ms_to_ts(F.col("hour") + HOUR_MS).alias("window_end"),
                        F.col("peak.vehicles").alias("peak_vehicles"), epoch_ms_to_ts(-F.col("peak.back")).alias("peak_at"))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """(first_day, days_later, users, new_users): how many of the users first seen on a day come
    back on each later day. Ids are merged as in ``user_activity_report``."""
    hits = read_table(spark, folder, "user_hits").where("user is not null and ts_ms is not null")
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / DAY_MS).cast("int"))
    users = hits.groupBy(F.lower(F.trim("user")).alias("user")).agg(F.collect_set(day).alias("days"))
    visits = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("new_users", F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day")))
