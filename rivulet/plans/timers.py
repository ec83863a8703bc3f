"""Timer jobs over ``key_arrivals`` (seq, key, arrival_ts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.alerts import delayed_followups as followups
from rivulet.sources.tables import read_table

FOLLOWUP_DELAY_SECONDS = 5

DELAYED_FOLLOWUPS_SQL = """
SELECT 'registered' AS kind, key, timezone('UTC', arrival_ts) AS event_ts,
       'Registered Timer for: ' || coalesce(key, 'null') AS message
FROM key_arrivals
UNION ALL
SELECT DISTINCT 'triggered' AS kind, key,
       timezone('UTC', arrival_ts + INTERVAL 5 SECOND) AS event_ts,
       'Timer triggered for key: ' || coalesce(key, 'null') AS message
FROM key_arrivals
"""


def delayed_followups(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, key, event_ts, message): registrations and the timers they fire 5 s later."""
    return followups(read_table(spark, folder, "key_arrivals"),
                     delay_seconds=FOLLOWUP_DELAY_SECONDS)
