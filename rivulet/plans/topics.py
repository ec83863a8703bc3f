"""Topic jobs over ``topic_records`` (topic, partition, offset, ts, key, value).

A record is named by (topic, partition, offset); copies delivered again count once.
Payloads are UTF-8 text; invalid bytes decode to U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.text import decode_utf8, upper_text
from rivulet.operators.counts import count_by
from rivulet.operators.tokens import word_column
from rivulet.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]

# DuckDB prints a blob as text with every byte that is not printable ASCII as an escape
# '\xHH'. Such bytes never belong to an ASCII word, so turning each escape into a space
# gives the same words as decoding the payload and splitting it.
TOPIC_WORD_COUNT_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records),
t AS (SELECT regexp_replace(CAST(value AS VARCHAR), '\\x[0-9A-Fa-f]{2}', ' ', 'g') AS txt
      FROM r WHERE value IS NOT NULL)
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(txt, '[A-Za-z0-9_]+')) AS w FROM t)
GROUP BY w
"""


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record name. Copies are exact, so any copy may stand for the record;
    the dedup aggregates map-side first, so a much-copied record stays cheap."""
    return df.dropDuplicates(RECORD_ID)


def decoded(df: DataFrame) -> DataFrame:
    """(topic, partition, offset, text) with the payload decoded as UTF-8."""
    return df.select(*RECORD_ID, decode_utf8("value").alias("text"))


def uppercased(df: DataFrame) -> DataFrame:
    """(topic, partition, offset, value) with the decoded payload upper-cased."""
    return df.select(*RECORD_ID, upper_text(decode_utf8("value")).alias("value"))


def topic_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) of ASCII words over the payloads of distinct records."""
    # Copies are exact, and whole rows need no sort to be told apart.
    texts = decoded(records(spark, folder).select(*RECORD_ID, "value").distinct())
    return count_by(word_column(texts, value="text"), "word")


def topic_uppercase_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded form of the topic normaliser: one upper-cased row per distinct record."""
    return uppercased(distinct_records(records(spark, folder)))
