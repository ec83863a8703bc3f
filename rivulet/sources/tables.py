"""Fixed schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps jobs stable when a file
is missing a column's statistics, and lets Spark prune columns and push filters into the
parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SPEED_EVENTS = _schema(("seq", LongType()), ("vehicle_id", StringType()),
                       ("ts_ms", LongType()), ("speed", DoubleType()))
USER_HITS = _schema(("seq", LongType()), ("user", StringType()),
                    ("ts_ms", LongType()), ("n", IntegerType()))
USER_AMOUNTS = _schema(("seq", LongType()), ("user", StringType()), ("amount", IntegerType()))
TEXT_LINES = _schema(("line_id", LongType()), ("file_path", StringType()),
                     ("line_no", IntegerType()), ("value", StringType()))
TOPIC_RECORDS = _schema(("topic", StringType()), ("partition", IntegerType()),
                        ("offset", LongType()), ("ts", TimestampType()),
                        ("key", BinaryType()), ("value", BinaryType()))
KEY_ARRIVALS = _schema(("seq", LongType()), ("key", StringType()),
                       ("arrival_ts", TimestampType()))

SCHEMAS: dict[str, StructType] = {
    "speed_events": SPEED_EVENTS,
    "user_hits": USER_HITS,
    "user_amounts": USER_AMOUNTS,
    "text_lines": TEXT_LINES,
    "topic_records": TOPIC_RECORDS,
    "key_arrivals": KEY_ARRIVALS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
