"""End of input for event-time windows.

A streaming window is emitted once the watermark passes its end, and the watermark only
moves with event times that arrive. When a bounded input is exhausted, its last windows
would stay open forever. ``close_input`` therefore appends one end-of-input row to the
watched folder, after every data file: its event time lies at the end of the calendar and
all its other columns are null. It moves the watermark past every real window, which are
all emitted in the following micro-batch. The row's own window never closes, so it never
reaches the output, and its null value columns take part in no aggregate or alert.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Event time of the end-of-input row: 9999-12-31T00:00:00Z in epoch milliseconds.
END_OF_INPUT_MS = 253_402_214_400_000


def close_input(spark: SparkSession, source_dir: str, schema: StructType, time_ms: str) -> None:
    """Signal end of input: one row with ``time_ms`` at the end of time, all else null."""
    row = spark.range(1).select(*[
        (F.lit(END_OF_INPUT_MS) if f.name == time_ms else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])
    row.coalesce(1).write.mode("append").parquet(source_dir)
