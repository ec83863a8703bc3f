"""Which records of a topic have been handled, as ranges of offsets.

Offsets of a partition mostly follow each other, so one range stands for a whole block of them,
however many records it holds. A batch finds its new records by these ranges alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets in a block, which one task handles at a time.
BLOCK = 1 << 16
KEYS = ["topic", "partition", "block"]
RANGES = "topic string, partition int, block long, ranges array<struct<first:bigint,last:bigint>>"


def with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.floor(F.col("offset") / BLOCK))


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records (with their ``block``) whose offsets lie in none of the ranges in ``seen``."""
    known = F.exists("ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    return records.join(seen, KEYS, "left").where(~F.coalesce(known, F.lit(False))).drop("ranges")


def with_offsets(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges of every block that holds some of ``records``, with their offsets added."""
    touched = seen.join(records.select(KEYS).distinct(), KEYS, "left_semi")
    parts = touched.select(*KEYS, F.inline("ranges")).union(records.select(*KEYS, "offset", "offset"))
    order = Window.partitionBy(KEYS).orderBy("first")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("gap", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    parts = parts.withColumn("number", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = parts.groupBy(*KEYS, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy(KEYS).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
