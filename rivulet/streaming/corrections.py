"""Window sums of a stream that end up right although hits arrive late.

A window is published once, when the watermark passes its end. Hits that arrive after that go to
a table of late hits, and what they add to each window is kept as a correction. Sums of windows
that are still open pass from one micro-batch to the next, so each batch reads and writes only
open windows. All tables are written by batch id: a retried batch replaces its own attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_ms_to_ts, floor_to_multiple
from rivulet.streaming.closing import END_OF_INPUT_MS
from rivulet.streaming.sinks import read_batch, read_batches, write_batch

SUMS = "user string, window_start_ms long, total long, events long"
LATE = "seq long, user string, ts_ms long, n int"
PROGRESS = "watermark_ms long, late_hits long"
#: The watermark before any hit has arrived.
NEVER = -(1 << 62)


def window_sums(hits: DataFrame) -> DataFrame:
    return hits.groupBy("user", "window_start_ms").agg(
        F.sum(F.col("n").cast("long")).alias("total"), F.count(F.lit(1)).alias("events"))


def corrected_sums_writer(output: str, *, size_ms: int, delay_ms: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function over hits (seq, user, ts_ms, n). The watermark is the largest
    event time of earlier batches less ``delay_ms``; hits without a time are in no window."""
    end = F.col("window_start_ms") + size_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_batch(spark, f"{output}/progress", PROGRESS, batch_id - 1).first()
        before = before.watermark_ms if before else NEVER
        timed = batch.where("ts_ms is not null").withColumn("window_start_ms", floor_to_multiple("ts_ms", size_ms)).persist()
        try:
            seen = timed.agg(F.max("ts_ms").alias("last"), F.count_if(end <= before).alias("late")).first()
            after = before if seen.last is None else max(before, seen.last - delay_ms)
            late = timed.where(end <= before)
            write_batch(late.select("seq", "user", "ts_ms", "n"), f"{output}/late_hits", batch_id)
            write_batch(window_sums(late), f"{output}/corrections", batch_id)
            fresh = window_sums(timed.where((end > before) & (F.col("ts_ms") < END_OF_INPUT_MS)))
            known = read_batch(spark, f"{output}/open", SUMS, batch_id - 1)
            sums = known.union(fresh).groupBy("user", "window_start_ms").agg(
                F.sum("total").alias("total"), F.sum("events").alias("events")).persist()
            write_batch(sums.where(end <= after), f"{output}/published", batch_id)
            write_batch(sums.where(end > after), f"{output}/open", batch_id)
            sums.unpersist()
            write_batch(spark.createDataFrame([(after, seen.late)], PROGRESS), f"{output}/progress", batch_id)
        finally:
            timed.unpersist()
    return write


def read_late_hits(spark: SparkSession, output: str) -> DataFrame:
    """Every hit that came too late for its window."""
    return read_batches(spark, f"{output}/late_hits", LATE)


def late_hit_count(spark: SparkSession, output: str) -> int:
    """How many hits came too late so far, from the batches' own reports."""
    return read_batches(spark, f"{output}/progress", PROGRESS).agg(F.sum("late_hits")).first()[0] or 0


def read_corrected_sums(spark: SparkSession, output: str, *, size_ms: int) -> DataFrame:
    """(user, window_start, window_end, total, events, late_events) of all published windows,
    with their late hits, and of windows that only late hits belong to."""
    none = F.lit(0).cast("long")
    published = read_batches(spark, f"{output}/published", SUMS).withColumn("late_events", none)
    late = read_batches(spark, f"{output}/corrections", SUMS).withColumn("late_events", F.col("events"))
    sums = published.union(late).groupBy("user", "window_start_ms").agg(
        *[F.sum(c).alias(c) for c in ("total", "events", "late_events")])
    return sums.select("user", epoch_ms_to_ts("window_start_ms").alias("window_start"),
                       epoch_ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"), "total", "events", "late_events")
