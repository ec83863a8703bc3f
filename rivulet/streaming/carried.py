"""Running values per key that carry from one micro-batch to the next.

Within a batch, rows take the segmented scan of ``rivulet.operators.scan``, so a frequent key
is spread over many tasks. What a key had before the batch comes from a carried table with
the newest value of every key, which is the job's state: an upsert log by batch id. A batch
reads the recent batches and, of all older keys, only the buckets that hold its own. A retried
batch reads what earlier batches left and replaces its own attempt, in both tables.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.reduce import running_reduce
from rivulet.operators.scan import aggregate_of, combine, running_aggregate
from rivulet.streaming.sinks import read_batch, read_upserted, upsert_log, write_batch

#: Occurrence numbers are generated in chunks of at most this many per array.
NUMBER_CHUNK = 4096


def carried_before(spark: SparkSession, path: str, keys: list[str], schema: str, batch_id: int,
                   wanted: DataFrame | None = None) -> DataFrame:
    """The carried row of every key, or at least of those in ``wanted``, as the batches before
    ``batch_id`` left it."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return read_upserted(spark, path, keys, upto=batch_id - 1, schema=schema, wanted=wanted)


def running_writer(output: str, carry: str, *, key: str, order: list[str], value: Column, how: str,
                   out: str, finish: Callable[[DataFrame], DataFrame] = lambda df: df
                   ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds ``out``, the running ``how`` of ``value`` per
    ``key``, to every row and writes what ``finish`` makes of it. Batches must arrive in
    ``order``; within a batch it is the order of the rows."""
    carried = upsert_log(carry, [key])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            own = batch.groupBy(key).agg(aggregate_of(how)(value).alias("_own"))
            key_type, value_type = (own.schema[c].dataType.simpleString() for c in (key, "_own"))
            known = carried_before(spark, carry, [key], f"`{key}` {key_type}, value {value_type}", batch_id, batch).select(
                F.col(key).alias("_key"), F.col("value").alias("earlier"))
            after = own.join(known, F.col(key).eqNullSafe(F.col("_key")), "left")
            carried(after.select(key, combine(how, F.col("earlier"), F.col("_own")).alias("value"), "earlier"), batch_id)
            # What the batch's keys had before now stands with the batch, so the long table is read once.
            before = read_batch(spark, carry, f"`{key}` {key_type}, earlier {value_type}", batch_id).where(
                F.col("earlier").isNotNull()).withColumnRenamed("earlier", "value")
            rows = running_aggregate(batch, keys=[key], order=order, value=value, how=how, out=out, before=before)
            write_batch(finish(rows), output, batch_id)
        finally:
            batch.unpersist()
    return write


def reduce_writer(output: str, carry: str, *, key: str, order: str, value: Column,
                  fn: Callable[[Any, Any], Any], value_type: str, out: str,
                  finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> Callable[[DataFrame, int], None]:
    """As ``running_writer``, with a caller's associative function (see ``running_reduce``) in
    place of a built-in aggregate. ``value`` may be a struct, which ``fn`` gets as a dict."""
    carried = upsert_log(carry, [key])

    def write(batch: DataFrame, batch_id: int) -> None:
        key_type = batch.schema[key].dataType.simpleString()
        before = carried_before(batch.sparkSession, carry, [key], f"`{key}` {key_type}, value {value_type}", batch_id, batch)
        rows = running_reduce(batch.withColumn("_value", value), keys=[key], order=order, value="_value", fn=fn,
                              value_type=value_type, out=out, before=before).persist()
        try:
            write_batch(finish(rows.drop("_value")), output, batch_id)
            carried(rows.groupBy(key).agg(F.max_by(out, order).alias("value")), batch_id)
        finally:
            rows.unpersist()
    return write


def number_rows(ranges: DataFrame) -> DataFrame:
    """(word, count) rows for every number in [first, first + added), generated in chunks that
    are dealt over all tasks, so a very frequent word is no single task's work."""
    last_chunk = F.floor((F.col("added") - 1) / NUMBER_CHUNK).cast("long")
    chunks = ranges.select("word", "first", "added", F.explode(
        F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_chunk")).repartition("word", "_chunk")
    lo = F.col("first") + F.col("_chunk") * NUMBER_CHUNK
    hi = F.least(F.col("first") + F.col("added") - 1, lo + (NUMBER_CHUNK - 1))
    return chunks.select("word", F.explode(F.sequence(lo, hi)).alias("count"))


def occurrence_writer(output: str, carry: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that numbers every occurrence of each ``word`` across
    batches. Words are counted first; the rows are made from the counts."""
    schema, carried = "word string, first long, added long", upsert_log(carry, ["word"])

    def write(words: DataFrame, batch_id: int) -> None:
        spark = words.sparkSession
        own = words.groupBy("word").agg(F.count(F.lit(1)).alias("added")).persist()
        try:
            before = carried_before(spark, carry, ["word"], schema, batch_id, own).select(
                F.col("word").alias("_word"), (F.col("first") + F.col("added")).alias("next"))
            carried(own.join(before, F.col("word") == F.col("_word"), "left").select(
                "word", F.coalesce("next", F.lit(1).cast("long")).alias("first"), "added"), batch_id)
        finally:
            own.unpersist()
        write_batch(number_rows(read_batch(spark, carry, schema, batch_id)), output, batch_id)
    return write
