"""Helpers that the training-data operators share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ensure_shared_root, new_work_dir, shared_root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the shared folder in ``spark.checkpoint.dir``.

    Where the setting is missing, a local session gets a scratch folder; a cluster fails,
    because its executors could not see one another's files.
    """
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        try:
            shared_root(spark)
        except RuntimeError:
            ensure_shared_root(spark, tempfile.mkdtemp(prefix="run-"))
    return new_work_dir(spark, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read files instead of repeating the work, also when executors are lost.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Let Python tasks get their rows in batches of about 4 MB, unless the session sets a size.

    By Spark's own limits, a batch has ten thousand texts or 64 MB, and every running task
    holds several copies of it.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, "4m")


def uniform(seed: int, *keys: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on ``seed`` and ``keys``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


#: Numbers from here on go to rows that have no key of their own.
SPARE = 0x5A3C_0000_7259_0001


def told_apart(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with ``row_id``, a number that no other row has and that is never null, and
    ``first_id``, the ``row_id`` of the first row with the same key and value.

    The number is the key itself wherever one row alone has it. Where several do, one of them
    takes it. The others, and rows without a key, get numbers from ``SPARE`` on, which follow
    usual keys. Only those rows are written to the shared folder, so that numbers stay the same.
    """
    number = F.col(key).cast("long")
    shared = saved(rows.groupBy(number.alias("_key")).count().where("count > 1 or _key is null").select("_key"), "shared-keys")
    same = number.eqNullSafe(F.col("_key"))
    alone = rows.join(shared, same, "left_anti").select("*", number.alias("row_id"), number.alias("first_id"))
    others = rows.join(shared, same, "left_semi").withColumn("_hash", F.xxhash64(number.isNull(), number, value))
    others = saved(others.orderBy(number, "_hash").withColumn("_row", F.monotonically_increasing_id() + F.lit(SPARE)), "shared-key-rows")
    first = others.groupBy("_hash").agg(F.min("_row").alias("_first"))
    least = others.where(number.isNotNull()).groupBy(number.alias("_key")).agg(F.min("_row").alias("_least"))
    others = others.join(first, "_hash").join(least, number == F.col("_key"), "left")
    own = lambda row: F.when(F.col(row) == F.col("_least"), number).otherwise(F.col(row))
    return alone.union(others.select(*rows.columns, own("_row").alias("row_id"), own("_first").alias("first_id")))


def with_keys(found: DataFrame, columns: list[str], rows: DataFrame, key: str) -> DataFrame:
    """``found`` with keys in place of the ``first_id`` that :func:`told_apart` gave ``rows``."""
    number = F.col(key).cast("long")
    names = rows.where(~number.eqNullSafe(F.col("first_id"))).select(F.col("first_id").alias("_id"), number.alias("_key")).distinct()
    for column in columns:
        found = found.join(names, F.col(column) == F.col("_id"), "left").withColumn(
            column, F.when(F.col("_id").isNull(), F.col(column)).otherwise(F.col("_key"))).drop("_id", "_key")
    return found


#: A key is frequent if it holds more than one in ``LARGE_SHARE`` rows, and more than ``LARGE_ROWS``.
LARGE_SHARE, LARGE_ROWS = 1000, 100


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], total: int, by: str) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per key and in ``n`` how many rows hold it.

    The rows of a frequent key are dealt over several tasks by a hash of the column ``by``, and
    its row in ``table`` goes to each of them. ``total`` is the number of rows or more, so at
    most ``LARGE_SHARE`` keys are frequent; they alone are broadcast. Keys must not be null.
    """
    most = max(total // LARGE_SHARE, LARGE_ROWS) + 1
    parts = F.ceil(F.col("n") / most)
    frequent = table.where(F.col("n") > most).select(*keys, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(frequent), keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(by), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("n")
    return dealt.join(copies, [*keys, "_part"]).drop("_part")


#: Places in the filter of :func:`likely_in`; it has a row for each 64 of them at most.
FILTER_PLACES = 1 << 25


def likely_in(rows: DataFrame, wanted: DataFrame, key: str, others: bool = False) -> DataFrame:
    """The rows whose ``key`` may be in ``wanted``: all that are, and few others. With
    ``others``, exactly the rows that this leaves out. Keys must not be null.

    Meant for wide rows ahead of a join, so that most that it would drop are never shuffled.
    The filter has a fixed size; where ``wanted`` is too long for it, more rows pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_PLACES))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    marked = rows.join(F.broadcast(marks), word == F.col("_word"), "left" if others else "inner")
    found = F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False))
    return marked.where(~found if others else found).drop("_word", "_marks")
