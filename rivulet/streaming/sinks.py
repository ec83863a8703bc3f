"""Micro-batch sinks that stay exactly-once under retries and restarts.

Spark's file sink commits each micro-batch through its own log, so plain row outputs use
it directly. The sinks here are for outputs that ``foreachBatch`` writes itself; all
write one partition per batch id with dynamic partition overwrite, so a retried batch
replaces its own earlier attempt instead of adding to it.

* ``upsert_log``: changed rows of a keyed result table, one partition per batch, plus a
  snapshot of the whole table every ``snapshot_every`` batches. ``read_upserted`` gives
  the table: the newest snapshot merged with the batches after it (partition pruning on
  the batch id keeps older batches unread), keeping the latest row of every key. Snapshots
  are split by a hash of the key, so a reader that names its keys reads their share alone.
* ``merged_log``: the same for values that only need to be merged, such as maxima: a batch
  writes what its own rows come to, and ``read_merged`` merges them with all others.
* ``write_batch``: a batch's output rows under its batch id.

Both logs stay short while a job runs: once a snapshot is written, the writer removes what it
wrote itself before the previous one. A retried batch, and a reader that started up to
``snapshot_every`` batches ago, still find all they need. Folders of earlier runs stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_ID = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    (df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_ID, *parts).parquet(path))


SNAPSHOTS, BUCKETS, BUCKET = "_snapshots", "_buckets", "_bucket"
#: A snapshot has a bucket for about so many rows, and never more buckets than this.
BUCKET_ROWS, MOST_BUCKETS = 10_000, 4096


def _hadoop(spark: SparkSession, path: str):
    """``path`` for the file system that holds it, and that file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop(spark, path)
    return fs.exists(hpath)


def _names(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _hadoop(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(hpath)] if fs.exists(hpath) else []


def _newest_snapshot(spark: SparkSession, path: str, upto: int | None) -> tuple[int, int] | None:
    """The last batch (``upto`` at most) and the number of buckets of the newest snapshot under
    ``path`` that is complete (it has a success marker) and has rows."""
    found = [int(x.removeprefix("upto=")) for x in _names(spark, f"{path}/{SNAPSHOTS}") if x.startswith("upto=")]
    for last in sorted((x for x in found if upto is None or x <= upto), reverse=True):
        names = _names(spark, f"{path}/{SNAPSHOTS}/upto={last}")
        buckets = [int(x.removeprefix(f"{BUCKETS}=")) for x in names if x.startswith(f"{BUCKETS}=")]
        if buckets and "_SUCCESS" in names:
            return last, buckets[0]
    return None


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in df.columns if c not in keys and c != BATCH_ID]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _log(spark: SparkSession, path: str, keys: list[str], upto: int | None, schema: str | StructType | None,
         wanted: DataFrame | None = None, snapshot_upto: int | None = None) -> DataFrame:
    """The newest snapshot of a log and the rows of the batches after it. With ``wanted``, rows
    that hold ``keys``, only the snapshot's buckets with such keys are read."""
    snapshot = _newest_snapshot(spark, path, upto if snapshot_upto is None else snapshot_upto)
    if not snapshot:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        reader = spark.read.schema(StructType([*schema, StructField(BATCH_ID, LongType())])) if schema else spark.read
        log = reader.parquet(path)
        return log if upto is None else log.where(F.col(BATCH_ID) <= upto)
    last, buckets = snapshot
    base = spark.read.parquet(f"{path}/{SNAPSHOTS}/upto={last}")
    if wanted is not None and buckets > 1:
        needed = wanted.select(_bucket(keys, buckets).alias(BUCKET)).distinct().collect()
        base = base.where(F.col(BUCKET).isin([x[0] for x in needed]))
    base = base.drop(BUCKETS, BUCKET).withColumn(BATCH_ID, F.lit(last).cast("long"))
    later = spark.read.schema(base.schema).parquet(path).where(F.col(BATCH_ID) > last)
    return base.unionByName(later if upto is None else later.where(F.col(BATCH_ID) <= upto))


def _written(path: str, keys: list[str], snapshot_every: int, table: Callable[[DataFrame], DataFrame]
             ) -> Callable[[DataFrame, int], None]:
    """Writes batches to a log, and every so often a snapshot: what ``table`` makes of the log."""
    made: dict[int, list[str]] = {}

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        write_batch(changed, path, batch_id)
        made[batch_id] = [f"{path}/{BATCH_ID}={batch_id}"]
        if not snapshot_every or (batch_id + 1) % snapshot_every:
            return
        # A retried batch replaces its snapshot, so it starts from the one before.
        log = _log(spark, path, keys, batch_id, changed.schema, snapshot_upto=batch_id - 1)
        buckets, snapshot = min(MOST_BUCKETS, log.count() // BUCKET_ROWS + 1), f"{path}/{SNAPSHOTS}/upto={batch_id}"
        table(log).withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, _bucket(keys, buckets)).repartition(
            BUCKET).write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(snapshot)
        made[batch_id].append(snapshot)
        # The snapshot before this one stays, with the batches after it.
        kept = batch_id - snapshot_every
        for old in [x for x in made if x <= kept]:
            for folder in made[old][:1] if old == kept else made.pop(old):
                hpath, fs = _hadoop(spark, folder)
                fs.delete(hpath, True)
    return write


def read_upserted(spark: SparkSession, path: str, keys: list[str], upto: int | None = None,
                  schema: str | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """The keyed table behind an upsert log: for every key, its row from the latest batch
    (up to batch ``upto`` when given). With a ``schema``, a log without rows can be read. With
    ``wanted``, a table with the same key columns, rows of other keys may be left out."""
    return _latest_rows(_log(spark, path, keys, upto, schema, wanted), keys)


def upsert_log(path: str, keys: list[str], snapshot_every: int = 50
               ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows under its id, and
    writing a snapshot of the table after every ``snapshot_every``-th batch. A retried
    batch rewrites its own partition and snapshot. Use one such function for a whole run: it
    removes old folders that it made itself."""
    return _written(path, keys, snapshot_every, lambda log: _latest_rows(log, keys))


def _merged(log: DataFrame, keys: list[str], merge: Callable[[str], Column]) -> DataFrame:
    return log.groupBy(*keys).agg(*[merge(c).alias(c) for c in log.columns if c not in (*keys, BATCH_ID)])


def read_merged(spark: SparkSession, path: str, keys: list[str], merge: Callable[[str], Column], schema: str,
                upto: int | None = None) -> DataFrame:
    """The keyed table behind a merged log: ``merge``, an aggregate, over each key's values."""
    return _merged(_log(spark, path, keys, upto, schema), keys, merge)


def merged_log(path: str, keys: list[str], merge: Callable[[str], Column], snapshot_every: int = 50
               ) -> Callable[[DataFrame, int], None]:
    """As ``upsert_log``, for values that ``merge`` combines, such as ``F.max``. A batch writes
    only what its own rows come to and needs no look at earlier ones."""
    return _written(path, keys, snapshot_every, lambda log: _merged(log, keys, merge))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``write_batch``, without the batch id. With a ``schema``, an output
    without rows can be read."""
    reader = spark.read.schema(f"{schema}, {BATCH_ID} long") if schema else spark.read
    return reader.parquet(path).drop(BATCH_ID)


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that one batch wrote by ``write_batch``; other batches' folders aren't listed."""
    folder = f"{path}/{BATCH_ID}={batch_id}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
