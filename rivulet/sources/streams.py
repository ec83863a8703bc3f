"""File-fed streams.

A stream job reads a watched folder; a micro-batch takes all new files, or so many as
``max_files_per_trigger`` allows. Parquet folders are read with the fixed schema of their
table; text folders give one ``value`` row for each line feed, with carriage returns kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def read_stream(spark: SparkSession, folder: str, schema: StructType | None = None, *,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``folder`` (created if missing)."""
    make_dirs(spark, folder)
    reader = spark.readStream.format(fmt)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    elif schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_topic_records(spark: SparkSession, folder: str | None = None, *,
                       kafka_options: dict[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records (topic, partition, offset, ts, key, value).

    With ``kafka_options`` (for example ``kafka.bootstrap.servers`` and ``subscribe``) the
    records come from Spark's Kafka source, whose ``timestamp`` column becomes ``ts``; this
    needs the Kafka connector on the classpath. Otherwise they come from parquet files with
    the same columns arriving in ``folder``.
    """
    from pyspark.sql import functions as F

    from rivulet.sources.tables import TOPIC_RECORDS

    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                          "key", "value")
    return read_stream(spark, folder, TOPIC_RECORDS, max_files_per_trigger=max_files_per_trigger)
