"""Plain text files: write lines as files, read a folder back as lines.

``write_text_files`` writes one text file per source file path, lines in line-number
order, each ended by a line feed. It is a distributed write: rows are range-partitioned
by (file path, line number), so one file's lines land in one task only when they fit
there, and a very large file is split into consecutive part files.
``read_text_lines`` reads every file under a folder as lines; a line feed, a carriage
return plus line feed, or a lone carriage return ends a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark's setting for the most tasks that list folders, and how many there are for a core here.
LISTING_TASKS, LISTING_TASKS_PER_CORE = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4
#: Small files are read together, up to about so many bytes in a task.
TASK_BYTES = 16 * 1024 * 1024


def write_text_files(lines: DataFrame, folder: str, *, path_col: str = "file_path",
                     order_col: str = "line_no", value_col: str = "value",
                     partitions: int | None = None) -> None:
    """Write non-null ``value_col`` lines as text files under ``folder``.

    The output is partitioned into one sub-folder per source path (``path_col``), so each
    source file becomes its own set of text files; lines keep ``order_col`` order.
    """
    rows = lines.where(F.col(value_col).isNotNull()).select(
        F.sha2(F.coalesce(F.col(path_col), F.lit("")), 256).alias("source"),
        F.col(order_col), F.col(value_col).alias("value"))
    n = partitions or lines.sparkSession.sparkContext.defaultParallelism
    (rows.repartitionByRange(n, "source", order_col)
         .sortWithinPartitions("source", order_col)
         .select("source", "value")
         .write.mode("errorifexists").partitionBy("source").text(folder))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every text file under ``folder`` as rows of ``value string``.

    Spark would list each sub-folder in a task of its own and read only a few small files in
    one, which costs more than the reading. Here every task lists or reads many."""
    usual = spark.conf.get(LISTING_TASKS)
    few = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, str(min(int(usual), few)))
    try:
        lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    finally:
        spark.conf.set(LISTING_TASKS, usual)
    size = lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return lines.coalesce(max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1))
