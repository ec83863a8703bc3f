"""Text files written by the library read back exactly, line for line."""

from __future__ import annotations

from rivulet.sources import text_files
from rivulet.sources.tables import SCHEMAS
from rivulet.sources.text_files import LISTING_TASKS, LISTING_TASKS_PER_CORE, read_text_lines, write_text_files


def test_text_files_round_trip(spark, scratch):
    rows = [(i, f"/in/{i % 3}.txt", i, f"line {i}\twith  spaces é😀") for i in range(1, 301)]
    rows += [(1000, "/in/0.txt", 1000, ""), (1001, "/in/1.txt", 1001, None)]
    lines = spark.createDataFrame(rows, SCHEMAS["text_lines"])
    write_text_files(lines, f"{scratch}/text", partitions=4)
    back = sorted(r["value"] for r in read_text_lines(spark, f"{scratch}/text").collect())
    assert back == sorted(v for *_, v in rows if v is not None)


def test_reading_text_ends_lines_at_carriage_returns(spark, scratch):
    rows = [(1, "/a", 1, "one\r"), (2, "/a", 2, "two")]
    write_text_files(spark.createDataFrame(rows, SCHEMAS["text_lines"]), f"{scratch}/t")
    assert sorted(r["value"] for r in read_text_lines(spark, f"{scratch}/t").collect()) == [
        "one", "two"]


def _tasks(spark, group, job):
    """The number of tasks in each stage that ``job`` runs, and what it returns."""
    spark.sparkContext.setJobGroup(group, group)
    result, tracker = job(), spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return [tracker.getStageInfo(s).numTasks for s in stages], result


def test_folders_of_text_files_are_listed_by_few_tasks(spark, scratch):
    rows = [(i, f"/in/{i}.txt", 1, f"line {i}") for i in range(60)]
    write_text_files(spark.createDataFrame(rows, SCHEMAS["text_lines"]), f"{scratch}/t")
    usual = spark.conf.get(LISTING_TASKS)
    tasks, lines = _tasks(spark, "listing", lambda: read_text_lines(spark, f"{scratch}/t"))
    assert tasks == [LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(LISTING_TASKS) == usual
    assert sorted(r["value"] for r in lines.collect()) == sorted(v for *_, v in rows)


def test_a_table_without_lines_reads_back_empty(spark, scratch):
    rows = [(1, "/a", 1, None)]
    write_text_files(spark.createDataFrame(rows, SCHEMAS["text_lines"]), f"{scratch}/t")
    assert read_text_lines(spark, f"{scratch}/t").collect() == []


def test_small_text_files_are_read_together(spark, scratch, monkeypatch):
    rows = [(i, f"/in/{i}.txt", 1, f"line {i}") for i in range(60)]
    write_text_files(spark.createDataFrame(rows, SCHEMAS["text_lines"]), f"{scratch}/t")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        lines = read_text_lines(spark, f"{scratch}/t")
        assert lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        assert sorted(r["value"] for r in lines.collect()) == sorted(v for *_, v in rows)
        monkeypatch.setattr(text_files, "TASK_BYTES", 20)
        assert read_text_lines(spark, f"{scratch}/t").rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
