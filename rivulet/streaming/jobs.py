"""Restartable streaming jobs.

Every job reads a watched folder (new files make an arrival batch), writes to an output
folder and keeps its progress and state under a checkpoint folder. Stopping a job and
starting it again with the same folders resumes where it stopped, losing and repeating
nothing: the file sink commits per micro-batch, state is restored from the checkpoint,
and ``foreachBatch`` outputs overwrite their own batch partition on retry.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}`` to
drain what has arrived and stop, ``{"processingTime": "10 seconds"}`` to keep running.
For jobs with event-time windows, ``end_input`` appends an end-of-input row after the
last data file of a bounded input so that the last windows are emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import decode_utf8, upper_text
from rivulet.functions.time import epoch_ms_to_ts
from rivulet.operators.alerts import over_limit
from rivulet.operators.reduce import apply_lists, fold_pieces, reduce_lists
from rivulet.operators.tokens import whitespace_token_column, whitespace_tokens, word_column
from rivulet.plans.amounts import total_message, with_global_running_sum
from rivulet.plans.speed import BRAKING, TRIP, braking, clean_speed, trip
from rivulet.plans.text import line_lengths, upper_prefix
from rivulet.session import use_rocksdb_state
from rivulet.sources.streams import read_stream, read_topic_records
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming import offsets
from rivulet.streaming.carried import carried_before, occurrence_writer, reduce_writer, running_writer
from rivulet.streaming.closing import END_OF_INPUT_MS, close_input
from rivulet.streaming.corrections import corrected_sums_writer
from rivulet.streaming.packed import process_packed
from rivulet.streaming.processors import FollowupTimers
from rivulet.streaming.sinks import (
    BATCH_ID, merged_log, read_batches, read_merged, read_upserted, upsert_log, write_batch,
)

DRAIN = {"availableNow": True}


@dataclass(frozen=True)
class StreamFolders:
    """Where a job reads, writes and checkpoints. A micro-batch takes all files that have
    arrived, or ``files_per_batch`` of them. Jobs that depend on the order of rows need whole
    arrival batches, since the files of one batch have no order among themselves."""
    source: str
    output: str
    checkpoint: str
    files_per_batch: int | None = None


def _file_sink(df: DataFrame, folders: StreamFolders, trigger: dict, name: str,
               mode: str = "append") -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode(mode)
            .option("path", folders.output)
            .option("checkpointLocation", folders.checkpoint)
            .queryName(_query_name(name, folders)).trigger(**trigger).start())


def _query_name(name: str, folders: StreamFolders) -> str:
    """Active query names must be unique in a session; one checkpoint serves one query."""
    return f"{name}@{folders.checkpoint}"


def _batch_sink(df: DataFrame, folders: StreamFolders, trigger: dict, name: str, fn,
                mode: str = "append") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(fn)
            .option("checkpointLocation", folders.checkpoint)
            .queryName(_query_name(name, folders)).trigger(**trigger).start())


def end_input(spark: SparkSession, folders: StreamFolders, table: str, time_ms: str) -> None:
    """Mark the end of a bounded input for a windowed job reading ``table`` rows; call it
    after the last data file has arrived."""
    close_input(spark, folders.source, SCHEMAS[table], time_ms)


def _lines(spark: SparkSession, folders: StreamFolders, fmt: str) -> DataFrame:
    if fmt == "text":
        return read_stream(spark, folders.source, fmt="text",
                           max_files_per_trigger=folders.files_per_batch)
    return read_stream(spark, folders.source, SCHEMAS["text_lines"],
                       max_files_per_trigger=folders.files_per_batch).select("value")


def start_running_word_count(spark: SparkSession, folders: StreamFolders, *,
                             words: str = "ascii", fmt: str = "parquet",
                             lines: DataFrame | None = None,
                             trigger: dict = DRAIN) -> StreamingQuery:
    """Every word occurrence with its running count (``words``: 'ascii' or 'whitespace').

    ``lines`` may give any streaming frame with a ``value`` column instead of the watched
    folder, such as Spark's socket source for a live line feed."""
    lines = _lines(spark, folders, fmt) if lines is None else lines.select("value")
    tokens = word_column(lines) if words == "ascii" else whitespace_token_column(lines)
    return _batch_sink(tokens, folders, trigger, "running_word_count",
                       occurrence_writer(folders.output, _carry_path(folders)))


def start_running_word_positions(spark: SparkSession, folders: StreamFolders, *,
                                lines: DataFrame | None = None,
                                trigger: dict = DRAIN) -> StreamingQuery:
    """(line_id, position, word, count) for every whitespace token of lines arriving with
    a ``line_id``: the count numbers the word's occurrences in reading order (line_id,
    then position), carried across batches. Batches must arrive in line_id order."""
    source = (read_stream(spark, folders.source, SCHEMAS["text_lines"],
                          max_files_per_trigger=folders.files_per_batch)
              if lines is None else lines)
    tokens = whitespace_tokens(source.select("line_id", "value"), keep=["line_id"], out="word")
    return _batch_sink(tokens, folders, trigger, "running_word_positions", running_writer(
        folders.output, _carry_path(folders), key="word", order=["line_id", "position"],
        value=F.lit(1), how="count", out="count"))


def start_word_count_totals(spark: SparkSession, folders: StreamFolders, *,
                            fmt: str = "parquet", lines: DataFrame | None = None,
                            trigger: dict = DRAIN, snapshot_every: int = 50) -> StreamingQuery:
    """Upsert the changed (word, count) totals of every batch into the result table.
    ``lines`` may replace the watched folder, as in ``start_running_word_count``."""
    source = _lines(spark, folders, fmt) if lines is None else lines.select("value")
    counts = whitespace_token_column(source).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    return _batch_sink(counts, folders, trigger, "word_count_totals",
                       upsert_log(folders.output, ["word"], snapshot_every), mode="update")


def start_text_length(spark: SparkSession, folders: StreamFolders, *,
                      trigger: dict = DRAIN) -> StreamingQuery:
    """(line_id, length): UTF-16 length of every arriving line, written once per line."""
    lines = read_stream(spark, folders.source, SCHEMAS["text_lines"],
                        max_files_per_trigger=folders.files_per_batch)
    return _file_sink(line_lengths(lines), folders, trigger, "text_length")


def start_upper_prefix_filter(spark: SparkSession, folders: StreamFolders, *,
                              prefix: str = "F", trigger: dict = DRAIN) -> StreamingQuery:
    """(line_id, value): arriving lines upper-cased, kept when they start with ``prefix``."""
    lines = read_stream(spark, folders.source, SCHEMAS["text_lines"],
                        max_files_per_trigger=folders.files_per_batch)
    return _file_sink(upper_prefix(lines, prefix), folders, trigger, "upper_prefix_filter")


def _amounts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_stream(spark, folders.source, SCHEMAS["user_amounts"],
                       max_files_per_trigger=folders.files_per_batch)


def start_user_running_total(spark: SparkSession, folders: StreamFolders, *,
                             trigger: dict = DRAIN) -> StreamingQuery:
    """(seq, user, total, message) per arriving row, each user's total carried along."""
    return _batch_sink(_amounts(spark, folders), folders, trigger, "user_running_total", running_writer(
        folders.output, _carry_path(folders), key="user", order=["seq"],
        value=F.col("amount").cast("long"), how="sum", out="total",
        finish=lambda df: df.select("seq", "user", "total", total_message("user", "total").alias("message"))))


def larger_amount(best: dict, row: dict) -> dict:
    """The row with the larger amount; the earlier one if they are equal."""
    return row if row["amount"] > best["amount"] else best


def start_user_record_amount(spark: SparkSession, folders: StreamFolders, *,
                             fn: Callable[[dict, dict], dict] = larger_amount,
                             trigger: dict = DRAIN) -> StreamingQuery:
    """(seq, user, record_amount, record_seq) per arriving row: the row that ``fn`` has kept of
    the user's rows so far. Rows without an amount are not given to ``fn``."""
    return _batch_sink(_amounts(spark, folders), folders, trigger, "user_record_amount", reduce_writer(
        folders.output, _carry_path(folders), key="user", order="seq", fn=fn, out="record",
        value=F.when(F.col("amount").isNotNull(), F.struct("amount", "seq")),
        value_type="struct<amount:int,seq:bigint>",
        finish=lambda df: df.select("seq", "user", F.col("record.amount").alias("record_amount"),
                                    F.col("record.seq").alias("record_seq"))))


def start_user_amount_totals(spark: SparkSession, folders: StreamFolders, *,
                             trigger: dict = DRAIN, snapshot_every: int = 50) -> StreamingQuery:
    """Upsert changed (user, total, row_count) rows after every batch."""
    totals = _amounts(spark, folders).groupBy("user").agg(
        F.sum(F.col("amount").cast("long")).alias("total"), F.count(F.lit(1)).alias("row_count"))
    return _batch_sink(totals, folders, trigger, "user_amount_totals",
                       upsert_log(folders.output, ["user"], snapshot_every), mode="update")


def _carry_path(folders: StreamFolders) -> str:
    return f"{folders.checkpoint}/_carry"


def _previous_carry(spark: SparkSession, path: str, batch_id: int) -> int:
    """The running total after the latest committed batch before ``batch_id``. Batch ids
    follow each other, so this is normally the carry of ``batch_id - 1``, read directly."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if batch_id == 0 or not fs.exists(root):
        return 0
    previous = jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH_ID}={batch_id - 1}")
    if fs.exists(previous):
        row = spark.read.parquet(previous.toString()).select("total").collect()
        return int(row[0]["total"])
    row = (spark.read.parquet(path).where(F.col(BATCH_ID) < batch_id)
           .orderBy(F.col(BATCH_ID).desc()).select("total").limit(1).collect())
    return int(row[0]["total"]) if row else 0


def start_global_running_sum(spark: SparkSession, folders: StreamFolders, *,
                             trigger: dict = DRAIN, segments: int | None = None) -> StreamingQuery:
    """(seq, amount, running_sum) per arriving row; the total so far is carried from batch
    to batch in a small table keyed by batch id, so a retried batch reads the same carry
    and rewrites the same output."""
    carry_path = _carry_path(folders)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "amount").persist()
        try:
            start = _previous_carry(spark, carry_path, batch_id)
            summed = with_global_running_sum(batch, segments=segments).withColumn(
                "running_sum", F.col("running_sum") + F.lit(start))
            write_batch(summed, folders.output, batch_id)
            added = batch.agg(F.sum(F.col("amount").cast("long")).alias("s")).first()["s"] or 0
            write_batch(spark.createDataFrame([(start + int(added),)], "total long"),
                        carry_path, batch_id)
        finally:
            batch.unpersist()

    return _batch_sink(_amounts(spark, folders), folders, trigger, "global_running_sum", write)


def _speed(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_stream(spark, folders.source, SCHEMAS["speed_events"],
                       max_files_per_trigger=folders.files_per_batch)


def window_average_stream(events: DataFrame, *, window: str = "10 seconds",
                          delay: str = "2 seconds") -> DataFrame:
    """Per-vehicle window averages, each emitted once when the watermark passes it."""
    timed = events.withColumn("event_time", epoch_ms_to_ts("ts_ms")).withWatermark(
        "event_time", delay)
    agg = timed.groupBy("vehicle_id", F.window("event_time", window)).agg(
        F.avg("speed").alias("avg_speed"))
    return agg.select("vehicle_id", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "avg_speed")


def start_speed_window_average(spark: SparkSession, folders: StreamFolders, *,
                               trigger: dict = DRAIN) -> StreamingQuery:
    return _file_sink(window_average_stream(_speed(spark, folders)), folders, trigger,
                      "speed_window_average")


def start_speed_running_max(spark: SparkSession, folders: StreamFolders, *,
                            trigger: dict = DRAIN) -> StreamingQuery:
    """(seq, vehicle_id, max_speed) per arriving reading, each vehicle's maximum carried along."""
    return _batch_sink(_speed(spark, folders), folders, trigger, "speed_running_max", running_writer(
        folders.output, _carry_path(folders), key="vehicle_id", order=["seq"], value=clean_speed(),
        how="max", out="max_speed", finish=lambda df: df.select("seq", "vehicle_id", "max_speed")))


def start_speed_alerts(spark: SparkSession, folders: StreamFolders, *, limit: float = 100.0,
                       trigger: dict = DRAIN) -> StreamingQuery:
    """Every arriving reading above ``limit``; no window, so late readings alert too."""
    over = _speed(spark, folders).where(over_limit("speed", limit)).select(
        "seq", "vehicle_id", "ts_ms", "speed")
    return _file_sink(over, folders, trigger, "speed_alerts")


def window_reduce_stream(events: DataFrame, *, key: str, time_ms: str, value: Column, window: Column,
                         fn: Callable[[dict, dict], dict], delay: str, piece_ms: int) -> DataFrame:
    """(key, window_start, window_end, reduced): ``fn`` folded over the values of each window.

    ``window`` is ``F.window`` or ``F.session_window`` over the column ``event_time``. ``value``
    is a struct, null for rows that don't count. ``fn`` must give the same result in any order.
    Each task first folds the rows of every ``piece_ms``, which must divide a window's size and
    not exceed a session's gap. State holds only these results until the watermark, ``delay``
    behind, closes the window, so it doesn't grow with the number of rows.
    """
    folded = fold_pieces(events.select(key, F.col(time_ms).alias("time_ms"), value.alias("value")), key=key, piece_ms=piece_ms, fn=fn)
    timed = folded.withColumn("event_time", epoch_ms_to_ts("time_ms")).withWatermark("event_time", delay)
    lists = timed.groupBy(key, window.alias("window")).agg(F.collect_list("value").alias("items"))
    lists = lists.select(key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "items")
    return reduce_lists(lists, column="items", fn=fn)


def faster(best: dict, row: dict) -> dict:
    """The faster reading; the earlier one if they are equal."""
    return max(best, row, key=lambda r: (r["speed"], -r["seq"]))


def start_speed_window_peak(spark: SparkSession, folders: StreamFolders, *,
                            fn: Callable[[dict, dict], dict] = faster, window: Column | None = None,
                            piece_ms: int = 5000, delay: str = "2 seconds", trigger: dict = DRAIN) -> StreamingQuery:
    """(vehicle_id, window_start, window_end, peak_speed, peak_seq): the reading that ``fn``
    keeps of each 10 s window, or of each ``window``, written once when the window closes."""
    valid = F.col("speed").isNotNull() & ~F.isnan("speed")
    peaks = window_reduce_stream(
        _speed(spark, folders), key="vehicle_id", time_ms="ts_ms", fn=fn, delay=delay, piece_ms=piece_ms,
        value=F.when(valid, F.struct("seq", "speed")),
        window=F.window("event_time", "10 seconds") if window is None else window)
    return _file_sink(peaks.select("vehicle_id", "window_start", "window_end", F.col("reduced.speed").alias("peak_speed"),
                                   F.col("reduced.seq").alias("peak_seq")), folders, trigger, "speed_window_peak")


def window_apply_stream(events: DataFrame, *, key: str, time_ms: str, values: list[str], window: Column,
                        fn: Callable[[tuple, tuple, Iterator[tuple]], tuple], result: str, delay: str) -> DataFrame:
    """(key, window_start_ms, window_end_ms) and the columns of ``result``, once for each window.

    ``fn(key, bounds, rows)`` is a whole-window function as ``operators.reduce.window_apply``
    takes it: it sees the ``values`` of all rows as tuples, in the order of their values. They
    are kept in state until the watermark, ``delay`` behind, closes the window, which is
    ``F.window`` or ``F.session_window`` over the column ``event_time``. Rows of an end of input
    only move the watermark.
    """
    timed = events.withColumn("event_time", epoch_ms_to_ts(time_ms)).withWatermark("event_time", delay)
    rows = timed.groupBy(key, window.alias("window")).agg(F.sort_array(F.collect_list(
        F.when(F.col(time_ms) < END_OF_INPUT_MS, F.struct(*values)))).alias("items"))
    rows = rows.select(key, F.unix_millis("window.start").alias("window_start_ms"), F.unix_millis("window.end").alias("window_end_ms"), "items")
    return apply_lists(rows, keys=[key], bounds=["window_start_ms", "window_end_ms"], column="items", fn=fn, result=result)


def _valid_speed(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Readings with a valid speed, and the end of input."""
    return _speed(spark, folders).where(f"(speed >= 0 and not isnan(speed)) or ts_ms >= {END_OF_INPUT_MS}")


def start_speed_window_braking(spark: SparkSession, folders: StreamFolders, *,
                               fn: Callable[[tuple, tuple, Iterator[tuple]], tuple] = lambda key, bounds, rows: braking(
                                   key, bounds, ((speed,) for _, _, speed in rows)),
                               result: str = BRAKING, delay: str = "2 seconds", trigger: dict = DRAIN) -> StreamingQuery:
    """(vehicle_id, window_start, window_end) and the columns of ``result`` per 10 s window, by a
    function that sees time, ``seq`` and speed of all the window's readings in order."""
    found = window_apply_stream(_valid_speed(spark, folders), key="vehicle_id", time_ms="ts_ms", values=["ts_ms", "seq", "speed"],
                                window=F.window("event_time", "10 seconds"), fn=fn, result=result, delay=delay)
    return _file_sink(found.select("vehicle_id", epoch_ms_to_ts("window_start_ms").alias("window_start"),
                                   epoch_ms_to_ts("window_end_ms").alias("window_end"), *found.columns[3:]),
                      folders, trigger, "speed_window_braking")


def start_trip_log(spark: SparkSession, folders: StreamFolders, *, gap: str = "5 seconds", delay: str = "2 seconds",
                   trigger: dict = DRAIN) -> StreamingQuery:
    """(vehicle_id, trip_start, trip_end, readings, distance_km), written once when a trip ends:
    when the watermark is a ``gap`` past its last reading."""
    readings = _valid_speed(spark, folders).where(f"vehicle_id is not null or ts_ms >= {END_OF_INPUT_MS}")
    found = window_apply_stream(readings, key="vehicle_id", time_ms="ts_ms", values=["ts_ms", "speed"],
                                window=F.session_window("event_time", gap), fn=trip, result=TRIP, delay=delay)
    return _file_sink(found.select("vehicle_id", epoch_ms_to_ts("start_ms").alias("trip_start"),
                                   epoch_ms_to_ts("end_ms").alias("trip_end"), "readings", "distance_km"),
                      folders, trigger, "trip_log")


def start_speed_maxima(spark: SparkSession, folders: StreamFolders, *, trigger: dict = DRAIN) -> StreamingQuery:
    """Upsert the maximum speed of every vehicle with new readings after each batch. An
    end-of-input row belongs to no vehicle."""
    readings = _speed(spark, folders).where(F.col("ts_ms").isNull() | (F.col("ts_ms") < END_OF_INPUT_MS))
    maxima = readings.groupBy("vehicle_id").agg(F.max(clean_speed()).alias("max_speed"))
    return _batch_sink(maxima, folders, trigger, "speed_monitor_maxima",
                       upsert_log(folders.output, ["vehicle_id"]), mode="update")


@dataclass(frozen=True)
class MonitorFolders:
    """The speed monitor's three outputs. Alerts and maxima share a checkpoint."""
    source: str
    root: str
    files_per_batch: int | None = None

    @property
    def averages(self) -> StreamFolders:
        return StreamFolders(self.source, f"{self.root}/averages", f"{self.root}/_ck_averages",
                             self.files_per_batch)

    @property
    def alerts(self) -> StreamFolders:
        return StreamFolders(self.source, f"{self.root}/alerts", f"{self.root}/_ck_alerts",
                             self.files_per_batch)

    @property
    def maxima(self) -> StreamFolders:
        return StreamFolders(self.source, f"{self.root}/maxima", f"{self.root}/_ck_maxima",
                             self.files_per_batch)


def start_speed_monitor(spark: SparkSession, folders: MonitorFolders, *, limit: float = 100.0,
                        trigger: dict = DRAIN) -> list[StreamingQuery]:
    """One speed stream into three outputs: window averages under a 2 s watermark, alerts above
    ``limit``, and each vehicle's maximum speed. Alerts and maxima come from one read of the
    stream; a batch that fails between them is run again and replaces what it had written."""
    averages = _file_sink(window_average_stream(_speed(spark, folders.averages)),
                          folders.averages, trigger, "speed_monitor_averages")
    note_maxima = cache(lambda: merged_log(folders.maxima.output, ["vehicle_id"], F.max))

    def write(batch: DataFrame, batch_id: int) -> None:
        readings = batch.where(f"ts_ms is null or ts_ms < {END_OF_INPUT_MS}").persist()
        try:
            write_batch(readings.where(over_limit("speed", limit)), folders.alerts.output, batch_id)
            note_maxima()(readings.groupBy("vehicle_id").agg(F.max(clean_speed()).alias("max_speed")), batch_id)
        finally:
            readings.unpersist()

    return [averages, _batch_sink(_speed(spark, folders.alerts), folders.alerts, trigger, "speed_monitor_alerts", write)]


def end_speed_monitor_input(spark: SparkSession, folders: MonitorFolders) -> None:
    end_input(spark, folders.averages, "speed_events", "ts_ms")


def read_speed_maxima(spark: SparkSession, folders: MonitorFolders) -> DataFrame:
    """(vehicle_id, max_speed) as the monitor has it so far."""
    return read_merged(spark, folders.maxima.output, ["vehicle_id"], F.max, "vehicle_id string, max_speed double")


def read_speed_monitor(spark: SparkSession, folders: MonitorFolders) -> DataFrame:
    """Alerts and averages as one table of 'alert' and 'average' rows."""
    avg = spark.read.parquet(folders.averages.output).select(
        F.lit("average").alias("kind"), F.lit(None).cast("long").alias("seq"), "vehicle_id",
        "window_start", "window_end", "avg_speed", F.lit(None).cast("double").alias("speed"))
    alerts = read_batches(spark, folders.alerts.output, "seq long, vehicle_id string, ts_ms long, speed double").select(
        F.lit("alert").alias("kind"), "seq", "vehicle_id",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        F.lit(None).cast("double").alias("avg_speed"), "speed")
    return avg.unionByName(alerts)


def _hits(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_stream(spark, folders.source, SCHEMAS["user_hits"],
                       max_files_per_trigger=folders.files_per_batch)


def start_late_window_sum(spark: SparkSession, folders: StreamFolders, *,
                          window: str = "3 seconds", delay: str = "2 seconds",
                          label: str = "With Watermark", trigger: dict = DRAIN) -> StreamingQuery:
    """Labelled per-user window sums over out-of-order hits, each window emitted once."""
    timed = _hits(spark, folders).withColumn("event_time", epoch_ms_to_ts("ts_ms")).withWatermark(
        "event_time", delay)
    agg = timed.groupBy("user", F.window("event_time", window)).agg(
        F.sum(F.col("n").cast("long")).alias("total"), F.count(F.lit(1)).alias("events"))
    out = agg.select(F.lit(label).alias("label"), "user",
                     F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), "total", "events")
    return _file_sink(out, folders, trigger, "late_window_sum")


def start_corrected_window_sum(spark: SparkSession, folders: StreamFolders, *, size_ms: int = 3000,
                               delay_ms: int = 2000, trigger: dict = DRAIN) -> StreamingQuery:
    """Per-user window sums that late hits correct; see ``rivulet.streaming.corrections``, whose
    functions read the result."""
    return _batch_sink(_hits(spark, folders), folders, trigger, "corrected_window_sum",
                       corrected_sums_writer(folders.output, size_ms=size_ms, delay_ms=delay_ms))


def start_session_totals(spark: SparkSession, folders: StreamFolders, *, gap: str = "5 seconds",
                         delay: str = "1 second", trigger: dict = DRAIN) -> StreamingQuery:
    """Per-user session sums; sessions merge across batches and are emitted once closed."""
    timed = _hits(spark, folders).withColumn("event_time", epoch_ms_to_ts("ts_ms")).withWatermark(
        "event_time", delay)
    agg = timed.groupBy("user", F.session_window("event_time", gap)).agg(
        F.sum(F.col("n").cast("long")).alias("total"), F.count(F.lit(1)).alias("events"))
    out = agg.select("user", F.col("session_window.start").alias("session_start"),
                     F.col("session_window.end").alias("session_end"), "total", "events")
    return _file_sink(out, folders, trigger, "session_totals")


def start_speed_session_average(spark: SparkSession, folders: StreamFolders, *,
                                gap: str = "5 seconds", delay: str = "2 seconds",
                                trigger: dict = DRAIN) -> StreamingQuery:
    """Per-vehicle trips (readings less than ``gap`` apart) with their reading count and
    average speed, each emitted once when the watermark closes it."""
    timed = _speed(spark, folders).withColumn("event_time", epoch_ms_to_ts("ts_ms")).withWatermark(
        "event_time", delay)
    agg = timed.groupBy("vehicle_id", F.session_window("event_time", gap)).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))
    out = agg.select("vehicle_id", F.col("session_window.start").alias("session_start"),
                     F.col("session_window.end").alias("session_end"), "readings", "avg_speed")
    return _file_sink(out, folders, trigger, "speed_session_average")


RECORD_NAME = ["topic", "partition", "offset"]


def start_topic_uppercase(spark: SparkSession, folders: StreamFolders, *,
                          kafka_options: dict | None = None,
                          trigger: dict = DRAIN) -> StreamingQuery:
    """One upper-cased row per distinct record, however late it or a copy of it arrives.

    A record is known by its topic, partition and offset. Each batch leaves out those in the
    ranges of offsets that earlier batches have handled, without a look at what they wrote. A
    retried batch ignores its own earlier attempt and replaces it. Read the result with
    ``read_topic_uppercase``. Records come from ``folders.source``, or from Kafka when
    ``kafka_options`` is given."""
    records = read_topic_records(spark, folders.source, kafka_options=kafka_options,
                                 max_files_per_trigger=folders.files_per_batch)
    out = records.select(*RECORD_NAME, upper_text(decode_utf8("value")).alias("value"))

    handled = f"{folders.checkpoint}/_offsets"
    note = upsert_log(handled, offsets.KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = carried_before(batch.sparkSession, handled, offsets.KEYS, offsets.RANGES, batch_id)
        fresh = offsets.unseen(offsets.with_block(batch.dropDuplicates(RECORD_NAME)), seen).persist()
        try:
            write_batch(fresh.drop("block"), folders.output, batch_id)
            note(offsets.with_offsets(seen, fresh), batch_id)
        finally:
            fresh.unpersist()

    return _batch_sink(out, folders, trigger, "topic_uppercase", write)


def read_topic_uppercase(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``start_topic_uppercase`` has written."""
    return read_batches(spark, path, "topic string, partition int, offset long, value string")


def start_latest_values(spark: SparkSession, folders: StreamFolders, *, kafka_options: dict | None = None,
                        trigger: dict = DRAIN, snapshot_every: int = 50) -> StreamingQuery:
    """Keep a table of the newest record of every topic and key, by time, then partition, then
    offset, whatever the order in which records arrive. Read it with ``read_latest_values``."""
    records = read_topic_records(spark, folders.source, kafka_options=kafka_options,
                                 max_files_per_trigger=folders.files_per_batch).where("key is not null")
    latest = records.groupBy("topic", "key").agg(F.max(F.struct("ts", "partition", "offset", "value")).alias("latest"))
    return _batch_sink(latest.select("topic", "key", "latest.*"), folders, trigger, "latest_values",
                       upsert_log(folders.output, ["topic", "key"], snapshot_every), mode="update")


def read_latest_values(spark: SparkSession, path: str) -> DataFrame:
    """(topic, key, partition, offset, ts, value) of every key that has a value. A key whose
    newest record has none is deleted."""
    schema = "topic string, key binary, ts timestamp, partition int, offset long, value binary"
    return read_upserted(spark, path, ["topic", "key"], schema=schema).where("value is not null").select(
        "topic", "key", "partition", "offset", "ts", "value")


def start_followup_timers(spark: SparkSession, folders: StreamFolders, *, delay_ms: int = 5000,
                          trigger: dict | None = None) -> StreamingQuery:
    """Registrations per arriving key and processing-time follow-ups ``delay_ms`` later.
    Timers fire at micro-batch boundaries, so this job needs a running trigger."""
    use_rocksdb_state(spark)
    arrivals = read_stream(spark, folders.source, SCHEMAS["key_arrivals"],
                           max_files_per_trigger=folders.files_per_batch)
    events = arrivals.groupBy("key").transformWithState(
        FollowupTimers(delay_ms),
        "kind string, key string, event_ts_ms long, message string", "Append", "ProcessingTime")
    out = events.select("kind", "key", epoch_ms_to_ts("event_ts_ms").alias("event_ts"), "message")
    return _file_sink(out, folders, trigger or {"processingTime": "1 second"}, "followup_timers")


def start_keyed_process(spark: SparkSession, folders: StreamFolders, table: str, key: str,
                        processor, output_schema: str, *, time_mode: str = "None",
                        trigger: dict = DRAIN, prepare=None, order: str | None = None) -> StreamingQuery:
    """Run a caller's ``StatefulProcessor`` over the stream of ``table`` rows grouped by
    ``key``. It takes and returns plain rows, as in ``transformWithState``; those it returns
    (``output_schema``) go to the output folder. ``prepare`` may derive columns from the rows
    first (for example epoch ms from a timestamp). With ``order``, a key's rows in a micro-batch
    come sorted by that column, except in event time, where they come as Spark hands them over."""
    use_rocksdb_state(spark)
    rows = read_stream(spark, folders.source, SCHEMAS[table],
                       max_files_per_trigger=folders.files_per_batch)
    if prepare is not None:
        rows = prepare(rows)
    if time_mode.lower() == "eventtime":
        out = rows.groupBy(key).transformWithState(processor, output_schema, "Append", time_mode)
    else:
        out = process_packed(rows, key, processor, output_schema, time_mode, order)
    return _file_sink(out, folders, trigger, f"keyed_process_{table}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a draining query has worked through its input, however long that takes."""
    query.awaitTermination()
