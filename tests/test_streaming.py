"""Streaming jobs on small arrival batches built by the tests, with fixed batch
boundaries: state across batches, late data, end of input, restarts and retries."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from rivulet.operators.reduce import fold_pieces
from rivulet.plans.speed import speed_window_braking
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming import jobs, packed
from rivulet.streaming.carried import carried_before, running_writer
from rivulet.streaming.corrections import late_hit_count, read_corrected_sums, read_late_hits
from rivulet.streaming.jobs import MonitorFolders, StreamFolders, run_to_end
from rivulet.streaming.offsets import RANGES, unseen, with_block, with_offsets
from rivulet.streaming.sinks import merged_log, read_batches, read_merged, read_upserted, upsert_log, write_batch

MARCH = 1_772_409_600_000  # 2026-03-02 in epoch milliseconds


def _ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _folders(scratch: str) -> StreamFolders:
    return StreamFolders(f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)


def _arrive(spark, folder: str, table: str, rows) -> None:
    """One arrival batch: the rows as one new file in the watched folder."""
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.01)


def _run(start) -> None:
    queries = start()
    for q in queries if isinstance(queries, list) else [queries]:
        run_to_end(q)


def _window_sums(spark, f: StreamFolders):
    return sorted((r["user"], r["window_start"], r["total"])
                  for r in spark.read.parquet(f.output).collect())


def test_late_row_is_kept_when_it_arrives_before_the_watermark_passes(spark, scratch):
    f = _folders(scratch)
    for row in [(1, "ann", 10_000, 4), (2, "bob", 10_500, 1), (3, "ann", 12_500, 2), (4, "bob", 11_000, 3)]:
        _arrive(spark, f.source, "user_hits", [row])
    jobs.end_input(spark, f, "user_hits", "ts_ms")
    _run(lambda: jobs.start_late_window_sum(spark, f))
    assert _window_sums(spark, f) == [("ann", _ts(9000), 4), ("ann", _ts(12_000), 2), ("bob", _ts(9000), 4)]
    labels = {r["label"] for r in spark.read.parquet(f.output).collect()}
    assert labels == {"With Watermark"}


def test_late_row_is_dropped_once_the_watermark_passed_its_window(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_hits", [(1, "bob", 10_500, 1), (2, "ann", 15_000, 1)])
    _arrive(spark, f.source, "user_hits", [(3, "cid", 15_500, 2)])
    _arrive(spark, f.source, "user_hits", [(4, "bob", 11_000, 3)])
    jobs.end_input(spark, f, "user_hits", "ts_ms")
    _run(lambda: jobs.start_late_window_sum(spark, f))
    assert _window_sums(spark, f) == [("ann", _ts(15_000), 1), ("bob", _ts(9000), 1), ("cid", _ts(15_000), 2)]


def test_a_row_behind_the_watermark_counts_while_its_window_is_open(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_hits", [(1, "a", 7000, 1)])
    _arrive(spark, f.source, "user_hits", [(2, "a", 7001, 1)])
    _arrive(spark, f.source, "user_hits", [(3, "b", 3100, 1)])
    jobs.end_input(spark, f, "user_hits", "ts_ms")
    _run(lambda: jobs.start_late_window_sum(spark, f))
    assert _window_sums(spark, f) == [("a", _ts(6000), 2), ("b", _ts(3000), 1)]


def test_without_end_of_input_only_closed_windows_are_emitted(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_hits", [(1, "bob", 10_500, 1), (2, "ann", 15_000, 1)])
    _run(lambda: jobs.start_late_window_sum(spark, f))
    assert _window_sums(spark, f) == [("bob", _ts(9000), 1)]
    jobs.end_input(spark, f, "user_hits", "ts_ms")
    _run(lambda: jobs.start_late_window_sum(spark, f))
    assert _window_sums(spark, f) == [("ann", _ts(15_000), 1), ("bob", _ts(9000), 1)]


def test_sessions_merge_across_batches(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_hits", [(1, "v", 1000, 1), (2, "v", 6500, 1)])
    _arrive(spark, f.source, "user_hits", [(3, "v", 5800, 1)])
    jobs.end_input(spark, f, "user_hits", "ts_ms")
    _run(lambda: jobs.start_session_totals(spark, f))
    got = [(r["session_start"], r["session_end"], r["total"], r["events"])
           for r in spark.read.parquet(f.output).collect()]
    assert got == [(_ts(1000), _ts(11500), 3, 3)]


def test_running_totals_carry_across_a_restart(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_amounts", [(1, "user1", 5), (2, "user2", 3)])
    _run(lambda: jobs.start_user_running_total(spark, f))
    _arrive(spark, f.source, "user_amounts", [(4, "user2", 4), (3, "user1", 2), (5, None, None)])
    _run(lambda: jobs.start_user_running_total(spark, f))
    got = sorted((r["seq"], r["total"], r["message"]) for r in spark.read.parquet(f.output).collect())
    assert got == [(1, 5, "User: user1, Total: 5"), (2, 3, "User: user2, Total: 3"),
                   (3, 7, "User: user1, Total: 7"), (4, 7, "User: user2, Total: 7"),
                   (5, 0, "User: null, Total: 0")]


def test_a_callers_function_keeps_rows_across_a_restart(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_amounts", [(1, "a", None), (2, "a", -5), (3, None, 7)])
    _run(lambda: jobs.start_user_record_amount(spark, f))
    _arrive(spark, f.source, "user_amounts", [(5, "a", -5), (4, "a", None), (6, "b", None)])
    _arrive(spark, f.source, "user_amounts", [(7, "a", 2), (8, None, 7), (9, "b", 0)])
    _run(lambda: jobs.start_user_record_amount(spark, f))
    got = sorted((r["seq"], r["user"], r["record_amount"], r["record_seq"]) for r in read_batches(spark, f.output).collect())
    assert got == [(1, "a", None, None), (2, "a", -5, 2), (3, None, 7, 3), (4, "a", -5, 2), (5, "a", -5, 2),
                   (6, "b", None, None), (7, "a", 2, 7), (8, None, 7, 3), (9, "b", 0, 9)]


def test_a_callers_function_reduces_windows_and_sessions_once(spark, scratch):
    rows = [(1, "a", 1000, 80.0), (2, "a", 2500, 90.0), (3, "a", 2000, 90.0), (4, "a", 10_000, 50.0),
            (5, "b", 500, None), (6, "a", 8000, 95.0)]
    for name, window, want in [("tumbling", None, [(0, 95.0, 6), (10_000, 50.0, 4)]),
                               ("sessions", F.session_window("event_time", "5 seconds"), [(1000, 90.0, 2), (8000, 95.0, 6)])]:
        f = _folders(f"{scratch}/{name}")
        _arrive(spark, f.source, "speed_events", rows[:2])
        _run(lambda: jobs.start_speed_window_peak(spark, f, window=window))
        _arrive(spark, f.source, "speed_events", rows[2:])
        jobs.end_input(spark, f, "speed_events", "ts_ms")
        _run(lambda: jobs.start_speed_window_peak(spark, f, window=window))
        got = spark.read.parquet(f.output).select("window_start", "peak_speed", "peak_seq").collect()
        assert sorted(map(tuple, got)) == [(_ts(a), b, c) for a, b, c in want]


def test_running_max_carries_across_batches(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "speed_events", [(1, "B2", 1, 120.0), (2, "B2", 2, float("nan"))])
    _arrive(spark, f.source, "speed_events", [(3, "B2", 3, 90.0), (4, None, 4, None)])
    _run(lambda: jobs.start_speed_running_max(spark, f))
    got = sorted((r["seq"], r["max_speed"]) for r in spark.read.parquet(f.output).collect())
    assert got == [(1, 120.0), (2, 120.0), (3, 120.0), (4, None)]


def test_global_running_sum_survives_a_retried_batch(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_amounts", [(1, "a", 1), (2, "b", 2)])
    _arrive(spark, f.source, "user_amounts", [(3, "a", None), (4, "c", 2147483647)])
    _run(lambda: jobs.start_global_running_sum(spark, f))
    # Forget that the last batch committed, as after a crash between its write and its
    # commit; the restart runs that batch again.
    commits = os.path.join(f.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _arrive(spark, f.source, "user_amounts", [(5, "a", 1)])
    _run(lambda: jobs.start_global_running_sum(spark, f))
    got = sorted((r["seq"], r["running_sum"]) for r in read_batches(spark, f.output).collect())
    assert got == [(1, 1), (2, 3), (3, 3), (4, 2147483650), (5, 2147483651)]


def test_upserted_word_counts_replace_each_changed_word(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "text_lines", [(1, "f", 1, "a b a"), (2, "f", 2, "")])
    _run(lambda: jobs.start_word_count_totals(spark, f))
    _arrive(spark, f.source, "text_lines", [(3, "f", 3, "b c"), (4, "f", 4, None)])
    _run(lambda: jobs.start_word_count_totals(spark, f))
    got = sorted((r["word"], r["count"]) for r in read_upserted(spark, f.output, ["word"]).collect())
    assert got == [("", 1), ("a", 2), ("b", 2), ("c", 1)]


def test_running_word_occurrences_are_numbered_across_batches(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "text_lines", [(1, "f", 1, "red fox"), (2, "f", 2, "red hen")])
    _run(lambda: jobs.start_running_word_count(spark, f, words="whitespace"))
    _arrive(spark, f.source, "text_lines", [(3, "f", 3, "red red"), (4, "f", 4, "café x")])
    _run(lambda: jobs.start_running_word_count(spark, f, words="ascii"))
    got = sorted((r["word"], r["count"]) for r in spark.read.parquet(f.output).collect())
    assert got == sorted([("caf", 1), ("fox", 1), ("red", 1), ("red", 2), ("red", 3),
                          ("red", 4), ("hen", 1), ("x", 1)])


def test_restart_with_a_file_sink_gives_each_window_once(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "user_hits", [(1, "a", 1000, 1)])
    _run(lambda: jobs.start_late_window_sum(spark, f))
    _arrive(spark, f.source, "user_hits", [(2, "a", 2000, 2)])
    jobs.end_input(spark, f, "user_hits", "ts_ms")
    _run(lambda: jobs.start_late_window_sum(spark, f))
    _run(lambda: jobs.start_late_window_sum(spark, f))
    assert _window_sums(spark, f) == [("a", _ts(0), 3)]


def test_speed_monitor_feeds_averages_and_alerts(spark, scratch):
    f = MonitorFolders(f"{scratch}/in", f"{scratch}/monitor")
    _arrive(spark, f.source, "speed_events", [(1, "K7", MARCH + 1000, 101.5), (2, "M3", MARCH + 2000, 40.0)])
    _run(lambda: jobs.start_speed_monitor(spark, f))
    _arrive(spark, f.source, "speed_events", [(3, "M3", MARCH + 8000, 60.0), (4, "K7", MARCH + 25_000, 100.0),
                                              (5, "K7", MARCH + 26_000, 130.0)])
    jobs.end_speed_monitor_input(spark, f)
    _run(lambda: jobs.start_speed_monitor(spark, f))
    got = sorted((r["kind"], r["vehicle_id"], r["seq"], r["avg_speed"], r["speed"])
                 for r in jobs.read_speed_monitor(spark, f).collect())
    assert got == [("alert", "K7", 1, None, 101.5), ("alert", "K7", 5, None, 130.0),
                   ("average", "K7", None, 101.5, None), ("average", "K7", None, 115.0, None),
                   ("average", "M3", None, 50.0, None)]
    maxima = {r["vehicle_id"]: r["max_speed"] for r in jobs.read_speed_maxima(spark, f).collect()}
    assert maxima == {"K7": 130.0, "M3": 60.0}


def test_running_totals_stay_exact_with_a_dominant_user_and_a_retried_batch(spark, scratch):
    f = _folders(scratch)
    big = 2**31 - 1
    first = [(i, "hot" if i % 10 else None, big if i % 3 else None) for i in range(1, 200)]
    second = [(i, "hot", 1) for i in range(200, 300)]
    _arrive(spark, f.source, "user_amounts", first)
    _arrive(spark, f.source, "user_amounts", second)
    _run(lambda: jobs.start_user_running_total(spark, f))
    # As after a crash between a batch's write and its commit: the restart runs it again.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(f.checkpoint, "commits", name))
    _run(lambda: jobs.start_user_running_total(spark, f))
    totals, want = {}, []
    for seq, user, amount in first + second:
        totals[user] = totals.get(user, 0) + (amount or 0)
        want.append((seq, totals[user]))
    assert sorted((r["seq"], r["total"]) for r in read_batches(spark, f.output).collect()) == want


def test_topic_copies_give_one_row_per_record(spark, scratch):
    f = _folders(scratch)
    t = dt.datetime(2026, 3, 2)
    # A made-up record whose payload ends in a deliberately invalid byte.
    rec = ("lines.raw", 0, 7, t, None, bytearray(b"stra\xc3\x9fe \xff"))
    _arrive(spark, f.source, "topic_records", [rec, ("alerts.raw", 1, 1, t, None, None)])
    _arrive(spark, f.source, "topic_records", [rec])
    _run(lambda: jobs.start_topic_uppercase(spark, f))
    got = sorted((r["topic"], r["offset"], r["value"]) for r in jobs.read_topic_uppercase(spark, f.output).collect())
    assert got == [("alerts.raw", 1, None), ("lines.raw", 7, "STRASSE �")]


def test_a_lagging_partition_loses_nothing_and_late_copies_add_nothing(spark, scratch):
    f, start = _folders(scratch), dt.datetime(2026, 3, 2)
    rec = lambda part, offset, hours: ("lines.raw", part, offset, start + dt.timedelta(hours=hours), None, bytearray(b"x"))
    _arrive(spark, f.source, "topic_records", [rec(0, 1, 90), rec(0, 3_000_000, 91)])
    _arrive(spark, f.source, "topic_records", [rec(0, 2, 95)])
    _run(lambda: jobs.start_topic_uppercase(spark, f))
    _arrive(spark, f.source, "topic_records", [rec(1, 1, 0), rec(0, 1, 90)])
    _arrive(spark, f.source, "topic_records", [rec(1, 1, 0), rec(0, 3_000_000, 91)])
    _run(lambda: jobs.start_topic_uppercase(spark, f))
    got = sorted((r["partition"], r["offset"]) for r in jobs.read_topic_uppercase(spark, f.output).collect())
    assert got == [(0, 1), (0, 2), (0, 3_000_000), (1, 1)]


def test_processing_time_timers_fire_after_the_delay(spark, scratch):
    f = _folders(scratch)
    q = jobs.start_followup_timers(spark, f, delay_ms=2000, trigger={"processingTime": "500 milliseconds"})
    try:
        t = dt.datetime(2026, 3, 2)
        _arrive(spark, f.source, "key_arrivals", [(1, "a", t), (2, "a", t), (3, "b", t)])
        deadline = time.time() + 60
        while time.time() < deadline and not any(p["numInputRows"] for p in q.recentProgress):
            time.sleep(0.2)
        time.sleep(1.0)
        _arrive(spark, f.source, "key_arrivals", [(4, "a", t)])
        while time.time() < deadline:
            if sum(p["numInputRows"] for p in q.recentProgress) >= 4:
                break
            time.sleep(0.2)
        time.sleep(5)
    finally:
        q.stop()
    got = [(r["kind"], r["key"]) for r in spark.read.parquet(f.output).collect()]
    assert sorted(k for kind, k in got if kind == "registered") == ["a", "a", "a", "b"]
    assert sorted(k for kind, k in got if kind == "triggered") == ["a", "a", "b"]


def _stream_rows(spark, scratch: str, df, name: str) -> list:
    out, ck = f"{scratch}/{name}_out", f"{scratch}/{name}_ck"
    q = (df.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    run_to_end(q)
    return sorted(tuple(r) for r in spark.read.parquet(out).collect())


def test_running_operators_give_the_same_rows_on_tables_and_streams(spark, scratch):
    from rivulet.operators.running import running_maximum, running_total
    from rivulet.sources.streams import read_stream
    rows1 = [(1, "u", 5), (2, "v", None), (3, "u", -2)]
    rows2 = [(5, None, 4), (4, "u", 2147483647), (6, "v", 1)]
    src = f"{scratch}/in"
    _arrive(spark, src, "user_amounts", rows1)
    _arrive(spark, src, "user_amounts", rows2)
    stream = read_stream(spark, src, SCHEMAS["user_amounts"])
    table = spark.read.schema(SCHEMAS["user_amounts"]).parquet(src)
    for op, name in ((running_total, "total"), (running_maximum, "maximum")):
        streamed = _stream_rows(spark, scratch, op(stream, key="user", order="seq",
                                                   value="amount"), name)
        batch = sorted(tuple(r) for r in op(table, key="user", order="seq",
                                            value="amount").collect())
        assert streamed == batch
    assert sorted(tuple(r) for r in running_total(
        table, key="user", order="seq", value="amount").collect()) == [
        (1, "u", 5), (2, "v", 0), (3, "u", 3), (4, "u", 2147483650), (5, None, 4), (6, "v", 1)]


def test_text_lines_read_as_a_text_stream(spark, scratch):
    f = _folders(scratch)
    os.makedirs(f.source)
    with open(os.path.join(f.source, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("green tea\r\ngreen oak\n\nit's\n")
    _run(lambda: jobs.start_running_word_count(spark, f, words="whitespace", fmt="text"))
    got = sorted((r["word"], r["count"]) for r in spark.read.parquet(f.output).collect())
    assert got == sorted([("", 1), ("tea", 1), ("green", 1), ("green", 2), ("it's", 1),
                          ("oak", 1)])


def test_line_length_and_prefix_filter_run_on_streams(spark, scratch):
    from rivulet.plans.text import line_lengths, upper_prefix
    from rivulet.sources.streams import read_stream
    src = f"{scratch}/in"
    _arrive(spark, src, "text_lines", [(1, "f", 1, "fine a😀"), (2, "f", 2, " Fx"),
                                       (3, "f", 3, None), (4, "f", 4, "ßf")])
    lines = read_stream(spark, src, SCHEMAS["text_lines"])
    assert _stream_rows(spark, scratch, line_lengths(lines), "len") == [
        (1, 8), (2, 3), (3, None), (4, 2)]
    assert _stream_rows(spark, scratch, upper_prefix(lines), "upper") == [(1, "FINE A😀")]


def test_upsert_snapshots_give_the_same_table(spark, scratch):
    f = _folders(scratch)
    batches = [[(1, "a", 5), (2, None, 1)], [(3, "a", None), (4, "b", 2)],
               [(5, "b", 3)], [(6, None, None), (7, "c", 1)], [(8, "a", -5)]]
    for rows in batches:
        _arrive(spark, f.source, "user_amounts", rows)
    _run(lambda: jobs.start_user_amount_totals(spark, f, snapshot_every=2))
    got = sorted((r["user"] or "", r["total"], r["row_count"])
                 for r in read_upserted(spark, f.output, ["user"]).collect())
    assert got == [("", 1, 2), ("a", 0, 3), ("b", 5, 2), ("c", 1, 1)]
    assert os.path.isdir(os.path.join(f.output, "_snapshots", "upto=3"))


def test_occurrence_numbers_are_generated_in_chunks_without_gaps(spark):
    from rivulet.streaming.carried import NUMBER_CHUNK, number_rows
    ranges = spark.createDataFrame([("w", 1, 3 * NUMBER_CHUNK + 5), ("v", 7, 1)],
                                   "word string, first long, added long")
    got = {}
    for r in number_rows(ranges).collect():
        got.setdefault(r["word"], []).append(r["count"])
    assert sorted(got["w"]) == list(range(1, 3 * NUMBER_CHUNK + 6))
    assert got["v"] == [7]


def test_word_counts_accept_any_stream_of_lines(spark, scratch):
    from rivulet.sources.streams import read_stream
    src = f"{scratch}/feed"
    _arrive(spark, src, "text_lines", [(1, "f", 1, "to be or"), (2, "f", 2, "not to be")])
    feed = read_stream(spark, src, SCHEMAS["text_lines"]).select("line_id", "value")
    f = _folders(scratch)
    _run(lambda: jobs.start_running_word_count(spark, f, lines=feed))
    got = sorted((r["word"], r["count"]) for r in spark.read.parquet(f.output).collect())
    assert got == [("be", 1), ("be", 2), ("not", 1), ("or", 1), ("to", 1), ("to", 2)]


def test_running_word_positions_on_a_stream_equal_the_table_form(spark, scratch):
    from rivulet.operators.tokens import whitespace_tokens
    from rivulet.plans.text import running_word_counts
    f = _folders(scratch)
    first = [(1, "f", 1, "a b a"), (2, "f", 2, " a"), (3, "f", 3, "")]
    second = [(4, "f", 4, "b  a\tb"), (5, "f", 5, None), (6, "f", 6, "   ")]
    _arrive(spark, f.source, "text_lines", first)
    _run(lambda: jobs.start_running_word_positions(spark, f))
    _arrive(spark, f.source, "text_lines", second)
    _run(lambda: jobs.start_running_word_positions(spark, f))
    got = sorted(tuple(r) for r in spark.read.parquet(f.output).select(
        "line_id", "position", "word", "count").collect())
    table = spark.createDataFrame(first + second, SCHEMAS["text_lines"])
    tokens = whitespace_tokens(table, keep=["line_id"], out="word")
    want = sorted(tuple(r) for r in running_word_counts(tokens).select(
        "line_id", "position", "word", "count").collect())
    assert got == want
    assert ("a", 4) in {(w, c) for _, _, w, c in got}


def test_whole_windows_of_a_stream_equal_the_batch_form_across_a_restart(spark, scratch):
    f = _folders(scratch)
    batches = [[(1, "a", 1000, 50.0), (2, "a", 3000, 20.0), (3, "b", 2000, None), (4, None, 2500, 7.0)],
               [(5, "a", 2000, 80.0), (6, "b", 2100, float("nan")), (7, "a", 9000, 10.0), (8, "b", 9500, -1.0)],
               [(9, "a", 11_000, 30.0), (10, "b", 9000, 40.0), (11, "a", None, 5.0), (12, "a", 3000, 30.0)]]
    for batch in batches:
        _arrive(spark, f.source, "speed_events", batch)
        _run(lambda: jobs.start_speed_window_braking(spark, f))
    jobs.end_input(spark, f, "speed_events", "ts_ms")
    _run(lambda: jobs.start_speed_window_braking(spark, f))
    got = sorted(spark.read.parquet(f.output).collect(), key=str)
    spark.createDataFrame([x for b in batches for x in b], SCHEMAS["speed_events"]).write.parquet(f"{scratch}/speed_events.parquet")
    assert got == sorted(speed_window_braking(spark, scratch).collect(), key=str) and len(got) == 4


def test_trips_are_logged_once_when_they_end(spark, scratch):
    f = _folders(scratch)
    _arrive(spark, f.source, "speed_events", [(1, "a", 10_000, 36.0), (2, "a", 15_000, 72.0), (3, "b", 12_000, 5.0), (4, None, 12_000, 5.0)])
    _run(lambda: jobs.start_trip_log(spark, f))
    _arrive(spark, f.source, "speed_events", [(5, "a", 15_000, 10.0), (6, "a", 20_001, 9.0), (7, "b", 14_000, -1.0), (8, "a", 17_500, None)])
    _run(lambda: jobs.start_trip_log(spark, f))
    _arrive(spark, f.source, "speed_events", [(9, "c", 40_000, 3.0)])
    _run(lambda: jobs.start_trip_log(spark, f))
    early = spark.read.parquet(f.output).count()
    jobs.end_input(spark, f, "speed_events", "ts_ms")
    _run(lambda: jobs.start_trip_log(spark, f))
    got = sorted(tuple(r) for r in spark.read.parquet(f.output).collect())
    assert early == 3 and got == [
        ("a", _ts(10_000), _ts(15_000), 2, 0.05), ("a", _ts(20_001), _ts(20_001), 1, 0.0),
        ("b", _ts(12_000), _ts(12_000), 1, 0.0), ("c", _ts(40_000), _ts(40_000), 1, 0.0)]


def test_late_hits_are_counted_and_correct_their_windows(spark, scratch):
    f = _folders(scratch)
    batches = [[(1, "a", 1000, 1), (2, "a", 7000, 2), (3, None, 2000, None)], [(4, "a", 2000, 10), (5, "b", 500, 7), (6, "a", 3500, 4)],
               [(7, "a", 8000, 5), (8, "a", None, 9), (9, "a", 2999, None)]]
    for batch in batches:
        _arrive(spark, f.source, "user_hits", batch)
        _run(lambda: jobs.start_corrected_window_sum(spark, f))
    jobs.end_input(spark, f, "user_hits", "ts_ms")
    _run(lambda: jobs.start_corrected_window_sum(spark, f))
    sums = {(r.user, r.window_start): (r.total, r.events, r.late_events) for r in read_corrected_sums(spark, f.output, size_ms=3000).collect()}
    assert sums == {("a", _ts(0)): (11, 3, 2), ("a", _ts(3000)): (4, 1, 0), ("a", _ts(6000)): (7, 2, 0),
                    ("b", _ts(0)): (7, 1, 1), (None, _ts(0)): (None, 1, 0)}
    assert sorted(r.seq for r in read_late_hits(spark, f.output).collect()) == [4, 5, 9]
    assert late_hit_count(spark, f.output) == 3


def test_latest_values_follow_the_records_not_their_arrival(spark, scratch):
    f = _folders(scratch)

    def record(offset, second, key, value, topic="t"):
        return (topic, 0, offset, _ts(second * 1000), key, value)

    for batch in [[record(1, 1, b"a", b"old"), record(2, 2, b"b", b"x"), record(3, 3, None, b"no key"), record(1, 1, b"a", b"other", "u")],
                  [record(5, 5, b"a", None), record(6, 6, b"b", b""), record(7, 7, b"", b"empty key")],
                  [record(4, 4, b"a", b"late"), record(2, 2, b"b", b"x"), record(8, 8, b"c", None)],
                  [record(9, 9, b"c", b"back")]]:
        _arrive(spark, f.source, "topic_records", batch)
        _run(lambda: jobs.start_latest_values(spark, f, snapshot_every=2))
    got = {(r.topic, bytes(r.key)): (r.offset, bytes(r.value)) for r in jobs.read_latest_values(spark, f.output).collect()}
    assert got == {("t", b"b"): (6, b""), ("t", b""): (7, b"empty key"), ("t", b"c"): (9, b"back"), ("u", b"a"): (1, b"other")}


def test_a_failure_between_two_outputs_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    f = MonitorFolders(f"{scratch}/in", f"{scratch}/monitor")
    _arrive(spark, f.source, "speed_events", [(1, "K7", MARCH, 101.5), (2, "M3", MARCH, 40.0)])
    _run(lambda: jobs.start_speed_monitor(spark, f))
    _arrive(spark, f.source, "speed_events", [(3, "M3", MARCH, 140.0), (4, "K7", MARCH, 90.0)])

    def broken(*args):
        raise OSError("made up: the second output can't be written")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "merged_log", broken)
        with pytest.raises(StreamingQueryException):
            _run(lambda: jobs.start_speed_monitor(spark, f)[::-1])
        # The other output's query may still be draining.
        for query in spark.streams.active:
            run_to_end(query)
    _run(lambda: jobs.start_speed_monitor(spark, f))
    alerts = jobs.read_speed_monitor(spark, f).where("kind = 'alert'").collect()
    assert sorted(r.seq for r in alerts) == [1, 3]
    assert {r.vehicle_id: r.max_speed for r in jobs.read_speed_maxima(spark, f).collect()} == {"K7": 101.5, "M3": 140.0}


def test_merged_logs_keep_their_values_in_snapshots(spark, scratch):
    for batch_id, value in enumerate([5, 9, 2, 1]):
        own = spark.createDataFrame([("a", value), (f"k{batch_id}", value)], "key string, value int")
        merged_log(f"{scratch}/log", ["key"], F.max, snapshot_every=2)(own, batch_id)
    got = {r.key: r.value for r in read_merged(spark, f"{scratch}/log", ["key"], F.max, "key string, value int").collect()}
    assert got == {"a": 9, "k0": 5, "k1": 9, "k2": 2, "k3": 1}


def test_offsets_become_few_ranges(spark):
    def records(*offsets):
        return with_block(spark.createDataFrame([("t", 0, x) for x in offsets], "topic string, partition int, offset long"))

    def ranges(seen):
        return sorted((r.block, sorted(tuple(x) for x in r.ranges)) for r in seen.collect())

    seen = with_offsets(spark.createDataFrame([], RANGES), records(*range(10), 12, 13, 70_000))
    assert ranges(seen) == [(0, [(0, 9), (12, 13)]), (1, [(70_000, 70_000)])]
    batch = records(3, 10, 11, 13, 20, 70_000)
    fresh = unseen(batch, seen)
    assert sorted(r.offset for r in fresh.collect()) == [10, 11, 20]
    assert ranges(with_offsets(seen, fresh)) == [(0, [(0, 13), (20, 20)])]


def test_state_of_a_reduce_does_not_grow_with_the_rows(spark):
    rows = spark.range(0, 9000, numPartitions=1).selectExpr("'a' as key", "id as time_ms", "named_struct('n', id) as value")
    folded = fold_pieces(rows, key="key", piece_ms=3000, fn=lambda a, b: {"n": a["n"] + b["n"]}).collect()
    assert len(folded) == 6 and sum(r.value.n for r in folded if r.value) == sum(range(9000))
    assert {r.time_ms for r in folded} == {0, 2999, 3000, 5999, 6000, 8999}


def test_a_batch_reads_only_the_buckets_of_its_own_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr("rivulet.streaming.sinks.BUCKET_ROWS", 200)
    log, known = upsert_log(f"{scratch}/log", ["key"], snapshot_every=2), 20_000
    log(spark.range(known).select(F.col("id").cast("string").alias("key"), F.col("id").alias("value")), 0)
    log(spark.createDataFrame([("7", 70), (None, 1)], "key string, value long"), 1)
    log(spark.createDataFrame([("8", 80)], "key string, value long"), 2)
    few = spark.createDataFrame([("7",), ("8",), (None,), ("new",)], "key string")
    read = carried_before(spark, f"{scratch}/log", ["key"], "key string, value long", 3, few)
    assert read.count() < known / 20
    assert {r.key: r.value for r in read.join(few, read.key.eqNullSafe(few.key), "left_semi").collect()} == {
        "7": 70, "8": 80, None: 1}
    assert read_upserted(spark, f"{scratch}/log", ["key"]).count() == known + 1


def test_long_runs_keep_few_folders_and_retried_batches_stay_exact(spark, scratch, monkeypatch):
    monkeypatch.setattr("rivulet.streaming.carried.upsert_log",
                        lambda path, keys: upsert_log(path, keys, snapshot_every=3))

    def writer():
        return running_writer(f"{scratch}/out", f"{scratch}/carry", key="key", order=["seq"], value=F.col("n"),
                              how="sum", out="total")

    def batch(k):
        return spark.createDataFrame([(2 * k, "a", 1), (2 * k + 1, f"k{k % 4}", k)], "seq long, key string, n long")

    write = writer()
    for k in range(14):
        write(batch(k), k)
        if k in (5, 6, 11):  # the same run tries again, at a snapshot and after one
            write(batch(k), k)
    writer()(batch(13), 13)  # and so does a new run
    folders = [x for x in os.listdir(f"{scratch}/carry") if x.startswith("batch_id=")]
    assert len(folders) <= 6 and len(os.listdir(f"{scratch}/carry/_snapshots")) <= 2
    want, totals = [], {}
    for k in range(14):
        for seq, key, n in ((2 * k, "a", 1), (2 * k + 1, f"k{k % 4}", k)):
            totals[key] = totals.get(key, 0) + n
            want.append((seq, key, totals[key]))
    assert sorted((r.seq, r.key, r.total) for r in read_batches(spark, f"{scratch}/out").collect()) == want
    assert {r.key: r.value for r in read_upserted(spark, f"{scratch}/carry", ["key"]).collect()} == totals


def test_running_values_read_earlier_batches_once(spark, scratch, monkeypatch):
    read = []

    def noted(df, path, batch_id):
        read.append([x for x in df.inputFiles() if "/carry/" in x])
        write_batch(df, path, batch_id)

    monkeypatch.setattr("rivulet.streaming.carried.write_batch", noted)
    # A table that an earlier run left, with nothing but the keys and their values.
    upsert_log(f"{scratch}/carry", ["key"])(spark.createDataFrame([("a", 4), (None, 2)], "key string, value long"), 0)
    write = running_writer(f"{scratch}/out", f"{scratch}/carry", key="key", order=["seq"], value=F.col("n"), how="max", out="top")
    rows = [[(1, "a", 3), (2, None, None), (3, "b", None)], [(4, "b", None), (5, None, 7), (6, "a", 9)], [(7, "a", 1), (8, None, 8)], []]
    for k, batch in enumerate(rows, 1):
        write(spark.createDataFrame(batch, "seq long, key string, n long"), k)
    assert read[2] and all(f"batch_id={k}/" in x for k, files in enumerate(read, 1) for x in files)
    assert sorted((r.seq, r.top) for r in read_batches(spark, f"{scratch}/out").collect()) == [
        (1, 4), (2, 2), (3, None), (4, None), (5, 7), (6, 9), (7, 9), (8, 8)]


class LastSeen(StatefulProcessor):
    """Each row with the one before it, in the order in which rows are handed over."""

    def init(self, handle):
        self.last = handle.getValueState("last", "seq long")

    def handleInputRows(self, key, rows, timerValues):
        before = (self.last.get() or (None,))[0]
        for row in rows:
            yield Row(seq=row.seq, user=row.user, amount=row.amount, seen=[before])
            before = row.seq
        self.last.update((before,))


def test_keyed_processors_get_plain_rows_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(packed, "PACKED_BYTES", 1)  # many packed values for each key
    f = _folders(scratch)
    rows = [(k, ("ann", "bob", None)[k % 3], None if k % 4 == 0 else k * 10**8) for k in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for part in (rows[:40][::-1], rows[40:][::-1]):
            _arrive(spark, f.source, "user_amounts", [(s, u, None if a is None else a % 2**31) for s, u, a in part])
            _run(lambda: jobs.start_keyed_process(
                spark, f, "user_amounts", "user", LastSeen(), "user string, seq long, amount int, seen array<long>", order="seq"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = sorted((r.seq, r.user, r.amount, r.seen) for r in spark.read.parquet(f.output).collect())
    assert got == [(s, u, None if a is None else a % 2**31, [s - 3 if s > 2 else None]) for s, u, a in rows]
