"""Operators on the small inputs of the original jobs and on added edge cases."""

from __future__ import annotations

import datetime as dt
import operator
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rivulet.operators.alerts import delayed_followups, threshold_alerts
from rivulet.operators.counts import count_by
from rivulet.operators.reduce import apply_lists, running_reduce, tumbling_windows, window_apply, window_reduce
from rivulet.operators.scan import running_aggregate
from rivulet.operators.tokens import whitespace_token_column, whitespace_tokens
from rivulet.operators.windows import session_aggregate, tumbling_aggregate
from rivulet.plans.amounts import with_global_running_sum, with_user_running_total
from rivulet.plans.speed import trip, window_averages, with_running_max
from rivulet.plans.text import running_word_counts

LINES = ["the cat saw  the dog", "", "dog dog!", "The end"]
MARCH = 1_772_409_600_000  # 2026-03-02 in epoch milliseconds


def _ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)],
                                 "line_id long, value string")


def test_word_count_keeps_case_signs_and_the_empty_line(spark):
    got = {r["word"]: r["count"]
           for r in count_by(whitespace_token_column(_lines(spark, LINES)), "word").collect()}
    assert got == {"the": 2, "cat": 1, "saw": 1, "dog": 2, "": 1, "dog!": 1, "The": 1, "end": 1}


def test_running_word_counts_rise_one_by_one(spark):
    tokens = whitespace_tokens(_lines(spark, LINES), keep=["line_id"], out="word")
    for segments in (1, 3, 50):
        got = [(r["word"], r["count"]) for r in running_word_counts(
            tokens, segments=segments).orderBy("line_id", "position").collect()]
        assert got == [("the", 1), ("cat", 1), ("saw", 1), ("the", 2), ("dog", 1), ("", 1),
                       ("dog", 2), ("dog!", 1), ("The", 1), ("end", 1)]


def test_global_running_sum_in_arrival_order(spark):
    amounts = [40, -15, 0, 2_000_000_000, 2_000_000_000, -7]
    df = spark.createDataFrame([(3 * i, a) for i, a in enumerate(amounts)], "seq long, amount int")
    for segments in (1, 4, 100):
        got = [r["running_sum"] for r in
               with_global_running_sum(df, segments=segments).orderBy("seq").collect()]
        assert got == [40, 25, 25, 2_000_000_025, 4_000_000_025, 4_000_000_018]


def test_global_running_sum_gathers_only_segment_totals(spark):
    # Only the table of per-segment totals (at most `segments` rows) may meet in one
    # partition; the rows themselves are spread by segment.
    df = spark.range(1, 1000).select(F.col("id").alias("seq"), F.col("id").cast("int").alias("amount"))
    plan = with_global_running_sum(df, segments=8)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_seg" in lines[i + 1]
    assert "hashpartitioning(_seg" in plan


def test_user_running_total_with_messages_nulls_and_wide_sums(spark):
    rows = [(1, "user1", 5), (2, "user2", 3), (3, "user1", 2), (4, "user2", 4),
            (5, None, 7), (6, "user1", None), (7, "USER1", 2147483647), (8, "USER1", 1),
            (9, None, None)]
    df = spark.createDataFrame(rows, "seq long, user string, amount int")
    got = [(r["seq"], r["total"], r["message"])
           for r in with_user_running_total(df, segments=3).orderBy("seq").collect()]
    assert got == [
        (1, 5, "User: user1, Total: 5"), (2, 3, "User: user2, Total: 3"),
        (3, 7, "User: user1, Total: 7"), (4, 7, "User: user2, Total: 7"),
        (5, 7, "User: null, Total: 7"), (6, 7, "User: user1, Total: 7"),
        (7, 2147483647, "User: USER1, Total: 2147483647"),
        (8, 2147483648, "User: USER1, Total: 2147483648"),
        (9, 7, "User: null, Total: 7"),
    ]


def test_running_sum_of_a_hot_key_matches_a_plain_window(spark):
    # One key holds half of the rows; the result must not depend on the segment count.
    df = spark.range(0, 4000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 37).cast("string"))).alias("key"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 7 - 3).alias("v"))
    from pyspark.sql import Window
    want = {r["seq"]: r["s"] for r in df.select(
        "seq", F.coalesce(F.sum("v").over(Window.partitionBy("key").orderBy("seq")), F.lit(0))
        .alias("s")).collect()}
    for segments in (1, 16):
        got = {r["seq"]: r["s"] for r in running_aggregate(
            df, keys=["key"], order=["seq"], value="v", how="sum", out="s",
            segments=segments).collect()}
        assert got == want


def test_running_max_skips_nan_and_null(spark):
    rows = [(1, "B2", 120.0), (2, "B2", 90.0), (3, "B2", 110.0), (4, "A1", float("nan")),
            (5, "A1", None), (6, "A1", 80.0), (7, "A1", float("nan"))]
    df = spark.createDataFrame(rows, "seq long, vehicle_id string, speed double")
    got = [r["max_speed"] for r in with_running_max(df, segments=2).orderBy("seq").collect()]
    assert got == [120.0, 120.0, 120.0, None, None, 80.0, 80.0]


def test_threshold_alerts_are_strict_and_skip_nan(spark):
    df = spark.createDataFrame([(100.0,), (100.01,), (float("nan"),), (None,), (999.9,), (-1.0,)],
                               "speed double")
    assert sorted(r[0] for r in threshold_alerts(df, "speed").collect()) == [100.01, 999.9]


def test_threshold_filter_reaches_the_parquet_scan(spark, sf001):
    from rivulet.plans.speed import speed_alerts
    plan = speed_alerts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(speed), GreaterThan(speed,100.0)]" in plan


def test_window_average_by_vehicle(spark):
    rows = [(1, "K7", MARCH + 1500, 60.0), (2, "K7", MARCH + 9999, 90.0), (3, "M3", MARCH + 10_000, 110.0),
            (4, "M3", None, 1.0), (5, "M3", 0, 50.0)]
    df = spark.createDataFrame(rows, "seq long, vehicle_id string, ts_ms long, speed double")
    got = {(r["vehicle_id"], r["window_start"]): r["avg_speed"] for r in window_averages(df).collect()}
    assert got == {("K7", _ts(MARCH)): 75.0, ("M3", _ts(MARCH + 10_000)): 110.0, ("M3", _ts(0)): 50.0}


def test_tumbling_window_floors_times_before_the_epoch(spark):
    df = spark.createDataFrame([("u", -1, 1), ("u", 2999, 2)], "user string, ts_ms long, n int")
    got = {(r["window_start"], r["window_end"]): r["total"] for r in tumbling_aggregate(
        df, keys=["user"], time_ms="ts_ms", size_ms=3000,
        aggs=[F.sum("n").alias("total")]).collect()}
    assert got == {(_ts(-3000), _ts(0)): 1, (_ts(0), _ts(3000)): 2}


def _sessions(spark, times, segments):
    df = spark.createDataFrame([("v", t, 1) for t in times], "user string, ts_ms long, n int")
    return sorted((r["session_start"], r["session_end"], r["events"]) for r in session_aggregate(
        df, keys=["user"], time_ms="ts_ms", gap_ms=5000,
        measures=[("events", "count", None)], segments=segments).collect())


def test_sessions_touching_at_the_gap_merge(spark):
    for segments in (1, 3):
        assert _sessions(spark, [0, 5000, 10001], segments) == [
            (_ts(0), _ts(10000), 2), (_ts(10001), _ts(15001), 1)]


def test_sessions_bridged_by_a_late_event_merge(spark):
    for segments in (1, 2):
        assert _sessions(spark, [0, 8000, 4000], segments) == [(_ts(0), _ts(13000), 3)]


def test_a_long_session_split_over_many_segments_stays_one(spark):
    times = list(range(0, 200_000, 1000)) + [210_000, 210_000]
    for segments in (1, 7, 64):
        assert _sessions(spark, times, segments) == [
            (_ts(0), _ts(204_000), 200), (_ts(210_000), _ts(215_000), 2)]


def test_sessions_of_null_keys_and_null_times(spark):
    df = spark.createDataFrame([(None, 0, 1), (None, 3000, None), ("a", None, 5), ("a", 1, 2)],
                               "user string, ts_ms long, n int")
    got = sorted((r["user"] or "", r["total"], r["events"]) for r in session_aggregate(
        df, keys=["user"], time_ms="ts_ms", gap_ms=5000,
        measures=[("total", "sum", "n"), ("events", "count", None)]).collect())
    assert got == [("", 1, 2), ("a", 2, 1)]


def test_running_reduce_matches_a_brute_force_fold(spark):
    rows = [(i, f"u{i % 3}" if i % 5 else None, (i * 7) % 13 if i % 4 else None)
            for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, user string, amount long")
    want, acc = {}, {}
    for seq, user, amount in rows:
        if amount is not None:
            acc[user] = max(acc[user], amount) if user in acc else amount
        want[seq] = acc.get(user)
    for segments in (1, 5):
        got = {r["seq"]: r["reduced"] for r in running_reduce(
            df, keys=["user"], order="seq", value="amount", fn=max, value_type=LongType(),
            segments=segments).collect()}
        assert got == want


def test_running_reduce_without_keys_passes_the_first_row_through(spark):
    df = spark.createDataFrame([(i, 2**i) for i in range(6)], "seq long, v long")
    got = [r["reduced"] for r in running_reduce(
        df, keys=[], order="seq", value="v", fn=operator.add, value_type=LongType(),
        segments=3).orderBy("seq").collect()]
    assert got == [1, 3, 7, 15, 31, 63]


def test_window_reduce_folds_in_time_order_across_pieces(spark):
    # String concatenation is associative but not commutative, so order is checked.
    rows = [("k", t, str(t)) for t in (2900, 0, 1500, 700)] + [("k", 3100, "x"), ("j", 5, None)]
    df = spark.createDataFrame(rows, "key string, ts_ms long, v string")
    from pyspark.sql.types import StringType
    got = {(r["key"], r["window_start_ms"]): (r["reduced"], r["last_ms"]) for r in window_reduce(
        tumbling_windows(df, time_ms="ts_ms", size_ms=3000), keys=["key"], time_ms="ts_ms",
        value="v", fn=lambda a, b: a + "," + b, value_type=StringType(), piece_ms=1000).collect()}
    assert got == {("k", 0): ("0,700,1500,2900", 2900), ("k", 3000): ("x", 3100),
                   ("j", 0): (None, 5)}


def test_window_function_sees_all_rows_in_order_with_key_and_bounds(spark):
    df = spark.createDataFrame([("k", 2900, 1, "d"), ("k", 0, 2, "b"), ("k", 0, 1, "a"), ("k", 3100, 5, "e"),
                                (None, 10, 1, None), ("k", None, 1, "z"), ("k", 700, 9, "c")],
                               "key string, ts_ms long, seq long, v string")
    windows = tumbling_windows(df, time_ms="ts_ms", size_ms=3000)
    seen = window_apply(windows, keys=["key"], order=["ts_ms", "seq"], values=["v", "seq"], result="told string, n int",
                        fn=lambda key, bounds, rows: (f"{key}{bounds}{[v for v, _ in rows]}", bounds[0] // 3000))
    assert sorted(map(tuple, seen.collect()), key=repr) == [
        ("k", 0, "('k',)(0,)['a', 'b', 'c', 'd']", 0), ("k", 3000, "('k',)(3000,)['e']", 1),
        (None, 0, "(None,)(0,)[None]", 0)]
    assert window_apply(windows.where("seq > 99"), keys=["key"], order=["ts_ms"], values=["v"], result="n int",
                        fn=lambda key, bounds, rows: (1,)).count() == 0


def test_delayed_followups_fire_once_per_key_and_instant(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(1, "a", t), (2, "a", t + dt.timedelta(seconds=1)), (3, "b", t), (4, "b", t),
            (5, None, t)]
    df = spark.createDataFrame(rows, "seq long, key string, arrival_ts timestamp")
    got = sorted((r["kind"], r["key"] or "", r["event_ts"], r["message"])
                 for r in delayed_followups(df).collect())
    five = dt.timedelta(seconds=5)
    assert [g for g in got if g[0] == "triggered"] == [
        ("triggered", "", t + five, "Timer triggered for key: null"),
        ("triggered", "a", t + five, "Timer triggered for key: a"),
        ("triggered", "a", t + dt.timedelta(seconds=6), "Timer triggered for key: a"),
        ("triggered", "b", t + five, "Timer triggered for key: b"),
    ]
    assert len([g for g in got if g[0] == "registered"]) == 5


def test_folds_accept_a_type_string(spark):
    df = spark.createDataFrame([(1, "a", 2), (2, "a", 3)], "seq long, k string, v long")
    got = [r["reduced"] for r in running_reduce(
        df, keys=["k"], order="seq", value="v", fn=operator.mul, value_type="bigint",
        segments=2).orderBy("seq").collect()]
    assert got == [2, 6]


def test_long_lists_reach_a_function_in_small_batches(spark):
    lists = spark.range(3, numPartitions=1).select(
        "id", (F.col("id") + 1).alias("bound"), F.transform(F.sequence(F.lit(1), F.col("id") * 150_000 + 1), lambda x: F.struct(
            x.alias("id"), (x * 2).alias("twice"))).alias("items")).union(spark.sql("select 9L, 9L, cast(array() as array<struct<id: long, twice: long>>)"))

    def seen(key, bounds, rows):
        first = next(rows)
        return first[1], 1 + sum(1 for _ in rows), pa.total_allocated_bytes()

    found = apply_lists(lists, keys=["id"], bounds=["bound"], column="items", fn=seen, result="first long, n long, held long").collect()
    assert [tuple(r)[:4] for r in found] == [(0, 1, 2, 1), (1, 2, 2, 150_001), (2, 3, 2, 300_001)]
    assert max(r.held for r in found) < 3_000_000


def test_a_trip_of_any_length_is_summed_up_without_keeping_it():
    tracemalloc.start()
    found = trip(("a",), (0, 0), ((ms // 2 * 1000, 36.0 * (ms % 2)) for ms in range(100_000)))
    assert found == (0, 49_999_000, 50_000, 499.99) and tracemalloc.get_traced_memory()[1] < 1_000_000
    tracemalloc.stop()
