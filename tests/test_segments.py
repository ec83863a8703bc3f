"""How running aggregates and sessions divide their work."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rivulet.operators import windows
from rivulet.operators.scan import order_segments, running_aggregate
from rivulet.operators.windows import BLOCK_BUCKETS, session_aggregate


def test_a_stray_order_value_leaves_the_other_segments_balanced(spark):
    rows = spark.range(1_000_000_000, 1_000_010_000).union(spark.range(1))
    sizes = [r["count"] for r in rows.groupBy(order_segments(rows, "id", 32).alias("s")).count().collect()]
    assert len(sizes) >= 16 and max(sizes) < 1500


def test_segments_follow_the_order(spark):
    rows = spark.createDataFrame([(x,) for x in (-5, 0, 0, 3, 3, 9, 10**12)], "id long")
    found = rows.select("id", order_segments(rows, "id", 4).alias("s")).orderBy("id").collect()
    segments = [r["s"] for r in found]
    assert None not in segments and segments == sorted(segments)


def test_date_keys_and_null_ones_have_running_sums(spark):
    day = dt.date(2026, 3, 2)
    rows = spark.createDataFrame([(1, day, 2), (2, None, 5), (3, day, 4)], "seq long, day date, n long")
    got = running_aggregate(rows, keys=["day"], order=["seq"], value="n").orderBy("seq").collect()
    assert [(r["day"], r["running"]) for r in got] == [(day, 2), (None, 5), (day, 6)]


def test_session_buckets_are_hash_aggregated(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "user string, ts long")
    plans, frame = [], type(rows)
    checkpoint = frame.checkpoint

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    found = session_aggregate(rows, keys=["user"], time_ms="ts", gap_ms=5, measures=[("n", "count", None)])
    assert sorted((r["user"] or "", r["n"]) for r in found.where(F.col("n") > 0).collect()) == [("", 1), ("a", 1)]
    assert plans and "HashAggregate" in plans[0] and "SortAggregate" not in plans[0]


def test_only_sessions_at_the_edge_of_a_block_are_looked_up_in_others(spark, monkeypatch):
    edge, carried = 5 * BLOCK_BUCKETS, []

    def noted(df, **args):
        carried.append(df.count())
        return running_aggregate(df, **args)

    monkeypatch.setattr(windows, "running_aggregate", noted)
    inside = [(user, t) for user in ("a", None) for t in range(100, 4000, 20)]
    across = [("b", t) for t in range(-edge - 50, 2 * edge + 50, 5)] + [("b", 2 * edge + 50)] * 2
    rows = spark.createDataFrame([(*x, Decimal("1.5")) for x in inside + across], "user string, ts long, n decimal(5,1)")
    found = session_aggregate(rows, keys=["user"], time_ms="ts", gap_ms=5, measures=[
        ("events", "count", None), ("total", "sum", "n"), ("mean", "avg", "n"), ("top", "max", "n")])
    got = found.select("user", F.unix_millis("session_start"), F.unix_millis("session_end"), "events", "total", "mean", "top")
    half = Decimal("1.5")
    want = [(user, t, t + 5, 1, half, 1.5, half) for user, t in inside]
    want.append(("b", -edge - 50, 2 * edge + 55, len(across), half * len(across), 1.5, half))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert found.schema["total"].dataType.simpleString() == "decimal(25,1)"
    assert carried == [5]
