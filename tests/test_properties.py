"""Property tests: the segmented scans and sessions equal a brute-force Python version on
random small inputs, whatever the number of segments."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.scan import running_aggregate
from rivulet.operators.windows import session_aggregate

KEYS = st.sampled_from(["a", "b", "B", "a ", None])
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(-5, 5)),
                          st.integers(0, 40_000)), min_size=1, max_size=40)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=ROWS, segments=st.integers(1, 9), how=st.sampled_from(["sum", "max", "count"]))
def test_running_aggregate_equals_brute_force(spark, rows, segments, how):
    data = [(seq * 3 + 7, k, v) for seq, (k, v, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, v long")
    value = F.lit(1) if how == "count" else F.col("v")
    got = {r["seq"]: r["out"] for r in running_aggregate(
        df, keys=["key"], order=["seq"], value=value, how=how, out="out",
        segments=segments).collect()}
    want, acc = {}, {}
    for seq, k, v in data:
        if how == "count":
            acc[k] = acc.get(k, 0) + 1
        elif how == "sum":
            acc[k] = acc.get(k, 0) + (v or 0)
        elif v is not None:
            acc[k] = max(acc[k], v) if acc.get(k) is not None else v
        want[seq] = acc.get(k)
    assert got == want


@SLOW
@given(rows=ROWS, segments=st.integers(1, 9))
def test_sessions_equal_brute_force(spark, rows, segments):
    gap = 5000
    data = [(k, t, v) for k, v, t in rows]
    df = spark.createDataFrame(data, "key string, ts_ms long, v long")
    got = sorted((r["key"] or "~", r["s"], r["e"], r["n"], r["total"]) for r in session_aggregate(
        df, keys=["key"], time_ms="ts_ms", gap_ms=gap,
        measures=[("n", "count", None), ("total", "sum", "v")],
        segments=segments).select(
            "key", F.unix_millis("session_start").alias("s"),
            F.unix_millis("session_end").alias("e"), "n", "total").collect())
    by_key: dict = {}
    for k, t, v in data:
        by_key.setdefault(k, []).append((t, v))
    want = []
    for k, events in by_key.items():
        events.sort(key=lambda e: e[0])
        sessions = []
        for t, v in events:
            if not sessions or t - sessions[-1][1] > gap:
                sessions.append([t, t, 0, None])
            cur = sessions[-1]
            cur[1] = t
            cur[2] += 1
            if v is not None:
                cur[3] = (cur[3] or 0) + v
        want += [(k or "~", s, last + gap, n, tot) for s, last, n, tot in sessions]
    assert got == sorted(want)


LINE_CHARS = st.sampled_from(list(" \t\n\x0b\x0c\r\xa0aZ9_'-éß한😀.,"))
LINES = st.lists(st.one_of(st.none(), st.text(LINE_CHARS, max_size=12)), min_size=1,
                 max_size=30)


def _line_split(line: str) -> list[str]:
    """Plain-Python statement of the whitespace split rules, for comparison."""
    import re
    if line == "":
        return [""]
    parts = re.split("[ \t\n\x0b\x0c\r]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SLOW
@given(lines=LINES)
def test_tokenizers_equal_plain_python_rules(spark, lines):
    import re

    from rivulet.operators.tokens import whitespace_tokens, word_tokens
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    for op, out, rule in ((whitespace_tokens, "token", _line_split),
                          (word_tokens, "word", lambda s: re.findall("[A-Za-z0-9_]+", s))):
        got = sorted((r["line_id"], r["position"], r[out])
                     for r in op(df, keep=["line_id"], out=out).collect())
        want = sorted((i, p + 1, t) for i, line in enumerate(lines) if line is not None
                      for p, t in enumerate(rule(line)))
        assert got == want


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["k", "j", None]), st.integers(-7000, 7000),
                               st.one_of(st.none(), st.text("abc", min_size=1, max_size=2))),
                     min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1])),
       piece_ms=st.sampled_from([1, 7, 500, 3000]))
def test_window_reduce_equals_brute_force(spark, rows, piece_ms):
    from pyspark.sql.types import StringType

    from rivulet.operators.reduce import tumbling_windows, window_reduce
    df = spark.createDataFrame(rows, "key string, ts_ms long, v string")
    got = {(r["key"], r["window_start_ms"]): (r["reduced"], r["last_ms"]) for r in window_reduce(
        tumbling_windows(df, time_ms="ts_ms", size_ms=3000), keys=["key"], time_ms="ts_ms",
        value="v", fn=lambda a, b: a + "|" + b, value_type=StringType(),
        piece_ms=piece_ms).collect()}
    want: dict = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        start = t - (t % 3000)
        folded, last = want.get((k, start), (None, None))
        if v is not None:
            folded = v if folded is None else folded + "|" + v
        want[(k, start)] = (folded, t if last is None else max(last, t))
    assert got == want


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["k", "j", None]),
                               st.one_of(st.none(), st.text("xyz", min_size=1, max_size=2))),
                     min_size=1, max_size=30),
       segments=st.integers(1, 6))
def test_running_reduce_keeps_arrival_order(spark, rows, segments):
    from pyspark.sql.types import StringType

    from rivulet.operators.reduce import running_reduce
    data = [(i * 5 + 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, v string")
    got = {r["seq"]: r["reduced"] for r in running_reduce(
        df, keys=["key"], order="seq", value="v", fn=lambda a, b: a + "|" + b,
        value_type=StringType(), segments=segments).collect()}
    acc: dict = {}
    want = {}
    for seq, k, v in data:
        if v is not None:
            acc[k] = v if acc.get(k) is None else acc[k] + "|" + v
        want[seq] = acc.get(k)
    assert got == want


@SLOW
@given(rows=st.lists(st.tuples(KEYS, st.integers(-20_000, 20_000)), min_size=1, max_size=40),
       segments=st.integers(1, 9))
def test_sessionize_tags_each_row_with_its_session_start(spark, rows, segments):
    from rivulet.operators.windows import sessionize
    data = [(i, k, t) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, key string, ts_ms long")
    got = {r["id"]: r["s"] for r in sessionize(
        df, keys=["key"], time_ms="ts_ms", gap_ms=5000, out="s", segments=segments).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        events = sorted((t, i) for i, kk, t in data if kk == k)
        start = prev = None
        for t, i in events:
            if prev is None or t - prev > 5000:
                start = t
            want[i] = start
            prev = t
    assert got == want
