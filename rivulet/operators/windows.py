"""Event-time windows over epoch-millisecond columns, for bounded (batch) input.

* ``tumbling_aggregate``: epoch-aligned windows ``[start, start + size)``; start is a
  multiple of the size, floored, so times before 1970 work. Rows with a null time are in
  no window, and windows without rows do not appear. Aggregates are combinable, so the
  plan reduces map-side before its one shuffle.
* ``sessionize`` / ``session_aggregate``: an event spans ``[t, t + gap)``; events whose
  spans overlap or touch, directly or through others, form one session per key. A new
  session starts where the time since the previous event of the key exceeds the gap.

Sessions never sort a key's whole history in one task: they are found on the table of
per-(key, gap-wide time bucket) bounds, see ``_session_starts``. ``session_aggregate`` first
merges the buckets within blocks of time, so only sessions at a block's edge are looked up in
other blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_ms_to_ts, floor_to_multiple
from rivulet.operators.scan import null_safe_keys, running_aggregate
from rivulet.session import shared_root


def tumbling_aggregate(df: DataFrame, *, keys: list[str], time_ms: str, size_ms: int,
                       aggs: list[Column]) -> DataFrame:
    """One row per key and non-empty window: keys, window_start, window_end, *aggs."""
    start = floor_to_multiple(time_ms, size_ms)
    grouped = (df.where(F.col(time_ms).isNotNull())
               .withColumn("_wstart", start)
               .groupBy(*keys, "_wstart").agg(*aggs))
    return grouped.select(
        *keys,
        epoch_ms_to_ts("_wstart").alias("window_start"),
        epoch_ms_to_ts(F.col("_wstart") + F.lit(size_ms)).alias("window_end"),
        *[c for c in grouped.columns if c not in keys and c != "_wstart"],
    )


_BUCKET = "_gapb"
_BLOCK = "_block"
_LAST = "_last"
#: Successive gap buckets of a key that one task puts in order at once.
BLOCK_BUCKETS = 1024


def _session_starts(buckets: DataFrame, kcols: list[str], gap_ms: int,
                    segments: int | None, last: str = _BUCKET) -> DataFrame:
    """Per (key, gap bucket) with ``_bmin``/``_bmax``: add ``_sstart``, the start time of the
    session the bucket belongs to. A row may also stand for a run of buckets, up to ``last``.

    Buckets are ``gap_ms`` wide, so two events in one bucket are less than a gap apart and
    a session can only break between a bucket's latest event and the next non-empty
    bucket's earliest. If bucket b-1 is empty, b's earliest event is more than a gap after
    any earlier one. A bucket therefore starts a session exactly when bucket b-1 is absent
    or ends more than a gap before b begins: an equi-join, not an ordered scan. The start
    is then carried forward with a running maximum over buckets in order, itself the
    skew-proof segmented scan.
    """
    previous = buckets.select(*kcols, (F.col(last) + 1).alias(_BUCKET),
                              F.col("_bmax").alias("_pmax"))
    flagged = buckets.join(previous, [*kcols, _BUCKET], "left").withColumn(
        "_start", F.when(F.col("_pmax").isNull()
                         | ((F.col("_bmin") - F.col("_pmax")) > F.lit(gap_ms)), F.col("_bmin")))
    return running_aggregate(flagged.drop("_pmax"), keys=kcols, order=[_BUCKET], value="_start",
                             how="max", out="_sstart", segments=segments).drop("_start")


def _block_sessions(buckets: DataFrame, kcols: list[str], gap_ms: int, merged: list[Column]) -> DataFrame:
    """The sessions that each block of ``BLOCK_BUCKETS`` buckets holds, with their first and last
    bucket. Only one that touches the edge of its block can go on in another."""
    blocks = buckets.withColumn(_BLOCK, F.col(_BUCKET) - F.pmod(F.col(_BUCKET), F.lit(BLOCK_BUCKETS)))
    order = Window.partitionBy(*kcols, _BLOCK).orderBy(_BUCKET)
    goes_on = ((F.lag(_BUCKET).over(order) == F.col(_BUCKET) - 1)
               & (F.col("_bmin") - F.lag("_bmax").over(order) <= F.lit(gap_ms)))
    flagged = blocks.withColumn("_start", F.when(goes_on, None).otherwise(F.col("_bmin")))
    return flagged.withColumn("_sstart", F.max("_start").over(order)).groupBy(*kcols, _BLOCK, "_sstart").agg(
        F.min(_BUCKET).alias(_BUCKET), F.max(_BUCKET).alias(_LAST), *merged).drop("_sstart")


def _gap_buckets(df: DataFrame, keys: list[str], time_ms: str, gap_ms: int
                 ) -> tuple[DataFrame, list[str]]:
    shared_root(df.sparkSession)  # the bucket table is checkpointed there; fail early
    t = F.col(time_ms)
    timed = df.where(t.isNotNull())
    keyed, kcols = null_safe_keys(timed, keys, prefix="_sk")
    return keyed.withColumn(_BUCKET, F.floor(t / F.lit(gap_ms)).cast("long")), kcols


def sessionize(df: DataFrame, *, keys: list[str], time_ms: str, gap_ms: int,
               out: str = "session_start_ms", segments: int | None = None) -> DataFrame:
    """Add ``out``: the start time (ms) of the session each row belongs to.

    Rows with a null time are dropped. Sessions are per key (null is one key). Everything
    but the final join works on the table of (key, gap bucket) bounds, which is
    checkpointed to the session's checkpoint folder.
    """
    base, kcols = _gap_buckets(df, keys, time_ms, gap_ms)
    buckets = base.groupBy(*kcols, _BUCKET).agg(
        F.min(time_ms).alias("_bmin"), F.max(time_ms).alias("_bmax")).checkpoint()
    starts = _session_starts(buckets, kcols, gap_ms, segments).select(*kcols, _BUCKET, "_sstart")
    tagged = base.join(starts, [*kcols, _BUCKET], "left")
    return tagged.withColumnRenamed("_sstart", out).drop(_BUCKET, *kcols)


# Measures a session aggregate can merge from per-bucket partial results.
MEASURE_KINDS = ("count", "sum", "avg", "min", "max")


def session_aggregate(df: DataFrame, *, keys: list[str], time_ms: str, gap_ms: int,
                      measures: list[tuple[str, str, str | None]],
                      segments: int | None = None) -> DataFrame:
    """One row per key and session: keys, session_start, session_end, then one column per
    measure ``(name, kind, column)``, kind being one of ``MEASURE_KINDS`` ('count' counts
    rows and takes no column). session_start is the earliest event time; session_end the
    latest plus the gap. Sums and averages skip nulls; a NaN makes them NaN.

    Rows are only aggregated, never sorted or windowed: per (key, gap bucket) partial
    results are combined map-side, and sessions are merged from those partials, first within
    blocks of buckets and then, for the few sessions at a block's edge, across blocks. The
    table of the blocks' sessions is checkpointed to the session's checkpoint folder, so the
    rows are read once and the buckets shuffled twice, whatever the sessions look like.
    """
    base, kcols = _gap_buckets(df, keys, time_ms, gap_ms)
    partial = [F.min(time_ms).alias("_bmin"), F.max(time_ms).alias("_bmax")]
    merges = {"_bmin": F.min, "_bmax": F.max}
    results = []
    for name, kind, col in measures:
        part = f"_p_{name}"
        if kind == "count":
            partial.append(F.count(F.lit(1)).alias(part))
            merges[part] = F.sum
        elif kind == "sum":
            partial.append(F.sum(col).alias(part))
            merges[part] = F.sum
        elif kind == "avg":
            count = f"_pc_{name}"
            partial += [F.sum(F.col(col).cast("double")).alias(part), F.count(col).alias(count)]
            merges |= {part: F.sum, count: F.sum}
        elif kind in ("min", "max"):
            merges[part] = F.min if kind == "min" else F.max
            partial.append(merges[part](col).alias(part))
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
        value = F.when(F.col(count) > 0, F.col(part) / F.col(count)) if kind == "avg" else F.col(part)
        results.append(value.alias(name))
    merged = [merge(c).alias(c) for c, merge in merges.items()]
    found = _block_sessions(base.groupBy(*kcols, _BUCKET).agg(*partial), kcols, gap_ms, merged).checkpoint()
    at_edge = (F.col(_BUCKET) == F.col(_BLOCK)) | (F.col(_LAST) == F.col(_BLOCK) + (BLOCK_BUCKETS - 1))
    starts = _session_starts(found.where(at_edge), kcols, gap_ms, segments, last=_LAST)
    # Sums of decimals widen each time; the type stays that of the sessions within a block.
    across = starts.groupBy(*kcols, "_sstart").agg(
        *[merge(c).cast(found.schema[c].dataType).alias(c) for c, merge in merges.items()]).drop("_sstart")
    sessions = found.where(~at_edge).select(across.columns).union(across)
    return sessions.select(
        *[F.when(~F.col(f"_sk{i}_null"), F.col(f"_sk{i}")).alias(k) for i, k in enumerate(keys)],
        epoch_ms_to_ts("_bmin").alias("session_start"),
        epoch_ms_to_ts(F.col("_bmax") + F.lit(gap_ms)).alias("session_end"),
        *results)
