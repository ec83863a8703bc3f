"""Reductions with a caller's Python binary function.

Built-in aggregates (``rivulet.operators.scan`` and ``windows``) should be preferred; these
operators are for logic Spark has no expression for. The function must be associative,
``f(f(a, b), c) == f(a, f(b, c))``, which lets a key's or window's rows be folded in
contiguous pieces in parallel and the piece results folded in order afterwards, so no
key or window is ever gathered into one task.

Folding runs in ``mapInArrow`` over data hash-partitioned by group and sorted within each
partition: one pass per partition, the accumulator carried across Arrow batches, values
handed to the function as exact Python objects. Null values are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BooleanType, DataType, LongType, StructField, StructType, _parse_datatype_string,
)

from rivulet.operators.scan import null_safe_keys, order_segments
from rivulet.operators.windows import sessionize
from rivulet.session import default_segments


def _as_type(value_type: DataType | str) -> DataType:
    """A Spark type from a DataType or a DDL type string such as 'bigint'."""
    return _parse_datatype_string(value_type) if isinstance(value_type, str) else value_type


def _fold_sorted(df: DataFrame, group: list[str], order: list[str], value: str,
                 fn: Callable[[Any, Any], Any], value_type: DataType, out: str, mode: str,
                 last: str | None = None) -> DataFrame:
    """Fold ``value`` per ``group`` in ``order``.

    mode 'inclusive': every row plus ``out``, the fold up to and including the row, and
    ``_is_last``, true on the last row of each group (groups never span partitions, so
    that row's ``out`` is the group's whole fold).
    mode 'exclusive': every row plus ``out``, the fold of the rows before it.
    mode 'last': one row per group: group columns, ``out`` (the whole fold) and, when
    ``last`` is given, ``_last`` with the largest ``last`` value of the group.
    """
    value_type = _as_type(value_type)
    arrow_out = to_arrow_type(value_type)
    if mode == "last":
        fields = [df.schema[c] for c in group] + [StructField(out, value_type, True)]
        if last:
            fields.append(StructField("_last", LongType(), True))
        schema = StructType(fields)
    elif mode == "inclusive":
        schema = StructType(list(df.schema.fields) + [StructField(out, value_type, True),
                                                      StructField("_is_last", BooleanType(), False)])
    else:
        schema = StructType(list(df.schema.fields) + [StructField(out, value_type, True)])
    names = schema.fieldNames()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc, seen, top = None, None, False, None
        done: dict[str, list] = {n: [] for n in names}
        pending = None  # inclusive mode: the previous batch, held until its last flag is known
        for rb in batches:
            if not rb.num_rows:
                continue
            keys = [rb.column(c).to_pylist() for c in group]
            values = rb.column(value).to_pylist()
            lasts = rb.column(last).to_pylist() if last else None
            running, starts = [], []
            for i, v in enumerate(values):
                g = tuple(k[i] for k in keys)
                starts.append(g != current)
                if g != current:
                    if mode == "last" and isinstance(current, tuple):
                        for c, x in zip(group, current):
                            done[c].append(x)
                        done[out].append(acc if seen else None)
                        if last:
                            done["_last"].append(top)
                    current, acc, seen, top = g, None, False, None
                if mode == "exclusive":
                    running.append(acc if seen else None)
                if v is not None:
                    acc = fn(acc, v) if seen else v
                    seen = True
                if mode == "inclusive":
                    running.append(acc if seen else None)
                if last and lasts[i] is not None and (top is None or lasts[i] > top):
                    top = lasts[i]
            if mode == "inclusive":
                # A row is its group's last when the next row starts a new group.
                flags = starts[1:] + [True]
                if pending is not None:
                    prev_rb, prev_running, prev_flags = pending
                    if not starts[0]:
                        prev_flags[-1] = False
                    yield with_columns(prev_rb, prev_running, prev_flags)
                pending = (rb, running, flags)
            elif mode == "exclusive":
                yield pa.RecordBatch.from_arrays(
                    list(rb.columns) + [pa.array(running, type=arrow_out)], names=names)
            elif done[out]:
                # Finished groups leave at once, so memory stays within one input batch.
                yield finished(done)
                done = {n: [] for n in names}
        if mode == "inclusive" and pending is not None:
            yield with_columns(*pending)
        if mode == "last":
            if isinstance(current, tuple):
                for c, x in zip(group, current):
                    done[c].append(x)
                done[out].append(acc if seen else None)
                if last:
                    done["_last"].append(top)
            if done[out]:
                yield finished(done)

    def with_columns(rb: pa.RecordBatch, running: list, flags: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            list(rb.columns) + [pa.array(running, type=arrow_out), pa.array(flags, pa.bool_())],
            names=names)

    def finished(done: dict[str, list]) -> pa.RecordBatch:
        arrays = [pa.array(done[n], type=to_arrow_type(schema[n].dataType)) for n in names]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    # Without group columns only bounded inputs come here (one row per order segment).
    spread = df.repartition(*group) if group else df.repartition(1)
    ordered = spread.sortWithinPartitions(*group, *order)
    return ordered.mapInArrow(fold, schema)


def running_reduce(df: DataFrame, *, keys: list[str], order: str, value: str,
                   fn: Callable[[Any, Any], Any], value_type: DataType | str,
                   out: str = "reduced", segments: int | None = None,
                   before: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``fn`` folded over this key's non-null values up to this row.

    The first value of a key passes through unchanged; ``out`` is null until a key's
    first non-null value. ``order`` must be unique within a key. As in
    ``running_aggregate``, each key's rows are cut into contiguous order segments that
    fold in parallel; the folds of earlier segments are combined in afterwards. ``before``
    may give what each key's earlier rows, outside ``df``, came to: the keys and ``value``.
    """
    segments = segments or default_segments(df.sparkSession)
    value_type = _as_type(value_type)
    keyed, kcols = null_safe_keys(df, keys, prefix="_fk")
    base = keyed.withColumn("_seg", order_segments(df, order, segments))
    local = _fold_sorted(base, [*kcols, "_seg"], [order], value, fn, value_type,
                         "_local", "inclusive")
    # Each (key, segment) lies in one partition, so its total is the fold at its last row.
    totals = local.where(F.col("_is_last")).select(*kcols, "_seg", F.col("_local").alias("_total"))
    if before is not None:
        totals = totals.unionByName(null_safe_keys(before, keys, prefix="_fk")[0].select(
            *kcols, F.lit(-1).cast("long").alias("_seg"), F.col("value").alias("_total")))
    priors = _fold_sorted(totals, kcols, ["_seg"], "_total", fn, value_type, "_prior",
                          "exclusive")
    priors = priors.where(F.col("_prior").isNotNull()).select(*kcols, "_seg", "_prior")
    if not keys:
        priors = F.broadcast(priors)
    joined = local.join(priors, [*kcols, "_seg"], "left").drop(*kcols)

    arrow_out = to_arrow_type(value_type)
    names = [c for c in joined.columns if c not in ("_local", "_prior", "_seg", "_is_last")] + [out]
    schema = StructType([joined.schema[c] for c in names[:-1]]
                        + [StructField(out, value_type, True)])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            prior = rb.column("_prior").to_pylist()
            local_v = rb.column("_local").to_pylist()
            merged = [lv if p is None else (p if lv is None else fn(p, lv))
                      for p, lv in zip(prior, local_v)]
            cols = [rb.column(c) for c in names[:-1]] + [pa.array(merged, type=arrow_out)]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return joined.mapInArrow(combine, schema)


def window_reduce(windowed: DataFrame, *, keys: list[str], time_ms: str, value: str,
                  fn: Callable[[Any, Any], Any], value_type: DataType | str, piece_ms: int,
                  out: str = "reduced") -> DataFrame:
    """Fold ``fn`` over each window's non-null values in event-time order.

    ``windowed`` carries ``window_start_ms`` (see ``tumbling_windows`` and
    ``session_windows``). Each window is cut into contiguous ``piece_ms`` time pieces that
    are folded in parallel; the piece results are then folded in time order.
    Output: keys, window_start_ms, last_ms (latest event time), ``out``.
    """
    t = F.col(time_ms)
    piece = F.floor((t - F.col("window_start_ms")) / F.lit(piece_ms)).cast("long")
    base = windowed.withColumn("_piece", piece)
    group = [*keys, "window_start_ms"]
    parts = _fold_sorted(base, [*group, "_piece"], [time_ms], value, fn, value_type,
                         "_part", "last", last=time_ms)
    whole = _fold_sorted(parts, group, ["_piece"], "_part", fn, value_type, out, "last",
                         last="_last")
    return whole.withColumnRenamed("_last", "last_ms")


def fold_pieces(df: DataFrame, *, key: str, piece_ms: int, fn: Callable[[Any, Any], Any]) -> DataFrame:
    """Fold the ``value`` of all rows with the same ``key`` and piece of ``time_ms`` that a task
    sees together, in no fixed order. A result comes with the latest time of its rows; a row
    without a value has the earliest, so that windows keep their bounds. Works on streams too."""
    schema = StructType([StructField(c, df.schema[c].dataType) for c in (key, "time_ms", "value")])
    arrow = [to_arrow_type(f.dataType) for f in schema]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            pieces: dict[tuple, list] = {}
            for k, t, v in zip(*(rb.column(c).to_pylist() for c in schema.names)):
                piece = pieces.setdefault((k, None if t is None else t // piece_ms), [t, t, None])
                if t is not None:
                    piece[:2] = min(piece[0], t), max(piece[1], t)
                if v is not None:
                    piece[2] = v if piece[2] is None else fn(piece[2], v)
            rows = [(k, last, v) for (k, _), (_, last, v) in pieces.items()]
            rows += [(k, first, None) for (k, _), (first, last, _) in pieces.items() if first != last]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names=schema.names)

    return df.select(*schema.names).mapInArrow(fold, schema)


def reduce_lists(df: DataFrame, *, column: str, fn: Callable[[Any, Any], Any], out: str = "reduced") -> DataFrame:
    """Replace each list in ``column`` by ``out``, what ``fn`` folds its items to; rows with an
    empty list go. Works on streams too, where a window's values are collected until it closes."""
    kept = [c for c in df.columns if c != column]
    schema = StructType([*(df.schema[c] for c in kept), StructField(out, df.schema[column].dataType.elementType)])
    arrow_out = to_arrow_type(schema[out].dataType)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            folded = pa.array([reduce(fn, items.as_py()) for items in rb.column(column)], arrow_out)
            yield pa.RecordBatch.from_arrays([*(rb.column(c) for c in kept), folded], names=schema.names)

    return df.where(F.size(column) > 0).mapInArrow(fold, schema)


def apply_lists(df: DataFrame, *, keys: list[str], bounds: list[str], column: str,
                fn: Callable[[tuple, tuple, Iterator[tuple]], tuple], result: str) -> DataFrame:
    """Replace each list of structs in ``column`` by what ``fn(key, bounds, rows)`` returns, as in
    ``window_apply``; rows with an empty list go. Items come one after another, so a list is in
    Python's memory only as far as ``fn`` keeps it. Works on streams too."""
    group = [*keys, *bounds]
    schema = StructType([*(df.schema[c] for c in group), *_parse_datatype_string(result).fields])
    fields = df.schema[column].dataType.elementType.names
    # Items leave the list before they reach Python, so a batch has few of them, however long lists are.
    items = df.select(*group, F.posexplode(column).alias("_place", "_item")).select(
        *group, "_place", *(F.col("_item").getField(name).alias(f"_item_{k}") for k, name in enumerate(fields)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = (g + tuple(fn(g[:len(keys)], g[len(keys):], rows)) for g, rows in _lists(batches, len(group)))
        yield from _result_batches(done, schema)

    return items.mapInArrow(apply, schema)


def _lists(batches: Iterator[pa.RecordBatch], kept: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Lists whose items come as rows, one list after another: its first ``kept`` columns, and its
    items. The column between them is an item's place in its list."""
    begun = 0

    def number(row: tuple) -> int:
        nonlocal begun
        begun += row[kept] == 0
        return begun

    rows = (row for rb in batches for row in zip(*(c.to_pylist() for c in rb.columns)))
    for _, found in groupby(rows, number):
        first = next(found)
        yield first[:kept], (row[kept + 1:] for row in chain([first], found))


#: Results of a caller's window function that leave a task together.
RESULTS_PER_BATCH = 10_000


def _result_batches(done: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow = [to_arrow_type(f.dataType) for f in schema]
    while some := list(islice(done, RESULTS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), arrow)], names=schema.names)


def window_apply(windowed: DataFrame, *, keys: list[str], order: list[str], values: list[str],
                 fn: Callable[[tuple, tuple, Iterator[tuple]], tuple], result: str,
                 bounds: tuple[str, ...] = ("window_start_ms",)) -> DataFrame:
    """One row per window: keys, ``bounds`` and what ``fn`` makes of all the window's rows.

    ``fn(key, bounds, rows)`` gets the rows' ``values`` as tuples in ``order`` and returns a
    tuple with the columns that the DDL string ``result`` names. Rows come from a sorted
    partition one after another, so a window is in memory only as far as ``fn`` keeps it.
    Use ``window_reduce`` where an associative function will do: it splits long windows.
    """
    group = [*keys, *bounds]
    schema = StructType([windowed.schema[c] for c in group] + _parse_datatype_string(result).fields)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rb in batches:
            yield from zip(*(rb.column(c).to_pylist() for c in [*group, *values]))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for g, found in groupby(rows(batches), lambda r: r[:len(group)]):
            yield g + tuple(fn(g[:len(keys)], g[len(keys):], (r[len(group):] for r in found)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _result_batches(results(batches), schema)

    slim = windowed.select(*dict.fromkeys([*group, *order, *values]))
    return slim.repartition(*group).sortWithinPartitions(*group, *order).mapInArrow(apply, schema)


def tumbling_windows(df: DataFrame, *, time_ms: str, size_ms: int) -> DataFrame:
    """Tag rows with their epoch-aligned window start in ms; null times are dropped."""
    t = F.col(time_ms)
    return (df.where(t.isNotNull())
            .withColumn("window_start_ms", t - F.pmod(t, F.lit(size_ms).cast("long"))))


def session_windows(df: DataFrame, *, keys: list[str], time_ms: str, gap_ms: int,
                    segments: int | None = None) -> DataFrame:
    """Tag rows with their session start in ms (see ``rivulet.operators.windows``)."""
    return sessionize(df, keys=keys, time_ms=time_ms, gap_ms=gap_ms,
                      out="window_start_ms", segments=segments)
