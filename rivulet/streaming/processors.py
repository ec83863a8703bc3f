"""Per-key stateful functions: ``StatefulProcessor`` classes for ``transformWithState`` (plain
rows, with state and timers through the processor handle), and functions for
``applyInPandasWithState`` (frames, with the state handed over).

Each keeps one value per key in Spark's state store, so state is partitioned by key
across the cluster, checkpointed with the query, and restored on restart. Within a
micro-batch a key's rows are applied in arrival order; the rows of one key in one batch
are bounded by the source's per-trigger limit (``maxFilesPerTrigger``).

Processors return plain typed columns; messages and labels are added afterwards with
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues,
)

from rivulet.streaming.packed import SortedRows


def _key_value(key: Any) -> Any:
    return key[0] if isinstance(key, tuple) else key


def _ordered(rows: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame()
    pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return pdf.sort_values(order, kind="stable")


def _in_order(rows: Iterable[Row], order: str) -> Iterable[Row]:
    if isinstance(rows, SortedRows) and rows.order == order:
        return rows
    return sorted(rows, key=itemgetter(order))


class RunningSum(StatefulProcessor):
    """Running 64-bit sum of ``value`` per key in ``order``; nulls add nothing.

    Emits (order, key, ``out``) for every input row.
    """

    def __init__(self, key: str, order: str, value: str, out: str) -> None:
        self.order, self.value, self.made = order, value, Row(order, key, out)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInputRows(self, key: Any, rows: Iterable[Row], timerValues: TimerValues) -> Iterator[Row]:
        known = self.total.get()
        total = known[0] if known else 0
        for row in _in_order(rows, self.order):
            total += row[self.value] or 0
            yield self.made(row[self.order], _key_value(key), total)
        self.total.update((total,))


class RunningMax(StatefulProcessor):
    """Running maximum of ``value`` per key in ``order``; null and NaN are skipped.

    Emits (order, key, ``out``) for every input row; ``out`` is null until a value is seen.
    """

    def __init__(self, key: str, order: str, value: str, out: str) -> None:
        self.order, self.value, self.made = order, value, Row(order, key, out)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getValueState("best", "best double")

    def handleInputRows(self, key: Any, rows: Iterable[Row], timerValues: TimerValues) -> Iterator[Row]:
        known = self.best.get()
        before = best = known[0] if known else None
        for row in _in_order(rows, self.order):
            value = row[self.value]
            if value is not None and value == value and (best is None or value > best):
                best = value
            yield self.made(row[self.order], _key_value(key), best)
        if best != before:
            self.best.update((best,))


def running_sum_fn(key_col: str, order: str, value: str, out: str):
    """``applyInPandasWithState`` function: the running 64-bit sum of ``value`` per key in
    ``order`` (nulls add nothing); emits (order, key, ``out``) per row. State: the total."""
    def apply(key, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = _ordered(rows, order)
        if pdf.empty:
            return
        start = state.get[0] if state.exists else 0
        running = pd.to_numeric(pdf[value]).fillna(0).astype("int64").cumsum() + int(start)
        state.update((int(running.iloc[-1]),))
        yield pd.DataFrame({order: pdf[order].astype("int64").to_numpy(),
                            key_col: [_key_value(key)] * len(pdf), out: running.to_numpy()})
    return apply


def running_max_fn(key_col: str, order: str, value: str, out: str):
    """``applyInPandasWithState`` function: the running maximum of ``value`` per key in
    ``order``, null and NaN skipped; emits (order, key, ``out``) per row. State: the max."""
    def apply(key, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = _ordered(rows, order)
        if pdf.empty:
            return
        prior = state.get[0] if state.exists else np.nan
        prior = np.nan if prior is None else prior
        values = pd.to_numeric(pdf[value]).astype("float64")
        running = np.fmax(values.cummax().ffill().to_numpy(), prior)
        state.update((None if np.isnan(running[-1]) else float(running[-1]),))
        yield pd.DataFrame({order: pdf[order].astype("int64").to_numpy(),
                            key_col: [_key_value(key)] * len(pdf), out: running})
    return apply


REGISTERED = "Registered Timer for: "
TRIGGERED = "Timer triggered for key: "


class FollowupTimers(StatefulProcessor):
    """Processing-time follow-ups: every arriving row emits a registration and sets a
    timer ``delay_ms`` after the batch's processing time; each timer that fires emits a
    follow-up. Timers are never cancelled; a key's rows in one batch share one timer.

    Emits (kind, key, event_ts_ms, message).
    """

    made = Row("kind", "key", "event_ts_ms", "message")

    def __init__(self, delay_ms: int = 5000) -> None:
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    @staticmethod
    def _text(key: Any) -> str:
        value = _key_value(key)
        return "null" if value is None else str(value)

    def handleInputRows(self, key: Any, rows: Iterable[Row], timerValues: TimerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        self.handle.registerTimer(now + self.delay_ms)
        for _ in rows:
            yield self.made("registered", _key_value(key), now, REGISTERED + self._text(key))

    def handleExpiredTimer(self, key: Any, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        yield self.made("triggered", _key_value(key), expiredTimerInfo.getExpiryTimeInMs(), TRIGGERED + self._text(key))


class ArrivalGaps(StatefulProcessor):
    """Per key: the number of arrivals so far and the milliseconds since the key's
    previous arrival (null for its first). State: (count, last arrival in ms).

    Emits (order, key, arrivals, gap_ms) for every input row.
    """

    def __init__(self, key: str, order: str, time_ms: str) -> None:
        self.order, self.time_ms, self.made = order, time_ms, Row(order, key, "arrivals", "gap_ms")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "arrivals long, last_ms long")

    def handleInputRows(self, key: Any, rows: Iterable[Row], timerValues: TimerValues) -> Iterator[Row]:
        arrivals, last = self.last.get() or (0, None)
        for row in _in_order(rows, self.order):
            arrivals, now = arrivals + 1, row[self.time_ms]
            yield self.made(row[self.order], _key_value(key), arrivals, None if last is None else now - last)
            last = now
        self.last.update((arrivals, last))
