"""Keyed processors over packed rows.

Spark converts the rows of ``transformWithState`` one by one, which takes far longer than most
processors. Here each key's rows pass through it as a few binary values, so that the
conversion works on whole columns. The processor still gets and returns plain rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues,
)
from pyspark.sql.types import StructType

#: A task packs about so many bytes of rows at once; a packed output value has at most so many rows.
PACKED_BYTES, PACKED_ROWS = 16 << 20, 10_000


class SortedRows(Iterator[Row]):
    """Rows that come sorted by their column ``order``."""

    def __init__(self, rows: Iterator[Row], order: str) -> None:
        self.rows, self.order = rows, order

    def __next__(self) -> Row:
        return next(self.rows)


def _values(column: pa.Array) -> list:
    """The column's Python values; numbers without a detour by way of single scalars."""
    kind = column.type
    if not (pa.types.is_integer(kind) or pa.types.is_floating(kind)):
        return column.to_pylist()
    missing = np.flatnonzero(column.is_null()) if column.null_count else ()
    values = (column.fill_null(0) if column.null_count else column).to_numpy(zero_copy_only=False).tolist()
    for place in missing:
        values[place] = None
    return values


class PackedProcessor(StatefulProcessor):
    """Runs ``processor`` on packed rows of the schema ``taken`` and packs what it returns.

    With ``order``, a key's rows in a micro-batch come sorted by that column. They are held as
    columns; only ``PACKED_ROWS`` of them at a time are Python objects.
    """

    def __init__(self, processor: StatefulProcessor, key: str, order: str | None, taken: pa.Schema, made: pa.Schema) -> None:
        self.processor, self.key, self.order, self.taken, self.made = processor, key, order, taken, made

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.processor.init(handle)

    def close(self) -> None:
        self.processor.close()

    def handleInputRows(self, key: Any, rows: Iterable[Row], timerValues: TimerValues) -> Iterator[Row]:
        batches = [pa.ipc.read_record_batch(pa.py_buffer(row["rows"]), self.taken) for row in rows]
        plain = self._rows(key[0], batches)
        return self._packed(self.processor.handleInputRows(
            key, SortedRows(plain, self.order) if self.order else plain, timerValues))

    def handleExpiredTimer(self, key: Any, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        return self._packed(self.processor.handleExpiredTimer(key, timerValues, expiredTimerInfo))

    def _rows(self, key: Any, batches: list[pa.RecordBatch]) -> Iterator[Row]:
        if self.order and len(batches) > 1:  # one batch alone was sorted when it was packed
            batches = pa.Table.from_batches(batches).sort_by(self.order).to_batches()
        make = Row(*self.taken.names)
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED_ROWS):
                part = batch.slice(start, PACKED_ROWS)
                yield from map(make, *([key] * part.num_rows if name == self.key else _values(part[name])
                                       for name in self.taken.names))

    def _packed(self, rows: Iterable[Row]) -> Iterator[Row]:
        rows, names = iter(rows), tuple(self.made.names)
        flat = not any(pa.types.is_nested(x) for x in self.made.types)
        while part := list(islice(rows, PACKED_ROWS)):
            if flat and all(tuple(row.__fields__) == names for row in part):
                batch = pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*part), self.made.types)], schema=self.made)
            else:
                batch = pa.RecordBatch.from_pylist([row.asDict(True) for row in part], schema=self.made)
            yield Row(rows=batch.serialize().to_pybytes())


def _pack(key: str, order: str | None):
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        codes = pc.dictionary_encode(table[key], null_encoding="encode").combine_chunks().indices
        by = pa.table({"code": codes} | ({"order": table[order]} if order else {}))
        places = pc.sort_indices(by, [(name, "ascending") for name in by.column_names])
        whole, codes = table.take(places).combine_chunks().to_batches()[0], codes.take(places).to_numpy()
        begins = np.append(0, np.flatnonzero(codes[1:] != codes[:-1]) + 1)
        values = [whole.slice(a, b - a).serialize().to_pybytes() for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(codes)])]
        return pa.RecordBatch.from_arrays([whole[key].take(pa.array(begins)), pa.array(values, pa.binary())], [key, "rows"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= PACKED_BYTES:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)
    return pack


def _unpack(schema: pa.Schema):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for value in batch["rows"]:
                held.append(pa.ipc.read_record_batch(value.as_buffer(), schema))
                size += held[-1].num_rows
                if size >= PACKED_ROWS:
                    yield pa.concat_batches(held)
                    held, size = [], 0
        if held:
            yield pa.concat_batches(held)
    return unpack


def process_packed(rows: DataFrame, key: str, processor: StatefulProcessor, output_schema: str, time_mode: str,
                   order: str | None = None) -> DataFrame:
    """``rows.groupBy(key).transformWithState(processor, ...)`` in append mode, with packed rows.

    Not for event time: packed rows hide the column that holds the watermark.
    """
    def arrow(schema) -> pa.Schema:
        return rows.sparkSession.createDataFrame([], schema).toArrow().schema

    # A key's rows meet in one task before they are packed, so that they make few values.
    packed = rows.repartition(key).mapInArrow(_pack(key, order), StructType([rows.schema[key]]).add("rows", "binary"))
    taken, made = arrow(rows.schema), arrow(output_schema)
    done = packed.groupBy(key).transformWithState(
        PackedProcessor(processor, key, order, taken, made), "rows binary", "Append", time_mode)
    return done.mapInArrow(_unpack(made), output_schema)
