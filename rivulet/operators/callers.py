"""Callers' own Python functions over single values: a scalar function, a predicate, or a table
function that gives zero or more rows for each value.

They take and return plain Python values. Spark hands the values over in Arrow batches, and only
the columns that a query uses are read. Built-in functions should be preferred where they will do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string


def value_function(fn: Callable[[Any], Any], result: DataType | str) -> Callable[[Column | str], Column]:
    """A column function that applies ``fn`` to each value; null stays null without a call.

    ``fn`` must depend on its argument alone: it is called once for equal values of a batch.
    A predicate is a function with the result ``boolean``, for use in ``DataFrame.where``.
    """
    result_type = _parse_datatype_string(result) if isinstance(result, str) else result
    arrow = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        results = pa.array([None if x is None else fn(x) for x in coded.dictionary.to_pylist()], arrow)
        return results.take(coded.indices)

    return lambda column: apply(F.col(column) if isinstance(column, str) else column)


def table_function(rows: DataFrame, fn: Callable[[Any], Iterable[tuple]], column: str, result: str,
                   keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of each row beside every row that ``fn`` gives for its ``column``.

    ``fn`` yields tuples with the columns that the DDL string ``result`` names. It isn't called
    for nulls, and rows for which it yields nothing go.
    """
    class Rows:
        def eval(self, value: Any) -> Iterator[tuple]:
            yield from fn(value)

    given = F.udtf(Rows, returnType=result)(F.col(column).outer())
    names = [f.name for f in _parse_datatype_string(result).fields]
    source = rows.where(F.col(column).isNotNull()).select(*dict.fromkeys([*(keep or []), column]))
    return source.lateralJoin(given).select(*(keep or []), *names)
