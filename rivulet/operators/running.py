"""Running operators that take either a bounded or a streaming DataFrame.

On a bounded frame they use the skew-proof segmented scan (``rivulet.operators.scan``).
On a streaming frame they keep one value per key in Spark's state store
(``applyInPandasWithState``), so the running value carries across micro-batches and
restarts; within a batch, a key's rows apply in ``order``. Both forms give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import running_aggregate


def running_total(df: DataFrame, *, key: str, order: str, value: str,
                  out: str = "total") -> DataFrame:
    """(order, key, out): the key's 64-bit sum of non-null ``value`` so far (from 0)."""
    if df.isStreaming:
        from rivulet.streaming.processors import running_sum_fn
        schema = f"{order} long, {key} {df.schema[key].dataType.simpleString()}, {out} long"
        # Nulls would turn a batch's long values into doubles on their way to Python.
        whole = df.withColumn(value, F.coalesce(F.col(value).cast("long"), F.lit(0)))
        return whole.groupBy(key).applyInPandasWithState(
            running_sum_fn(key, order, value, out), schema, f"{out} long", "append",
            "NoTimeout")
    summed = running_aggregate(df, keys=[key], order=[order],
                               value=F.col(value).cast("long"), how="sum", out=out)
    return summed.select(order, key, out)


def running_maximum(df: DataFrame, *, key: str, order: str, value: str,
                    out: str = "max_value") -> DataFrame:
    """(order, key, out): the key's largest non-null, non-NaN ``value`` so far."""
    if df.isStreaming:
        from rivulet.streaming.processors import running_max_fn
        schema = f"{order} long, {key} {df.schema[key].dataType.simpleString()}, {out} double"
        return df.groupBy(key).applyInPandasWithState(
            running_max_fn(key, order, value, out), schema, "best double", "append",
            "NoTimeout")
    v = F.col(value).cast("double")
    maxed = running_aggregate(df, keys=[key], order=[order], value=F.when(~F.isnan(v), v),
                              how="max", out=out)
    return maxed.select(order, key, out)
