"""Running (prefix) aggregates in arrival order, per key or over the whole input.

A running aggregate written as ``agg(v).over(partitionBy(key).orderBy(seq))`` sends every
row of a key to one task, and one without a key plans as a single-partition exchange.
Both break down when one key holds a large share of the data. This module computes the
same results with a segmented scan:

1. Cut the order column into about ``segments`` contiguous ranges between quantiles (one
   cheap pass), so that a few stray values don't empty the other ranges.
2. Within each (key, segment), take the running aggregate with a window. A hot key is
   now spread over up to ``segments`` tasks.
3. Aggregate each (key, segment) to one total; the table of totals has at most
   min(rows, keys * segments) rows and no key has more than ``segments`` of them.
4. Running-combine those totals per key in segment order to get, for each
   (key, segment), the aggregate of all earlier segments, and combine it into every row.

Without keys the totals table has at most ``segments`` rows, so it is broadcast: that
size bound is fixed by the parameter, not by the data.
The aggregate must be associative: sum, max, min and count are supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DataType, DateType, StringType, TimestampNTZType, TimestampType,
)

from rivulet.session import default_segments

#: Stretches with about equally many rows that the order column is cut into first.
STRETCHES = 16

_AGGS = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "count": F.count,
}
_SEG = "_seg"
_LOCAL = "_local"
_TOTAL = "_seg_total"
_PRIOR = "_prior"


def aggregate_of(how: str):
    return _AGGS[how]


def combine(how: str, prior: Column, local: Column) -> Column:
    """The aggregate of two stretches of rows from the aggregate of each."""
    if how in ("sum", "count"):
        return F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(prior, local)
    return F.least(prior, local)


def order_segments(df: DataFrame, order_col: str, segments: int,
                   bounds: tuple[int, int] | None = None) -> Column:
    """Column with the segment index of each row: contiguous ranges of ``order_col``.

    ``bounds`` may give a known (low, high) range over which the column is spread evenly;
    otherwise one aggregate pass finds quantiles. Each stretch between two of them is cut
    into ranges of equal width.
    """
    if bounds is None:
        shares = [k / STRETCHES for k in range(STRETCHES + 1)]
        row = df.agg(F.min(order_col), F.percentile_approx(order_col, shares, 1000), F.max(order_col)).first()
        cuts = sorted({int(row[0]), *map(int, row[1]), int(row[2]) + 1}) if row[0] is not None else []
    else:
        cuts = [int(bounds[0]), int(bounds[1]) + 1] if bounds[0] is not None else []
    if not cuts:
        return F.lit(0).cast("long")
    each = max(1, -(-segments // (len(cuts) - 1)))
    found = None
    for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        own = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(-(-(hi - lo) // each))) + F.lit(k * each)
        found = F.when(F.col(order_col) < hi, own) if found is None else found.when(F.col(order_col) < hi, own)
    return found.cast("long")


def _stand_in(dtype: DataType) -> Column:
    if isinstance(dtype, (StringType, BinaryType)):
        return F.lit("").cast(dtype)
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    return F.lit(0).cast(dtype)


def null_safe_keys(df: DataFrame, keys: list[str], prefix: str = "_rk"
                   ) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for ``keys``: for each key, its value with nulls replaced by
    the type's zero value, and whether it was null. Grouping, partitioning and plain
    equi-joins on the stand-ins treat a null key as one group, and, unlike null-safe
    join conditions, keep the data's hash partitioning usable by later joins."""
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        df = df.withColumn(f"{prefix}{i}", F.coalesce(F.col(k), _stand_in(dtype))).withColumn(
            f"{prefix}{i}_null", F.col(k).isNull())
        cols += [f"{prefix}{i}", f"{prefix}{i}_null"]
    return df, cols


def running_aggregate(df: DataFrame, *, keys: list[str], order: list[str], value: Column | str,
                      how: str = "sum", out: str = "running",
                      segments: int | None = None,
                      bounds: tuple[int, int] | None = None,
                      before: DataFrame | None = None) -> DataFrame:
    """Add column ``out``: ``how`` of ``value`` over this key's rows up to this row.

    ``order`` lists the ordering columns; the first must be numeric and rise with arrival.
    Rows are ordered by all of them, which must be unique within a key. ``bounds`` may
    give the (low, high) range of the first order column when it is already known. Null
    values are
    skipped (a running sum or count starts at 0; a running max or min is null until a
    value is seen). Null keys form one group. ``before`` may give what each key's earlier
    rows, outside ``df``, came to: the keys and ``value``.
    """
    spark = df.sparkSession
    segments = segments or default_segments(spark)
    val = F.col(value) if isinstance(value, str) else value
    agg = _AGGS[how]
    keyed, kcols = null_safe_keys(df, keys)
    base = keyed.withColumn(_SEG, order_segments(df, order[0], segments, bounds))
    local_w = (Window.partitionBy(*kcols, _SEG).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumn(_LOCAL, agg(val).over(local_w))

    totals = base.groupBy(*kcols, _SEG).agg(agg(val).alias(_TOTAL))
    prior_w = Window.partitionBy(*kcols).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    merge = F.sum if how == "count" else agg
    if before is not None:
        earlier = null_safe_keys(before, keys)[0].select(
            *kcols, F.lit(-1).cast("long").alias(_SEG), F.col("value").alias(_TOTAL))
        totals = totals.unionByName(earlier)
    priors = (totals.withColumn(_PRIOR, merge(F.col(_TOTAL)).over(prior_w))
              .where(F.col(_PRIOR).isNotNull())
              .select(*kcols, _SEG, _PRIOR))
    if not keys:
        priors = F.broadcast(priors)
    joined = local.join(priors, [*kcols, _SEG], "left")
    result = joined.withColumn(out, combine(how, F.col(_PRIOR), F.col(_LOCAL)))
    return result.drop(_SEG, _LOCAL, _PRIOR, *kcols)
