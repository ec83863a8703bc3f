"""A uniform random shuffle into shards of exact size.

Rows are dealt to random groups. A hypergeometric communication matrix says how many rows
of each group go to each block of each shard, just as a uniform shuffle of all rows would
have it. Each group is permuted and dealt by its line of the matrix, and each block is
permuted again.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import default_segments

#: The driver draws at most so many counts.
MATRIX_CELLS = 1_000_000


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls, taken from ``good`` and ``bad`` ones, are good.

    Inverts the distribution outwards from its mode, so the cost grows with its spread only.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    peak = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - peak
    up = down = mode
    p_up = p_down = peak
    while left > 0 and (up < high or down > low) and p_up + p_down > 0:
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        else:
            p_up = 0.0
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        else:
            p_down = 0.0
    return mode


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> list[list[int]]:
    """Random counts with these sums, distributed as a uniform shuffle of all rows would have them."""
    rng, room, matrix = random.Random(seed), list(columns), []
    for count in rows:
        line, rest = [], sum(room)
        for k, free in enumerate(room):
            rest -= free
            taken = hypergeometric(rng, free, rest, count)
            line.append(taken)
            room[k] -= taken
            count -= taken
        matrix.append(line)
    return matrix


def shuffle_to_shards(rows: DataFrame, key: str, shards: int = 8, seed: int = 29,
                      groups: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard).

    Shard sizes differ by one row at most. Every arrangement is equally likely, up to the
    quality of the hash. The result depends on the rows, ``seed`` and ``groups`` (default:
    the session's number of shuffle partitions), so reruns agree. ``key`` should tell rows
    apart; nulls and repeated keys are placed like others, and fully equal rows are
    interchangeable. Input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    groups = min(groups or default_segments(spark), MATRIX_CELLS // shards)
    blocks = max(1, min(-(-groups // shards), MATRIX_CELLS // (groups * shards)))
    rows = rows.drop("shard", "slot")
    mixed = [F.xxhash64(F.lit(seed), F.col(key)), F.xxhash64(F.lit(seed + 1), F.col(key)),
             F.xxhash64(F.lit(seed + 2), F.col(key))]
    dealt = rows.withColumn("_group", F.pmod(mixed[0], F.lit(groups)).cast("int"))
    found = {r["_group"]: r["count"] for r in dealt.groupBy("_group").count().collect()}
    counts, total, cells = [found.get(g, 0) for g in range(groups)], sum(found.values()), shards * blocks
    sizes = []
    for s in range(shards):
        own = total // shards + (s < total % shards)
        sizes += [own // blocks + (b < own % blocks) for b in range(blocks)]
    matrix = communication_matrix(counts, sizes, seed)
    starts = [sum(sizes[k - k % blocks:k]) for k in range(cells)]
    # One line for each group, so its size doesn't depend on the rows.
    lines = spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(matrix)), "array<array<bigint>>")).alias(
        "_line", "_counts"))
    ends = F.aggregate("_counts", F.array(F.lit(0).cast("long")), lambda acc, n: F.concat(
        acc, F.array(F.element_at(acc, -1) + n)))
    lines = lines.select("_line", F.slice(ends, 2, cells).alias("_ends"))
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    rank = F.row_number().over(Window.partitionBy("_group").orderBy(mixed[1], tie)) - 1
    cell = F.size(F.filter("_ends", lambda end: end <= F.col("_rank")))
    placed = dealt.withColumn("_rank", rank).join(
        F.broadcast(lines), F.col("_group") == F.col("_line")).withColumn("_cell", cell)
    place = F.row_number().over(Window.partitionBy("_cell").orderBy(mixed[2], tie)) - 1
    first = F.get(F.from_json(F.lit(json.dumps(starts)), "array<bigint>"), F.col("_cell"))
    return placed.withColumn("shard", F.floor(F.col("_cell") / blocks).cast("int")).withColumn(
        "slot", (first + place).cast("long")).select(*[f"`{c}`" for c in rows.columns], "shard", "slot")
