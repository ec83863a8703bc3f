"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import join_spread, saved


def _to_least(edges: DataFrame, total: int) -> DataFrame:
    """Link each ``a`` and its neighbours ``b`` to the least of them, as (larger, smaller).
    ``total`` is the number of edges or more; a node with many neighbours takes many tasks."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count(F.lit(1)).alias("n"))
    return join_spread(edges, least, ["a"], total, "b")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id in reach) of every id in ``links`` (a, b).

    Alternates two steps until nothing changes: link larger neighbours to a node's least
    neighbour, then link smaller ones and the node itself. Every step is a grouping and a
    join over the links, and the number of rounds grows with the logarithm of their number.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, 2 * state[0]).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_least(large.distinct(), 2 * state[0])
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = saved(small.where("a > b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
