"""Nearest neighbours by multi-index hashing.

Vectors get binary codes from rotations that are learnt to lose little at rounding. Codes
are cut into substrings of 16 bits, each with an index of its own. If two codes differ in at
most ``r`` bits, then by the pigeonhole principle some substring differs in at most its share
of ``r``, so probing every index within that share finds all codes within ``r``. The found
vectors are then ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.chunks import whole_groups
from rivulet.llm.common import saved, told_apart, with_keys
from rivulet.llm.vectors import dimension, matrix, rotation, usable

BITS, SUBSTRING = 256, 16
#: The model is fitted on at most so many vectors, and so many numbers.
SAMPLE_ROWS, SAMPLE_SIZE = 10_000, 4_000_000
#: The share of true neighbours in the sample that the radius must reach.
REACHED = 0.98
#: A task searches at most about so many vectors for about so many queries.
ROWS, QUERIES = 50_000, 2_000


@dataclass
class HammingCode:
    """Codes of ``BITS`` bits or a little more: the sign of rotated, centred vectors."""

    centre: np.ndarray
    turns: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The substrings of each vector's code."""
        bits = np.packbits((vectors - self.centre) @ self.turns > 0, axis=1)
        return np.ascontiguousarray(np.pad(bits, ((0, 0), (0, bits.shape[1] % 2)))).view(np.uint16)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)


def fit_code(sample: np.ndarray, neighbours: int, steps: int = 15) -> HammingCode:
    """Learn rotations by turns: round to signs, then turn the vectors towards them. The radius
    is the one that reaches nearly all true neighbours of some vectors within the sample."""
    width, centre = sample.shape[1], sample.mean(0)
    centred, turns = sample - centre, []
    for seed in range(-(-BITS // width)):
        turn = rotation(width, seed)
        for _ in range(steps):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turn))
            turn = left @ right
        turns.append(turn)
    code = HammingCode(centre, np.concatenate(turns, 1))
    codes, found = code.encode(sample), []
    for k in range(min(300, len(sample))):
        apart = ((sample - sample[k])**2).sum(1)
        near = np.argsort(apart, kind="stable")[:neighbours + 1]
        found.append(_distance(codes[near], codes[k]))
    code.radius = int(np.ceil(np.quantile(np.concatenate(found), REACHED)))
    return code


class SubstringIndexes:
    """One index for each substring: its values in order, and the rows that have them."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, counts = np.unique(column, return_counts=True)
            self.tables.append((order, values, counts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        share, more = divmod(radius, len(self.tables))
        found = np.zeros(len(self.codes), bool)
        for k, (order, values, counts) in enumerate(self.tables):
            near = np.bitwise_count(values ^ code[k]) <= share - (k > more)
            found[order[np.repeat(near, counts)]] = True
        rows = np.flatnonzero(found)
        return rows[_distance(self.codes[rows], code) <= radius]


def nearest(rows: DataFrame, is_query: Column, neighbours: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The nearest rows found for each query row, itself excepted: ``query_id``, ``rank`` (from
    1), the key and ``score`` (Euclidean distance in double precision).

    Ties go to the smaller key. A query gets fewer rows only if there are no more. Vectors
    that are null, zero or hold null or non-finite components take no part, nor do those
    whose length isn't the most common one. Other columns are ignored.

    All rows are indexed, in blocks, and every block of queries meets every block of rows.
    """
    rows = told_apart(rows.select(key, vector, is_query.alias("asks")), key, vector)
    vectors = usable(rows.where("row_id = first_id"), "first_id", vector)
    queries = usable(rows.where("asks"), "first_id", vector).dropDuplicates(["id"])
    width = dimension(vectors)
    vectors, queries = (x.where(F.size("vector") == width) for x in (vectors, queries))
    n_rows, n_queries = vectors.count(), queries.count()
    most = min(SAMPLE_ROWS, SAMPLE_SIZE // max(width, 1))
    picked = vectors.orderBy(F.xxhash64(F.lit(3), "id")).limit(most).select("vector").toArrow()["vector"]
    code = fit_code(matrix(picked.combine_chunks(), width), neighbours) if n_rows else None
    row_blocks, query_blocks = -(-n_rows // ROWS), -(-n_queries // QUERIES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell", 1):
            for cell in np.unique(batch["cell"].to_numpy()):
                part = batch.filter(pa.array(batch["cell"].to_numpy() == cell))
                asks, ids, values = part["asks"].to_numpy(zero_copy_only=False), part["id"].to_numpy(), matrix(part["vector"], width)
                row_ids, row_values = ids[~asks], values[~asks]
                if not len(row_ids) or not asks.any():
                    continue
                index, found = SubstringIndexes(code.encode(row_values)), []
                for one, value, own in zip(ids[asks], values[asks], code.encode(values[asks])):
                    radius = code.radius
                    while True:
                        near = index.within(own, radius)
                        near = near[row_ids[near] != one]
                        if len(near) >= neighbours or radius >= 16 * code_length:
                            break
                        radius += 16
                    score = np.sqrt(((row_values[near] - value)**2).sum(1))
                    best = np.lexsort((row_ids[near], score))[:neighbours]
                    found += zip([one] * len(best), row_ids[near][best], score[best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*found) if found else ([], [], []), (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "id", "score"])

    code_length = -(-(code.turns.shape[1] if code else 0) // SUBSTRING)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    sides = vectors.select("*", F.lit(False).alias("asks"), deal(row_blocks).alias("r"), every(query_blocks).alias("q")).union(
        queries.select("*", F.lit(True).alias("asks"), every(row_blocks).alias("r"), deal(query_blocks).alias("q")))
    sides = sides.withColumn("cell", F.col("r") * max(query_blocks, 1) + F.col("q")).drop("r", "q")
    found = saved(sides.repartition(max(1, row_blocks * query_blocks), "cell").sortWithinPartitions("cell").mapInArrow(
        search, "query_id long, id long, score double"), "neighbours")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= neighbours)
    return with_keys(best, ["query_id", "id"], rows, key).select("query_id", "rank", F.col("id").alias(key), "score")
