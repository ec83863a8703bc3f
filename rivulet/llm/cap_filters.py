"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it if it points close enough that way. The
directions are all pairs of codewords from two random codes, one for each half of the
components, so the filters that a vector passes are listed without scoring every one.
Vectors that share a filter are compared exactly. Vectors of the same direction are one point
with a weight, however many there are.

Halves of few components have few distinct codewords. Short vectors are therefore turned into
a space of ``LEAST_WIDTH`` dimensions first, which keeps their angles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.chunks import small_batches, whole_groups
from rivulet.llm.common import join_spread, saved, told_apart, with_keys
from rivulet.llm.components import connected
from rivulet.llm.vectors import matrix, rotation, usable

COSINE = 0.9
#: Independent codes, codewords for each half, and how many filters of a code a vector
#: passes on average. Of 4000 random pairs with a cosine of just 0.9, all shared one.
CODES, WORDS, PASSED = 20, 200, 3
#: Filters of vectors of one length have numbers below this.
FILTERS = CODES * WORDS**2
#: Signs that stand for a vector in the first comparison. With a cosine of 0.9 they differ in
#: 37 places on average; more than 70 lies 6 standard deviations off.
BITS, MOST_APART = 256, 70
LEAST_WIDTH = 16
#: A task compares at most two blocks of about this many vectors.
BLOCK = 500


@lru_cache(maxsize=4 * CODES)
def product_code(width: int, seed: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Codewords for both halves of turned vectors, and the score from which a vector passes."""
    rng, turn, half = np.random.default_rng(seed), rotation(width, 1000 + seed), (width + 1) // 2
    codes = []
    for part in (turn[:half], turn[half:]):
        words = rng.normal(size=(WORDS, len(part)))
        length = np.linalg.norm(words, axis=1, keepdims=True)
        codes.append(words / np.where(length > 0, length, 1) @ part / np.sqrt(2))
    trial = rng.normal(size=(200, width))
    trial /= np.linalg.norm(trial, axis=1, keepdims=True)
    scores = (trial @ codes[0].T)[:, :, None] + (trial @ codes[1].T)[:, None, :]
    return *codes, float(np.quantile(scores[:, ::5, ::5], 1 - PASSED / WORDS**2))


def passed_filters(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (vector, filter) where the vector passes, for unit vectors."""
    units = np.pad(units, ((0, 0), (0, max(0, LEAST_WIDTH - units.shape[1]))))
    rows, filters = zip(*(_decoded(units, code) for code in range(CODES)))
    return np.concatenate(rows), np.concatenate(filters)


def _decoded(units: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
    one, two, least = product_code(units.shape[1], code)
    a, b = units @ one.T, units @ two.T
    order = np.argsort(-b, axis=1)
    ranked = np.take_along_axis(b, order, 1)
    row, word = np.nonzero(a >= least - ranked[:, :1])
    # Scores lie between -1 and 1, so rows that are 4 apart make one ascending list.
    flat = (4.0 * np.arange(len(units))[:, None] - ranked).ravel()
    count = np.searchsorted(flat, 4.0 * row - (least - a[row, word]), "right") - row * WORDS
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row, word = np.repeat(row, count), np.repeat(word, count)
    return row, (code * WORDS + word) * WORDS + order[row, place]


def _units(vectors: pa.Array) -> np.ndarray:
    """Unit vectors as rows of a matrix, for vectors of one length."""
    values = matrix(vectors, len(vectors[0]))
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as connect the same rows."""
    part, edges = np.arange(len(linked)), []
    for a in range(len(linked)):
        for b in np.flatnonzero(linked[a] & (part != part[a])).tolist():
            if part[a] != part[b]:
                part[part == part[b]] = part[a]
                edges.append((a, b))
    return edges


def signs(units: np.ndarray) -> np.ndarray:
    """For each vector, on which side of ``BITS`` random planes it lies, as 64-bit words."""
    planes = np.random.default_rng(3).normal(size=(units.shape[1], BITS))
    return np.packbits(units @ planes > 0, axis=1).view(np.uint64)


def cells_with_likely_links(marks: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The cells, given in order, where two vectors lie on the same side of most planes."""
    found, at, shift = [], np.arange(len(cells)), 1
    while len(at):
        at = at[at + shift < len(cells)]
        at = at[cells[at] == cells[at + shift]]
        near = np.bitwise_count(marks[at] ^ marks[at + shift]).sum(1, dtype=np.int64) <= MOST_APART
        found.append(np.unique(cells[at[near]]))
        at = at[~np.isin(cells[at], found[-1])] if near.any() else at
        shift += 1
    return np.unique(np.concatenate(found)) if found else cells


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "vector", 64_000):
        widths = pc.list_value_length(batch["vector"]).to_numpy()
        for width in np.unique(widths).tolist():
            part = batch.filter(pa.array(widths == width))
            units = _units(part["vector"])
            row, found = passed_filters(units)
            marks = pa.array([x.tobytes() for x in signs(units)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(row)), pa.array(found + width * FILTERS), marks.take(pa.array(row))],
                ["id", "filter", "signs"])


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "cell", 20_000):
        marks = np.frombuffer(b"".join(batch["signs"].to_pylist()), np.uint64).reshape(-1, BITS // 64)
        cells = batch["cell"].to_numpy()
        begins = np.searchsorted(cells, cells_with_likely_links(marks, cells))
        yield pa.RecordBatch.from_arrays([batch["filter"].take(pa.array(begins))], ["filter"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect each cell's vectors, and as (a, null, n) how many rows ``a``
    links to that it did not meet in an earlier filter."""
    for batch in whole_groups(batches, "cell", 500):
        cells = batch["cell"].to_numpy()
        ids, own, group, weight = (batch[x].to_numpy() for x in ("id", "own", "filter", "weight"))
        whole, rows = batch["whole"].to_numpy(zero_copy_only=False), []
        begins = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        for begin, end in zip(begins, begins[1:]):
            part = slice(begin, end)
            units = _units(batch["vector"][part])
            linked = np.einsum("ik,jk->ij", units, units, optimize=True) >= COSINE
            np.fill_diagonal(linked, False)
            if not whole[begin]:
                linked &= own[part][:, None] != own[part][None, :]
            rows += [(int(ids[begin + a]), int(ids[begin + b]), 0) for a, b in _forest(linked)]
            # A pair counts in the first filter that both pass.
            lists = [x.values.to_numpy() for x in batch["filters"][begin:end]]
            owner = np.repeat(np.arange(end - begin), [len(x) for x in lists])
            names = np.concatenate(lists)
            owner, names = owner[names < group[begin]], names[names < group[begin]]
            if len(names):
                columns = np.unique(names, return_inverse=True)[1]
                passes = np.zeros((end - begin, columns.max() + 1), np.float32)
                passes[owner, columns] = 1
                linked &= passes @ passes.T == 0
            rows += [(int(x), None, int(n)) for x, n in zip(ids[part], linked @ weight[part]) if n]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["a", "b", "n"])


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row its key, ``n_links`` (other vectors with a cosine of 0.9 or more),
    ``component_id`` (the smallest key that links reach) and ``kept`` (it is that one).

    Vectors that are null, zero or hold null or non-finite components link with nothing, and
    vectors of different lengths don't link. Rows with the same key and vector count
    as one and get the same result; rows that share a key, or have none, but differ in the
    vector are vectors of their own. Other columns are ignored. Where many vectors share a filter,
    they are compared block by block; a task returns counts and as few links as connect its
    vectors, never all pairs.
    """
    rows = told_apart(rows.select(key, vector), key, vector)
    every = usable(rows.where("row_id = first_id"), "first_id", vector)
    # Divided by their largest component, multiples of one vector are mostly equal.
    largest = F.array_max(F.transform("vector", F.abs))
    every = saved(every.select("id", F.transform("vector", lambda x: x / largest).alias("vector")), "directions")
    vectors = saved(every.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "points")

    passed = saved(vectors.mapInArrow(_filters, "id long, filter long, signs binary"), "filters")
    groups = passed.groupBy("filter").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("ids")).where("n > 1")
    # Many filters hold the same vectors; one of them is enough.
    groups = saved(groups.groupBy("n", "least", "ids").agg(F.min("filter").alias("filter")).select(
        "filter", F.ceil(F.col("n") / BLOCK).alias("blocks")), "filter-groups")
    likely = _in_cells(passed.join(groups, "filter")).mapInArrow(_promising, "filter long").distinct()
    members = saved(passed.drop("signs").join(groups.join(likely, "filter"), "filter"), "likely-groups")
    lists = members.groupBy("id").agg(F.collect_list("filter").alias("filters"))
    compared = _in_cells(members.join(vectors.join(lists, "id"), "id"))
    found = saved(compared.select("id", "cell", "filter", "own", "whole", "weight", "vector", "filters").mapInArrow(
        _compared, "a long, b long, n long"), "vector-links")
    classes = connected(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    points = vectors.join(classes, "id", "left").join(counts, "id", "left").select(
        "vector", F.col("weight").alias("n"), F.coalesce("component", "id").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    found = join_spread(every, points, ["vector"], every.count(), "id").drop("vector")
    component = F.coalesce("component", "first_id")
    return with_keys(rows.select(key, "first_id").join(found, F.col("first_id") == F.col("id"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("first_id")).alias("kept")), ["component_id"], rows, key)


def _in_cells(members: DataFrame) -> DataFrame:
    """Rows with ``filter`` and ``blocks``, once for each pair of blocks that their own is in."""
    dealt = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return dealt.withColumn("whole", low == high).withColumn("cell", F.xxhash64("filter", low, high)).drop(
        "other").repartition("cell").sortWithinPartitions("cell")
