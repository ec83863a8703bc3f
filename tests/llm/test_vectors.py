"""Vector operators against brute force. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.cap_filters import near_duplicate_vectors
from rivulet.llm.hamming_index import nearest

COLUMNS = "vec_id long, embedding array<float>, n_links string"


@pytest.fixture(scope="module")
def vectors() -> dict[int, list]:
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(400, 24)).astype(np.float32)
    rows[200:330] = rows[7] + 0.08 * rng.normal(size=(130, 24))
    rows[330:340] = rows[8]
    return dict(enumerate(rows.tolist()))


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], []]
    rows = [*vectors.items(), *((1000 + k, x) for k, x in enumerate(odd))]
    return spark.createDataFrame([(k, x, "clash") for k, x in rows], COLUMNS).repartition(3)


def test_links_and_components_equal_brute_force(spark, table, vectors, monkeypatch):
    monkeypatch.setattr("rivulet.llm.cap_filters.BLOCK", 40)
    units = np.array(list(vectors.values()))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 12) > 0
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    for k in vectors:
        assert got.pop(k) == (linked[k].sum() - 1, np.flatnonzero(reach[k])[0], np.flatnonzero(reach[k])[0] == k)
    assert got == {k: (0, k, True) for k in range(1000, 1007)}
    assert near_duplicate_vectors(spark.createDataFrame([], COLUMNS)).count() == 0


def test_nearest_reach_most_true_neighbours(spark, table, vectors, monkeypatch):
    monkeypatch.setattr("rivulet.llm.hamming_index.ROWS", 150)
    monkeypatch.setattr("rivulet.llm.hamming_index.QUERIES", 20)
    values, hits = np.array(list(vectors.values())), 0
    got = nearest(table, F.col("vec_id") % 10 == 0).collect()
    for query in range(0, 400, 10):
        apart = np.sqrt(((values - values[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(400), apart))[:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [x[0] for x in own] == list(range(1, 11))
        assert all(abs(score - apart[k]) < 1e-12 for _, k, score in own)
        hits += len({x[1] for x in own} & set(best.tolist()))
    assert len(got) == 400 and hits >= 0.9 * 400
    assert nearest(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0
    few = nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_repeated_rows_take_one_rank(spark, table, vectors):
    def ranked(rows):
        return sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(rows, F.col("vec_id") % 40 == 0).collect())

    assert ranked(table.union(table)) == ranked(table)


def test_repeated_rows_add_no_links(table):
    def linked(rows):
        return sorted(tuple(r) for r in near_duplicate_vectors(rows).collect())

    assert linked(table.union(table)) == sorted(linked(table) * 2)


def test_vectors_without_a_key_take_part(spark, vectors):
    near = [2 * x for x in vectors[8]]
    rows = [(1, vectors[8]), (None, near), (None, vectors[0]), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, F.lit(True)).collect()
    assert sorted((r.query_id or 0, r["rank"], r.vec_id or 0) for r in got if r.query_id) == [(1, 1, 0), (1, 2, 0)]
    assert len(got) == 6
    links = near_duplicate_vectors(table).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in links) == [
        (0, 0, 0, True), (0, 0, 0, True), (0, 1, 1, False), (1, 1, 1, True)]


def test_links_of_short_vectors_are_found_whatever_else_the_table_holds(spark):
    rng = np.random.default_rng(8)
    groups = [rng.normal(size=(60, width)) for width in (1, 2, 3, 4, 5, 8, 16, 64)]
    for rows in groups:
        rows[40:] = rows[:20] + 0.2 * np.linalg.norm(rows[:20], axis=1, keepdims=True) * rng.normal(
            size=(20, rows.shape[1])) / np.sqrt(rows.shape[1])
    table = spark.createDataFrame(list(enumerate(x for rows in groups for x in rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    for k, rows in enumerate(groups):
        units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        want = (units @ units.T >= 0.9).sum(1) - 1
        found = np.array([got[60 * k + row] for row in range(60)])
        assert (found <= want).all() and found.sum() >= 0.97 * want.sum() > 0, rows.shape


def test_equal_directions_are_one_point_with_exact_counts(spark):
    rows = [(k, [2.0**(k % 5), 0.0, 2.0**(k % 5)]) for k in range(3000)] + [(3000, [1.0, 0.1, 1.0]), (3001, [-1.0, 0.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {k: (3000, 0) for k in range(3001)} | {3001: (0, 3001)}
