"""Nearest vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohort_risk.llm import jobs, neighbours
from cohort_risk.sources.tables import read_table


def brute(vectors: dict, asked: list, k: int) -> dict:
    ids = np.array(sorted(vectors))
    rows = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in asked:
        scores = rows @ np.array(vectors[q], float)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def recall(rows, want: dict) -> float:
    found = {}
    for r in rows:
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == set(want)
    assert all(len(found[q]) == len(want[q]) for q in want)
    return float(np.mean([len(found[q] & {v for v, _ in want[q]}) / len(want[q]) for q in want]))


@pytest.mark.parametrize("size, branches", [("sf0.1", 8), ("sf0.01", 3)])
def test_recall_on_tables(spark, data_root, monkeypatch, size, branches):
    monkeypatch.setattr(neighbours, "BRANCHES", branches)
    folder = f"{data_root}/{size}"
    vectors = {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").collect()}
    rows = jobs.nearest_vectors(spark, folder).collect()
    want = brute(vectors, [v for v in vectors if v % 20 == 0], 20)
    assert recall(rows, want) >= 0.9
    for r in rows:
        assert r.score == pytest.approx(np.dot(np.array(vectors[r.query_id], float),
                                               np.array(vectors[r.vec_id], float)), abs=1e-12)


@pytest.mark.parametrize("shelf_rows, shelf_queries", [(8192, 2048), (16, 32)])
def test_odd_vectors(spark, monkeypatch, shelf_rows, shelf_queries):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", shelf_rows)
    monkeypatch.setattr(neighbours, "SHELF_QUERIES", shelf_queries)
    rng = np.random.default_rng(1)
    good = {i: (rng.normal(size=3) * 10.0 ** rng.integers(-2, 3)).tolist() for i in range(60)}
    good |= {i: [1.0, 2.0, 3.0] for i in range(60, 90)}  # equal vectors tie by vec_id
    bad = [(100, None), (101, []), (102, [0.0, 0.0, 0.0]), (103, [1.0, None, 0.0]),
           (104, [math.nan, 1.0, 1.0]), (105, [math.inf, 1.0, 1.0]), (106, [1.0, 2.0])]
    table = spark.createDataFrame([*good.items(), *bad, (5, good[5])],
                                  "vec_id long, embedding array<double>").selectExpr(
        "*", "1 AS rank", "2 AS score", "3 AS leaf")
    want = brute(good, list(good), 20)
    rows = neighbours.nearest(table, table, target_recall=1.0).collect()
    assert recall(rows, want) == 1.0
    best = {q: [v for v, _ in own] for q, own in want.items()}
    for r in rows:
        assert best[r.query_id][r["rank"] - 1] == r.vec_id
    few = table.filter("vec_id < 4")
    assert neighbours.nearest(few, few).count() == 4 * 3
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_tree_files_points_where_a_full_visit_finds_them():
    rng = np.random.default_rng(2)
    points, leaves = rng.normal(size=(500, 5)), []
    root = neighbours.grow(points, 20, rng, leaves)
    assert sorted(neighbours.visits(root, points[0])) == list(range(len(leaves)))
    own = neighbours.filed(root, points)
    first = [next(neighbours.visits(root, p)) for p in points]
    assert np.mean(own == np.array(first)) > 0.9


def test_leaves_share_shelves_while_they_fit(monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", 10)
    first, count = neighbours.shelved(np.array([4, 6, 1, 25, 0, 9, 3]))
    assert first.tolist() == [0, 0, 1, 2, 5, 5, 6]
    assert count.tolist() == [1, 1, 1, 3, 1, 1, 1]
