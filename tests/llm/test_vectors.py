"""Clustering and neighbour search against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import clusters, neighbours

ODD = [(9001, None), (9002, []), (9003, [0.1] * 3 + [None]), (9004, [float("nan")] * 4), (9005, [float("inf")] * 4)]
SCHEMA = "vec_id bigint, embedding array<double>, cluster string, node int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list[float]]]:
    r = np.random.default_rng(3)
    base = r.normal(size=(400, 4)) + r.integers(-3, 4, size=(400, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    copies = [(1000 + i, rows[7][1]) for i in range(40)]
    return [*rows, *copies, rows[3], rows[3], (2000, [2 * x for x in rows[5][1]]), (2001, [1e6, -1e6, 0.0, 1e-300])]


@pytest.mark.parametrize("shard", [4096, 17])
def test_clusters_equal_plain_rounds(spark, vectors, monkeypatch, shard):
    monkeypatch.setattr(clusters, "SHARD", shard)
    points = np.floor(8 * np.array([v for _, v in vectors])).astype(np.int64)
    order = sorted(range(len(points)), key=lambda i: (hashlib.sha256(f"5:{vectors[i][0]}".encode()).hexdigest(), points[i].tolist()))
    at = points[order[:6]].copy()
    for _ in range(7):
        own = clusters.squared_distances(points, at).argmin(1)
        for c in range(6):
            if (own == c).any():
                at[c] = [int(s) // int((own == c).sum()) for s in points[own == c].sum(0)]
    own, away = (lambda d: (d.argmin(1), d.min(1)))(clusters.squared_distances(points, at))
    expected = Counter((i, int(c), int(d), int(away[own == c].sum()), int(away.sum()), hashlib.sha256(",".join(map(str, at[c].tolist())).encode()).hexdigest())
                       for (i, _), c, d in zip(vectors, own, away))
    got = clusters.cluster_vectors(table(spark, vectors + ODD), clusters=6, rounds=7, size=4, scale=8, seed=5).collect()
    assert Counter(map(tuple, got)) == expected


def test_only_vectors_with_expired_gaps_are_measured():
    points = np.array([[0], [1], [10], [11], [6]])
    shard = clusters.Shard(None, points, np.full(5, -1, np.int32), [[(-np.inf, i) for i in range(5)], []])
    centroids = clusters.Centroids(np.array([[0], [10]]))
    moved = shard.assign(centroids)
    assert moved.tolist() == [1, 27, 2, 3]
    centroids.follow(dict(enumerate(moved.tolist())))
    assert centroids.at.tolist() == [[0], [9]] and centroids.drift.tolist() == [1, 1]
    asked = []
    centroids.at = centroids.at.copy()
    measure, clusters.squared_distances = clusters.squared_distances, lambda p, c: asked.extend(p.ravel().tolist()) or measure(p, c)
    try:
        shard.assign(centroids)
    finally:
        clusters.squared_distances = measure
    assert asked == []  # the smallest gap, that of 6, is 2 and the drift 1


def test_few_vectors_and_none(spark):
    got = clusters.cluster_vectors(table(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0])]), size=2).collect()
    assert len(got) == 2 and {r.distance for r in got} == {0} and len({r.cluster for r in got}) == 2
    assert clusters.cluster_vectors(table(spark, ODD)).count() == 0
    assert neighbours.nearest_neighbours(table(spark, ODD), F.lit(True)).count() == 0
    got = neighbours.nearest_neighbours(table(spark, [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0]), (None, [1.0, 0.0])]), F.lit(True)).collect()
    assert {(r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in got} == {(1, 1, 2, round(0.5**0.5, 9)), (2, 1, 1, round(0.5**0.5, 9))}


def test_cells_come_in_order_of_cost_and_each_once():
    r = np.random.default_rng(0)
    index = neighbours.MultiIndex(6, r.normal(size=(7, 3)), r.normal(size=(5, 3)))
    query = r.normal(size=(1, 6))
    left, right = (x[0] for x in index.halves(query))
    cells = list(next(index.traverse(query)))
    costs = [left[i] + right[j] for i, j in cells]
    assert len(set(cells)) == len(cells) == 35 and costs == sorted(costs)


@pytest.mark.parametrize("slices", [(65_536, 32_768), (30, 20)])
def test_neighbours_against_brute_force(spark, vectors, monkeypatch, slices):
    monkeypatch.setattr(neighbours, "VECTORS", slices[0])
    monkeypatch.setattr(neighbours, "QUERIES", slices[1])
    rows = dict(vectors)
    names, units = sorted(rows), {i: np.array(v) / np.linalg.norm(v) for i, v in rows.items()}
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table(spark, vectors + ODD), F.col("vec_id") % 4 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r["rank"] == len(got[r.query_id]) and r.score == pytest.approx(float(units[r.query_id] @ units[r.vec_id]), abs=1e-12)
    assert set(got) == {i for i in names if i % 4 == 0}
    hits = 0
    for i, found in got.items():
        best = sorted((n for n in names if n != i), key=lambda n: (-round(float(units[i] @ units[n]), 12), n))[:5]
        assert len(found) == 5 and i not in found
        hits += len(set(best) & set(found))
    assert hits >= 0.9 * 5 * len(got)
    assert got[1004] == [7, 1000, 1001, 1002, 1003] and got[1000] == [7, 1001, 1002, 1003, 1004]
