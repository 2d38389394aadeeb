"""Centroid clustering against a plain version without bounds, on vectors made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from factorlens.llm import vector_clusters as vc

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int) -> dict[int, tuple]:
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    vectors = np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    places = vectors[:k].copy()
    apart = lambda: ((vectors[:, None] - places) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = apart().argmin(axis=1)
        for c in set(nearest):
            mine = vectors[nearest == c]
            places[c] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    distance = apart()
    return {i: (int(d.argmin()), int(d.min()), places[d.argmin()].tolist()) for (i, _), d in zip(rows, distance)}


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + 0.2 * rng.normal(size=6)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # copies, so that distances tie
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], SCHEMA).repartition(7)
    got = vc.cluster_vectors(df, "vec_id", "embedding", dims=6, clusters=7, rounds=4)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got.collect()} == plain_clusters(rows, 7, 4)


def test_bounds_never_exceed_distances_and_rule_centroids_out():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.integers(-9, 9, (300, 3)) + c for c in ([0, 0, 0], [4000, 0, 9], [0, 7000, -9])])
    pivots, centroids = points[[0, 310, 620, 620]], points[[5, 305, 605]]
    to_pivots = np.stack([vc.squared_distances(points, p) for p in pivots], axis=1)
    bounds = vc.lower_bounds(to_pivots, centroids, pivots)
    exact = np.stack([vc.squared_distances(points, c) for c in centroids], axis=1)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1)[:, None]).mean() > 0.3


def test_few_equal_and_huge_vectors(spark):
    df = lambda *vectors: spark.createDataFrame([(1, v, "") for v in vectors], SCHEMA)
    run = lambda rows: vc.cluster_vectors(rows, "vec_id", "embedding", dims=2, rounds=2).collect()
    assert run(df()) == [] and run(df(None, [1.0])) == []
    assert [(r.vec_id, r.cluster, r.distance) for r in run(df([0.5, 1.0], [0.5, 1.0]))] == [(1, 0, 0)] * 2
    with pytest.raises(Exception, match="64 bits"):
        run(df([1e30, 0.0]))
