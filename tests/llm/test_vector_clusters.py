"""Clusters against plain k-means with whole numbers, on vectors that the test makes up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from shelfmend.llm.vector_clusters import choose_pivots, cluster_vectors, embedding_clusters, lower_bounds


def _plain(rows, size, k, rounds):
    kept = {}
    for i, x in rows:
        if x is not None and len(x) == size and all(c is not None and math.isfinite(c) for c in x):
            kept[i] = [math.floor(64 * c) for c in x]
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), n) for n, c in enumerate(centroids))
            for i, x in kept.items()
        }

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            own = [kept[i] for i in kept if nearest[i][1] == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return {i: (n, d) for i, (d, n) in assign().items()}, centroids


def _rows(size):
    draw = random.Random(8)
    centers = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(9)]
    rows = [[c + draw.gauss(0, 0.3) for c in draw.choice(centers)] for _ in range(400)]
    rows += [rows[0]] * 30 + [[0.0] * size, [1e4] * size, [-3000.0] + [0.0] * (size - 1)]
    rows += [None, [], [1.0] * (size + 1), [None] + [1.0] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "k", "rounds"), [(64, 16, 3), (3, 5, 4), (8, 600, 1)])
def test_equals_plain_k_means(spark, size, k, rounds):
    rows = _rows(size)
    table = spark.createDataFrame([(i, x, "other") for i, x in rows], "vec_id long, embedding array<double>, cluster string")
    got, centroids = cluster_vectors(table.repartition(6), k=k, rounds=rounds, components=size)
    expected, expected_centroids = _plain(rows, size, k, rounds)
    assert {i: (c, d) for i, c, d in got.collect()} == expected
    assert centroids.tolist() == expected_centroids


@pytest.mark.parametrize("spread", [3, 1 << 10, 1 << 26])
def test_bounds_hold_and_skip_centroids(spread):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-spread, spread, (300, 4))
    centroids = np.concatenate([vectors[:20], draw.integers(-spread, spread, (20, 4))])
    pivots = choose_pivots(centroids[:16])
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    bounds = lower_bounds(np.sqrt(((vectors[:, None] - pivots) ** 2).sum(axis=2)), centroids, pivots)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1)[:, None]).mean() > 0.3


def test_table_without_usable_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_clusters(spark, str(tmp_path)).collect() == []
