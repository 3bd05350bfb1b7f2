"""Exact k-means over whole-number vectors, with Ptolemaic pivots to skip distances.

Distances obey Ptolemy's inequality, so for two pivots p and q a vector x and a centroid c are at least
``|d(x, p) * d(c, q) - d(x, q) * d(c, p)| / d(p, q)`` apart. The distances of all vectors to the pivots
never change: they are computed once and stored beside the vectors. In each round, the pairs of pivots
then give a lower bound for every centroid from a few numbers, lowered by more than any rounding can have
raised it. The centroid with the lowest bound is measured first, and only those whose bound isn't above
that distance are measured too. The result is that of comparing each vector with every centroid.

Vectors stay where they are. A task sends one sum for each centroid and component, and only centroids
reach the driver.

Defined results for odd input: vectors that are null, of another length, or hold a null or a value that is
not finite are left out; components beyond +-2**27 after scaling count as that limit; rows that repeat
count each time; rows without id are clustered, but come last as starting centroids; other columns do not
matter; fewer vectors than centroids give as many centroids as vectors; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.session import store

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CENTROIDS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
SEED = 1
PIVOTS = 6

_LARGEST = 1 << 27
_ROUNDING = 2.0**-48
_PAIRS_AT_ONCE = 1 << 16

Batches = Iterator[pa.RecordBatch]


def whole_vectors(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``rows`` with a usable vector, each component x in ``v`` as the whole number floor(scale * x)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size(vector) == components) & finite)
    return usable.withColumn("v", F.transform(vector, lambda x: _whole(x.cast("double") * scale)))


def _whole(x: F.Column) -> F.Column:
    return F.floor(F.greatest(F.least(x, F.lit(float(_LARGEST))), F.lit(float(-_LARGEST)))).cast("int")


def starting_centroids(vectors: DataFrame, vec_id: str, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes with ``seed``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)
    first = vectors.select("v", order.alias("h")).orderBy(F.asc_nulls_last("h"), "v").limit(k).collect()
    return np.array([row["v"] for row in first], dtype=np.int64)


def choose_pivots(starts: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` of the starting centroids, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < count:
        nearest = _squares(starts, starts[chosen]).min(axis=1)
        if not nearest.max():
            break
        chosen.append(int(nearest.argmax()))
    return starts[chosen]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact squared distance of each row of ``a`` to each of ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and centroid, a number that their squared distance isn't below."""
    from_centroids, between = np.sqrt(_squares(centroids, pivots)), np.sqrt(_squares(pivots, pivots))
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, other = np.outer(to_pivots[:, p], from_centroids[:, q]), np.outer(to_pivots[:, q], from_centroids[:, p])
        np.maximum(bounds, (np.abs(one - other) - (one + other) * _ROUNDING) / between[p, q], out=bounds)
    return bounds**2 * (1 - _ROUNDING)


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector (the smaller of equals) and the squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    rows, first = np.arange(len(vectors)), bounds.argmin(axis=1)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, first] = ((vectors - centroids[first]) ** 2).sum(axis=1)
    left = bounds <= distances[rows, first][:, None] * (1 + _ROUNDING)
    left[rows, first] = False
    vector, centroid = np.nonzero(left)
    for at in range(0, len(vector), _PAIRS_AT_ONCE):
        v, c = vector[at : at + _PAIRS_AT_ONCE], centroid[at : at + _PAIRS_AT_ONCE]
        distances[v, c] = ((vectors[v] - centroids[c]) ** 2).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[rows, nearest]


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _measure_pivots(pivots: np.ndarray) -> Callable[[Batches], Batches]:
    def measure(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            distances = np.sqrt(_squares(_matrix(batch["v"]).astype(np.int64), pivots))
            cuts = np.arange(0, distances.size + 1, len(pivots), dtype=np.int32)
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(pa.array(cuts), pa.array(distances.ravel())))

    return measure


def _assigned(batches: Batches, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in filter(len, batches):
        vectors = _matrix(batch["v"]).astype(np.int64)
        yield batch, vectors, *nearest_centroids(vectors, _matrix(batch["to_pivots"]), centroids, pivots)


def _sum_clusters(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    def add(batches: Batches) -> Batches:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, vectors, nearest, _ in _assigned(batches, centroids, pivots):
            for c in np.unique(nearest):
                sums[c] += vectors[nearest == c].sum(axis=0)
            counts += np.bincount(nearest, minlength=len(counts))
        c, i = np.nonzero(np.broadcast_to(counts[:, None] > 0, sums.shape))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (c, i, sums[c, i], counts[c]))), ["c", "i", "total", "n"])

    return add


def _assign(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    def assign(batches: Batches) -> Batches:
        for batch, _, nearest, distances in _assigned(batches, centroids, pivots):
            columns = [batch["id"], pa.array(nearest.astype(np.int32)), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return assign


def _next_centroids(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid that has vectors becomes their mean, rounded down."""
    sums = vectors.mapInArrow(_sum_clusters(centroids, pivots), "c long, i long, total long, n long")
    exact = [F.sum(F.col(x).cast("decimal(38, 0)")).alias(x) for x in ("total", "n")]
    moved = centroids.copy()
    for c, i, total, n in sums.groupBy("c", "i").agg(*exact).collect():
        moved[c, i] = int(total) // int(n)
    return moved


def cluster_vectors(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = CENTROIDS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the centroids."""
    usable = whole_vectors(rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("x")), "x", components, scale).select("id", "v")
    centroids = starting_centroids(usable, "id", k, seed)
    id_type = dict(usable.dtypes)["id"]
    if not len(centroids):
        return usable.selectExpr(f"id AS `{vec_id}`", "0 AS cluster", "0L AS distance"), centroids
    pivots = choose_pivots(centroids)
    vectors = store(usable.mapInArrow(_measure_pivots(pivots), f"id {id_type}, v array<int>, to_pivots array<double>"))
    for _ in range(rounds):
        centroids = _next_centroids(vectors, centroids, pivots)
    clusters = vectors.mapInArrow(_assign(centroids, pivots), f"id {id_type}, cluster int, distance long")
    return clusters.withColumnRenamed("id", vec_id), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all ``embeddings`` in ``folder``, with the inertia of each cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    clusters = store(found)
    inertia = dict(clusters.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return clusters.join(F.broadcast(spark.createDataFrame(about, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
