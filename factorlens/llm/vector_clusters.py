"""Centroid clustering of vectors, with lower bounds from Ptolemy's inequality.

Every vector's distances to a few fixed pivots are worked out once and stored beside it.  For a
vector v, a centroid c and two pivots p and q, Ptolemy's inequality gives

    d(v, c) >= |d(v, p) d(c, q) - d(v, q) d(c, p)| / d(p, q)

so most centroids are ruled out without looking at the vector's components.  Rounding only ever
lowers a bound, and whatever it doesn't rule out is compared exactly, in whole numbers.  The result
is therefore the same on every run and however the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.storage import stored

#: More than the relative error of the few floating-point steps in a bound.
_SLACK = 2.0**-48

Batches = Iterator[pa.RecordBatch]


def _whole_numbers(dims: int, scale: int) -> Callable[[Batches], Batches]:
    """Vectors of finite components only, as whole numbers."""
    largest = min(isqrt((2**63 - 1) // dims) // 2, 2**31 - 1)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = batch.column("vector")
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(vectors), dims))
            parts = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
            finite = np.isfinite(parts).all(axis=1)
            whole = np.floor(scale * parts[finite])
            if len(whole) and np.abs(whole).max() > largest:
                raise ValueError(f"a component beyond {largest} / {scale} has no exact squared distance in 64 bits")
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").filter(pa.array(finite)), _lists(whole.astype(np.int32))], names=["key", "vector"]
            )

    return run


def _lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For every vector and centroid, a number that their squared distance doesn't fall below.

    ``to_pivots`` holds the vectors' squared distances to the pivots.  Neighbouring pivots are
    paired; pivots at the same place give no bound.
    """
    near = np.sqrt(to_pivots.astype(float))
    across = np.sqrt(np.stack([squared_distances(centroids, p) for p in pivots], axis=1).astype(float))
    bounds = np.zeros((len(near), len(centroids)))
    for p, q in zip(range(len(pivots)), range(1, len(pivots))):
        between = np.sqrt(float(squared_distances(pivots[p : p + 1], pivots[q])[0]))
        if between:
            one, other = np.outer(near[:, p], across[:, q]), np.outer(near[:, q], across[:, p])
            sure = np.abs(one - other) - _SLACK * (one + other)
            np.maximum(bounds, sure / between, out=bounds)
    return bounds**2 * (1 - _SLACK)


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    best = squared_distances(vectors, centroids[cluster])
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, number] <= best) & (cluster != number))
        found = squared_distances(vectors[open_], centroid)
        wins = (found < best[open_]) | ((found == best[open_]) & (number < cluster[open_]))
        cluster[open_[wins]], best[open_[wins]] = number, found[wins]
    return cluster, best


def _measure(pivots: np.ndarray) -> Callable[[Batches], Batches]:
    """Each vector with its squared distances to the pivots."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), pivots.shape[1])
            distances = np.stack([squared_distances(vectors, p) for p in pivots], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(distances)], names=["key", "vector", "to_pivots"])

    return run


def _sum_up(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    """Count and componentwise sum of the vectors that a task adds to each cluster."""

    def run(batches: Batches) -> Batches:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            cluster, _ = nearest_centroids(vectors, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += vectors[cluster == number].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), _lists(sums)],
            names=["cluster", "n", "sums"],
        )

    return run


def _assign(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            cluster, best = nearest_centroids(vectors, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(cluster.astype(np.int32)), pa.array(best)],
                names=["key", "cluster", "distance"],
            )

    return run


def _moved(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid's next place: the floor of its vectors' mean, or where it is if it has none.

    Tasks send one row for each cluster and the driver gets one number for each component.
    """
    sums = (
        measured.mapInArrow(_sum_up(centroids, pivots), "cluster int, n long, sums array<long>")
        .select("cluster", "n", F.posexplode("sums").alias("at", "part"))
        .groupBy("cluster", "at")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        .where("n > 0")
    )
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.at] = int(row.total) // row.n
    return moved


def cluster_vectors(
    df: DataFrame,
    key: str,
    vector: str,
    dims: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
    scale: int = 1024,
) -> DataFrame:
    """``key``, ``cluster``, squared ``distance`` to its centroid and the ``centroid`` of every usable vector.

    A vector is usable if it has exactly ``dims`` components, none of them null, NaN or infinite;
    component x becomes the whole number floor(scale * x), and other rows are left out.  The first
    centroids, which also serve as pivots, are the vectors with the smallest SHA-256 of
    ``<seed>:<key>``.  Each of the ``rounds`` assigns every vector to the nearest centroid, then moves each
    centroid to the floor of its vectors' mean; a centroid without vectors stays.  Rows that repeat a
    key, or have none, are vectors of their own.  Fewer vectors than ``clusters`` give fewer clusters,
    and an empty table gives an empty result.  A component so large that squared distances would not
    fit 64 bits fails the job.
    """
    usable = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    keyed = f"key {dict(usable.dtypes)['key']}"
    whole = usable.mapInArrow(_whole_numbers(dims, scale), f"{keyed}, vector array<int>")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = whole.orderBy(mark.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    pivots = np.array([row.vector for row in first], np.int64).reshape(-1, dims)
    result = f"{keyed}, cluster int, distance long"
    if not len(pivots):
        return df.sparkSession.createDataFrame([], f"{result}, centroid array<int>").withColumnRenamed("key", key)
    measured = stored(
        whole.mapInArrow(_measure(pivots), f"{keyed}, vector array<int>, to_pivots array<long>"), "pivot-distances"
    )
    centroids = pivots
    for _ in range(rounds):
        centroids = _moved(measured, centroids, pivots)
    places = F.array(*[F.array(*[F.lit(int(x)) for x in row]) for row in centroids])
    assigned = measured.mapInArrow(_assign(centroids, pivots), result)
    return assigned.withColumn("centroid", F.get(places, F.col("cluster"))).withColumnRenamed("key", key)
