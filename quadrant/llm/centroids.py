"""Clustering of vectors around centroids, each found by the threshold algorithm.

Components are turned into integers, so that sums and distances are exact and the
result doesn't depend on how Spark splits the work.  Every round assigns all vectors to
their nearest centroid and moves the centroids to the means of their vectors.

To find the nearest centroid of a vector, every dimension has a list of the centroids
sorted by their value there.  The lists are walked outward from the vector's own value,
one centroid per dimension and step, and each centroid met gets its exact distance.  No
centroid still unmet is closer than the frontier: the sum, over the dimensions, of the
squared difference that the walk has reached.  The walk ends once that sum is more than
the best distance so far, so centroids at an equal distance are always met.

Vectors that are null, have another number of components, or hold a null, NaN or
infinite one are left out.  Components count as at most ``LARGEST`` in size, which keeps
distances within 64 bits.  Repeated rows are separate vectors, and with repeated keys
equal vectors may start as several centroids; the lower number then takes all.  With
fewer vectors than centroids, each vector starts one.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.components import stored

SCALE = 1024
LARGEST = 1 << 27
VECTORS = 4096  # compared at once


class CentroidLists:
    """The centroids sorted by value in every dimension."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of the nearest centroid of each vector; of equal ones the first."""
        (count, dims), n = self.centroids.shape, len(vectors)
        best, found = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in range(dims)], axis=1)
        below, met, live = above - 1, np.zeros((n, count), bool), np.arange(n)
        dim = np.arange(dims)
        while len(live):
            own, up, down = vectors[live], above[live], below[live]
            far = np.iinfo(np.int64).max
            ahead = np.where(up < count, self.values[np.minimum(up, count - 1), dim] - own, far)
            behind = np.where(down >= 0, own - self.values[np.maximum(down, 0), dim], far)
            rising = ahead <= behind
            step = self.order[np.where(rising, up, down), dim]
            above[live], below[live] = up + rising, down - ~rising
            now = np.zeros((len(live), count), bool)
            now[np.arange(len(live))[:, None], step] = True
            now &= ~met[live]
            met[live] |= now
            for c in range(count):
                rows = live[now[:, c]]
                away = vectors[rows] - self.centroids[c]
                away = np.einsum("ij,ij->i", away, away)
                closer = (away < best[rows]) | (away == best[rows]) & (c < found[rows])
                best[rows[closer]], found[rows[closer]] = away[closer], c
            frontier = np.minimum(ahead, behind)
            live = live[((frontier * frontier).sum(axis=1) <= best[live]) & ~met[live].all(axis=1)]
        return found, best


def _batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS):
            part = batch.slice(start, VECTORS)
            flat = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1)


def whole_vectors(vectors: DataFrame, key: str, vector: str, dims: int) -> DataFrame:
    """key and ``v``, the integer components, of the vectors that are complete."""
    x = F.transform(vector, lambda c: c.cast("double"))
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    number = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(SCALE * c))))
    return vectors.where((F.size(vector) == dims) & ~bad).select(F.col(key).cast("long").alias("key"), number.alias("v"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose keys hash lowest."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    rows = vectors.select("v", F.sha2(name.cast("binary"), 256).alias("digest")).orderBy("digest", "v").limit(count).collect()
    return np.array([r.v for r in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids at the means of the vectors nearest to them, rounded down; those without any stay."""
    lists = vectors.sparkSession.sparkContext.broadcast(CentroidLists(centroids))
    count, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for _, rows in _batches(batches, 0):
            nearest = lists.value.nearest(rows)[0]
            for c in range(count):
                sums[c] += rows[nearest == c].sum(axis=0)
            sizes += np.bincount(nearest, minlength=count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(count, dtype=np.int32), dims)), pa.array(np.tile(np.arange(dims, dtype=np.int32), count)),
             pa.array(sums.ravel()), pa.array(np.repeat(sizes, dims))], names=["cluster", "dim", "total", "n"])

    parts = vectors.select("v").mapInArrow(add_up, "cluster int, dim int, total long, n long").where("n > 0")
    after = centroids.copy()
    for row in parts.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        after[row.cluster, row.dim] = int(row.total) // row.n
    lists.unpersist()
    return after


def cluster(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", dims: int = 64, count: int = 8,
            rounds: int = 10, seed: int = 3) -> DataFrame:
    """A row per complete vector: key, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    The inertias are the distances summed over the vector's cluster and over all vectors
    (null beyond 64 bits); the digest is that of the centroid's components joined by commas.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, key, vector, dims), "vectors")
    centroids = first_centroids(rows, count, seed)
    if not len(centroids):
        centroids = np.zeros((1, dims), np.int64)  # no vector will ask for it
    for _ in range(rounds):
        centroids = moved(rows, centroids)
    lists = spark.sparkContext.broadcast(CentroidLists(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers in _batches(batches, 1):
            nearest, distance = lists.value.nearest(numbers)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["key", "cluster", "distance"])

    found = stored(rows.select("key", "v").mapInArrow(assign, "key long, cluster int, distance long"), "clusters")
    # one row per centroid
    inertia = {r.cluster: int(r.total) for r in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = [(c, _fits(n), _fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, n in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(about), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def _fits(n: int) -> int | None:
    return n if n < 1 << 63 else None
