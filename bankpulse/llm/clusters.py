"""K-means over integer vectors with exact sums, where a simplex of pivots rules out most centroids.

A few of the first centroids serve as pivots. Their mutual distances fix a simplex, and a
vector's distances to them, computed once and stored with it, fix the place of an apex over that
simplex: one coordinate for each pivot, the last being the height. For the apexes of a vector and
a centroid, the Euclidean distance is a lower bound of the true one, and the distance with one
height mirrored an upper bound. Only centroids whose lower bound does not exceed the least upper
bound are compared, in whole numbers, so the result is the same as that of comparing all.

Only the centroids (`k` vectors) pass through the driver; tasks return one sum for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.frames import read_table, stored

#: Integers are held within this bound, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Pivots nearly in the plane of the others would make the heights inexact: their height's least share of the first distance.
LEAST_HEIGHT = 0.01
#: Share of the squared lengths by which rounding may change a bound.
ROUNDING = 1e-9
#: Exact distances computed at once.
PAIRS = 1 << 15


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Of every integer vector to every other one, exactly."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in others], axis=1)


@dataclass(frozen=True)
class Simplex:
    """Pivots, and their coordinates when each pivot adds one dimension (the first is the origin)."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray, most: int) -> Simplex:
        """Take as pivots the first vector, then again and again the one that is highest above the others."""
        simplex = cls(vectors[:1], np.zeros((0, 0)))
        while len(simplex.pivots) < most:
            apexes = simplex.apexes(vectors)
            highest = int(apexes[:, -1].argmax())
            if apexes[highest, -1] <= LEAST_HEIGHT * np.sqrt((apexes**2).sum(axis=1).max()):
                break
            corners = np.pad(simplex.corners, ((0, 1), (0, 1)))
            corners[-1] = apexes[highest]
            simplex = cls(np.vstack([simplex.pivots, vectors[highest]]), corners)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """A row for each vector, from its distances to the pivots."""
        squares = squared_distances(vectors, self.pivots).astype(float)
        sides = ((self.corners**2).sum(axis=1) + squares[:, :1] - squares[:, 1:]) / 2
        base = np.linalg.solve(self.corners, sides.T).T if len(self.corners) else sides
        height = np.sqrt(np.maximum(squares[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    lengths = (apexes**2).sum(axis=1)[:, None] + (centroid_apexes**2).sum(axis=1)
    lower = lengths - 2 * apexes @ centroid_apexes.T
    upper = lower + 4 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    slack = ROUNDING * lengths + 1e-6
    # The true distance to the most promising centroid is an upper bound too, mostly a sharper one.
    guess = lower.argmin(axis=1)
    known = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    rows, columns = np.nonzero(lower - slack <= np.minimum((upper + slack).min(axis=1), known)[:, None])
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    for at in range(0, len(rows), PAIRS):
        i, k = rows[at : at + PAIRS], columns[at : at + PAIRS]
        exact[i, k] = ((vectors[i] - centroids[k]) ** 2).sum(axis=1)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(found)), found]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(np.clip(scale * values.astype(float), -LARGEST, LARGEST)).astype(np.int64)


Batches = Iterator[pa.RecordBatch]


def _project(simplex: Simplex, size: int, scale: int) -> Callable[[Batches], Batches]:
    def project(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _whole(_matrix(batch.column("embedding"), size), scale)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]) for x in (vectors.astype(np.int32), simplex.apexes(vectors))]
            columns = [batch.column("vec_id"), lists[0].cast(pa.list_(pa.int32())), lists[1].cast(pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "apex"])

    return project


def _assign(simplex: Simplex, centroids: np.ndarray, sums_only: bool) -> Callable[[Batches], Batches]:
    """Each vector's cluster and squared distance, or the task's count and sum of vectors for each cluster."""
    centroid_apexes = simplex.apexes(centroids)

    def assign(batches: Batches) -> Batches:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centroids.shape[1]).astype(np.int64)
            cluster, distance = nearest(vectors, _matrix(batch.column("apex"), centroid_apexes.shape[1]), centroids, centroid_apexes)
            if sums_only:
                counts += np.bincount(cluster, minlength=len(centroids))
                np.add.at(sums, cluster, vectors)
            else:
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])
        if sums_only and counts.any():
            met = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met]), pa.array(list(sums[met]))], ["cluster", "n", "sums"])

    return assign


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2, pivots: int = 16
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors: a row of vec_id, cluster and distance (squared) for each, and the final centroids.

    `vectors` needs vec_id and embedding; other columns are left out. Embeddings that are NULL, not of
    `size` components, or have a NULL or non-finite one are dropped. A component x becomes
    floor(scale * x), held within LARGEST. The first centroids are the k vectors with the smallest
    sha256 of ``seed:vec_id`` (fewer if there are fewer; repeated ids are taken as often as they occur,
    ordered by embedding; NULL ids last). In each round every vector goes to its nearest centroid, on a
    tie to the smaller number, and centroids with vectors become the floor of their means. An
    empty table gives no rows and no centroids.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding").where((F.size("embedding") == size) & finite)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = kept.orderBy(by_hash, "embedding").limit(k).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, size), np.int64)
    centroids = _whole(np.array([row["embedding"] for row in first]), scale)
    simplex = Simplex.over(centroids, pivots)
    table = stored(kept.mapInArrow(_project(simplex, size, scale), "vec_id long, vector array<int>, apex array<double>"))
    for _ in range(rounds):
        sums = table.mapInArrow(_assign(simplex, centroids, sums_only=True), "cluster long, n long, sums array<long>")
        total = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
        for row in total.collect():
            centroids[row["cluster"]] = [x // row["n"] for x in row["sums"]]
    return table.mapInArrow(_assign(simplex, centroids.copy(), sums_only=False), "vec_id long, cluster int, distance long"), centroids


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances of its cluster and of all, and its centroid's digest."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = stored(assigned)
    inertia = {row["cluster"]: row["s"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, own, sum(inertia.values()), digests[k]) for k, own in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
