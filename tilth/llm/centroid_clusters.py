"""Clusters vectors around centroids, skipping distances that Ptolemy's inequality rules out.

Four points o, q, p, s always satisfy ``d(o,q) * d(p,s) >= |d(o,p) * d(q,s) - d(o,s) * d(q,p)|``.
With a fixed pair of pivots p and s, the distances of every vector to the pivots are
worked out once and kept beside it.  In each round a centroid is measured against the
pivots, and its distance to a vector is then known to be at least the right side divided
by ``d(p,s)``.  A vector is compared in full only with centroids that may still be nearer
than the one it had last.

Vectors are whole numbers, and so are all decisions: bounds come from floating-point
distances and are lowered by more than their rounding error, survivors are compared in
64-bit integers, and ties go to the smaller number.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import shared_dir
from tilth.sources.tables import read_table

#: Components are below this size, so that squared distances and their sums stay exact in 64 bits.
LARGEST = 1 << 20
# Distances come from whole numbers by one square root, and a bound by three more operations.
_ROUNDING = 1e-12


def _grid(docs: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id, point``: complete finite vectors as whole numbers."""
    vector = F.col(vector_col).cast("array<double>")
    point = F.transform(vector, lambda x: F.floor(x * scale))
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    return docs.where(usable).select(F.col(id_col).cast("long").alias("id"), point.cast("array<int>").alias("point"))


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return ((points - to) ** 2).sum(axis=1)


def _points(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


class Pivots:
    """Fixed pairs of distant points, taken from the given ones."""

    def __init__(self, points: np.ndarray, pairs: int) -> None:
        apart = sorted(itertools.combinations(range(len(points)), 2), key=lambda ij: (-int(((points[ij[0]] - points[ij[1]]) ** 2).sum()), ij))
        chosen: list[tuple[int, int]] = []
        for i, j in apart:
            if len(chosen) < pairs and not {i, j} & {x for pair in chosen for x in pair} and (points[i] != points[j]).any():
                chosen.append((i, j))
        self.points = points[[x for pair in chosen for x in pair]]
        self._apart = np.sqrt(((self.points[::2] - self.points[1::2]) ** 2).sum(axis=1))

    def distances(self, points: np.ndarray) -> np.ndarray:
        """One column per pivot."""
        return np.sqrt(np.stack([_distances(points, p) for p in self.points], axis=1)) if len(self.points) else np.zeros((len(points), 0))

    def at_least(self, cached: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """Lower bounds of the squared distances between a centroid and the vectors with these pivot distances."""
        if not len(self.points):
            return np.zeros(len(cached))
        own = self.distances(centroid[None])[0]
        left, right = cached[:, ::2] * own[1::2], cached[:, 1::2] * own[::2]
        bound = (np.abs(left - right) - _ROUNDING * (left + right)) / self._apart
        return np.maximum(bound.max(axis=1), 0) ** 2 * (1 - _ROUNDING)


def nearest(points: np.ndarray, cached: np.ndarray, centroids: np.ndarray, pivots: Pivots, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid, its squared distance, and how many distances were worked out.

    ``guess`` names a centroid to compare with first, such as that of the last round.
    """
    best, measured = ((points - centroids[guess]) ** 2).sum(axis=1), len(points)
    cluster = guess.copy()
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((guess != number) & (pivots.at_least(cached, centroid) <= best))
        distance = _distances(points[open_], centroid)
        measured += len(open_)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (number < cluster[open_]))
        best[open_[closer]], cluster[open_[closer]] = distance[closer], number
    return cluster, best, measured


def _guess(cached: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """The centroid whose pivot distances are most like a vector's."""
    if not len(pivots.points):
        return np.zeros(len(cached), np.int64)
    return np.argmin(np.stack([((cached - own) ** 2).sum(axis=1) for own in pivots.distances(centroids)], axis=1), axis=1)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: str = "1:",
    pairs: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id, cluster, distance, centroid`` for every complete vector.

    A component x becomes ``floor(scale * x)``.  The vectors whose SHA-256 of ``seed`` and
    id comes first are the first centroids (equal ids: the smaller vector); each round
    assigns all vectors and moves each centroid to the floored mean of its own.

    Vectors of another length, or with a component that is null, not finite or not below
    ``LARGEST / scale``, are left out.  Repeated rows each count.  With fewer vectors than
    ``clusters`` there are fewer clusters.  A null id is hashed as an empty text.
    """
    spark = vectors.sparkSession
    shared_dir(spark)  # names a checkpoint folder where the session has none
    points = _grid(vectors, id_col, vector_col, size, scale)
    order = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.point for r in points.orderBy(order, "point").limit(clusters).collect()], np.int64).reshape(-1, size)
    pivots = Pivots(centroids, pairs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cached = pivots.distances(_points(batch["point"], size))
            width = cached.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cached) + 1) * width, pa.int32()), pa.array(cached.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["point"], lists], names=["id", "point", "cached"])

    # Every round reads the vectors and their pivot distances from the checkpoint.
    kept = points.mapInArrow(measure, "id long, point array<int>, cached array<double>").checkpoint()

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _points(batch["point"], size)
        cached = batch["cached"].flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
        return own, *nearest(own, cached, centroids, pivots, _guess(cached, centroids, pivots))[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((len(centroids), size), np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if batch.num_rows:
                    own, cluster, _ = assigned(batch, centroids)
                    np.add.at(sums, cluster, own)
                    counts += np.bincount(cluster, minlength=len(centroids))
            rows = np.concatenate([sums, counts[:, None]], axis=1)
            at = np.arange(rows.size)
            yield pa.RecordBatch.from_arrays([pa.array(at // (size + 1)), pa.array(at % (size + 1)), pa.array(rows.ravel())], names=["cluster", "part", "value"])

        sums = kept.mapInArrow(add_up, "cluster long, part long, value long").groupBy("cluster", "part").agg(F.sum("value").alias("value"))
        table = np.zeros((len(centroids), size + 1), np.int64)
        for row in sums.collect():  # clusters * (size + 1) numbers
            table[row.cluster, row.part] = row.value
        filled = table[:, -1] > 0
        return np.where(filled[:, None], table[:, :-1] // np.maximum(table[:, -1:], 1), centroids)

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    result = kept.mapInArrow(assign, "id long, cluster int, distance long").withColumnRenamed("id", id_col)
    places = F.array(*(F.array(*(F.lit(int(x)) for x in c)) for c in centroids)) if len(centroids) else F.array(F.array().cast("array<int>"))
    return result.withColumn("centroid", F.get(places, F.col("cluster")))


def vector_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, with the inertia of its cluster and of all."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings")).checkpoint()
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    joined = found.join(F.broadcast(inertia), "cluster").join(F.broadcast(total))  # at most one row per centroid, and one
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
