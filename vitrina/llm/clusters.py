"""Cluster vectors around centroids in whole numbers, skipping centroids that cannot be nearest.

Components are scaled to integers, so sums, centroids and distances are exact and every run gives
the same clusters however the rows are dealt out.  Next to each vector are stored its coordinates
along the leading principal axes and the length of the rest.  The distance along those axes plus the
squared difference of the two rests is never more than the true distance, so most centroids are
ruled out on a few numbers; only those left are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

# Scaled components are held within this, so that a squared distance fits 64 bits.
LARGEST = 2**27


@dataclass
class Centroids:
    """Centroids in whole numbers, with what the bound needs of them."""

    points: np.ndarray
    axes: np.ndarray

    def __post_init__(self):
        self.near, self.rest, self.squares = rotate(self.points, self.axes)

    def nearest(self, points: np.ndarray, near: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each point, the smaller one of equals, and its squared distance."""
        bound = ((near ** 2).sum(axis=1)[:, None] + (self.near ** 2).sum(axis=1) - 2 * near @ self.near.T
                 + (rest[:, None] - self.rest) ** 2)
        # Rounding errors are far below this share of the squared lengths.
        bound -= 1e-9 * ((near ** 2).sum(axis=1) + rest ** 2)[:, None] + 1e-9 * self.squares
        guess = bound.argmin(axis=1)
        reached = ((points - self.points[guess]) ** 2).sum(axis=1)
        distances = np.full(bound.shape, np.iinfo(np.int64).max)
        for k, centroid in enumerate(self.points):
            left = np.flatnonzero(bound[:, k] <= reached)
            distances[left, k] = ((points[left] - centroid) ** 2).sum(axis=1)
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(best)), best]


def rotate(points: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coordinates along ``axes``, the length of what they leave out, and the squared length."""
    near, squares = points @ axes, (points.astype(float) ** 2).sum(axis=1)
    return near, np.sqrt(np.maximum(squares - (near ** 2).sum(axis=1), 0)), squares


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _stored(batch: pa.RecordBatch, width: int, leading: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (_matrix(batch.column("point"), width).astype(np.int64), _matrix(batch.column("near"), leading),
            batch.column("rest").to_numpy())


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    leading: int = 8, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(members, clusters)`` of the usable rows of ``vectors``, which needs ``vec_id`` and ``embedding``.

    members: ``vec_id, cluster, distance`` (squared, in scaled units).  clusters: ``cluster, centroid,
    inertia`` (the summed distance of its members, 0 for an empty one).

    A vector is usable with exactly ``width`` components, none null, infinite or not a number.  Each
    component becomes floor(``scale`` x), held within 2**27.  The first centroids are the vectors whose
    ids have the least hashes of ``seed:vec_id``.  Each round assigns every vector and moves every
    centroid that has members to their mean, rounded down; then vectors are assigned once more.  Fewer
    than ``k`` vectors with an id make fewer clusters, none at all make both results empty.  Vectors
    without an id are clustered but start no cluster; repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    component = F.col("embedding")
    usable = vectors.select("vec_id", component.cast("array<double>").alias("embedding")).filter(
        (F.size("embedding") == width)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    whole = usable.select("vec_id", F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.greatest(F.lit(-2.0 * LARGEST), F.least(F.lit(2.0 * LARGEST), x * scale))))).cast("int")).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.filter(F.col("vec_id").isNotNull()).orderBy(order, "point").limit(k).collect()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    members_type = f"vec_id {id_type}, cluster int, distance long"
    clusters_type = "cluster int, centroid array<long>, inertia long"
    if not first:
        return spark.createDataFrame([], members_type), spark.createDataFrame([], clusters_type)

    axes = np.eye(width)[:, :leading]
    if len(first) > 1:
        points = whole.select(array_to_vector(F.col("point").cast("array<double>")).alias("point"))
        axes = PCA(k=leading, inputCol="point", outputCol="near").fit(points).pc.toArray()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, rest, _ = rotate(_matrix(batch.column("point"), width), axes)
            ends = pa.array(np.arange(len(near) + 1, dtype=np.int32) * leading)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(near.ravel())),
                                              pa.array(rest)], ["vec_id", "point", "near", "rest"])

    path = f"{run_dir(spark, 'clusters')}/vectors"
    whole.mapInArrow(store, f"vec_id {id_type}, point array<int>, near array<double>, rest double").write.parquet(path)
    stored = spark.read.parquet(path)

    centroids = Centroids(np.array([row.point for row in first], np.int64), axes)
    for _ in range(rounds):
        centroids = Centroids(_moved(stored, centroids, width, leading), axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = centroids.nearest(*_stored(batch, width, leading))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    members = stored.mapInArrow(assign, members_type)
    centres = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(centroids.points)],
                                    "cluster int, centroid array<long>")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return members, centres.join(inertia, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("inertia", F.lit(0).cast("long")).alias("inertia"))


def _moved(stored: DataFrame, centroids: Centroids, width: int, leading: int) -> np.ndarray:
    """Each centroid at the mean of its members, rounded down; where it was if it has none."""
    k = len(centroids.points)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            points, near, rest = _stored(batch, width, leading)
            best, _ = centroids.nearest(points, near, rest)
            np.add.at(sums, best, points)
            sizes += np.bincount(best, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(k), pa.int32()), "size": sizes, "sums": sums.tolist()})

    parts = stored.mapInArrow(add, "cluster int, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(
        *[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]).alias("sums")).collect()
    points = centroids.points.copy()
    for row in totals:
        if row["size"]:
            points[row["cluster"]] = [int(total) // row["size"] for total in row["sums"]]
    return points
