"""Exact k-means on whole-number vectors, with most centroids ruled out by a PCA-rotated filter.

Every vector is stored with its leading coordinates after a PCA rotation and the norm of the rest. The
distance of the leading coordinates plus the squared difference of the rest norms is never larger than the
distance itself, so only centroids whose bound reaches the best distance so far are measured, in whole
numbers. Results therefore equal those of comparing every vector with every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.vectors import all_finite, decoded, encoded, matrix
from campuslake.session import new_work_folder

#: Leading coordinates that are stored.
LEADING = 16
#: Larger components could give distances that a long can't hold.
MOST = 1 << 27
ROWS_AT_ONCE = 4096
STORED = "vec_id long, whole binary, leading binary, rest double"


class Rotation(NamedTuple):
    """A PCA rotation about the mean: the leading axes (columns) and the mean."""

    mean: np.ndarray
    axes: np.ndarray

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row, and the norm of what they leave out."""
        x = x - self.mean
        leading = x @ self.axes
        return leading, np.sqrt(np.maximum(np.einsum("ij,ij->i", x, x) - np.einsum("ij,ij->i", leading, leading), 0))


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(256 * matrix(column)).astype(np.int64)


def _fit_rotation(vectors: DataFrame, size: int) -> Rotation | None:
    """The rotation from the moments of all vectors; tasks add these up, so only one row leaves each."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.hstack([np.ones((len(batch), 1)), _whole(batch.column("vector"))]) if len(batch) else np.empty((0, size + 1))
            total += x.T @ x
        cells = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("vector").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for row in sums.collect():  # (size + 1) squared rows
        total[row.cell] = row.value
    total = total.reshape(size + 1, size + 1)
    if not total[0, 0]:
        return None
    mean = total[0, 1:] / total[0, 0]
    _, axes = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))
    return Rotation(mean, axes[:, ::-1][:, :LEADING])


def nearest_centroids(whole: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector and its squared distance; ties go to the smaller number."""
    center_leading, center_rest = rotation.split(centroids)
    bound = np.einsum("ij,ij->i", leading, leading)[:, None] + np.einsum("ij,ij->i", center_leading, center_leading)
    bound += (rest[:, None] - center_rest) ** 2 - 2 * (leading @ center_leading.T)
    rows = np.arange(len(whole))

    def measure(row: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        apart = whole[row] - centroids[centroid]
        return np.einsum("ij,ij->i", apart, apart)

    first = bound.argmin(1)
    distance = measure(rows, first)
    # Rounding errors of the bound grow with the squared norms that it subtracts.
    slack = 1 + 1e-9 * (np.einsum("ij,ij->i", leading, leading) + rest**2 + (center_leading**2).sum(1).max() + (center_rest**2).max())
    row, centroid = np.nonzero(bound <= (distance + slack)[:, None])
    measured = np.full(bound.shape, np.iinfo(np.int64).max)
    measured[row, centroid] = measure(row, centroid)
    cluster = measured.argmin(1)  # the first of equal ones
    return cluster, measured[rows, cluster]


def _assigner(centroids: np.ndarray, rotation: Rotation) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """A function that yields (rows, vectors, cluster, distance) for a task's batches of stored vectors."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                whole, leading = decoded(part.column("whole"), np.int64), decoded(part.column("leading"), np.float64)
                yield part, whole, *nearest_centroids(whole, leading, part.column("rest").to_numpy(), centroids, rotation)

    return assign


def _moved(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Centroids after one round: the floor of each cluster's mean; those of empty clusters stay."""
    k, size = centroids.shape
    assign = _assigner(centroids, rotation)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for _, whole, cluster, _ in assign(batches):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            total[present, :size] += np.add.reduceat(whole[order], first)
            total[:, size] += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    value = F.sum(F.col("value").cast("decimal(38,0)")).alias("value")
    sums = stored.mapInArrow(add, "cell long, value long").groupBy("cell").agg(value)
    total = np.zeros(k * (size + 1), object)
    for row in sums.collect():  # one per centroid component
        total[row.cell] = int(row.value)
    total = total.reshape(k, size + 1)
    filled = total[:, size] > 0
    moved = centroids.copy()
    moved[filled] = (total[filled, :size] // total[filled, size:]).astype(np.int64)
    return moved


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, start_order: Column, k: int = 40, rounds: int = 5, size: int = 64) -> DataFrame:
    """Cluster the vectors (vec_id, embedding) of ``size`` finite components, each component x as floor(256 * x).

    The first centroids are the ``k`` vectors that come first by ``start_order`` (ties by vec_id and vector), or
    all if there are fewer. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and the
    centroid's sha256. Rows that repeat a vec_id or a vector give one row each. Vectors with a component
    beyond 2^27 / 256 take no part, as a long may not hold their distances.
    """
    spark, folder = vectors.sparkSession, new_work_folder(vectors.sparkSession, "clusters")
    inside = F.forall("embedding", lambda x: F.abs(x) < MOST / 256)
    vectors = vectors.where((F.size("embedding") == size) & all_finite("embedding") & inside)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    result = "vec_id long, cluster int, distance long"
    rotation = _fit_rotation(vectors, size)
    if rotation is None:
        empty = spark.createDataFrame([], result)
        return empty.select("*", *(F.lit(0).cast("long").alias(c) for c in ("cluster_inertia", "inertia")), F.lit("").alias("centroid_sha256"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("vector"))
            leading, rest = rotation.split(whole)
            columns = [batch.column("vec_id"), encoded(whole), encoded(leading), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "whole", "leading", "rest"])

    vectors.mapInArrow(store, STORED).write.parquet(f"{folder}/rotated")
    stored = spark.read.schema(STORED).parquet(f"{folder}/rotated")
    first = vectors.orderBy(start_order, "vec_id", "vector").limit(k).select("vector").collect()
    centroids = np.floor(256 * np.array([row.vector for row in first])).astype(np.int64)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, rotation)
    assign = _assigner(centroids, rotation)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assign(batches):
            columns = [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    stored.mapInArrow(label, result).write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema(result).parquet(f"{folder}/assigned")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    total = sum(inertia.values())
    summary = [(i, inertia.get(i, 0), total, _digest(centroid)) for i, centroid in enumerate(centroids)]
    centers = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(centers), "cluster").select("vec_id", "cluster", "distance", *centers.columns[1:])
