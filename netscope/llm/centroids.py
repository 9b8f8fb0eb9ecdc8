"""k-means on whole numbers, with the nearest centroid found by a tournament of bisectors.

The plane half-way between two centroids tells by one sign which of them is nearer to a
vector. Normals and thresholds of all pairs are computed once a round; a vector then goes
through k - 1 sign tests, each of which rules out one centroid. At sign zero both are equally
near, and the smaller number stays. As all numbers are whole, tests, sums and distances are
exact, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import tables

LARGEST = 1 << 27  # components beyond it are taken as this, so that 64-bit distances can't overflow
ROWS_AT_ONCE = 1 << 14
SUM = "decimal(38,0)"


def whole_vectors(vectors: DataFrame, dim: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of all vectors with ``dim`` components, none of them null or not finite; x is
    floor(scale * component) of each."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dim), False))
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
            fine = np.isfinite(x).all(axis=1)  # nulls have become NaN
            whole = np.clip(np.floor(x[fine] * scale), -LARGEST, LARGEST).astype(np.int32)
            offsets = np.arange(len(whole) + 1, dtype=np.int32) * dim
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(fine)), pa.ListArray.from_arrays(offsets, whole.ravel())], ["id", "x"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).mapInArrow(
        convert, f"id {kind}, x array<int>")


class Bisectors:
    """Planes half-way between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])  # [a, b] points from a to b
        squares = (centroids ** 2).sum(axis=1)
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every row, and its squared distance."""
        left = np.zeros(len(x), np.int64)
        for other in range(1, len(self.centroids)):
            beyond = np.einsum("ij,ij->i", x, self.normals[left, other]) > self.thresholds[left, other]
            left[beyond] = other
        return left, ((x - self.centroids[left]) ** 2).sum(axis=1)


def _parts(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and components, some thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, dim).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of the mean of its vectors; those without any stay.

    Tasks send one sum for each centroid and component, so the driver gets k * dim numbers.
    """
    k, dim = centroids.shape
    planes = Bisectors(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dim), np.int64), np.zeros(k, np.int64)
        for _, x in _parts(batches, dim):
            cluster, _ = planes.nearest(x)
            for c in range(k):
                total[c] += x[cluster == c].sum(axis=0)
            count += np.bincount(cluster, minlength=k)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(some, dim)), pa.array(np.tile(np.arange(dim), len(some))),
             pa.array(total[some].ravel()), pa.array(np.repeat(count[some], dim))], ["cluster", "component", "total", "n"])

    found = (vectors.mapInArrow(sums, "cluster long, component long, total long, n long")
             .groupBy("cluster", "component").agg(F.sum(F.col("total").cast(SUM)).alias("total"), F.sum("n").alias("n")))
    out = centroids.copy()
    for row in found.collect():
        out[row.cluster, row.component] = int(row.total) // row.n
    return out


def cluster(spark: SparkSession, vectors: DataFrame, k: int = 16, rounds: int = 3, dim: int = 64, scale: float = 64.0,
            seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors with the centroid they belong to after ``rounds`` rounds of k-means.

    Returns id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all) and centroid (its components). The first centroids are the ``k``
    vectors with the smallest SHA-256 of seed and id, ties by their components; with fewer
    vectors there are fewer. Vectors of another length, or with a component that is null or
    not finite, have no row. Repeated rows count each time, and an empty table gives no rows.
    """
    whole = tables.written(spark, whole_vectors(vectors, dim, scale, id_col, vector_col), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "x").limit(k).select("x").collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, dim)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(whole, centroids)
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _parts(batches, dim):
            found, distance = planes.nearest(x)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    kind = whole.schema["id"].dataType.simpleString()
    assigned = tables.written(spark, whole.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast(SUM)).alias("total")).collect()}
    ends = spark.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(ends), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
