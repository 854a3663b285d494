"""Centroid clustering of whole-number vectors, with distances looked up in small tables.

Vectors are scaled and rounded down to whole numbers, so a component takes few
different values.  For each dimension the squared differences between the values
that occur and every centroid are tabulated; the distance of a vector is then a sum
of table entries, and no difference is ever squared twice.  Everything is exact
integer arithmetic, so results do not depend on how rows are dealt to tasks.

Each round sends one row of sums per task and cluster through a shuffle; only the
centroids themselves come to the driver.

Defined results: vectors of another length, null vectors and those with null or
non-finite entries are left out; scaled entries beyond 2**27 either way count as that
bound, so that distances fit a long; repeated rows each count; with fewer vectors than
clusters there are fewer clusters, and without vectors there are no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.near_duplicates import stored
from domus.llm.vectors import finite_vectors

BOUND = 1 << 27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T):
        occurring, place = np.unique(values, return_inverse=True)
        distances += ((occurring[:, None] - centres) ** 2)[place]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _whole_numbers(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and whole-number vectors of each batch."""
    for batch in batches:
        for rows, matrix in finite_vectors(batch.column("embedding")):
            if matrix.shape[1] == dimensions and len(rows):
                yield batch.column("vec_id").take(pa.array(rows)), np.clip(
                    np.floor(matrix * scale), -BOUND, BOUND).astype(np.int64)


def _first_centroids(vectors: DataFrame, clusters: int, dimensions: int, scale: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids, in the order of these hashes."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[str, list[int]]] = []
        for ids, matrix in _whole_numbers(batches, dimensions, scale):
            hashes = [hashlib.sha256(f"1:{i}".encode()).hexdigest() for i in ids.to_pylist()]
            ranked = sorted(range(len(hashes)), key=lambda k: (hashes[k], matrix[k].tolist()))[:clusters]
            best = sorted(best + [(hashes[k], matrix[k].tolist()) for k in ranked])[:clusters]
        yield pa.RecordBatch.from_pylist([{"hash": h, "centre": c} for h, c in best],
                                         pa.schema([("hash", pa.string()), ("centre", pa.list_(pa.int64()))]))

    rows = vectors.mapInArrow(smallest, "hash string, centre array<long>").orderBy("hash", "centre").limit(clusters)
    return np.array([r["centre"] for r in rows.collect()], np.int64).reshape(-1, dimensions)


def _moved(vectors: DataFrame, centroids: np.ndarray, dimensions: int, scale: int) -> np.ndarray:
    """The centroids after one round: the rounded-down mean of each one's vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, matrix in _whole_numbers(batches, dimensions, scale):
            cluster, _ = nearest(matrix, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += matrix[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": count, "total": total.tolist()})

    parts = vectors.mapInArrow(sums, "cluster long, n long, total array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.col("total")[d]) for d in range(dimensions)]).alias("total"))
    moved = centroids.copy()
    for r in totals.filter("n > 0").collect():
        moved[r["cluster"]] = [t // r["n"] for t in r["total"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: int = 64) -> DataFrame:
    """Assign every vector of ``vectors`` (vec_id, embedding) to the nearest centroid after ``rounds`` moves.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia, and the digest of the
    cluster's final centroid.  Sums of distances that do not fit a long are null.
    """
    spark, id_type = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    vectors = vectors.select("vec_id", "embedding")
    centroids = _first_centroids(vectors, clusters, dimensions, scale)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids, dimensions, scale)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _whole_numbers(batches, dimensions, scale):
            cluster, distance = nearest(matrix, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    placed = stored(vectors.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}

    def by_cluster(value: Callable[[int], object], kind: str):
        return F.array(*[F.lit(value(c)).cast(kind) for c in range(len(centroids))])[F.col("cluster")]

    in_long = lambda total: total if total < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    return placed.select(
        "vec_id", "cluster", "distance", by_cluster(lambda c: in_long(inertia.get(c, 0)), "long").alias("cluster_inertia"),
        F.lit(in_long(sum(inertia.values()))).cast("long").alias("inertia"), by_cluster(digest, "string").alias("centroid_sha256"))
