"""Whitening of embeddings: their strongest components, each scaled to unit variance.

Entries are scaled and rounded down to whole numbers, so sums and products are exact
and do not depend on how rows are dealt to tasks.  The steps:

1. Sums per dimension give the mean; then products of centred entries give the covariance.
   Rows are centred on the whole number nearest the mean, and the remainder of less than
   one is taken off the sums exactly.
2. The covariance's eigenvectors are found in single precision and refined with
   matrix multiplications in extended precision (Ogita and Aishima's iteration), which about squares
   the error each time.  Eigenvalues too close for this to tell apart form a cluster,
   whose vectors are first turned by the eigenvectors of the covariance within it.
3. Every row is projected, and the covariance of what is stored is measured.

Defined results: null vectors and those with null or non-finite entries are left out,
as are all whose length is not the most frequent one (of equally frequent ones, the
greatest); scaled entries beyond 2**26 either way count as that bound; a deviation
that does not fit a long is null; components without variance are left out, so equal vectors,
a single vector or an empty table give no rows; repeated rows each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.near_duplicates import stored
from domus.llm.vectors import finite_vectors

SCALE = 1024
OFFSET = 100000
BOUND = 1 << 26
#: Products are summed in doubles only as far as these hold every whole number.
EXACT = 1 << 53
#: Variance below this share of the greatest one is rounding.
NO_VARIANCE = 1e-15


def _whole_numbers(matrix: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(matrix * SCALE), -BOUND, BOUND).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors of the most frequent length, and their sum in each dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for rows, matrix in finite_vectors(batch.column("embedding")):
                n, total = totals.get(matrix.shape[1], (0, 0))
                totals[matrix.shape[1]] = (n + len(rows), total + _whole_numbers(matrix).sum(axis=0))
        yield pa.RecordBatch.from_pylist([{"length": k, "n": n, "total": t.tolist()} for k, (n, t) in totals.items()],
                                         pa.schema([("length", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

    parts = stored(vectors.mapInArrow(sums, "length int, n long, total array<long>"), "vector-sums")
    most = parts.groupBy("length").agg(F.sum("n").alias("n")).filter("n > 0").orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return 0, []
    total = parts.filter(F.col("length") == most["length"]).select(F.posexplode("total")).groupBy("pos").agg(F.sum("col"))
    return most["n"], [t for _, t in sorted(map(tuple, total.collect()))]


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance (divisor ``n``) in extended precision."""
    size, centre = len(sums), np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(upper[0]), object)
        for batch in batches:
            for _, matrix in finite_vectors(batch.column("embedding")):
                if matrix.shape[1] != size or not len(matrix):
                    continue
                centred = (_whole_numbers(matrix) - centre).astype(np.float64)
                step = int(EXACT // max(1.0, np.abs(centred).max() ** 2)) or 1
                for at in range(0, len(centred), step):
                    block = centred[at:at + step]
                    total += (block.T @ block)[upper].astype(np.int64)
        # Two longs for each sum, so that no number of tasks overflows them.
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "high": (total >> 32).astype(np.int64),
                                          "low": (total & 0xFFFFFFFF).astype(np.int64)})

    cells = vectors.mapInArrow(products, "cell long, high long, low long").groupBy("cell").agg(F.sum("high"), F.sum("low"))
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    covariance = np.zeros((size, size), np.longdouble)
    for cell, high, low in cells.collect():
        i, j = upper[0][cell], upper[1][cell]
        exact = n * ((high << 32) + low) - rest[i] * rest[j]
        covariance[i, j] = covariance[j, i] = np.longdouble(str(exact)) / np.longdouble(str(n * n))
    return covariance


def eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns, to double precision.

    The entry of greatest size in each vector is positive.
    """
    matrix = matrix.astype(np.longdouble)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(rounds):
        skew = np.eye(len(matrix), dtype=np.longdouble) - vectors.T @ vectors
        skew = (skew + skew.T) / 2
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        norm = lambda m: np.sqrt((m * m).sum())
        doubt = 2 * (norm(turned - np.diag(values)) + norm(matrix) * norm(skew))
        gaps = values - values[:, None]
        close = np.abs(gaps) <= doubt
        # Half of the skew makes the vectors orthonormal; the rest turns them, and is exactly antisymmetric.
        turn = np.where(close, 0, (turned + (values + values[:, None]) / 2 * skew) / np.where(close, 1, gaps))
        change = skew / 2 + turn
        vectors = vectors + vectors @ change
        order = np.argsort(-values)
        for cluster in np.split(order, np.flatnonzero(values[order][:-1] - values[order][1:] > doubt) + 1):
            if len(cluster) > 1:
                inside = vectors[:, cluster]
                within = inside.T @ matrix @ inside - values[cluster].mean() * (inside.T @ inside)
                vectors[:, cluster] = inside @ np.linalg.eigh(within.astype(np.float64))[1]
        if np.abs(change).max() < 1e-17:
            break
    values = np.diag(vectors.T @ matrix @ vectors)
    order = np.argsort(-values)
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order].astype(np.float64), (vectors * signs).astype(np.float64)


def _squared_deviations(whole: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row x, the exact sum of (n * x - sums)**2; None where it does not fit a long."""
    widest = np.abs(whole * float(n) - np.array(sums, np.float64)).max() + 1
    kind = np.int64 if len(sums) * widest ** 2 < 2.0 ** 62 and n * float(2 * BOUND) < 2.0 ** 62 else object
    squares = ((whole.astype(kind) * n - np.array(sums, kind)) ** 2).sum(axis=1).tolist()
    return [s if s < 1 << 63 else None for s in squares]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The whitened coordinates of every vector of ``vectors`` (vec_id, embedding), one row for each component.

    Returns vec_id, component (from 1), n, deviation, whitened, explained (the component's share of all
    variance) and identity_error (how far the covariance of ``whitened`` is from the identity).
    """
    spark, id_type = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    vectors = vectors.select("vec_id", "embedding")
    n, sums = _sums(vectors)
    covariance = _covariance(vectors, n, sums)
    values, basis = eigenvectors(covariance) if len(sums) else (np.zeros(0), covariance)
    kept = int((values[:components] > NO_VARIANCE * values.max(initial=0)).sum())
    if not kept:
        return spark.createDataFrame([], f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = values[:kept] / float(np.trace(covariance))
    basis = basis[:, :kept] / np.sqrt(values[:kept])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in finite_vectors(batch.column("embedding")):
                if matrix.shape[1] != len(sums) or not len(matrix):
                    continue
                whole = _whole_numbers(matrix)
                centred = (whole - np.array(sums, np.float64) / n) @ basis
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)), pa.array(_squared_deviations(whole, n, sums), pa.int64()),
                    pa.FixedSizeListArray.from_arrays(pa.array(centred.ravel()), kept).cast(pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"])

    rows = stored(vectors.mapInArrow(projected, f"vec_id {id_type}, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    measured = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(m - (i == j)) for m, (i, j) in zip(measured, pairs))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e)) for e in explained])[F.col("pos")].alias("explained"), F.lit(float(error)).alias("identity_error"))
