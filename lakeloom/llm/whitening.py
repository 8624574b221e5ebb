"""Whiten embedding vectors: principal components with unit variance and no correlation.

Entries become integers first, so counts, sums and distances are exact however
the rows are split.  Tasks add up the covariance of the distinct vectors; what
reaches the driver has the size of one covariance matrix, whatever the number
of rows.  There a pivoted Cholesky factor is taken and its columns are rotated
until they are orthogonal (one-sided Jacobi): their squared norms are the
eigenvalues, their directions the components.  Small eigenvalues keep their
precision, which they lose when the matrix itself is diagonalised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import scratch_dir

#: Vector entries are multiplied by this and rounded down.
SCALE = 256
TOP = 4
_BATCH_ENTRIES = 1 << 20
_LONG = 1 << 62


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``matrix[order][:, order] = factor @ factor.T``.

    The largest remaining diagonal entry is taken first; the factor has as
    many columns as the matrix has directions with any variance.
    """
    size = len(matrix)
    order, factor, left = np.arange(size), np.zeros((size, size)), matrix.diagonal().copy()
    least = size * np.finfo(float).eps * left.max(initial=0.0)
    for k in range(size):
        pivot = k + int(left[k:].argmax())
        if left[pivot] <= least:
            return factor[:, :k], order
        for part in (order, factor, left):
            part[[k, pivot]] = part[[pivot, k]]
        factor[k, k] = np.sqrt(left[k])
        below = matrix[order[k + 1:], order[k]] - factor[k + 1:, :k] @ factor[k, :k]
        factor[k + 1:, k] = below / factor[k, k]
        left[k + 1:] -= factor[k + 1:, k] ** 2
    return factor, order


def _meetings(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of columns once, in sets without a common column."""
    ring = np.arange(count + count % 2)
    for _ in range(len(ring) - 1):
        one, other = ring[:len(ring) // 2], ring[len(ring) // 2:][::-1]
        real = (one < count) & (other < count)
        yield one[real], other[real]
        ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; ``f @ f.T`` stays the same."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for one, other in _meetings(len(columns)):
            a, b = columns[one], columns[other]
            norms = (a * a).sum(1), (b * b).sum(1)
            common = (a * b).sum(1)
            turn = np.abs(common) > np.finfo(float).eps * np.sqrt(norms[0] * norms[1])
            if not turn.any():
                continue
            turned = True
            one, other, a, b = one[turn], other[turn], a[turn], b[turn]
            ratio = (norms[1][turn] - norms[0][turn]) / (2 * common[turn])
            tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[one], columns[other] = cosine * a - sine * b, sine * a + cosine * b
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns; directions without variance are left out."""
    factor, order = pivoted_cholesky(covariance)
    turned = orthogonal_columns(factor)
    norms = np.sqrt((turned ** 2).sum(0))
    rank = np.argsort(-norms, kind="stable")
    vectors = np.empty_like(turned)
    vectors[order] = turned / norms
    return norms[rank] ** 2, vectors[:, rank]


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned; ``sums`` are exact, ``components`` has one column for each component kept."""

    vectors: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean, rounded once: whole parts are taken off as integers."""
        whole, rest = zip(*(divmod(s, self.vectors) for s in self.sums))
        exact = x if _within(x, _LONG) and max(map(abs, whole)) < _LONG else x.astype(object)
        return (exact - np.array(whole)).astype(float) - np.array([r / self.vectors for r in rest])

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """``sum((vectors * x - sums) ** 2)`` of each row as exact Python integers."""
        largest = max(map(abs, self.sums))
        fits = _within(x, int((_LONG / len(self.sums)) ** 0.5)) and _within(x, _LONG // (len(self.sums) * max(largest, 1)))
        exact = x if fits else x.astype(object)
        sums = np.array(self.sums, dtype=exact.dtype if fits else object)
        n = self.vectors
        return ((exact * exact).sum(1).astype(object) * (n * n) - (exact * sums).sum(1).astype(object) * (2 * n)
                + sum(s * s for s in self.sums))


def _within(x: np.ndarray, limit: int) -> bool:
    return not x.size or (-limit < int(x.min()) and int(x.max()) < limit)


def integer_vectors(embeddings: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns and ``x``: the vector's entries times 256, rounded down.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out.
    """
    usable = F.forall("embedding", lambda c: F.abs(c) < F.lit(float("inf"))) & (F.size("embedding") > 0)
    return embeddings.where(usable).select(
        *kept, F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors (all of one length) as the rows of a matrix."""
    length = len(batch.column("x")[0]) if batch.num_rows else 1
    step = max(1, _BATCH_ENTRIES // length)
    for at in range(0, batch.num_rows, step):
        part = batch.slice(at, step)
        yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _exact_sums(vectors: DataFrame) -> tuple[int, ...]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _matrices(batch):
                exact = x if _within(x, _LONG // len(x)) else x.astype(object)
                sums = [int(s) for s in exact.sum(0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(sums)), pa.int32()), pa.array(map(str, sums), pa.string())], names=["place", "total"])

    parts = vectors.mapInArrow(add, "place int, total string")
    rows = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return tuple(int(r.total) for r in sorted(rows, key=lambda r: r.place))


def _mean_products(vectors: DataFrame, count: int, size: int,
                   centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of ``centred(x)``, each task adding up its own rows first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in _matrices(batch):
                rows = centred(x)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "total"])

    entries = vectors.mapInArrow(add, "line int, total array<double>").select("line", F.posexplode("total"))
    rows = entries.groupBy("line", "pos").agg(F.sum("col").alias("total")).collect()
    matrix = np.zeros((size, size))
    for line, place, total in rows:
        matrix[line, place] = total / count
    return matrix


def fit(embeddings: DataFrame, top: int = TOP) -> Whitening | None:
    """Learn the ``top`` components of the distinct integer vectors; None without any usable vector.

    Vectors of another length than most distinct ones can't be compared with
    them and take no part.  With fewer directions of any variance than
    ``top``, only these are kept.
    """
    spark = embeddings.sparkSession
    stored = scratch_dir(spark, "vectors")
    integer_vectors(embeddings).distinct().write.parquet(stored)
    vectors = spark.read.parquet(stored)
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return None
    length, count = lengths
    vectors = vectors.where(F.size("x") == length)
    none = np.empty(0)
    mean = Whitening(count, _exact_sums(vectors), none, none, none)
    covariance = _mean_products(vectors, count, length, mean.centred)
    variances, components = principal_components(covariance)
    model = Whitening(count, mean.sums, components[:, :top], variances[:top], variances[:top] / covariance.trace())
    kept = len(model.variances)
    spread = _mean_products(vectors, count, kept, model.project)
    return Whitening(count, model.sums, model.components, model.variances, model.explained,
                     float(np.abs(spread - np.eye(kept)).max(initial=0.0)))


def whiten(embeddings: DataFrame, model: Whitening | None) -> DataFrame:
    """``vec_id, deviation, whitened``: each usable row's vector in whitened components.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of distinct vectors; null where it has more than 38 digits.  Other
    columns are left out, repeated rows stay.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    if model is None:
        return embeddings.sparkSession.createDataFrame(
            [], f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _matrices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(map(str, model.deviation(x)), pa.string()),
                     pa.array(list(model.project(x)), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    vectors = integer_vectors(embeddings, "vec_id").where(F.size("x") == len(model.sums))
    return (vectors.mapInArrow(project, f"vec_id {kind}, deviation string, whitened array<double>")
            .withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)")))


def whitened_components(spark, sf_dir: str) -> DataFrame:
    """Each embedding's first four whitened components, with how much variance they explain."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    model = fit(embeddings)
    rows = whiten(embeddings, model).select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = [] if model is None else model.explained.tolist()
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.vectors if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))
