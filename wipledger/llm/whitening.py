"""Embedding whitening: vectors projected on their principal components and scaled to unit deviation.

The components come from Golub-Kahan-Lanczos bidiagonalisation. Every step multiplies the centred rows X with a direction v, and
their transpose with the result, in one pass of all tasks; only a vector with one number per dimension comes back. The left vectors
u = Xc are never stored: their coefficients c are enough to keep both sides orthogonal. The small bidiagonal matrix then has the
singular values of X, and its singular vectors combine the directions to components.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import stored

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
# Larger entries count as this much, so that sums stay whole numbers.
LARGEST = float(1 << 40)
CONVERGED = 1e-13
# Steps from a new direction that show whether one of several equal deviations was missed.
PROBE = 10


def whole_vector(vector: Column) -> Column:
    """Each entry c as floor(64 c) + 1,000,000."""
    def whole(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))) + OFFSET
    return F.transform(vector, whole)


def _complete(vector: Column) -> Column:
    """Whether all entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def _matrix(b: pa.RecordBatch, i: int, size: int) -> np.ndarray:
    return b.column(i).flatten().to_numpy().reshape(-1, size)


def _sums(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the numbers that ``of`` gives for a batch of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                part = of(_matrix(b, 0, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    summed = rows.mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return summed.sort_values("at")["value"].to_numpy()


def _away_from(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``v`` without its parts along the orthonormal ``basis``; twice, as the first time leaves rounding errors."""
    q = np.array(basis)
    return v - q.T @ (q @ v) - q.T @ (q @ (v - q.T @ (q @ v)))


def singular_vectors(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors (as columns), given v -> X'(Xv)."""
    rng = np.random.default_rng(13)

    def start(basis: list[np.ndarray]) -> np.ndarray:
        v = rng.standard_normal(size)
        v = _away_from(v, basis) if basis else v
        return v / np.linalg.norm(v)

    right, left, images = [start([])], [], []  # v; c with u = Xc; X'u
    above, beside = [], []  # the bidiagonal matrix
    held, steps = None, 0
    while True:
        v = right[-1]
        c, image = v.copy(), product(v)
        largest = max([np.sqrt(max(v @ image, 0)), *above])
        for _ in range(2 if left else 0):  # u'Xv = c'X'Xv, so Xv is made orthogonal to all u through its coefficients
            share = np.array(left) @ image
            c, image = c - np.array(left).T @ share, image - np.array(images).T @ share
        length = np.sqrt(max(c @ image, 0))
        if length > 1e-12 * largest:
            c, image = c / length, image / length
        else:  # the rows have no part along v
            length, c, image = 0.0, np.zeros(size), np.zeros(size)
        left.append(c)
        images.append(image)
        above.append(length)
        steps += 1
        p, s, q = np.linalg.svd(np.diag(above) + np.diag(beside, 1))
        if len(right) == size:
            break
        rest = _away_from(image, right)
        beta = np.linalg.norm(rest)
        if held is not None and steps < PROBE or len(s) < wanted or np.any(beta * np.abs(p[-1, :wanted]) > CONVERGED * s[0]):
            fresh = beta <= 1e-12 * largest
        elif held is not None and np.allclose(held, s[:wanted], rtol=1e-9, atol=0):
            break
        else:
            held, steps, fresh = s[:wanted], 0, True
        right.append(start(right) if fresh else rest / beta)
        beside.append(0.0 if fresh else beta)
    return s[:wanted], (np.array(right).T @ q.T)[:, :wanted]


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Rows (key, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Entries become whole numbers (``whole_vector``). The components are fitted to each different vector once, so copies don't weigh
    more: ``n`` of them. ``deviation`` is the squared distance from their mean times n squared, ``explained`` a component's share of
    the variance, and ``identity_error`` the largest difference between the covariance of the whitened fit vectors and the identity.
    Vectors that are NULL or hold NULL or non-finite entries are left out, and so are those of another length than most.
    Repeated rows and NULL keys stay. Components without variance don't exist, so equal vectors alone give no rows. Other columns
    are ignored.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("v")).where(_complete(F.col("v")) & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 1
    rows = rows.where(F.size("v") == size).select("key", whole_vector(F.col("v")).alias("x"))
    fit = stored(rows.select("x").distinct(), "fit-vectors")
    n = fit.count()
    total = _sums(fit, size, lambda x: x.sum(axis=0), "long").astype(np.int64) if n else np.zeros(size, dtype=np.int64)
    mean = total / max(n, 1)

    def product(v: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ v)
        return _sums(fit, size, both, "double")

    values, found = singular_vectors(product, size, min(components, size)) if n > 1 else (np.zeros(0), np.zeros((size, 0)))
    real = values > 1e-9 * max(values, default=0)
    values, found = values[real], found[:, real]
    found = found * np.sign(found[np.argmax(np.abs(found), axis=0), np.arange(found.shape[1])])
    scaled = found / (values / np.sqrt(max(n, 1)))
    variance = _sums(fit, size, lambda x: ((x - mean) ** 2).sum(axis=0), "double").sum() if n else 0.0
    explained = values ** 2 / variance if len(values) else values
    k = len(values)
    error = 0.0
    if k:
        spread = _sums(fit, size, lambda x: (((x - mean) @ scaled).T @ ((x - mean) @ scaled)).ravel(), "double").reshape(k, k) / n
        error = float(np.abs(spread - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows if k else 0, 1000):
                part = b.slice(at, 1000)
                x = _matrix(part, 1, size)
                away = (n * x - total).astype(object)
                deviation = [Decimal(int(d)) for d in (away * away).sum(axis=1)]
                rows_ = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows_)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                     pa.array(np.full(len(rows_), n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows_)),
                     pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows_), error))],
                    names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[key].dataType.simpleString()
    return rows.mapInArrow(project, f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
                                    "identity_error double").withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every complete embedding."""
    whitened = whiten(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
