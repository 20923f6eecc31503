"""Whitening of vectors: projections on their principal components, scaled to variance one.

Tasks sum up the covariance; only that matrix, whose size is the vectors'
length squared, reaches the driver. Its largest eigenvalues are found interval
by interval. Counts of the eigenvalues above a value (the signs of a
factorization, by the law of inertia) choose the intervals. In each, solves
with complex shifts around the interval project a block of vectors onto the
eigenvectors inside, which a small eigenproblem then tells apart. The counts
prove that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrices, whole_vectors

COMPONENTS = 8
#: Shifts on the upper half of the circle around an interval.
NODES = 8
IN_INTERVAL = 4
PRECISION = 2e-14
#: Directions with a smaller share of the variance count as having none.
LEAST_SHARE = 1e-12


def eigenvalues_above(matrix: np.ndarray, value: float) -> int:
    """Number of eigenvalues of a symmetric matrix above a value: the positive pivots of the shifted matrix."""
    rest, found = matrix - value * np.eye(len(matrix)), 0
    for left in range(len(matrix), 0, -1):
        at = np.abs(np.diagonal(rest)).argmax()
        pivot = rest[at, at] or np.finfo(float).tiny
        found += pivot > 0
        keep = np.arange(left) != at
        column = rest[keep, at]
        rest = rest[np.ix_(keep, keep)] - np.outer(column, column / pivot)
    return found


def intervals(matrix: np.ndarray, count: int, lowest: float) -> list[tuple[float, float, int]]:
    """Intervals from ``lowest`` up that hold the ``count`` largest eigenvalues, each with the number inside.

    Cuts are off the middle, where eigenvalues of regular matrices may lie.
    """
    top = np.abs(matrix).sum(1).max() * 1.001
    found, waiting = [], [(lowest, top, eigenvalues_above(matrix, lowest), 0)]
    while waiting:
        low, high, from_low, from_high = waiting.pop()
        inside = from_low - from_high
        if not inside or from_high >= count:
            continue
        if inside <= IN_INTERVAL and from_low <= count or high - low < 1e-9 * top:
            found.append((low, high, inside))
            continue
        cut = low + 0.4871 * (high - low)
        at_cut = eigenvalues_above(matrix, cut)
        waiting += [(low, cut, from_low, at_cut), (cut, high, at_cut, from_high)]
    return found


def ritz(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best eigenvalues and eigenvectors of a matrix within the span of a block."""
    basis = np.linalg.qr(block)[0]
    values, within = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ within


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int, rounds: int = 100) -> np.ndarray:
    """The ``count`` eigenvectors of a symmetric matrix with eigenvalues between two values, as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    inverses = [np.linalg.inv((middle + t) * np.eye(size) - matrix) for t in turns]
    project = sum((t * i).real for t, i in zip(turns, inverses)) / NODES
    block = np.random.default_rng(42).normal(size=(size, min(size, 2 * count + 8)))
    for _ in range(rounds):
        values, block = ritz(matrix, project @ block)
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)
        settled = (values > low) & (values <= high) & (errors <= PRECISION * size * scale)
        if settled.sum() == count:
            # Once more, for what the test can't see.
            values, block = ritz(matrix, project @ block[:, settled])
            return block
    raise ArithmeticError(f"found {settled.sum()} of {count} eigenvectors between {low} and {high}")


def largest_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none for directions without variance."""
    lowest = LEAST_SHARE * np.trace(matrix)
    if lowest <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    parts = [eigenvectors_between(matrix, *interval) for interval in intervals(matrix, count, lowest)]
    values, vectors = ritz(matrix, np.concatenate(parts, axis=1))
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])


def moments(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``of`` the vectors, ``width`` numbers each, and of the products of these numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            for _, rows in matrices(batch.column(0), batch.column(1)):
                values = of(rows)
                total += np.concatenate([values.sum(0, keepdims=True), values.T @ values])
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (row, column, total)], names=["row", "column", "total"])

    sums = vectors.mapInArrow(summed, "row long, column long, total double").groupBy("row", "column").agg(F.sum("total").alias("total"))
    found = np.zeros((width + 1, width))
    for row, column, total in sums.collect():  # a row for each pair of components
        found[row, column] = total
    return found[0], found[1:]


def whitened(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector on the largest principal components, each of variance one.

    ``vectors`` needs ``id`` and ``vector`` of whole numbers without nulls (see
    ``whole_vectors``). Sums are exact while below 2^53. Returns a row for each
    vector and component: ``id``, ``component`` from 1 by falling variance,
    ``n`` vectors, ``deviation`` (squared distance from the mean times n
    squared; null beyond a long), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (largest error of the result's covariance).

    Vectors of another length than most are left out. Repeated rows count one
    by one. Directions without variance have no component, so equal vectors, a
    single one or an empty table give no rows.
    """
    spark = vectors.sparkSession
    names = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], names)
    size, n = common
    vectors = vectors.where(F.size("vector") == size).select("id", "vector")
    sums = moments(vectors, lambda x: x, size)[0]
    # Centred at whole numbers first, so that the products are exact; what is left of the mean is below one.
    near = np.rint(sums / n)
    rest = (sums - n * near) / n
    covariance = moments(vectors, lambda x: x - near, size)[1] / n - np.outer(rest, rest)
    values, directions = largest_components(covariance, count)
    if not len(values):
        return spark.createDataFrame([], names)
    scaled, explained = directions / np.sqrt(values), values / np.trace(covariance)

    def project(rows: np.ndarray) -> np.ndarray:
        return (rows - near - rest) @ scaled

    mean, products = moments(vectors, project, len(values))
    error = float(np.abs(products / n - np.outer(mean, mean) / n**2 - np.eye(len(values))).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in matrices(batch.column(0), batch.column(1)):
                apart = n * rows.astype(np.int64) - sums.astype(np.int64)
                fits = (apart.astype(float) ** 2).sum(1) < 2**63
                k, many = len(values), len(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(np.repeat(np.arange(many), k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), many)),
                        pa.array(np.full(k * many, n)),
                        pa.array(np.repeat((apart**2).sum(1), k), mask=np.repeat(~fits, k)),
                        pa.array(project(rows).ravel()),
                        pa.array(np.tile(explained, many)),
                        pa.array(np.full(k * many, error)),
                    ],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(coordinates, names)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight largest components of all."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    moved = vectors.withColumn("vector", F.transform("vector", lambda c: c + 100_000))
    return whitened(moved).withColumnRenamed("id", "vec_id")
