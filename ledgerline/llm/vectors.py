"""Vectors of Arrow columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    infinite = F.lit(float("inf"))
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite))


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the usable rows, each component times 1024 and rounded down."""
    vector = F.col(vector_column).cast("array<double>")
    scaled = F.transform(vector, lambda c: F.floor(c * 1024).cast("double"))
    return vectors.where(usable(vector)).select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector"))


def matrices(ids: pa.Array, vectors: pa.ListArray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and matrix (a row each) of the vectors of each length."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids.take(pa.array(rows)), values[starts[rows][:, None] + np.arange(size)]
