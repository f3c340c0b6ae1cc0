"""Checks and streaming shared by the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """True for vectors with a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _split(vectors: DataFrame, good: bool) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    takes_part = F.col("vec_id").isNotNull() & is_usable("vector")
    return rows.where(takes_part if good else ~takes_part)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (double) of the rows of ``vec_id``, ``embedding`` with an id and a usable vector."""
    return _split(vectors, True)


def unusable(vectors: DataFrame) -> DataFrame:
    """The rows that :func:`usable` leaves out."""
    return _split(vectors, False)


def width(vectors: DataFrame) -> int:
    """Components of the longest vector; shorter ones count as padded with zeros."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of a column as rows of a matrix, padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def runs(batch: pa.RecordBatch, keys: int) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Slices of a sorted batch with equal values in its first ``keys`` columns."""
    if not batch.num_rows:
        return
    columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
    cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield tuple(int(c[a]) for c in columns), batch.slice(a, b - a)
