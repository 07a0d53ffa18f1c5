"""Vectors in array columns: which ones can be computed with, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector holds finite numbers only and has the usual length.

    Null and empty vectors go, as do those with a null, infinite or NaN entry.  Vectors of
    different lengths cannot be compared: the length that most of the others have stays.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    good = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.coalesce(finite, F.lit(False)))
    usual = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size(column) == (usual.length if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix with one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def list_column(values: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))
