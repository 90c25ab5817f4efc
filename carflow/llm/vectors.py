"""Embeddings as unit vectors in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """Whether a vector can be compared: not null or zero, and with finite components only."""
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(x.isNotNull() & finite & F.exists(x, lambda v: v != 0), F.lit(False))


def usable_rows(table: DataFrame, column: str) -> DataFrame:
    return table.filter(usable(column))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length, not null, as unit vectors."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    largest = np.abs(values).max(1, keepdims=True)  # keeps squares of huge or tiny components finite
    values = values / largest
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
