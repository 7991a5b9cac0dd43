"""Checks and Arrow conversions for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Not null, not empty, and all components are finite numbers."""
    good = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN counts as larger than infinity
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, good), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, rows: int, kind: type) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)
