"""Vectors as matrices inside tasks, and which rows of a table hold one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """Whether an array column is present and holds finite numbers only; never null."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Equally long arrays as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype, copy=False)


def decoded(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix of ``dtype``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 0), dtype)
    width = len(column[0].as_buffer())
    start = column.offset * width
    return np.frombuffer(column.buffers()[2], np.uint8)[start : start + len(column) * width].view(dtype).reshape(len(column), -1)


def encoded(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])
