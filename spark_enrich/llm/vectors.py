"""Embedding columns: which vectors count, and how tasks turn them into numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether ``vector`` is there and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def same_length(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``rows`` with zeros behind the shorter vectors of ``column``, and the common length."""
    length = rows.agg(F.max(F.size(column))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast(rows.schema[column].dataType.elementType), F.lit(length) - F.size(column))
    return rows.withColumn(column, F.when(F.size(column) < length, F.concat(column, missing)).otherwise(F.col(column))), length


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors without nulls as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row divided by its length; dividing by the largest component first keeps huge values finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
