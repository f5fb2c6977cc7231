"""Vectors as whole numbers: which rows can take part, and their values as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 28  # of a scaled component; beyond it, squared distances could leave 64 bits


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def keep_usable(vectors: DataFrame, key: str, vector: str, *others: Column) -> DataFrame:
    """Rows with a key and a usable vector: (vec_id long, vector array<double>, others)."""
    rows = vectors.filter(F.col(key).isNotNull() & F.coalesce(usable(vector), F.lit(False)))
    return rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), *others)


def scaled(column: pa.ListArray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector. Vectors of different lengths are an error."""
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.unique(np.diff(column.offsets.to_numpy()))
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sizes[0]} and {sizes[-1]}")
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a component times {scale} is {LARGEST} or more")
    return values.astype(np.int64).reshape(len(column), -1)
