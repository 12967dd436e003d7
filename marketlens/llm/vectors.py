"""Vectors as rows of matrices: which take part, and how they pass between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """True for a vector that is not null, has a component other than 0, and only finite ones."""
    def real(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(column, lambda x: F.coalesce(real(x), F.lit(False)))
                      & F.exists(column, lambda x: x != 0), F.lit(False))


def common_length(vectors: DataFrame, column: str) -> int:
    """The length of most vectors; 0 for none."""
    first = vectors.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return first["n"] if first else 0


def matrix(numbers: pa.Array, width: int) -> np.ndarray:
    """The components of equally long vectors, end to end, as the rows of a matrix in double precision."""
    return numbers.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
