"""Vectors as whole numbers, so that sums and distances over any number of rows are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components above this size would let squared distances leave the range of 64 bits.
MOST = 1 << 27


def integer_vectors(table: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Rows with a usable vector, and ``x``, its components as floor(``scale`` * component).

    Null and empty vectors are left out, as are those with a null or non-finite component.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = table.filter((F.size(column) > 0) & finite)
    return rows.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix, one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) == 0:
        return np.zeros((0, 1), np.int64)
    if len(flat) % len(column) or len(set(column.value_lengths().to_pylist())) > 1:
        raise ValueError("the vectors differ in length")
    if max(flat.max(), -flat.min()) > MOST:
        raise ValueError(f"a scaled component exceeds {MOST}")
    return flat.reshape(len(column), -1)
