"""Reading columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``embedding`` of the rows whose vector is there and holds neither null nor non-finite entries."""
    infinity = F.lit(float("inf"))
    return rows.select(*columns, "embedding").where(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinity)))


def dimension(rows: DataFrame) -> int:
    """Length of the longest vector; 0 without rows."""
    return rows.agg(F.max(F.size("embedding"))).first()[0] or 0


def scaled_matrix(column: pa.Array, width: int, scale: int, bound: int) -> np.ndarray:
    """floor(scale * entry) of every vector as whole numbers, one vector a row.

    Results beyond ``bound`` are taken as ``bound``.  A vector shorter than ``width`` ends in zeros.
    """
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = np.clip(np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale), -bound, bound)
    if (sizes == width).all():
        return values.astype(np.int64).reshape(len(column), width)
    found = np.zeros((len(column), width), dtype=np.int64)
    found[np.arange(width) < sizes[:, None]] = values
    return found
