"""Vectors of whole numbers, whose distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The greatest squared length of a vector: distances and products then fit in 64 bits.
LONGEST = float(1 << 60)


def whole_vectors(rows: DataFrame, row_id: str, vector: str, grid: int = 256, size: int | None = None) -> DataFrame:
    """Rows (id, vector array<long>): every component x becomes floor(grid * x).

    Left out are vectors that are null or empty, hold a null or non-finite component or have
    another number of components than `size`, and those so long that
    their products would pass 64 bits (a length of four million, for a grid of 256). Repeated rows stay.
    """
    scaled: Column = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * grid))
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))  # NaN is greater than infinity
    length = F.aggregate(F.col(vector), F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * grid).cast("double"), F.lit(2.0)))
    counted = F.size(vector) == size if size else F.size(vector) > 0
    return rows.where(F.col(vector).isNotNull() & counted & finite & (length <= LONGEST)).select(F.col(row_id).alias("id"), scaled.alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of one length as a matrix, a row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
