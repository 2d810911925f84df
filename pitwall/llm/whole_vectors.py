"""Vectors of whole numbers, so that sums and products are exact and don't depend on their order."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_component(width: int) -> int:
    """Squared distances and inner products of components up to this size fit a long."""
    return isqrt((2**63 - 1) // width) // 2


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column without nulls, one per row, as whole numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def whole_vectors(vectors: DataFrame, scale: int, width: int, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector): every component x as floor(scale * x).

    Only vectors with exactly ``width`` components, none of them null or non-finite, are kept.
    Components whose whole number is beyond ``largest_component`` become that number.
    """
    limit = largest_component(width)
    narrow = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
        F.size("vector") == width)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = values.reshape(-1, width)  # null components have become NaN
            usable = np.isfinite(values).all(axis=1)
            with np.errstate(over="ignore"):
                whole = np.clip(np.floor(values[usable] * scale), -limit, limit).astype(np.int32)
            ends = np.arange(0, whole.size + 1, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.ListArray.from_arrays(ends, whole.ravel())],
                ["vec_id", "vector"])

    return narrow.mapInArrow(
        convert, f"vec_id {narrow.schema['vec_id'].dataType.simpleString()}, vector array<int>")
