"""Vectors of whole numbers, for code that works on blocks of them inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def whole(vector: Column, scale: int, shift: int = 0) -> Column:
    """Each component x as floor(``scale`` * x) + ``shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(shift).cast("long"))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def common_length(vectors: DataFrame, column: str) -> int:
    """The number of components of all vectors, 0 if there are none; different numbers are an error."""
    least, most = vectors.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"vectors have from {least} to {most} components")
    return least or 0
