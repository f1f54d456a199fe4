"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf),
        F.lit(False),
    )


def as_matrix(vectors: pa.Array, dtype: type | None = np.float64) -> np.ndarray:
    """Convert finite, equal-length vectors to matrix rows. ``dtype=None`` keeps the input type and avoids a copy."""
    return np.asarray(vectors.flatten().to_numpy(), dtype).reshape(len(vectors), -1)
