"""Columns of vectors as numpy matrices, and sums over all of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components; False for NULL."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A row per vector of ``size`` components; none may be NULL or hold NULL."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def sum_positions(parts: DataFrame, *keys: str) -> dict[tuple, np.ndarray]:
    """The ``values`` arrays of each key added up position by position, on the driver.

    Tasks add up their own rows first, so what is shuffled and collected
    depends on the number of keys and positions, not of rows.
    """
    totals = parts.select(*keys, F.posexplode("values")).groupBy(*keys, "pos").agg(F.sum("col").alias("total"))
    found: dict[tuple, list] = {}
    for *key, _, total in totals.orderBy(*keys, "pos").collect():
        found.setdefault(tuple(key), []).append(total)
    return {key: np.array(values) for key, values in found.items()}
