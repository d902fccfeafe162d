"""Helpers for operators on tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    return F.coalesce(sound, F.lit(False))


def one_row_per_id(rows: DataFrame, vec_id: str = "vec_id") -> DataFrame:
    """Rows that share an id become one, the least by its other columns; rows without an id go."""
    others = [c for c in rows.columns if c != vec_id]
    return (rows.where(F.col(vec_id).isNotNull()).groupBy(vec_id)
            .agg(F.min(F.struct(*others)).alias("__row")).select(vec_id, "__row.*"))


def padded(rows: DataFrame, vector: str) -> DataFrame:
    """Vectors filled up with zeros to the length of the longest."""
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    zero = F.lit(0).cast(rows.schema[vector].dataType.elementType)
    return rows.withColumn(vector, F.concat(vector, F.array_repeat(zero, F.lit(width) - F.size(vector))))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list array of equally long vectors as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
