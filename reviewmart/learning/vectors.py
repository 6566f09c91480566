"""Arithmetic on low-dimensional vectors stored as array columns."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def vector_matrix_product(vector: Column, matrix: np.ndarray) -> Column:
    """Multiply a row vector by a constant matrix."""
    columns = F.from_json(F.lit(json.dumps(matrix.T.tolist())), "array<array<double>>")
    return F.transform(columns, lambda column: dot(vector, column))


def vector_sum(
    vector_col: str, num_dims: int, weight: Column, divisor: Column
) -> Column:
    """Aggregate vectors into their weighted sum divided by ``divisor``, itself an aggregate expression."""
    return F.array(
        *(F.sum(F.col(vector_col)[dim] * weight) / divisor for dim in range(num_dims))
    )
