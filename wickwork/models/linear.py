"""Shared utilities for linear models: the train/test cutoff, moment matrices and linear scores."""

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

# Default train/test cutoff: earlier examples are used for training and the rest are scored.
TRAINING_END = datetime(2024, 2, 10, tzinfo=timezone.utc)


class Evaluation(NamedTuple):
    """The scored test examples, the fitted weights (None if no model was fitted) and the losses."""

    scored: DataFrame
    weights: np.ndarray | None
    losses: dict[str, float | None]


def outer_product_sums(
    vector: Sequence[Column], weight: Column | None = None
) -> Column:
    """Sum a vector's outer products across rows, returning the row-major upper triangle."""
    products = (vector[i] * vector[j] for i, j in zip(*np.triu_indices(len(vector))))
    return array(
        *(F.sum(term if weight is None else weight * term) for term in products)
    )


def to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Expand the upper triangle from `outer_product_sums` into a full symmetric matrix."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def linear_score(features: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the features."""
    return sum(
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
