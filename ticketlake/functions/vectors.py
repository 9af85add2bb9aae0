"""Row-wise vector arithmetic in double precision."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size, sqrt, when, zip_with

from ticketlake.functions.binding import bind


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if any value is null or the dimensions differ."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str, width: int) -> Column:
    """Return the L2 norm, or null unless the vector consists of exactly ``width`` finite values."""
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # Spark orders NaN above infinity, so one comparison rules out both.
    return bind(
        sqrt(squared_norm),
        lambda l2: when((size(vector) == width) & (l2 < math.inf), l2),
    )


def cosine(
    left: Column | str, left_norm: Column, right: Column | str, right_norm: Column
) -> Column:
    """Return cosine similarity using precomputed :func:`norm` values: 0 for a zero vector, null for a null norm."""
    norm_product = left_norm * right_norm
    return when(norm_product == 0, 0.0).when(
        norm_product > 0, dot(left, right) / norm_product
    )
