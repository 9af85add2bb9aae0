"""Generate, normalize and validate embeddings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketlake.functions.vectors import norm
from ticketlake.models import inference


def embed(
    df: DataFrame, text_col: str, load_model: Callable[[], inference.EmbeddingModel]
) -> DataFrame:
    """Set ``embedding`` to the model's unit vector for ``text_col``, treating null as an empty string."""
    return df.withColumn("embedding", inference.embed_text(text_col, load_model))


def normalize(df: DataFrame, width: int) -> DataFrame:
    """Add the ``norm`` and ``unit_vector`` of each ``embedding``, and a ``status``: ok, zero or missing."""
    return df.withColumn("norm", norm("embedding", width)).selectExpr(
        "*",
        "CASE WHEN norm IS NULL THEN 'missing' WHEN norm = 0 THEN 'zero' ELSE 'ok' END AS status",
        "IF(norm IS NULL, NULL, transform(embedding, x -> float(IF(norm = 0, 0, x / norm)))) AS unit_vector",
    )


def filter_valid_embeddings(df: DataFrame, width: int) -> DataFrame:
    """Keep rows whose ``embedding`` is a nonzero vector of ``width`` finite values."""
    # When the value is absent, array_contains returns null instead of false if and only if an element is null.
    no_nulls_sql = "NOT array_contains(embedding, float('inf'))"
    max_abs_sql = "greatest(array_max(embedding), -array_min(embedding))"
    # ln is null for zero and not less than infinity for infinity and NaN, so one comparison rejects all three.
    return df.where(
        f"size(embedding) = {width:d} AND {no_nulls_sql} AND ln({max_abs_sql}) < double('inf')"
    )
