"""A relevance scorer trained on graded pairs, for reranking when no pretrained model is available.

The model applies linear discriminant analysis to features already available from retrieval. Fitting only
needs sums and sums of products, so one aggregation trains both the full model and one cross-validation
model per held-out fold of queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, lit

from ticketlake.functions.text import token_overlap
from ticketlake.functions.vectors import dot
from ticketlake.session import create_local_df

FEATURES = ("intercept", "cosine", "without_vector", "log_bm25", "token_overlap")
NUM_FOLDS = 5

# Added to each feature's variance, so that a constant feature gets zero weight instead of an infinite one.
_RIDGE_PENALTY = 1e-3
# Sums use fixed-point arithmetic in units of 1 / _FIXED_POINT_SCALE, so they do not depend on row order.
_FIXED_POINT_SCALE = 1 << 16


def features() -> Column:
    """Build the :data:`FEATURES` vector from the question, the passage text and both retrieval scores."""
    return array(
        lit(1.0),
        expr("coalesce(vector_score, 0D)"),
        expr("double(coalesce(vector_score, 0D) = 0)"),
        expr("log1p(greatest(bm25_score, 0D))"),
        token_overlap("question", "text"),
    )


@dataclass(frozen=True)
class RelevanceModel:
    """A linear pair scorer for :func:`ticketlake.operators.rerank.retrieve`, with one weight per feature."""

    weights: Sequence[float]

    def __call__(self, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn(
            "rerank_score", _predict_probability(features(), lit(list(self.weights)))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(FEATURES, self.weights, strict=True))
        return create_local_df(spark, rows, "feature string, weight double").coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> RelevanceModel:
        weights = dict(df.select("feature", "weight").collect())
        return cls([weights[name] for name in FEATURES])


@dataclass(frozen=True)
class TrainingResult:
    """The ``model`` trained on all examples, plus one model per held-out fold in ``blind``."""

    model: RelevanceModel
    blind: Sequence[RelevanceModel]

    def held_out_score(self) -> Column:
        """Score rows from :func:`build_examples` out of fold, using the model not trained on their query."""
        weights = array(*(lit(list(model.weights)) for model in self.blind))
        return _predict_probability(col("features"), weights[col("fold")])


def build_examples(scored_pairs_df: DataFrame) -> DataFrame:
    """Return graded pairs with their ``features`` and a ``fold`` assigned by query."""
    return scored_pairs_df.where("grade IS NOT NULL").select(
        "query_id",
        "chunk_id",
        "grade",
        expr(f"pmod(hash(query_id), {NUM_FOLDS}) AS fold"),
        features().alias("features"),
    )


def train(examples_df: DataFrame) -> TrainingResult:
    """Train on the output of :func:`build_examples`, treating grades above 0 as relevant."""
    moments = np.zeros((NUM_FOLDS, 2, len(FEATURES), len(FEATURES)))
    product_sums = (
        expr(
            f"sum(bigint(rint(features[{i}] * features[{j}] * {_FIXED_POINT_SCALE}))) / {_FIXED_POINT_SCALE}"
        )
        for i, j in np.ndindex(moments.shape[2:])
    )
    for fold, label, *totals in (
        examples_df.groupBy("fold", expr("int(grade > 0)")).agg(*product_sums).collect()
    ):
        moments[fold, label].flat = totals
    fold_models = [
        _fit_discriminant(np.delete(moments, fold, axis=0).sum(axis=0))
        for fold in range(NUM_FOLDS)
    ]
    return TrainingResult(_fit_discriminant(moments.sum(axis=0)), fold_models)


def _fit_discriminant(moments: np.ndarray) -> RelevanceModel:
    """Fit a model from per-class sums of products, whose first row holds the class count and feature sums."""
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return RelevanceModel([prior_log_odds] + [0.0] * (len(FEATURES) - 1))
    means = moments[:, 0, 1:] / counts[:, None]
    covariance = (
        moments[:, 1:, 1:].sum(axis=0) - (means.T * counts) @ means
    ) / counts.sum()
    weights = np.linalg.solve(
        covariance + _RIDGE_PENALTY * np.eye(len(covariance)), means[1] - means[0]
    )
    return RelevanceModel(
        [prior_log_odds - float(weights @ means.mean(axis=0)), *weights.tolist()]
    )


def _predict_probability(feature_vector: Column, weights: Column) -> Column:
    return 1 / (1 + exp(-dot(feature_vector, weights)))
