"""A naive Bayes classifier that predicts a ticket's category from its description.

Training only needs counts, so one aggregation yields both the full model and one cross-validation model
per held-out fold. Folds are assigned by hashing the description, so duplicates land in the same fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, log1p, when

from ticketlake.operators.preparation import (
    CATEGORY_SYNONYMS,
    filter_described_records,
    known_category,
)
from ticketlake.partitioning import repartition_small_input

LABELS = tuple(CATEGORY_SYNONYMS)
NUM_FOLDS = 5
# Sentinel held_out value for the model trained on all folds.
NO_FOLD = -1

# Feature hashing bounds the model size regardless of the vocabulary size.
_NUM_FEATURES = 1 << 17
# Bias feature added to every description; its weight is the class prior.
_PRIOR_FEATURE = -1


def build_examples(export_df: DataFrame) -> DataFrame:
    """Return export rows that have a description, with the category mapped to a ``label`` (null if unknown)."""
    return filter_described_records(export_df).select(
        "row_no", "body", known_category("category").alias("label")
    )


def train(examples_df: DataFrame) -> DataFrame:
    """Train on the labelled rows and return log weights as ``(held_out, feature, one column per label)``."""
    counts_df = (
        repartition_small_input(examples_df.where("label IS NOT NULL"))
        .withColumn("fold", _assign_fold())
        .select("label", "fold", _explode_features())
        .groupBy("fold", "feature")
        .agg(*(expr(f"count_if(label = '{label}') AS {label}") for label in LABELS))
        .selectExpr(
            "*",
            f"explode(array_remove(sequence({NO_FOLD}, {NUM_FOLDS - 1}), fold)) AS held_out",
        )
        .groupBy("held_out", "feature")
        .agg(*(expr(f"sum({label}) AS {label}") for label in LABELS))
    )
    model_window = Window.partitionBy("held_out")
    total_words = expr(f"sum({' + '.join(LABELS)})").over(model_window)

    def log_weight(label: str) -> Column:
        # Smooth in proportion to the label's share of all words, so unseen words do not favour any label.
        share = (F.sum(label).over(model_window) + 1) / total_words
        return log1p(
            col(label) / when(col("feature") == _PRIOR_FEATURE, 1).otherwise(share)
        ).alias(label)

    return counts_df.select("held_out", "feature", *map(log_weight, LABELS))


def predict(examples_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each row's ``predicted`` label and ``confidence``. Labelled rows get out-of-fold predictions."""
    held_out = when(isnull("label"), NO_FOLD).otherwise(_assign_fold())
    scores_df = (
        repartition_small_input(examples_df)
        .withColumn("held_out", held_out)
        .select("row_no", "label", "held_out", _explode_features())
        # Safe to broadcast: at most (NUM_FOLDS + 1) * (_NUM_FEATURES + 1) rows of five numeric columns.
        .join(broadcast(weights_df), ["held_out", "feature"], "left")
        .groupBy("row_no", "label")
        .agg(*(expr(f"coalesce(sum({label}), 0) AS {label}") for label in LABELS))
    )
    candidates_sql = ", ".join(
        f"named_struct('total', {label}, 'label', '{label}')" for label in LABELS
    )
    softmax_denominator = " + ".join(f"exp({label} - best.total)" for label in LABELS)
    return scores_df.selectExpr("*", f"greatest({candidates_sql}) AS best").selectExpr(
        "row_no",
        "label",
        "best.label AS predicted",
        f"1 / ({softmax_denominator}) AS confidence",
    )


def _assign_fold() -> Column:
    return expr(f"pmod(hash(body), {NUM_FOLDS})")


def _explode_features() -> Column:
    hashed = rf"transform(regexp_extract_all(lower(body), r'\p{{L}}+', 0), word -> pmod(hash(word), {_NUM_FEATURES}))"
    return expr(f"explode(array_union({hashed}, array({_PRIOR_FEATURE}))) AS feature")
