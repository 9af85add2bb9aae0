"""Select models from the Spark configuration, so a deployment can switch them without code changes.

A pretrained model is specified by the path of an ``.onnx`` file and processes texts without truncation. If a
config key is unset, an offline fallback is used and a warning is logged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketlake.models import adapters, offline, onnx
from ticketlake.models.inference import EmbeddingModel, LanguageModel
from ticketlake.models.replies import ReplyLog
from ticketlake.operators import rerank

log = logging.getLogger(__name__)

EMBEDDING_MODEL_KEY = "spark.ticketlake.embeddingModel"
CROSS_ENCODER_KEY = "spark.ticketlake.crossEncoder"
CHAT_URL_KEY = "spark.ticketlake.chat.url"
CHAT_MODEL_KEY = "spark.ticketlake.chat.model"


def get_embedding_model_loader(spark: SparkSession) -> Callable[[], EmbeddingModel]:
    model_path = _get_model_setting(spark, EMBEDDING_MODEL_KEY, "hashed tokens")
    return onnx.OnnxEncoder(model_path) if model_path else offline.HashingEmbedder


def get_cross_encoder_scorer(spark: SparkSession) -> rerank.PairScorer:
    model_path = _get_model_setting(spark, CROSS_ENCODER_KEY, "token overlap")
    return (
        rerank.ModelScorer(onnx.OnnxCrossEncoder(model_path))
        if model_path
        else rerank.overlap_scorer
    )


def get_rating_scorer(
    spark: SparkSession, replies: ReplyLog | None = None
) -> rerank.PairScorer:
    model = (
        _get_chat_endpoint(spark, "ratings by token overlap") or offline.OverlapRater
    )
    return rerank.RatingScorer(model, replies=replies)


def get_language_model_loader(spark: SparkSession) -> Callable[[], LanguageModel]:
    return (
        _get_chat_endpoint(spark, "quotations of the best passage")
        or offline.QuotingModel
    )


def with_model_name(df: DataFrame, config_key: str) -> DataFrame:
    """Add a ``model`` column with the value of ``config_key``, or ``stand-in`` to make fallback results explicit."""
    return df.withColumn(
        "model", lit(df.sparkSession.conf.get(config_key, None) or "stand-in")
    )


def _get_chat_endpoint(
    spark: SparkSession, fallback_description: str
) -> adapters.ChatEndpoint | None:
    model_name = _get_model_setting(spark, CHAT_MODEL_KEY, fallback_description)
    return (
        adapters.ChatEndpoint(spark.conf.get(CHAT_URL_KEY), model_name)
        if model_name
        else None
    )


def _get_model_setting(
    spark: SparkSession, config_key: str, fallback_description: str
) -> str | None:
    value = spark.conf.get(config_key, None)
    if not value:
        log.warning(
            "%s is not set; using %s as a stand-in", config_key, fallback_description
        )
    return value
