"""Queries on the request log, including the search hits and model replies from external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.functions import prompts
from ticketlake.operators import (
    bulk_search,
    citations,
    fusion,
    keyword,
    request_reports,
    rerank,
)
from ticketlake.operators.answers import with_context
from ticketlake.queries.inputs import passage_index
from ticketlake.sources.datasets import read_dataset


def rank_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged hits within each result list and add their text, excluding hits that are no longer indexed."""
    return fusion.rank_whole_lists(*_read_hits_and_passages(spark, data_dir))


def rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each request's result lists into a single top 10 using reciprocal rank fusion (RRF)."""
    return fusion.fuse_hits(read_dataset(spark, data_dir, "search_hits"))


def retriever_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the top 10 results of each pair of retrievers."""
    return fusion.compute_retriever_agreement(
        read_dataset(spark, data_dir, "search_hits")
    )


def rerank_pairs(
    spark: SparkSession,
    data_dir: str,
    scorer: rerank.PairScorer = rerank.overlap_scorer,
) -> DataFrame:
    """Rerank each request's fused candidates with a pair scorer and return the top 5."""
    candidates_df = fusion.fused_passages(*_read_hits_and_passages(spark, data_dir))
    return rerank.rerank(
        candidates_df, _read_requests(spark, data_dir), scorer, key="request_id"
    ).select(
        "request_id", "rank", "chunk_id", "ticket_id", "fused_rank", "rerank_score"
    )


def rating_prompts(
    spark: SparkSession, data_dir: str, instruction: str = prompts.RATING_INSTRUCTION
) -> DataFrame:
    """Build an LLM prompt to rate each fused candidate's relevance to its question."""
    candidates_df = fusion.fused_passages(*_read_hits_and_passages(spark, data_dir))
    prompt = prompts.build_rating_prompt("question", "text", instruction)
    return candidates_df.join(_read_requests(spark, data_dir), "request_id").select(
        "request_id", "chunk_id", "fused_rank", prompt.alias("prompt")
    )


def rerank_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top 5 candidates by logged LLM rating."""
    return rerank.rerank_by_logged_ratings(_read_requests(spark, data_dir))


def rating_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged ratings that are missing, unparseable or out of range, per day."""
    return request_reports.rating_health(_read_requests(spark, data_dir))


def repeated_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that repeat a question within an hour, day or week, to estimate savings from caching answers."""
    return request_reports.repeat_rates(
        _read_requests(spark, data_dir), spans_seconds=(3600, 86_400, 7 * 86_400)
    )


def grounded_prompts(
    spark: SparkSession, data_dir: str, instruction: str = prompts.ANSWER_INSTRUCTION
) -> DataFrame:
    """Build each request's sources, context block and grounded prompt from its top 5 fused passages."""
    candidates_df = fusion.fused_passages(*_read_hits_and_passages(spark, data_dir))
    context_df = with_context(
        _read_requests(spark, data_dir),
        candidates_df,
        key="request_id",
        order="fused_rank",
    )
    prompt = prompts.build_grounded_prompt("question", "context", instruction)
    return context_df.select("request_id", "sources", "context", prompt.alias("prompt"))


def citation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reply has citations and cites only tickets retrieved for its request."""
    return citations.audit_citations(
        _read_requests(spark, data_dir), *_read_hits_and_passages(spark, data_dir)
    )


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each indexed ticket is retrieved and cited."""
    return citations.count_ticket_usage(
        _read_requests(spark, data_dir), *_read_hits_and_passages(spark, data_dir)
    )


def related_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-cited tickets that could be covered by a single help article."""
    return citations.co_citation_groups(_read_requests(spark, data_dir))


def unknown_question_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary terms in logged questions, which keyword search cannot match."""
    return keyword.unknown_terms(
        _read_requests(spark, data_dir), read_dataset(spark, data_dir, "passages")
    )


def approx_bulk_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 passages by BM25 score for each logged request."""
    return bulk_search.search_requests(
        _read_requests(spark, data_dir), passage_index(spark, data_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "agent_requests")


def _read_hits_and_passages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "search_hits"), read_dataset(
        spark, data_dir, "passages"
    )
