"""Evaluate retrieval against graded relevance judgments: 0 irrelevant, 1 relevant, 2 highly relevant."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from ticketlake.functions import vectors
from ticketlake.operators import fusion, keyword, rerank, search
from ticketlake.operators.search import SearchIndex
from ticketlake.partitioning import skew_join, repartition_small_input, top_k_per_group
from ticketlake.session import materialize

METHODS = ("bm25", "vector", "hybrid", "reranked")


def deduplicate_judgments(judgments: DataFrame) -> DataFrame:
    """Return one row per query-chunk pair with its highest grade, or null if it was always skipped."""
    return judgments.groupBy("query_id", "chunk_id").agg(expr("max(grade) AS grade"))


def score_query_chunk_pairs(
    pairs: DataFrame, questions: DataFrame, index: SearchIndex
) -> DataFrame:
    """Add texts, ``shared_terms`` and both search scores to ``(query_id, chunk_id)`` pairs, dropping unknown ids."""
    query_features = keyword.with_term_weights(questions, index.statistics).select(
        "query_id",
        "question",
        "term_weights",
        col("embedding").alias("asked"),
        vectors.norm("embedding", index.width).alias("asked_norm"),
    )
    indexed_pairs = repartition_small_input(
        skew_join(
            pairs, index.passages.select("chunk_id", "text", "embedding"), "chunk_id"
        )
    )
    joined = skew_join(
        indexed_pairs.withColumn("norm", vectors.norm("embedding", index.width)),
        query_features,
        "query_id",
    )
    cosine = vectors.cosine("asked", col("asked_norm"), "embedding", col("norm"))
    return keyword.with_pair_scores(joined, index.statistics.mean_length).select(
        *pairs.columns,
        "question",
        "text",
        "shared_terms",
        search.BM25_SCORE,
        cosine.alias(search.VECTOR_SCORE),
    )


def compare_methods(
    questions: DataFrame,
    index: SearchIndex,
    judgments: DataFrame,
    scorer: rerank.PairScorer = rerank.overlap_scorer,
    num_candidates: int = 10,
    k: int = 5,
) -> DataFrame:
    """Compute mean precision, MRR and nDCG at ``k`` for each of :data:`METHODS` from a single search."""
    rankings = materialize(
        search.search_vector_and_bm25(questions, index, num_candidates)
    )
    hybrid = search.fuse_vector_and_bm25(rankings, num_candidates)
    reranked = rerank.rerank(
        hybrid.withColumnRenamed("rank", "fused_rank"), questions, scorer, k
    )
    hit_cols = ("query_id", "chunk_id", "rank")
    results = (
        rankings.selectExpr(
            *hit_cols,
            f"IF(ranked_by = '{search.BM25_SCORE}', 'bm25', 'vector') AS method",
        )
        .union(hybrid.selectExpr(*hit_cols, "'hybrid'"))
        .union(reranked.selectExpr(*hit_cols, "'reranked'"))
    )
    return _compute_metrics(
        results,
        f"array{METHODS}",
        _filter_relevant_judgments(judgments, questions, index),
        k,
    )


def compare_fusion_settings(
    questions: DataFrame,
    index: SearchIndex,
    judgments: DataFrame,
    depths: Sequence[int],
    constants: Sequence[int],
    k: int = 5,
) -> DataFrame:
    """Compute hybrid search metrics for each retrieval ``depth`` and RRF constant from a single search."""
    setting_structs = (
        f"struct({depth:d} AS depth, {rrf_k:d} AS rrf_k)"
        for depth, rrf_k in product(depths, constants)
    )
    settings_sql = f"array({', '.join(setting_structs)})"
    rankings = (
        search.search_vector_and_bm25(
            questions, index, max(depths), columns=["chunk_id"]
        )
        .selectExpr("*", f"explode({settings_sql}) AS method")
        .where("rank <= method.depth")
        .selectExpr("struct(query_id, method) AS trial", "list_no", "rank", "chunk_id")
    )
    results = fusion.fuse_rankings(
        rankings, "trial", k, col("trial.method.rrf_k")
    ).select("trial.*", "chunk_id", "rank")
    metrics = _compute_metrics(
        results,
        settings_sql,
        _filter_relevant_judgments(judgments, questions, index),
        k,
    )
    return metrics.selectExpr("method.*", "* EXCEPT (method)")


def ungraded_hits(
    questions: DataFrame, index: SearchIndex, judgments: DataFrame, k: int = 10
) -> DataFrame:
    """Return the passages in either retriever's top ``k`` that have no grade for their question.

    The metrics treat these pairs as irrelevant, so grading them makes comparisons more accurate.
    """
    pooled_hits = (
        search.search_vector_and_bm25(questions, index, k, columns=["chunk_id", "text"])
        .groupBy("query_id", "chunk_id", "text")
        .agg(expr("min(rank) AS best_rank"), expr("int(count(*)) AS list_count"))
    )
    return pooled_hits.join(
        deduplicate_judgments(judgments.where("grade IS NOT NULL")),
        ["query_id", "chunk_id"],
        "left_anti",
    )


def _filter_relevant_judgments(
    judgments: DataFrame, questions: DataFrame, index: SearchIndex
) -> DataFrame:
    """Return deduplicated judgments with a positive grade, a known question and an indexed passage."""
    relevant = skew_join(
        judgments.where("grade > 0"),
        questions.select("query_id"),
        "query_id",
        "left_semi",
    )
    return deduplicate_judgments(
        skew_join(relevant, index.passages.select("chunk_id"), "chunk_id", "left_semi")
    )


def _compute_metrics(
    results: DataFrame, methods_sql: str, relevant: DataFrame, k: int
) -> DataFrame:
    """Evaluate ranked ``results`` for each ``method`` in the SQL array ``methods_sql``.

    Only questions with a ``relevant`` passage are included; those without results score 0.
    """
    dcg_sql = "sum(grade / log2(rank + 1))"
    ideal_dcg = (
        top_k_per_group(relevant, ["query_id"], [desc("grade")], k)
        .groupBy("query_id")
        .agg(expr(f"{dcg_sql} AS ideal"))
    )
    query_metrics = (
        results.where(f"rank <= {k:d}")
        .join(relevant, ["query_id", "chunk_id"])
        .groupBy("query_id", "method")
        .agg(
            expr("count(*) AS found"),
            expr("min(rank) AS first_rank"),
            expr(f"{dcg_sql} AS gain"),
        )
    )
    explode_methods_sql = f"explode({methods_sql}) AS method"
    placeholder_rows = results.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        explode_methods_sql
    )
    return (
        ideal_dcg.selectExpr("*", explode_methods_sql)
        .join(query_metrics, ["query_id", "method"], "left")
        .fillna(0, ["found", "gain"])
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            expr("count(query_id) AS question_count"),
            expr(f"avg(found / {k:d}) AS precision_at_{k:d}"),
            expr(f"avg(IF(found = 0, 0, 1 / first_rank)) AS mrr_at_{k:d}"),
            expr(f"avg(gain / ideal) AS ndcg_at_{k:d}"),
        )
    )
