"""Rank retriever hits and merge the rankings with reciprocal rank fusion (RRF).

See Cormack, Clarke and Buettcher, "Reciprocal Rank Fusion Outperforms Condorcet and Individual Rank
Learning Methods" (SIGIR 2009).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ticketlake.operators.ordered import ROWS_PER_TASK, OrderedGroups, RunningSum
from ticketlake.partitioning import skew_join, top_k_per_group

# Smoothing constant added to each rank to reduce the dominance of top-ranked hits.
RRF_K = 60


def fuse_rankings(
    rankings: DataFrame,
    key_col: str,
    k: int = 10,
    rrf_k: Column | int = RRF_K,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Fuse truncated rankings, given as ``(key_col, list_no, rank, chunk_id)``, into the top ``k`` chunks per key.

    Ties are broken by first occurrence, ordered by list and then rank. ``also`` holds additional
    aggregate expressions to compute per chunk.
    """
    fused = (
        # The rankings are already truncated, so one shuffle by key serves both the aggregation and the final ranking.
        rankings.repartition(key_col)
        .groupBy(key_col, "chunk_id")
        .agg(
            expr("int(count(*)) AS list_count"),
            F.sum(1 / (col("rank") + rrf_k)).alias("rrf_score"),
            expr("min(shiftleft(bigint(list_no), 32) + rank) AS first_seen"),
            *also,
        )
    )
    return top_k_per_group(
        fused, [key_col], [F.round("rrf_score", 12).desc(), "first_seen"], k
    ).drop("first_seen")


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Drop logged hits without a finite score and keep each chunk's highest score per result list."""
    return (
        hits.where("abs(score) < double('inf')")
        .groupBy("request_id", "list_no", "chunk_id")
        .agg(expr("max(score) AS score"))
    )


def top_hits(hits: DataFrame, depth: int = 10) -> DataFrame:
    """Return the top ``depth`` hits of each logged result list, ranked by score and then chunk id."""
    return top_k_per_group(
        deduplicate_hits(hits),
        ["request_id", "list_no"],
        [desc("score"), "chunk_id"],
        depth,
    )


def fuse_hits(hits: DataFrame, k: int = 10) -> DataFrame:
    """Fuse the top ``k`` hits of each logged result list into one top-``k`` ranking per request."""
    return fuse_rankings(top_hits(hits, k), "request_id", k).select(
        "request_id", "rank", "chunk_id", "list_count", "rrf_score"
    )


def fused_passages(hits: DataFrame, passages: DataFrame, k: int = 10) -> DataFrame:
    """Return the fused hits that are still indexed, with ticket id and text; ``fused_rank`` is not renumbered."""
    fused = fuse_hits(hits, k).selectExpr(
        "request_id", "chunk_id", "rank AS fused_rank"
    )
    return attach_passages(fused, passages)


def attach_passages(hits: DataFrame, passages: DataFrame) -> DataFrame:
    """Join each hit to its passage's ticket id and text, dropping hits whose chunk is not indexed."""
    return skew_join(hits, passages.select("chunk_id", "ticket_id", "text"), "chunk_id")


def rank_whole_lists(
    hits: DataFrame, passages: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Rank all logged hits that are still indexed and attach their text. Result lists can be any length."""
    hit_groups = OrderedGroups.of(
        hits, ["request_id", "list_no"], ["shortfall", "chunk_id"], rows_per_task
    )
    indexed_hits = skew_join(
        deduplicate_hits(hits), passages.select("chunk_id"), "chunk_id", "left_semi"
    )
    ranked = hit_groups.scan(
        indexed_hits.selectExpr("*", "0 - score AS shortfall", "1 AS one"),
        rank=RunningSum("one"),
    )
    return attach_passages(ranked, passages).selectExpr(
        "request_id",
        "list_no",
        "int(rank) AS rank",
        "chunk_id",
        "ticket_id",
        "text",
        "score",
    )


def compute_retriever_agreement(hits: DataFrame, depth: int = 10) -> DataFrame:
    """Measure the overlap in top ``depth`` hits for each retriever pair, over the requests that both answered.

    Hits are aggregated to one row per request and retriever before the self-join.
    """
    rankings = (
        top_hits(hits, depth)
        .groupBy("request_id", "list_no")
        .agg(
            expr("sort_array(collect_list(struct(rank, chunk_id))).chunk_id AS chunks")
        )
    )
    return (
        rankings.toDF("request_id", "list_a", "a")
        .join(rankings.toDF("request_id", "list_b", "b"), "request_id")
        .where("list_a < list_b")
        .groupBy("list_a", "list_b")
        .agg(
            expr("count(*) AS requests"),
            expr(
                "avg(size(array_intersect(a, b)) / size(array_union(a, b))) AS mean_jaccard"
            ),
            expr("count_if(a[0] = b[0]) AS same_top"),
            expr("count_if(NOT arrays_overlap(a, b)) AS disjoint"),
        )
    )
