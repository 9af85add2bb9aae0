"""Rerank each question's candidates to select its top passages.

A *pair scorer* is a function that adds ``rerank_score`` to a DataFrame of candidates. Candidates always have
``question`` and ``text`` columns; those from a hybrid search also have ``vector_score`` and ``bm25_score``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    coalesce,
    desc,
    expr,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from ticketlake.functions import prompts, vectors
from ticketlake.functions.binding import bind
from ticketlake.functions.text import token_overlap
from ticketlake.models import inference
from ticketlake.models.replies import ReplyLog, with_replies
from ticketlake.operators import search
from ticketlake.partitioning import top_k_per_group

PairScorer = Callable[[DataFrame], DataFrame]

# A rating is one short number.
RATING_MAX_TOKENS = 5


def overlap_scorer(pairs: DataFrame) -> DataFrame:
    """Score by the fraction of the question's tokens that appear in the passage. Requires no model."""
    return pairs.withColumn("rerank_score", token_overlap("question", "text"))


@dataclass(frozen=True)
class ModelScorer:
    """Score question-passage pairs with a caller-supplied model, such as a cross-encoder."""

    load_model: Callable[[], inference.PairModel]

    def __call__(self, pairs: DataFrame) -> DataFrame:
        score = inference.score_pair("question", "text", self.load_model)
        return inference.repartition_across_cores(pairs).withColumn(
            "rerank_score", score
        )


@dataclass(frozen=True)
class RatingScorer:
    """Score by prompting a language model for a rating from 0 to 10; an unparseable reply scores 0.

    If a ``replies`` log is given, ratings are persisted as they arrive and never requested twice.
    """

    load_model: Callable[[], inference.LanguageModel]
    instruction: str = prompts.RATING_INSTRUCTION
    concurrency: int = 1
    replies: ReplyLog | None = None

    def __call__(self, pairs: DataFrame) -> DataFrame:
        prompt = prompts.build_rating_prompt("question", "text", self.instruction)
        rated_pairs = with_replies(
            pairs,
            prompt,
            self.load_model,
            RATING_MAX_TOKENS,
            self.concurrency,
            self.replies,
        )
        return rated_pairs.withColumn(
            "rerank_score", prompts.rating("reply")
        ).withColumnRenamed("reply", "rating_reply")


def rerank(
    candidates: DataFrame,
    questions: DataFrame,
    scorer: PairScorer,
    k: int = 5,
    key: str = "query_id",
) -> DataFrame:
    """Return the top ``k`` candidates per ``key`` by ``rerank_score``, breaking ties by ``fused_rank``."""
    # The candidate lists are already truncated, so one shuffle by key covers the join, scoring and ranking.
    scored = scorer(
        candidates.repartition(key).join(questions.select(key, "question"), key)
    ).drop("question")
    return top_k_per_group(scored, [key], [desc("rerank_score"), "fused_rank"], k)


def retrieve(
    questions: DataFrame,
    index: search.SearchIndex,
    scorer: PairScorer = overlap_scorer,
    num_candidates: int = 10,
    k: int = 5,
) -> DataFrame:
    """Return each question's top ``k`` passages, reranking only its top ``num_candidates`` hybrid search results."""
    candidates = search.hybrid_search(
        questions, index, num_candidates
    ).withColumnRenamed("rank", "fused_rank")
    return rerank(candidates, questions, scorer, k)


def rerank_by_logged_ratings(requests: DataFrame, k: int = 5) -> DataFrame:
    """Return each request's top ``k`` candidates by the logged replies in its ``ratings``, without a shuffle."""

    def build_sort_key(candidate: Column, position: Column) -> Column:
        return struct(
            (0.0 - prompts.rating(candidate["reply"])).alias("shortfall"),
            position.alias("at"),
            candidate["chunk_id"].alias("chunk_id"),
        )

    top_candidates = F.slice(sort_array(transform("ratings", build_sort_key)), 1, k)
    return requests.select(
        "request_id", posexplode(top_candidates).alias("place", "best")
    ).selectExpr(
        "request_id",
        "place + 1 AS rank",
        "best.chunk_id",
        "best.at + 1 AS prior_rank",
        "0D - best.shortfall AS rerank_score",
    )


def rerank_by_mmr(
    questions: DataFrame,
    index: search.SearchIndex,
    num_candidates: int = 10,
    k: int = 5,
    relevance_weight: float = 0.7,
) -> DataFrame:
    """Select ``k`` of each question's nearest passages, balancing relevance against similarity to earlier selections.

    This is maximal marginal relevance (Carbonell and Goldstein, SIGIR 1998). Each selection depends on the
    previous ones, so it runs as a fold over the question's small candidate array, collected into one row.
    """

    def build_sort_key(candidate: Column) -> Column:
        redundancy = coalesce(candidate["redundancy"], lit(0.0))
        mmr_score = F.round(
            relevance_weight * candidate["vector_score"]
            - (1 - relevance_weight) * redundancy,
            6,
        )
        return struct(mmr_score, -candidate["rank"], candidate.alias("candidate"))

    def update_redundancy(selected: Column, candidate: Column) -> Column:
        similarity = vectors.cosine(
            selected["embedding"],
            selected["norm"],
            candidate["embedding"],
            candidate["norm"],
        )
        return candidate.withField(
            "redundancy", greatest(candidate["redundancy"], similarity)
        )

    def select_next(state: Column, _: Column) -> Column:
        def update_state(selected: Column) -> Column:
            remaining = F.filter(
                state["open"], lambda candidate: candidate["rank"] != selected["rank"]
            )
            return struct(
                transform(
                    remaining, lambda candidate: update_redundancy(selected, candidate)
                ).alias("open"),
                array_append(state["picked"], selected).alias("picked"),
            )

        return bind(
            array_max(transform(state["open"], build_sort_key))["candidate"],
            update_state,
        )

    candidate_pools = (
        search.vector_search(
            questions, index, num_candidates, ["chunk_id", "embedding"]
        )
        .withColumns(
            {
                "norm": vectors.norm("embedding", index.width),
                "redundancy": expr("double(NULL)"),
            }
        )
        .groupBy("query_id")
        .agg(
            expr(
                "collect_list(struct(rank, chunk_id, vector_score, redundancy, norm, embedding)) AS pool"
            )
        )
    )
    initial_state = expr("named_struct('open', pool, 'picked', slice(pool, 1, 0))")
    selections = aggregate(F.slice("pool", 1, k), initial_state, select_next)["picked"]
    return candidate_pools.select(
        "query_id", posexplode(selections).alias("at", "pick")
    ).selectExpr(
        "query_id",
        "at + 1 AS pick_no",
        "pick.chunk_id",
        "pick.rank AS vector_rank",
        "pick.vector_score",
        "coalesce(pick.redundancy, 0D) AS redundancy",
    )
