"""Keyword search for a log of questions that is too large to score against every passage.

A question visits the posting lists of its rarer terms only, where passages get their full score. The
common terms are skipped once they cannot, all together, lift an unseen passage clearly above the results
in hand. This is the MaxScore rule of Turtle and Flood, "Query Evaluation: Strategies and Optimizations"
(1995), relaxed by a tolerance.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    expr,
    lit,
    lower,
    sha2,
    sort_array,
)

from ticketlake.functions.text import tokens
from ticketlake.operators import kernels, keyword
from ticketlake.operators.search import BM25_SCORE, SearchIndex, rank_matches
from ticketlake.operators.tiles import compare_routed
from ticketlake.partitioning import skew_join, repartition_small_input
from ticketlake.session import materialize

# The first visit reads a question's rarest lists until it has seen this many postings per wanted result.
_FIRST_POSTINGS_PER_RESULT = 25


def search_requests(
    requests: DataFrame, index: SearchIndex, k: int = 10, tolerance: float = 0.1
) -> DataFrame:
    """Up to ``k`` passages that score above 0 for each request's ``question``, with their true scores.

    The score at each rank is at least ``1 - tolerance`` times the best possible, so 0 is exact. Requests
    with the same tokens are searched once.
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"tolerance must be at least 0 and below 1, not {tolerance}")
    asked = (
        repartition_small_input(requests.select("request_id", "question"))
        .withColumn("question", array_join(sort_array(tokens("question")), " "))
        .withColumn("query_id", sha2("question", 256))
    )
    hits = pruned_search(
        materialize(asked.select("query_id", "question").distinct()),
        index,
        k,
        tolerance,
    )
    return skew_join(
        asked.drop("question"), hits.where(f"{BM25_SCORE} > 0"), "query_id"
    ).select("request_id", "rank", "chunk_id", BM25_SCORE)


def pruned_search(
    questions: DataFrame, index: SearchIndex, k: int = 10, tolerance: float = 0.1
) -> DataFrame:
    """Ranked passages for a stored table of questions, within ``tolerance`` of the best positive scores."""
    asked_terms = keyword.term_frequencies(questions, "query_id", "question")
    all_postings = index.postings.select("term", "chunk_id", "weight")
    postings = materialize(
        skew_join(
            all_postings, asked_terms.select("term").distinct(), "term", "left_semi"
        )
    )
    visits = materialize(_order_terms_by_rarity(asked_terms, postings))
    weighted = materialize(
        keyword.with_term_weights(questions, index.statistics).drop("question")
    )
    texts = repartition_small_input(index.passages.select("chunk_id", "text")).select(
        "chunk_id", lower("text").alias("lowered")
    )
    scorer = partial(kernels.bm25_scorer, mean_length=index.statistics.mean_length)
    kernel = kernels.TopKKernel({BM25_SCORE: scorer}, k, ["chunk_id"])

    def visit(chosen: DataFrame) -> DataFrame:
        queries = chosen.selectExpr("query_id", "term AS route").join(
            weighted, "query_id"
        )
        listed = skew_join(
            postings, chosen.select("term").distinct(), "term", "left_semi"
        )
        items = listed.selectExpr("chunk_id", "term AS route").join(texts, "chunk_id")
        return compare_routed(
            queries, items, kernel, kernel.schema(queries, items), index.limits
        )

    def best(matches: DataFrame) -> DataFrame:
        return rank_matches(matches.dropDuplicates(["query_id", "chunk_id"]), k)

    is_first = col("postings_before") < k * _FIRST_POSTINGS_PER_RESULT
    in_hand = materialize(best(visit(visits.where(is_first))))
    to_beat = in_hand.where(f"rank = {k:d}").selectExpr(
        "query_id", f"{BM25_SCORE} AS to_beat"
    )
    still_needed = materialize(
        visits.where(~is_first)
        .join(to_beat, "query_id", "left")
        .where(
            col("ceiling_from_here") * (1 - tolerance) > coalesce("to_beat", lit(0.0))
        )
    )
    return best(in_hand.drop("rank").unionByName(visit(still_needed)))


def _order_terms_by_rarity(asked_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Each question's terms, rarest first, with the postings before each and the most that the rest add."""
    lists = postings.groupBy("term").agg(
        expr("count(*) AS df"), expr("greatest(max(weight), 0) AS ceiling")
    )
    so_far = Window.partitionBy("query_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rarest_first = so_far.orderBy("df", "term")
    commonest_first = so_far.orderBy(desc("df"), desc("term"))
    return skew_join(asked_terms, lists, "term").select(
        "query_id",
        "term",
        "df",
        (F.sum("df").over(rarest_first) - col("df")).alias("postings_before"),
        F.sum(expr("tf * ceiling")).over(commonest_first).alias("ceiling_from_here"),
    )
