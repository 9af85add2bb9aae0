"""Exact vector, keyword and hybrid search for a batch of questions.

A single index scan serves all questions and both retrievers. Each task scores its partition with matrix
operations and emits only its top rows, including their text, so neither query-passage pairs nor the index
are shuffled. Scores are ranked at six decimal places, with ties broken by ascending ``chunk_id``.

If the index has stored postings, keyword search reads the postings for the query terms and fetches text only
for the top results. This suits small batches of questions; a full scan suits large ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, expr, lower, signum
from pyspark.sql.types import StructType

from ticketlake.functions import vectors
from ticketlake.operators import kernels, keyword
from ticketlake.operators.fusion import fuse_rankings
from ticketlake.operators.keyword import TermStatistics
from ticketlake.operators.tiles import DEFAULT_LIMITS, TileLimits, compare_all
from ticketlake.partitioning import (
    LIGHT_BYTES_PER_TASK,
    skew_join,
    repartition_small_input,
    top_k_per_group,
)
from ticketlake.session import suspend_scratch, materialize

PASSAGE_COLUMNS = ("chunk_id", "ticket_id", "text")
VECTOR_SCORE = "vector_score"
BM25_SCORE = "bm25_score"
MOST_COMMON_WIDTH_SQL = "coalesce(mode(nullif(array_size(embedding), 0)), 1) AS width"
# Maximum number of terms to push down as a filter on the postings scan.
_MAX_PUSHED_TERMS = 1024


class SearchIndex:
    """Passages ``(chunk_id, ticket_id, text, embedding)`` and the metadata needed to search them.

    The vector ``width``, term ``statistics`` and ``postings`` are computed lazily unless provided; the width
    defaults to the most common embedding dimension. Set ``unit_length`` if passage and question vectors are
    already normalized, to score them by inner product.
    """

    def __init__(
        self,
        passages: DataFrame,
        width: int | None = None,
        statistics: TermStatistics | None = None,
        postings: DataFrame | None = None,
        unit_length: bool = False,
        limits: TileLimits = DEFAULT_LIMITS,
    ) -> None:
        self.passages = passages
        self.unit_length = unit_length
        self.limits = limits
        self._width = width
        self._statistics = statistics
        self.stored_postings = postings

    @property
    def width(self) -> int:
        if self._width is None:
            self._width = self.passages.selectExpr(MOST_COMMON_WIDTH_SQL).first().width
        return self._width

    @property
    def statistics(self) -> TermStatistics:
        if self._statistics is None:
            with suspend_scratch(self.passages.sparkSession):
                self._statistics = TermStatistics.of(self.passages)
        return self._statistics

    @property
    def postings(self) -> DataFrame:
        stored = self.stored_postings
        return (
            keyword.postings(self.passages, self.statistics)
            if stored is None
            else stored
        )


def rank_matches(
    matches: DataFrame, k: int, keys: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Merge the per-task top matches into the overall top ``k`` ranked rows per group."""
    return top_k_per_group(matches, keys, [desc("sort_key"), "chunk_id"], k)


def vector_search(
    questions: DataFrame,
    index: SearchIndex,
    k: int = 10,
    columns: Sequence[str] = PASSAGE_COLUMNS,
) -> DataFrame:
    """Return ``columns`` for the top ``k`` passages by cosine similarity, skipping rows without a valid vector."""
    return _build_ranked_lists(questions, index, [VECTOR_SCORE], k, columns).select(
        "query_id", "rank", *columns, VECTOR_SCORE
    )


def bm25_search(
    questions: DataFrame,
    index: SearchIndex,
    k: int = 10,
    columns: Sequence[str] = PASSAGE_COLUMNS,
) -> DataFrame:
    """Return ``columns`` for the top ``k`` passages by BM25, padding short lists with zero-score passages."""
    return _build_ranked_lists(questions, index, [BM25_SCORE], k, columns).select(
        "query_id", "rank", *columns, BM25_SCORE
    )


def search_vector_and_bm25(
    questions: DataFrame,
    index: SearchIndex,
    k: int = 10,
    columns: Sequence[str] = PASSAGE_COLUMNS,
) -> DataFrame:
    """Return the vector top ``k`` as ``list_no`` 1 and the BM25 top ``k`` as 2. Every row has both scores."""
    rankings = _build_ranked_lists(
        questions, index, [VECTOR_SCORE, BM25_SCORE], k, columns
    )
    return rankings.selectExpr(
        "*", f"IF(ranked_by = '{VECTOR_SCORE}', 1, 2) AS list_no"
    )


def fuse_vector_and_bm25(rankings: DataFrame, k: int = 10) -> DataFrame:
    """Fuse the rankings from :func:`search_vector_and_bm25`, breaking ties in favor of the vector ranking."""
    extra_aggs = [
        f"min(IF(ranked_by = '{VECTOR_SCORE}', rank, NULL)) AS vector_rank",
        f"min(IF(ranked_by = '{BM25_SCORE}', rank, NULL)) AS bm25_rank",
        *(
            f"min({name}) AS {name}"
            for name in ("ticket_id", "text", VECTOR_SCORE, BM25_SCORE)
            if name in rankings.columns
        ),
    ]
    return fuse_rankings(
        rankings, "query_id", k, also=[expr(agg_sql) for agg_sql in extra_aggs]
    ).drop("list_count")


def hybrid_search(
    questions: DataFrame,
    index: SearchIndex,
    k: int = 10,
    columns: Sequence[str] = PASSAGE_COLUMNS,
) -> DataFrame:
    """Return the top ``k`` passages by reciprocal rank fusion of the vector and BM25 top ``k``."""
    return fuse_vector_and_bm25(search_vector_and_bm25(questions, index, k, columns), k)


def ticket_search(
    questions: DataFrame, index: SearchIndex, gold: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` gold tickets in each question's ``category`` (any if null), ranked by nearest passage."""
    columns = ("ticket_id", "chunk_id", "customer", "category")
    queries = questions.select("query_id", "category", "embedding")
    embeddings = repartition_small_input(
        index.passages.select("chunk_id", "ticket_id", "embedding"),
        LIGHT_BYTES_PER_TASK,
    )
    items = skew_join(
        embeddings, gold.select("ticket_id", "customer", "category"), "ticket_id"
    )
    scorer = partial(_cosine_scorer(index), same="category")
    kernel = kernels.TopKKernel({VECTOR_SCORE: scorer}, k, columns, one_per="ticket_id")
    matches = compare_all(
        queries, items, kernel, kernel.schema(queries, items), index.limits
    )
    best_per_ticket = rank_matches(matches, 1, ["query_id", "ticket_id"])
    return rank_matches(best_per_ticket, k).select(
        "query_id", "rank", *columns, VECTOR_SCORE
    )


def search_tickets_by_threshold(
    questions: DataFrame, index: SearchIndex, threshold: float = 0.8
) -> DataFrame:
    """Return all tickets with a passage whose cosine similarity to a question is at least a positive ``threshold``."""
    make_scorer = _cosine_scorer(index)
    min_sort_key = kernels.sort_keys(np.array([threshold]))

    def kernel(
        queries: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        scorer = make_scorer(queries)
        query_ids = queries["query_id"].combine_chunks()
        for items, blocks in kernels.pieces(queries, batches):
            for block, scores in zip(blocks, scorer(items, blocks), strict=True):
                rows, columns = np.nonzero(kernels.sort_keys(scores) >= min_sort_key)
                arrays = [
                    query_ids[block].take(rows),
                    items["ticket_id"].take(columns),
                    scores[rows, columns],
                ]
                yield pa.record_batch(arrays, names=["query_id", "ticket_id", "score"])

    query_inputs = questions.select("query_id", "embedding")
    embeddings = repartition_small_input(
        index.passages.select("chunk_id", "ticket_id", "embedding"),
        LIGHT_BYTES_PER_TASK,
    )
    schema = (
        StructType([query_inputs.schema["query_id"]])
        .add("ticket_id", "string")
        .add("score", "double")
    )
    return (
        compare_all(query_inputs, embeddings, kernel, schema, index.limits)
        .groupBy("query_id", "ticket_id")
        .agg(expr("count(*) AS matching_chunks"), expr("max(score) AS best_score"))
    )


def _build_ranked_lists(
    questions: DataFrame,
    index: SearchIndex,
    score_cols: Sequence[str],
    k: int,
    columns: Sequence[str],
) -> DataFrame:
    if BM25_SCORE in score_cols and index.stored_postings is not None:
        return _rank_from_postings(questions, index, score_cols, k, columns)
    input_cols = {VECTOR_SCORE: "embedding", BM25_SCORE: "question"}
    queries = query_inputs = questions.select(
        "query_id", *(input_cols[score_col] for score_col in score_cols)
    )
    items = repartition_small_input(index.passages, LIGHT_BYTES_PER_TASK)
    scorers = {}
    scan_cols = list(columns)
    if VECTOR_SCORE in score_cols:
        scorers[VECTOR_SCORE] = _cosine_scorer(index)
        scan_cols.append("embedding")
    if BM25_SCORE in score_cols:
        scorers[BM25_SCORE] = partial(
            kernels.bm25_scorer, mean_length=index.statistics.mean_length
        )
        queries = keyword.with_term_weights(query_inputs, index.statistics).drop(
            "question"
        )
        items = items.withColumn("lowered", lower("text"))
        scan_cols.append("lowered")
    items = items.select(*dict.fromkeys(scan_cols))
    kernel = kernels.TopKKernel(scorers, k, columns)
    matches = compare_all(
        queries,
        items,
        kernel,
        kernel.schema(queries, items),
        index.limits,
        sized_like=query_inputs,
    )
    return rank_matches(matches, k, ["query_id", "ranked_by"]).drop("sort_key")


def _rank_from_postings(
    questions: DataFrame,
    index: SearchIndex,
    score_cols: Sequence[str],
    k: int,
    columns: Sequence[str],
) -> DataFrame:
    """Rank chunk ids, then fetch ``columns`` for the top ``k``. With two retrievers, each result gets both scores."""
    weighted_queries = materialize(
        keyword.with_term_weights(questions, index.statistics)
    )
    rankings = get_bm25_top_k(
        weighted_queries.select("query_id", "term_weights"), index, k
    )
    if VECTOR_SCORE not in score_cols:
        return skew_join(rankings, index.passages.select(*columns), "chunk_id")
    rankings = rankings.unionByName(
        _build_ranked_lists(questions, index, [VECTOR_SCORE], k, ["chunk_id"]),
        allowMissingColumns=True,
    )
    queries = weighted_queries.selectExpr(
        "query_id", "term_weights", "embedding AS asked"
    )
    pairs = skew_join(
        rankings.withColumnRenamed(BM25_SCORE, "listed_score"),
        index.passages,
        "chunk_id",
    ).join(queries, "query_id")
    norms = [vectors.norm(name, index.width) for name in ("asked", "embedding")]
    query_norm, passage_norm = map(signum, norms) if index.unit_length else norms
    cosine = vectors.cosine("asked", query_norm, "embedding", passage_norm)
    return (
        keyword.with_pair_scores(pairs, index.statistics.mean_length)
        .withColumns(
            {
                VECTOR_SCORE: coalesce(VECTOR_SCORE, cosine),
                BM25_SCORE: coalesce("listed_score", BM25_SCORE),
            }
        )
        .select("query_id", "ranked_by", *score_cols, *columns, "rank")
    )


def get_bm25_top_k(queries: DataFrame, index: SearchIndex, k: int) -> DataFrame:
    """Return the top ``k`` chunk ids by BM25 for ``queries(query_id, term_weights)``, without reading passage text."""
    terms = (
        queries.selectExpr("inline(term_weights)")
        .groupBy("term")
        .agg(F.min("weight").alias("weight"))
    )
    lowest_weight_terms = terms.orderBy("weight").limit(_MAX_PUSHED_TERMS + 1).collect()
    if len(lowest_weight_terms) <= _MAX_PUSHED_TERMS:
        postings = index.postings.where(
            col("term").isin([row.term for row in lowest_weight_terms])
        )
    else:
        postings = skew_join(index.postings, terms.select("term"), "term", "left_semi")
    # Pad short lists with zero-score passages in id order. The first k suffice unless scores can be negative.
    padding_ids = index.passages.select("chunk_id")
    if not lowest_weight_terms or lowest_weight_terms[0].weight >= 0:
        padding_ids = padding_ids.orderBy("chunk_id").limit(k)
    entries = postings.selectExpr("chunk_id", "struct(term, tf, dl) AS posting").union(
        padding_ids.selectExpr("*", "NULL")
    )
    items = entries.groupBy("chunk_id").agg(collect_list("posting").alias("postings"))
    scorer = partial(kernels.bm25_scorer, mean_length=index.statistics.mean_length)
    kernel = kernels.TopKKernel({BM25_SCORE: scorer}, k, ["chunk_id"])
    matches = compare_all(
        queries, items, kernel, kernel.schema(queries, items), index.limits
    )
    return rank_matches(matches, k).drop("sort_key")


def _cosine_scorer(index: SearchIndex) -> partial:
    return partial(
        kernels.cosine_scorer, width=index.width, unit_length=index.unit_length
    )
