"""The keyword index: Okapi BM25 term statistics, postings and pair scores.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond" (2009).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    avg,
    col,
    explode,
    expr,
    lit,
    map_from_entries,
    size,
    sort_array,
)

from ticketlake.functions.binding import bind
from ticketlake.functions.text import tokens
from ticketlake.partitioning import skew_join, repartition_small_input
from ticketlake.session import materialize_with_metrics

# Okapi BM25 parameters: term frequency saturation, length normalization, and the fraction of the mean
# inverse document frequency (IDF) that replaces a negative IDF.
K1 = 1.5
B = 0.75
EPSILON = 0.25

# A frequent-items sketch that tracks n items has an error of at most this factor times total_count / n.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 512


def tf_saturation(term_freq, doc_length, mean_length: float):
    """Compute the BM25 term frequency factor for a text of ``doc_length`` tokens. Accepts columns or arrays."""
    return (
        term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * doc_length / mean_length))
    )


@dataclass(frozen=True)
class TermStatistics:
    """BM25 corpus statistics.

    ``terms`` has one row per term: ``df``, ``occurrences``, ``idf``, and whether the IDF was ``floored``.
    """

    terms: DataFrame
    passages: int
    mean_length: float

    @classmethod
    def of(
        cls, passages: DataFrame, passage_count: int | None = None
    ) -> TermStatistics:
        """Compute statistics for the ``text`` column. Pass ``passage_count`` if known to avoid a count.

        Texts are tokenized once, and partial aggregation means a common term shuffles only one row per task.
        """
        if passage_count is None:
            passage_count = passages.count()
        term_counts = (
            repartition_small_input(passages.select("text"))
            .select(tokens("text").alias("tokens"))
            .selectExpr("tokens", "array_distinct(tokens) AS held")
            .selectExpr("size(held) AS held_count", "held || tokens AS listed")
            # Exploding a plain column makes Catalyst compute it twice, unless the explode is outer.
            .selectExpr("held_count", "posexplode_outer(listed) AS (at, term)")
            .where("term IS NOT NULL")
            .groupBy("term")
            .agg(
                expr("count_if(at < held_count) AS df"),
                expr("count_if(at >= held_count) AS occurrences"),
            )
            .selectExpr("*", f"ln({passage_count}L - df + 0.5D) - ln(df + 0.5D) AS raw")
        )
        materialized, metrics = materialize_with_metrics(
            term_counts, mean_raw=avg("raw"), tokens=F.sum("occurrences")
        )
        idf_floor = EPSILON * (metrics["mean_raw"] or 0.0)
        terms = materialized.selectExpr(
            "term",
            "df",
            "occurrences",
            f"IF(raw < 0, {idf_floor!r}D, raw) AS idf",
            "raw < 0 AS floored",
        )
        return cls(
            terms, passage_count, (metrics["tokens"] or 0) / max(passage_count, 1)
        )


def term_frequencies(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return ``(key_col, term, tf, dl)`` for each distinct token in each row, without a shuffle."""
    run_starts_sql = "filter(transform(sorted, (term, i) -> i), i -> NOT sorted[i] <=> get(sorted, i - 1))"
    term_counts_sql = (
        "transform(starts, (start, i) ->"
        " named_struct('term', sorted[start], 'tf', coalesce(get(starts, i + 1), dl) - start))"
    )
    return (
        df.select(key_col, sort_array(tokens(text_col)).alias("sorted"))
        .selectExpr("*", "size(sorted) AS dl", f"{run_starts_sql} AS starts")
        .selectExpr(key_col, f"inline({term_counts_sql})", "dl")
    )


def postings(passages: DataFrame, statistics: TermStatistics) -> DataFrame:
    """Build the inverted index: each term's BM25 ``weight`` in each passage that contains it."""
    term_freqs = term_frequencies(
        repartition_small_input(passages.select("chunk_id", "text")), "chunk_id", "text"
    )
    weight = col("idf") * tf_saturation(col("tf"), col("dl"), statistics.mean_length)
    return skew_join(term_freqs, statistics.terms.select("term", "idf"), "term").select(
        "term", "chunk_id", "tf", "dl", weight.alias("weight")
    )


def with_term_weights(questions: DataFrame, statistics: TermStatistics) -> DataFrame:
    """Add ``term_weights``: the TF-IDF weight of each indexed term in ``question``, or null if there are none."""
    weights = (
        skew_join(
            term_frequencies(questions, "query_id", "question"),
            statistics.terms,
            "term",
        )
        .groupBy("query_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(term, tf * idf AS weight))) AS term_weights"
            )
        )
    )
    return questions.join(weights, "query_id", "left")


def with_pair_scores(pairs: DataFrame, mean_length: float) -> DataFrame:
    """Add ``shared_terms`` and ``bm25_score`` to rows that pair a question's ``term_weights`` with a ``text``."""

    def add_term_score(acc: Column, term: Column) -> Column:
        term_freq = col("_length") - size(array_remove("_tokens", term))
        tf_weight = bind(
            term_freq, lambda tf: tf_saturation(tf, col("_length"), mean_length)
        )
        return acc + col("_weights")[term] * tf_weight

    return (
        pairs.withColumns(
            {"_tokens": tokens("text"), "_weights": map_from_entries("term_weights")}
        )
        .selectExpr(
            "*",
            "size(_tokens) AS _length",
            "coalesce(array_intersect(map_keys(_weights), _tokens), array()) AS _shared",
        )
        .select(
            *pairs.columns,
            size("_shared").alias("shared_terms"),
            aggregate("_shared", lit(0.0), add_term_score).alias("bm25_score"),
        )
    )


def unknown_terms(requests: DataFrame, passages: DataFrame) -> DataFrame:
    """Return out-of-vocabulary terms from logged questions, with their counts and first and last seen times."""
    query_terms = (
        term_frequencies(requests, "asked_at", "question")
        .groupBy("term")
        .agg(
            expr("count(*) AS requests"),
            expr("sum(tf) AS occurrences"),
            expr("min(asked_at) AS first_asked_at"),
            expr("max(asked_at) AS last_asked_at"),
        )
    )
    indexed_terms = (
        repartition_small_input(passages.select("text"))
        .select(explode(tokens("text")).alias("term"))
        .distinct()
    )
    return query_terms.join(indexed_terms, "term", "left_anti")


def common_terms(
    df: DataFrame, text_col: str, min_share: float = 0.0015, max_error: float = 0.0005
) -> DataFrame:
    """Return terms whose estimated share of all tokens is at least ``min_share``, accurate to within ``max_error``.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of the vocabulary is never
    shuffled. The sketches are merged in two stages, so no single task receives all of them.
    """
    max_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    top_k = min(max_tracked, math.ceil(2 / min_share))
    estimates_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        repartition_small_input(df.select(text_col))
        .select(
            expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS lane"),
            explode(tokens(text_col)),
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(col, {max_tracked}) AS sketch"),
            expr("count(*) AS tokens"),
        )
        # Merging zero sketches raises an error; grouping by a constant returns no rows for empty input instead.
        .groupBy(lit("all"))
        .agg(expr(f"{estimates_sql} AS estimates"), expr("sum(tokens) AS total_tokens"))
        .selectExpr("inline(estimates) AS (term, occurrences)", "total_tokens")
        .where(col("occurrences") >= min_share * col("total_tokens"))
    )
