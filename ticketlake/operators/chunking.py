"""Split documents into sentences and group the sentences into overlapping chunks.

A chunk ends when the next sentence would push its total sentence length over ``max_chars``. The next
chunk starts with the last ``overlap`` sentences plus the new one, regardless of their length. Sentences
are never split, so ``max_chars`` is a soft limit. Each document is chunked within its row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode,
)

from ticketlake.functions.text import sentences
from ticketlake.partitioning import skew_join

MAX_CHARS = 300
OVERLAP = 1


def _array_slice_sql(array: str, first: str, last: str) -> str:
    """Build SQL for an inclusive array slice. Inside a lambda, ``slice`` would scan the array from the start."""
    return f"transform(sequence({first}, {last}), place -> {array}[place])"


def _sum_lengths_sql(first: str, last: str) -> str:
    return f"aggregate({_array_slice_sql('lengths', first, last)}, 0L, (total, n) -> total + n)"


# Compute each chunk's first and last sentence index from the lengths, max_chars and overlap columns. Each boundary
# depends on the previous one, so this is a fold that tracks only the indices of the sentences that start a new chunk.
# The cost of a step grows with the accumulator, so sentences are folded in blocks and the indices are flattened once.
_BLOCK_SIZE = 512
_FOLD_BLOCK_SQL = f"""
    aggregate(
        sequence(start, least(start + {_BLOCK_SIZE}, size(lengths)) - 1),
        named_struct('chars', before.chars, 'openers', CAST(array() AS array<int>)),
        (state, at) -> IF(
            at = 0 OR state.chars + lengths[at] > max_chars,
            named_struct(
                'chars', {_sum_lengths_sql("greatest(at - overlap, 0)", "at")}, 'openers', state.openers || array(at)),
            named_struct('chars', state.chars + lengths[at], 'openers', state.openers)),
        state -> named_struct('chars', state.chars, 'blocks', before.blocks || array(state.openers)))
"""
_CHUNK_SPANS_SQL = f"""
    aggregate(
        filter(sequence(0, array_size(lengths), {_BLOCK_SIZE}), start -> start < size(lengths)),
        named_struct('chars', 0L, 'blocks', CAST(array() AS array<array<int>>)),
        (before, start) -> {_FOLD_BLOCK_SQL},
        whole -> transform(
            array(flatten(whole.blocks)),
            openers -> transform(
                openers,
                (opener, i) -> named_struct(
                    'first', greatest(opener - overlap, 0),
                    'last', coalesce(get(openers, i + 1), size(lengths)) - 1)))[0])
"""


def explode_sentences(documents: DataFrame) -> DataFrame:
    """Return one row per sentence of each ticket's ``document_text``, numbered from 0."""
    return documents.select(
        "ticket_id",
        posexplode(sentences("document_text")).alias("sentence_no", "sentence"),
    ).withColumn("n_chars", length("sentence"))


def chunk_documents(
    documents: DataFrame,
    max_chars: int = MAX_CHARS,
    overlap: int = OVERLAP,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per chunk of each ticket's ``document_text``, passing through the ``keep`` columns.

    ``chunk_id`` concatenates the ticket id, ``-c`` and the zero-based ``chunk_index``. Blank documents have no chunks.
    """
    chunks_sql = f"""
        transform({_CHUNK_SPANS_SQL}, span -> named_struct(
            'text', array_join({_array_slice_sql("sentences", "span.first", "span.last")}, ' '),
            'first_sentence', span.first,
            'last_sentence', span.last))
    """
    return (
        _with_sentence_lengths(documents)
        .selectExpr("*", _settings_grid_sql([max_chars], [overlap]))
        .selectExpr(
            "ticket_id", *keep, f"posexplode({chunks_sql}) AS (chunk_index, chunk)"
        )
        .selectExpr(
            "ticket_id || '-c' || chunk_index AS chunk_id",
            "ticket_id",
            "chunk_index",
            "chunk.*",
            *keep,
        )
    )


def build_passages(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Chunk ``documents`` into the passages stored in the search index."""
    return chunk_documents(documents, keep=keep).select(
        "chunk_id", "ticket_id", "text", *keep
    )


def diff_chunks(old_chunks: DataFrame, new_chunks: DataFrame) -> DataFrame:
    """Return the ``action`` (insert, update or delete) and new ``text`` for each changed chunk."""
    action_sql = "CASE WHEN old_text IS NULL THEN 'insert' WHEN text IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old_chunks.selectExpr(
            "chunk_id", "ticket_id AS old_ticket_id", "text AS old_text"
        )
        .join(new_chunks, "chunk_id", "full")
        .where("NOT old_text <=> text")
        .selectExpr(
            "chunk_id",
            "coalesce(ticket_id, old_ticket_id) AS ticket_id",
            f"{action_sql} AS action",
            "text",
        )
    )


def compare_settings(
    documents: DataFrame, sizes: Sequence[int], overlaps: Sequence[int]
) -> DataFrame:
    """Compute chunk statistics for each combination of chunk size and overlap.

    Documents are split once, and each combination is evaluated using only the sentence lengths.
    """
    settings_sql = _settings_grid_sql(sizes, overlaps)
    length_sql = (
        f"int({_sum_lengths_sql('span.first', 'span.last')} + span.last - span.first)"
    )
    chunks = (
        _with_sentence_lengths(documents)
        .selectExpr("lengths", settings_sql)
        .selectExpr(
            "max_chars",
            "overlap",
            f"posexplode(transform({_CHUNK_SPANS_SQL}, span -> {length_sql})) AS (i, chars)",
        )
    )
    placeholder_rows = documents.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        settings_sql
    )
    return (
        chunks.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("max_chars", "overlap")
        .agg(
            expr("count(chars) AS chunks"),
            expr("coalesce(sum(chars), 0) AS total_chars"),
            expr("coalesce(max(chars), 0) AS longest"),
            expr("count_if(chars > max_chars) AS oversized"),
            expr("count_if(i = 1) AS split_tickets"),
        )
    )


def length_percentiles(
    passages: DataFrame,
    gold: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate passage length percentiles per gold category, with a rank error of at most ``1 / accuracy``."""
    lengths = passages.selectExpr("ticket_id", "length(text) AS n_chars")
    estimates = percentile_approx(
        "n_chars", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        skew_join(lengths, gold.select("ticket_id", "category"), "ticket_id", "left")
        .groupBy(expr("coalesce(category, 'unknown') AS category"))
        .agg(count("*").alias("chunks"), estimates.alias("n_chars"))
        .withColumn("percentile", lit(list(percentiles)))
        .select("category", "chunks", inline(arrays_zip("percentile", "n_chars")))
        .select("category", "percentile", "chunks", "n_chars")
    )


def _with_sentence_lengths(documents: DataFrame) -> DataFrame:
    return documents.withColumn("sentences", sentences("document_text")).selectExpr(
        "*", "transform(sentences, sentence -> length(sentence)) AS lengths"
    )


def _settings_grid_sql(sizes: Sequence[int], overlaps: Sequence[int]) -> str:
    """Build SQL that generates the ``max_chars`` and ``overlap`` columns, one row per combination."""
    if min(sizes) < 1 or min(overlaps) < 0:
        raise ValueError("max_chars must be positive and overlap must not be negative")
    rows = (
        f"struct({size:d} AS max_chars, {overlap:d} AS overlap)"
        for size, overlap in sorted(set(product(sizes, overlaps)))
    )
    return f"inline(array({', '.join(rows)}))"
