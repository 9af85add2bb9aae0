"""Pack documents into training sequences without splitting any document that fits in a single sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). The whole corpus is treated as one
bin-packing problem: Spark computes a histogram of piece lengths, a packing plan is built from the histogram, and each
piece is assigned a position in the plan by its rank.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from ticketlake.llm.batches import (
    ORIGIN_COLUMN,
    Kernel,
    map_column,
    columns_except,
    arrow_to_numpy,
    limit_arrow_batch_size,
)
from ticketlake.llm.bin_plan import PlacementRun, plan_bins
from ticketlake.llm.frames import KeyRanges, salted_rank_key
from ticketlake.llm.tokens import ID_TYPE, TextEncoder, pack_ids, set_tokenizer_threads
from ticketlake.session import materialize, create_local_df

SEQUENCE_CAPACITY = 4096


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into ``doc_id, piece, start, length, ids`` using a ``tokenizers`` definition.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one piece of length 1. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. Rows with null or duplicate ids are
    included.
    """
    load_kernel = partial(_load_piece_splitter, tokenizer, end_id, capacity)
    return map_column(
        docs,
        col("text"),
        "piece int, start bigint, length bigint, ids binary",
        load_kernel,
        "doc_id",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row of ``pieces(doc_id, piece, length)`` a ``sequence_id`` and ``offset``, keeping other columns.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by a hash of their id,
    so the result does not depend on how the input is partitioned. Raises ``ValueError`` if a length is null or
    outside the range 1 to ``capacity``.
    """
    with limit_arrow_batch_size(pieces.sparkSession):
        rows = materialize(
            pieces.select(
                struct(*columns_except(pieces, "sequence_id", "offset")).alias("row")
            )
        )
    length = coalesce(col("row.length"), lit(0))
    histogram = rows.groupBy(least(greatest(length, lit(0)), lit(capacity + 1))).count()
    runs = sorted(plan_bins(dict(histogram.collect()), capacity))
    run_starts = accumulate((run.items for run in runs), initial=0)
    schema = ", ".join(
        f"{name} bigint" for name in (*PlacementRun._fields, "first_item")
    )
    plan = create_local_df(
        rows.sparkSession,
        [(*run, start) for run, start in zip(runs, run_starts, strict=False)],
        schema,
    )

    rank_key = salted_rank_key(length, capacity.bit_length(), "row.doc_id", "row.piece")
    ranked = rows.withColumn(
        "item",
        KeyRanges.of(rows, rank_key).position(rank_key, "row.doc_id", "row.piece"),
    )
    in_run = expr(
        "row.length = length AND item >= first_item AND item < first_item + items"
    )
    return ranked.join(broadcast(plan), in_run).selectExpr(
        "row.*",
        "first_bin + (item - first_item) DIV per_bin AS sequence_id",
        "first_offset + (item - first_item) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``doc_ids`` and ``lengths`` needed for attention masks."""
    parts = expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        concat_ids_expr,
    )


def _load_piece_splitter(tokenizer: bytes, end_id: int, capacity: int) -> Kernel:
    set_tokenizer_threads(TaskContext.get().cpus())
    encode, (end_token,), id_size = (
        TextEncoder(tokenizer),
        pack_ids([[end_id]]),
        ID_TYPE.itemsize,
    )

    def split_into_pieces(texts: pa.Array) -> dict:
        pieces = []
        for row_index, ids in enumerate(arrow_to_numpy(encode(texts))):
            ids += end_token
            for piece_index, start in enumerate(
                range(0, len(ids) // id_size, capacity)
            ):
                chunk = ids[start * id_size : (start + capacity) * id_size]
                pieces.append(
                    (row_index, piece_index, start, len(chunk) // id_size, chunk)
                )
        return dict(
            zip(
                (ORIGIN_COLUMN, "piece", "start", "length", "ids"),
                zip(*pieces, strict=True),
                strict=True,
            )
        )

    return split_into_pieces
