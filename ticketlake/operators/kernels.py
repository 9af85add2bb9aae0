"""Vectorized scoring and top-k kernels that run on a single search tile.

A *scorer* is built from a tile's queries. Given a batch of items, it yields a queries-by-items score matrix
for each block of queries, with negative infinity for excluded pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ticketlake.matrices import as_matrix, normalize_rows
from ticketlake.operators.keyword import tf_saturation

Scorer = Callable[[pa.RecordBatch, Sequence[slice]], Iterator[np.ndarray]]

# Scores are rounded to six decimals for ranking, so floating-point summation error does not decide the order.
_SCORE_SCALE = 1e6
_NO_THRESHOLD = np.finfo(float).min
_MATRIX_ITEMS = 2048
_MATRIX_CELLS = 1 << 20
_DENSE_TERMS = 32


def sort_keys(scores: np.ndarray) -> np.ndarray:
    """Scale scores by one million and round half up."""
    keys = scores * _SCORE_SCALE
    keys += 0.5
    return np.floor(keys, out=keys)


def pieces(
    queries: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Split a tile into item batches, each paired with the query blocks to pass to a scorer."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MATRIX_ITEMS):
            items = batch.slice(start, _MATRIX_ITEMS)
            block_size = _MATRIX_CELLS // items.num_rows
            yield items, [
                slice(offset, offset + block_size)
                for offset in range(0, queries.num_rows, block_size)
            ]


def cosine_scorer(
    queries: pa.Table,
    width: int,
    unit_length: bool = False,
    same: str | None = None,
    other: str | None = None,
) -> Scorer:
    """Build a cosine similarity scorer over ``embedding``, using a plain dot product if ``unit_length`` is set.

    An item is eligible only if it matches the query on the ``same`` column (unless the query's value
    is null) and differs from it on the ``other`` column.
    """

    def to_unit_vectors(
        rows: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        matrix, is_valid = as_matrix(rows["embedding"], width)
        return matrix if unit_length else normalize_rows(matrix), is_valid

    query_vectors, query_is_valid = to_unit_vectors(queries)

    def score_batch(
        items: pa.RecordBatch, blocks: Sequence[slice]
    ) -> Iterator[np.ndarray]:
        item_vectors, item_is_valid = to_unit_vectors(items)
        codes = {
            column: _dictionary_encode_jointly(queries[column], items[column])
            for column in (same, other)
            if column
        }
        for block in blocks:
            scores = query_vectors[block] @ item_vectors.T
            scores[~query_is_valid[block]] = scores[:, ~item_is_valid] = -np.inf
            for column, (query_codes, item_codes) in codes.items():
                matches = query_codes[block] == item_codes
                scores[
                    matches if column == other else ~matches & (query_codes[block] >= 0)
                ] = -np.inf
            yield scores

    return score_batch


def bm25_scorer(queries: pa.Table, mean_length: float) -> Scorer:
    """Build a BM25 scorer that matches query ``term_weights`` against item ``postings``, or else ``lowered`` text.

    The few terms shared by the most query-item pairs use a dense matrix product. Every other term costs
    one multiplication per query-item pair that shares it.
    """
    term_weights = queries["term_weights"].combine_chunks()
    terms, weights = pc.list_flatten(term_weights).flatten()
    vocabulary = pc.unique(terms)
    query_idx = np.array(pc.list_parent_indices(term_weights))
    query_term_ids = np.array(pc.index_in(terms, vocabulary))
    query_weights = np.array(weights)
    query_counts = np.bincount(query_term_ids)

    def score_batch(
        items: pa.RecordBatch, blocks: Sequence[slice]
    ) -> Iterator[np.ndarray]:
        get_postings = (
            _read_stored_postings
            if "postings" in items.column_names
            else _build_postings
        )
        item_idx, term_ids, term_freqs, doc_lengths = get_postings(items, vocabulary)
        tf_weights = tf_saturation(term_freqs, doc_lengths, mean_length)
        posting_counts = np.bincount(term_ids, minlength=len(vocabulary))
        posting_offsets = np.cumsum(posting_counts) - posting_counts
        dense_terms = np.argsort(query_counts * posting_counts)[-_DENSE_TERMS:]
        posting_counts[dense_terms] = 0
        query_matrix = _to_dense_matrix(
            queries.num_rows, dense_terms, query_idx, query_term_ids, query_weights
        )
        item_matrix = _to_dense_matrix(
            items.num_rows, dense_terms, item_idx, term_ids, tf_weights
        )
        for block in blocks:
            scores = query_matrix[block] @ item_matrix.T
            block_entries = np.arange(
                *np.searchsorted(query_idx, (block.start, block.stop))
            )
            # Long questions and long texts can share many terms, so process the matches in bounded batches.
            batch_ids = (
                posting_counts[query_term_ids[block_entries]].cumsum() // _MATRIX_CELLS
            )
            for entries in np.split(
                block_entries, np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                offsets = posting_offsets[query_term_ids[entries]]
                sizes = posting_counts[query_term_ids[entries]]
                posting_idx = np.arange(sizes.sum()) + np.repeat(
                    offsets - sizes.cumsum() + sizes, sizes
                )
                flat_idx = (
                    np.repeat(
                        (query_idx[entries] - block.start) * items.num_rows, sizes
                    )
                    + item_idx[posting_idx]
                )
                np.add.at(
                    scores.ravel(),
                    flat_idx,
                    np.repeat(query_weights[entries], sizes) * tf_weights[posting_idx],
                )
            yield scores

    return score_batch


@dataclass(frozen=True)
class TopKKernel:
    """A kernel that selects the top ``k`` items per query and scorer, breaking ties by ``chunk_id``.

    ``scorers`` maps each score column name to a scorer factory. Each result row has the name of the score
    it was ``ranked_by``, its ``sort_key``, all scores, and the item columns listed in ``carry``. If
    ``one_per`` is set, results are deduplicated on that column, keeping the highest-scoring item.
    """

    scorers: Mapping[str, Callable[[pa.Table], Scorer]]
    k: int
    carry: Sequence[str]
    one_per: str | None = None

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"the number of results must be at least 1, not {self.k}")

    def schema(self, queries: DataFrame, items: DataFrame) -> StructType:
        return StructType(
            [
                StructField("query_id", queries.schema["query_id"].dataType),
                StructField("ranked_by", StringType()),
                *(
                    StructField(name, DoubleType())
                    for name in ("sort_key", *self.scorers)
                ),
                *(
                    StructField(name, items.schema[name].dataType)
                    for name in self.carry
                ),
            ]
        )

    def __call__(
        self, queries: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if not queries.num_rows:
            return
        scorers = [make_scorer(queries) for make_scorer in self.scorers.values()]
        buffers = [_TopKBuffer(self, name, queries.num_rows) for name in self.scorers]
        for unsorted_items, blocks in pieces(queries, batches):
            items = unsorted_items.sort_by("chunk_id")
            for block, *matrices in zip(
                blocks, *(scorer(items, blocks) for scorer in scorers), strict=True
            ):
                for buffer in buffers:
                    buffer.offer(
                        block, items, dict(zip(self.scorers, matrices, strict=True))
                    )
        query_ids = queries["query_id"].combine_chunks()
        for buffer in buffers:
            for top_k in buffer.settle():
                columns = [
                    query_ids.take(top_k["query"]),
                    pa.repeat(buffer.score, len(top_k)),
                    *top_k.columns[1:],
                ]
                yield pa.record_batch(
                    columns, names=["query_id", "ranked_by", *top_k.column_names[1:]]
                )


class _TopKBuffer:
    """A buffer of top-``k`` candidates for one ``score``, bounded by ``3 * k * queries`` rows.

    Each query has a pruning threshold (``_bar``): a sort key that at least ``k`` of its items are known to reach.
    """

    def __init__(self, kernel: TopKKernel, score: str, queries: int) -> None:
        self.score = score
        self._kernel = kernel
        self._bar = np.full(queries, _NO_THRESHOLD)
        self._batches: list[pa.RecordBatch] = []

    def offer(
        self, block: slice, items: pa.RecordBatch, scores: Mapping[str, np.ndarray]
    ) -> None:
        """Buffer the top items that meet a query block's thresholds. ``items`` must be sorted by ``chunk_id``."""
        ranking_scores = scores[self.score]
        if self._bar[block].max() == _NO_THRESHOLD:
            self._open_bars(block, ranking_scores)
        rows, columns = np.divmod(
            np.flatnonzero(
                ranking_scores >= (self._bar[block, None] - 1) / _SCORE_SCALE
            ),
            len(items),
        )
        if not len(rows):
            return
        query_idx = rows + block.start
        keys = sort_keys(ranking_scores[rows, columns])
        top_idx = self._cut(
            np.lexsort((-keys, query_idx)), query_idx, keys, items, columns
        )
        top_scores = {
            name: matrix[rows[top_idx], columns[top_idx]]
            for name, matrix in scores.items()
        }
        candidates = {
            "query": query_idx[top_idx],
            "sort_key": keys[top_idx],
            **{
                name: pa.array(values, mask=np.isinf(values))
                for name, values in top_scores.items()
            },
            **{name: items[name].take(columns[top_idx]) for name in self._kernel.carry},
        }
        self._batches.append(pa.record_batch(candidates))
        if sum(map(len, self._batches)) >= 2 * self._kernel.k * len(self._bar):
            self.settle()

    def settle(self) -> list[pa.RecordBatch]:
        """Compact the buffer to the top ``k`` rows per query and return them."""
        if len(self._batches) > 1:
            rows = pa.concat_batches(self._batches)
            sort_spec = [
                ("query", "ascending"),
                ("sort_key", "descending"),
                ("chunk_id", "ascending"),
            ]
            order, query_idx, keys = map(
                np.array,
                (pc.sort_indices(rows, sort_spec), rows["query"], rows["sort_key"]),
            )
            self._batches = [
                rows.take(self._cut(order, query_idx, keys, rows, np.arange(len(rows))))
            ]
        return self._batches

    def _open_bars(self, block: slice, scores: np.ndarray) -> None:
        """Initialize the thresholds from the maximum score of each segment of items, avoiding a full sort."""
        k, num_items = self._kernel.k, scores.shape[1]
        if num_items >= k and not self._kernel.one_per:
            segment_max = np.maximum.reduceat(
                scores, np.arange(0, num_items, max(num_items // (4 * k), 1)), axis=1
            )
            self._bar[block] = np.maximum(
                sort_keys(np.sort(segment_max)[:, -k]), _NO_THRESHOLD
            )

    def _cut(
        self,
        order: np.ndarray,
        query: np.ndarray,
        keys: np.ndarray,
        items: pa.RecordBatch,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of each query's first ``k`` pairs in ``order``; raise its threshold to the k-th key."""
        if self._kernel.one_per:
            group_ids = np.array(
                items[self._kernel.one_per].dictionary_encode().indices
            )
            _, first_idx = np.unique(
                (query * len(items) + group_ids[item_idx])[order], return_index=True
            )
            order = order[np.sort(first_idx)]
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query[order], query[order]
        )
        kth_idx = order[ranks == self._kernel.k]
        np.maximum.at(self._bar, query[kth_idx], keys[kth_idx])
        return order[ranks <= self._kernel.k]


def _dictionary_encode_jointly(
    asked: pa.ChunkedArray, item_values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode query values (column vector) and item values (row vector) with a shared dictionary.

    Query and item codes match if and only if the values do. Nulls get negative codes and never match.
    """
    dictionary = pc.unique(asked.drop_null())
    query_codes = np.array(pc.fill_null(pc.index_in(asked, dictionary), -1))
    return query_codes[:, None], np.array(
        pc.fill_null(pc.index_in(item_values, dictionary), -2)
    )


def _build_postings(
    items: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return postings sorted by term, as arrays of item index, ``vocabulary`` index, term frequency and item length."""
    texts = items["lowered"]
    # Trim first: Arrow reads one byte past whitespace at the end of its buffer and may leave it on the last token.
    token_lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
    tokens = pc.list_flatten(token_lists)
    parent_idx = np.array(pc.list_parent_indices(token_lists))
    doc_lengths = np.bincount(
        parent_idx[np.array(pc.not_equal(tokens, ""))], minlength=len(texts)
    )
    token_ids = np.array(
        pc.fill_null(pc.index_in(tokens, vocabulary), -1), dtype=np.int64
    )
    posting_keys, term_freqs = np.unique(
        (token_ids * len(texts) + parent_idx)[token_ids >= 0], return_counts=True
    )
    term_ids, item_idx = np.divmod(posting_keys, len(texts))
    return item_idx, term_ids, term_freqs, doc_lengths[item_idx]


def _read_stored_postings(
    items: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the same arrays as :func:`_build_postings` from each item's stored ``(term, tf, dl)`` entries."""
    terms, term_freqs, doc_lengths = pc.list_flatten(items["postings"]).flatten()
    term_ids = np.array(
        pc.fill_null(pc.index_in(terms, vocabulary), -1), dtype=np.int64
    )
    order = np.argsort(term_ids, kind="stable")[np.count_nonzero(term_ids < 0) :]
    item_idx = pc.list_parent_indices(items["postings"])
    return tuple(
        np.array(values)[order]
        for values in (item_idx, term_ids, term_freqs, doc_lengths)
    )


def _to_dense_matrix(
    count: int,
    dense_terms: np.ndarray,
    row_idx: np.ndarray,
    term: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Scatter sparse values into a matrix with ``count`` rows and one column per term in sorted ``dense_terms``."""
    matrix = np.zeros((count, len(dense_terms)))
    mask = np.isin(term, dense_terms)
    matrix[row_idx[mask], np.searchsorted(np.sort(dense_terms), term[mask])] = values[
        mask
    ]
    return matrix
