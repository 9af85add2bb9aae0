"""Tests comparing the per-tile scoring kernels with brute-force scoring and sorting."""

from functools import partial
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketlake.operators import kernels
from ticketlake.operators.keyword import tf_saturation

WORDS = st.integers(0, 80).map("w{}".format)
# Sample from few distinct values so that ties, zero vectors and nulls are common.
VECTORS = st.none() | st.lists(
    st.sampled_from([-1.0, 0.0, 1.0, 2.0]), min_size=2, max_size=2
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    asked=st.lists(VECTORS, max_size=4),
    stored=st.lists(
        st.tuples(st.integers(0, 999), st.integers(0, 5), VECTORS),
        max_size=60,
        unique_by=lambda x: x[0],
    ),
    k=st.integers(1, 4),
    batch_rows=st.integers(1, 12),
    one_per=st.sampled_from([None, "ticket_id"]),
)
def test_top_k_is_independent_of_batch_size(asked, stored, k, batch_rows, one_per):
    vector_type = pa.list_(pa.float32())
    queries = pa.table(
        {"query_id": range(len(asked)), "embedding": pa.array(asked, vector_type)}
    )
    item_type = pa.struct(
        {"chunk_id": pa.int64(), "ticket_id": pa.int64(), "embedding": vector_type}
    )
    items = pa.Table.from_struct_array(pa.array(stored, item_type))
    scorer = partial(kernels.cosine_scorer, width=2, unit_length=True)
    kernel = kernels.TopKKernel(
        {"score": scorer}, k, ["chunk_id", "ticket_id"], one_per
    )
    with mock.patch.multiple(kernels, _MATRIX_ITEMS=8, _MATRIX_CELLS=16):
        actual = [
            row
            for batch in kernel(queries, items.to_batches(batch_rows))
            for row in batch.to_pylist()
        ]

    expected = []
    for query_id, query in enumerate(asked):
        candidates = sorted(
            (-np.dot(query, vector), chunk_id, ticket_id)
            for chunk_id, ticket_id, vector in stored
            if query and vector
        )
        best_by_key = {}
        for negated_score, chunk_id, ticket_id in candidates:
            best_by_key.setdefault(
                ticket_id if one_per else chunk_id, (query_id, chunk_id, -negated_score)
            )
        expected += list(best_by_key.values())[:k]
    assert sorted(
        (row["query_id"], row["chunk_id"], row["score"]) for row in actual
    ) == sorted(expected)


@deterministic_settings
@given(
    weights=st.lists(
        st.none() | st.dictionaries(WORDS, st.floats(-2, 9), min_size=25),
        min_size=1,
        max_size=6,
    ),
    texts=st.lists(st.lists(WORDS, max_size=30), min_size=1, max_size=6),
)
def test_bm25_matches_formula_for_common_and_rare_terms(weights, texts):
    term_weights_type = pa.list_(
        pa.struct({"term": pa.string(), "weight": pa.float64()})
    )
    queries = pa.table(
        {
            "term_weights": pa.array(
                [
                    term_weights and list(term_weights.items())
                    for term_weights in weights
                ],
                term_weights_type,
            )
        }
    )
    items = pa.record_batch(
        {"lowered": [f" {'  '.join(tokens)}\n" for tokens in texts]}
    )
    with mock.patch.object(kernels, "_MATRIX_CELLS", 4):
        scores = np.vstack(
            list(kernels.bm25_scorer(queries, 7.5)(items, [slice(0, 2), slice(2, 6)]))
        )

    def compute_expected_score(term_weights, tokens):
        return sum(
            weight * tf_saturation(tokens.count(term), len(tokens), 7.5)
            for term, weight in (term_weights or {}).items()
        )

    assert np.allclose(
        scores,
        [
            [compute_expected_score(term_weights, tokens) for tokens in texts]
            for term_weights in weights
        ],
    )


def test_bm25_counts_last_token_regardless_of_trailing_buffer_bytes():
    # The buffer deliberately has an invalid UTF-8 byte just past the end of the string.
    lowered = pa.StringArray.from_buffers(
        1, pa.py_buffer(np.array([0, 6], np.int32)), pa.py_buffer(b"w1 w1\n\xff")
    )
    queries = pa.table({"term_weights": [[{"term": "w1", "weight": 1.0}]]})
    (scores,) = kernels.bm25_scorer(queries, 7.5)(
        pa.record_batch({"lowered": lowered}), [slice(0, 1)]
    )
    assert np.allclose(scores, tf_saturation(2, 2, 7.5))
