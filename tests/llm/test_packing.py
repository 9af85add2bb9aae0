"""Tests for the packing plan against a per-item reference, and for packed sequences against the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, table, collect_sorted_tuples
from ticketlake.llm import packing, queries, tokens
from ticketlake.llm.batches import TokenizedTexts
from ticketlake.llm.bin_plan import plan_bins
from ticketlake.session import create_local_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x01\x1c\xa0́aZ'.,!7éİΣß漢😀",
    "'s",
    "<|endoftext|>",
    "</w>",
    "The",
    "tion",
]


@pytest.fixture(scope="module")
def definition(spark):
    return tokens.read_model(spark, queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(spark, request):
    model_bytes = tokens.read_model(spark, request.param)
    return tokens.TextEncoder(model_bytes), Tokenizer.from_buffer(model_bytes)


def encode_token_bytes(tokenizer, text, suffix_ids=()):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


def reference_bin_loads(lengths, capacity):
    """Return the sorted bin loads from pairing large items, then placing the rest by best-fit decreasing."""
    large = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    loads = []
    while large:
        load = large.pop(0)
        if paired_length := next((n for n in large if load + n <= capacity), 0):
            large.remove(paired_length)
        loads.append(load + paired_length)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_sequence_lengths(rows):
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps."""
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    return sorted(loads.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_bins_matches_per_item_reference(lengths):
    rows = [
        {
            "length": run.length,
            "sequence_id": run.first_bin + item // run.per_bin,
            "offset": run.first_offset + item % run.per_bin * run.length,
        }
        for run in plan_bins(Counter(lengths), 24)
        for item in range(run.items)
    ]
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert get_sequence_lengths(rows) == reference_bin_loads(lengths, 24)


def test_plan_stays_small_for_trillions_of_items():
    rng = random.Random(0)
    assert (
        len(
            plan_bins(
                {length: rng.randint(1, 10**12 // length) for length in range(1, 4097)},
                4096,
            )
        )
        < 50_000
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer_ids(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder(pa.array(texts)).to_pylist() == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


def test_word_cache_stays_within_capacity():
    cache = tokens.WordCache(capacity=50)
    for text in (random_text(40, seed % 7) for seed in range(20)):
        encoded = cache(
            TokenizedTexts.of(pa.array([text])),
            lambda words: [word.encode() for word in words],
        )
        assert encoded.to_pylist() == [text.replace(" ", "").encode()]
        assert len(cache.known) <= 50


def test_packing_keeps_every_token_once_and_splits_only_long_documents(
    spark, definition
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        random_text(20_000, 0),
        *(random_text(n % 15, n) for n in range(100)),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            with_conflicting_columns(make_documents(spark, texts)), definition, 1, 64
        ),
        64,
    )
    rows = sorted(collect_dicts(packed_df), key=lambda row: row["piece"])
    tokenizer = Tokenizer.from_buffer(definition)
    for doc_id, text in enumerate(texts):
        doc_rows, expected = [
            row for row in rows if row["doc_id"] == doc_id
        ], encode_token_bytes(tokenizer, text, [1])
        assert b"".join(row["ids"] for row in doc_rows) == expected
        assert [row["start"] for row in doc_rows] == list(
            range(0, len(expected) // 4, 64)
        )
    assert get_sequence_lengths(rows) == reference_bin_loads(
        [row["length"] for row in rows], 64
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.assemble_sequences(packed_df))
    }
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in rows
    )


def test_packing_duplicate_and_null_ids_is_independent_of_partitioning(spark):
    rows = [(n % 50 or None, 0, 5 if n % 3 else 1 + n % 20) for n in range(600)]
    pieces_df = create_local_df(spark, rows, PIECES_SCHEMA)
    assert collect_sorted_tuples(
        packing.pack_pieces(pieces_df.repartition(7), 20)
    ) == collect_sorted_tuples(packing.pack_pieces(pieces_df.coalesce(1), 20))
    packed_rows = collect_dicts(
        packing.pack_pieces(with_conflicting_columns(pieces_df), 20)
    )
    assert get_sequence_lengths(packed_rows) == reference_bin_loads(
        [length for *_, length in rows], 20
    ) and conflicting_columns_preserved(packed_rows)


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(create_local_df(spark, [(1, 0, length)], PIECES_SCHEMA), 20)


def test_query_packs_sample_with_little_padding(spark, sample_dir, definition):
    tokenizer = Tokenizer.from_buffer(definition)
    rows = collect_dicts(queries.packed_pieces(spark, sample_dir))
    token_bytes = {
        row["doc_id"]: encode_token_bytes(tokenizer, row["text"], [1])
        for row in table(sample_dir, "documents")
    }
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            token_bytes[row["doc_id"]][4 * row["start"] :][: 4 * row["length"]]
        )
    loads = get_sequence_lengths(rows)
    assert 4 * sum(loads) == sum(map(len, token_bytes.values()))
    assert max(loads) <= 4096 and len(loads) <= sum(loads) / 4096 + 2
