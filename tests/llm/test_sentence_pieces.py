"""Tests for rebuilt tokenizers against ``sentencepiece``, using a published BPE model and synthetic models."""

import random
import struct
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples
from ticketlake.llm import queries, sentence_pieces, tokens
from ticketlake.llm.piece_model import Algorithm, PieceType, PieceModel
from ticketlake.session import create_local_df

EDGE_CASE_FRAGMENTS = [
    *" ▁\t\nabcé7😀ﬁ",
    "  ",
    " " * 15,
    "<s>",
    "<unk>",
    "<0x41>",
    "[tag]",
    "the",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def field(number, value):
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def build_synthetic_model(algorithm, byte_fallback, normalizer=b""):
    """Build a serialized SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(0)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("[tag]", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [
        *"▁<>0x41",
        *(stem for stem in stems if len(set(stem)) == len(stem)),
        *(f"▁{stem}" for stem in stems),
    ]
    pieces += [(text, rng.uniform(-12, -2), PieceType.NORMAL) for text in normal_pieces]
    entries = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(3, normalizer)
    )


@pytest.fixture(scope="module")
def published(spark):
    return tokens.read_model(spark, queries.PIECE_MODEL)


@pytest.fixture(
    scope="module",
    params=[
        "published",
        "unigram",
        "unigram without bytes",
        "unigram with NFKC",
        "bpe",
    ],
)
def pair(request, published):
    nfkc = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    proto = {
        "published": published,
        "unigram": build_synthetic_model(Algorithm.UNIGRAM, True),
        "unigram without bytes": build_synthetic_model(Algorithm.UNIGRAM, False),
        "unigram with NFKC": build_synthetic_model(
            Algorithm.UNIGRAM, True, nfkc.serialized_normalizer_spec()
        ),
        "bpe": build_synthetic_model(Algorithm.BPE, True),
    }[request.param]
    return PieceModel.parse(proto).tokenizer(), SentencePieceProcessor(
        model_proto=proto
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(TEXTS)
def test_rebuilt_tokenizer_matches_sentencepiece_ids(pair, text):
    rebuilt, reference = pair
    assert rebuilt.encode(text).ids == reference.encode(text)


def test_encoded_documents_match_sentencepiece_and_round_trip(spark, published):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_proto=published)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(100_000, 0)]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 12)) for n in range(600)]
    encoded_df = sentence_pieces.encode(
        with_conflicting_columns(make_documents(spark, texts)), published
    )
    rows = collect_dicts(encoded_df)
    assert len(rows) == len(texts) and conflicting_columns_preserved(rows)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode(text) and row["parity"]
        assert row["round_trip"] == ("▁" not in text)
    decoded_rows = collect_sorted_tuples(
        sentence_pieces.decode(encoded_df, published).select("doc_id", "text")
    )
    assert decoded_rows == [
        (n, (text or "").replace("▁", " ")) for n, text in enumerate(texts)
    ]


def test_unigram_model_matches_sentencepiece_on_spark(spark):
    docs = make_documents(spark, ["  ab cab   é[tag]a ", None, " "])
    encoded_df = sentence_pieces.encode(
        docs, build_synthetic_model(Algorithm.UNIGRAM, True)
    )
    assert [row["parity"] for row in collect_dicts(encoded_df)] == [True] * 3


def test_decode_handles_control_pieces_invalid_utf8_and_nulls(spark, published):
    reference = SentencePieceProcessor(model_proto=published)
    piece_ids = [
        reference.piece_to_id(piece)
        for piece in ("<s>", "▁the", "<0xE2>", "<0x82>", "<unk>", "</s>")
    ]
    df = create_local_df(
        spark,
        [(0, piece_ids), (1, None), (2, [None, piece_ids[1]])],
        "n int, ids array<int>",
    )
    assert collect_sorted_tuples(sentence_pieces.decode(df, published)) == [
        (0, reference.decode(piece_ids)),
        (1, ""),
        (2, "the"),
    ]
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(make_documents(spark, []), published), published
        ).count()
        == 0
    )


def test_rejects_truncated_model(published):
    with pytest.raises(ValueError):
        PieceModel.parse(published[:-3])


def test_query_verifies_every_sample_document(spark, sample_dir):
    verified_df = queries.sentence_piece_ids(spark, sample_dir).where(
        "parity AND round_trip AND n_tokens > 0"
    )
    assert verified_df.count() == queries.read_documents(spark, sample_dir).count()
