"""Encode and decode a corpus with a SentencePiece model, using the ``tokenizers`` library."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from ticketlake.llm.batches import (
    TokenizedTexts,
    map_column,
    counts_to_offsets,
    columns_except,
    arrow_to_numpy,
)
from ticketlake.llm.piece_model import SPACE_MARKER, PieceModel
from ticketlake.llm.tokens import WordCache, pack_ids, unpack_ids, set_tokenizer_threads

_SPACE = ord(" ")
# Python's surrogateescape handler maps each invalid UTF-8 byte to one of these code points.
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def encode(
    docs: DataFrame, model: bytes, verify: bool = True, threads: int | None = None
) -> DataFrame:
    """Replace ``text`` with the token array ``ids``, without a shuffle. Null or empty text yields an empty array.

    ``threads`` sets the number of encoding threads per task and defaults to ``spark.task.cpus``. ``verify`` adds two
    columns: ``parity``, whether the ``sentencepiece`` library produces the same ids for the whole text, and
    ``round_trip``, whether decoding restores it. The latter is expected to be false if the model normalises the text
    or the text contains the space marker.
    """
    output_types = {
        "ids": "array<int>",
        **({"parity": "boolean", "round_trip": "boolean"} if verify else {}),
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    passthrough = columns_except(docs, "text", *output_types)
    return map_column(
        docs,
        col("text"),
        schema,
        partial(_Encoder, model, verify, threads),
        *passthrough,
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace the token array ``ids`` with the decoded ``text``.

    A null array decodes to an empty string. Null ids and control pieces are skipped, each invalid UTF-8 byte becomes
    U+FFFD, and an id outside the vocabulary fails the job.
    """
    passthrough = columns_except(encoded, "ids", "text")
    return map_column(
        encoded, col("ids"), "text string", partial(_load_decoder, model), *passthrough
    )


class _Encoder:
    def __init__(self, proto: bytes, verify: bool, threads: int | None) -> None:
        self.threads = threads or TaskContext.get().cpus()
        set_tokenizer_threads(self.threads)
        model = PieceModel.parse(proto)
        self.tokenizer = model.tokenizer()
        self.decoder = _Decoder(model)
        self.cache = WordCache() if model.reads_words_apart else None
        self.original = SentencePieceProcessor(model_proto=proto) if verify else None

    def __call__(self, texts: pa.Array) -> dict:
        text_list = arrow_to_numpy(texts).tolist()
        packed = (
            self.cache(_pretokenize(texts), self._encode)
            if self.cache
            else pa.array(self._encode(text_list))
        )
        ids, offsets = unpack_ids(packed)
        result = {"ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32))}
        if self.original:
            reference_ids = pack_ids(
                self.original.encode(text_list, num_threads=self.threads)
            )
            result["parity"] = [
                actual == expected
                for actual, expected in zip(
                    arrow_to_numpy(packed), reference_ids, strict=True
                )
            ]
            result["round_trip"] = [
                decoded == text
                for decoded, text in zip(
                    self.decoder(result["ids"]), text_list, strict=True
                )
            ]
        return result

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pack_ids([encoding.ids for encoding in encodings])


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self.surfaces = pa.array(model.surfaces(), pa.large_binary())
        self.prefix = b" " if model.dummy_prefix else b""

    def __call__(self, ids: pa.ListArray) -> list[str]:
        token_bytes = self.surfaces.take(ids.flatten()).fill_null(b"")
        token_lists = pa.LargeListArray.from_arrays(
            counts_to_offsets(ids.value_lengths().to_numpy()), token_bytes
        )
        joined = pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary()))
        return [
            _decode_utf8(text_bytes.removeprefix(self.prefix))
            for text_bytes in arrow_to_numpy(joined)
        ]


def _load_decoder(proto: bytes):
    decoder = _Decoder(PieceModel.parse(proto))
    return lambda ids: {"text": decoder(ids)}


def _decode_utf8(text_bytes: bytes) -> str:
    try:
        return text_bytes.decode()
    except UnicodeDecodeError:
        return text_bytes.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts on the first space after each word. The model's dummy prefix restores that space before the next word."""
    data = np.frombuffer(
        b"".join(arrow_to_numpy(texts.cast(pa.large_binary()))), np.uint8
    )
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (
        (data[1:] == _SPACE)
        & (data[:-1] != _SPACE)
        & (data[:-1] != SPACE_MARKER.encode()[-1])
    )
    split_mask[text_offsets] = split_mask[text_offsets - 1] = False
    split_indices = np.flatnonzero(split_mask)
    splits_before = np.searchsorted(split_indices, text_offsets)
    word_offsets = np.insert(
        split_indices - np.arange(len(split_indices)),
        splits_before,
        text_offsets - splits_before,
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets),
        pa.py_buffer(data[~split_mask[:-1]]),
    )
    return TokenizedTexts.of_lists(
        pa.LargeListArray.from_arrays(
            splits_before + np.arange(len(text_offsets)), words
        )
    )
