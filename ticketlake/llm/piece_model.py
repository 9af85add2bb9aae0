"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
# Text between two user-defined symbols is looked up whole, so it must be split if it matches a byte piece's name.
_BYTE_PIECE_PREFIX_REGEX = r"\A<(?=0x[0-9A-F]{2}>\z)"


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @classmethod
    def parse(cls, message: bytes) -> Piece:
        fields = dict(_fields(message))
        return cls(
            fields[1].decode(),
            *struct.unpack("<f", fields.get(2, bytes(4))),
            PieceType(fields.get(3, 1)),
        )


@dataclass(frozen=True)
class PieceModel:
    """The ``ModelProto`` fields required for encoding and decoding."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Field numbers and defaults follow ``sentencepiece_model.proto``."""
        fields = list(_fields(proto))
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        if trainer_spec.get(24) or not normalizer_spec.get(5, True):
            raise ValueError(
                "only models that put the space marker before a word are supported"
            )
        return cls(
            [Piece.parse(value) for number, value in fields if number == 1],
            Algorithm(trainer_spec.get(3, 1)),
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normalizer_spec.get(2, b""),
            dummy_prefix=bool(normalizer_spec.get(3, True)),
            squeeze_spaces=bool(normalizer_spec.get(4, True)),
        )

    @property
    def reads_words_apart(self) -> bool:
        """Whether words can be encoded independently and their ids concatenated: no piece crosses a word boundary."""
        return self.dummy_prefix and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        overrides = {PieceType.CONTROL: b"", PieceType.UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:-1])
                if kind == PieceType.BYTE
                else overrides.get(kind, text.replace(SPACE_MARKER, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same ids. As in SentencePiece, control piece names are encoded as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == Algorithm.UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        if symbols := sorted(
            (
                piece.text
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            ),
            key=len,
        ):
            symbol_regex = "|".join(
                "".join(f"\\x{{{ord(c):x}}}" for c in symbol)
                for symbol in reversed(symbols)
            )
            splitters = [
                pre_tokenizers.Split(Regex(pattern), "isolated")
                for pattern in (symbol_regex, _BYTE_PIECE_PREFIX_REGEX)
            ]
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.dummy_prefix))]
        )
        return tokenizer

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_spaces:
            yield normalizers.Replace(
                Regex(rf"\A +|(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z|(?<= ) +"), ""
            )
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _names(self) -> list[str]:
        """Return the vocabulary entries, with reserved pieces prefixed by a space.

        ``tokenizers`` matches every entry against the text. The prefix prevents this, as normalised text has no spaces.
        """
        reserved_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        return [
            f" {text}" if kind in reserved_types else text
            for text, _, kind in self.pieces
        ]

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Byte pieces must keep their names, so they are scored below any other segmentation of those six characters.
        """
        byte_score = 6 * min(piece.score for piece in self.pieces) - 1
        scores = [
            byte_score if kind == PieceType.BYTE else score
            for _, score, kind in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), scores, strict=True)),
            self._unknown_id(),
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merge rules because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by descending score. SentencePiece breaks
        ties by merging the leftmost pair, which in a run of spaces is the one with the longest left part.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {name: token_id for token_id, name in enumerate(self._names())},
            merges,
            unk_token=self._names()[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=any(
                piece.kind == PieceType.USER_DEFINED for piece in self.pieces
            ),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type not in (0, 1, 2, 5):
            raise ValueError("not a SentencePiece model")
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else (8 if wire_type == 1 else 4, offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        if offset > len(message):
            raise ValueError("the SentencePiece model is cut short")
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("the SentencePiece model is cut short")
