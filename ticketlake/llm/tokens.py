"""Encode a corpus as token ids, stored as little-endian unsigned 32-bit integers in a binary column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticketlake.llm.batches import TokenizedTexts, counts_to_offsets, arrow_to_numpy

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_BYTES = 32 << 20
_WORDS_PER_BATCH = 1 << 14
_WORDS_PER_INPUT = 128
# Separates words packed into one tokenizer input. It rarely occurs in real text.
_WORD_SEPARATOR = "\x01"
# Used to detect whether a tokenizer encodes words independently and drops the whitespace between them.
_PROBE_TEXT = " It's  a\tTest:\r\n12 Größen, <b> e.g. — done. "


def read_model(spark: SparkSession, name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, a local path or Spark-readable URI (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def pack_ids(sequences: Sequence[Sequence[int]]) -> list[bytes]:
    """Serialise each sequence of token ids to bytes."""
    return _cut(
        _flatten_ids(sequences),
        counts_to_offsets(np.fromiter(map(len, sequences), np.int64, len(sequences))),
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a binary array into a flat array of token ids and the offsets of each sequence."""
    lengths = pc.binary_length(packed).to_numpy()
    if (lengths % ID_TYPE.itemsize).any():
        raise ValueError("stored ids take four bytes each")
    return np.frombuffer(b"".join(arrow_to_numpy(packed)), ID_TYPE), counts_to_offsets(
        lengths // ID_TYPE.itemsize
    )


class WordCache:
    """Encodes texts word by word, calling ``encode`` only for cache misses.

    It keeps no reference to ``encode``: a reference cycle with its owner would keep both in worker memory after the
    task ends.
    """

    def __init__(self, capacity: int = MAX_CACHED_WORDS) -> None:
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        self.size = 0

    def __call__(
        self, words: TokenizedTexts, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the packed token ids of each text."""
        vocabulary = arrow_to_numpy(words.vocabulary)
        encoded = np.fromiter(map(self.known.get, vocabulary), object, len(vocabulary))
        miss_indices = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(miss_indices), _WORDS_PER_BATCH):
            batch_indices = miss_indices[start : start + _WORDS_PER_BATCH]
            uncached_words = vocabulary[batch_indices].tolist()
            ids = encode(uncached_words)
            encoded[batch_indices] = np.fromiter(ids, object, len(ids))
            self._remember(uncached_words, ids)
        ids = pa.array(encoded, pa.large_binary()).take(words.codes)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids),
            pa.scalar(b"", pa.large_binary()),
        )

    def _remember(self, words: list[str], ids: list[bytes]) -> None:
        self.known.update(zip(words, ids, strict=True))
        self.size += sum(map(len, ids))
        if len(self.known) > self.capacity or self.size > _MAX_CACHED_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            self.known = dict(islice(self.known.items(), len(self.known) // 2))
            self.size = sum(map(len, self.known.values()))


class TextEncoder:
    """Encodes texts with a ``tokenizers`` definition, without special tokens or truncation.

    If the tokenizer encodes words independently, a :class:`WordCache` is used, which produces the same ids.
    """

    def __init__(self, definition: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe_ids, self.divider, *per_word_ids = self._ids(
            [_PROBE_TEXT, _WORD_SEPARATOR, *_PROBE_TEXT.split()]
        )
        self.cache = WordCache() if probe_ids == list(chain(*per_word_ids)) else None
        # With a word cache the model rarely sees a word twice, so disable its internal cache to save memory.
        if self.cache and hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self.cache:
            return self.cache(TokenizedTexts.of(texts), self._encode_words)
        return pa.array(
            [pack_ids(self._ids([text]))[0] for text in arrow_to_numpy(texts)],
            pa.large_binary(),
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode many words per input to halve the cost, or one word per input if the separators are ambiguous."""
        if len(self.divider) == 1:
            groups = (
                words[start : start + _WORDS_PER_INPUT]
                for start in range(0, len(words), _WORDS_PER_INPUT)
            )
            ids = _flatten_ids(
                self._ids(
                    [f" {_WORD_SEPARATOR} ".join([*group, ""]) for group in groups]
                )
            )
            is_separator = ids == self.divider[0]
            if len(ends := np.flatnonzero(is_separator)) == len(words):
                return _cut(
                    ids[~is_separator],
                    np.concatenate([[0], ends - np.arange(len(ends))]),
                )
        return pack_ids(self._ids(words))


def set_tokenizer_threads(num_threads: int) -> None:
    """Limit the ``tokenizers`` thread pool, so that each task does not start a thread per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def _flatten_ids(sequences: Iterable[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(sequences), ID_TYPE)


def _cut(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    packed = ids.tobytes()
    return [
        packed[start:stop]
        for start, stop in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]
