"""Vectorised text processing within tasks: size-bounded slices, dictionary-encoded words and stable hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from ticketlake.partitioning import repartition_small_input
from ticketlake.session import setting

SLICE_BYTES = 2 << 20
# Arrow buffers grow by doubling, so keep each batch slightly smaller than two slices.
BATCH_BYTES = 7 * SLICE_BYTES // 4
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256
# Output key for each row's source index, used by kernels that do not return exactly one row per input value.
ORIGIN_COLUMN = "origin"

Kernel = Callable[[pa.Array], Mapping[str, Any]]


def map_column(
    df: DataFrame,
    value: Column,
    schema: str,
    load_kernel: Callable[[], Kernel],
    *keep_cols: Column | str,
) -> DataFrame:
    """Apply a kernel to slices of the string or array column ``value``; return ``keep_cols``, then its output.

    Each task calls ``load_kernel`` once. The kernel receives nulls as empty values and returns the columns in
    ``schema``. A slice holds about ``SLICE_BYTES``; larger values are never split. Invalid UTF-8 becomes U+FFFD.
    """
    if isinstance(df.select(value).schema[0].dataType, StringType):
        value = make_valid_utf8(value)
    selected_df = repartition_small_input(df).select(*keep_cols, value)
    kernel_schema = StructType.fromDDL(schema)
    # Use temporary positional column names, since the originals may collide or contain dots.
    input_df = selected_df.toDF(
        *(f"_given{i}" for i in range(len(selected_df.columns)))
    )
    out_schema = StructType(input_df.schema.fields[:-1] + kernel_schema.fields)
    fields = to_arrow_schema(kernel_schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in batches:
            kernel = kernel or load_kernel()
            *passthrough, values = batch.columns
            is_list = pa.types.is_list(values.type)
            sizes = values.value_lengths() if is_list else pc.binary_length(values)
            for start, stop in slice_by_weight(
                sizes.fill_null(0).to_numpy() + _ROW_BYTES, SLICE_BYTES
            ):
                output = kernel(values[start:stop].fill_null([] if is_list else ""))
                source_idx = start + np.asarray(
                    output.get(ORIGIN_COLUMN, np.arange(stop - start)), np.int64
                )
                columns = [column.take(source_idx) for column in passthrough]
                columns += [
                    pa.array(output[field.name], field.type) for field in fields
                ]
                yield pa.record_batch(columns, out_schema.names)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with short_lived_memory():
            yield from apply_kernel(batches)

    return input_df.mapInArrow(process_partition, out_schema).toDF(
        *selected_df.columns[:-1], *kernel_schema.names
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, or one larger row, for actions in the block.

    Spark's default batches reach 64 MiB, and each task holds several copies of a batch outside the executor heap.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


@contextmanager
def short_lived_memory() -> Iterator[None]:
    """Release memory freed by Arrow and NumPy on exit. Workers outlive their tasks and would otherwise retain it.

    Within the block Arrow shares NumPy's allocator, so that either can reuse memory the other has freed.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        # release_unused() only affects the default pool, regardless of which pool it is called on.
        for pool in (system_pool, previous_pool):
            pa.set_memory_pool(pool)
            pool.release_unused()


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``df`` except ``names``, quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` slices whose total weight, excluding the first element, is at most ``limit``."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(weights)] if len(weights) else [])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return uint64 ``values`` in ascending order with their original indices. Fast when their high bits differ."""
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    # Sorting with the index packed into the low bits is much faster than ``argsort``.
    packed = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    return sorted_values, order


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def generate_salts(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit salts."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def arrow_to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = arrow_to_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of dictionary-encoded texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenise the texts on ASCII whitespace."""
        words = cls.of_lists(pc.ascii_split_whitespace(texts))
        return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> TokenizedTexts:
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def only(self, vocab_mask: np.ndarray) -> TokenizedTexts:
        """Filter words using a boolean mask over the vocabulary."""
        if vocab_mask.all():
            return self
        word_mask = vocab_mask[self.codes]
        return TokenizedTexts(
            self.vocabulary,
            self.codes[word_mask],
            counts_to_offsets(self.sums(word_mask)),
        )

    def sums(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return run_sums(values, self.offsets, dtype)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each ``width``-word n-gram within a text, given per-word ``hashes``."""
        counts = np.maximum(self.counts - width + 1, 0)
        starts = np.repeat(self.offsets[:-1], counts) + positions_in_runs(counts)
        combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for shift, salt in enumerate(generate_salts(width)):
            combined += hashes[shift : shift + len(combined)] * salt
        return starts, mix64(combined[starts])

    def digests(self, hashes: np.ndarray) -> np.ndarray:
        """Combine per-word ``hashes`` into one order-sensitive hash per text."""
        return self.sums(
            mix64(hashes + positions_in_runs(self.counts).astype(np.uint64)), np.uint64
        )
