"""Candidate generation for line deduplication: a self-join on keys packed into ten-byte entries.

Each line has dozens of join keys, most of which match nothing. Keys are therefore shuffled as packed entries, one row
per *part* (a hash partition of the key space), and only matching keys are expanded into individual rows.

An entry stores the line length and the key's position in the line, both quantised on a logarithmic scale. Edits
within the similarity threshold change either value by a bounded number of steps, the tolerance (``reach``). Lines whose
entries differ by more than that only share a phrase, and are not treated as candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlake.llm.batches import (
    mix64,
    counts_to_offsets,
    short_lived_memory,
    sort_with_indices,
)
from ticketlake.partitioning import estimate_input_bytes

_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("tag", "<i4"), ("length", "u1"), ("place", "u1")]
)
_STEPS_PER_LOG_UNIT = 24
_INPUT_BYTES_PER_PART = 4 << 20
_PARTS_PER_PARTITION = 4
_UNKNOWN_BYTES = 1 << 60
# Above this many buffered entries, a task flushes the entries of hot keys before reading more input.
HELD_ENTRIES = 2 << 20
# Buckets with more lines than this are split into overlapping grid cells by length and position.
CROWD = 768


def node_tag(node: Column) -> Column:
    """Return the 32-bit tag that identifies an entry's line. Collisions add candidates but never false links."""
    return shiftright(node, 32).cast("int")


def estimate_part_count(docs: DataFrame) -> int:
    """Estimate how many parts to hash the keys of ``docs`` into, so that part size does not grow with the input."""
    input_bytes = estimate_input_bytes(docs)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        _PARTS_PER_PARTITION * num_partitions,
        input_bytes // _INPUT_BYTES_PER_PART if input_bytes < _UNKNOWN_BYTES else 0,
    )


def pack_entries(
    nodes: np.ndarray,
    lengths: np.ndarray,
    line_ids: np.ndarray,
    keys: np.ndarray,
    positions: np.ndarray,
    num_parts: int,
) -> tuple[np.ndarray, pa.Array]:
    """Hash-partition ``keys`` and return the ids of the non-empty parts and their packed entries.

    ``nodes`` and ``lengths`` have one value per line. For each key, ``line_ids`` gives the index of its line and
    ``positions`` its position in that line, from -1 to 1.
    """
    hashes = mix64(keys)
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["key"] = hashes >> np.uint64(32)
    entries["tag"] = (nodes >> 32).astype(np.int32)[line_ids]
    entries["length"] = np.minimum(np.log(lengths) * _STEPS_PER_LOG_UNIT, 255).astype(
        np.uint8
    )[line_ids]
    entries["place"] = (
        1 + np.copysign(np.log1p(abs(positions)), positions)
    ) * _STEPS_PER_LOG_UNIT
    low_bits = hashes.astype(np.uint32)
    part_ids = (low_bits - low_bits // num_parts * num_parts).astype(
        np.min_scalar_type(num_parts)
    )
    part_sizes = np.bincount(part_ids)
    nonempty_parts = np.flatnonzero(part_sizes)
    sorted_entries = (
        entries.view(np.uint8)
        .reshape(-1, _ENTRY_DTYPE.itemsize)
        .take(np.argsort(part_ids, kind="stable"), axis=0)
    )
    buffers = (
        counts_to_offsets(part_sizes[nonempty_parts]) * _ENTRY_DTYPE.itemsize,
        sorted_entries.ravel(),
    )
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(nonempty_parts), [None, *map(pa.py_buffer, buffers)]
    )
    return nonempty_parts, packed.cast(pa.binary())


def assign_candidate_buckets(rows: DataFrame, threshold: float) -> DataFrame:
    """Expand the ``entries`` of each ``part`` into ``(bucket, tag)`` rows for potentially similar lines.

    Two lines share a bucket if they have entries with the same key whose lengths and positions are within tolerance.
    Rows with null ``entries`` pass through with their other columns and a null bucket, so a single scan of the texts
    produces both kinds of row and the keys are never materialised.
    """
    passthrough_schema = rows.drop("part", "entries").schema.toNullable()
    output_schema = StructType(
        passthrough_schema.fields + StructType.fromDDL("bucket bigint, tag int").fields
    )
    arrow_schema = to_arrow_schema(output_schema)
    tolerance = math.floor(-math.log(threshold) * _STEPS_PER_LOG_UNIT) + 1
    max_entries, max_bucket_size = HELD_ENTRIES, CROWD

    def align_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = batch.schema.names
        columns = [
            (
                batch[field.name]
                if field.name in names
                else pa.nulls(len(batch), field.type)
            )
            for field in arrow_schema
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = PartBuffer(tolerance, max_entries, max_bucket_size)
        for batch in batches:
            yield align_to_schema(batch.filter(batch["entries"].is_null()))
            yield from map(
                align_to_schema,
                buffer.add(b"".join(batch["entries"].drop_null().to_pylist())),
            )
        yield align_to_schema(buffer.finish())

    def process_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with short_lived_memory():
            yield from assign_buckets(batches)

    return rows.groupBy("part").applyInArrow(process_part, output_schema)


class PartBuffer:
    """Buffers one part's entries. ``spots`` holds composite keys: key (32 bits), length (16) and position (16)."""

    def __init__(self, tolerance: int, max_entries: int, max_bucket_size: int) -> None:
        self.reach = tolerance
        self.most_held = max_entries
        self.crowd = max_bucket_size
        self.spots = np.empty(0, np.uint64)
        self.tags = np.empty(0, np.int32)
        self.whole = True

    def add(self, packed: bytes) -> Iterator[pa.RecordBatch]:
        """Buffer entries. Above ``most_held``, keep two per composite key and flush the rest to their grid cells."""
        entries = np.frombuffer(packed, _ENTRY_DTYPE)
        composite_keys = (
            entries["key"].astype(np.uint64) << 32
            | entries["length"].astype(np.uint32) << 16
            | entries["place"]
        )
        self.spots, self.tags = np.concatenate(
            [self.spots, composite_keys]
        ), np.concatenate([self.tags, entries["tag"]])
        if len(self.spots) > self.most_held:
            composite_keys, tags = _sorted_distinct_pairs(self.spots, self.tags)
            overflow = 2 + np.flatnonzero(composite_keys[2:] == composite_keys[:-2])
            self.spots, self.tags = np.delete(composite_keys, overflow), np.delete(
                tags, overflow
            )
            self.most_held, self.whole = max(self.most_held, 2 * len(self.spots)), False
            yield _make_bucket_batch(
                *self._cells(composite_keys[overflow], tags[overflow])
            )

    def finish(self) -> pa.RecordBatch:
        """Return the buckets of the buffered entries. If nothing was flushed, a bucket's id is its minimum tag."""
        by_length, order = sort_with_indices(
            self.spots >> 32 << 32 | (self.spots & 0xFF0000) << 8
        )
        order = order.compress(
            _has_neighbour(np.diff(by_length) <= self.reach << 24, len(order))
        )
        composite_keys, tags = _sorted_distinct_pairs(
            self.spots[order], self.tags[order]
        )
        has_match = self._within_reach(composite_keys)
        composite_keys = composite_keys[has_match]
        tags = tags[has_match]
        if not self.whole:
            return _make_bucket_batch(*self._cells(composite_keys, tags))

        by_position = (
            np.cumsum(_gap_mask(composite_keys >> 16, self.reach), dtype=np.uint64)
            << 16
            | composite_keys & 0xFFFF
        )
        order = np.argsort(by_position)
        composite_keys = composite_keys[order]
        tags = tags[order]
        buckets = np.cumsum(_gap_mask(by_position[order], self.reach))
        oversized = np.bincount(buckets)[buckets] > self.crowd
        cells, cell_tags = self._cells(composite_keys[oversized], tags[oversized])
        buckets, tags = _sorted_distinct_pairs(
            np.append(buckets[~oversized], cells),
            np.append(tags[~oversized], cell_tags),
        )
        is_first = _gap_mask(buckets)
        min_tags = tags[is_first][np.cumsum(is_first) - 1].astype(np.int64)
        is_shared = _has_neighbour(~is_first[1:], len(is_first))
        return _make_bucket_batch(
            *_sorted_distinct_pairs(min_tags[is_shared], tags[is_shared])
        )

    def _within_reach(self, composite_keys: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted ``composite_keys`` that have a neighbour within tolerance.

        The positions seen for each key and length are stored as a bitmask.
        """
        is_first = _gap_mask(composite_keys >> 16)
        positions = composite_keys & 0xFFFF
        lengths = composite_keys[is_first] >> 16
        position_masks = np.bitwise_or.reduceat(
            1 << positions, np.flatnonzero(is_first)
        )
        neighbour_masks = np.zeros_like(position_masks)
        for shift in range(1, self.reach + 1):
            is_near = lengths[shift:] - lengths[:-shift] <= self.reach
            neighbour_masks[shift:] |= position_masks[:-shift] * is_near
            neighbour_masks[:-shift] |= position_masks[shift:] * is_near
        steps = np.arange(64)
        window_masks = (abs(steps[:, None] - steps) <= self.reach) @ (
            1 << steps.astype(np.uint64)
        )
        matches_other_length = (
            neighbour_masks[np.cumsum(is_first) - 1] & window_masks[positions] != 0
        )
        return matches_other_length | _has_neighbour(
            np.diff(composite_keys) <= self.reach, len(composite_keys)
        )

    def _cells(
        self, composite_keys: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each entry to its (length, position) grid cell and to any following cells within tolerance."""
        width = 2 * self.reach
        keys = composite_keys >> 32 << 32
        cells = []
        cell_tags = []
        (row, row_offset), (column, column_offset) = np.divmod(
            composite_keys >> 16 & 0xFFFF, width
        ), np.divmod(composite_keys & 0xFFFF, width)
        for row_step, column_step in product((0, 1), repeat=2):
            overlaps = (row_offset >= row_step * self.reach) & (
                column_offset >= column_step * self.reach
            )
            cells.append(
                (keys | (row + row_step) << 16 | (column + column_step))[overlaps]
            )
            cell_tags.append(tags[overlaps])
        return mix64(np.concatenate(cells)).view(np.int64), np.concatenate(cell_tags)


def _make_bucket_batch(buckets: np.ndarray, tags: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"bucket": buckets, "tag": tags})


def _gap_mask(sorted_values: np.ndarray, tolerance: int = 0) -> np.ndarray:
    """Return a mask of the values that exceed their predecessor by more than ``tolerance``, plus the first value."""
    gaps = np.ones(len(sorted_values), bool)
    gaps[1:] = np.diff(sorted_values).view(np.uint64) > tolerance
    return gaps


def _has_neighbour(matches_next: np.ndarray, count: int) -> np.ndarray:
    """Return a mask over ``count`` values, marking those that match the previous or the next value."""
    mask = np.zeros(count, bool)
    mask[1:] = matches_next
    mask[:-1] |= matches_next
    return mask


def _sorted_distinct_pairs(
    values: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (64-bit value, tag) pairs in ascending order."""
    distinct_values, ranks = np.unique(values, return_inverse=True)
    pairs = np.sort(ranks << 32 | tags.astype(np.int64) + (1 << 31))
    pairs = pairs[_gap_mask(pairs)]
    return distinct_values[pairs >> 32], ((pairs & 0xFFFFFFFF) - (1 << 31)).astype(
        np.int32
    )
