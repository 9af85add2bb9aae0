"""Join keys for finding lines within an edit similarity threshold. Keys are character-based, so need no word breaks.

The keys used to match a pair depend on the number of edits allowed for its longer line, so each line also generates
keys under the scheme of every longer line that could be similar to it.

- Up to five edits, there are no false negatives. The prefix or the suffix then has at most two edits, and two such
  affixes are equal after deleting that many characters from each (Mor and Fraenkel, CACM 1982).
- Beyond that, a segment (shingle) starts at every character, and each line keeps those with the smallest hashes, more
  for longer lines. An edit only changes the segments that overlap it; a pair is missed if that leaves no selected
  segment in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ticketlake.llm.batches import (
    mix64,
    counts_to_offsets,
    positions_in_runs,
    arrow_to_numpy,
    run_start_mask,
    generate_salts,
    slice_by_weight,
    sort_with_indices,
)

# The line index and segment hash are packed into a single 64-bit sort key.
_LINE_BITS = np.uint64(11)
_HASH_BITS = np.uint64(53)
# Segments are hashed in batches that fit in the CPU cache. A fixed per-line cost keeps line indices within _LINE_BITS.
_CHARACTERS_AT_ONCE, _LINE_CHARGE = 1 << 16, 64
# Lines are copied into a batch in chunks of this many characters.
_PIECE_LENGTH = 16
_AFFIX_WIDTH = 13
_AFFIX_EDITS = 2
# Segments are sized by weight: 1 per character for spaces and words up to this length, 2 for longer words. Otherwise
# unrelated lines would collide on sequences of common short words.
_SHORT_WORD_LENGTH = 3
# Pairs of (exclusive line length limit, segment weight). Short lines need shorter segments to fit between edits.
_SEGMENT_WEIGHTS = ((80, 22), (160, 26), (np.inf, 30))
# Number of leading hash bits used to prefilter candidates for the smallest hashes.
_CUTOFF_BITS = 15
_MIN_SEGMENTS = 24
_CHARACTERS_PER_EXTRA_SEGMENT = 64
_HASH_BASE = 0x9E3779B97F4A7C15

KeyBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LineCodePoints:
    """Lines stored as a flat code point array, each followed by a space. Line ``i`` starts at ``points[starts[i]]``."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array) -> LineCodePoints:
        lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            " ".join([*arrow_to_numpy(lines), ""]).encode("utf-32-le"), "<u4"
        )
        return cls(
            code_points.astype(np.min_scalar_type(code_points.max(initial=0))),
            counts_to_offsets(lengths + 1)[:-1],
            lengths,
        )

    def text(self, line_id: int) -> str:
        return _decode_code_points(
            self.points[
                self.starts[line_id] : self.starts[line_id] + self.lengths[line_id]
            ]
        )

    def joined(self) -> str:
        return _decode_code_points(self.points)

    def texts(self) -> list[str]:
        joined_text = self.joined()
        stops = self.starts + self.lengths
        return [
            joined_text[start:stop]
            for start, stop in zip(self.starts.tolist(), stops.tolist(), strict=True)
        ]


def _decode_code_points(code_points: np.ndarray) -> str:
    if code_points.itemsize == 1:
        return code_points.tobytes().decode("latin-1")
    return str(code_points.astype("<u4").data, "utf-32-le")


def generate_edit_keys(
    lines: LineCodePoints, threshold: Fraction
) -> Iterator[KeyBatch]:
    """Yield batches of line indices, join keys and positions.

    A position is the segment's start within its line, scaled from -1 to 1, or 0 for affix keys.
    """
    if threshold == 1:
        return
    max_match_lengths = lines.lengths * threshold.denominator // threshold.numerator

    def select_lines(min_length: int, length_limit: float) -> np.ndarray:
        return np.flatnonzero(
            (max_match_lengths >= min_length) & (lines.lengths < length_limit)
        )

    max_edit_ratio = 1 - threshold
    lengths_by_scheme = {}
    min_segmented_length = math.ceil(2 * (_AFFIX_EDITS + 1) / max_edit_ratio)
    for length in range(
        math.ceil(1 / max_edit_ratio),
        min(min_segmented_length, max_match_lengths.max(initial=0) + 1),
    ):
        max_edits = int(length * max_edit_ratio)
        num_affixes = 1 if max_edits <= _AFFIX_EDITS else 2
        for side in range(num_affixes):
            lengths_by_scheme.setdefault(
                (
                    side,
                    min(length // num_affixes, _AFFIX_WIDTH),
                    max_edits // num_affixes,
                ),
                [],
            ).append(length)
    for scheme, lengths in lengths_by_scheme.items():
        yield _affix_deletion_keys(
            lines, select_lines(lengths[0], lengths[-1] + 1), *scheme
        )

    padding = (0, _SEGMENT_WEIGHTS[-1][1] + _PIECE_LENGTH)
    code_points = np.pad(lines.points, padding)
    weights = np.pad(_character_weights(lines.points), padding)
    for length_limit, segment_weight in _SEGMENT_WEIGHTS:
        if min_segmented_length < length_limit:
            line_ids = select_lines(min_segmented_length, length_limit)
            cycle_lengths = lines.lengths[line_ids] + 1
            offsets, *padded = _pad_circular(
                lines.starts[line_ids],
                cycle_lengths,
                segment_weight,
                code_points,
                weights,
            )
            for start, stop in slice_by_weight(
                cycle_lengths + _LINE_CHARGE, _CHARACTERS_AT_ONCE
            ):
                hashes = _segment_hashes(
                    *(values[offsets[start] : offsets[stop]] for values in padded),
                    segment_weight,
                )
                batch_offsets = offsets[start : stop + 1] - offsets[start]
                yield _segment_keys(
                    hashes,
                    batch_offsets,
                    cycle_lengths[start:stop],
                    line_ids[start:stop],
                )
            min_segmented_length = length_limit


def _affix_deletion_keys(
    lines: LineCodePoints,
    line_ids: np.ndarray,
    side: int,
    width: int,
    num_deletions: int,
) -> KeyBatch:
    """Hash every deletion variant of the ``width``-character prefix (``side`` 0) or suffix (``side`` 1)."""
    lengths = lines.lengths[line_ids, None]
    positions = np.arange(width)
    char_offsets = np.where(
        positions < lengths, lengths - 1 - positions if side else positions, lengths
    )
    hashes = mix64(
        lines.points[lines.starts[line_ids, None] + char_offsets].astype(np.uint64)
    )
    variants = list(combinations(range(width), max(width - num_deletions, 0)))
    coefficients = np.zeros((len(variants), width), np.uint64)
    np.put_along_axis(
        coefficients,
        np.array(variants, np.int64),
        generate_salts(len(variants[0])),
        axis=1,
    )
    keys = mix64(hashes @ coefficients.T + np.uint64(2 * num_deletions + side)).ravel()
    return np.repeat(line_ids, len(variants)), keys, np.zeros(len(keys))


def _character_weights(code_points: np.ndarray) -> np.ndarray:
    is_word_char = np.pad(code_points != ord(" "), _SHORT_WORD_LENGTH)
    in_long_word = np.zeros(len(code_points), bool)
    window_in_word = is_word_char[_SHORT_WORD_LENGTH:].copy()
    for shift in range(_SHORT_WORD_LENGTH):
        window_in_word &= is_word_char[shift : shift + len(window_in_word)]
    for shift in range(_SHORT_WORD_LENGTH + 1):
        in_long_word |= window_in_word[shift : shift + len(code_points)]
    return in_long_word.view(np.uint8) + 1


def _pad_circular(
    starts: np.ndarray, cycle_lengths: np.ndarray, pad_width: int, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return line offsets and copies of ``columns`` with each line padded by wrapping around to its start.

    Circular padding gives the ends of a line the same segment coverage as the middle.
    """
    chunk_counts = -(-(cycle_lengths + pad_width) // _PIECE_LENGTH)
    offsets = _PIECE_LENGTH * counts_to_offsets(chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + _PIECE_LENGTH * positions_in_runs(
        chunk_counts
    )
    copies = [
        sliding_window_view(values, _PIECE_LENGTH)[chunk_starts].ravel()
        for values in columns
    ]
    step = cycle_lengths.min(initial=pad_width)
    for copy, pad_offset in product(
        copies if len(cycle_lengths) else (), range(0, pad_width, step)
    ):
        windows = sliding_window_view(
            copy, min(step, pad_width - pad_offset), writeable=True
        )
        windows[offsets[:-1] + pad_offset + cycle_lengths] = windows[
            offsets[:-1] + pad_offset
        ]
    return [offsets, *copies]


def _segment_keys(
    hashes: np.ndarray,
    offsets: np.ndarray,
    cycle_lengths: np.ndarray,
    line_ids: np.ndarray,
) -> KeyBatch:
    """Select each line's smallest distinct segment ``hashes`` as its join keys."""
    run_ids, starts = _least(
        hashes,
        offsets,
        cycle_lengths,
        _MIN_SEGMENTS + cycle_lengths // _CHARACTERS_PER_EXTRA_SEGMENT,
    )
    positions = 2 * (starts - offsets[run_ids]) / cycle_lengths[run_ids] - 1
    return line_ids[run_ids], hashes[starts] >> _LINE_BITS << _LINE_BITS, positions


def _segment_hashes(
    code_points: np.ndarray, weights: np.ndarray, segment_weight: int
) -> np.ndarray:
    """Compute the rolling hash of the shortest segment that reaches ``segment_weight`` from each start position.

    The last ``segment_weight`` positions do not start a segment.
    """
    count = len(code_points) - segment_weight
    running_weights = np.zeros(count, np.uint8)
    sizes = np.full(count, segment_weight // 2, np.uint8)
    for size in range(1, segment_weight):
        running_weights += weights[size - 1 : size - 1 + count]
        if size >= segment_weight // 2:
            sizes += (running_weights < segment_weight).view(np.uint8)
    indices, powers, inverse_powers = _get_hash_powers(
        max(len(code_points), 2 * _CHARACTERS_AT_ONCE)
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    terms = code_points.astype(np.uint64)
    terms *= powers[: len(code_points)]
    np.cumsum(terms, out=prefix_sums[1:])
    stops = sizes.astype(np.intp)
    stops += indices[:count]
    hashes = prefix_sums.take(stops, out=terms[:count], mode="wrap")
    hashes -= prefix_sums[:count]
    hashes *= inverse_powers[:count]
    return mix64(hashes)


def _least(
    hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run id and index of every occurrence of each run's ``k`` smallest distinct hashes.

    Only the first ``counts`` hashes of a run are considered, and only those below a cutoff are sorted. Runs with too
    few hashes below the cutoff are reprocessed without it.
    """
    sample_rates = np.minimum((k + 3.5 * np.sqrt(k)) / counts, 1)
    span_lengths = np.column_stack([counts, np.diff(offsets) - counts]).ravel()
    high_bits = (hashes >> np.uint64(64 - _CUTOFF_BITS)).astype(np.uint16)
    cutoffs = np.outer(sample_rates * 2**_CUTOFF_BITS, (1, 0)).astype(np.uint16)
    candidates = np.flatnonzero(
        high_bits < np.repeat(cutoffs, span_lengths)[: len(hashes)]
    )
    run_ids, indices, distinct_counts = _min_distinct_hashes_at(
        hashes, candidates, offsets, k
    )
    needs_retry = (distinct_counts < k) & (sample_rates < 1)
    if not needs_retry.any():
        return run_ids, indices
    retry_candidates = np.concatenate(
        list(
            map(
                np.arange,
                offsets[:-1][needs_retry],
                (offsets[:-1] + counts)[needs_retry],
            )
        )
    )
    is_complete, (retry_run_ids, retry_indices, _) = ~needs_retry[
        run_ids
    ], _min_distinct_hashes_at(hashes, retry_candidates, offsets, k)
    return np.append(run_ids[is_complete], retry_run_ids), np.append(
        indices[is_complete], retry_indices
    )


def _min_distinct_hashes_at(
    hashes: np.ndarray, indices: np.ndarray, offsets: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each run's ``k`` smallest distinct hashes among those at the sorted ``indices``.

    Return the run id and index of every occurrence, and each run's number of distinct hashes at ``indices``.
    """
    run_offsets = indices.searchsorted(offsets)
    run_ids = np.arange(len(k)).repeat(run_offsets[1:] - run_offsets[:-1])
    sorted_keys, order = sort_with_indices(
        run_ids.view(np.uint64) << _HASH_BITS | hashes[indices] >> _LINE_BITS
    )
    key_starts = np.append(np.flatnonzero(run_start_mask(sorted_keys)), len(indices))
    key_offsets = key_starts.searchsorted(run_offsets)
    selected = np.flatnonzero(
        np.arange(len(indices))
        < key_starts[np.minimum(key_offsets[:-1] + k, key_offsets[1:])][run_ids]
    )
    return (
        run_ids[selected],
        indices[order[selected]],
        key_offsets[1:] - key_offsets[:-1],
    )


@lru_cache(maxsize=1)
def _get_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return ``arange(count)`` and the first ``count`` powers of the hash base and of its modular inverse."""
    powers = (
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return np.arange(count), *powers
