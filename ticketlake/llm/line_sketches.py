"""Vectorized pruning of line pairs using lower bounds on their edit distance.

An edit only affects the q-grams that overlap it (Ukkonen, TCS 1992). Measured from the middle of the line, the other
q-grams shift by at most half the number of edits, since both ends of the lines must align. Each line is therefore
centred on a sequence of zones, and its *sketch* has one bit per (zone, q-gram hash). Each non-overlapping q-gram that
is missing from all reachable zones of the other line requires a separate edit.

Bitmaps give a weak bound for repetitive lines, so the remaining pairs are also compared by character and bigram
counts. Hash collisions can only lower either bound, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ticketlake.llm.batches import generate_salts
from ticketlake.llm.line_keys import LineCodePoints

# Each entry is (max span, q-gram size, zone count, bits per zone for each character of the span).
# Longer lines use larger q-grams because they share more short ones by chance.
_SKETCH_SHAPES = (
    (512, 3, 13, 2),
    (1024, 4, 13, 2),
    (4096, 4, 26, 2),
    (np.inf, 5, 26, 2),
)
_SHORTEST_SPAN, _MOST_ZONE_BITS = 64, 1 << 16
# Bigram hashing: bucket counts for the first and second character, and the hash multiplier for the second.
_CLASSES, _NEXT_CLASSES, _SCRAMBLE = 32, 8, 157
# Prefiltering pays off once a line's candidates total at least this many characters.
_WORTH_SCREENING = 3000
# The count filter is cheaper than edit distance above the first length, and cheaper than sketches above the second.
_WORTH_COUNTING, _COUNTED_FIRST = 128, 1024
_BATCH_BYTES = 1 << 18


class LineSketches:
    """Sketches of ``lines``. A pair is compared at its longer line's *span*: the length rounded up to a power of two."""

    def __init__(self, lines: LineCodePoints, threshold: Fraction) -> None:
        self.lines = lines
        self.threshold = threshold
        self.by_span = {}
        self.edits = _max_edit_distance(lines.lengths, threshold)
        self.crowded = np.zeros(len(lines.lengths), bool)
        self.scales = np.frexp(np.maximum(lines.lengths, _SHORTEST_SPAN) - 1)[1].astype(
            np.uint8
        )
        code_points = lines.points.astype(np.uint8, copy=False)
        next_buckets = code_points[1:] * _SCRAMBLE // (256 // _NEXT_CLASSES)
        self.couples = next_buckets * _CLASSES + (code_points[:-1] & (_CLASSES - 1))
        padding = 1 << int(self.scales.max(initial=0))
        self.padded = LineCodePoints(
            np.pad(lines.points, padding), lines.starts + padding, lines.lengths
        )

    def shortlist(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that may be within the maximum edit distance (``edits``) of their longer line."""
        length_diff = self.lines.lengths[left] - self.lines.lengths[right]
        pairs = np.flatnonzero(
            abs(length_diff) <= np.maximum(self.edits[left], self.edits[right])
        )
        left = left[pairs]
        right = right[pairs]
        is_candidate = np.ones(len(pairs), bool)
        self.crowded[
            np.bincount(left, minlength=len(self.edits)) * self.lines.lengths
            >= _WORTH_SCREENING
        ] = True
        to_check = np.flatnonzero(self.crowded[left])
        left, right = left[to_check], right[to_check]
        self.crowded[right] = True
        longer = left + (right - left) * (length_diff[pairs[to_check]] < 0)
        is_candidate[to_check] = self._within_bounds(longer, left + right - longer)
        return pairs[is_candidate]

    def _within_bounds(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        lengths = self.lines.lengths[longer]
        max_edits = self.edits[longer]
        scales = self.scales[longer]
        is_candidate = np.ones(len(longer), bool)

        def prune(
            mask: np.ndarray,
            lower_bound: Callable[[np.ndarray, np.ndarray], np.ndarray],
        ) -> None:
            if len(selected := np.flatnonzero(is_candidate & mask)):
                is_candidate[selected] = (
                    lower_bound(longer[selected], shorter[selected])
                    <= max_edits[selected]
                )

        prune(lengths > _COUNTED_FIRST, self._fewest_by_counts)
        for scale in np.flatnonzero(np.bincount(scales[is_candidate])).tolist():
            prune(scales == scale, self._at(1 << scale).fewest_edits)
        prune(
            (lengths > _WORTH_COUNTING) & (lengths <= _COUNTED_FIRST),
            self._fewest_by_counts,
        )
        return is_candidate

    def _at(self, span: int) -> _SpanBitmaps:
        if span not in self.by_span:
            self.by_span[span] = _SpanBitmaps(self.padded, span, self.threshold)
        return self.by_span[span]

    def _fewest_by_counts(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Lower-bound the edit distance: an edit removes at most one character and two bigrams from the longer line."""
        line_ids, inverse = np.unique([longer, shorter], return_inverse=True)
        (longer, shorter), starts = (
            inverse.reshape(2, -1),
            self.lines.starts[line_ids].tolist(),
        )
        bigrams = np.empty((len(line_ids), _NEXT_CLASSES * _CLASSES), np.int32)
        min_edits = np.empty(len(longer), np.int64)
        for row, start, length in zip(
            bigrams, starts, self.lines.lengths[line_ids].tolist(), strict=True
        ):
            row[:] = np.bincount(
                self.couples[start : start + length], minlength=len(row)
            )
        unigrams = bigrams.reshape(-1, _NEXT_CLASSES, _CLASSES).sum(
            axis=1, dtype=np.int32
        )
        for batch in _batch_slices(len(longer), bigrams.itemsize * bigrams.shape[1]):
            char_excess, bigram_excess = (
                _count_excess(hist[longer[batch]], hist[shorter[batch]])
                for hist in (unigrams, bigrams)
            )
            min_edits[batch] = np.maximum(char_excess, (bigram_excess + 1) // 2)
        return min_edits


class _SpanBitmaps:
    """Lazily built bitmaps of each line's ``disjoint`` q-grams and of those absent from nearby zones (``lacking``)."""

    def __init__(self, lines: LineCodePoints, span: int, threshold: Fraction) -> None:
        gram_size, self.zones, bits_per_char = next(
            shape for max_span, *shape in _SKETCH_SHAPES if span <= max_span
        )
        self.lines, self.width, self.bits = (
            lines,
            -(-span // self.zones),
            min(bits_per_char * span, _MOST_ZONE_BITS),
        )
        self.factors = generate_salts(gram_size).astype(np.uint16)
        self.counter = np.min_scalar_type(span // gram_size)
        max_match_lengths = np.minimum(
            lines.lengths * threshold.denominator // threshold.numerator, span
        )
        self.reach = -(
            -_max_edit_distance(max_match_lengths, threshold) // (2 * self.width)
        )
        max_rows = np.count_nonzero(
            (lines.lengths <= span)
            & ((max_match_lengths > span // 2) | (span == _SHORTEST_SPAN))
        )
        self.disjoint, self.lacking = (
            np.empty((max_rows, self.zones * self.bits // 64), np.uint64)
            for _ in range(2)
        )
        self.rows = np.full(len(max_match_lengths), -1)
        self.filled = 0

    def fewest_edits(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        needed = np.zeros(len(self.rows), bool)
        needed[longer] = needed[shorter] = True
        if len(uncached := np.flatnonzero(needed & (self.rows < 0))):
            self._add(uncached)
        longer, shorter, min_edits = (
            self.rows[longer],
            self.rows[shorter],
            np.empty(len(longer), np.int64),
        )
        for batch in _batch_slices(len(longer), self.disjoint[0].nbytes):
            bits = self.disjoint.take(longer[batch], axis=0)
            bits &= self.lacking.take(shorter[batch], axis=0)
            min_edits[batch] = np.bitwise_count(bits).sum(axis=1, dtype=self.counter)
        return min_edits

    def _add(self, line_ids: np.ndarray) -> None:
        rows = slice(self.filled, self.filled + len(line_ids))
        self.rows[line_ids], self.filled = np.arange(rows.start, rows.stop), rows.stop
        for batch, disjoint_grams, all_grams in self._sketches(line_ids):
            nearby_grams = all_grams.copy()
            reach = self.reach[line_ids[batch]]
            for shift in range(1, reach.max() + 1):
                in_range = reach >= shift if reach.min() < shift else slice(None)
                nearby_grams[in_range, shift:] |= all_grams[in_range, :-shift]
                nearby_grams[in_range, :-shift] |= all_grams[in_range, shift:]
            self.disjoint[rows][batch] = disjoint_grams.reshape(len(nearby_grams), -1)
            np.invert(
                nearby_grams.reshape(len(nearby_grams), -1),
                out=self.lacking[rows][batch],
            )

    def _sketches(
        self, line_ids: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield batch slices of ``line_ids`` with bitmaps of disjoint and of all q-grams, indexed by line and zone."""
        size = self.zones * self.width
        gram_size = len(self.factors)
        lengths = self.lines.lengths[line_ids]
        margins = size // 2 - lengths // 2
        gram_counts = np.maximum(lengths - gram_size + 1, 0)
        run_lengths = np.column_stack(
            [margins, gram_counts, size - margins - gram_counts]
        ).ravel()
        gram_mask = np.repeat(
            np.tile([False, True, False], len(line_ids)), run_lengths
        ).reshape(-1, size)
        windows = sliding_window_view(self.lines.points, size)
        window_starts = self.lines.starts[line_ids] - margins
        batches = _batch_slices(len(line_ids), self.zones * self.bits // 2)
        zone_starts = np.repeat(
            np.arange(len(line_ids[batches[0]]) * self.zones, dtype=np.int32)
            * self.bits,
            self.width,
        )
        for batch in batches:
            code_points = (
                windows[window_starts[batch]].ravel().astype(np.uint16, copy=False)
            )
            valid = gram_mask[batch].ravel()
            hashes = code_points * self.factors[0]
            for shift in range(1, gram_size):
                hashes[:-shift] += code_points[shift:] * self.factors[shift]
            bit_indices = zone_starts[: len(code_points)] + hashes // (
                _MOST_ZONE_BITS // self.bits
            )
            bitmap, packed = (
                np.zeros(len(code_points) // self.width * self.bits, bool),
                [],
            )
            for stride in (gram_size, 1):
                bitmap[bit_indices[::stride][valid[::stride]].astype(np.intp)] = True
                packed.append(np.packbits(bitmap, bitorder="little").view(np.uint64))
            yield batch, *(
                words.reshape(-1, self.zones, self.bits // 64) for words in packed
            )


def _max_edit_distance(lengths: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        lengths * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def _count_excess(counts: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    """Sum the positive differences ``counts - other_counts`` for each row."""
    return (counts - np.minimum(counts, other_counts)).sum(axis=1, dtype=np.int32)


def _batch_slices(count: int, row_bytes: int) -> list[slice]:
    """Split ``count`` rows into batches that fit in the CPU cache."""
    batch_size = max(_BATCH_BYTES // row_bytes, 1)
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]
