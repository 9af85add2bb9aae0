"""Bounded Levenshtein distance checks (insertions, deletions and substitutions).

Bit vectors use Hyyro's notation: ``vp`` and ``vn`` mark positive and negative vertical deltas, ``hp`` positive
horizontal deltas, and ``d0`` zero diagonal deltas.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ticketlake.llm.batches import counts_to_offsets, positions_in_runs, slice_by_weight
from ticketlake.llm.line_keys import LineCodePoints

# For strings longer than this, try a divide-and-conquer upper bound first.
_SPLIT_THRESHOLD = 48
_ANCHOR_LENGTH = 12
_MIN_PIECE_LENGTH = 3
# Number of characters compared at a time when scanning for common prefixes and suffixes.
_STRIDE = 128
# Each band of the distance matrix is stored in words of _WORD_BITS bits.
_WORD_BITS = 32
_WORDS_AT_ONCE = 16384
_WORDS_IN_CACHE = 3000
# Resolved pairs are dropped after each step. Steps cover more columns as fewer words remain.
_WORDS_PER_STEP = 1 << 15
_FEWEST_COLUMNS = 32
_MOST_COLUMNS = 512
# At or above this word count, bands advance faster as an array than as one big integer.
_VECTORIZE_THRESHOLD = 512
# The banded algorithm is quadratic in string length, so longer strings try the ``within_edits`` fast paths first.
_LONG_LINE_LENGTH = 4096
# Padding that lets a band read beyond either end of its strings.
_MARGIN = 2 * _LONG_LINE_LENGTH


def pairs_within_edits(
    lines: LineCodePoints, ones: np.ndarray, others: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate :func:`within_edits` for a batch of pairs of ``lines``, indexed by ``ones`` and ``others``."""
    swapped = lines.lengths[ones] < lines.lengths[others]
    line_idx = np.where(swapped, [others, ones], [ones, others])
    starts = lines.starts[line_idx]
    lengths = lines.lengths[line_idx]
    length_diff = lengths[0] - lengths[1]
    use_band = lengths[0] <= _LONG_LINE_LENGTH
    within_limit = length_diff <= limits
    for i in np.flatnonzero(within_limit & ~use_band):
        within_limit[i] = within_edits(
            lines.text(ones[i]), lines.text(others[i]), int(limits[i])
        )

    # Strip each pair's common prefix and suffix, which do not affect the distance.
    points = np.pad(lines.points, _MARGIN)
    starts = starts + _MARGIN
    prefix_lengths = _common_affix_lengths(points, starts, lengths[1] * use_band, 1)
    starts = starts + prefix_lengths
    lengths = lengths - prefix_lengths
    lengths -= _common_affix_lengths(
        points, starts + lengths - _STRIDE, lengths[1] * use_band, -1
    )
    trimmed_lines = LineCodePoints(points, starts.ravel(), lengths.ravel())

    pending = np.flatnonzero(within_limit & use_band & (lengths[0] > limits))
    pending = pending[np.argsort(limits[pending])]
    for start, stop in slice_by_weight(
        _band_word_counts(limits[pending]), _WORDS_AT_ONCE
    ):
        batch = pending[start:stop]
        within_limit[batch] = _within_bands(
            trimmed_lines, batch, batch + len(limits), limits[batch]
        )
    return within_limit


def _common_affix_lengths(
    points: np.ndarray, starts: np.ndarray, max_lens: np.ndarray, direction: int
) -> np.ndarray:
    """Return each pair's match length, up to ``max_lens``, scanning in ``direction`` from the windows at ``starts``."""
    windows = sliding_window_view(points, _STRIDE)
    matched = np.zeros_like(max_lens)
    active = np.flatnonzero(max_lens)
    while len(active):
        equal = np.equal(*windows[starts[:, active] + direction * matched[active]])
        all_equal = equal.all(axis=1)
        matched[active] += np.where(
            all_equal, _STRIDE, equal[:, ::direction].argmin(axis=1)
        )
        active = active[all_equal & (matched[active] < max_lens[active])]
    return np.minimum(matched, max_lens)


def _band_word_counts(limits: np.ndarray) -> np.ndarray:
    """Return the words per band: ``limit + 1`` diagonals plus a guard bit that stops carries into the next band."""
    return (limits + 1) // _WORD_BITS + 1


def _within_bands(
    lines: LineCodePoints, longer: np.ndarray, shorter: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check pairs against their limits using banded bit-parallel edit distance (Hyyro, Nordic JC 2003).

    Tracks the diagonal that ends in the final distance. Values never decrease along a diagonal, so a pair is
    rejected as soon as it exceeds its limit. ``limits`` must be ascending, which keeps the tracked diagonals at
    least half a word apart and leaves enough bits for their counters.
    """
    num_cols = lines.lengths[shorter]
    word_counts = _band_word_counts(limits)
    distances = lines.lengths[longer] - num_cols
    upper_width = (limits - distances) // 2
    diagonals = upper_width + distances
    pair_idx = np.repeat(np.arange(len(limits)), word_counts)
    bit_offsets = _WORD_BITS * positions_in_runs(word_counts)
    band = np.full(len(pair_idx), (1 << _WORD_BITS) - 1)
    band[counts_to_offsets(word_counts)[1:] - 1] >>= 1
    vn = (1 << np.clip(upper_width[pair_idx] - bit_offsets, 0, _WORD_BITS)) - 1
    state = np.array([band, band ^ vn, vn], "<u4")
    starts = np.array(
        [
            (lines.starts[longer] - upper_width)[pair_idx] + bit_offsets,
            lines.starts[shorter][pair_idx],
        ]
    )

    col = 0
    while (
        active := (distances <= limits) & (distances + num_cols - col > limits)
    ).any():
        word_mask = active[pair_idx]
        pair_idx = pair_idx[word_mask]
        state = state[:, word_mask]
        starts = starts[:, word_mask]
        step = min(
            max(_WORDS_PER_STEP // len(pair_idx), _FEWEST_COLUMNS),
            _MOST_COLUMNS,
            num_cols[active].max() - col,
        )
        followed = (
            _WORD_BITS * counts_to_offsets(word_counts[active])[:-1] + diagonals[active]
        )
        batches = np.array_split(
            starts + col, -(-len(pair_idx) // _WORDS_IN_CACHE), axis=1
        )
        equal_bits = np.hstack(
            [_build_match_masks(lines.points, *batch, step) for batch in batches]
        )
        # Treat columns past the end of a pair as matches, so its distance stays unchanged.
        ending = np.flatnonzero(num_cols[pair_idx] < col + step)
        equal_bits[:, ending] |= -(
            np.arange(col, col + step)[:, None] >= num_cols[pair_idx[ending]]
        ).astype("<u4")
        advance = _advance_array if len(pair_idx) >= _VECTORIZE_THRESHOLD else _advance
        state, d0_counts = advance(state, equal_bits, followed)
        distances[active] += step - d0_counts
        col += step
    return distances <= limits


def _build_match_masks(
    points: np.ndarray, row_starts: np.ndarray, col_starts: np.ndarray, step: int
) -> np.ndarray:
    """Build per-word bitmasks of the rows that match the character in each of the next ``step`` columns."""
    row_chars = np.ascontiguousarray(
        sliding_window_view(points, step + _WORD_BITS - 1)[row_starts].T
    )
    col_chars = np.ascontiguousarray(sliding_window_view(points, step)[col_starts].T)
    mask_bytes = np.zeros((_WORD_BITS // 8, *col_chars.shape), np.uint8)
    for bit in reversed(range(_WORD_BITS)):
        mask_byte = mask_bytes[bit // 8]
        mask_byte += mask_byte
        mask_byte += (row_chars[bit : bit + step] == col_chars).view(np.uint8)
    low, high = mask_bytes[::2] | mask_bytes[1::2].astype(np.uint16) << 8
    return (low | high.astype(np.uint32) << 16).astype("<u4", copy=False)


def _advance(
    state: np.ndarray, equal_bits: np.ndarray, followed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance all bands as one big integer; return the new state and the zero-delta count per ``followed`` bit."""
    (word, bit), mask_words = np.divmod(followed, _WORD_BITS), np.zeros_like(state[0])
    mask_words[word] = 1 << bit
    band, vp, vn, diagonal_mask = (
        int.from_bytes(row.tobytes(), "little") for row in (*state, mask_words)
    )
    d0_counts = 0
    for column in equal_bits:
        eq = int.from_bytes(column.tobytes(), "little")
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band
        hp = vn | (band ^ (d0 | vp))
        d0_shifted = (d0 >> 1) & band
        vp, vn = (d0 & vp) | (band ^ (d0_shifted | hp)), d0_shifted & hp
        d0_counts += d0 & diagonal_mask
    num_bytes = mask_words.nbytes + mask_words.itemsize
    packed = b"".join(
        bits.to_bytes(num_bytes, "little") for bits in (band, vp, vn, d0_counts)
    )
    rows = np.frombuffer(packed, "<u4").reshape(len(state) + 1, -1)
    counter_bits = rows[-1, word + 1].astype(np.int64) << _WORD_BITS | rows[-1, word]
    return rows[:-1, :-1], (counter_bits >> bit) % (1 << _WORD_BITS // 2)


def _advance_array(
    state: np.ndarray, equal_bits: np.ndarray, followed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance all bands like :func:`_advance`, storing the big integer as an array of 64-bit limbs."""
    num_words = state.shape[1]
    table = np.zeros((len(state) + len(equal_bits), num_words + num_words % 2), "<u4")
    np.concatenate([state, equal_bits], out=table[:, :num_words])
    band, vp, vn, *columns = table.view("<u8")
    carries = np.zeros_like(band)
    for d0 in columns:
        total = (d0 & vp) + vp
        overflows = total < vp
        while np.count_nonzero(overflows):
            carries[1:] = overflows[:-1]
            total += carries
            overflows = total < carries
        d0 |= (total ^ vp) | vn
        d0 &= band
        d0_shifted = d0 >> 1
        d0_shifted[:-1] |= d0[1:] << 63
        d0_shifted &= band
        hp = vn | (band ^ (d0 | vp))
        np.bitwise_or(d0 & vp, band ^ (d0_shifted | hp), out=vp)
        np.bitwise_and(d0_shifted, hp, out=vn)
    word, bit = np.divmod(followed, _WORD_BITS)
    d0_bits = table[len(state) :].take(word, axis=1) >> bit.astype(np.uint32) & 1
    return table[: len(state), :num_words], d0_bits.sum(axis=0, dtype=np.uint32).astype(
        np.int64
    )


def within_edits(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``. Long near-duplicates take roughly linear time."""
    a, b = _strip_common_affixes(a, b)
    if max(len(a), len(b)) <= limit or (
        len(a) > _SPLIT_THRESHOLD and _distance_upper_bound(a, b) <= limit
    ):
        return True
    if _exceeds_missing_piece_limit(a, b, limit):
        return False
    if len(a) <= _LONG_LINE_LENGTH:
        return levenshtein(a, b) <= limit
    return _within_band(*sorted((a, b), key=len), limit)


def _within_band(shorter: str, longer: str, limit: int) -> bool:
    """Check a single pair like :func:`_within_bands`, taking match bits from one mask per character."""
    distance = len(longer) - len(shorter)
    upper_width = (limit - distance) // 2
    band = (2 << limit) - 1
    vn = (1 << upper_width) - 1
    diagonal_mask = 1 << (upper_width + distance)
    vp = band ^ vn
    row_chars = np.frombuffer((" " * upper_width + longer).encode("utf-32-le"), "<u4")
    for col in range(0, len(shorter), _MOST_COLUMNS):
        col_chars, window = (
            shorter[col : col + _MOST_COLUMNS],
            row_chars[col : col + _MOST_COLUMNS + limit],
        )
        match_masks = {char: _pack_bits(window == ord(char)) for char in set(col_chars)}
        for shift, char in enumerate(col_chars):
            eq = match_masks[char] >> shift
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band
            hp, d0_shifted = vn | (band ^ (d0 | vp)), d0 >> 1
            vp = (d0 & vp) | (band ^ (d0_shifted | hp))
            vn = d0_shifted & hp
            distance += not d0 & diagonal_mask
        if distance > limit or distance + len(shorter) - col - len(col_chars) <= limit:
            break
    return distance <= limit


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _exceeds_missing_piece_limit(a: str, b: str, limit: int) -> bool:
    """Return whether more than ``limit`` disjoint substrings of ``a`` have no match in ``b`` at a reachable offset.

    Each missing substring requires an edit, so their count is a lower bound on the distance.
    """
    size, length_diff = len(a), len(b) - len(a)
    lookbehind = (limit - length_diff) // 2
    lookahead = (limit + length_diff) // 2
    start = 0
    if abs(length_diff) > limit:
        return True
    for _ in range(limit + 1):
        stop = start + _MIN_PIECE_LENGTH
        pos = start - lookbehind if start > lookbehind else 0
        while (
            stop <= size and (pos := b.find(a[start:stop], pos, stop + lookahead)) >= 0
        ):
            stop += 1
        if stop > size:
            return False
        start = stop
    return True


def _distance_upper_bound(a: str, b: str) -> int:
    """Return an upper bound on the distance by recursively aligning the strings on common substrings."""
    a, b = _strip_common_affixes(a, b)
    if len(a) > _SPLIT_THRESHOLD:
        for split in (len(a) // 2, len(a) // 3, 2 * len(a) // 3):
            if (
                pos := b.find(
                    a[split : split + _ANCHOR_LENGTH], max(0, split - len(a) // 8)
                )
            ) >= 0:
                return _distance_upper_bound(
                    a[:split], b[:pos]
                ) + _distance_upper_bound(a[split:], b[pos:])
    return max(len(a), len(b))


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Remove the common prefix and suffix from both strings, which leaves their distance unchanged."""
    for _ in ("start", "end"):
        prefix_length = bisect_left(
            range(1, len(a) + 1), True, key=partial(_prefixes_differ, a, b)
        )
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b


def _prefixes_differ(a: str, b: str, length: int) -> bool:
    return a[:length] != b[:length]


def levenshtein(a: str, b: str) -> int:
    """Compute the exact distance, encoding each matrix column as bit vectors of its deltas (Myers, JACM 1999)."""
    match_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        match_masks[char] = match_masks.get(char, 0) | 1 << i
    column_mask = (1 << len(a)) - 1
    vp, vn = column_mask, 0
    for char in b:
        eq = match_masks.get(char, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((vp & d0) << 1 | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
    return len(b) + vp.bit_count() - vn.bit_count()
