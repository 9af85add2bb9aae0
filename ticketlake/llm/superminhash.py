"""Vectorised SuperMinHash signatures (Ertl, "SuperMinHash: A New Minwise Hashing Algorithm", 2017).

Each element generates a permutation of the signature's slots and a value ``rank + U[0, 1)`` for the slot at each rank;
each slot keeps its minimum value. Since an element ranks only one slot first, the slots are negatively correlated and
estimate the Jaccard similarity with lower variance than independent hashes.
"""

from __future__ import annotations

import numpy as np

from ticketlake.llm.batches import (
    mix64,
    positions_in_runs,
    generate_salts,
    slice_by_weight,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_ELEMENTS_PER_BATCH = 1 << 14


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a row of ``num_slots`` values for each set ``elements[offsets[i]:offsets[i + 1]]`` of 64-bit hashes.

    A value holds the rank in its upper 32 bits and the uniform draw in its lower 32 bits. A set terminates early once
    all its slots are filled, since later ranks cannot lower them, so a large set needs only one draw per element.
    """
    sizes = np.diff(offsets)
    signatures = np.full((len(sizes), num_slots), _EMPTY_SLOT)
    first_slots, values = _draw_slot_and_value(elements, 0, num_slots)
    np.minimum.at(
        signatures.reshape(-1),
        np.repeat(np.arange(len(sizes)) * num_slots, sizes) + first_slots,
        values,
    )

    # Batch sets of similar size together, since they need about the same number of ranks.
    unfilled = np.flatnonzero((sizes > 0) & (signatures.max(axis=1) == _EMPTY_SLOT))
    unfilled = unfilled[np.argsort(sizes[unfilled])]
    for start, stop in slice_by_weight(sizes[unfilled], _ELEMENTS_PER_BATCH):
        batch = unfilled[start:stop]
        indices = np.repeat(offsets[batch], sizes[batch]) + positions_in_runs(
            sizes[batch]
        )
        signatures[batch] = _fill_signatures(
            signatures[batch], sizes[batch], elements[indices], first_slots[indices]
        )
    return signatures


def _draw_slot_and_value(
    seeds: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive an index in ``rank .. num_slots - 1`` and a value for that rank from each seed."""
    indices = ((seeds >> _HALF_BITS) * np.uint64(num_slots - rank)) >> _HALF_BITS
    return indices.view(np.int64) + rank, (seeds & _LOW_HALF_MASK) | (
        np.uint64(rank) << _HALF_BITS
    )


def _fill_signatures(
    signatures: np.ndarray,
    sizes: np.ndarray,
    elements: np.ndarray,
    first_slots: np.ndarray,
) -> np.ndarray:
    """Continue each element's Fisher-Yates shuffle of the slots, one rank at a time, until ``signatures`` are full."""
    num_slots = signatures.shape[1]
    set_indices = np.repeat(np.arange(len(signatures)), sizes)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * num_slots
    permutations[perm_offsets + first_slots] = 0
    for rank, salt in enumerate(generate_salts(num_slots - 1), start=1):
        swap_indices, values = _draw_slot_and_value(
            mix64(elements + salt), rank, num_slots
        )
        swap_indices += perm_offsets
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + permutations[swap_indices],
            values,
        )
        permutations[swap_indices] = permutations[perm_offsets + rank]
        active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]
        if not active.any():
            break
        if not active.all():
            elements = elements[active]
            set_indices = set_indices[active]
            perm_offsets = perm_offsets[active]
    return signatures
