"""Test batched edit distance checks against pairwise Levenshtein distance. All strings are synthetic."""

import random
from functools import partial

import numpy as np
import pyarrow as pa

from tests.llm.corpus import random_text, replace_random_words
from ticketlake.llm import edit_distance, line_dedup, linking
from ticketlake.llm.line_keys import LineCodePoints


def test_pairs_within_edits_is_exact_at_limit_across_lengths():
    rng, texts = random.Random(0), []
    for length in (
        *(0, 1, 5, 31, 32, 33, 64, 65, 130, 700) * 40,
        4000,
        6000,
        6000,
        9000,
    ):
        line = edited = "".join(rng.choices("abé😀"[: rng.randint(2, 4)], k=length))
        for _ in range(rng.choice([0, 1, 3, 10, 40, 100]) + length // 1000 * 100):
            pos = rng.randint(0, len(edited))
            edited = (
                edited[:pos]
                + rng.choice(["", "a", "q", "abababab"])
                + edited[pos + rng.choice([0, 1, 1, 9]) :]
            )
        texts += [line, edited]
    left_indices = np.arange(0, len(texts), 2)
    distances = np.array(
        [edit_distance.levenshtein(texts[i], texts[i + 1]) for i in left_indices]
    )
    within_limits = partial(
        edit_distance.pairs_within_edits,
        LineCodePoints.of(pa.array(texts)),
        left_indices,
        left_indices + 1,
    )
    assert (
        within_limits(distances).all()
        and within_limits(distances + 7).all()
        and not within_limits(distances - 1).any()
    )


def test_near_duplicate_blocks_use_one_batch_with_one_pair_per_duplicate(monkeypatch):
    batch_sizes = []

    def spy_pairs_within_edits(lines, left_indices, right_indices, limits):
        batch_sizes.append(len(left_indices))
        return edit_distance.pairs_within_edits(
            lines, left_indices, right_indices, limits
        )

    monkeypatch.setattr(line_dedup, "pairs_within_edits", spy_pairs_within_edits)
    labels = np.arange(600)
    all_rows_mask = np.ones(600, bool)
    lines = pa.array(
        [replace_random_words(random_text(60, n // 100), 2, n) for n in range(600)]
    )
    comparator = line_dedup._LineComparator(line_dedup.LineSimilarity(), lines)
    roots = linking._connect_in_bulk(
        comparator, np.arange(0, 601, 100), labels, all_rows_mask, all_rows_mask
    )
    assert (roots == labels // 100 * 100).all() and [
        size for size in batch_sizes if size
    ] == [594]


def test_pairs_within_edits_is_exact_at_limit_for_many_wide_bands():
    rng, texts = random.Random(1), []
    for _ in range(300):
        line = "".join(
            rng.choice("abc") * rng.choice([1, 1, 1, 2, 150]) for _ in range(30)
        )
        split_pos = rng.randrange(len(line))
        num_edits = rng.randrange(400)
        texts += [
            line,
            "q"
            + line[num_edits:split_pos]
            + "".join(rng.choices("aq", k=num_edits))
            + line[split_pos:]
            + "q",
        ]
    left_indices = np.arange(0, len(texts), 2)
    distances = np.array(
        [edit_distance.levenshtein(texts[i], texts[i + 1]) for i in left_indices]
    )
    within_limits = partial(
        edit_distance.pairs_within_edits,
        LineCodePoints.of(pa.array(texts)),
        left_indices,
        left_indices + 1,
    )
    assert within_limits(distances).all() and not within_limits(distances - 1).any()
