"""Test the lower bounds that prune candidate line pairs against exact edit distance. All lines are synthetic."""

import cProfile
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import random_text
from ticketlake.llm import line_dedup, line_sketches, linking
from ticketlake.llm.edit_distance import levenshtein
from ticketlake.llm.line_keys import LineCodePoints


def shortlist_pairs(lines, left_indices, right_indices, threshold=Fraction(17, 20)):
    return line_sketches.LineSketches(
        LineCodePoints.of(pa.array(lines)), threshold
    ).shortlist(left_indices, right_indices)


def make_adversarial_copies(line, num_edits):
    """Yield copies that use up to ``num_edits`` edits to maximise the positional shift or the number of changed n-grams."""
    yield from (line[num_edits:], line[: len(line) - num_edits])
    yield from (
        line[num_edits // 2 :] + "#" * (num_edits // 2),
        "#" * (num_edits // 2) + line[: len(line) - num_edits // 2],
    )
    edit_positions = {i * len(line) // num_edits for i in range(num_edits)}
    for replacement in ("#", ""):
        yield "".join(
            replacement if i in edit_positions else character
            for i, character in enumerate(line)
        )


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(3, 5), Fraction(19, 20), Fraction(1)]
)
@pytest.mark.parametrize(
    "letters",
    [range(97, 99), range(97, 123), range(0x4E00, 0x5600), range(0x20000, 0x20400)],
)
def test_shortlist_has_no_false_negatives(monkeypatch, threshold, letters):
    monkeypatch.setattr(line_sketches, "_WORTH_SCREENING", 0)
    rng, lines = random.Random(0), []
    for length in (
        *range(1, 140),
        *(
            (1 << exponent) + offset
            for exponent in range(8, 14)
            for offset in (-1, 0, 1, 150)
        ),
    ):
        line = "".join(map(chr, rng.choices(letters, k=length)))
        for copy in make_adversarial_copies(line, int(length * (1 - threshold))):
            lines += rng.sample([line, copy], 2)
    left_indices = np.arange(0, len(lines), 2)
    assert len(
        shortlist_pairs(lines, left_indices, left_indices + 1, threshold)
    ) == len(left_indices)


def test_shortlist_prunes_lines_repeating_different_words():
    lines = [
        (f"{word} " * 999)[:3000]
        for word in ("stream", "streak", "master", "upward", "tamers")
    ]
    left_indices, right_indices = np.triu_indices(len(lines), 1)
    similar_pairs = [
        i
        for i in range(len(left_indices))
        if levenshtein(lines[left_indices[i]], lines[right_indices[i]]) <= 450
    ]
    assert (
        shortlist_pairs(lines, left_indices, right_indices).tolist()
        == similar_pairs
        == [0]
    )


def test_function_calls_per_line_are_bounded_when_lines_share_only_a_phrase():
    lines = pa.array(
        [
            f"{random_text(30, n)[:50]} as everyone knows {random_text(30, -n)[-50:]}"
            for n in range(1, 801)
        ]
    )
    labels = np.arange(len(lines))
    all_rows_mask = np.ones(len(lines), bool)
    comparator = line_dedup._LineComparator(line_dedup.LineSimilarity(), lines)
    with cProfile.Profile() as profile:
        roots = linking._connect_in_bulk(
            comparator, np.array([0, len(lines)]), labels, all_rows_mask, all_rows_mask
        )
    assert (roots == labels).all() and sum(
        entry.callcount for entry in profile.getstats()
    ) < 9 * len(lines)
