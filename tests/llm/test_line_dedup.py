"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    brute_force_components,
    make_documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
    replace_random_words,
)
from tests.support.compare import collect_dicts, table, collect_sorted_tuples
from ticketlake.llm import line_buckets, line_dedup, linking, lookups, queries
from ticketlake.llm.batches import hash_strings, mix64, generate_salts
from ticketlake.llm.edit_distance import levenshtein, within_edits
from ticketlake.session import setting

DEFAULT_SIMILARITY = line_dedup.LineSimilarity()


def reference_levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def reference_simhash_blocks(line):
    """Compute SimHash blocks bit by bit. ``line`` must already be normalised."""
    words = sorted(set(line.split()))
    block_bits = DEFAULT_SIMILARITY.block_bits
    blocks = set()
    features = [
        (
            seed % DEFAULT_SIMILARITY.classes,
            min(len(word), 8),
            "".join(
                f"{byte:08b}" for byte in mix64(seed + generate_salts(4)).tobytes()
            ),
        )
        for word, seed in zip(words, hash_strings(pa.array(words)), strict=True)
    ]
    for block, class_pair in enumerate(
        combinations(range(DEFAULT_SIMILARITY.classes), 2)
    ):
        block_features = [feature for feature in features if feature[0] in class_pair]
        block_features = (
            block_features
            if sum(weight for _, weight, _ in block_features) >= 16
            else features
        )
        bits = range(block * block_bits, (block + 1) * block_bits)
        weighted_sums = [
            sum(
                weight if signs[bit] == "1" else -weight
                for _, weight, signs in block_features
            )
            for bit in bits
        ]
        blocks.add((block, *(total > 0 for total in weighted_sums)))
    return blocks


def add_typos(line, num_edits, rng):
    """Apply ``num_edits`` random insertions, deletions or substitutions to ``line``."""
    for _ in range(num_edits):
        pos, (num_inserted, num_deleted) = rng.randrange(len(line)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        line = (
            line[:pos] + rng.choice("abcdef") * num_inserted + line[pos + num_deleted :]
        )
    return " ".join(line.split())


@cache
def trigrams(line):
    return {line[i : i + 3] for i in range(len(line) - 2)}


def is_similar(a, b):
    """Check similarity by edit distance. An edit changes at most three trigrams, so unrelated lines are rejected early."""
    limit = 15 * max(len(a), len(b)) // 100
    return len(trigrams(a) - trigrams(b)) <= 3 * limit and levenshtein(a, b) <= limit


def assert_only_dissimilar_copies_kept(spark, lines, copies):
    dissimilar_copies = [
        copy
        for line, copy in zip(lines, copies, strict=True)
        if not is_similar(line, copy)
    ]
    assert len(dissimilar_copies) < len(copies) / 2
    actual = run_line_dedup(spark, ["\n".join(lines), "\n".join(copies)])
    assert [text.splitlines() for _, text in actual] == [lines, dissimilar_copies]


def run_line_dedup(spark, texts, ids=None, **options):
    return collect_sorted_tuples(
        line_dedup.dedup_lines(make_documents(spark, texts, ids), **options).select(
            "doc_id", "text"
        )
    )


@given(st.text("abé", max_size=90), st.text("abé", max_size=90))
def test_bit_parallel_levenshtein_matches_reference(a, b):
    distance = reference_levenshtein(a, b)
    assert (
        levenshtein(a, b) == distance
        and within_edits(a, b, distance)
        and not within_edits(a, b, distance - 1)
    )


@pytest.mark.parametrize("edits", [1, 10, 60])
def test_within_edits_is_exact_at_limit_for_long_lines(edits):
    a = random_text(150, 0)
    b = replace_random_words(a, edits, 1)[40:]
    assert within_edits(a, b, levenshtein(a, b)) and not within_edits(
        a, b, levenshtein(a, b) - 1
    )


def test_keeps_first_occurrence_ignoring_case_punctuation_and_digits(spark):
    texts = [
        "Posted on 12 May 2021.\nFirst story\n\n---",
        "---\nposted  on 30 MAY 2024\r\nOther tale\n\nOther tale!",
    ]
    assert run_line_dedup(spark, texts) == [(0, texts[0]), (1, "---\nOther tale\n")]
    digit_sensitive_rows = run_line_dedup(
        spark,
        texts,
        similarity=line_dedup.LineSimilarity(threshold=0.95, fold_digits=False),
    )
    assert "2024" in digit_sensitive_rows[1][1]


def test_removes_all_copies_with_one_word_replaced(spark):
    lines = [random_text(40, seed) for seed in range(300)]
    texts = [
        "\n".join(lines),
        "\n".join(
            replace_random_words(line, 1, seed) for seed, line in enumerate(lines)
        ),
    ]
    assert run_line_dedup(spark, texts) == [(0, texts[0]), (1, "")]


def test_simhashes_match_reference():
    lines = [random_text(num_words, num_words) for num_words in range(1, 60)]
    words = line_dedup.tokenize_lines(pa.array(lines))
    for line, simhash in zip(
        lines,
        line_dedup.compute_simhashes(
            words, hash_strings(words.vocabulary), DEFAULT_SIMILARITY
        ),
        strict=True,
    ):
        blocks = np.unpackbits(simhash).reshape(DEFAULT_SIMILARITY.blocks, -1).tolist()
        assert {
            (i, *bits) for i, bits in enumerate(blocks)
        } == reference_simhash_blocks(line)


def test_detects_word_replacements_up_to_threshold_across_lengths(spark):
    cases = [
        (num_words, percent)
        for num_words in (8, 15, 25, 50, 130, 400)
        for percent in (3, 6, 10, 13, 16)
    ] * 10
    lines = [random_text(num_words, seed) for seed, (num_words, _) in enumerate(cases)]
    copies = [
        replace_random_words(lines[n], max(num_words * percent // 100, 1), n)
        for n, (num_words, percent) in enumerate(cases)
    ]
    assert_only_dissimilar_copies_kept(spark, lines, copies)


def test_deduplicates_short_lines_regardless_of_edit_position(spark):
    rng = random.Random(0)
    lines = [random_text(12, seed)[: 7 + seed % 28].strip() for seed in range(1400)]
    copies = [add_typos(line, len(line) * 16 // 100, rng) for line in lines]
    assert_only_dissimilar_copies_kept(spark, lines, copies)


def test_verifies_fingerprint_matches_by_edit_distance(spark):
    words = random_text(30, 0).split()
    texts = [
        " ".join(words),
        " ".join(words[::-1]),
        " ".join([words[1], words[0], *words[2:]]),
    ]
    assert run_line_dedup(spark, texts) == [(0, texts[0]), (1, texts[1]), (2, "")]


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_clusters_match_brute_force_across_blocks(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    lines = [
        replace_random_words(random_text(60, n % 3), n % 4, n) for n in range(240)
    ] + [random_text(8, -n) for n in range(3, 33)]
    roots = brute_force_components(
        len(lines), lambda a, b: is_similar(lines[a], lines[b])
    )
    starts = range(0, len(lines), 9)
    assert len(set(roots)) < len(set(lines)) - 60
    expected = [
        "\n".join(lines[n] for n in range(start, start + 9) if roots[n] == n)
        for start in starts
    ]
    texts = ["\n".join(lines[start : start + 9]) for start in starts]
    assert run_line_dedup(spark, texts, block_bytes=25_000) == list(enumerate(expected))


def test_long_lines_sharing_many_buckets_are_compared_once(spark, monkeypatch):
    line = random_text(3000, 0)
    match_count = spark.sparkContext.accumulator(0)
    original_pairs_within_edits = line_dedup.pairs_within_edits
    near_duplicate = replace_random_words(line, 30, 0)
    starts = range(0, len(line), 1000)
    overlapping_lines = [
        random_text(4000, start + 1)[: len(line) - 1000] for start in starts
    ]
    overlapping_lines = [
        filler[:start] + line[start : start + 1000] + filler[start:]
        for start, filler in zip(starts, overlapping_lines, strict=True)
    ]

    def spy_pairs_within_edits(lines, left_indices, right_indices, limits):
        is_match = original_pairs_within_edits(
            lines, left_indices, right_indices, limits
        )
        match_count.add(int(is_match.sum()))
        return is_match

    monkeypatch.setattr(line_dedup, "pairs_within_edits", spy_pairs_within_edits)
    assert (
        run_line_dedup(spark, [line, near_duplicate, *overlapping_lines])
        == list(enumerate([line, "", *overlapping_lines]))
        and match_count.value == 1
    )


def test_partitions_texts_into_blocks_with_one_shuffle(spark, monkeypatch):
    plans = []
    original_component_labels = linking.component_labels
    monkeypatch.setattr(
        linking,
        "component_labels",
        lambda edges_df: plans.append(physical_plan(edges_df))
        or original_component_labels(edges_df),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert run_line_dedup(
            spark, [random_text(40, 0), replace_random_words(random_text(40, 0), 2, 0)]
        ) == [(0, random_text(40, 0)), (1, "")]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


def test_detects_near_duplicates_when_keys_exceed_task_entry_limit(spark, monkeypatch):
    monkeypatch.setattr(line_buckets, "HELD_ENTRIES", 150)
    lines = [
        replace_random_words(random_text(60 + 100 * (n % 3), n % 3), 2, n)
        for n in range(150)
    ]
    assert run_line_dedup(spark, lines, block_bytes=25_000) == list(
        enumerate(lines[:3] + [""] * 147)
    )


def test_normalises_lines_to_single_spaced_lowercase_words():
    lines = [
        "",
        " - ",
        "\tA\u00a0 - b, ",
        "It's 12,5 \u20ac!",
        "\u0130\u00c9e\u0301\x00 \u6f22\u3000\u0663",
        "...",
    ]
    expected = ["", "", "a b", "its 000", "i\u00e9e\u0301 \u6f22 \u0663", ""]
    assert line_dedup.normalise_lines(pa.array(lines)).texts() == expected


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = random_text(60_000, 0)
    repeated_lines = "\n".join(["again and again"] * 50_000)
    assert run_line_dedup(
        spark, [long_line, replace_random_words(long_line, 20, 1), repeated_lines]
    ) == [
        (0, long_line),
        (1, ""),
        (2, "again and again"),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = collect_dicts(
        line_dedup.dedup_lines(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
        )
    )
    assert {row["doc_id"]: row["text"] for row in rows} == dict(
        enumerate(EDGE_CASE_TEXTS)
    )
    assert conflicting_columns_preserved(rows, "removed_lines") and all(
        row["removed_lines"] == [] for row in rows
    )
    duplicate_id_rows = run_line_dedup(
        spark,
        ["shared", "shared\nown", "shared\nown", "own\nlast"],
        ids=[None, 1, 1, 2],
    )
    assert duplicate_id_rows == [(None, "shared"), (1, "own"), (1, "own"), (2, "last")]
    assert run_line_dedup(spark, []) == []


def test_query_deduplicates_sample_lines(spark, sample_dir):
    def extract_lines(rows):
        return [
            line
            for row in rows
            for line in row["text"].split("\n")
            if re.search(r"[^\W_]", line)
        ]

    before = set(extract_lines(table(sample_dir, "documents")))
    after = extract_lines(collect_dicts(queries.deduplicated_lines(spark, sample_dir)))
    assert (
        len(after) == len(set(after))
        and set(after) < before
        and len(after) > 0.9 * len(before)
    )
