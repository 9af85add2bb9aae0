"""Test SuperMinHash against a reference implementation, and near-duplicate clustering against brute force."""

import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    brute_force_components,
    make_documents,
    random_text,
    run_duckdb_query,
    with_conflicting_columns,
    replace_random_words,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples
from ticketlake.llm import (
    linking,
    lookups,
    near_dedup,
    queries,
    queries_sql,
    superminhash,
)
from ticketlake.llm.batches import mix64, generate_salts

STRICT_SIMILARITY = near_dedup.SimilarityConfig(shingle_words=3, threshold=0.85)


def reference_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}


def brute_force_clusters(texts):
    shingle_sets = [reference_shingles(text) for text in texts]

    def is_near_duplicate(a, b):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        return intersection_size and 100 * intersection_size >= 85 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        )

    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in enumerate(
            brute_force_components(len(shingle_sets), is_near_duplicate)
        )
    ]


def groups(spark, texts, **options):
    return collect_sorted_tuples(
        near_dedup.find_near_duplicate_groups(
            make_documents(spark, texts), STRICT_SIMILARITY, **options
        )
    )


def reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature by permuting all slots for every element, without early stopping."""
    signature = [1 << 64] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank, seed in enumerate(
            [int(element), *mix64(element + generate_salts(num_slots - 1)).tolist()]
        ):
            swap_index = rank + ((seed >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | seed & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_preserves_signatures():
    offsets = np.cumsum([0, 1, 2, 7, 40, 400, 3])
    elements = np.random.default_rng(0).integers(0, 1 << 64, offsets[-1], np.uint64)
    expected = [
        reference_signature(members, 32)
        for members in np.split(elements, offsets[1:-1])
    ]
    assert superminhash.compute_signatures(elements, offsets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_trials, num_slots = 2_000, 128
    elements = np.random.default_rng(1).integers(
        0, 1 << 64, (num_trials, 40), np.uint64
    )
    offsets = np.arange(num_trials + 1) * 30
    a, b = (
        superminhash.compute_signatures(subset.ravel(), offsets, num_slots)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.25 / num_slots


def test_clusters_match_brute_force_for_chains_ties_and_edge_cases(spark):
    base_text = random_text(200, 0)
    words = random_text(22, 1).split()
    long_text = random_text(400_000, 2)
    chain = [base_text]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 4, step))
    at_threshold = [" ".join(words[:size]) for size in (22, 19, 16)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "Two\nwords",
        "É",
        "é",
        *at_threshold,
        *chain[::-1],
        long_text,
    ]
    texts.append(replace_random_words(long_text, 50, 3))
    assert groups(spark, texts) == brute_force_clusters(texts)


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_large_cluster_with_outliers_matches_brute_force_across_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    base_text = random_text(150, 0)
    variants = [replace_random_words(base_text, 1 + n % 7, n) for n in range(200)]
    texts = [
        *variants[::-1],
        *(replace_random_words(text, 2, -n) for n, text in enumerate(variants)),
        *[base_text] * 200,
    ]
    assert groups(spark, texts, block_bytes=60_000) == brute_force_clusters(texts)


def test_prunes_pages_sharing_a_template_without_pairwise_comparison(
    spark, monkeypatch
):
    template = random_text(180, 0)
    tiled_dfs = []
    original_stray_tiles = linking._stray_tiles
    monkeypatch.setattr(
        linking,
        "_stray_tiles",
        lambda df, size: tiled_dfs.append(df) or original_stray_tiles(df, size),
    )
    texts = [f"{template} {random_text(20, seed)}" for seed in range(1, 300)]
    assert groups(spark, texts, block_bytes=60_000) == brute_force_clusters(texts)
    assert [df.count() for df in tiled_dfs] == [0]


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = run_duckdb_query(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert collect_sorted_tuples(queries.near_duplicates(spark, sample_dir)) == sorted(
        expected
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (random_text(300, seed) for seed in range(4))
    texts = [a, a, replace_random_words(a, 1, 0), b, c, c, d, d, None, None, ""]
    docs_df = make_documents(
        spark, texts, ids=[1, 1, 1, 1, None, 5, None, None, 7, 8, 9]
    )
    rows = collect_dicts(
        near_dedup.drop_near_duplicates(with_conflicting_columns(docs_df))
    )
    assert sorted(row["doc_id"] or 0 for row in rows) == [0, 1, 1, 5, 7, 8, 9]
    assert {b, c, d} < {row["text"] for row in rows} and conflicting_columns_preserved(
        rows
    )
    assert near_dedup.drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_uses_widest_band_within_false_negative_limit():
    assert (STRICT_SIMILARITY.band_width, near_dedup.SimilarityConfig().band_width) == (
        8,
        6,
    )
    with pytest.raises(ValueError):
        near_dedup.SimilarityConfig(threshold=0.01)
