"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

import struct
from collections import Counter
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    replace_random_words,
)
from tests.support.compare import collect_dicts
from ticketlake.llm import fingerprints, queries
from ticketlake.llm.fingerprints import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprints,
)
from ticketlake.session import create_local_df


def spark_xxhash64(*parts):
    """Reproduce Spark's ``xxhash64``, which seeds each argument's hash with the previous hash."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(
            struct.pack("<q", part) if isinstance(part, int) else part, state
        )
    return state


def reference_fingerprint(tokens, sketch):
    """Compute the fingerprint by sorting all k-mers for every slot."""
    occurrences, kmers = Counter(), []
    for i in range(max(len(tokens) - sketch.k + 1, 1)):
        kmer = (
            spark_xxhash64(*(token.encode() for token in tokens[i : i + sketch.k]))
            >> 29
        )
        kmers.append(spark_xxhash64(kmer, struct.pack("<i", occurrences[kmer])) >> 29)
        occurrences[kmer] += 1

    def hash_slot(slot):
        in_slot = [kmer >> 35 - sketch.slot_bits == slot for kmer in kmers]
        ranks = [
            (0, kmer) if in_slot[i] else (1, spark_xxhash64(kmer, slot) >> 29)
            for i, kmer in enumerate(kmers)
        ]
        selected_indices = sorted(
            sorted(range(len(kmers)), key=ranks.__getitem__)[: sketch.tuple_size]
        )
        return (
            f"{spark_xxhash64(*(kmers[i] for i in selected_indices), slot) >> 32:08x}"
        )

    return "".join(map(hash_slot, range(1 << sketch.slot_bits)))


def compute_similarities(spark, pairs, sketch=OrderMinHash()):
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(sketch.fingerprint(col(name)).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    ("sketch", "tokens_of"),
    [
        (OrderMinHash(), str.split),
        (OrderMinHash(4, 3, 3, fingerprints.CHARACTER_PATTERN), list),
    ],
)
def test_fingerprints_match_reference(spark, sketch, tokens_of):
    texts = [
        None,
        "",
        " \n",
        "one",
        "é 😀",
        "la " * 300,
        *(random_text(num_words, 0) for num_words in (3, 40, 40, 2_000)),
    ]
    rows = collect_dicts(
        with_fingerprints(
            with_conflicting_columns(make_documents(spark, texts)), sketch=sketch
        )
    )
    assert [row["fingerprint"] for row in rows] == [
        reference_fingerprint(tokens_of(text or ""), sketch) for text in texts
    ]
    assert conflicting_columns_preserved(rows)


def test_similarity_decreases_with_edit_count(spark):
    edit_counts = (0, 4, 20, 60, 400)
    texts = [random_text(400, seed) for seed in range(10)]
    similarities = compute_similarities(
        spark,
        [
            (text, replace_random_words(text, num_edits, 1))
            for num_edits in edit_counts
            for text in texts
        ],
    )
    means = [
        mean(similarities[start : start + len(texts)])
        for start in range(0, len(similarities), len(texts))
    ]
    assert 1 == means[0] > means[1] > 0.85 > means[2] > means[3] > means[4] == 0


def test_order_and_repetition_affect_similarity_of_equal_token_sets(spark):
    first = random_text(300, 0)
    second = random_text(300, 1)
    pairs = [
        (f"{first} {second}", f"{second} {first}"),
        (first, f"{first} {first} {first}"),
    ]
    reordered_score, repeated_score = compute_similarities(
        spark, pairs, OrderMinHash(slot_bits=8)
    )
    assert reordered_score == pytest.approx(
        0.5, abs=0.12
    ) and repeated_score == pytest.approx(1 / 9, abs=0.08)


def test_handles_unspaced_scripts_and_long_repetitive_texts(spark):
    unspaced = "".join(chr(0x4E00 + n * 7 % 2_000) for n in range(500))
    long_text = "again " * 60_000
    assert (
        min(
            compute_similarities(
                spark,
                [
                    (unspaced, unspaced[:250] + unspaced[251:]),
                    (long_text, long_text + "end"),
                ],
            )
        )
        > 0.9
    )


def test_avoids_python_udfs_and_handles_empty_input(spark, sample_dir):
    assert not uses_python_udf(
        with_fingerprints(queries.read_documents(spark, sample_dir))
    )
    assert with_fingerprints(make_documents(spark, [])).count() == 0
