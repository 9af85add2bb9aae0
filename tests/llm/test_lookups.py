"""Test the broadcast, Bloom filter and shuffle lookup strategies against a reference join in Python."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts
from ticketlake.llm import lookups
from ticketlake.llm.frames import text_hash
from ticketlake.llm.lookups import BloomFilter, Lookup, document_keys

LIMITS_BY_STRATEGY = {
    "broadcast": {},
    "filter": {"BROADCAST_BYTES": 0},
    "shuffle": {"BROADCAST_BYTES": 0, "FILTER_BYTES": 0},
}


@pytest.fixture(params=LIMITS_BY_STRATEGY)
def plan(request, monkeypatch):
    for name, limit in LIMITS_BY_STRATEGY[request.param].items():
        monkeypatch.setattr(lookups, name, limit)
    return request.param


def test_every_strategy_matches_reference_join(spark, plan):
    texts = [*EDGE_CASE_TEXTS, *(random_text(5, n % 40) for n in range(200))]
    ids = [None if n % 7 == 0 else n % 80 for n in range(len(texts))]
    docs_df = with_conflicting_columns(make_documents(spark, texts, ids))
    selected_df = docs_df.where("coalesce(doc_id, 0) % 3 = 0 AND n_chars % 2 = 0")
    lookup = Lookup.of(
        selected_df.select(
            "doc_id", text_hash(), col("n_chars").alias("found")
        ).distinct()
    )

    def run_join(how):
        rows = collect_dicts(lookup.join_to(docs_df, document_keys(), how))
        assert (
            conflicting_columns_preserved(rows)
            and list(rows[0])[: len(docs_df.columns)] == docs_df.columns
        )
        return Counter((row["doc_id"], row["text"], row.get("found")) for row in rows)

    matched, unmatched = Counter(), Counter()
    for doc_id, text in zip(ids, texts, strict=True):
        if (doc_id or 0) % 3 == 0 and len(text or "") % 2 == 0:
            matched[doc_id, text, len(text or "")] += 1
        else:
            unmatched[doc_id, text, None] += 1
    assert (
        run_join("inner") == matched
        and run_join("left_anti") == unmatched
        and run_join("left") == matched + unmatched
    )
    assert run_join("left_semi") == Counter(
        (doc_id, text, None) for doc_id, text, _ in matched.elements()
    )


def test_empty_lookup_matches_no_rows(spark, plan):
    assert (
        Lookup.of(spark.range(0)).join_to(spark.range(5), "id", "left_anti").count()
        == 5
    )


def test_broadcasts_lookup_only_when_within_size_limit(spark):
    large_df = spark.range(1 << 30)
    small_df = spark.range(10)
    assert "ShuffledHashJoin" not in (
        broadcast_plan := physical_plan(Lookup.of(small_df).join_to(large_df, "id"))
    )
    assert "BroadcastHashJoin" in broadcast_plan
    shuffle_plan = physical_plan(
        Lookup.of(small_df, lookups.BROADCAST_BYTES).join_to(large_df, "id")
    )
    assert (
        shuffle_plan.index("ShuffledHashJoin")
        < shuffle_plan.index("Exchange hashpartitioning")
        < shuffle_plan.index("LeftSemi")
    )


@pytest.mark.parametrize(("bits_per_key", "most_passing"), [(16, 0.02), (2, 0.55)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, bits_per_key, most_passing
):
    keys_df = spark.range(0, 100_000, 10)
    key = col("id")
    bloom = BloomFilter.of(keys_df, key, 10_000 * bits_per_key)
    candidates_df, rejected_df = bloom.split(spark.range(100_000), key)
    assert (
        candidates_df.where("id % 10 = 0").count() == 10_000
        and candidates_df.count() + rejected_df.count() == 100_000
    )
    assert (
        rejected_df.count() > 90_000 * (1 - most_passing)
        and bloom.table.count() <= bloom.pages
    )
