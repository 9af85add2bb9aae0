"""Tests that approximate queries match brute-force results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.compare import collect_dicts, run_sql, table, collect_sorted_tuples
from tests.support.exact import load_unit_vectors, group_ranked_rows
from tests.support.odd_tables import write_tables
from ticketlake.operators import bulk_search, keyword
from ticketlake.operators.search import SearchIndex
from ticketlake.operators.tiles import TileLimits
from ticketlake.plans.indexing import StoredIvfIndex
from ticketlake.queries import (
    indexing,
    indexing_sql,
    messages,
    messages_sql,
    request_log,
    retrieval,
    shared_sql,
)
from ticketlake.sources.datasets import read_dataset


def test_approx_daily_reach_is_within_tolerance(spark, any_dir):
    _, exact_rows = run_sql(messages_sql.EXACT_DAILY_REACH, any_dir)
    for actual, expected in zip(
        collect_sorted_tuples(messages.approx_daily_reach(spark, any_dir)),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_chunk_length_percentiles_are_within_rank_error(spark, any_dir):
    categories = {
        row["ticket_id"]: row["category"] for row in table(any_dir, "gold_tickets")
    }
    lengths = defaultdict(list)
    for passage in sorted(
        table(any_dir, "passages"), key=lambda passage: len(passage["text"])
    ):
        lengths[categories.get(passage["ticket_id"]) or "unknown"].append(
            len(passage["text"])
        )
    actual = collect_sorted_tuples(indexing.approx_chunk_lengths(spark, any_dir))
    expected = [
        (name, percentile, len(lengths[name]))
        for name in sorted(lengths)
        for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected
    for category, percentile, count, n_chars in actual:
        ranks = range(
            bisect_left(lengths[category], n_chars) + 1,
            bisect_right(lengths[category], n_chars) + 1,
        )
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def assert_common_terms(df, texts):
    counts = Counter(token for text in texts for token in (text or "").lower().split())
    total = counts.total()
    actual = collect_sorted_tuples(df)
    assert {term for term, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for term, estimate, token_count in actual:
        assert (
            token_count == total
            and counts[term] >= 0.001 * total
            and abs(estimate - counts[term]) <= 0.0005 * total
        )


def test_approx_common_terms_are_within_tolerance(spark, any_dir):
    bodies = [row["body"] for row in table(any_dir, "bronze_tickets")]
    assert_common_terms(indexing.approx_common_terms(spark, any_dir), bodies)


def test_common_terms_when_rare_terms_exceed_sketch_capacity(spark):
    texts_df = spark.range(0, 200_000, numPartitions=3).selectExpr(
        "concat('rare', id, ' ', bit_count(id * 7919)) AS text"
    )
    assert_common_terms(
        keyword.common_terms(texts_df, "text"), texts_df.toArrow()["text"].to_pylist()
    )


def assert_nearest_neighbors(df, data_dir, min_recall):
    query_vectors = load_unit_vectors(data_dir, "questions", "query_id")
    passage_vectors = load_unit_vectors(data_dir, "passages", "chunk_id")
    hits_by_query = group_ranked_rows(collect_dicts(df), "query_id", "vector_score")
    matrix = np.array([*passage_vectors.values()])
    in_top_k = []
    assert hits_by_query.keys() == query_vectors.keys()
    for query_id, hits in hits_by_query.items():
        assert len({hit["chunk_id"] for hit in hits}) == len(hits) == 10
        scores = np.array([hit["vector_score"] for hit in hits])
        assert np.allclose(
            scores,
            [
                query_vectors[query_id] @ passage_vectors[hit["chunk_id"]]
                for hit in hits
            ],
        )
        in_top_k += list(
            scores >= np.sort(matrix @ query_vectors[query_id])[-10] - 1e-5
        )
    assert sum(in_top_k) >= min_recall * len(in_top_k)


def test_approx_vector_search_meets_min_recall(spark, any_dir):
    assert_nearest_neighbors(
        retrieval.approx_vector_search(spark, any_dir), any_dir, 0.9
    )


def test_two_level_ivf_index_is_searchable_after_reopening(spark, sample_dir, tmp_path):
    StoredIvfIndex(spark, str(tmp_path)).rebuild(
        read_dataset(spark, sample_dir, "passages"), 64, levels=2
    )
    reopened = StoredIvfIndex(spark, str(tmp_path))
    assert reopened.centres.read().where("parent IS NOT NULL").count() > 50
    assert_nearest_neighbors(
        reopened.search(read_dataset(spark, sample_dir, "questions")), sample_dir, 0.9
    )


def test_ivf_search_returns_k_hits_when_probed_cells_are_too_small(
    spark, odd, odd_dir, tmp_path
):
    index = StoredIvfIndex(spark, str(tmp_path))
    index.rebuild(odd("passages"), 64)
    assert_nearest_neighbors(index.search(odd("questions"), probes=1), odd_dir, 0.5)


def test_recall_increases_to_one_with_probe_count(spark, sample_dir):
    recalls = [
        recall
        for _, recall in collect_sorted_tuples(
            retrieval.probe_settings_report(spark, sample_dir)
        )
    ]
    assert recalls == sorted(recalls) and 0.5 < recalls[0] < recalls[-1] == 1


def assert_similar_passages(df, data_dir):
    passage_vectors = load_unit_vectors(data_dir, "passages", "chunk_id")
    ticket_by_chunk = {
        passage["chunk_id"]: passage["ticket_id"]
        for passage in table(data_dir, "passages")
    }
    matrix = np.array([*passage_vectors.values()])
    ticket_ids = np.array([ticket_by_chunk[chunk_id] for chunk_id in passage_vectors])
    hits_by_chunk = group_ranked_rows(collect_dicts(df), "chunk_id", "vector_score")
    within_tolerance = []
    assert hits_by_chunk.keys() == passage_vectors.keys()
    for chunk_id, hits in hits_by_chunk.items():
        neighbor_ids = [hit["similar_chunk_id"] for hit in hits]
        assert len(set(neighbor_ids)) == len(neighbor_ids) == 5
        assert all(
            ticket_by_chunk[chunk_id]
            != hit["similar_ticket_id"]
            == ticket_by_chunk[hit["similar_chunk_id"]]
            for hit in hits
        )
        scores = np.array([hit["vector_score"] for hit in hits])
        assert np.allclose(
            scores,
            [
                passage_vectors[chunk_id] @ passage_vectors[neighbor_id]
                for neighbor_id in neighbor_ids
            ],
        )
        within_tolerance += list(
            scores
            >= np.sort(
                matrix[ticket_ids != ticket_by_chunk[chunk_id]]
                @ passage_vectors[chunk_id]
            )[:-6:-1]
            - 0.02
        )
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_similar_passages_are_within_tolerance(spark, any_dir):
    assert_similar_passages(retrieval.similar_passages(spark, any_dir), any_dir)


def test_similar_passages_with_ticket_skew_and_duplicate_embeddings(
    spark, sample_dir, tmp_path
):
    passages = table(sample_dir, "passages")
    rng = np.random.default_rng(0)
    for passage in passages[::3]:
        passage.update(ticket_id="T-log", embedding=rng.normal(1, 0.1, 64).tolist())
    for passage in passages[1::3]:
        passage.update(embedding=[1.0, -1.0] * 32)
    skewed_dir = write_tables(tmp_path, {"passages": passages})
    assert_similar_passages(retrieval.similar_passages(spark, skewed_dir), skewed_dir)


def assert_keyword_hits(df, data_dir, tolerance):
    all_pairs_sql = f"""{indexing_sql.WITH_KEYWORD_INDEX}
        SELECT request_id, chunk_id, sum(weight) AS score
        FROM (SELECT request_id, unnest({shared_sql.tokenize("question")}) AS term FROM agent_requests)
        JOIN postings USING (term) GROUP BY ALL HAVING score > 0"""
    exact_scores = defaultdict(dict)
    for request_id, chunk_id, score in run_sql(all_pairs_sql, data_dir)[1]:
        exact_scores[request_id][chunk_id] = score
    hits_by_request = group_ranked_rows(collect_dicts(df), "request_id", "bm25_score")
    assert hits_by_request.keys() == exact_scores.keys()
    for request_id, hits in hits_by_request.items():
        top_scores = sorted(exact_scores[request_id].values(), reverse=True)[:10]
        for hit, ideal_score in zip(hits, top_scores, strict=True):
            assert hit["bm25_score"] == pytest.approx(
                exact_scores[request_id].pop(hit["chunk_id"])
            )
            assert hit["bm25_score"] >= (1 - tolerance) * ideal_score - 1e-6


def test_bulk_keyword_search_is_within_tolerance(spark, any_dir):
    assert_keyword_hits(
        request_log.approx_bulk_keyword_search(spark, any_dir), any_dir, 0.1
    )


def test_pruned_search_of_multi_block_request_log_is_within_tolerance(
    spark, sample_dir
):
    index = SearchIndex(
        read_dataset(spark, sample_dir, "passages"),
        limits=TileLimits(queries=3, items=100),
    )
    hits_df = bulk_search.search_requests(
        read_dataset(spark, sample_dir, "agent_requests"), index, tolerance=0.1
    )
    assert_keyword_hits(hits_df, sample_dir, 0.1)


def test_pruned_search_of_stored_postings_is_exact_at_zero_tolerance(
    odd, odd_dir, lake
):
    lake.index.save(odd("passages"))
    lake.index.add_postings()
    index = lake.index.load(TileLimits(queries=3, items=100))
    assert all("/postings/" in path for path in index.postings.inputFiles())
    questions_df = odd("agent_requests").selectExpr(
        "request_id AS query_id", "question"
    )
    hits_df = bulk_search.pruned_search(questions_df, index, tolerance=0).where(
        "bm25_score > 0"
    )
    assert_keyword_hits(hits_df.withColumnRenamed("query_id", "request_id"), odd_dir, 0)
