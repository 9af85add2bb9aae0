"""Tests for exact search, rank fusion, diversification and answer generation."""

import numpy as np
from pyspark.sql import functions as F

from tests.support.builders import read_recorded_field, make_recording_loader
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql,
    table,
    collect_sorted_tuples,
)
from tests.support.exact import normalize_vector
from tests.support.odd_tables import write_tables
from ticketlake import schema
from ticketlake.models.offline import HashingEmbedder, QuotingModel
from ticketlake.operators import fusion, keyword, rerank, search
from ticketlake.operators.answers import Agent
from ticketlake.operators.search import SearchIndex
from ticketlake.operators.tiles import TileLimits
from ticketlake.queries import indexing_sql, retrieval, retrieval_sql, shared_sql
from ticketlake.session import materialize, create_local_df
from ticketlake.sources.datasets import read_dataset

TINY_TILES = TileLimits(queries=5, items=8)


def test_bm25_matches_hand_computed_scores(spark):
    texts = ["refund card refund", "card declined", "card reset password", "app crash"]
    index = SearchIndex(
        create_local_df(
            spark, list(zip("abcd", texts, strict=True)), "chunk_id string, text string"
        )
    )
    questions = list(enumerate(["Refund card", "refund refund", "refund,"]))
    hits_df = search.bm25_search(
        create_local_df(spark, questions, "query_id int, question string"),
        index,
        3,
        ["chunk_id"],
    )
    assert [
        (chunk_id, round(score, 6))
        for _, _, chunk_id, score in collect_sorted_tuples(hits_df)
    ] == [
        *(("a", 1.276123), ("b", 0.166267), ("c", 0.138810)),
        *(("a", 2.274625), ("b", 0), ("c", 0)),
        *(("a", 0), ("b", 0), ("c", 0)),
    ]


def test_fusion_breaks_ties_by_first_occurrence(spark):
    hits = [
        (0, list_no, *hit)
        for list_no, chunk_ids in enumerate(["ZYC", "CAZ"])
        for hit in enumerate(chunk_ids, 1)
    ]
    fused_df = fusion.fuse_rankings(
        create_local_df(
            spark, hits, "query_id int, list_no int, rank int, chunk_id string"
        ),
        "query_id",
    )
    two_list_score = 1 / 61 + 1 / 63
    one_list_score = 1 / 62
    expected = [
        (1, "Z", two_list_score),
        (2, "C", two_list_score),
        (3, "Y", one_list_score),
        (4, "A", one_list_score),
    ]
    assert (
        collect_sorted_tuples(fused_df.select("rank", "chunk_id", "rrf_score"))
        == expected
    )


def test_questions_over_row_or_byte_limit_are_not_broadcast(odd):
    questions_df = odd("questions")
    assert TileLimits().holds(questions_df)
    assert not TileLimits(queries=questions_df.count() - 1).holds(questions_df)
    assert not TileLimits(query_bytes=2000).holds(questions_df)


def test_tiled_hybrid_search_is_exact(odd, odd_dir):
    hits_df = search.hybrid_search(
        odd("questions"), SearchIndex(odd("passages"), 64, limits=TINY_TILES)
    )
    columns = (
        "query_id",
        "rank",
        "chunk_id",
        "ticket_id",
        "vector_rank",
        "bm25_rank",
        "rrf_score",
    )
    assert_matches_sql(hits_df.select(*columns), retrieval_sql.HYBRID_TOP_TEN, odd_dir)


def build_materialized_index(passages_df):
    index = SearchIndex(passages_df, 64)
    return SearchIndex(passages_df, 64, index.statistics, materialize(index.postings))


def test_stored_postings_match_full_scan_rankings_and_scores(spark, any_dir):
    questions_df, passages_df = (
        read_dataset(spark, any_dir, name) for name in ("questions", "passages")
    )
    indexes = (build_materialized_index(passages_df), SearchIndex(passages_df, 64))
    assert_same_rows(
        *(
            collect_sorted_tuples(search.hybrid_search(questions_df, index))
            for index in indexes
        )
    )


def test_stored_postings_rank_unmatched_passages_above_negative_scores(spark):
    passages_df = create_local_df(
        spark,
        [("a", "x"), ("b", "x"), ("c", "x"), ("d", "")],
        "chunk_id string, text string",
    )
    questions_df = create_local_df(spark, [(1, "x")], "query_id int, question string")
    assert collect_sorted_tuples(
        search.bm25_search(
            questions_df, build_materialized_index(passages_df), 1, ["chunk_id"]
        )
    ) == [(1, 1, "d", 0.0)]


def test_postings_scan_pushes_down_term_filter_and_prunes_text(odd, capsys):
    index = build_materialized_index(odd("passages"))
    term_weights_df = keyword.with_term_weights(
        odd("questions"), index.statistics
    ).select("query_id", "term_weights")
    search.get_bm25_top_k(term_weights_df, index, 10).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(term" in plan and "text:" not in plan


def test_vector_search_skips_leading_vector_with_wrong_dimension(spark, lake):
    rows = [
        ("a", "T-1", "", [1.0]),
        ("b", "T-2", "", [1.0, 0.0]),
        ("c", "T-3", "", [0.0, 1.0]),
    ]
    passages_df = create_local_df(spark, rows, schema.PASSAGE_SCHEMA)
    lake.index.save(passages_df)
    questions_df = create_local_df(
        spark, [(1, "", None, [0.0, 1.0])], schema.QUESTION_SCHEMA
    )
    for index in (SearchIndex(passages_df), lake.index.load()):
        assert collect_sorted_tuples(
            search.vector_search(questions_df, index).select("rank", "chunk_id")
        ) == [(1, "c"), (2, "b")]


def test_tiled_ticket_searches_are_exact(odd, odd_dir):
    index = SearchIndex(odd("passages"), 64, limits=TINY_TILES)
    nearest_df = search.ticket_search(odd("questions"), index, odd("gold_tickets"))
    assert_matches_sql(nearest_df, retrieval_sql.NEAREST_TICKETS_IN_CATEGORY, odd_dir)
    assert_matches_sql(
        search.search_tickets_by_threshold(odd("questions"), index),
        retrieval_sql.SIMILAR_TICKETS,
        odd_dir,
    )


def test_results_are_independent_of_index_partitioning(odd, odd_dir):
    hits_df = search.vector_search(
        odd("questions"), SearchIndex(odd("passages").repartition(7), 64)
    )
    assert_matches_sql(hits_df, retrieval_sql.VECTOR_TOP_TEN, odd_dir)


def test_diversified_passages_match_greedy_mmr_reference(spark, any_dir):
    vectors = {
        passage["chunk_id"]: passage["embedding"]
        for passage in table(any_dir, "passages")
    }
    candidates_by_query = {}
    for query_id, rank, chunk_id, _, _, score in run_sql(
        retrieval_sql.VECTOR_TOP_TEN, any_dir
    )[1]:
        candidates_by_query.setdefault(query_id, []).append((chunk_id, rank, score))

    def compute_redundancy(chunk_id, selected_ids):
        return max(
            (
                float(
                    normalize_vector(vectors[chunk_id])
                    @ normalize_vector(vectors[other_id])
                )
                for other_id in selected_ids
            ),
            default=0.0,
        )

    expected = []
    for query_id, candidates in candidates_by_query.items():
        selected_ids = []
        for mmr_rank in range(1, min(len(candidates), 5) + 1):
            remaining = [
                (*candidate, compute_redundancy(candidate[0], selected_ids))
                for candidate in candidates
                if candidate[0] not in selected_ids
            ]
            best_candidate = max(
                remaining,
                key=lambda row: (round(0.7 * row[2] - 0.3 * row[3], 6), -row[1]),
            )
            selected_ids.append(best_candidate[0])
            expected.append((query_id, mmr_rank, *best_candidate))
    assert_same_rows(
        collect_sorted_tuples(retrieval.diversify_passages(spark, any_dir)), expected
    )


def test_index_and_retrieve_uses_same_embedder_for_chunks_and_questions(
    spark, any_dir, tmp_path
):
    def embed(text):
        return normalize_vector(HashingEmbedder()([text or ""])[0]).astype(np.float32)

    passages = [
        (*chunk, embed(chunk[-1]))
        for chunk in run_sql(indexing_sql.GOLD_CHUNKS, any_dir)[1]
    ]
    questions = [
        {**row, "embedding": embed(row["question"])}
        for row in table(any_dir, "questions")
    ]
    embedded_dir = write_tables(
        tmp_path, {"passages": passages, "questions": questions}
    )
    inner_product_sql = retrieval_sql.RERANKED_TOP_FIVE.replace(
        shared_sql.l2_norm("embedding"), "1"
    )
    expected_sql = (
        f"SELECT * EXCLUDE (fused_rank, rrf_score) FROM ({inner_product_sql})"
    )
    assert_matches_sql(
        retrieval.index_and_retrieve(spark, any_dir), expected_sql, embedded_dir
    )


def test_every_question_gets_an_answer_citing_its_top_source(spark, any_dir):
    answers_df = retrieval.answer_questions(spark, any_dir)
    assert_matches_sql(
        answers_df.drop("answer"), retrieval_sql.ANSWER_CONTEXTS, any_dir
    )
    assert all(
        f"[{row['sources'][0]}]" in row["answer"] for row in collect_dicts(answers_df)
    )


def test_model_is_called_once_for_question_without_passages(odd, tmp_path):
    model_loader = make_recording_loader(QuotingModel, tmp_path / "journal")
    agent = Agent(
        SearchIndex(odd("passages").limit(0)), model_loader, instruction="Cite."
    )
    (answer,) = collect_dicts(agent.answer(odd("questions").where("question = 'the'")))
    assert (answer["context"], answer["sources"], answer["passages_used"]) == (
        "",
        [],
        [],
    )
    assert read_recorded_field(tmp_path / "journal", "given") == [
        "Cite.\n\nContext:\n\n\nQuestion: the\nAnswer:"
    ]
    assert read_recorded_field(tmp_path / "journal", "limits") == [[400]]


def test_model_reranker_scores_only_candidates_and_orders_by_score(odd, tmp_path):
    length_model_loader = make_recording_loader(
        lambda: lambda pairs: [len(text) for _, text in pairs], tmp_path / "journal"
    )
    questions_df = odd("questions").where("question = 'the'")
    reranked_df = rerank.retrieve(
        questions_df,
        SearchIndex(odd("passages"), 64),
        rerank.ModelScorer(length_model_loader),
        4,
        2,
    )
    top_lengths = [
        length
        for _, length in collect_sorted_tuples(
            reranked_df.select("rank", F.length("text"))
        )
    ]
    scored_lengths = [
        len(text)
        for batch in read_recorded_field(tmp_path / "journal", "given")
        for _, text in batch
    ]
    assert (
        len(scored_lengths) == 4
        and top_lengths == sorted(scored_lengths, reverse=True)[:2]
    )


def test_unparseable_rating_scores_zero_and_ties_preserve_fused_order(spark):
    replies = [
        (1, rank, reply)
        for rank, reply in enumerate(["8/10", "3", "-1", "0", " 7 "], 1)
    ]
    candidates_df = create_local_df(
        spark, replies, "query_id int, fused_rank int, text string"
    )
    echo_scorer = rerank.RatingScorer(
        lambda: lambda prompt, max_tokens: prompt.partition("Passage: ")[2]
    )
    questions_df = create_local_df(spark, [(1, None)], "query_id int, question string")
    reranked_df = rerank.rerank(candidates_df, questions_df, echo_scorer, 4)
    assert collect_sorted_tuples(
        reranked_df.select("rank", "fused_rank", "rerank_score")
    ) == [(1, 5, 7), (2, 2, 3), (3, 1, 0), (4, 4, 0)]
