"""DuckDB SQL equivalents of :mod:`ticketlake.queries.retrieval`, using brute-force scoring of all pairs."""

from ticketlake.queries import shared_sql as shared
from ticketlake.queries.indexing_sql import WITH_KEYWORD_INDEX

# CTEs for the retrieval pipeline, from scoring every question-passage pair through reranking.
WITH_SEARCHES = f"""{WITH_KEYWORD_INDEX},
    asked AS MATERIALIZED (SELECT *, {shared.l2_norm("embedding")} AS norm FROM questions),
    stored AS MATERIALIZED (SELECT *, {shared.l2_norm("embedding")} AS norm FROM passages),
    matched AS (
        SELECT query_id, chunk_id, sum(weight) AS total, count(DISTINCT term)::INT AS shared
        FROM (SELECT query_id, unnest({shared.tokenize("question")}) AS term FROM questions) JOIN postings USING (term)
        GROUP BY ALL),
    scores AS (
        SELECT query_id, chunk_id, ticket_id, coalesce(shared, 0) AS shared_terms, coalesce(total, 0) AS bm25_score,
               vector_score
        FROM (SELECT query_id, chunk_id, ticket_id, {shared.cosine_similarity("asked", "stored")} AS vector_score
              FROM asked, stored)
        LEFT JOIN matched USING (query_id, chunk_id)),
    by_keyword AS (
        SELECT query_id, (row_number() OVER best)::INT AS rank, chunk_id, ticket_id, bm25_score FROM scores
        WINDOW best AS (PARTITION BY query_id ORDER BY round(bm25_score, 6) DESC, chunk_id) QUALIFY rank <= 10),
    by_vector AS (
        SELECT query_id, (row_number() OVER best)::INT AS rank, chunk_id, ticket_id, vector_score FROM scores
        WHERE vector_score IS NOT NULL
        WINDOW best AS (PARTITION BY query_id ORDER BY round(vector_score, 6) DESC, chunk_id) QUALIFY rank <= 10),
    hybrid AS (
        SELECT query_id, (row_number() OVER best)::INT AS rank, * EXCLUDE (query_id)
        FROM (SELECT query_id, chunk_id, ticket_id, by_vector.rank AS vector_rank, by_keyword.rank AS bm25_rank,
                     coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + bm25_rank), 0) AS rrf_score
              FROM by_vector FULL JOIN by_keyword USING (query_id, chunk_id, ticket_id))
        WINDOW best AS (PARTITION BY query_id ORDER BY rrf_score DESC, vector_rank NULLS LAST, bm25_rank)
        QUALIFY rank <= 10),
    reranked AS (
        SELECT query_id, (row_number() OVER best)::INT AS rank, * EXCLUDE (query_id)
        FROM (SELECT query_id, chunk_id, ticket_id, text, rank AS fused_rank, rrf_score,
                     {shared.token_overlap_ratio("question", "text")} AS rerank_score
              FROM hybrid JOIN questions USING (query_id) JOIN passages USING (chunk_id, ticket_id))
        WINDOW best AS (PARTITION BY query_id ORDER BY rerank_score DESC, fused_rank) QUALIFY rank <= 5),
    judged AS (
        SELECT query_id, chunk_id, max(grade) AS grade
        FROM judgments SEMI JOIN questions USING (query_id) SEMI JOIN passages USING (chunk_id) GROUP BY ALL)"""

KEYWORD_TOP_TEN = f"{WITH_SEARCHES} SELECT * FROM by_keyword"

VECTOR_TOP_TEN = f"""{WITH_SEARCHES}
    SELECT query_id, rank, chunk_id, ticket_id, text, vector_score
    FROM by_vector JOIN passages USING (chunk_id, ticket_id)"""

HYBRID_TOP_TEN = f"{WITH_SEARCHES} SELECT * FROM hybrid"

RERANKED_TOP_FIVE = f"{WITH_SEARCHES} SELECT * FROM reranked"

SIMILAR_TICKETS = f"""{WITH_SEARCHES}
    SELECT query_id, ticket_id, count(*) AS matching_chunks, max(vector_score) AS best_score
    FROM scores WHERE round(vector_score, 6) >= 0.8 GROUP BY ALL"""

NEAREST_TICKETS_IN_CATEGORY = f"""{WITH_SEARCHES},
    best_of_ticket AS (
        SELECT query_id, ticket_id, chunk_id, customer, gold_tickets.category, vector_score
        FROM scores JOIN questions USING (query_id) JOIN gold_tickets USING (ticket_id)
        WHERE vector_score IS NOT NULL AND (questions.category IS NULL OR questions.category = gold_tickets.category)
        QUALIFY row_number() OVER (PARTITION BY query_id, ticket_id ORDER BY round(vector_score, 6) DESC, chunk_id) = 1)
    SELECT query_id, (row_number() OVER best)::INT AS rank, * EXCLUDE (query_id) FROM best_of_ticket
    WINDOW best AS (PARTITION BY query_id ORDER BY round(vector_score, 6) DESC, chunk_id) QUALIFY rank <= 5"""

# All answer columns except the answer text, which the model generates.
ANSWER_CONTEXTS = f"""{WITH_SEARCHES}
    SELECT query_id, question, coalesce(context, '') AS context, coalesce(sources, []) AS sources,
           coalesce(passages_used, []) AS passages_used
    FROM questions LEFT JOIN (
        SELECT query_id, string_agg('[' || ticket_id || '] ' || text, chr(10) || chr(10) ORDER BY rank) AS context,
               list(ticket_id ORDER BY rank) AS sources, list(chunk_id ORDER BY rank) AS passages_used
        FROM reranked GROUP BY query_id) USING (query_id)"""

SCORED_EVIDENCE = f"""{WITH_SEARCHES}
    SELECT query_id, reranked.rank, chunk_id, ticket_id, text, vector_score, bm25_score, rrf_score, rerank_score
    FROM reranked LEFT JOIN by_vector USING (query_id, chunk_id, ticket_id)
    LEFT JOIN by_keyword USING (query_id, chunk_id, ticket_id)"""

JUDGED_PAIR_SCORES = f"""{WITH_SEARCHES}
    SELECT query_id, chunk_id, grade, shared_terms, bm25_score, vector_score
    FROM judged JOIN scores USING (query_id, chunk_id)"""

# Compute precision, MRR and nDCG at 5 per method. Requires the `results` and `methods` CTEs.
_METRIC_CTES = """
    ideal AS (
        SELECT query_id, sum(grade / log2(place + 1)) AS best_gain
        FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS place
              FROM judged WHERE grade > 0)
        WHERE place <= 5 GROUP BY query_id),
    by_question AS (
        SELECT method, count(rank) / 5 AS share, coalesce(1 / min(rank), 0) AS reciprocal,
               coalesce(sum(grade / log2(rank + 1)), 0) / best_gain AS ndcg
        FROM (FROM ideal, methods)
        LEFT JOIN (FROM results JOIN judged USING (query_id, chunk_id) WHERE rank <= 5 AND grade > 0)
            USING (method, query_id)
        GROUP BY method, query_id, best_gain),
    measures AS (
        SELECT method, count(share) AS question_count, avg(share) AS precision_at_5, avg(reciprocal) AS mrr_at_5,
               avg(ndcg) AS ndcg_at_5
        FROM methods LEFT JOIN by_question USING (method) GROUP BY method)"""

RETRIEVAL_QUALITY = f"""{WITH_SEARCHES},
    methods AS (SELECT unnest(['bm25', 'vector', 'hybrid', 'reranked']) AS method),
    results AS (
        SELECT 'bm25' AS method, query_id, rank, chunk_id FROM by_keyword
        UNION ALL SELECT 'vector', query_id, rank, chunk_id FROM by_vector
        UNION ALL SELECT 'hybrid', query_id, rank, chunk_id FROM hybrid
        UNION ALL SELECT 'reranked', query_id, rank, chunk_id FROM reranked),
    {_METRIC_CTES}
    SELECT * FROM measures"""

FUSION_SETTINGS = f"""{WITH_SEARCHES},
    methods AS (SELECT struct_pack(depth, rrf_k) AS method
                FROM unnest([5, 10, 20, 40]) AS depths(depth), unnest([1, 10, 60]) AS constants(rrf_k)),
    lists AS (
        SELECT query_id, chunk_id, list_no,
               row_number() OVER (PARTITION BY query_id, list_no ORDER BY round(score, 6) DESC, chunk_id) AS place
        FROM (SELECT *, unnest([1, 2]) AS list_no, unnest([vector_score, bm25_score]) AS score FROM scores)
        WHERE score IS NOT NULL QUALIFY place <= 40),
    results AS (
        SELECT method, query_id, chunk_id, row_number() OVER (
            PARTITION BY method, query_id
            ORDER BY round(sum(1 / (method.rrf_k + place)), 12) DESC, min((list_no, place))) AS rank
        FROM lists JOIN methods ON place <= method.depth GROUP BY method, query_id, chunk_id),
    {_METRIC_CTES}
    SELECT unnest(method), * EXCLUDE (method) FROM measures"""

UNGRADED_HITS = f"""{WITH_SEARCHES}
    SELECT query_id, chunk_id, text, min(rank) AS best_rank, count(*)::INT AS list_count
    FROM (FROM by_vector UNION ALL BY NAME FROM by_keyword) JOIN passages USING (chunk_id)
    LEFT JOIN judged USING (query_id, chunk_id) WHERE grade IS NULL GROUP BY ALL"""
