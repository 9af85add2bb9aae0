"""DuckDB SQL equivalents of the queries in :mod:`ticketlake.queries.request_log`."""

from ticketlake.queries import shared_sql as shared

_WITH_FUSION = """
    WITH hits AS (SELECT request_id, list_no, chunk_id, max(score) AS score
                  FROM search_hits WHERE isfinite(score) GROUP BY ALL),
    cut AS (SELECT *, row_number() OVER (PARTITION BY request_id, list_no ORDER BY score DESC, chunk_id) AS place
            FROM hits QUALIFY place <= 10),
    fused AS (
        SELECT request_id, (row_number() OVER best)::INT AS rank, chunk_id, list_count, rrf_score
        FROM (SELECT request_id, chunk_id, count(*)::INT AS list_count, sum(1 / (60 + place)) AS rrf_score,
                     min(list_no) AS first_list, arg_min(place, list_no) AS first_place
              FROM cut GROUP BY ALL)
        WINDOW best AS (PARTITION BY request_id ORDER BY round(rrf_score, 12) DESC, first_list, first_place)
        QUALIFY rank <= 10),
    candidates AS (SELECT request_id, chunk_id, rank AS fused_rank, ticket_id, text, question
                   FROM fused JOIN passages USING (chunk_id) JOIN agent_requests USING (request_id))"""

RANKED_HITS = f"""{_WITH_FUSION}
    SELECT request_id, list_no,
           (row_number() OVER (PARTITION BY request_id, list_no ORDER BY score DESC, chunk_id))::INT AS rank,
           chunk_id, ticket_id, text, score
    FROM hits JOIN passages USING (chunk_id)"""

FUSED_HITS = f"{_WITH_FUSION} SELECT * FROM fused"

RETRIEVER_AGREEMENT = f"""{_WITH_FUSION},
    compared AS (
        SELECT a.list_no AS list_a, b.list_no AS list_b, count(*) FILTER (a.chunk_id = b.chunk_id) AS in_both,
               max(a.place) + max(b.place) - in_both AS in_either,
               bool_or(a.chunk_id = b.chunk_id AND a.place = 1 AND b.place = 1) AS same_first
        FROM cut AS a JOIN cut AS b ON a.request_id = b.request_id AND a.list_no < b.list_no
        GROUP BY a.request_id, a.list_no, b.list_no)
    SELECT list_a, list_b, count(*) AS requests, avg(in_both / in_either) AS mean_jaccard,
           count(*) FILTER (same_first) AS same_top, count(*) FILTER (in_both = 0) AS disjoint
    FROM compared GROUP BY ALL"""

RERANKED_CANDIDATES = f"""{_WITH_FUSION}
    SELECT request_id, (row_number() OVER best)::INT AS rank, chunk_id, ticket_id, fused_rank, rerank_score
    FROM (SELECT *, {shared.token_overlap_ratio("question", "text")} AS rerank_score FROM candidates)
    WINDOW best AS (PARTITION BY request_id ORDER BY rerank_score DESC, fused_rank) QUALIFY rank <= 5"""

RATING_PROMPTS = rf"""{_WITH_FUSION}
    SELECT request_id, chunk_id, fused_rank,
           concat('Score the passage for the query from 0 to 10. Reply with the number alone.',
                  e'\n\nQuery: ', question, e'\nPassage: ', text) AS prompt
    FROM candidates"""

TOP_RATED_CANDIDATES = rf"""
    WITH listed AS (SELECT request_id, unnest(ratings) AS candidate, unnest(range(len(ratings)))::INT + 1 AS prior_rank
                    FROM agent_requests),
    numbers AS (
        SELECT *, TRY_CAST(regexp_extract({shared.strip_whitespace("candidate.reply", shared.UNICODE_SPACE)},
                                          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS given
        FROM listed)
    SELECT request_id, (row_number() OVER best)::INT AS rank, chunk_id, prior_rank, rerank_score
    FROM (SELECT *, candidate.chunk_id AS chunk_id, IF(isfinite(given), given, 0) AS rerank_score FROM numbers)
    WINDOW best AS (PARTITION BY request_id ORDER BY rerank_score DESC, prior_rank) QUALIFY rank <= 5"""

GROUNDED_PROMPTS = rf"""{_WITH_FUSION},
    gathered AS (
        SELECT request_id, list(ticket_id ORDER BY fused_rank)[:5] AS tickets,
               array_to_string(list('[' || ticket_id || '] ' || text ORDER BY fused_rank)[:5], e'\n\n') AS entries
        FROM candidates GROUP BY request_id)
    SELECT request_id, coalesce(tickets, []) AS sources, coalesce(entries, '') AS context,
           concat('Answer from the passages and cite ticket ids in square brackets.',
                  e'\n\nContext:\n', entries, e'\n\nQuestion: ', question, e'\nAnswer:') AS prompt
    FROM agent_requests LEFT JOIN gathered USING (request_id)"""

_WITH_CITATIONS = r"""
    WITH brackets AS (SELECT request_id, unnest(regexp_extract_all(model_reply, '\[([^\[\]]*)\]', 1)) AS inside
                      FROM agent_requests),
    citations AS (SELECT DISTINCT *
                  FROM (SELECT request_id, trim(unnest(string_split(inside, ',')), ' ') AS ticket_id FROM brackets)
                  WHERE regexp_full_match(ticket_id, 'T-[A-Za-z0-9]+')),
    retrievals AS (SELECT DISTINCT request_id, ticket_id, asked_at
                   FROM search_hits JOIN passages USING (chunk_id) JOIN agent_requests USING (request_id))"""

CITATION_AUDIT = f"""{_WITH_CITATIONS},
    listed AS (
        SELECT request_id, list_sort(list(ticket_id)) AS named,
               list_sort(list(ticket_id) FILTER (asked_at IS NULL)) AS unfounded
        FROM citations LEFT JOIN retrievals USING (request_id, ticket_id) GROUP BY request_id)
    SELECT request_id, coalesce(named, []) AS cited, coalesce(unfounded, []) AS unsupported,
           CASE WHEN model_reply IS NULL THEN 'no_reply' WHEN named IS NULL THEN 'uncited'
                WHEN unfounded IS NOT NULL THEN 'unsupported' ELSE 'grounded' END AS verdict
    FROM agent_requests LEFT JOIN listed USING (request_id)"""

SOURCE_USAGE = f"""{_WITH_CITATIONS}
    SELECT ticket_id, chunks, count(asked_at) AS retrieved, count(cites) AS cited,
           count(cites) FILTER (asked_at IS NOT NULL) AS retrieved_and_cited, max(asked_at) AS last_retrieved_at
    FROM (SELECT ticket_id, count(*) AS chunks FROM passages GROUP BY ticket_id)
    LEFT JOIN (FROM retrievals FULL JOIN (SELECT *, true AS cites FROM citations) USING (request_id, ticket_id))
        USING (ticket_id)
    GROUP BY ticket_id, chunks"""

CO_CITATION_GROUPS = f"""{_WITH_CITATIONS},
    links AS (SELECT DISTINCT a.ticket_id AS one, b.ticket_id AS other
              FROM citations AS a JOIN citations AS b USING (request_id)),
    grouped AS (
        WITH RECURSIVE reached(ticket_id, origin) AS (
            SELECT one, one FROM links GROUP BY one HAVING min(other) = one
            UNION
            SELECT other, origin FROM reached JOIN links ON ticket_id = one WHERE origin < other)
        SELECT ticket_id, min(origin) AS group_id FROM reached GROUP BY ticket_id)
    SELECT ticket_id, group_id, group_size, group_requests
    FROM grouped JOIN (
        SELECT group_id, count(DISTINCT ticket_id) AS group_size, count(DISTINCT request_id) AS group_requests
        FROM grouped JOIN citations USING (ticket_id) GROUP BY group_id) USING (group_id)"""

UNKNOWN_TERMS = f"""
    SELECT term, count(DISTINCT request_id) AS requests, count(*) AS occurrences,
           min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at
    FROM (SELECT request_id, asked_at, unnest({shared.tokenize("question")}) AS term FROM agent_requests)
    WHERE term NOT IN (SELECT unnest({shared.tokenize("text")}) FROM passages) GROUP BY term"""

RATING_HEALTH = rf"""
    WITH replies AS (
        SELECT day, {shared.strip_whitespace("rating.reply", shared.UNICODE_SPACE)} AS reply
        FROM (SELECT {shared.utc_day("asked_at")} AS day, unnest(ratings) AS rating FROM agent_requests)),
    numbers AS (
        SELECT *, TRY_CAST(reply AS DOUBLE) AS number,
               regexp_full_match(reply, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND coalesce(isfinite(number), false) AS readable
        FROM replies)
    SELECT day, count(*) AS ratings, count(*) FILTER (reply IS NULL) AS missing,
           count(reply) FILTER (NOT readable) AS unreadable,
           count(*) FILTER (readable AND (number < 0 OR number > 10)) AS out_of_range,
           avg(number) FILTER (readable AND number >= 0 AND number <= 10) AS mean_rating
    FROM numbers GROUP BY day"""

REPEATED_QUESTIONS = f"""
    WITH asked AS (SELECT *, {shared.tokenize("question")} AS words FROM agent_requests WHERE len(words) > 0),
    gaps AS (SELECT epoch_us(asked_at) - epoch_us(lag(asked_at) OVER (PARTITION BY words ORDER BY asked_at)) AS gap
             FROM asked)
    SELECT within_seconds, count(gap) AS repeats, repeats / nullif((SELECT count(*) FROM asked), 0) AS share
    FROM (SELECT unnest([3600, 86400, 604800]) AS within_seconds)
    LEFT JOIN gaps ON gap <= within_seconds::BIGINT * 1000000 GROUP BY within_seconds"""
