"""DuckDB SQL equivalents of the queries in :mod:`ticketlake.queries.indexing`."""

from ticketlake.queries import shared_sql as shared
from ticketlake.queries.zones_sql import MERGED_GOLD

SENTENCES = f"""
    SELECT *, length(sentence)::INT AS n_chars
    FROM (SELECT ticket_id, unnest(range(len(parts)))::INT AS sentence_no, unnest(parts) AS sentence
          FROM (SELECT ticket_id, {shared.split_sentences("document_text")} AS parts FROM gold_tickets))"""

CHUNKS = f"""
    SELECT chunk_id, ticket_id, chunk_index, text, first_sentence, last_sentence
    FROM ({shared.chunks("gold_tickets", "(VALUES (200, 2))")})"""

_CHUNK_PARAM_GRID = "(FROM unnest([150, 300, 600]) AS sizes(max_chars), unnest([0, 1, 2]) AS carried(overlap))"
GOLD_CHUNKS = f"SELECT chunk_id, ticket_id, text FROM ({shared.chunks('gold_tickets')})"

CHUNK_SETTINGS = f"""
    SELECT max_chars, overlap, count(text) AS chunks, coalesce(sum(length(text)), 0)::BIGINT AS total_chars,
           coalesce(max(length(text)), 0)::INT AS longest, count(*) FILTER (length(text) > max_chars) AS oversized,
           count(DISTINCT ticket_id) FILTER (chunk_index > 0) AS split_tickets
    FROM {_CHUNK_PARAM_GRID} LEFT JOIN ({shared.chunks("gold_tickets", _CHUNK_PARAM_GRID)}) USING (max_chars, overlap)
    GROUP BY max_chars, overlap"""

UNIT_VECTORS = f"""
    SELECT chunk_id, CASE WHEN norm > 0 THEN 'ok' WHEN norm = 0 THEN 'zero' ELSE 'missing' END AS status, norm,
           IF(norm IS NULL, NULL, list_transform(embedding, lambda x: (x / IF(norm = 0, 1, norm))::FLOAT))
               AS unit_vector
    FROM (SELECT *, {shared.l2_norm("embedding")} AS norm FROM passages)"""

INDEX_CHANGES = f"""
    WITH merged AS ({MERGED_GOLD}), earlier AS ({shared.chunks("gold_tickets")}), later AS ({shared.chunks("merged")})
    SELECT chunk_id, coalesce(later.ticket_id, earlier.ticket_id) AS ticket_id,
           CASE WHEN earlier.text IS NULL THEN 'insert' WHEN later.text IS NULL THEN 'delete' ELSE 'update' END
               AS action,
           later.text, later.text IS NOT NULL AND later.text NOT IN (SELECT text FROM earlier) AS needs_embedding
    FROM earlier FULL JOIN later USING (chunk_id) WHERE earlier.text IS DISTINCT FROM later.text"""

# Defines the `terms` and `postings` CTEs.
WITH_KEYWORD_INDEX = f"""
    WITH tokenized AS (SELECT chunk_id, {shared.tokenize("text")} AS words FROM passages),
    frequencies AS (SELECT term, chunk_id, count(*)::INT AS tf, dl
                    FROM (SELECT chunk_id, unnest(words) AS term, len(words)::INT AS dl FROM tokenized) GROUP BY ALL),
    counted AS (SELECT term, count(*) AS df, sum(tf)::BIGINT AS occurrences,
                       ln((SELECT count(*) FROM passages) - df + 0.5) - ln(df + 0.5) AS raw
                FROM frequencies GROUP BY term),
    terms AS (SELECT term, df, occurrences, IF(raw < 0, 0.25 * avg(raw) OVER (), raw) AS idf, raw < 0 AS floored
              FROM counted),
    postings AS (
        SELECT term, chunk_id, tf, dl,
               idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * dl / (SELECT avg(len(words)) FROM tokenized))) AS weight
        FROM frequencies JOIN terms USING (term))"""

TERM_STATISTICS = f"{WITH_KEYWORD_INDEX} SELECT * FROM terms"

POSTINGS = f"{WITH_KEYWORD_INDEX} SELECT * FROM postings"
