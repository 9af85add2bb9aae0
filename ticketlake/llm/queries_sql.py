"""DuckDB reference queries for the results of :mod:`ticketlake.llm.queries` that can be expressed in SQL.

They use direct counts and all-pairs comparison.
"""

_WORD_REGEX = r"'[^\x20\x09-\x0D]+'"

# Document quality signals that do not depend on the host.
QUALITY_SIGNALS = f"""
    WITH texts AS (SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents),
    cut AS MATERIALIZED (
        SELECT *, regexp_extract_all(text, {_WORD_REGEX}) AS words,
               list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_REGEX})) AS lines
        FROM texts),
    repeated AS (
        SELECT row_no, start
        FROM (SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
                     unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS run FROM cut)
        QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
    covered AS (SELECT row_no, count(DISTINCT start + shift) AS n FROM repeated, range(5) AS shifts(shift) GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM cut LEFT JOIN covered USING (row_no)"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    cut AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_REGEX}) AS words FROM documents WHERE len(words) > 0),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
        FROM cut),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles
              FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL)
        JOIN sizes AS of_a ON of_a.doc_id = a JOIN sizes AS of_b ON of_b.doc_id = b
        WHERE 100 * shared >= 85 * (of_a.n_shingles + of_b.n_shingles - shared)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""
