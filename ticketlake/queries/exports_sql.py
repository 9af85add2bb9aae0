"""DuckDB SQL equivalents of the queries in :mod:`ticketlake.queries.exports`."""

from ticketlake.queries import shared_sql as shared

NORMALIZED_TIMESTAMPS = rf"""
    WITH matched AS (
        SELECT row_no, unnest(regexp_extract(
            trim(ticket_created_date, ' '),
            '^(\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}})'
                || '(?:[ T](\d\d:\d\d)(?::(\d\d)(?:\.(\d{{1,6}}))?)?(Z|[+-]\d\d:\d\d)?)?$',
            ['calendar', 'clock', 'secs', 'fraction', 'tail']))
        FROM ticket_export),
    written AS (
        SELECT row_no,
               IF(calendar LIKE '%/%', concat_ws('-', calendar[7:10], calendar[1:2], calendar[4:5]), calendar)
                   || 'T' || IF(clock = '', '00:00', clock) || ':' || lpad(secs, 2, '0')
                   || IF(trim(fraction, '0') = '', '', '.' || rpad(fraction, 6, '0')) AS local_time,
               IF(tail IN ('', 'Z', '-00:00'), '+00:00', tail) AS shift
        FROM matched),
    checked AS (SELECT *, {shared.parse_timestamp("local_time", "shift")} AS named FROM written)
    SELECT row_no,
           IF(named IS NULL, '2026-01-01T00:00:00+00:00', local_time || shift) AS created_at,
           coalesce(named, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS created_ts,
           named IS NULL AS defaulted
    FROM checked"""

CATEGORY_MAPPING = f"""
    SELECT raw_key, mapped AS category, mapped != 'other' AS known, count(*) AS tickets,
           count(DISTINCT spelling) AS spellings, count(*) / (SELECT count(*) FROM ticket_export) AS share
    FROM (SELECT category AS spelling, coalesce(lower({shared.strip_whitespace("category")}), '') AS raw_key,
                 {shared.map_category("category")} AS mapped
          FROM ticket_export)
    GROUP BY raw_key, mapped"""

FIRST_TICKETS = """
    SELECT row_no, (row_number() OVER (ORDER BY row_no))::INT AS position, ticket_id, customer_name AS customer,
           product, category, issue_description AS body, ticket_created_date AS created_at
    FROM ticket_export WHERE issue_description != '' ORDER BY row_no LIMIT 2000"""

ID_CONFLICTS = """
    SELECT ticket_id, count(*) AS records,
           count(DISTINCT (customer_name, product, category, issue_description, ticket_created_date)) AS variants,
           count(DISTINCT customer_name) AS customers, min(row_no) AS first_row, max(row_no) AS last_row
    FROM ticket_export WHERE ticket_id != '' AND issue_description != ''
    GROUP BY ticket_id HAVING count(*) > 1"""

# The exact value of a generated ID is unspecified, so any unique ID in the right format works here.
PREPARED_TICKETS = f"""
    SELECT row_no, 'T-' || nullif(raw.ticket_id, '') AS given_id,
           coalesce(given_id, 'T-' || upper(md5(row_no::VARCHAR))) AS ticket_id,
           coalesce({shared.strip_whitespace("nullif(customer_name, '')")}, 'Unknown') AS customer,
           coalesce(nullif(trim(
               coalesce({shared.strip_whitespace("product")}, '') || ' - ' || coalesce(nullif(raw.category, ''), 'other'),
               ' -'), ''), 'Support Ticket') AS subject,
           {shared.strip_whitespace("issue_description")} AS body,
           {shared.map_category("raw.category")} AS category, created_at
    FROM ticket_export AS raw JOIN ({NORMALIZED_TIMESTAMPS}) USING (row_no)
    WHERE issue_description != ''"""

ACCEPTED_TICKETS = f"""
    SELECT * FROM ({PREPARED_TICKETS})
    WHERE regexp_full_match(ticket_id, 'T-[A-Za-z0-9]+') AND customer != '' AND body != ''"""

STAGE_COUNTS = f"""
    WITH prepared AS ({PREPARED_TICKETS}), landed AS ({ACCEPTED_TICKETS}),
    silver AS ({shared.get_latest_tickets("landed", "row_no")}), gold AS ({shared.to_gold_documents("silver")})
    SELECT 1 AS stage_no, 'exported' AS stage, count(*) AS row_count FROM ticket_export
    UNION ALL SELECT 2, 'prepared', count(*) FROM prepared
    UNION ALL SELECT 3, 'dead_letter', count(*) FROM prepared ANTI JOIN landed USING (row_no)
    UNION ALL SELECT 4, 'landing', count(*) FROM landed
    UNION ALL SELECT 5, 'bronze', count(*) FROM landed
    UNION ALL SELECT 6, 'silver', count(*) FROM silver
    UNION ALL SELECT 7, 'gold', count(*) FROM gold
    UNION ALL SELECT 8, 'indexed', count(*) FROM ({shared.chunks("gold")})"""
