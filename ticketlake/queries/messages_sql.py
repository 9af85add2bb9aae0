"""DuckDB SQL equivalents of the queries in :mod:`ticketlake.queries.messages`."""

from ticketlake.queries import shared_sql as shared
from ticketlake.schema import TICKET_FIELDS

TICKET_COLUMNS = ", ".join(
    f"max(content) FILTER (name = '{field}') AS {field}" for field in TICKET_FIELDS
)


def parse_strict_json(text: str) -> str:
    """Build a SQL expression that parses ``text`` as strict JSON, yielding null if it is invalid.

    DuckDB accepts trailing commas, NaN and infinity, which are not valid JSON, so these are rejected explicitly.
    """
    masked_json = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    has_nonstandard_syntax = rf"regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"IF(json_valid({text}) AND NOT {has_nonstandard_syntax}, {text}, NULL)::JSON"
    )


def members(relation: str, key_column: str) -> str:
    """Build SQL that explodes the JSON objects in column ``doc`` into ``name``, ``kind`` and ``content``.

    If an object has duplicate keys, the last occurrence is kept.
    """
    return f"""
        SELECT {key_column}, member.key AS name, member.type AS kind,
               IF(member.type = 'NULL', NULL, member.value ->> '$') AS content
        FROM {relation}, json_each(IF(json_type(doc) = 'OBJECT', doc, '{{}}')) AS member
        QUALIFY row_number() OVER (PARTITION BY {key_column}, member.key ORDER BY member.id DESC) = 1"""


def _violations(members_relation: str) -> str:
    return f"""
        SELECT msg_offset, 1 AS precedence, IF(doc IS NULL, 'malformed', 'not_object') AS rule, NULL AS field
        FROM parsed WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
        UNION ALL
        SELECT msg_offset, 2, 'required', name
        FROM (SELECT msg_offset, unnest({shared.FIELD_LIST}) AS name FROM parsed WHERE json_type(doc) = 'OBJECT')
        ANTI JOIN {members_relation} USING (msg_offset, name)
        UNION ALL
        SELECT msg_offset, 2 + list_position(['additional', 'type', 'pattern', 'min_length', 'enum'], rule), rule, name
        FROM (SELECT *, CASE
                  WHEN NOT list_contains({shared.FIELD_LIST}, name) THEN 'additional'
                  WHEN kind != 'VARCHAR' THEN 'type'
                  WHEN name = 'ticket_id' AND NOT regexp_full_match(content, 'T-[A-Za-z0-9]+') THEN 'pattern'
                  WHEN name IN ('customer', 'subject', 'body') AND content = '' THEN 'min_length'
                  WHEN name = 'category' AND content NOT IN {shared.CATEGORIES} THEN 'enum' END AS rule
              FROM {members_relation})
        WHERE rule IS NOT NULL"""


def _first_errors(violations_relation: str) -> str:
    return f"""
        SELECT msg_offset, rule AS error, field FROM {violations_relation}
        QUALIFY row_number() OVER (
            PARTITION BY msg_offset ORDER BY precedence, list_position({shared.FIELD_LIST}, field), field) = 1"""


# Validation CTEs, ending with `verdicts` (one row per offset) and `deliveries` (one row per delivery).
WITH_VALIDATION_RESULTS = f"""
    WITH parsed AS MATERIALIZED (
        SELECT msg_offset, published_at, nullif(msg_key, '') AS msg_key, payload, {parse_strict_json("payload")} AS doc
        FROM (SELECT DISTINCT *, try(decode(msg_value)) AS payload FROM ticket_messages)),
    members AS MATERIALIZED ({members("parsed", "msg_offset")}),
    violations AS ({_violations("members")}),
    verdicts AS MATERIALIZED (
        SELECT * EXCLUDE (doc) FROM parsed
        LEFT JOIN ({_first_errors("violations")}) USING (msg_offset)
        LEFT JOIN (SELECT msg_offset, {TICKET_COLUMNS} FROM members GROUP BY msg_offset) USING (msg_offset)),
    deliveries AS (SELECT verdicts.* FROM ticket_messages JOIN verdicts USING (msg_offset))"""

VALIDATION_RESULTS = f"""{WITH_VALIDATION_RESULTS}
    SELECT msg_offset, msg_key, error IS NULL AS is_valid, error, field,
           IF(error IS NULL, coalesce(msg_key = ticket_id, false), NULL) AS key_matches
    FROM verdicts"""

RULE_COUNTS = f"""{WITH_VALIDATION_RESULTS}
    SELECT rule, coalesce(field, '') AS field, count(*) AS messages, min(msg_offset) AS first_offset
    FROM violations GROUP BY ALL"""

REJECTS_BY_DAY = f"""{WITH_VALIDATION_RESULTS},
    dated AS (SELECT *, {shared.utc_day("published_at")} AS day, count(*) OVER (PARTITION BY day) AS that_day
              FROM verdicts)
    SELECT day, error, count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys,
           min(msg_offset) AS first_offset, count(*) / max(that_day) AS share_of_day
    FROM dated WHERE error IS NOT NULL GROUP BY day, error"""

REPLAYED_DEAD_LETTERS = f"""{WITH_VALIDATION_RESULTS},
    kept AS (
        SELECT * REPLACE (
            IF(name = 'category' AND kind = 'VARCHAR', {shared.map_category("content")}, content) AS content)
        FROM members WHERE list_contains({shared.FIELD_LIST}, name) AND NOT (name = 'customer' AND kind = 'NULL')),
    repaired AS (
        SELECT * FROM kept
        UNION ALL
        SELECT msg_offset, 'customer', 'VARCHAR', 'Unknown' FROM parsed
        WHERE json_type(doc) = 'OBJECT' AND msg_offset NOT IN (SELECT msg_offset FROM kept WHERE name = 'customer')),
    remaining AS ({_violations("repaired")}),
    again AS ({_first_errors("remaining")}),
    recovered AS (SELECT msg_offset, {TICKET_COLUMNS} FROM repaired ANTI JOIN again USING (msg_offset) GROUP BY ALL)
    SELECT msg_offset, verdicts.error AS error_before, again.error AS error_after, again.error IS NULL AS recovered,
           recovered.* EXCLUDE (msg_offset)
    FROM verdicts LEFT JOIN again USING (msg_offset) LEFT JOIN recovered USING (msg_offset)
    WHERE verdicts.error IS NOT NULL"""

# Exact counts for the values that `approx_daily_reach` estimates.
EXACT_DAILY_REACH = f"""{WITH_VALIDATION_RESULTS}
    SELECT period, count(*) AS deliveries, count(DISTINCT ticket_id) AS tickets, count(DISTINCT customer) AS customers
    FROM (SELECT *, unnest([{shared.utc_day("published_at")}::VARCHAR, 'all']) AS period FROM deliveries)
    WHERE error IS NULL GROUP BY period"""

LATE_MESSAGES = """
    WITH behind AS (
        SELECT epoch_us(max(published_at) OVER (ORDER BY msg_offset)) - epoch_us(published_at) AS lag_us
        FROM (SELECT DISTINCT msg_offset, published_at FROM ticket_messages))
    SELECT delay_seconds, count(lag_us) AS too_late, too_late / nullif((SELECT count(*) FROM behind), 0) AS share
    FROM (SELECT unnest([60, 3600, 86400, 259200, 604800]) AS delay_seconds)
    LEFT JOIN behind ON lag_us > delay_seconds::BIGINT * 1000000 GROUP BY delay_seconds"""
