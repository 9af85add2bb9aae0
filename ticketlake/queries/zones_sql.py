"""DuckDB SQL equivalents of :mod:`ticketlake.queries.zones`."""

from ticketlake.queries import messages_sql
from ticketlake.queries import shared_sql as shared
from ticketlake.queries.shared_sql import FIELDS
from ticketlake.schema import TICKET_FIELDS

# CTEs that parse landing lines. The final CTE, `landed`, has one ticket per non-blank line.
WITH_LANDED = rf"""
    WITH lines AS MATERIALIZED (
        SELECT line_no, batch_no, {messages_sql.parse_strict_json("line_text")} AS doc
        FROM landing_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')),
    line_members AS MATERIALIZED ({messages_sql.members("lines", "line_no")}),
    landed AS (
        SELECT line_no, batch_no, {messages_sql.TICKET_COLUMNS}
        FROM lines LEFT JOIN line_members USING (line_no) GROUP BY line_no, batch_no)"""

STRICT_LOAD = f"""{WITH_LANDED},
    checked AS (
        SELECT batch_no, any_value(json_type(doc)) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
               count(content) FILTER (list_contains({shared.FIELD_LIST}, name)) < 6 AS lacks,
               bool_or(NOT list_contains({shared.FIELD_LIST}, name)) AS adds,
               bool_or(list_contains({shared.FIELD_LIST}, name) AND kind NOT IN ('VARCHAR', 'NULL')) AS mistypes
        FROM lines LEFT JOIN line_members USING (line_no) GROUP BY line_no, batch_no)
    SELECT batch_no, count(is_object) AS line_count, count(*) FILTER (NOT is_object) AS broken,
           count(*) FILTER (is_object AND lacks) AS with_missing, count(*) FILTER (adds) AS with_extra,
           count(*) FILTER (mistypes) AS with_wrong_type,
           broken + with_missing + with_extra + with_wrong_type = 0 AS accepted, IF(accepted, line_count, 0) AS loaded
    FROM (SELECT DISTINCT batch_no FROM landing_lines) LEFT JOIN checked USING (batch_no) GROUP BY batch_no"""


def upsert_silver(source: str, order_by: str) -> str:
    return f"""
        WITH source AS (SELECT {FIELDS} FROM ({shared.get_latest_tickets(source, order_by)}))
        SELECT source.* FROM source LEFT JOIN silver_tickets USING (ticket_id)
        UNION ALL
        SELECT * FROM silver_tickets ANTI JOIN source USING (ticket_id)"""


def upsert_gold(silver: str) -> str:
    return f"""
        WITH source AS ({shared.to_gold_documents(silver)} QUALIFY count(ticket_id) OVER (PARTITION BY ticket_id) = 1)
        SELECT * FROM source UNION ALL SELECT * FROM gold_tickets ANTI JOIN source USING (ticket_id)"""


def with_failure_reasons(silver: str) -> str:
    return f"""
        SELECT *, list_filter([
            IF(ticket_id IS NULL, 'ticket_id_not_null', NULL),
            IF(count(ticket_id) OVER (PARTITION BY ticket_id) > 1, 'ticket_id_unique', NULL),
            IF(body IS NULL, 'body_not_null', NULL),
            IF(category NOT IN {shared.CATEGORIES}, 'category_in_set', NULL)
        ], lambda reason: reason IS NOT NULL) AS reasons
        FROM {silver}"""


def _with_created_ts(tickets: str) -> str:
    timestamp_pattern = (
        r"^(\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?)([Zz]|[+-]\d\d:\d\d)$"
    )
    return f"""
        SELECT *, {shared.parse_timestamp("local_time", "shift")} AS created_ts
        FROM (SELECT *, upper(regexp_extract(created_at, '{timestamp_pattern}', 1))[1:26] AS local_time,
                     replace(upper(regexp_extract(created_at, '{timestamp_pattern}', 2)), 'Z', '+00:00') AS shift
              FROM {tickets})"""


MERGED_SILVER = upsert_silver("bronze_tickets", "arrival_no")

MERGED_GOLD = upsert_gold("silver_tickets")

QUALITY_REPORT = f"""
    WITH judged AS ({with_failure_reasons("silver_tickets")}),
    counted AS (
        SELECT expectation, (SELECT count(*) FROM judged) AS row_count,
               (SELECT count(*) FROM judged WHERE list_contains(reasons, expectation)) AS unexpected
        FROM unnest(['ticket_id_not_null', 'ticket_id_unique', 'body_not_null', 'category_in_set']) AS e(expectation))
    SELECT *, unexpected = 0 AS success, (sum(success::INT) OVER ())::INT AS passed, passed = 4 AS gate_passed
    FROM counted"""

QUARANTINED_ROWS = (
    f"SELECT * FROM ({with_failure_reasons('silver_tickets')}) WHERE len(reasons) > 0"
)

DATE_CHECKS = f"""
    SELECT arrival_no, ticket_id, created_ts IS NOT NULL AS is_date_time, created_ts
    FROM ({_with_created_ts("bronze_tickets")})"""

LATEST_VERSIONS = f"""
    WITH counted AS (
        SELECT * EXCLUDE (load_no), count(*) OVER ticket AS arrivals, count(DISTINCT load_no) OVER ticket AS loads
        FROM bronze_tickets WINDOW ticket AS (PARTITION BY ticket_id))
    {shared.get_latest_tickets("counted", "arrival_no")}"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"IF(bool_or(target.ticket_id IS NOT NULL AND target.{name} IS DISTINCT FROM source.{name}), '{name}', NULL)"
    for name in TICKET_FIELDS[1:]
)
CHANGE_FEED = f"""
    SELECT ticket_id,
           CASE WHEN target_rows = 0 THEN 'insert' WHEN len(changed_fields) > 0 THEN 'update' ELSE 'unchanged' END
               AS action,
           target_rows, changed_fields
    FROM (SELECT source.ticket_id, count(target.ticket_id) AS target_rows,
                 list_filter([{_CHANGED_FIELD_EXPRS}], lambda name: name IS NOT NULL) AS changed_fields
          FROM ({shared.get_latest_tickets("bronze_tickets", "arrival_no")}) AS source
          LEFT JOIN silver_tickets AS target ON source.ticket_id = target.ticket_id
          WHERE source.ticket_id IS NOT NULL GROUP BY source.ticket_id)"""

VERSION_HISTORY = f"""
    WITH islands AS (
        SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY arrival_no)
                  - row_number() OVER (PARTITION BY {FIELDS} ORDER BY arrival_no) AS island
        FROM ({shared.clean_tickets("bronze_tickets")}) WHERE ticket_id IS NOT NULL),
    versions AS (SELECT {FIELDS}, min(arrival_no) AS from_arrival, count(*) AS arrivals
                 FROM islands GROUP BY {FIELDS}, island)
    SELECT ticket_id, (row_number() OVER ticket)::INT AS version_no, customer, subject, body, category, created_at,
           from_arrival, lead(from_arrival) OVER ticket AS to_arrival, arrivals
    FROM versions WINDOW ticket AS (PARTITION BY ticket_id ORDER BY from_arrival)"""

DISTINCT_VERSIONS = f"""
    SELECT {FIELDS}, count(*) AS copies, min(arrival_no) AS first_arrival, max(arrival_no) AS last_arrival,
           min(load_no) AS first_load
    FROM bronze_tickets GROUP BY ALL"""

RECONCILIATION = """
    WITH ids AS (SELECT ticket_id AS id FROM bronze_tickets UNION SELECT ticket_id FROM silver_tickets
                 UNION SELECT ticket_id FROM gold_tickets UNION SELECT ticket_id FROM passages)
    SELECT id AS ticket_id,
           (SELECT count(*) FROM bronze_tickets AS zone WHERE zone.ticket_id = id) AS bronze_rows,
           (SELECT count(*) FROM silver_tickets AS zone WHERE zone.ticket_id = id) AS silver_rows,
           id IN (SELECT ticket_id FROM gold_tickets) AS in_gold,
           (SELECT count(*) FROM passages AS zone WHERE zone.ticket_id = id) AS chunks,
           (SELECT bool_or(concat_ws('. ', subject, body) = document_text)
            FROM silver_tickets AS zone JOIN gold_tickets USING (ticket_id) WHERE zone.ticket_id = id) AS gold_current
    FROM ids WHERE id IS NOT NULL"""

MONTHLY_VOLUME = f"""
    WITH filed AS (
        SELECT coalesce(strftime({shared.utc_day("created_ts")}, '%Y-%m'), 'unknown') AS month,
               coalesce(category, 'unknown') AS category, customer, count(*) AS filings
        FROM ({_with_created_ts("gold_tickets")}) GROUP BY 1, 2, 3)
    SELECT month, category, sum(filings)::BIGINT AS tickets, count(customer) AS customers,
           first(customer ORDER BY filings DESC, customer) FILTER (customer IS NOT NULL) AS top_customer,
           coalesce(max(filings) FILTER (customer IS NOT NULL), 0) AS top_customer_tickets
    FROM filed GROUP BY month, category"""

ERASED_ROWS = """
    WITH stored AS (
        SELECT 'bronze' AS store, ticket_id, customer FROM bronze_tickets
        UNION ALL SELECT 'silver', ticket_id, customer FROM silver_tickets
        UNION ALL SELECT 'gold', ticket_id, customer FROM gold_tickets
        UNION ALL SELECT 'index', ticket_id, NULL FROM passages),
    named AS (SELECT store, nullif(ticket_id, '') AS id, customer = 'Quillomar Freight Desk' AS theirs FROM stored),
    judged AS (SELECT store, id, (theirs OR id IN (SELECT id FROM named WHERE theirs)) IS TRUE AS goes FROM named)
    SELECT store, count(goes) AS rows_before, count(*) FILTER (NOT goes) AS rows_after,
           count(DISTINCT id) FILTER (goes) AS tickets_erased
    FROM (VALUES ('bronze'), ('silver'), ('gold'), ('index')) AS stores(store) LEFT JOIN judged USING (store)
    GROUP BY store"""
