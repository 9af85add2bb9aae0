"""DuckDB SQL fragments shared by multiple queries."""

FIELDS = "ticket_id, customer, subject, body, category, created_at"
FIELD_LIST = "['ticket_id', 'customer', 'subject', 'body', 'category', 'created_at']"
CATEGORIES = "('account', 'billing', 'technical', 'other')"

UNICODE_SPACE = r"\t-\r\x85\p{Z}"
WHITESPACE = rf"{UNICODE_SPACE}\x1c-\x1f"


def strip_whitespace(text: str, char_class: str = WHITESPACE) -> str:
    return f"regexp_replace({text}, '^[{char_class}]+|[{char_class}]+$', '', 'g')"


def pieces(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE}]+')"


def tokenize(text: str) -> str:
    return pieces(f"lower({text})")


def token_overlap_ratio(question: str, text: str) -> str:
    question_tokens = f"list_distinct({tokenize(question)})"
    return f"coalesce(len(list_intersect({question_tokens}, {tokenize(text)})) / nullif(len({question_tokens}), 0), 0)"


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def parse_timestamp(local_time: str, offset: str) -> str:
    """Return SQL that parses an ISO local datetime and a ``+HH:MM`` offset, yielding null if either is invalid."""
    minutes = f"(TRY_CAST({offset}[2:3] AS INT) * 60 + TRY_CAST({offset}[5:6] AS INT))"
    interval = f"to_minutes(IF({offset}[1] = '-', -1, 1) * {minutes})"
    valid = f"{minutes} <= 18 * 60 AND {offset}[5] < '6' AND {local_time}[1:4] > '0000' AND {local_time}[12:13] < '24'"
    return f"IF({valid}, make_timestamptz(epoch_us(TRY_CAST({local_time} AS TIMESTAMP) - {interval})), NULL)"


def map_category(text: str) -> str:
    key = f"lower({strip_whitespace(text)})"
    return f"""CASE WHEN {key} IN ('billing', 'billing inquiry', 'refund', 'payment') THEN 'billing'
                    WHEN {key} IN ('technical', 'technical issue', 'bug') THEN 'technical'
                    WHEN {key} IN ('account', 'login', 'password') THEN 'account'
                    ELSE 'other' END"""


def clean_tickets(tickets: str) -> str:
    return f"""
        SELECT * REPLACE (trim(subject, ' ') AS subject, trim(body, ' ') AS body, lower(category) AS category)
        FROM {tickets}"""


def get_latest_tickets(tickets: str, order_by: str) -> str:
    return f"{clean_tickets(tickets)} QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY {order_by} DESC) = 1"


def to_gold_documents(tickets: str) -> str:
    return f"""
        SELECT ticket_id, customer, category, concat_ws('. ', subject, body) AS document_text, created_at
        FROM {tickets}"""


def split_sentences(text: str) -> str:
    """Return SQL that splits text into sentences, each ending at ``[.!?]`` plus whitespace or at the end of text."""
    matches = f"regexp_extract_all({strip_whitespace(text)}, '(?s)(.*?[.!?])[{WHITESPACE}]+|.+')"
    return f"list_transform({matches}, lambda sentence: {strip_whitespace('sentence')})"


def chunks(gold: str, settings: str = "(VALUES (300, 1))") -> str:
    """Return SQL that chunks ``gold`` for each (max_chars, overlap) row, adding one sentence per recursive step."""
    return f"""
        WITH RECURSIVE split AS MATERIALIZED (SELECT ticket_id, {split_sentences("document_text")} AS parts FROM {gold}),
        steps(ticket_id, max_chars, overlap, lengths, chunk_index, first_sentence, last_sentence) AS (
            SELECT ticket_id, max_chars, overlap, list_transform(parts, lambda part: length(part)), 0, 0, 0
            FROM split, {settings} AS settings(max_chars, overlap)
            WHERE len(parts) > 0
            UNION ALL
            SELECT ticket_id, max_chars, overlap, lengths, chunk_index + closes::INT,
                   IF(closes, greatest(first_sentence, last_sentence + 1 - overlap), first_sentence), last_sentence + 1
            FROM (SELECT *, list_sum(lengths[first_sentence + 1 : last_sentence + 2]) > max_chars AS closes
                  FROM steps WHERE last_sentence + 1 < len(lengths))),
        spans AS (SELECT * EXCLUDE (lengths, last_sentence), max(last_sentence) AS last_sentence
                  FROM steps GROUP BY ALL)
        SELECT ticket_id || '-c' || chunk_index AS chunk_id, spans.*,
               array_to_string(parts[first_sentence + 1 : last_sentence + 1], ' ') AS text
        FROM spans JOIN split USING (ticket_id)"""


def l2_norm(vector: str) -> str:
    """Return SQL for a vector's L2 norm, yielding null unless it has exactly 64 elements, all finite."""
    valid = (
        f"len({vector}) = 64 AND len(list_filter({vector}, lambda x: isfinite(x))) = 64"
    )
    return f"IF({valid}, sqrt(list_sum(list_transform({vector}, lambda x: x::DOUBLE * x))), NULL)"


def cosine_similarity(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two rows with ``embedding`` and ``norm`` columns."""
    norm_product = f"({left}.norm * {right}.norm)"
    dot_product = (
        f"list_dot_product({left}.embedding::DOUBLE[], {right}.embedding::DOUBLE[])"
    )
    return f"CASE WHEN {norm_product} = 0 THEN 0 WHEN {norm_product} > 0 THEN {dot_product} / {norm_product} END"
