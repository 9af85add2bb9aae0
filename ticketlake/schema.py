"""Spark DDL schemas for the lake's record types."""

# Ticket fields in column order, allowed categories and the ticket ID pattern.
TICKET_FIELDS = ("ticket_id", "customer", "subject", "body", "category", "created_at")
CATEGORIES = ("account", "billing", "technical", "other")
TICKET_ID_PATTERN = r"^T-[A-Za-z0-9]+\z"

GOLD_FIELDS = ("ticket_id", "customer", "category", "document_text", "created_at")

TICKET_SCHEMA = ", ".join(f"{field} string" for field in TICKET_FIELDS)
GOLD_SCHEMA = ", ".join(f"{field} string" for field in GOLD_FIELDS)
PREPARED_TICKET_SCHEMA = f"row_no bigint, given_id string, {TICKET_SCHEMA}"

MESSAGE_SCHEMA = (
    "msg_offset bigint, published_at timestamp, msg_key string, msg_value binary"
)
LANDED_TICKET_SCHEMA = f"{TICKET_SCHEMA}, msg_offset bigint"
# A payload that is not valid UTF-8 cannot be a JSON string, so it is stored in payload_bytes instead.
DEAD_LETTER_SCHEMA = (
    "msg_offset bigint, published_at timestamp, msg_key string, "
    "payload string, payload_bytes binary, error string"
)

PASSAGE_SCHEMA = (
    "chunk_id string, ticket_id string, text string, embedding array<float>"
)
QUESTION_SCHEMA = (
    "query_id bigint, question string, category string, embedding array<float>"
)

STAGE_EVENT_SCHEMA = (
    "run_id string, event_type string, event_time timestamp, "
    "job_namespace string, job_name string, producer string"
)

# Refresh stages in execution order. Each value is the job_name of that stage's events.
INGEST_STAGE = "kafka_ingest"
BRONZE_STAGE = "bronze_ingest"
SILVER_STAGE = "silver_merge"
GOLD_STAGE = "gold_merge"
INDEX_STAGE = "vector_index_build"
STAGES = (INGEST_STAGE, BRONZE_STAGE, SILVER_STAGE, GOLD_STAGE, INDEX_STAGE)
