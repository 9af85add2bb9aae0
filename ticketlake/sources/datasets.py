"""Help desk input datasets, each stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake import schema

SCHEMAS = {
    "ticket_export": (
        "row_no bigint, ticket_id string, customer_name string, customer_email string, product string, "
        "category string, issue_description string, resolution_notes string, priority string, "
        "status string, channel string, region string, ticket_created_date string, "
        "ticket_resolved_date string"
    ),
    "ticket_messages": schema.MESSAGE_SCHEMA,
    "landing_lines": "line_no bigint, batch_no int, line_text string",
    "bronze_tickets": f"arrival_no bigint, load_no int, {schema.TICKET_SCHEMA}",
    "silver_tickets": schema.TICKET_SCHEMA,
    "gold_tickets": schema.GOLD_SCHEMA,
    "passages": schema.PASSAGE_SCHEMA,
    "questions": schema.QUESTION_SCHEMA,
    "judgments": "query_id bigint, chunk_id string, grade int",
    "agent_requests": (
        "request_id bigint, asked_at timestamp, question string, model_reply string, "
        "ratings array<struct<chunk_id: string, reply: string>>"
    ),
    "search_hits": "request_id bigint, list_no int, chunk_id string, score double",
    "stage_events": schema.STAGE_EVENT_SCHEMA,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
