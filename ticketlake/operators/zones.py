"""Bronze-to-silver and silver-to-gold transformations for tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, desc, expr, first, lit, lower, struct, trim

from ticketlake.partitioning import skew_join, top_k_per_group
from ticketlake.schema import GOLD_FIELDS, TICKET_FIELDS


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Trim spaces from the subject and body and lowercase the category, preserving nulls."""
    return tickets.withColumns(
        {
            "subject": trim("subject"),
            "body": trim("body"),
            "category": lower("category"),
        }
    )


def get_latest_tickets(tickets: DataFrame, order_by: Column | str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each ticket id. Null ids form a single group."""
    return top_k_per_group(tickets, ["ticket_id"], [desc(order_by)], 1, "_place").drop(
        "_place"
    )


def build_silver_rows(tickets: DataFrame, order_by: Column | str) -> DataFrame:
    """Build silver rows from a batch by selecting and cleaning the latest version of each ticket."""
    return clean_tickets(get_latest_tickets(tickets, order_by)).select(*TICKET_FIELDS)


def document_text() -> Column:
    """Concatenate a ticket's subject and body, skipping nulls but not empty strings."""
    return concat_ws(". ", "subject", "body").alias("document_text")


def to_gold_documents(silver: DataFrame) -> DataFrame:
    """Project silver rows to the gold schema."""
    return silver.select(
        "ticket_id", "customer", "category", document_text(), "created_at"
    )


def gold_rows(
    silver: DataFrame, skipped_observation: Observation | None = None
) -> DataFrame:
    """Build a gold document for each ticket id that has exactly one silver row.

    Rows with a null or duplicate id are skipped as ambiguous; ``skipped_observation`` records their count as ``rows``.
    """
    any_row = first(struct(*TICKET_FIELDS[1:])).alias("row")
    by_id = silver.groupBy("ticket_id").agg(expr("count(*) AS copies"), any_row)
    is_ambiguous = "ticket_id IS NULL OR copies > 1"
    if skipped_observation:
        by_id = by_id.observe(
            skipped_observation,
            expr(f"coalesce(sum(IF({is_ambiguous}, copies, 0)), 0) AS rows"),
        )
    return to_gold_documents(
        by_id.where(f"NOT ({is_ambiguous})").select("ticket_id", "row.*")
    )


def upsert_gold_rows(
    gold: DataFrame, silver: DataFrame, skipped_observation: Observation | None = None
) -> DataFrame:
    """Return ``gold`` with the output of :func:`gold_rows` upserted by ticket id.

    The join key is unique on both sides, so each table is scanned and shuffled once and there is no key skew.
    """
    struct_sql = f"struct({', '.join(GOLD_FIELDS[1:])})"
    incoming = gold_rows(silver, skipped_observation).selectExpr(
        "ticket_id", f"{struct_sql} AS new"
    )
    joined = gold.selectExpr("ticket_id", f"{struct_sql} AS old").join(
        incoming, "ticket_id", "full"
    )
    return joined.selectExpr("ticket_id", "coalesce(new, old) AS row").select(
        "ticket_id", "row.*"
    )


def drop_stale_versions(tickets: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop rows from ``tickets`` for which ``existing`` has a version with a higher ``msg_offset``."""
    max_offsets = existing.groupBy("ticket_id").agg(
        F.max("msg_offset").alias("_newest")
    )
    return (
        skew_join(tickets, max_offsets, "ticket_id", "left")
        .where("(msg_offset < _newest) IS NOT TRUE")
        .drop("_newest")
    )


def upsert(target: DataFrame, source: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Return ``target`` after upserting ``source``, which must have the same columns and one row per key.

    Matched rows are overwritten with the source values, unmatched source rows are inserted, and nothing is
    deleted. Null keys never match. An added ``action`` column records the outcome for each row:
    ``kept``, ``unchanged``, ``updated`` or ``inserted``.

    Uses a left join and an anti join instead of a full outer join, which Spark can neither broadcast nor
    split for skew. With a small source, this avoids shuffling the target's wide rows.
    """
    struct_sql = f"struct({', '.join(target.columns)})"
    incoming = source.selectExpr(key, f"{struct_sql} AS _incoming")
    existing = skew_join(target, incoming, key, "left").selectExpr(
        *(
            f"IF(_incoming IS NULL, {name}, _incoming.{name}) AS {name}"
            for name in target.columns
        ),
        f"CASE WHEN _incoming IS NULL THEN 'kept' WHEN _incoming = {struct_sql} THEN 'unchanged' ELSE 'updated' END"
        " AS action",
    )
    inserted = source.join(target.select(key).distinct(), key, "left_anti")
    return existing.unionByName(inserted.withColumn("action", lit("inserted")))
