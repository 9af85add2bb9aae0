"""Transform a raw help-desk export into six-field tickets, and report on the export's data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    nullif,
    row_number,
    try_element_at,
)

from ticketlake.functions.text import strip
from ticketlake.functions.timestamps import iso_timestamp

# Maps the export columns used to build tickets to their target names.
EXPORT_COLUMNS = {
    "ticket_id": "ticket_id",
    "customer_name": "customer",
    "product": "product",
    "category": "category",
    "issue_description": "body",
    "ticket_created_date": "created_at",
}
# Free-text synonyms for each category; anything else maps to 'other'.
CATEGORY_SYNONYMS = {
    "billing": ("billing", "billing inquiry", "refund", "payment"),
    "technical": ("technical", "technical issue", "bug"),
    "account": ("account", "login", "password"),
}
# Defaults for values that are missing or invalid in the export.
DEFAULT_CUSTOMER = "Unknown"
DEFAULT_SUBJECT = "Support Ticket"
DEFAULT_CATEGORY = "other"
DEFAULT_CREATED_AT = "2026-01-01T00:00:00+00:00"

_GENERATED_ID_DIGITS = 32


def category_key(category: Column | str) -> Column:
    """Trim and lowercase a free-text category to form its synonym lookup key."""
    return lower(strip(category))


def known_category(category: Column | str) -> Column:
    """Look up the category for a free-text value; return null unless the whole value matches a synonym."""
    map_entries = (
        f"'{synonym}', '{name}'"
        for name, synonyms in CATEGORY_SYNONYMS.items()
        for synonym in synonyms
    )
    return try_element_at(
        expr(f"map({', '.join(map_entries)})"), category_key(category)
    )


def normalize_category(category: Column | str) -> Column:
    """Map any free-text value to one of the four categories."""
    return coalesce(known_category(category), lit(DEFAULT_CATEGORY))


def filter_described_records(export: DataFrame) -> DataFrame:
    """Keep records with a description and rename their columns to ticket names. Missing columns become null."""
    if "issue_description" not in export.columns:
        raise ValueError(
            f"the export has no issue_description column, only {export.columns}"
        )
    select_exprs = (
        f"{source if source in export.columns else 'CAST(NULL AS string)'} AS {target}"
        for source, target in EXPORT_COLUMNS.items()
    )
    return export.selectExpr("row_no", *select_exprs).where("body != ''")


def earliest_records(records: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` records with the smallest ``row_no``; each task keeps only its local top ``limit``."""
    return records.orderBy("row_no").limit(limit)


def working_set(export: DataFrame, limit: int = 2000) -> DataFrame:
    """Return the first ``limit`` records that have a description, values unchanged, with a 1-based ``position``."""
    position = row_number().over(Window.partitionBy(lit(0)).orderBy("row_no"))
    records = earliest_records(filter_described_records(export), limit)
    return records.select(
        "row_no", position.alias("position"), *EXPORT_COLUMNS.values()
    )


def prepare_tickets(export: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Build one ticket per record that has a description, optionally limited to the first ``max_rows``.

    ``row_no`` is kept, and ``given_id`` is the id if the export supplied it. A record without an id gets
    one from a hash of its row number and values: unlike a random id, it is stable across task retries.
    """
    records = filter_described_records(export)
    if max_rows is not None:
        records = earliest_records(records, max_rows)
    cleaned = records.selectExpr(
        "row_no", *(f"nullif({name}, '') AS {name}" for name in EXPORT_COLUMNS.values())
    )
    generated_id_sql = (
        f"upper(left(sha2(to_json(struct(*)), 256), {_GENERATED_ID_DIGITS}))"
    )
    subject = concat_ws(
        " - ", strip("product"), coalesce("category", lit(DEFAULT_CATEGORY))
    )
    return cleaned.select(
        "row_no",
        expr("'T-' || ticket_id AS given_id"),
        expr(f"'T-' || coalesce(ticket_id, {generated_id_sql}) AS ticket_id"),
        coalesce(strip("customer"), lit(DEFAULT_CUSTOMER)).alias("customer"),
        coalesce(nullif(strip(subject, " -"), lit("")), lit(DEFAULT_SUBJECT)).alias(
            "subject"
        ),
        strip("body").alias("body"),
        normalize_category("category").alias("category"),
        coalesce(iso_timestamp("created_at"), lit(DEFAULT_CREATED_AT)).alias(
            "created_at"
        ),
    )


def timestamp_report(export: DataFrame) -> DataFrame:
    """Report each row's creation date as an ISO-8601 string and a timestamp, and whether the default was used."""
    return (
        export.select("row_no", iso_timestamp("ticket_created_date").alias("readable"))
        .withColumn("created_at", coalesce("readable", lit(DEFAULT_CREATED_AT)))
        .selectExpr(
            "row_no",
            "created_at",
            "CAST(created_at AS timestamp) AS created_ts",
            "readable IS NULL AS defaulted",
        )
    )


def category_report(export: DataFrame) -> DataFrame:
    """Report the mapping and frequency of each free-text category, to help find missing synonyms."""
    category_counts = export.groupBy("category").count()
    total = category_counts.agg(F.sum("count")).scalar()
    return (
        category_counts.groupBy(
            coalesce(category_key("category"), lit("")).alias("raw_key")
        )
        .agg(F.sum("count").alias("tickets"), count("category").alias("spellings"))
        .select(
            "raw_key",
            normalize_category("raw_key").alias("category"),
            known_category("raw_key").isNotNull().alias("known"),
            "tickets",
            "spellings",
            (col("tickets") / total).alias("share"),
        )
    )


def id_conflicts(export: DataFrame) -> DataFrame:
    """Report duplicate ids among records that have a description, with the number of distinct records per id."""
    return (
        filter_described_records(export)
        .where("ticket_id != ''")
        .groupBy(*EXPORT_COLUMNS.values())
        .agg(
            expr("count(*) AS records"),
            expr("min(row_no) AS first_row"),
            expr("max(row_no) AS last_row"),
        )
        .groupBy("ticket_id")
        .agg(
            expr("sum(records) AS records"),
            expr("count(*) AS variants"),
            expr("count(DISTINCT customer) AS customers"),
            expr("min(first_row) AS first_row"),
            expr("max(last_row) AS last_row"),
        )
        .where("records > 1")
    )
