"""Queries that merge, validate and report on the bronze, silver and gold zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import quality, zone_reports, zones
from ticketlake.plans import erasure, lakehouse
from ticketlake.queries.inputs import create_working_lake
from ticketlake.session import create_work_dir
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.tables import Table


def load_bronze_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the landing batches without schema drift into an empty bronze table; return one row per batch."""
    bronze = create_working_lake(spark, data_dir).bronze
    return lakehouse.load_bronze_strictly(
        bronze, read_dataset(spark, data_dir, "landing_lines")
    )


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest cleaned version of each bronze ticket into silver and return the updated table."""
    silver = create_working_lake(spark, data_dir, "silver_tickets").silver
    lakehouse.merge_silver(
        silver, read_dataset(spark, data_dir, "bronze_tickets"), "arrival_no"
    )
    return silver.read()


def upsert_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a document into gold for each silver ticket with a unique ID and return the updated table."""
    gold = create_working_lake(spark, data_dir, "gold_tickets").gold
    lakehouse.merge_gold(gold, read_dataset(spark, data_dir, "silver_tickets"))
    return gold.read()


def erase_customer(
    spark: SparkSession, data_dir: str, customer: str = "Quillomar Freight Desk"
) -> DataFrame:
    """Delete a customer's tickets from bronze, silver, gold and the index; return deletion counts per store."""
    lake = create_working_lake(
        spark, data_dir, "bronze_tickets", "silver_tickets", "gold_tickets", "passages"
    )
    return erasure.erase_customer(lake, customer)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's four expectations with their offending rows, and whether the gate would let it pass."""
    return quality.evaluate_expectations(
        read_dataset(spark, data_dir, "silver_tickets")
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into valid and quarantined rows; return the quarantined rows with their failure reasons."""
    work_dir = create_work_dir(spark, "quarantine")
    quarantine_table = Table(spark, f"{work_dir}/failing")
    valid_table = Table(spark, f"{work_dir}/passing")
    lakehouse.quarantine(
        read_dataset(spark, data_dir, "silver_tickets"), quarantine_table, valid_table
    )
    return quarantine_table.read()


def check_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bronze row's ``created_at`` against the date-time format declared in the schema."""
    checked_df = zone_reports.with_date_checks(
        read_dataset(spark, data_dir, "bronze_tickets")
    )
    return checked_df.select("arrival_no", "ticket_id", "is_date_time", "created_ts")


def dedup_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, keeping the latest cleaned version of each ticket."""
    return zone_reports.get_latest_versions(
        read_dataset(spark, data_dir, "bronze_tickets")
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and field-level updates from merging bronze into silver."""
    source_df = zones.build_silver_rows(
        read_dataset(spark, data_dir, "bronze_tickets"), "arrival_no"
    )
    return zone_reports.change_feed(
        source_df, read_dataset(spark, data_dir, "silver_tickets")
    )


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each ticket's version history from bronze."""
    return zone_reports.version_history(read_dataset(spark, data_dir, "bronze_tickets"))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of bronze without the duplicates from repeated loads."""
    compacted_table = Table(spark, create_work_dir(spark, "compacted"))
    lakehouse.deduplicate_bronze(
        read_dataset(spark, data_dir, "bronze_tickets"), compacted_table
    )
    return compacted_table.read()


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tickets across all zones and the index to find missing, stale and orphaned entries."""
    names = ("bronze_tickets", "silver_tickets", "gold_tickets", "passages")
    return zone_reports.reconcile(
        *(read_dataset(spark, data_dir, name) for name in names)
    )


def ticket_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold tickets by month and category, including each group's top customer by ticket count."""
    return zone_reports.monthly_volume(read_dataset(spark, data_dir, "gold_tickets"))
