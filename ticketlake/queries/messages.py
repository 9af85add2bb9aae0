"""Queries on the stored messages from the raw ticket topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import message_reports, validation
from ticketlake.partitioning import repartition_small_input
from ticketlake.plans import intake
from ticketlake.queries.inputs import create_working_lake
from ticketlake.schema import TICKET_FIELDS
from ticketlake.sources.datasets import read_dataset

WATERMARK_DELAYS_SECONDS = (60, 3600, 86_400, 3 * 86_400, 7 * 86_400)


def validate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result, first error and failing field for each distinct message."""
    return message_reports.validate_distinct_messages(_read_messages(spark, data_dir))


def validation_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations by rule and field."""
    return message_reports.count_rule_violations(_read_messages(spark, data_dir))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected messages by day and error."""
    return message_reports.rejects_by_day(_read_messages(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket and customer counts, per day and overall."""
    return message_reports.daily_reach(_read_messages(spark, data_dir))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages that a watermark delay of 1 minute, 1 hour, 1 day, 3 days or 1 week might drop."""
    return message_reports.count_late_messages(
        read_dataset(spark, data_dir, "ticket_messages"), WATERMARK_DELAYS_SECONDS
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save rejected messages as dead letters, then repair and replay them. Return one row per dead letter."""
    lake = create_working_lake(spark, data_dir)
    lake.dead_letters.append(
        validation.dead_letters(validation.validate(_read_messages(spark, data_dir)))
    )
    return intake.replay_dead_letters(lake.dead_letters, lake.landing).selectExpr(
        "msg_offset",
        "error_before",
        "error AS error_after",
        "error IS NULL AS recovered",
        *(f"IF(error IS NULL, {field}, NULL) AS {field}" for field in TICKET_FIELDS),
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_dataset(spark, data_dir, "ticket_messages"))
