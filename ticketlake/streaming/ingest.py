"""Streaming ingestion with validation, and other consumers of the raw topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ticketlake import schema
from ticketlake.operators import validation, zones
from ticketlake.partitioning import repartition_small_input
from ticketlake.session import cached, run_concurrently
from ticketlake.sources.tables import Table, VersionedTable
from ticketlake.sources.topics import KafkaTopic
from ticketlake.streaming.runner import StreamRun


@dataclass
class IngestHandle:
    """A handle to an ingestion query, with the ``landed`` and ``rejected`` row counts for this run."""

    query: StreamingQuery | None = None
    landed: int = 0
    rejected: int = 0


def ingest(
    messages_df: DataFrame,
    landing: Table,
    dlq: Table | KafkaTopic,
    config: StreamRun,
    check_dates: bool = False,
) -> IngestHandle:
    """Route each message to exactly one sink: valid tickets to ``landing``, the rest to the dead-letter queue."""
    return _route_messages(messages_df, landing.append, dlq, config, check_dates)


def live_silver_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a silver table versioned by ``msg_offset``, so that stale messages cannot overwrite newer data."""
    return VersionedTable(
        spark, path, schema.LANDED_TICKET_SCHEMA, ["ticket_id"], "msg_offset"
    )


def upsert_silver(
    messages_df: DataFrame,
    silver: VersionedTable,
    dlq: Table | KafkaTopic,
    config: StreamRun,
) -> IngestHandle:
    """Upsert tickets from the topic directly into :func:`live_silver_table`, bypassing the landing zone."""

    def upsert_batch(tickets_df: DataFrame, label: str) -> int:
        return silver.append(
            zones.clean_tickets(zones.get_latest_tickets(tickets_df, "msg_offset")),
            label,
        )

    return _route_messages(messages_df, upsert_batch, dlq, config, check_dates=False)


def deduplicate_messages(
    df: DataFrame, sink: Table, config: StreamRun, max_lateness: str | None = None
) -> StreamingQuery:
    """Deduplicate messages by offset, leaving their values unchanged.

    By default, offsets stay in state indefinitely. Set ``max_lateness``, such as ``"7 days"``, to apply
    a watermark that evicts older offsets; messages that arrive behind the watermark are then dropped.
    """
    if max_lateness:
        deduped_df = df.withWatermark(
            "published_at", max_lateness
        ).dropDuplicatesWithinWatermark(["msg_offset"])
    else:
        deduped_df = df.dropDuplicates(["msg_offset"])
    return config.start_stateful(
        deduped_df.withColumn("msg_key", expr("nullif(msg_key, '')")), sink, "append"
    )


def _route_messages(
    messages_df: DataFrame,
    write_valid: Callable[[DataFrame, str], int],
    dlq: Table | KafkaTopic,
    config: StreamRun,
    check_dates: bool,
) -> IngestHandle:
    handle = IngestHandle()

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            validation.validate_for_routing(
                repartition_small_input(batch_df), check_dates
            )
        ) as validated_df:
            landed_count, rejected_count = run_concurrently(
                batch_df.sparkSession,
                lambda: write_valid(validation.valid_tickets(validated_df), label),
                lambda: dlq.append(validation.dead_letters(validated_df), label),
            )
        handle.landed += landed_count
        handle.rejected += rejected_count

    handle.query = config.start(messages_df, write_batch)
    return handle
