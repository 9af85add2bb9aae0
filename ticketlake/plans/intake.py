"""Ticket intake: convert a CSV export to JSON files and publish them to the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake import schema
from ticketlake.operators import preparation, validation
from ticketlake.partitioning import LIGHT_BYTES_PER_TASK, repartition_small_input
from ticketlake.session import materialize
from ticketlake.sources import files
from ticketlake.sources.tables import Table
from ticketlake.sources.topics import Topic, encode_tickets

# Label prefix for deliveries of repaired tickets.
REPLAY_LABEL = "replay"


def prepare_export(
    spark: SparkSession,
    source: str,
    destination: str,
    max_rows: int | None = None,
    as_arrays: bool = False,
) -> None:
    """Convert the CSV export at ``source`` to tickets, overwriting the JSON files at ``destination``.

    Writes JSON lines, which Spark can split, or one JSON array per file if ``as_arrays`` is set.
    """
    tickets = preparation.prepare_tickets(
        repartition_small_input(files.read_export(spark, source), LIGHT_BYTES_PER_TASK),
        max_rows,
    )
    if as_arrays:
        files.write_ticket_arrays(tickets, destination)
    else:
        files.write_json_lines(tickets, destination, with_nulls=True)


def read_prepared(
    spark: SparkSession, source: str, as_arrays: bool = False
) -> DataFrame:
    """Read tickets, including ``row_no``, from JSON files in the format written by :func:`prepare_export`."""
    if as_arrays:
        return files.read_ticket_arrays(spark, source)
    return files.read_json_lines(spark, source, schema.PREPARED_TICKET_SCHEMA)


def publish_files(source: str, topic: Topic, as_arrays: bool = False) -> None:
    """Publish each ticket in the JSON files at ``source`` as one message, without validation or changes."""
    topic.publish(encode_tickets(read_prepared(topic.spark, source, as_arrays)))


def replay_dead_letters(dead_letters: Table, landing: Table) -> DataFrame:
    """Repair the dead letters, append the valid ones to ``landing`` and keep the rest with updated errors.

    Redelivered messages are deduplicated by offset. Returns the new validation result for each message.
    """
    parts = dead_letters.parts()
    label = f"{REPLAY_LABEL}-{parts[-1].number if parts else 0}"
    validated = materialize(
        validation.repair_dead_letters(
            dead_letters.read().dropDuplicates(["msg_offset"])
        )
    )
    # Write to landing first: if the job fails between the writes, the label makes the append idempotent on rerun.
    landing.append(validation.valid_tickets(validated), label)
    dead_letters.replace(validation.dead_letters(validated), label)
    return validated
