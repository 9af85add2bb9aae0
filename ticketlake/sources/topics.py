"""Message topics backed by Kafka or by a directory of Parquet files.

Both produce rows matching :data:`ticketlake.schema.MESSAGE_SCHEMA`, where ``msg_offset`` uniquely
identifies a message and increases monotonically per key.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_json

from ticketlake import schema, storage

# Default rate limits, so that a backlog is split into micro-batches that fit on the executors.
_BATCH_BYTES_PER_CORE = 256 << 20
_BATCH_MESSAGES_PER_CORE = 1_000_000


def encode_tickets(tickets_df: DataFrame) -> DataFrame:
    """Serialize tickets to ``(row_no, msg_key, msg_value)``, keyed by ID, with all six fields as UTF-8 JSON."""
    payload = to_json(struct(*schema.TICKET_FIELDS), {"ignoreNullFields": "false"})
    return tickets_df.select(
        "row_no",
        expr("nullif(ticket_id, '') AS msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    spark: SparkSession
    path: str

    def publish(self, messages_df: DataFrame) -> None:
        """Append ``(row_no, msg_key, msg_value)`` rows, assigning offsets in ``row_no`` order after existing ones."""
        base_offset = 0
        if storage.find(self.spark, self.path, "*.parquet"):
            base_offset = (
                self.read().agg(expr("coalesce(max(msg_offset) + 1, 0)")).first()[0]
            )
        messages_df.selectExpr(
            f"row_no + {base_offset}L AS msg_offset",
            "current_timestamp() AS published_at",
            "msg_key",
            "msg_value",
        ).write.parquet(self.path, mode="append")

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self.spark.read.schema(schema.MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream messages from the beginning, reading at most ``batch_limit`` files per micro-batch."""
        options = {
            "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
            * self.spark.sparkContext.defaultParallelism
        }
        if batch_limit:
            options = {"maxFilesPerTrigger": batch_limit}
        return (
            self.spark.readStream.schema(schema.MESSAGE_SCHEMA)
            .options(**options)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish ``(row_no, msg_key, msg_value)`` rows. Ordering is preserved only within each Spark task."""
        self._send(messages_df.selectExpr("msg_key AS key", "msg_value AS value"))

    def append(self, df: DataFrame, label: str = "") -> int:
        """Publish rows as unkeyed JSON with at-least-once delivery, so a topic can replace a table as a sink."""
        self._send(df.selectExpr("to_json(struct(*)) AS value"))
        return df.count()

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, reading at most ``batch_limit`` messages per micro-batch."""
        max_offsets = (
            batch_limit
            or _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_offsets,
        }
        options |= self._connection()
        return messages_from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def messages_from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets are per partition, so the low 16 bits encode the partition."""
    return records_df.selectExpr(
        "shiftleft(offset, 16) + partition AS msg_offset",
        "timestamp AS published_at",
        "make_valid_utf8(CAST(key AS string)) AS msg_key",
        "value AS msg_value",
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a :class:`KafkaTopic` for a ``kafka://`` URI, or a :class:`FolderTopic` for any other path."""
    return (
        open_kafka_topic(spark, uri)
        if uri.startswith("kafka://")
        else FolderTopic(spark, uri)
    )


def open_kafka_topic(spark: SparkSession, uri: str) -> KafkaTopic:
    """Parse a ``kafka://host:port[,host:port]/name`` URI into a :class:`KafkaTopic`."""
    match = re.fullmatch(r"kafka://([^/]+)/(.+)", uri)
    if not match:
        raise ValueError(f"expected kafka://host:port/name, got {uri!r}")
    return KafkaTopic(spark, *match.groups())
