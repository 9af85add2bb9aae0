"""Streaming jobs that update the search index from tickets and query it to answer questions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ticketlake import schema
from ticketlake.models.inference import EmbeddingModel
from ticketlake.operators import chunking, zones
from ticketlake.operators.answers import Agent
from ticketlake.operators.embedding import embed
from ticketlake.session import cached
from ticketlake.sources.tables import Table, VersionedTable
from ticketlake.streaming.runner import StreamRun


class LiveIndex(VersionedTable):
    """A passage index in which a ticket's latest version replaces all of its previous chunks.

    Each version also writes a tombstone row with no chunk, so that a blank document still supersedes older chunks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            f"{schema.PASSAGE_SCHEMA}, arrival_no bigint",
            ["ticket_id"],
            "arrival_no",
        )

    def start_from(self, passages_df: DataFrame) -> None:
        """Overwrite the index with ``passages_df``, using a null version so that any update takes precedence."""
        self.replace(passages_df.withColumn("arrival_no", expr("bigint(NULL)")))

    def passages(self) -> DataFrame:
        return self.read().where("chunk_id IS NOT NULL")


def index_arrivals(
    tickets_df: DataFrame,
    index: LiveIndex,
    load_model: Callable[[], EmbeddingModel],
    config: StreamRun,
) -> StreamingQuery:
    """Chunk, embed and index the latest version of each ticket, by ``arrival_no``, in every micro-batch."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        latest_df = zones.clean_tickets(
            zones.get_latest_tickets(batch_df, "arrival_no")
        )
        documents_df = latest_df.select(
            "ticket_id", "arrival_no", zones.document_text()
        )
        chunks_df = embed(
            chunking.build_passages(documents_df, keep=["arrival_no"]),
            "text",
            load_model,
        )
        index.append(
            chunks_df.unionByName(
                documents_df.drop("document_text"), allowMissingColumns=True
            ),
            label,
        )

    return config.start(tickets_df.where("ticket_id IS NOT NULL"), write_batch)


def answer_arrivals(
    questions_df: DataFrame, agent: Agent, answers: Table, config: StreamRun
) -> StreamingQuery:
    """Append one answer for each incoming question, scanning the index once per micro-batch."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            answers.append(agent.answer(batch_df), label)

    return config.start(questions_df, write_batch)
