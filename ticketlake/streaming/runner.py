"""Helpers for starting streaming queries as bounded or long-running jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticketlake.session import scratch
from ticketlake.sources.tables import Table

BatchWriter = Callable[[DataFrame, str], object]

# For state that grows with the data: use RocksDB on executor disks, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state configuration for a streaming query.

    Without an ``interval``, the query processes all available data and stops. With one, such as
    ``"10 seconds"``, it keeps running in the background. ``state_partitions`` defaults to Spark's
    default parallelism and cannot change after a stateful query's first run.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Call ``write_batch(batch_df, label)`` for each micro-batch. Bounded runs block until complete.

        After a crash, Spark replays the last batch. Its label is unchanged, so tables can skip the duplicate.
        """
        return self._wait_if_bounded(self._launch(df, write_batch, "append"))

    def start_stateful(
        self,
        df: DataFrame,
        table: Table,
        output_mode: str,
        settings: Mapping[str, str] = LARGE_STATE_SETTINGS,
    ) -> StreamingQuery:
        """Start a stateful query with the given state store ``settings``, appending each micro-batch to ``table``."""

        def write_batch(batch_df: DataFrame, label: str) -> None:
            if any(part.label == label for part in table.parts()):
                # The batch is already committed, but it must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(batch_df, label)

        spark = df.sparkSession
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        isolated_df = _with_isolated_session(
            df, {"spark.sql.shuffle.partitions": str(num_partitions), **settings}
        )
        return self._wait_if_bounded(
            self._launch(isolated_df, write_batch, output_mode)
        )

    def _launch(
        self, df: DataFrame, write_batch: BatchWriter, output_mode: str
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so labels stay unique when a new checkpoint restarts at batch 0.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch(batch_df.sparkSession):
                write_batch(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def _wait_if_bounded(self, query: StreamingQuery) -> StreamingQuery:
        if not self.interval:
            query.awaitTermination()
        return query


def _with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a new session with ``settings`` applied, so that they cannot leak into other jobs."""
    spark = df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_spark = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - isolated_spark.conf.getAll.items()
    for key, value in (*inherited_conf, *settings.items()):
        isolated_spark.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
