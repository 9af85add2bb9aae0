"""Streaming aggregations that maintain the metrics and alert tables.

No watermark is used, because late data must still be counted. Each micro-batch emits only the groups it
updated. A group's row count increases monotonically, so it serves as the version column.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from ticketlake.operators import runs, validation
from ticketlake.sources.tables import VersionedTable
from ticketlake.streaming.runner import StreamRun

_HOURLY_METRICS_SCHEMA = "hour_start timestamp, deliveries bigint, rejected bigint, malformed bigint, reject_rate double"
_ALERT_SCHEMA = (
    "job_namespace string, job_name string, run_id string, started_at timestamp, first_end_at timestamp, "
    "events bigint, alert string"
)


def hourly_metrics_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding the latest metrics for each UTC hour."""
    return VersionedTable(
        spark, path, _HOURLY_METRICS_SCHEMA, ["hour_start"], "deliveries"
    )


def monitor_reject_rate(
    messages_df: DataFrame, metrics_table: VersionedTable, config: StreamRun
) -> StreamingQuery:
    """Maintain hourly delivery counts and reject rates in :func:`hourly_metrics_table`."""
    metrics_df = (
        validation.validate(messages_df)
        .groupBy(window("published_at", "1 hour"))
        .agg(
            expr("count(*) AS deliveries"),
            expr("count(error) AS rejected"),
            expr("count_if(error = 'malformed') AS malformed"),
        )
        .selectExpr(
            "window.start AS hour_start",
            "* EXCEPT (window)",
            "rejected / deliveries AS reject_rate",
        )
    )
    # With partial aggregation and only one state row per hour, a single in-memory state partition is enough.
    small_state_config = replace(config, state_partitions=config.state_partitions or 1)
    return small_state_config.start_stateful(
        metrics_df, metrics_table, "update", settings={}
    )


class AlertTable(VersionedTable):
    """The latest alert status of each started run. A null ``alert`` clears the previous alert."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _ALERT_SCHEMA, runs.RUN_KEY, "events")

    def standing(self) -> DataFrame:
        return self.read().where("alert IS NOT NULL").drop("events")


def monitor_overdue_runs(
    df: DataFrame, alerts: AlertTable, config: StreamRun, sla_seconds: int = 300
) -> StreamingQuery:
    """Maintain ``alerts`` from the stage events in ``df``, flagging runs that are unfinished or exceeded the SLA."""
    return config.start_stateful(
        runs.with_alert(runs.get_earliest_event_times(df), sla_seconds),
        alerts,
        "update",
    )
