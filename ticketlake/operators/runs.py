"""Audits of refresh stages based on their START, COMPLETE and FAIL events.

Events may be missing, duplicated or out of order, so a run's state is aggregated from all of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json, unix_micros

from ticketlake.functions.timestamps import utc_date
from ticketlake.operators.ordered import (
    ROWS_PER_TASK,
    NearestNonNull,
    OrderedGroups,
    RunningSum,
)
from ticketlake.partitioning import skew_join
from ticketlake.schema import GOLD_STAGE, INDEX_STAGE, SILVER_STAGE

RUN_KEY = ("job_namespace", "job_name", "run_id")
RUN_EVENT_FILTER = "event_type IN ('START', 'COMPLETE', 'FAIL')"

_OPEN_LINEAGE_SCHEMA = (
    "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent"
)


def summarize_runs(events: DataFrame) -> DataFrame:
    """Return each run's earliest start, latest end, status and duration. Any FAIL event marks the run as failed."""
    return (
        events.where(RUN_EVENT_FILTER)
        .groupBy(*RUN_KEY)
        .agg(
            expr("min(IF(event_type = 'START', event_time, NULL)) AS started_at"),
            expr("max(IF(event_type = 'START', NULL, event_time)) AS ended_at"),
            expr("bool_or(event_type = 'FAIL') AS failed"),
        )
        .selectExpr(
            *RUN_KEY,
            "started_at",
            "ended_at",
            "CASE WHEN failed THEN 'FAIL' WHEN ended_at IS NULL THEN 'OPEN' ELSE 'COMPLETE' END AS status",
            "IF(ended_at >= started_at, unix_micros(ended_at) - unix_micros(started_at), NULL) AS duration_us",
        )
    )


def daily_health(events: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return run counts by status and the exact median and p95 duration of completed runs, per stage and UTC day."""
    day = utc_date(coalesce("started_at", "ended_at")).alias("day")
    histogram = (
        summarize_runs(events)
        .groupBy(
            struct("job_name", day).alias("stage_day"),
            expr("IF(status = 'COMPLETE', duration_us, NULL) AS took"),
            "status",
        )
        .agg(expr("count(*) AS runs"))
    )
    stage_day_groups = OrderedGroups.of(
        histogram, ["stage_day"], ["took", "status"], rows_per_task
    )
    cumulative_counts = stage_day_groups.scan(
        histogram.selectExpr("*", "IF(took IS NULL, 0, runs) AS timed"),
        reached=RunningSum("timed"),
    )
    totals = histogram.groupBy("stage_day").agg(
        expr("sum(IF(took IS NULL, 0, runs)) AS all_timed")
    )
    return (
        skew_join(cumulative_counts, totals, "stage_day")
        .groupBy("stage_day.job_name", "stage_day.day")
        .agg(
            expr("sum(runs) AS runs"),
            expr("sum(IF(status = 'COMPLETE', runs, 0)) AS completed"),
            expr("sum(IF(status = 'FAIL', runs, 0)) AS failed"),
            expr("sum(IF(status = 'OPEN', runs, 0)) AS still_open"),
            expr("min(IF(100 * reached >= 50 * all_timed, took, NULL)) AS median_us"),
            expr("min(IF(100 * reached >= 95 * all_timed, took, NULL)) AS p95_us"),
        )
        .selectExpr(
            "* EXCEPT (median_us, p95_us)",
            "try_divide(failed, completed + failed) AS failure_rate",
            "median_us",
            "p95_us",
        )
    )


def outages(events: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return streaks of consecutive failed runs per deployment and stage, with their recovery times."""
    finished_runs = (
        summarize_runs(events)
        .where("status != 'OPEN'")
        .selectExpr(
            *RUN_KEY,
            "ended_at",
            "int(status = 'COMPLETE') AS completed",
            "IF(status = 'COMPLETE', ended_at, NULL) AS completed_at",
        )
    )
    stage_groups = OrderedGroups.of(
        events, ["job_namespace", "job_name"], ["ended_at", "run_id"], rows_per_task
    )
    # Gaps and islands: failures in the same streak share the same running count of completed runs.
    return (
        stage_groups.scan(
            finished_runs,
            spell=RunningSum("completed"),
            recovered_at=NearestNonNull("completed_at", after=True),
        )
        .where("completed = 0")
        .groupBy("job_namespace", "job_name", "spell", "recovered_at")
        .agg(
            expr("min_by(run_id, (ended_at, run_id)) AS first_run_id"),
            expr("count(*) AS failures"),
            expr("min(ended_at) AS first_failed_at"),
            expr("max(ended_at) AS last_failed_at"),
        )
        .selectExpr(
            "* EXCEPT (spell, recovered_at)",
            "recovered_at",
            "unix_micros(recovered_at) - unix_micros(first_failed_at) AS recovery_us",
        )
    )


def gate_bypasses(events: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Find gold merges and index builds whose deployment's latest quality gate had failed or never run.

    This as-of join avoids generating row pairs: gate end times and downstream start times are sorted into one
    timeline, with gates first on ties, and each start is matched to the nearest preceding gate.
    """
    events = events.where(col("job_name").isin(SILVER_STAGE, GOLD_STAGE, INDEX_STAGE))
    timeline = (
        summarize_runs(events)
        .withColumn("guarded", col("job_name") != SILVER_STAGE)
        .selectExpr(
            *RUN_KEY,
            "guarded",
            "IF(guarded, started_at, ended_at) AS moment",
            "IF(guarded, NULL, struct(run_id, ended_at, status)) AS outcome",
        )
        .where("moment IS NOT NULL")
    )
    deployment_groups = OrderedGroups.of(
        events, ["job_namespace"], ["moment", "guarded", "run_id"], rows_per_task
    )
    return (
        deployment_groups.scan(timeline, gate=NearestNonNull("outcome"))
        .where("guarded AND NOT gate.status <=> 'COMPLETE'")
        .selectExpr(
            *RUN_KEY,
            "moment AS started_at",
            "IF(gate IS NULL, 'no_gate', 'gate_failed') AS finding",
            "gate.run_id AS gate_run_id",
            "gate.ended_at AS gate_ended_at",
        )
    )


def index_freshness(events: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each deployment's completed index build count, latest build time and longest gap between builds."""
    events = events.where(col("job_name") == INDEX_STAGE)
    builds = (
        summarize_runs(events)
        .where("status = 'COMPLETE'")
        .select("job_namespace", "run_id", "ended_at")
    )
    deployment_groups = OrderedGroups.of(
        events, ["job_namespace"], ["ended_at", "run_id"], rows_per_task
    )
    return (
        deployment_groups.scan(builds, previous=NearestNonNull("ended_at"))
        .withColumn("wait", unix_micros("ended_at") - unix_micros("previous"))
        .groupBy("job_namespace")
        .agg(
            expr("count(*) AS builds"),
            expr("max(ended_at) AS last_built_at"),
            expr("max(wait) AS longest_wait_us"),
            expr("max((wait, previous)).previous AS longest_wait_from"),
        )
    )


def as_open_lineage(events: DataFrame) -> DataFrame:
    """Serialize each distinct event to OpenLineage run event JSON in ``value``, with its run id as ``key``."""
    run_event = struct(
        col("event_type").alias("eventType"),
        col("event_time").alias("eventTime"),
        expr("struct(run_id AS runId) AS run"),
        expr("struct(job_namespace AS namespace, job_name AS name) AS job"),
        "producer",
        lit(_OPEN_LINEAGE_SCHEMA).alias("schemaURL"),
    )
    value = to_json(
        run_event,
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return events.distinct().select(col("run_id").alias("key"), value.alias("value"))


def get_earliest_event_times(events: DataFrame) -> DataFrame:
    """Return the earliest start and end times seen so far for each run, with its event count in ``events``."""
    return (
        events.where(RUN_EVENT_FILTER)
        .groupBy(*RUN_KEY)
        .agg(
            expr("min(IF(event_type = 'START', event_time, NULL)) AS started_at"),
            expr("min(IF(event_type = 'START', NULL, event_time)) AS first_end_at"),
            expr("count(*) AS events"),
        )
    )


def with_alert(run_times: DataFrame, limit_seconds: int = 300) -> DataFrame:
    """Filter :func:`get_earliest_event_times` output to started runs and add ``alert``: never_ended, slow or null."""
    is_slow_sql = f"unix_micros(first_end_at) - unix_micros(started_at) > {limit_seconds * 1_000_000:d}"
    alert_sql = f"CASE WHEN first_end_at IS NULL THEN 'never_ended' WHEN {is_slow_sql} THEN 'slow' END AS alert"
    return run_times.where("started_at IS NOT NULL").selectExpr("*", alert_sql)
