"""Data quality and reach reports for raw messages and landing lines."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from ticketlake.functions.timestamps import utc_date
from ticketlake.operators import validation
from ticketlake.operators.ordered import ROWS_PER_TASK, OrderedGroups, RunningMax
from ticketlake.schema import TICKET_FIELDS

# A sketch of 2**14 registers takes 8 KiB and has a standard error below 1%.
_SKETCH_BITS = 14


def validate_distinct_messages(messages: DataFrame) -> DataFrame:
    """Return one validation result per distinct offset. Payloads are dropped before the deduplication shuffle."""
    return (
        validation.validate(messages)
        .selectExpr(
            "msg_offset",
            "msg_key",
            "error IS NULL AS is_valid",
            "error",
            "field",
            "IF(error IS NULL, msg_key <=> ticket_id, NULL) AS key_matches",
        )
        .distinct()
    )


def count_rule_violations(messages: DataFrame) -> DataFrame:
    """Count distinct violating messages per rule and field, with the offset of the first violation."""
    return (
        validation.explode_rule_violations(validation.decode(messages))
        .groupBy("rule", expr("coalesce(field, '') AS field"))
        .agg(
            expr("count(DISTINCT msg_offset) AS messages"),
            expr("min(msg_offset) AS first_offset"),
        )
    )


def rejects_by_day(messages: DataFrame) -> DataFrame:
    """Count distinct rejected messages by UTC day and error, with their share of all that day's messages."""
    return (
        validation.validate(messages)
        .select("msg_offset", "msg_key", "error", utc_date("published_at").alias("day"))
        .distinct()
        .groupBy("day", "error")
        .agg(
            expr("count(*) AS messages"),
            expr("count(DISTINCT IF(error IS NULL, NULL, msg_key)) AS distinct_keys"),
            expr("min(msg_offset) AS first_offset"),
        )
        .withColumn(
            "share_of_day",
            col("messages") / F.sum("messages").over(Window.partitionBy("day")),
        )
        .where("error IS NOT NULL")
    )


def daily_reach(messages: DataFrame) -> DataFrame:
    """Count valid deliveries and estimate distinct tickets and customers, per UTC day and for ``all`` days.

    Each task emits one HyperLogLog sketch per day; the overall estimate comes from the union of the daily sketches.
    """
    daily_sketches = (
        validation.validate(messages)
        .where("error IS NULL")
        .groupBy(utc_date("published_at").cast("string").alias("day"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg("ticket_id", _SKETCH_BITS).alias("tickets"),
            hll_sketch_agg("customer", _SKETCH_BITS).alias("customers"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(day, 'all')) AS period")
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("tickets")).alias("tickets"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
    )


def count_late_messages(
    messages: DataFrame,
    delays_seconds: Sequence[int],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """For each watermark delay, count the distinct messages that a stream might drop as late data.

    Lateness is how far a message's ``published_at`` lags behind the latest one at any earlier offset.
    """
    timeline = messages.selectExpr(
        "0 AS topic", "msg_offset", "unix_micros(published_at) AS clock"
    )
    # The whole topic is a single group, so always range-partition it.
    num_ranges = max(
        math.ceil(timeline.count() / rows_per_task),
        timeline.sparkSession.sparkContext.defaultParallelism,
    )
    ordered_groups = OrderedGroups(["topic"], ["msg_offset"], num_ranges)
    late_counts_sql = ", ".join(
        f"struct({delay:d} AS delay_seconds, count_if(latest - clock > {delay * 1_000_000:d}) AS too_late)"
        for delay in delays_seconds
    )
    return (
        ordered_groups.scan(timeline.distinct(), latest=RunningMax("clock"))
        .selectExpr(f"array({late_counts_sql}) AS delays", "count(*) AS messages")
        .selectExpr("inline(delays)", "messages")
        .selectExpr(
            "delay_seconds", "too_late", "try_divide(too_late, messages) AS share"
        )
    )


def schema_drift(landing_lines: DataFrame) -> DataFrame:
    """Count parsed landing lines that deviate from the ticket schema, per ``batch_no`` and type of drift."""
    any_missing_sql = " OR ".join(f"{name} IS NULL" for name in TICKET_FIELDS)
    return (
        validation.with_json_types(landing_lines, "line_text")
        .groupBy("batch_no")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(keys IS NULL) AS broken"),
            expr(f"count_if(keys IS NOT NULL AND ({any_missing_sql})) AS with_missing"),
            expr(f"count_if(size({validation.EXTRA_KEYS_SQL}) > 0) AS with_extra"),
            expr("count_if(size(non_strings) > 0) AS with_wrong_type"),
        )
    )
