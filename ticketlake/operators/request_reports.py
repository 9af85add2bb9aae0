"""Request log reports on the language model's rating quality and on avoidable repeat calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, explode, expr

from ticketlake.functions.prompts import parse_numeric_reply
from ticketlake.functions.text import tokens
from ticketlake.functions.timestamps import utc_date
from ticketlake.operators.ordered import ROWS_PER_TASK, NearestNonNull, OrderedGroups


def rating_health(requests: DataFrame) -> DataFrame:
    """Per UTC day, count the ratings that are missing, unparseable or outside 0 to 10, and average the rest.

    Reranking scores the first two kinds as 0 and uses the third as is, so all three silently distort the ranking.
    """
    return (
        requests.select(
            utc_date("asked_at").alias("day"), explode("ratings.reply").alias("reply")
        )
        .withColumn("number", parse_numeric_reply("reply"))
        .groupBy("day")
        .agg(
            expr("count(*) AS ratings"),
            expr("count(*) - count(reply) AS missing"),
            expr("count(reply) - count(number) AS unreadable"),
            expr("count_if(number NOT BETWEEN 0 AND 10) AS out_of_range"),
            expr("avg(number) FILTER (WHERE number BETWEEN 0 AND 10) AS mean_rating"),
        )
    )


def repeat_rates(
    requests: DataFrame,
    spans_seconds: Sequence[int],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """For each time span, count the requests that repeat a question last asked within that span.

    Questions are compared by their tokens; those without tokens are excluded.
    """
    normalised = requests.select(
        "request_id", "asked_at", array_join(tokens("question"), " ").alias("wording")
    )
    timeline = normalised.where("wording != ''").selectExpr(
        "sha2(wording, 256) AS question", "unix_micros(asked_at) AS clock", "request_id"
    )
    ordered_groups = OrderedGroups.of(
        timeline, ["question"], ["clock", "request_id"], rows_per_task
    )
    repeat_counts_sql = ", ".join(
        f"struct({span:d} AS within_seconds, count_if(clock - last_asked <= {span * 1_000_000:d}) AS repeats)"
        for span in spans_seconds
    )
    return (
        ordered_groups.scan(timeline, last_asked=NearestNonNull("clock"))
        .selectExpr(f"array({repeat_counts_sql}) AS spans", "count(*) AS requests")
        .selectExpr("inline(spans)", "requests")
        .selectExpr(
            "within_seconds", "repeats", "try_divide(repeats, requests) AS share"
        )
    )
