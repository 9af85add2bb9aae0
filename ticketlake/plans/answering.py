"""Jobs that call a language model and persist its responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ticketlake.models import inference
from ticketlake.models.replies import (
    CALLS_PER_COMMIT,
    ReplyLog,
    split_into_commit_batches,
)
from ticketlake.operators.answers import Agent
from ticketlake.sources.tables import Table, VersionedTable

_ANSWER_SCHEMA = (
    "query_id bigint, question string, context string, answer string, "
    "sources array<string>, passages_used array<string>"
)
_COMPLETION_SCHEMA = (
    "request_id bigint, status string, completion string, error string, run_no int"
)


def answer_table(spark: SparkSession, path: str) -> Table:
    """Return the table of answers with their questions, contexts and sources."""
    return Table(spark, path, _ANSWER_SCHEMA)


def answer_questions(questions: DataFrame, agent: Agent, answers: Table) -> DataFrame:
    """Overwrite ``answers`` with one row per question and return the stored rows.

    Replies are logged incrementally, by default under the ``answers`` path in a log scoped to the next overwrite.
    After a failed call or a crash, a rerun therefore sends only the prompts that have no reply yet.
    """
    replies = agent.replies or pending_reply_log(answers)
    answers.replace(replace(agent, replies=replies).answer(questions))
    return answers.read()


def pending_reply_log(table: Table) -> ReplyLog:
    """Return the reply log shared by all attempts at the next write to ``table``."""
    last_part_number = max((part.number for part in table.parts()), default=0)
    return ReplyLog(table.spark, f"{table.path}/replies/{last_part_number + 1}")


def completion_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding the latest result for each request."""
    return VersionedTable(spark, path, _COMPLETION_SCHEMA, ["request_id"], "run_no")


def complete_prompts(
    prompts: DataFrame,
    completions: VersionedTable,
    load_model: Callable[[], inference.LanguageModel],
    max_tokens: int = inference.MAX_TOKENS,
    concurrency: int = 1,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> int:
    """Send the ``(request_id, prompt)`` rows that have no stored completion, and return the run number.

    A failed call is stored with its error and retried by the next run. Results are committed in
    batches of ``calls_per_commit``, so a crash causes at most one batch of calls to be billed twice.
    """
    run_numbers = [
        int(part.label.split("-")[1]) for part in completions.parts() if part.label
    ]
    run_no = max(run_numbers, default=0) + 1
    pending = prompts.join(
        completions.read().where("status = 'ok'"), "request_id", "left_anti"
    )
    outcome = inference.try_complete_prompt(
        "prompt", load_model, max_tokens, concurrency
    )
    for batch_no, batch in enumerate(
        split_into_commit_batches(
            pending.select("request_id", "prompt"), "request_id", calls_per_commit
        )
    ):
        outcomes = batch.select("request_id", outcome.alias("outcome"))
        rows = outcomes.selectExpr(
            "request_id",
            "IF(outcome.error IS NULL, 'ok', 'failed') AS status",
            "outcome.*",
            f"{run_no} AS run_no",
        )
        completions.append(rows, f"run-{run_no}-{batch_no}")
    return run_no
